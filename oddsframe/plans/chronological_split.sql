-- Distinct picks by (placed_at, pick_id): the first floor(0.8 n) positions train, the rest test.
WITH d AS (SELECT DISTINCT * FROM picks), o AS (
    SELECT pick_id, row_number() OVER (ORDER BY placed_at, pick_id) - 1 AS row_index, count(*) OVER () AS n FROM d
)
SELECT pick_id, CAST(row_index AS BIGINT) AS row_index,
       CASE WHEN row_index < floor(n * 0.8 + 1e-9) THEN 'train' ELSE 'test' END AS split
FROM o
