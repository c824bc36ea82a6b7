-- Five expanding folds over distinct picks in (placed_at, pick_id) order.
WITH d AS (SELECT DISTINCT * FROM picks), o AS (
    SELECT pick_id, row_number() OVER (ORDER BY placed_at, pick_id) - 1 AS pos, count(*) OVER () AS n FROM d
), f AS (
    SELECT o.*, k.fold, n // 6 AS t FROM o, (SELECT unnest(range(0, 5)) AS fold) k
)
SELECT CAST(fold AS INT) AS fold, pick_id,
       CASE WHEN pos < n - (5 - fold) * t THEN 'train' ELSE 'valid' END AS role
FROM f WHERE pos < n - (5 - fold - 1) * t
