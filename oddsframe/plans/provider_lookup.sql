-- Name of provider 1002 (first name in sort order, nulls last), else 'Unknown'.
SELECT '1002' AS provider_id,
       coalesce((SELECT name FROM providers WHERE id = '1002' ORDER BY name ASC NULLS LAST LIMIT 1), 'Unknown') AS name
