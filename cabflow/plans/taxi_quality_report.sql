-- The ten staged-trip checks with failures, severity and status.
WITH g AS {{stage_green_trips}}, y AS {{stage_yellow_trips}}, counts AS (
    SELECT 'green_tripid_unique' AS check_name, (SELECT count(*) FROM (SELECT tripid FROM g WHERE tripid IS NOT NULL GROUP BY tripid HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'green_tripid_not_null', (SELECT count(*) FROM g WHERE tripid IS NULL)
    UNION ALL SELECT 'green_pickup_locationid_relationships', (SELECT count(*) FROM g WHERE pickup_locationid IS NOT NULL AND pickup_locationid NOT IN (SELECT locationid FROM taxi_zones))
    UNION ALL SELECT 'green_dropoff_locationid_relationships', (SELECT count(*) FROM g WHERE dropoff_locationid IS NOT NULL AND dropoff_locationid NOT IN (SELECT locationid FROM taxi_zones))
    UNION ALL SELECT 'green_payment_type_accepted_values', (SELECT count(DISTINCT payment_type) FROM g WHERE payment_type NOT IN (0, 1, 2, 3, 4, 5))
    UNION ALL SELECT 'yellow_tripid_unique', (SELECT count(*) FROM (SELECT tripid FROM y WHERE tripid IS NOT NULL GROUP BY tripid HAVING count(*) > 1))
    UNION ALL SELECT 'yellow_tripid_not_null', (SELECT count(*) FROM y WHERE tripid IS NULL)
    UNION ALL SELECT 'yellow_pickup_locationid_relationships', (SELECT count(*) FROM y WHERE pickup_locationid IS NOT NULL AND pickup_locationid NOT IN (SELECT locationid FROM taxi_zones))
    UNION ALL SELECT 'yellow_dropoff_locationid_relationships', (SELECT count(*) FROM y WHERE dropoff_locationid IS NOT NULL AND dropoff_locationid NOT IN (SELECT locationid FROM taxi_zones))
    UNION ALL SELECT 'yellow_payment_type_accepted_values', (SELECT count(DISTINCT payment_type) FROM y WHERE payment_type NOT IN (0, 1, 2, 3, 4, 5))
)
SELECT check_name,
       CASE WHEN check_name = 'green_dropoff_locationid_relationships' THEN 'error' ELSE 'warn' END AS severity,
       CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN check_name = 'green_dropoff_locationid_relationships' THEN 'error' ELSE 'warn' END AS status
FROM counts
