-- Staged taxi trips per service and month by zone-join class.
WITH c AS (
    SELECT t.service_type, t.pk_year, t.pk_month,
           CASE WHEN t.pickup_locationid IS NULL OR t.dropoff_locationid IS NULL THEN 'null_zone'
                WHEN pz.locationid IS NULL OR dz.locationid IS NULL THEN 'unmatched'
                WHEN coalesce(pz.borough, 'Unknown') = 'Unknown' OR coalesce(dz.borough, 'Unknown') = 'Unknown' THEN 'unknown_zone'
                ELSE 'kept' END AS cls
    FROM {{tagged_monthly}} t
    LEFT JOIN taxi_zones pz ON t.pickup_locationid = pz.locationid
    LEFT JOIN taxi_zones dz ON t.dropoff_locationid = dz.locationid
)
SELECT service_type, pk_year, pk_month, count(*) AS staged,
       count(*) FILTER (WHERE cls = 'kept') AS kept, count(*) FILTER (WHERE cls = 'null_zone') AS null_zone,
       count(*) FILTER (WHERE cls = 'unmatched') AS unmatched, count(*) FILTER (WHERE cls = 'unknown_zone') AS unknown_zone
FROM c GROUP BY ALL
