-- Staged for-hire trips per month by zone-join class.
WITH c AS (
    SELECT CAST(year(f.pickup_datetime) AS BIGINT) AS pk_year, CAST(month(f.pickup_datetime) AS BIGINT) AS pk_month,
           CASE WHEN f.pickup_location_id IS NULL OR f.dropoff_location_id IS NULL THEN 'null_zone'
                WHEN pz.locationid IS NULL OR dz.locationid IS NULL THEN 'unmatched'
                WHEN coalesce(pz.borough, 'Unknown') = 'Unknown' OR coalesce(dz.borough, 'Unknown') = 'Unknown' THEN 'unknown_zone'
                ELSE 'kept' END AS cls
    FROM {{stage_fhv_trips}} f
    LEFT JOIN taxi_zones pz ON f.pickup_location_id = pz.locationid
    LEFT JOIN taxi_zones dz ON f.dropoff_location_id = dz.locationid
)
SELECT pk_year, pk_month, count(*) AS staged,
       count(*) FILTER (WHERE cls = 'kept') AS kept, count(*) FILTER (WHERE cls = 'null_zone') AS null_zone,
       count(*) FILTER (WHERE cls = 'unknown_zone') AS unknown_zone, count(*) FILTER (WHERE cls = 'unmatched') AS unmatched
FROM c GROUP BY ALL
