-- Per taxi service and pickup month: trips between known zones, those starting or ending
-- in an airport service zone, and their share.
SELECT f.service_type, f.pk_year, f.pk_month, count(*) AS trips,
       count(*) FILTER (WHERE pz.service_zone = 'Airports' OR dz.service_zone = 'Airports') AS airport_trips,
       CAST(count(*) FILTER (WHERE pz.service_zone = 'Airports' OR dz.service_zone = 'Airports') AS DOUBLE) / count(*) AS airport_share
FROM {{fact_monthly}} f
JOIN {{build_zone_dimension}} pz ON f.pickup_locationid = pz.locationid
JOIN {{build_zone_dimension}} dz ON f.dropoff_locationid = dz.locationid
GROUP BY ALL
