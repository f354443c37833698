-- Trips by each service side by side per month and known pickup zone.
WITH r AS (
    SELECT pk_year, pk_month, pickup_locationid AS pickup_location_id, pickup_zone, service_type FROM {{fact_monthly}}
    UNION ALL
    SELECT pk_year, pk_month, pickup_location_id, pickup_zone, 'FHV' FROM {{build_fhv_zone_trips}}
)
SELECT pk_year, pk_month, pickup_location_id, any_value(pickup_zone) AS pickup_zone,
       count(*) FILTER (WHERE service_type = 'Green') AS green, count(*) FILTER (WHERE service_type = 'Yellow') AS yellow,
       count(*) FILTER (WHERE service_type = 'FHV') AS fhv
FROM r GROUP BY pk_year, pk_month, pickup_location_id
