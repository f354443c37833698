-- Taxi trips per service, month and the pickup zone's service zone.
SELECT f.service_type, f.pk_year, f.pk_month, z.service_zone AS pickup_service_zone, count(*) AS trips
FROM {{fact_monthly}} f LEFT JOIN {{build_zone_dimension}} z ON f.pickup_locationid = z.locationid
GROUP BY ALL
