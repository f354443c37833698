-- Trips per service, pickup hour and pickup location id.
SELECT service_type, date_trunc('hour', pickup_datetime) AS pickup_hour, location_id, count(*) AS trips
FROM {{staged_service_rows}} WHERE pickup_datetime IS NOT NULL GROUP BY ALL
