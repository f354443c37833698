-- Trips per service and pickup date.
SELECT service_type, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips
FROM {{staged_service_rows}} WHERE pickup_datetime IS NOT NULL GROUP BY ALL
