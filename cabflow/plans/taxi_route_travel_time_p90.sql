-- Exact p90 taxi duration and trips per service, month and route.
SELECT service_type, pk_year, pk_month, pickup_locationid, dropoff_locationid, count(*) AS trips,
       CAST(quantile_cont(CAST(date_sub('second', pickup_datetime, dropoff_datetime) AS DECIMAL(38,9)), 0.9) AS DOUBLE) AS trip_duration_p90
FROM {{fact_monthly}} GROUP BY ALL
