-- Trips between pickup and drop-off boroughs per service and month.
SELECT service_type, pk_year, pk_month, pickup_borough, dropoff_borough, count(*) AS trips FROM {{fact_monthly}} GROUP BY ALL
