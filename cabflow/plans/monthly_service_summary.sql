-- Trips, revenue, mean fare and mean distance per service and month.
SELECT service_type, pk_year, pk_month, count(*) AS trips, CAST(sum(total_amount) AS DECIMAL(38,9)) AS revenue,
       CAST(avg(fare_amount) AS DOUBLE) AS mean_fare, CAST(avg(trip_distance) AS DOUBLE) AS mean_distance
FROM {{tagged_monthly}} GROUP BY ALL
