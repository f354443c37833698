-- Trips and revenue for every combination of service, pickup borough and pickup month.
WITH trips AS (
    SELECT service_type, pickup_borough, {y: year(pickup_datetime), m: month(pickup_datetime)} AS pk, total_amount FROM {{build_fact_trips}}
)
SELECT CASE WHEN grouping(service_type, pickup_borough, pk) = 7 THEN 'total'
            ELSE concat_ws('+', CASE WHEN grouping(service_type) = 0 THEN 'service' END,
                           CASE WHEN grouping(pickup_borough) = 0 THEN 'borough' END, CASE WHEN grouping(pk) = 0 THEN 'month' END) END AS level,
       service_type, pickup_borough, pk.y AS pk_year, pk.m AS pk_month, count(*) AS trips, CAST(sum(total_amount) AS DECIMAL(38,9)) AS revenue
FROM trips GROUP BY CUBE (service_type, pickup_borough, pk) HAVING count(*) > 0
