-- Trips and exact revenue per service, pickup year and quarter; NULL pickups left out.
SELECT service_type, CAST(year(pickup_datetime) AS BIGINT) AS pk_year, CAST(quarter(pickup_datetime) AS BIGINT) AS pk_quarter,
       count(*) AS trips, CAST(sum(total_amount) AS DECIMAL(38,9)) AS revenue
FROM {{tagged_taxi_trips}}
WHERE pickup_datetime IS NOT NULL
GROUP BY ALL
