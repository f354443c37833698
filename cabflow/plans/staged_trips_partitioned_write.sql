-- Tagged taxi trips with the calendar year and month of their pickup.
SELECT *, CAST(year(pickup_datetime) AS BIGINT) AS pk_year, CAST(month(pickup_datetime) AS BIGINT) AS pk_month
FROM {{tagged_taxi_trips}}
