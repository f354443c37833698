-- Tagged staged trips with pickup year and month.
SELECT *, CAST(year(pickup_datetime) AS BIGINT) AS pk_year, CAST(month(pickup_datetime) AS BIGINT) AS pk_month
FROM {{tagged_taxi_trips}}
