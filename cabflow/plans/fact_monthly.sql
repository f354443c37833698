-- Taxi fact rows with pickup year, quarter and month.
SELECT *, CAST(year(pickup_datetime) AS BIGINT) AS pk_year, CAST(quarter(pickup_datetime) AS BIGINT) AS pk_quarter,
       CAST(month(pickup_datetime) AS BIGINT) AS pk_month
FROM {{build_fact_trips}}
