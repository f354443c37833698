-- Negative, missing and day-long durations per service and month.
SELECT service_type, pk_year, pk_month, count(*) AS trips,
       count(*) FILTER (WHERE d < 0) AS negative, count(*) FILTER (WHERE d IS NULL) AS missing, count(*) FILTER (WHERE d > 86400) AS over_day
FROM (SELECT *, date_sub('second', pickup_datetime, dropoff_datetime) AS d FROM {{tagged_monthly}}) GROUP BY ALL
