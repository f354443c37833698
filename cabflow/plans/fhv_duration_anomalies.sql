-- Negative, missing and day-long for-hire durations per month.
SELECT CAST(year(pickup_datetime) AS BIGINT) AS pk_year, CAST(month(pickup_datetime) AS BIGINT) AS pk_month, count(*) AS trips,
       count(*) FILTER (WHERE d < 0) AS negative, count(*) FILTER (WHERE d IS NULL) AS missing, count(*) FILTER (WHERE d > 86400) AS over_day
FROM (SELECT *, date_sub('second', pickup_datetime, dropoff_datetime) AS d FROM {{stage_fhv_trips}}) GROUP BY ALL
