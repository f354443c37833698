-- Exact p90 of signed whole-second for-hire travel time and trips per pickup weekday
-- (1 Sunday to 7 Saturday) and hour, over trips between known zones with a pickup time.
SELECT CAST(dayofweek(pickup_datetime) + 1 AS BIGINT) AS pickup_weekday, CAST(hour(pickup_datetime) AS BIGINT) AS pickup_hour,
       count(*) AS trips,
       CAST(quantile_cont(CAST(date_sub('second', pickup_datetime, dropoff_datetime) AS DECIMAL(38,9)), 0.9) AS DOUBLE) AS trip_duration_p90
FROM {{build_fhv_zone_trips}}
WHERE pickup_datetime IS NOT NULL
GROUP BY ALL
