-- Exact p90 of signed durations and trips per pickup month and route.
SELECT pk_year, pk_month, pickup_location_id, dropoff_location_id, pickup_zone, dropoff_zone, count(*) AS trips,
       CAST(quantile_cont(CAST(trip_duration AS DECIMAL(38,9)), 0.9) AS DOUBLE) AS trip_duration_p90
FROM {{fhv_trip_durations}}
GROUP BY ALL
