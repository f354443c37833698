-- Dense rank of routes by p90 descending within pickup zone name and month, NULL last.
SELECT pk_year, pk_month, pickup_zone, pickup_location_id, dropoff_location_id, dropoff_zone,
       CAST(p90 AS DOUBLE) AS trip_duration_p90,
       dense_rank() OVER (PARTITION BY pk_year, pk_month, pickup_zone ORDER BY p90 DESC NULLS LAST) AS percentile_rank
FROM (
    SELECT pk_year, pk_month, pickup_location_id, dropoff_location_id, pickup_zone, dropoff_zone,
           quantile_cont(CAST(trip_duration AS DECIMAL(38,9)), 0.9) AS p90
    FROM {{fhv_trip_durations}}
    GROUP BY ALL
)
