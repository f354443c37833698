-- Per pickup zone name and month, the drop-off zones of routes at dense rank 2.
SELECT DISTINCT pk_year, pk_month, pickup_zone, dropoff_zone
FROM {{route_travel_time_ranks}}
WHERE percentile_rank = 2
