-- Distinct drop-off zones at dense rank 2 from the pickup zone names of ids 1, 211 and 262, November 2019.
SELECT DISTINCT dropoff_zone
FROM {{route_travel_time_ranks}}
WHERE pk_year = 2019 AND pk_month = 11 AND percentile_rank = 2
  AND pickup_zone IN (SELECT zone FROM taxi_zones WHERE locationid IN (1, 211, 262) AND zone IS NOT NULL)
