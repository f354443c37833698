-- Per pickup month, the routes ranked within the ten with most trips, ties kept.
SELECT * FROM (
    SELECT pk_year, pk_month, pickup_location_id, dropoff_location_id, trips,
           rank() OVER (PARTITION BY pk_year, pk_month ORDER BY trips DESC) AS route_rank
    FROM {{route_travel_time_p90}}
) WHERE route_rank <= 10
