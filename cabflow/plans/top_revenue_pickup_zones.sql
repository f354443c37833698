-- The ten pickup zones with the highest revenue per service and month, ties kept.
SELECT * FROM (
    SELECT service_type, pk_year, pk_month, pickup_locationid, pickup_zone, revenue,
           rank() OVER (PARTITION BY service_type, pk_year, pk_month ORDER BY revenue DESC NULLS LAST) AS revenue_rank
    FROM {{trips_per_pickup_zone_month}}
) WHERE revenue_rank <= 10
