-- Each quarter of 2020 beside the same quarter of 2019, per service and pickup location id.
WITH sums AS (
    SELECT service_type, year(pickup_datetime) AS y, quarter(pickup_datetime) AS q, pickup_locationid,
           count(*) AS trips, coalesce(sum(total_amount), 0) AS revenue
    FROM {{tagged_taxi_trips}} WHERE year(pickup_datetime) IN (2019, 2020) GROUP BY ALL
), pairs AS (
    SELECT coalesce(a.service_type, b.service_type) AS service_type, coalesce(a.q, b.q) AS q,
           coalesce(a.pickup_locationid, b.pickup_locationid) AS pickup_locationid,
           coalesce(a.trips, 0) AS trips, coalesce(b.trips, 0) AS previous_trips,
           coalesce(a.revenue, 0) AS revenue, coalesce(b.revenue, 0) AS previous_revenue
    FROM (FROM sums WHERE y = 2020) a FULL JOIN (FROM sums WHERE y = 2019) b
      ON a.service_type = b.service_type AND a.q = b.q AND a.pickup_locationid IS NOT DISTINCT FROM b.pickup_locationid
), effects AS (
    SELECT *, CASE WHEN previous_trips = 0 THEN CAST(revenue AS DOUBLE)
                   ELSE (trips - previous_trips) * CAST(previous_revenue AS DOUBLE) / previous_trips END AS volume_effect
    FROM pairs
)
SELECT service_type, '2020/Q' || q AS year_quarter, pickup_locationid, trips, previous_trips, revenue, previous_revenue,
       volume_effect, CAST(revenue AS DOUBLE) - CAST(previous_revenue AS DOUBLE) - volume_effect AS average_effect
FROM effects
