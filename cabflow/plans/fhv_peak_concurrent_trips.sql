-- Running number of trips under way per base and month; its first highest instant.
WITH trips AS (
    SELECT DISTINCT * FROM {{stage_fhv_trips}} WHERE dropoff_datetime > pickup_datetime
), months AS (
    SELECT dispatching_base_num AS base, pickup_datetime AS p, dropoff_datetime AS d,
           CAST(unnest(generate_series(date_trunc('month', p), date_trunc('month', d - INTERVAL 1 MICROSECOND), INTERVAL 1 MONTH)) AS TIMESTAMP) AS m
    FROM trips
), events AS (
    SELECT base, m, greatest(p, m) AS moment, 1 AS change, 1 AS trips FROM months
    UNION ALL
    SELECT base, m, d, -1, 0 FROM months WHERE d < m + INTERVAL 1 MONTH
), instants AS (
    SELECT base, m, moment, sum(change) AS change, sum(trips) AS trips FROM events GROUP BY ALL
), levels AS (
    SELECT *, sum(change) OVER (PARTITION BY base, m ORDER BY moment) AS level FROM instants
)
SELECT base AS dispatching_base_num, CAST(year(m) AS BIGINT) AS year, CAST(month(m) AS BIGINT) AS month, CAST(sum(trips) AS BIGINT) AS trips,
       CAST(max(level) AS BIGINT) AS peak_trips, arg_min(moment, {l: -level, a: moment}) AS peak_start
FROM levels GROUP BY base, m
