-- Neighbouring pickup times of a raw feed, its period's bounds included, that lie more than six hours apart.
WITH periods(service_type, a, b) AS (
    VALUES ('Green', TIMESTAMP '2019-01-01', TIMESTAMP '2021-01-01'), ('Yellow', TIMESTAMP '2019-01-01', TIMESTAMP '2021-01-01'),
           ('FHV', TIMESTAMP '2019-01-01', TIMESTAMP '2020-01-01')
), pickups AS (
    SELECT 'Green' AS service_type, lpep_pickup_datetime AS moment FROM green_trips
    UNION ALL SELECT 'Yellow', CAST(tpep_pickup_datetime AS TIMESTAMP) FROM yellow_trips
    UNION ALL SELECT 'FHV', pickup_datetime FROM fhv_trips
), marks AS (
    SELECT service_type, moment FROM pickups JOIN periods USING (service_type) WHERE moment >= a AND moment < b
    UNION SELECT service_type, a FROM periods
    UNION SELECT service_type, b FROM periods
), pairs AS (
    SELECT service_type, moment AS gap_start, lead(moment) OVER (PARTITION BY service_type ORDER BY moment) AS gap_end FROM marks
)
SELECT *, CAST(floor(epoch(gap_end - gap_start)) AS BIGINT) AS gap_seconds FROM pairs WHERE gap_end - gap_start > INTERVAL 6 HOUR
