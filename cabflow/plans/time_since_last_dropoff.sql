-- The latest drop-off in the zone of each pickup in a known zone, at or before it.
WITH pickups AS (
    SELECT dispatching_base_num, pickup_datetime, pickup_location_id FROM {{stage_fhv_trips}}
    WHERE pickup_datetime IS NOT NULL AND pickup_location_id IN (SELECT locationid FROM taxi_zones WHERE borough IS NOT NULL AND borough <> 'Unknown')
), dropoffs AS (
    SELECT DISTINCT dropoff_location_id AS zone, dropoff_datetime AS moment FROM {{stage_fhv_trips}} WHERE dropoff_datetime > pickup_datetime
)
SELECT p.dispatching_base_num, p.pickup_datetime, p.pickup_location_id, d.moment AS last_dropoff,
       CAST(floor(epoch_us(p.pickup_datetime) / 1e6 - epoch_us(d.moment) / 1e6) AS BIGINT) AS seconds_since
FROM pickups p ASOF LEFT JOIN dropoffs d ON p.pickup_location_id = d.zone AND p.pickup_datetime >= d.moment
