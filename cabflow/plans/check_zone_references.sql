-- Staged trip ends whose non-NULL location id is missing from the whole zone lookup.
WITH t AS {{tagged_taxi_trips}}
SELECT service_type, vendorid, pickup_datetime, 'pickup' AS trip_end, pickup_locationid AS location_id
FROM t WHERE pickup_locationid IS NOT NULL AND pickup_locationid NOT IN (SELECT locationid FROM taxi_zones)
UNION ALL
SELECT service_type, vendorid, pickup_datetime, 'dropoff', dropoff_locationid
FROM t WHERE dropoff_locationid IS NOT NULL AND dropoff_locationid NOT IN (SELECT locationid FROM taxi_zones)
