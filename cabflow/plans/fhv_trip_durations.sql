-- Pickup month, route, zone names and signed whole-second duration of each kept FHV trip.
SELECT pk_year, pk_month, pickup_location_id, dropoff_location_id, pickup_zone, dropoff_zone,
       date_sub('second', pickup_datetime, dropoff_datetime) AS trip_duration
FROM {{build_fhv_zone_trips}}
