-- Staged rows of all three services with service, pickup time and pickup location id.
SELECT service_type, pickup_datetime, pickup_locationid AS location_id FROM {{tagged_taxi_trips}}
UNION ALL
SELECT 'FHV', pickup_datetime, pickup_location_id FROM {{stage_fhv_trips}}
