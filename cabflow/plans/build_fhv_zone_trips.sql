-- For-hire trips with pickup year and month and both ends in a known zone.
SELECT f.dispatching_base_num, f.pickup_datetime, f.dropoff_datetime,
       CAST(year(f.pickup_datetime) AS BIGINT) AS pk_year, CAST(month(f.pickup_datetime) AS BIGINT) AS pk_month,
       f.sr_flag, f.affiliated_base_number, f.pickup_location_id, f.dropoff_location_id,
       pz.borough AS pickup_borough, pz.zone AS pickup_zone, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone
FROM {{stage_fhv_trips}} f
JOIN {{known_zones}} pz ON f.pickup_location_id = pz.locationid
JOIN {{known_zones}} dz ON f.dropoff_location_id = dz.locationid
