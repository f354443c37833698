-- For-hire trips and shared-ride share per pickup zone and month.
SELECT pk_year, pk_month, pickup_location_id, any_value(pickup_borough) AS pickup_borough, any_value(pickup_zone) AS pickup_zone,
       count(*) AS trips, count(*) FILTER (WHERE sr_flag = '1') AS shared_trips,
       CAST(count(*) FILTER (WHERE sr_flag = '1') AS DOUBLE) / count(*) AS shared_share
FROM {{build_fhv_zone_trips}} GROUP BY pk_year, pk_month, pickup_location_id
