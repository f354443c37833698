-- Staged for-hire trips: typed and renamed, rows without a dispatching base dropped.
SELECT
    dispatching_base_num,
    CAST(pickup_datetime AS TIMESTAMP) AS pickup_datetime,
    CAST(dropoff_datetime AS TIMESTAMP) AS dropoff_datetime,
    CAST(pulocationid AS BIGINT) AS pickup_location_id,
    CAST(dolocationid AS BIGINT) AS dropoff_location_id,
    sr_flag,
    affiliated_base_number
FROM fhv_trips
WHERE dispatching_base_num IS NOT NULL
