-- Trips and shared rides per dispatching base and month.
SELECT dispatching_base_num, CAST(year(pickup_datetime) AS BIGINT) AS pk_year, CAST(month(pickup_datetime) AS BIGINT) AS pk_month,
       count(*) AS trips, count(*) FILTER (WHERE sr_flag = '1') AS shared_trips
FROM {{stage_fhv_trips}} GROUP BY ALL
