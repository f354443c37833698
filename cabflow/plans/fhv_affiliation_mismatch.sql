-- Trips, unaffiliated trips and trips naming a different base, per dispatching base.
SELECT dispatching_base_num, count(*) AS trips, count(*) FILTER (WHERE affiliated_base_number IS NULL) AS unaffiliated,
       count(*) FILTER (WHERE affiliated_base_number IS NOT NULL AND affiliated_base_number <> dispatching_base_num) AS mismatched
FROM {{stage_fhv_trips}} GROUP BY ALL
