-- Rounded exact p90 / p95 / p97 fares of valid cash and card trips per service and month.
-- The interpolation is written out in decimals so that values such as 33.65 round exactly.
WITH q AS (
    SELECT service_type, CAST(year(pickup_datetime) AS BIGINT) AS pk_year, CAST(month(pickup_datetime) AS BIGINT) AS pk_month,
           CAST(fare_amount AS DECIMAL(38,9)) AS v,
           row_number() OVER (PARTITION BY service_type, year(pickup_datetime), month(pickup_datetime) ORDER BY fare_amount) - 1 AS r,
           count(*) OVER (PARTITION BY service_type, year(pickup_datetime), month(pickup_datetime)) - 1 AS m
    FROM {{tagged_taxi_trips}}
    WHERE pickup_datetime IS NOT NULL
      AND fare_amount > 0 AND trip_distance > 0 AND payment_type_description IN ('Cash', 'Credit card')
), e AS (
    SELECT service_type, pk_year, pk_month, count(*) AS trips,
           min(v) FILTER (WHERE r = floor(0.90 * m)) AS lo90, min(v) FILTER (WHERE r = ceil(0.90 * m)) AS hi90, any_value(0.90 * m - floor(0.90 * m)) AS f90,
           min(v) FILTER (WHERE r = floor(0.95 * m)) AS lo95, min(v) FILTER (WHERE r = ceil(0.95 * m)) AS hi95, any_value(0.95 * m - floor(0.95 * m)) AS f95,
           min(v) FILTER (WHERE r = floor(0.97 * m)) AS lo97, min(v) FILTER (WHERE r = ceil(0.97 * m)) AS hi97, any_value(0.97 * m - floor(0.97 * m)) AS f97
    FROM q GROUP BY ALL
)
SELECT service_type, pk_year, pk_month, trips,
       CAST(round(lo90 + CAST(hi90 - lo90 AS DECIMAL(18,9)) * CAST(f90 AS DECIMAL(18,9)), 1) AS DOUBLE) AS fare_percentiles_p90,
       CAST(round(lo95 + CAST(hi95 - lo95 AS DECIMAL(18,9)) * CAST(f95 AS DECIMAL(18,9)), 1) AS DOUBLE) AS fare_percentiles_p95,
       CAST(round(lo97 + CAST(hi97 - lo97 AS DECIMAL(18,9)) * CAST(f97 AS DECIMAL(18,9)), 1) AS DOUBLE) AS fare_percentiles_p97
FROM e
