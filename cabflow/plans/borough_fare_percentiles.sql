-- Exact median and p90 fare of valid trips per service, month and pickup borough.
SELECT service_type, pk_year, pk_month, pickup_borough, count(*) AS trips,
       CAST(quantile_cont(CAST(fare_amount AS DECIMAL(38,9)), 0.5) AS DOUBLE) AS fare_p50,
       CAST(quantile_cont(CAST(fare_amount AS DECIMAL(38,9)), 0.9) AS DOUBLE) AS fare_p90
FROM {{fact_monthly}}
WHERE fare_amount > 0 AND trip_distance > 0 AND payment_type_description IN ('Cash', 'Credit card')
GROUP BY ALL
