-- Revenue and trips per service, quarter and pickup borough.
SELECT service_type, pk_year, pk_quarter, pickup_borough, count(*) AS trips, CAST(sum(total_amount) AS DECIMAL(38,9)) AS revenue
FROM {{fact_monthly}} GROUP BY ALL
