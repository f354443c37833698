-- Trips and revenue per service, month and known pickup zone.
SELECT service_type, pk_year, pk_month, pickup_locationid, any_value(pickup_borough) AS pickup_borough, any_value(pickup_zone) AS pickup_zone,
       count(*) AS trips, CAST(sum(total_amount) AS DECIMAL(38,9)) AS revenue
FROM {{fact_monthly}} GROUP BY service_type, pk_year, pk_month, pickup_locationid
