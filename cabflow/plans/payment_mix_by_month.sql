-- Trips and revenue per service, month and payment description.
SELECT service_type, pk_year, pk_month, payment_type_description, count(*) AS trips, CAST(sum(total_amount) AS DECIMAL(38,9)) AS revenue
FROM {{tagged_monthly}} GROUP BY ALL
