-- Trips with a negative total and their amount per service and month.
SELECT service_type, pk_year, pk_month, count(*) AS refunds, CAST(sum(total_amount) AS DECIMAL(38,9)) AS refund_amount
FROM {{tagged_monthly}} WHERE total_amount < 0 GROUP BY ALL
