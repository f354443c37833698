-- Figures of the fact table and of both taxi reports.
SELECT 'build_fact_trips' AS model, service_type, 'all' AS period, 'trips' AS measure, CAST(count(*) AS DOUBLE) AS value
FROM {{build_fact_trips}} GROUP BY service_type
UNION ALL
SELECT 'quarterly_revenue_growth', service_type, year_quarter, 'change_percentage', CAST(change_percentage AS DOUBLE)
FROM {{quarterly_revenue_growth}}
UNION ALL
SELECT DISTINCT 'monthly_fare_percentiles', service_type, '2020/04', measure, CAST(value AS DOUBLE)
FROM (UNPIVOT {{monthly_fare_percentiles}} ON fare_percentiles_p90, fare_percentiles_p95, fare_percentiles_p97 INTO NAME measure VALUE value)
