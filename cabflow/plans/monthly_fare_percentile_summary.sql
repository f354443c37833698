-- Rounded exact p90 / p95 / p97 fares of valid cash and card trips per service, April 2020.
SELECT service_type, trips, fare_percentiles_p90, fare_percentiles_p95, fare_percentiles_p97
FROM {{monthly_fare_percentiles_all_months}}
WHERE pk_year = 2020 AND pk_month = 4
