-- The month's rounded fare percentiles per service, repeated on every qualifying trip.
SELECT s.service_type, s.fare_percentiles_p90, s.fare_percentiles_p95, s.fare_percentiles_p97
FROM {{monthly_fare_percentile_summary}} s, range(s.trips)
