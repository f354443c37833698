-- Staged payment codes outside 0-5 per service, with row counts.
SELECT service_type, payment_type, count(*) AS rows
FROM {{tagged_taxi_trips}}
WHERE payment_type IS NOT NULL AND payment_type NOT IN (0, 1, 2, 3, 4, 5)
GROUP BY ALL
