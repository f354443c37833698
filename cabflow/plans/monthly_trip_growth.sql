-- Trips per service and month against the same month one year earlier.
WITH m AS (
    SELECT service_type, CAST(year(pickup_datetime) AS BIGINT) AS pk_year, CAST(month(pickup_datetime) AS BIGINT) AS pk_month, count(*) AS trips
    FROM {{staged_service_rows}} WHERE pickup_datetime IS NOT NULL GROUP BY ALL
)
SELECT m.service_type, m.pk_year, m.pk_month, m.trips, p.trips AS prev_year_trips,
       CASE WHEN p.trips <> 0 THEN CAST((m.trips - p.trips) * 100 AS DOUBLE) / p.trips END AS change_percentage
FROM m LEFT JOIN m p ON p.service_type = m.service_type AND p.pk_month = m.pk_month AND p.pk_year = m.pk_year - 1
