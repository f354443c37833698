-- Raw rows, staging groups, removed rows and groups with differing rows, per service and month.
WITH g AS (
    SELECT 'Green' AS service_type, CAST(VendorID AS BIGINT) AS v, lpep_pickup_datetime AS p, count(*) AS n, count(DISTINCT g) AS variants
    FROM (SELECT *, green_trips AS g FROM green_trips) WHERE VendorID IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'Yellow', CAST(VendorID AS BIGINT), CAST(tpep_pickup_datetime AS TIMESTAMP), count(*), count(DISTINCT y)
    FROM (SELECT *, yellow_trips AS y FROM yellow_trips) WHERE VendorID IS NOT NULL GROUP BY ALL
)
SELECT service_type, CAST(year(p) AS BIGINT) AS pk_year, CAST(month(p) AS BIGINT) AS pk_month,
       CAST(sum(n) AS BIGINT) AS raw_rows, count(*) AS staged_rows, CAST(sum(n) - count(*) AS BIGINT) AS removed,
       count(*) FILTER (WHERE variants > 1) AS conflicting_keys
FROM g GROUP BY ALL
