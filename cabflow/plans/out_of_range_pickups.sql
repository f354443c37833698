-- Raw rows whose pickup is NULL or outside the service's expected period, by pickup year.
WITH t AS (
    SELECT 'Green' AS service_type, lpep_pickup_datetime AS p FROM green_trips
    WHERE lpep_pickup_datetime IS NULL OR lpep_pickup_datetime < TIMESTAMP '2019-01-01' OR lpep_pickup_datetime >= TIMESTAMP '2021-01-01'
    UNION ALL
    SELECT 'Yellow', CAST(tpep_pickup_datetime AS TIMESTAMP) FROM yellow_trips
    WHERE tpep_pickup_datetime IS NULL OR CAST(tpep_pickup_datetime AS TIMESTAMP) < TIMESTAMP '2019-01-01' OR CAST(tpep_pickup_datetime AS TIMESTAMP) >= TIMESTAMP '2021-01-01'
    UNION ALL
    SELECT 'FHV', pickup_datetime FROM fhv_trips
    WHERE pickup_datetime IS NULL OR pickup_datetime < TIMESTAMP '2019-01-01' OR pickup_datetime >= TIMESTAMP '2020-01-01'
)
SELECT service_type, CAST(year(p) AS BIGINT) AS pk_year, count(*) AS rows FROM t GROUP BY ALL
