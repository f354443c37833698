-- Revenue change against four rows earlier per service, pickups in 2019 and 2020.
SELECT service_type, CAST(pk_year AS VARCHAR) || '/Q' || CAST(pk_quarter AS VARCHAR) AS year_quarter,
       CASE WHEN previous <> 0 AND revenue IS NOT NULL
            THEN CAST((revenue - previous) * 100 AS DOUBLE) / CAST(previous AS DOUBLE) END AS change_percentage
FROM (
    SELECT *, lag(revenue, 4, 0) OVER (PARTITION BY service_type ORDER BY pk_year, pk_quarter) AS previous
    FROM {{quarterly_revenue_totals}}
    WHERE pk_year IN (2019, 2020)
)
