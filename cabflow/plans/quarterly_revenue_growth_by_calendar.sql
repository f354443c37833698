-- Each quarter's revenue against the same quarter one calendar year earlier.
WITH q AS {{quarterly_revenue_totals}}
SELECT q.service_type, CAST(q.pk_year AS VARCHAR) || '/Q' || CAST(q.pk_quarter AS VARCHAR) AS year_quarter,
       q.revenue, p.revenue AS previous_revenue,
       CASE WHEN p.revenue <> 0 AND q.revenue IS NOT NULL
            THEN CAST((q.revenue - p.revenue) * 100 AS DOUBLE) / CAST(p.revenue AS DOUBLE) END AS change_percentage
FROM q LEFT JOIN q p ON p.service_type = q.service_type AND p.pk_quarter = q.pk_quarter AND p.pk_year = q.pk_year - 1
