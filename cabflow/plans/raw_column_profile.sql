-- Rows, NULLs and exact distinct non-NULL values of every column of the four raw tables.
WITH z AS (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM taxi_zones) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
     g AS (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM green_trips) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
     y AS (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM yellow_trips) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
     f AS (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM fhv_trips) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))))
SELECT 'taxi_zones' AS table_name, column_name, count(*) AS rows, count(*) - count(v) AS null_values, count(DISTINCT v) AS distinct_values FROM z GROUP BY column_name
UNION ALL SELECT 'green_trips', column_name, count(*), count(*) - count(v), count(DISTINCT v) FROM g GROUP BY column_name
UNION ALL SELECT 'yellow_trips', column_name, count(*), count(*) - count(v), count(DISTINCT v) FROM y GROUP BY column_name
UNION ALL SELECT 'fhv_trips', column_name, count(*), count(*) - count(v), count(DISTINCT v) FROM f GROUP BY column_name
