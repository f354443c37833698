-- Zone names given to more than one location id, with the ascending ids.
SELECT zone, list_sort(list(CAST(locationid AS BIGINT))) AS location_ids
FROM taxi_zones WHERE zone IS NOT NULL GROUP BY zone HAVING count(*) > 1
