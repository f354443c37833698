-- Trip ids held by more than one staged trip across both services.
SELECT tripid, count(*) AS occurrences
FROM {{tagged_taxi_trips}}
WHERE tripid IS NOT NULL
GROUP BY tripid HAVING count(*) > 1
