-- Staged trips of both services, tagged, nothing filtered.
SELECT tripid, vendorid, 'Green' AS service_type, * EXCLUDE (tripid, vendorid) FROM {{stage_green_trips}}
UNION ALL
SELECT tripid, vendorid, 'Yellow' AS service_type, * EXCLUDE (tripid, vendorid) FROM {{stage_yellow_trips}}
