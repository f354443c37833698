-- Zones whose borough is neither NULL nor 'Unknown'.
SELECT * FROM {{build_zone_dimension}} WHERE borough IS NOT NULL AND borough <> 'Unknown'
