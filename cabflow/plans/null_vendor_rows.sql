-- Raw rows and raw rows without a vendor per taxi service.
SELECT 'Green' AS service_type, count(*) AS raw_rows, count(*) FILTER (WHERE VendorID IS NULL) AS null_vendor_rows FROM green_trips
UNION ALL
SELECT 'Yellow', count(*), count(*) FILTER (WHERE VendorID IS NULL) FROM yellow_trips
