-- Raw yellow rows with at least one conversion problem, with the sorted list of problems.
SELECT * FROM (
    SELECT *, list_sort(list_filter([
        CASE WHEN (trip_distance IS NOT NULL AND TRY_CAST(trip_distance AS DECIMAL(38,9)) IS NULL)
               OR (fare_amount IS NOT NULL AND TRY_CAST(fare_amount AS DECIMAL(38,9)) IS NULL)
               OR (extra IS NOT NULL AND TRY_CAST(extra AS DECIMAL(38,9)) IS NULL)
               OR (mta_tax IS NOT NULL AND TRY_CAST(mta_tax AS DECIMAL(38,9)) IS NULL)
               OR (tip_amount IS NOT NULL AND TRY_CAST(tip_amount AS DECIMAL(38,9)) IS NULL)
               OR (tolls_amount IS NOT NULL AND TRY_CAST(tolls_amount AS DECIMAL(38,9)) IS NULL)
               OR (improvement_surcharge IS NOT NULL AND TRY_CAST(improvement_surcharge AS DECIMAL(38,9)) IS NULL)
               OR (total_amount IS NOT NULL AND TRY_CAST(total_amount AS DECIMAL(38,9)) IS NULL)
             THEN 'bad_amount' END,
        CASE WHEN (RatecodeID IS NOT NULL AND NOT regexp_full_match(RatecodeID, '\s*[0-9]+\s*'))
               OR (PULocationID IS NOT NULL AND NOT regexp_full_match(PULocationID, '\s*[0-9]+\s*'))
               OR (DOLocationID IS NOT NULL AND NOT regexp_full_match(DOLocationID, '\s*[0-9]+\s*'))
               OR (passenger_count IS NOT NULL AND NOT regexp_full_match(passenger_count, '\s*[0-9]+\s*'))
               OR (payment_type IS NOT NULL AND NOT regexp_full_match(payment_type, '\s*[0-9]+\s*'))
             THEN 'bad_code' END,
        CASE WHEN (tpep_pickup_datetime IS NOT NULL AND TRY_CAST(tpep_pickup_datetime AS TIMESTAMP) IS NULL)
               OR (tpep_dropoff_datetime IS NOT NULL AND TRY_CAST(tpep_dropoff_datetime AS TIMESTAMP) IS NULL)
             THEN 'bad_time' END,
        CASE WHEN VendorID IS NOT NULL AND TRY_CAST(VendorID AS BIGINT) IS NULL THEN 'bad_vendor' END
    ], lambda x: x IS NOT NULL)) AS reasons
    FROM yellow_trips
) WHERE len(reasons) > 0
