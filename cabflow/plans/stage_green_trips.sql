-- Staged street-hail trips: lenient ids and codes (rounded half away from zero), strict
-- vendor, times and amounts; one row per (vendor, pickup), the one with
-- the smallest digest of its raw columns.
SELECT * EXCLUDE (rn, row_digest) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY vendorid, pickup_datetime
        ORDER BY row_digest
    ) AS rn
    FROM (
        SELECT
            md5(concat_ws('-', coalesce(CAST(VendorID AS VARCHAR), '<null>'),
                               coalesce(strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), '<null>'))) AS tripid,
            CAST(VendorID AS BIGINT) AS vendorid,
            TRY_CAST(round(RatecodeID) AS BIGINT) AS ratecodeid,
            TRY_CAST(PULocationID AS BIGINT) AS pickup_locationid,
            TRY_CAST(DOLocationID AS BIGINT) AS dropoff_locationid,
            CAST(lpep_pickup_datetime AS TIMESTAMP) AS pickup_datetime,
            CAST(lpep_dropoff_datetime AS TIMESTAMP) AS dropoff_datetime,
            store_and_fwd_flag,
            TRY_CAST(round(passenger_count) AS BIGINT) AS passenger_count,
            CAST(trip_distance AS DECIMAL(38,9)) AS trip_distance,
            TRY_CAST(round(trip_type) AS BIGINT) AS trip_type,
            CAST(fare_amount AS DECIMAL(38,9)) AS fare_amount,
            CAST(extra AS DECIMAL(38,9)) AS extra,
            CAST(mta_tax AS DECIMAL(38,9)) AS mta_tax,
            CAST(tip_amount AS DECIMAL(38,9)) AS tip_amount,
            CAST(tolls_amount AS DECIMAL(38,9)) AS tolls_amount,
            CAST(ehail_fee AS DECIMAL(38,9)) AS ehail_fee,
            CAST(improvement_surcharge AS DECIMAL(38,9)) AS improvement_surcharge,
            CAST(total_amount AS DECIMAL(38,9)) AS total_amount,
            coalesce(TRY_CAST(round(payment_type) AS BIGINT), 0) AS payment_type,
            CASE TRY_CAST(round(payment_type) AS BIGINT)
                WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
                WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip'
                ELSE 'EMPTY' END AS payment_type_description,
            left(md5(concat_ws('-', coalesce(CAST(VendorID AS VARCHAR), '<null>'), coalesce(strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), '<null>'), coalesce(strftime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'), '<null>'),
                                    coalesce(CAST(store_and_fwd_flag AS VARCHAR), '<null>'), coalesce(CAST(RatecodeID AS VARCHAR), '<null>'), coalesce(CAST(PULocationID AS VARCHAR), '<null>'),
                                    coalesce(CAST(DOLocationID AS VARCHAR), '<null>'), coalesce(CAST(passenger_count AS VARCHAR), '<null>'), coalesce(CAST(trip_distance AS VARCHAR), '<null>'),
                                    coalesce(CAST(fare_amount AS VARCHAR), '<null>'), coalesce(CAST(extra AS VARCHAR), '<null>'), coalesce(CAST(mta_tax AS VARCHAR), '<null>'),
                                    coalesce(CAST(tip_amount AS VARCHAR), '<null>'), coalesce(CAST(tolls_amount AS VARCHAR), '<null>'), coalesce(CAST(ehail_fee AS VARCHAR), '<null>'),
                                    coalesce(CAST(improvement_surcharge AS VARCHAR), '<null>'), coalesce(CAST(total_amount AS VARCHAR), '<null>'), coalesce(CAST(payment_type AS VARCHAR), '<null>'),
                                    coalesce(CAST(trip_type AS VARCHAR), '<null>'))), 15) AS row_digest
        FROM green_trips
        WHERE VendorID IS NOT NULL
    )
) WHERE rn = 1
