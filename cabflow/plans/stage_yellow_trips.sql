-- Staged medallion trips from all-text columns: ids and codes convert only when they are
-- digits with optional surrounding spaces; trip_type 1 and ehail_fee 0 on every row.
SELECT * EXCLUDE (rn, row_digest) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY vendorid, pickup_datetime
        ORDER BY row_digest
    ) AS rn
    FROM (
        SELECT
            md5(concat_ws('-', coalesce(VendorID, '<null>'), coalesce(tpep_pickup_datetime, '<null>'))) AS tripid,
            CAST(VendorID AS BIGINT) AS vendorid,
            CASE WHEN regexp_full_match(RatecodeID, '\s*[0-9]+\s*') THEN TRY_CAST(trim(RatecodeID) AS BIGINT) END AS ratecodeid,
            CASE WHEN regexp_full_match(PULocationID, '\s*[0-9]+\s*') THEN TRY_CAST(trim(PULocationID) AS BIGINT) END AS pickup_locationid,
            CASE WHEN regexp_full_match(DOLocationID, '\s*[0-9]+\s*') THEN TRY_CAST(trim(DOLocationID) AS BIGINT) END AS dropoff_locationid,
            CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup_datetime,
            CAST(tpep_dropoff_datetime AS TIMESTAMP) AS dropoff_datetime,
            store_and_fwd_flag,
            CASE WHEN regexp_full_match(passenger_count, '\s*[0-9]+\s*') THEN TRY_CAST(trim(passenger_count) AS BIGINT) END AS passenger_count,
            CAST(trip_distance AS DECIMAL(38,9)) AS trip_distance,
            CAST(1 AS BIGINT) AS trip_type,
            CAST(fare_amount AS DECIMAL(38,9)) AS fare_amount,
            CAST(extra AS DECIMAL(38,9)) AS extra,
            CAST(mta_tax AS DECIMAL(38,9)) AS mta_tax,
            CAST(tip_amount AS DECIMAL(38,9)) AS tip_amount,
            CAST(tolls_amount AS DECIMAL(38,9)) AS tolls_amount,
            CAST(0 AS DECIMAL(38,9)) AS ehail_fee,
            CAST(improvement_surcharge AS DECIMAL(38,9)) AS improvement_surcharge,
            CAST(total_amount AS DECIMAL(38,9)) AS total_amount,
            coalesce(CASE WHEN regexp_full_match(payment_type, '\s*[0-9]+\s*') THEN TRY_CAST(trim(payment_type) AS BIGINT) END, 0) AS payment_type,
            CASE CASE WHEN regexp_full_match(payment_type, '\s*[0-9]+\s*') THEN TRY_CAST(trim(payment_type) AS BIGINT) END
                WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
                WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip'
                ELSE 'EMPTY' END AS payment_type_description,
            left(md5(concat_ws('-', coalesce(VendorID, '<null>'), coalesce(tpep_pickup_datetime, '<null>'), coalesce(tpep_dropoff_datetime, '<null>'),
                                    coalesce(passenger_count, '<null>'), coalesce(trip_distance, '<null>'), coalesce(RatecodeID, '<null>'),
                                    coalesce(store_and_fwd_flag, '<null>'), coalesce(PULocationID, '<null>'), coalesce(DOLocationID, '<null>'),
                                    coalesce(payment_type, '<null>'), coalesce(fare_amount, '<null>'), coalesce(extra, '<null>'),
                                    coalesce(mta_tax, '<null>'), coalesce(tip_amount, '<null>'), coalesce(tolls_amount, '<null>'),
                                    coalesce(improvement_surcharge, '<null>'), coalesce(total_amount, '<null>'))), 15) AS row_digest
        FROM yellow_trips
        WHERE VendorID IS NOT NULL
    )
) WHERE rn = 1
