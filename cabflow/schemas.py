"""Declared schemas of the raw feeds and column lists of the staged and derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

DEC = T.DecimalType(38, 9)
DEC_SQL = "decimal(38,9)"

#: Street-hail ("green") feed as published: typed columns, local meter times.
GREEN_RAW = T.StructType(
    [
        T.StructField("VendorID", T.LongType()),
        T.StructField("lpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("lpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("ehail_fee", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("payment_type", T.DoubleType()),
        T.StructField("trip_type", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
    ]
)

#: Medallion ("yellow") feed: every column is text, as read from delimited files.
YELLOW_RAW_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
]
YELLOW_RAW = T.StructType([T.StructField(c, T.StringType()) for c in YELLOW_RAW_COLUMNS])

#: For-hire-vehicle feed as published.
FHV_RAW = T.StructType(
    [
        T.StructField("dispatching_base_num", T.StringType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("pulocationid", T.LongType()),
        T.StructField("dolocationid", T.LongType()),
        T.StructField("sr_flag", T.StringType()),
        T.StructField("affiliated_base_number", T.StringType()),
    ]
)

#: Zone lookup with its declared column types.
ZONES_RAW = T.StructType(
    [
        T.StructField("locationid", T.LongType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

#: The 21 columns of a staged taxi trip, in order.
STAGED_TAXI_COLUMNS = [
    "tripid",
    "vendorid",
    "ratecodeid",
    "pickup_locationid",
    "dropoff_locationid",
    "pickup_datetime",
    "dropoff_datetime",
    "store_and_fwd_flag",
    "passenger_count",
    "trip_distance",
    "trip_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
    "payment_type",
    "payment_type_description",
]

#: Staged trips of both services in one relation: service_type follows vendorid.
TAGGED_TAXI_COLUMNS = ["tripid", "vendorid", "service_type"] + STAGED_TAXI_COLUMNS[2:]

#: Zone-joined taxi trips (fact table).
FACT_TRIP_COLUMNS = [
    "tripid",
    "vendorid",
    "service_type",
    "ratecodeid",
    "pickup_locationid",
    "pickup_borough",
    "pickup_zone",
    "dropoff_locationid",
    "dropoff_borough",
    "dropoff_zone",
] + STAGED_TAXI_COLUMNS[5:]

STAGED_FHV_COLUMNS = [
    "dispatching_base_num",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "sr_flag",
    "affiliated_base_number",
]

FHV_ZONE_TRIP_COLUMNS = [
    "dispatching_base_num",
    "pickup_datetime",
    "dropoff_datetime",
    "pk_year",
    "pk_month",
    "sr_flag",
    "affiliated_base_number",
    "pickup_location_id",
    "dropoff_location_id",
    "pickup_borough",
    "pickup_zone",
    "dropoff_borough",
    "dropoff_zone",
]

ZONE_COLUMNS = ["locationid", "borough", "zone", "service_zone"]
