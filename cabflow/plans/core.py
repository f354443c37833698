"""Core models: the zone dimension, tagged taxi trips, the taxi fact and FHV zone trips.

Both fact builders join the zone dimension twice, once per trip end. The dimension is
counted against ``BROADCAST_ROW_LIMIT`` and then broadcast, so the large trip side is
never shuffled for these joins; Spark reuses one broadcast for both roles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions import duration_seconds, extract_date_parts, replace_text
from cabflow.operators.relational import (
    bounded_broadcast,
    filter_known_zones,
    join_dropoff_zone,
    join_pickup_zone,
    tag_service,
    union_services,
)
from cabflow.schemas import FACT_TRIP_COLUMNS, FHV_ZONE_TRIP_COLUMNS, TAGGED_TAXI_COLUMNS, ZONE_COLUMNS

GREEN_LABEL = "Green"
YELLOW_LABEL = "Yellow"
FHV_LABEL = "FHV"


def build_zone_dimension(zones: DataFrame) -> DataFrame:
    """Zone dimension: integer id, ``Boro`` in the service zone replaced by ``Green``.

    Unknown zones are kept; borough and zone are unchanged.
    """
    return zones.select(
        F.col("locationid").cast("bigint").alias("locationid"),
        F.col("borough"),
        F.col("zone"),
        replace_text("service_zone", "Boro", "Green").alias("service_zone"),
    ).select(*ZONE_COLUMNS)


def tagged_taxi_trips(green_staged: DataFrame, yellow_staged: DataFrame) -> DataFrame:
    """Staged green and yellow trips in one relation with ``service_type``; nothing filtered."""
    return union_services(
        tag_service(green_staged, GREEN_LABEL).select(*TAGGED_TAXI_COLUMNS),
        tag_service(yellow_staged, YELLOW_LABEL).select(*TAGGED_TAXI_COLUMNS),
    )


def known_zone_side(zone_dim: DataFrame) -> DataFrame:
    """Known zones of the dimension, marked for broadcast when within the bound."""
    return bounded_broadcast(filter_known_zones(zone_dim).select("locationid", "borough", "zone", "service_zone"))


def attach_zones(trips: DataFrame, zone_dim: DataFrame, pickup_key: str, dropoff_key: str, columns=("borough", "zone")) -> DataFrame:
    """Inner-join both trip ends to known zones, adding ``pickup_*`` and ``dropoff_*`` columns."""
    side = known_zone_side(zone_dim)
    return join_dropoff_zone(join_pickup_zone(trips, side, pickup_key, columns), side, dropoff_key, columns)


def build_fact_trips(green_staged: DataFrame, yellow_staged: DataFrame, zone_dim: DataFrame) -> DataFrame:
    """Taxi trips of both services with both ends in a known zone; 26 columns.

    A trip id present in both services gives two rows: the union is not deduplicated.
    """
    tagged = tagged_taxi_trips(green_staged, yellow_staged)
    return attach_zones(tagged, zone_dim, "pickup_locationid", "dropoff_locationid").select(*FACT_TRIP_COLUMNS)


def build_fhv_zone_trips(fhv_staged: DataFrame, zone_dim: DataFrame) -> DataFrame:
    """FHV trips with pickup year and month and both ends in a known zone; 13 columns."""
    parts = extract_date_parts("pickup_datetime", ("year", "month"))
    dated = fhv_staged.withColumns({"pk_year": parts["year"], "pk_month": parts["month"]})
    return attach_zones(dated, zone_dim, "pickup_location_id", "dropoff_location_id").select(*FHV_ZONE_TRIP_COLUMNS)


def fhv_trip_durations(fhv_zone_trips: DataFrame) -> DataFrame:
    """Per kept FHV trip: pickup month, route, zone names and signed duration in seconds."""
    return fhv_zone_trips.select(
        "pk_year",
        "pk_month",
        "pickup_location_id",
        "dropoff_location_id",
        "pickup_zone",
        "dropoff_zone",
        duration_seconds("pickup_datetime", "dropoff_datetime").alias("trip_duration"),
    )
