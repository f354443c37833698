"""Approximate and sampled versions of the reports, for fast looks at large data.

Each job states its error bound in its docstring; the sketches behind them are in
``operators.sketches``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions import duration_seconds, pickup_quarter, pickup_year
from cabflow.operators.sketches import approx_percentiles, frequent_items
from cabflow.plans.marts import qualifying_fares
from cabflow.plans.reports import service_rows, with_pickup_month
from cabflow.schemas import DEC_SQL

APPROX_FARE_PERCENTILES = {"fare_p90": 0.90, "fare_p95": 0.95, "fare_p97": 0.97}


def approx_monthly_fare_percentiles(tagged: DataFrame) -> DataFrame:
    """Approximate p90 / p95 / p97 fare of valid cash and card trips per service and month.

    Each value is a fare of the group within 0.01 * n positions of ``p * (n - 1)`` for
    groups large enough for such a bound to exist; small groups get the nearest rank.
    ``trips`` is exact.
    """
    rows = qualifying_fares(with_pickup_month(tagged.where(F.col("pickup_datetime").isNotNull())))
    keys = ["service_type", "pk_year", "pk_month"]
    return approx_percentiles(rows, keys, "fare_amount", APPROX_FARE_PERCENTILES, rows_name="trips").select(
        *keys, "trips", *APPROX_FARE_PERCENTILES
    )


def approx_route_travel_time_p90(fhv_zone_trips: DataFrame) -> DataFrame:
    """Approximate p90 of signed whole-second durations per route and month; trips exact."""
    keys = ["pk_year", "pk_month", "pickup_location_id", "dropoff_location_id"]
    rows = fhv_zone_trips.select(*keys, duration_seconds("pickup_datetime", "dropoff_datetime").alias("trip_duration"))
    return approx_percentiles(rows, keys, "trip_duration", {"trip_duration_p90": 0.9}, rows_name="trips").select(
        *keys, "trips", "trip_duration_p90"
    )


def approx_distinct_bases_per_month(fhv_staged: DataFrame) -> DataFrame:
    """Exact trips and approximate distinct dispatching bases (within a few percent) per month."""
    return with_pickup_month(fhv_staged).groupBy("pk_year", "pk_month").agg(
        F.count(F.lit(1)).alias("trips"), F.approx_count_distinct("dispatching_base_num", 0.01).cast("bigint").alias("distinct_bases")
    )


def approx_top_pickup_zones(green_staged: DataFrame, yellow_staged: DataFrame, fhv_staged: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Pickup ids holding at least ``min_share`` of each service's trips in a month."""
    rows = service_rows(
        green_staged,
        yellow_staged,
        fhv_staged,
        {"pk_year": pickup_year("pickup_datetime"), "pk_month": F.month("pickup_datetime").cast("bigint"), "location_id": "location_id"},
    ).where(F.col("pk_year").isNotNull())
    return frequent_items(rows, ["service_type", "pk_year", "pk_month"], "location_id", min_share)


def sampled_quarterly_revenue(tagged: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Quarterly revenue and trips per service estimated from a sample of staged trips.

    A hash of vendor and pickup time picks the share ``fraction`` of the trips; sums are scaled
    by ``1 / fraction``. Staging groups by these two columns, so the choice is made on the raw
    rows and only the sampled ones are deduplicated. ``sampled_trips`` says how many trips the
    estimate rests on.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    position = F.pmod(F.xxhash64("vendorid", "pickup_datetime", F.lit(seed)), F.lit(1_000_000))
    sample = tagged.where(F.col("pickup_datetime").isNotNull() & (position < F.lit(fraction * 1_000_000)))
    dated = sample.withColumns({"pk_year": pickup_year("pickup_datetime"), "pk_quarter": pickup_quarter("pickup_datetime")})
    scale = F.lit(1.0 / fraction)
    return dated.groupBy("service_type", "pk_year", "pk_quarter").agg(
        F.count(F.lit(1)).alias("sampled_trips"),
        F.round(F.count(F.lit(1)) * scale).cast("bigint").alias("est_trips"),
        (F.sum("total_amount").cast("double") * scale).cast(DEC_SQL).alias("est_revenue"),
        F.lit(fraction).alias("fraction"),
    )

