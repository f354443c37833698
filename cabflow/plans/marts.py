"""The three marts: quarterly revenue growth, monthly fare percentiles, slow drop-off zones.

* Revenue growth and fare percentiles read staging, not the fact table, so trips with
  unknown or unmatched zones count.
* Percentiles are exact (``operators.percentiles``) and rounded half away from zero on
  the exact decimal, never on a double.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions import (
    percent_change,
    pickup_in_month,
    pickup_in_years,
    round_half_up,
    year_quarter_label,
)
from cabflow.operators.percentiles import exact_percentiles, percentile_by, percentiles_over
from cabflow.operators.relational import (
    bounded_broadcast,
    dense_rank_desc,
    distinct_rows,
    filter_in,
    filter_positive,
    lag_rows,
    nth_ranked,
    sort_rows,
    sum_by_quarter,
)
from cabflow.plans.core import fhv_trip_durations, tagged_taxi_trips
from cabflow.schemas import DEC_SQL

FARE_PERCENTILES = {"fare_percentiles_p90": "0.90", "fare_percentiles_p95": "0.95", "fare_percentiles_p97": "0.97"}
VALID_PAYMENTS = ("Cash", "Credit card")


def quarterly_revenue(tagged: DataFrame, years: Sequence[int] | None = None) -> DataFrame:
    """Trips and exact revenue per service, pickup year and quarter (NULL pickups left out)."""
    if years is not None:
        tagged = tagged.where(pickup_in_years("pickup_datetime", years))
    totals = sum_by_quarter(tagged, ["service_type"], "pickup_datetime", "total_amount")
    return totals.withColumn("revenue", F.col("revenue").cast(DEC_SQL))


def quarterly_revenue_growth_from_totals(totals: DataFrame) -> DataFrame:
    """Growth against the revenue four rows earlier per service (by year, quarter).

    "Previous year" means four rows back, so a missing quarter shifts the comparison;
    with no such row the previous revenue is 0 and the change is NULL.
    """
    lagged = lag_rows(totals, "revenue", ["service_type"], ["pk_year", "pk_quarter"], offset=4, default=0, name="previous")
    ordered = lagged.select(
        "service_type",
        year_quarter_label("pk_year", "pk_quarter").alias("year_quarter"),
        percent_change("revenue", "previous").alias("change_percentage"),
        "pk_year",
        "pk_quarter",
    )
    return sort_rows(ordered, ["service_type", "pk_year", "pk_quarter"]).drop("pk_year", "pk_quarter")


def quarterly_revenue_growth(green_staged: DataFrame, yellow_staged: DataFrame, years: Sequence[int] = (2019, 2020)) -> DataFrame:
    """Year-over-year percent change of quarterly revenue per taxi service."""
    totals = quarterly_revenue(tagged_taxi_trips(green_staged, yellow_staged), years)
    return quarterly_revenue_growth_from_totals(totals)


def qualifying_fares(tagged: DataFrame) -> DataFrame:
    """Valid cash and card trips: positive fare and distance, filters after the dedup."""
    positive = filter_positive(tagged, ["fare_amount", "trip_distance"])
    return filter_in(positive, "payment_type_description", VALID_PAYMENTS)


def fare_percentile_summary(tagged: DataFrame, keys: Sequence[str], percentiles=FARE_PERCENTILES, trips_name: str = "trips") -> DataFrame:
    """Rounded exact fare percentiles of qualifying trips per group of ``keys``."""
    exact = exact_percentiles(qualifying_fares(tagged), keys, "fare_amount", percentiles, rows_name=trips_name)
    return exact.select(*keys, trips_name, *[round_half_up(name, 1).alias(name) for name in percentiles])


def monthly_fare_percentiles(green_staged: DataFrame, yellow_staged: DataFrame, year: int = 2020, month: int = 4, distinct: bool = False) -> DataFrame:
    """p90 / p95 / p97 fare per service for one month, repeated on every qualifying trip.

    With ``distinct=True`` returns the one-row-per-service summary with its trip count.
    The summary (one row per service) is joined back to the qualifying trips, so the
    month's trips are never gathered into one task; its size is checked and it is broadcast,
    so the trips are not shuffled by service either.
    """
    tagged = tagged_taxi_trips(green_staged, yellow_staged).where(pickup_in_month("pickup_datetime", year, month))
    if distinct:
        return fare_percentile_summary(tagged, ["service_type"]).select("service_type", "trips", *FARE_PERCENTILES)
    rows = qualifying_fares(tagged).select("service_type", "fare_amount")
    repeated = percentiles_over(rows, ["service_type"], "fare_amount", FARE_PERCENTILES, broadcast_limit=1_000)
    return repeated.select("service_type", *[round_half_up(name, 1).alias(name) for name in FARE_PERCENTILES])


def route_travel_time_p90(fhv_zone_trips: DataFrame, exact: bool = False) -> DataFrame:
    """Exact p90 of signed durations and trip count per pickup month and route.

    With ``exact=True`` the p90 stays ``decimal(38,9)`` (for ranking ties exactly);
    otherwise it is a double.
    """
    durations = fhv_trip_durations(fhv_zone_trips)
    keys = ["pk_year", "pk_month", "pickup_location_id", "dropoff_location_id", "pickup_zone", "dropoff_zone"]
    p90 = percentile_by(durations, keys, "trip_duration", "0.9", name="trip_duration_p90", rows_name="trips")
    if not exact:
        p90 = p90.withColumn("trip_duration_p90", F.col("trip_duration_p90").cast("double"))
    return p90.select(*keys, "trips", "trip_duration_p90")


def route_travel_time_ranks(route_p90: DataFrame) -> DataFrame:
    """Dense rank of routes by p90 descending within pickup zone name and month (NULL last)."""
    ranked = dense_rank_desc(route_p90, "trip_duration_p90", ["pk_year", "pk_month", "pickup_zone"], "percentile_rank")
    return ranked.select(
        "pk_year",
        "pk_month",
        "pickup_zone",
        "pickup_location_id",
        "dropoff_location_id",
        "dropoff_zone",
        F.col("trip_duration_p90").cast("double").alias("trip_duration_p90"),
        "percentile_rank",
    )


def zone_names_of(zone_dim: DataFrame, ids: Sequence[int]) -> DataFrame:
    """Distinct non-NULL zone names the lookup gives the ids."""
    return zone_dim.where(F.col("locationid").isin(list(ids)) & F.col("zone").isNotNull()).select(F.col("zone").alias("_name")).distinct()


def slow_dropoff_zones(
    fhv_zone_trips: DataFrame,
    zone_dim: DataFrame,
    year: int = 2019,
    month: int = 11,
    pickup_ids: Sequence[int] = (1, 211, 262),
    n: int = 2,
) -> DataFrame:
    """Distinct drop-off zones whose route p90 ranks ``n`` from any listed pickup zone name.

    Pickup zones match by name, so every id carrying a listed name counts. The month and
    name filters are applied before the percentile, which is safe because the route's
    ids determine its names.
    """
    names = bounded_broadcast(zone_names_of(zone_dim, pickup_ids))
    month_rows = fhv_zone_trips.where(pickup_in_month("pickup_datetime", year, month))
    month_rows = month_rows.join(names, month_rows["pickup_zone"] == names["_name"], "left_semi")
    ranked = nth_ranked(route_travel_time_p90(month_rows, exact=True), "trip_duration_p90", ["pk_year", "pk_month", "pickup_zone"], n, "percentile_rank")
    return distinct_rows(ranked, ["dropoff_zone"])


def nth_slowest_dropoff_zones(route_ranks: DataFrame, n: int = 2) -> DataFrame:
    """Per pickup zone name and month, the distinct drop-off zones of routes at dense rank ``n``."""
    return route_ranks.where(F.col("percentile_rank") == n).select("pk_year", "pk_month", "pickup_zone", "dropoff_zone").distinct()
