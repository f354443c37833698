"""A travel-time model for for-hire trips, learned with aggregates and joins only.

The model predicts a trip's duration from its pickup zone, drop-off zone, pickup hour
and day of week. It is a hierarchy of shrunken means: the global mean, then the mean per
pickup zone, per route (pickup and drop-off zone) and per route and time slot (hour of
day and weekday), each level pulled towards its parent in proportion to how few
training trips it has::

    estimate(level) = (sum(level) + k * estimate(parent)) / (count(level) + k)

Training is one aggregation per level over the training months (map-side combined, so
the busiest route never lands whole in one task) and scoring is a chain of equi-joins
from the scored trips to the level tables. Training rows are trips with a plausible
duration (over 0 seconds and at most ``max_seconds``); scored rows keep every duration so
the error reflects real data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions import duration_seconds

#: Prior weight of a level's parent, in trips.
SHRINKAGE_TRIPS = 20.0

#: Longest duration used for training: three hours.
MAX_TRAIN_SECONDS = 3 * 3600

ROUTE = ["pickup_location_id", "dropoff_location_id"]
SLOT = ["pickup_hour", "pickup_weekday"]


def trip_features(fhv_zone_trips: DataFrame) -> DataFrame:
    """Trips with route, pickup hour (0-23), weekday (1 Sunday - 7 Saturday) and duration."""
    return fhv_zone_trips.where(F.col("pickup_datetime").isNotNull()).select(
        "pickup_datetime",
        *ROUTE,
        F.hour("pickup_datetime").alias("pickup_hour"),
        F.dayofweek("pickup_datetime").alias("pickup_weekday"),
        duration_seconds("pickup_datetime", "dropoff_datetime").cast("double").alias("trip_duration"),
    )


def _level(train: DataFrame, keys: list[str], name: str) -> DataFrame:
    return train.groupBy(*keys).agg(F.sum("trip_duration").alias(f"_{name}_sum"), F.count(F.lit(1)).alias(f"_{name}_n"))


def _shrink(df: DataFrame, level: str, name: str, parent: str, k: float) -> DataFrame:
    s, n = F.coalesce(F.col(f"_{level}_sum"), F.lit(0.0)), F.coalesce(F.col(f"_{level}_n"), F.lit(0))
    return df.withColumn(name, (s + F.lit(k) * F.col(parent)) / (n + F.lit(k)))


def fit_and_score(features: DataFrame, train_from: str, score_from: str, score_until: str, k: float = SHRINKAGE_TRIPS, max_seconds: int = MAX_TRAIN_SECONDS) -> DataFrame:
    """Train on pickups in ``[train_from, score_from)``; score pickups in ``[score_from, score_until)``.

    Returns the scored trips with ``predicted_duration`` and ``trained_trips`` (training
    trips of the route and slot).
    """
    ts = F.col("pickup_datetime")

    def between(start: str, end: str):
        return (ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz"))

    train = features.where(between(train_from, score_from))
    train = train.where((F.col("trip_duration") > 0) & (F.col("trip_duration") <= max_seconds))
    scored = features.where(between(score_from, score_until))

    # The global mean is one number; it is computed first and used as a literal.
    global_mean = train.agg(F.avg("trip_duration")).first()[0]
    zone = _level(train, ["pickup_location_id"], "zone")
    route = _level(train, ROUTE, "route")
    slot = _level(train, ROUTE + SLOT, "slot")

    out = scored.withColumn("global_mean", F.lit(global_mean).cast("double"))
    out = out.join(zone, ["pickup_location_id"], "left")
    out = _shrink(out, "zone", "zone_mean", "global_mean", k)
    out = out.join(route, ROUTE, "left")
    out = _shrink(out, "route", "route_mean", "zone_mean", k)
    out = out.join(slot, ROUTE + SLOT, "left")
    out = _shrink(out, "slot", "predicted_duration", "route_mean", k)
    return out.select(
        "pickup_datetime",
        *ROUTE,
        *SLOT,
        "trip_duration",
        "predicted_duration",
        F.col("global_mean").alias("baseline_duration"),
        F.coalesce(F.col("_slot_n"), F.lit(0)).cast("bigint").alias("trained_trips"),
    )


def model_metrics(scored: DataFrame) -> DataFrame:
    """Held-out error of the model against the global-mean baseline.

    Measured on every scored trip with both times, clock errors included. One row: scored trips, mean absolute error, root
    mean squared error, the same errors of always predicting the training mean, and the
    share of trips whose route and slot were seen in training.
    """
    rows = scored.where(F.col("trip_duration").isNotNull())
    err = F.col("predicted_duration") - F.col("trip_duration")
    base = F.col("baseline_duration") - F.col("trip_duration")
    return rows.agg(
        F.count(F.lit(1)).alias("scored_trips"),
        F.avg(F.abs(err)).alias("mae_seconds"),
        F.sqrt(F.avg(err * err)).alias("rmse_seconds"),
        F.avg(F.abs(base)).alias("baseline_mae_seconds"),
        F.sqrt(F.avg(base * base)).alias("baseline_rmse_seconds"),
        F.avg(F.when(F.col("trained_trips") > 0, 1.0).otherwise(0.0)).alias("seen_share"),
    )
