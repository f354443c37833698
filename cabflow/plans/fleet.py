"""How many for-hire vehicles were under way at once, when one last reached a zone, and where a trip feed has gaps.

All follow events through time. Sorting all events of one base, zone or service would need a single task, so
time is cut into slots: each is summed up by itself, and only one row a slot is put in order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions import duration_seconds, hour_start, pickup_month, pickup_year
from cabflow.operators.relational import bounded_broadcast, filter_known_zones


def peak_concurrent_trips(fhv_staged: DataFrame) -> DataFrame:
    """Per dispatching base and month: trips under way, the most at one instant, and when that was first so.

    A trip lasts from its pickup up to but excluding its drop-off and counts in every month it touches.
    Repeated rows count as one trip; rows without both times in that order are left out. A base's month
    is followed hour by hour: each hour gives its own highest level and its net change, and the
    level at its start is the sum of the changes before it.
    """
    moment = F.expr("interval 1 microsecond")
    trips = fhv_staged.where("dropoff_datetime > pickup_datetime").distinct()
    first, last = F.trunc("pickup_datetime", "month"), F.trunc(F.col("dropoff_datetime") - moment, "month")
    months = trips.select(
        "dispatching_base_num", "pickup_datetime", "dropoff_datetime", F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month")
    )
    start = F.greatest("pickup_datetime", F.col("month").cast("timestamp_ntz"))
    ends = F.col("dropoff_datetime") < F.add_months("month", 1).cast("timestamp_ntz")
    started = F.struct(start.alias("at"), F.lit(1).alias("change"), F.lit(1).alias("trips"))
    ended = F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("trips"))
    events = months.select("dispatching_base_num", "month", F.explode(F.when(ends, F.array(started, ended)).otherwise(F.array(started))).alias("e"))
    base = ["dispatching_base_num", "month"]
    instants = events.groupBy(*base, "e.at").agg(F.sum("e.change").alias("change"), F.sum("e.trips").alias("trips"))
    hourly = instants.withColumn("hour", hour_start("at"))
    level = F.sum("change").over(Window.partitionBy(*base, "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    hours = hourly.withColumn("level", level).groupBy(*base, "hour").agg(
        F.sum("change").alias("change"),
        F.sum("trips").alias("trips"),
        F.min(F.struct((-F.col("level")).alias("below"), "at")).alias("peak"),
    )
    before = F.sum("change").over(Window.partitionBy(*base).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    peak = F.struct((F.col("peak.below") - F.coalesce(before, F.lit(0))).alias("below"), F.col("peak.at").alias("at"))
    per_month = hours.select(*base, "trips", peak.alias("peak")).groupBy(*base).agg(F.sum("trips").alias("trips"), F.min("peak").alias("peak"))
    return per_month.select(
        "dispatching_base_num",
        pickup_year("month").alias("year"),
        pickup_month("month").alias("month"),
        "trips",
        (-F.col("peak.below")).alias("peak_trips"),
        F.col("peak.at").alias("peak_start"),
    )


def time_since_last_dropoff(fhv_staged: DataFrame, zone_dim: DataFrame) -> DataFrame:
    """For each for-hire pickup in a known zone, the latest drop-off there at or before it and the seconds since.

    Repeated rows each keep a row. Rows without both times, or whose drop-off is not after their own pickup,
    give no drop-off. A zone is cut into hours, and each hour starts with the last drop-off before it.
    """
    zones = bounded_broadcast(filter_known_zones(zone_dim).select(F.col("locationid").alias("zone")))
    trips = fhv_staged.withColumn("zone", F.col("pickup_location_id")).where("pickup_datetime is not null")
    pickups = trips.join(zones, "zone", "left_semi").select(
        "zone", hour_start("pickup_datetime").alias("hour"), F.col("pickup_datetime").alias("at"), F.lit(True).alias("pickup"), "dispatching_base_num"
    )
    reached = fhv_staged.where("dropoff_datetime > pickup_datetime").select(F.col("dropoff_location_id").alias("zone"), F.col("dropoff_datetime").alias("at"))
    reached = reached.join(zones, "zone", "left_semi").distinct().withColumn("hour", hour_start("at"))
    latest = reached.select("zone", "hour", "at").unionAll(pickups.select("zone", "hour", F.lit(None).cast("timestamp_ntz")))
    latest = latest.groupBy("zone", "hour").agg(F.max("at").alias("at"))
    before = F.max("at").over(Window.partitionBy("zone").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    carried = latest.select("zone", "hour", before.alias("at")).where("at is not null")
    no_base = F.lit(None).cast("string")
    events = pickups.unionAll(reached.unionByName(carried).select("zone", "hour", "at", F.lit(False), no_base))
    so_far = Window.partitionBy("zone", "hour").orderBy("at", "pickup").rowsBetween(Window.unboundedPreceding, 0)
    found = events.withColumn("last_dropoff", F.max(F.when(~F.col("pickup"), F.col("at"))).over(so_far)).where("pickup")
    return found.select(
        "dispatching_base_num",
        F.col("at").alias("pickup_datetime"),
        F.col("zone").alias("pickup_location_id"),
        "last_dropoff",
        duration_seconds("last_dropoff", "at").alias("seconds_since"),
    )


def pickup_gaps(pickups: DataFrame, periods: dict[str, tuple[str, str]], longest_seconds: int = 6 * 3600) -> DataFrame:
    """Stretches of more than ``longest_seconds`` without a pickup, within each service's expected period.

    ``pickups`` has the columns service_type and pickup_datetime; ``periods`` gives each service's start and
    excluded end, which bound a gap like pickups do. Pickups outside, or without a time, are ignored.
    Slots are as long as the longest silence allowed, so a gap never lies within one: the first and
    the last pickup of every slot say all.
    """
    spark = pickups.sparkSession
    bounds = spark.createDataFrame([(s, *p) for s, p in periods.items()], "service_type string, start string, end string")
    bounds = bounds.select("service_type", *[F.col(c).cast("timestamp_ntz").alias(c) for c in ("start", "end")])
    # One row a service.
    inside = pickups.join(F.broadcast(bounds), "service_type").where("pickup_datetime >= start and pickup_datetime < end")
    edges = bounds.select("service_type", F.explode(F.array("start", "end")).alias("pickup_datetime"), "start", "end")
    slot = F.floor(duration_seconds("start", "pickup_datetime") / F.lit(longest_seconds)).alias("slot")
    slots = inside.select("service_type", "pickup_datetime", "start", "end").unionAll(edges).groupBy("service_type", slot)
    slots = slots.agg(F.min("pickup_datetime").alias("gap_end"), F.max("pickup_datetime").alias("last"))
    before = F.lag("last").over(Window.partitionBy("service_type").orderBy("slot"))
    gaps = slots.withColumn("gap_start", before).where(F.col("gap_end") - F.col("gap_start") > F.expr(f"interval {longest_seconds} seconds"))
    return gaps.select("service_type", "gap_start", "gap_end", duration_seconds("gap_start", "gap_end").alias("gap_seconds"))


def raw_pickups(feeds: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """The pickup times of raw feeds: ``feeds`` maps a service to its feed and the name of its pickup column."""
    rows = [
        feed.select(F.lit(service).alias("service_type"), F.col(pickup).cast("timestamp_ntz").alias("pickup_datetime"))
        for service, (feed, pickup) in feeds.items()
    ]
    return reduce(DataFrame.unionAll, rows)
