"""The zones as a network: which are central to it, and which trips a new zone lookup changes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.config import checkpoint_root
from cabflow.operators.relational import bounded_broadcast, filter_known_zones
from cabflow.schemas import FACT_TRIP_COLUMNS

#: Importance left out at most, as a share of the whole.
PRECISION = 1e-12


def zone_importance(fhv_zone_trips: DataFrame, zone_dim: DataFrame, follow: float = 0.85) -> DataFrame:
    """How central each known zone is to the for-hire trips: the share of time spent there by a traveller
    who follows a trip at random with chance ``follow``, and else, or where no trip departs, starts anew anywhere.

    That share is proportional to the visits, on all chains of trips, of one traveller starting in each
    zone. Each step below doubles the length of the chains that are counted, so a few are enough. Past the
    first count of trips per route, the work depends on the number of zones alone.
    """
    spark = zone_dim.sparkSession
    checkpoint_root(spark)  # ``checkpoint`` needs the folder to be set
    zones = filter_known_zones(zone_dim).select("locationid", "borough", "zone")
    routes = fhv_zone_trips.groupBy(F.col("pickup_location_id").alias("a"), F.col("dropoff_location_id").alias("b")).agg(F.count("*").alias("trips"))
    departing = F.sum("trips").over(Window.partitionBy("a"))
    chains = routes.select("a", "b", (follow * F.col("trips") / departing).alias("chance")).checkpoint()
    visits = zones.select(F.col("locationid").alias("a"), F.lit(1.0).alias("visits"))
    doublings = math.ceil(math.log2(math.log(PRECISION) / math.log(follow)))
    for step in range(doublings):
        arriving = visits.join(chains, "a").select(F.col("b").alias("a"), (F.col("visits") * F.col("chance")).alias("visits"))
        visits = visits.unionAll(arriving).groupBy("a").agg(F.sum("visits").alias("visits")).checkpoint()
        if step < doublings - 1:
            onward = chains.select(F.col("a").alias("via"), F.col("b").alias("end"), F.col("chance").alias("next"))
            # The chains are few, but joining them is the work: left alone, Spark would give it to one task.
            spread = chains.repartition(spark.sparkContext.defaultParallelism, "a")
            longer = spread.join(bounded_broadcast(onward), F.col("b") == F.col("via")).groupBy("a", F.col("end").alias("b"))
            chains = longer.agg(F.sum(F.col("chance") * F.col("next")).alias("chance")).checkpoint()
    share = F.col("visits") / F.sum("visits").over(Window.partitionBy())
    return zones.join(visits.select(F.col("a").alias("locationid"), share.alias("importance")), "locationid")


def fact_changes(tagged: DataFrame, old_zones: DataFrame, new_zones: DataFrame) -> DataFrame:
    """The rows of the taxi fact table that differ once ``new_zones`` takes the place of ``old_zones``.

    ``change`` is inserted, deleted or changed; the other columns are those of the new row, or of the old one
    if it was deleted. Both versions come from the same staged trips and can differ by their zones alone, so
    one pass over the trips beside both lookups finds the changes and neither version is built. A location
    id that ``new_zones`` holds twice raises ValueError.
    """
    repeated = new_zones.groupBy("locationid").count().where("count > 1").orderBy("locationid").first()
    if repeated:
        raise ValueError(f"the new zone lookup holds location {repeated.locationid} {repeated['count']} times")

    def names(zones: DataFrame, version: str) -> DataFrame:
        return filter_known_zones(zones).select("locationid", F.struct("borough", "zone").alias(version))

    both = bounded_broadcast(names(old_zones, "old").join(names(new_zones, "new"), "locationid", "full"))
    found = tagged
    for role in ("pickup", "dropoff"):
        side = both.select(F.col("locationid").alias(f"{role}_locationid"), F.struct("old", "new").alias(role))
        found = found.join(side, f"{role}_locationid")
    before, after = (F.col(f"pickup.{v}").isNotNull() & F.col(f"dropoff.{v}").isNotNull() for v in ("old", "new"))
    same = F.col("pickup.old").eqNullSafe(F.col("pickup.new")) & F.col("dropoff.old").eqNullSafe(F.col("dropoff.new"))
    change = F.when(after & ~before, "inserted").when(before & ~after, "deleted").when(before & after & ~same, "changed")
    found = found.withColumn("change", change).where("change is not null")
    current = {
        f"{role}_{name}": F.when(F.col("change") == "deleted", F.col(f"{role}.old.{name}")).otherwise(F.col(f"{role}.new.{name}"))
        for role in ("pickup", "dropoff")
        for name in ("borough", "zone")
    }
    return found.withColumns(current).select("change", *FACT_TRIP_COLUMNS)
