"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and component, the smallest node reachable, for every node of ``links`` (a, b).

    Alternates two steps until nothing changes: every node tells its larger neighbours of the
    smallest node it sees, then its smaller ones. Each step keeps one row a link at most, the
    number of steps grows with the logarithm of the longest path, and all are joins and groupings.
    A link from a node to itself adds that node.
    """
    ordered = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    every = stored(ordered.distinct(), "links")
    current = every.where("high <> low")
    state = None
    while True:
        both = current.select(F.col("high").alias("u"), F.col("low").alias("v")).unionAll(current.select("low", "high"))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(smallest, "u").where("v > u").select(F.col("v").alias("high"), F.col("m").alias("low")).distinct()
        least = larger.groupBy("high").agg(F.min("low").alias("m"))
        joined = larger.join(least, "high")
        current = stored(
            joined.select("high", F.col("m").alias("low")).unionAll(joined.where("low > m").select("low", "m")).distinct(), "links"
        )
        before, state = state, tuple(current.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            break
    nodes = every.select(F.explode(F.array("high", "low")).alias("node")).distinct()
    found = current.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
