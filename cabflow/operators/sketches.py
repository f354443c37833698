"""Fast approximate summaries: nearest-rank percentiles, distinct counts, frequent items.

All of them combine rows before anything is shuffled, so no group's rows meet in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond: Column | None = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def approx_percentiles(
    df: DataFrame, keys: Sequence[str], value: str, percentiles: Mapping[str, float], rows_name: str | None = None
) -> DataFrame:
    """One row per group with the nearest-rank value of ``value`` for each named percentile.

    The value returned holds the rank closest to p * (n - 1), without interpolation, so its rank
    error is below one position in groups of every size. Rows are counted per group and value
    before anything is shuffled; a group costs as many rows as it has different values.
    ``rows_name`` adds the group's row count (NULL values included). A group with no non-NULL
    value gets NULL percentiles.
    """
    keys = list(keys)
    counts = df.groupBy(*keys, F.col(value).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    known = F.when(F.col("_v").isNotNull(), F.col("_c")).otherwise(0)
    whole = Window.partitionBy(*keys)
    running = whole.orderBy(F.col("_v").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counts.withColumn("_n", F.sum(known).over(whole)).withColumn("_end", F.sum("_c").over(running))
    aggs = [F.sum("_c").cast("bigint").alias(rows_name)] if rows_name else []
    for name, p in percentiles.items():
        rank = F.round(F.lit(float(p)) * (F.col("_n") - 1))
        hit = F.col("_v").isNotNull() & (F.col("_end") - F.col("_c") <= rank) & (rank < F.col("_end"))
        aggs.append(F.min(F.when(hit, F.col("_v"))).alias(name))
    return placed.groupBy(*keys).agg(*aggs)


def approx_distinct(df: DataFrame, keys: Sequence[str], column: str, name: str, rsd: float = 0.01) -> DataFrame:
    """Approximate count of distinct non-NULL ``column`` values per group (HyperLogLog++)."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(column, rsd).cast("bigint").alias(name))


def frequent_items(df: DataFrame, keys: Sequence[str], item: str, min_share: float) -> DataFrame:
    """Items holding at least ``min_share`` of their group's rows, with counts.

    Columns: the keys, ``item``, ``trips`` (group rows) and ``est_trips`` (item rows).
    NULL items count as one item.
    """
    keys = list(keys)
    per_item = df.groupBy(*keys, item).agg(F.count(F.lit(1)).alias("est_trips"))
    per_group = per_item.groupBy(*keys).agg(F.sum("est_trips").cast("bigint").alias("trips"))
    # per_group is a shuffle output that AQE broadcasts at run time when it is small.
    joined = _null_safe_join(per_item, per_group, keys)
    return joined.where(F.col("est_trips") >= F.lit(min_share) * F.col("trips")).select(*keys, item, "trips", "est_trips")
