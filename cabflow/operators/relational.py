"""Relational building blocks: tagging, unions, filters, dedup, zone joins, ranks.

Design notes for large inputs:

* ``dedup_by_key`` shuffles every row once and sorts after the shuffle, where partitions are
  small enough for memory. Sorting before it as well, to drop repeats early, would spill whole
  scan tasks to disk and gain little when most keys are unique. Only for keys that may hold a large
  part of all rows is it worth that. Columns that a job doesn't read are pruned before the shuffle.
* Zone joins broadcast the lookup only after counting it against a bound
  (``bounded_broadcast``); above the bound the join is left to the planner, which picks
  a shuffle join and lets AQE split skewed partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Largest lookup that is broadcast to every executor. The zone lookup has a few hundred
#: rows; a lookup beyond this bound is joined with a shuffle instead.
BROADCAST_ROW_LIMIT = 1_000_000


def project_rename(df: DataFrame, columns: Mapping[str, Column | str]) -> DataFrame:
    """Select, order and name columns: ``{output name: input column or expression}``."""
    return df.select(*[(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in columns.items()])


def default_columns(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add (or replace) columns holding a constant typed value on every row."""
    return df.withColumns(dict(defaults))


def tag_service(df: DataFrame, label: str, column: str = "service_type") -> DataFrame:
    """Keep all columns and add a constant service label."""
    return df.withColumn(column, F.lit(label))


def union_services(*frames: DataFrame) -> DataFrame:
    """``UNION ALL`` by column name; duplicates are kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose ``column`` is NULL; empty text is kept."""
    return df.where(F.col(column).isNotNull())


def filter_positive(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows whose ``columns`` are all strictly above zero."""
    cond = None
    for c in columns:
        cond = (F.col(c) > 0) if cond is None else cond & (F.col(c) > 0)
    return df.where(cond)


def filter_in(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Membership in a literal list."""
    return df.where(F.col(column).isin(list(values)))


def filter_month(df: DataFrame, year: int, month: int, year_col: str = "pk_year", month_col: str = "pk_month") -> DataFrame:
    """Keep one pickup month."""
    return df.where((F.col(year_col) == year) & (F.col(month_col) == month))


def filter_known_zones(zones: DataFrame) -> DataFrame:
    """Zones whose borough is neither NULL nor ``Unknown``."""
    return zones.where(F.col("borough").isNotNull() & (F.col("borough") != "Unknown"))


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Above the bound the frame is returned
    unmarked so the planner chooses a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def join_zone(trips: DataFrame, zones: DataFrame, key: str, role: str, columns: Sequence[str] = ("borough", "zone"), how: str = "inner") -> DataFrame:
    """Equi-join of ``trips.key`` with ``zones.locationid``.

    Adds ``{role}_borough`` and ``{role}_zone`` (or the given zone columns); NULL and
    unmatched ids drop out, or have NULLs there with ``how="left"``. ``zones`` should already be marked for broadcast when small.
    """
    side = zones.select(
        F.col("locationid").alias(f"_{role}_locationid"),
        *[F.col(c).alias(f"{role}_{c}") for c in columns],
    )
    joined = trips.join(side, trips[key] == side[f"_{role}_locationid"], how)
    return joined.drop(f"_{role}_locationid")


def join_pickup_zone(trips: DataFrame, zones: DataFrame, key: str, columns: Sequence[str] = ("borough", "zone"), how: str = "inner") -> DataFrame:
    """Attach the zone of the trip's pickup end as ``pickup_*`` columns (see ``join_zone``)."""
    return join_zone(trips, zones, key, "pickup", columns, how)


def join_dropoff_zone(trips: DataFrame, zones: DataFrame, key: str, columns: Sequence[str] = ("borough", "zone"), how: str = "inner") -> DataFrame:
    """Attach the zone of the trip's drop-off end as ``dropoff_*`` columns (see ``join_zone``)."""
    return join_zone(trips, zones, key, "dropoff", columns, how)


def sum_by_quarter(df: DataFrame, keys: Sequence[str], ts: str, value: str, trips_name: str = "trips", sum_name: str = "revenue") -> DataFrame:
    """Rows and exact sum of ``value`` per ``keys``, year and quarter of ``ts``.

    NULL instants are left out; NULL values are skipped by the sum (a group of only
    NULLs sums to NULL). A partial aggregate runs before the shuffle.
    """
    dated = df.where(F.col(ts).isNotNull()).select(
        *keys,
        F.year(ts).cast("bigint").alias("pk_year"),
        F.quarter(ts).cast("bigint").alias("pk_quarter"),
        value,
    )
    return dated.groupBy(*keys, "pk_year", "pk_quarter").agg(
        F.count(F.lit(1)).alias(trips_name),
        F.sum(value).alias(sum_name),
    )


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The distinct combinations of ``columns``."""
    return df.select(*columns).distinct()


def sort_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Ascending total order by ``columns``, applied as the last step of a job."""
    return df.orderBy(*columns)


def dedup_by_key(df: DataFrame, keys: Sequence[str], pick: str, few_keys: bool = False, together: Sequence[str] = (), tasks: int | None = None) -> DataFrame:
    """One row per ``keys``: the row with the smallest value of column ``pick``.

    ``pick`` should differ between rows that differ (a digest of the row), so that reruns give the
    same rows. With ``few_keys`` each input partition is cut down to a row per key before the shuffle,
    so that a key with very many rows doesn't send them all to one task. Rows alike in the columns ``together``,
    which must follow from the keys, end in one task, so that writing them by such a column takes no second shuffle.
    ``tasks`` is the number of tasks to deal the rows to; without it the session's settings decide.
    """
    first = Window.partitionBy(*together, *keys).orderBy(pick)
    number = [tasks] if tasks else []
    spread = df if few_keys else df.repartition(*number, *(together or keys))
    return spread.withColumn("_nth", F.row_number().over(first)).where(F.col("_nth") == 1).select(*df.columns)


def dense_rank_desc(df: DataFrame, value: str, partition_by: Sequence[str], name: str = "rank") -> DataFrame:
    """Gapless rank by ``value`` descending within each partition; NULL ranks last."""
    w = Window.partitionBy(*partition_by).orderBy(F.col(value).desc_nulls_last())
    return df.withColumn(name, F.dense_rank().over(w).cast("bigint"))


def nth_ranked(df: DataFrame, value: str, partition_by: Sequence[str], n: int = 2, name: str = "rank") -> DataFrame:
    """Rows holding exactly dense rank ``n`` per partition, ties included."""
    return dense_rank_desc(df, value, partition_by, name).where(F.col(name) == n)


def top_k_with_ties(df: DataFrame, value: str, partition_by: Sequence[str], k: int, name: str = "rank") -> DataFrame:
    """Rows whose rank (1 + rows with a strictly greater value; NULL last) is at most ``k``."""
    w = Window.partitionBy(*partition_by).orderBy(F.col(value).desc_nulls_last())
    return df.withColumn(name, F.rank().over(w).cast("bigint")).where(F.col(name) <= k)


def lag_rows(df: DataFrame, value: str, partition_by: Sequence[str], order_by: Sequence[str], offset: int = 4, default=0, name: str = "previous") -> DataFrame:
    """The value ``offset`` rows earlier within the partition, ``default`` when there is none."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(name, F.lag(F.col(value), offset, default).over(w))
