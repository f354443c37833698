"""Exact, linearly interpolated percentiles computed on Spark.

The p-th percentile of a group's n non-NULL values is the value at 0-based position
``p * (n - 1)`` of the ascending list, interpolated linearly between its neighbours.
Spark's ``percentile`` aggregate works in doubles (the p90 of 3.00 and 3.50 comes back as
3.4499999999999997), so this operator computes the same quantity exactly in decimals:

1. count rows per (group, value) - a hash aggregate with a map-side partial phase, so a
   hot group collapses to its distinct values before the shuffle;
2. a running sum of those counts per group (a window over distinct values only, whose
   size is bounded by the value domain, never by the row count) gives the positions
   each distinct value occupies;
3. one aggregate per group picks the values at ``floor(pos)`` and ``ceil(pos)`` and
   interpolates in ``decimal(38,9)``.

The group's row count (NULL values included) and non-NULL count come out of the same pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.config import checkpoint_root
from cabflow.schemas import DEC_SQL


def _fraction_literal(p: float | str | Decimal):
    d = Decimal(str(p))
    if not (Decimal(0) <= d <= Decimal(1)):
        raise ValueError(f"percentile {p} is outside [0, 1]")
    return F.lit(d).cast("decimal(10,9)")


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: Mapping[str, float | str | Decimal],
    rows_name: str | None = None,
    values_name: str | None = None,
    weight: str | None = None,
) -> DataFrame:
    """One row per group of ``keys`` with each named percentile of ``value`` as ``decimal(38,9)``.

    ``rows_name`` adds the group's row count (NULL values included); ``values_name`` adds
    the count of non-NULL values. A group whose values are all NULL gets NULL percentiles.
    With ``weight``, each input row stands for that many rows (pre-aggregated counts).
    """
    keys = list(keys)
    v, c = "_pv", "_pc"
    n = F.sum(F.col(weight)) if weight else F.count(F.lit(1))
    counts = df.select(*keys, F.col(value).alias(v), *([F.col(weight)] if weight else [])).groupBy(*keys, v).agg(n.cast("bigint").alias(c))
    whole = Window.partitionBy(*keys)
    running = (
        Window.partitionBy(*keys)
        .orderBy(F.col(v).asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    placed = (
        counts.withColumn("_pn", F.coalesce(F.sum(F.when(F.col(v).isNotNull(), F.col(c))).over(whole), F.lit(0)))
        .withColumn("_pend", F.sum(c).over(running))
        .withColumn("_pstart", F.col("_pend") - F.col(c))
    )

    def position(p):
        return _fraction_literal(p) * (F.col("_pn") - 1)

    def value_at(pos):
        hit = F.col(v).isNotNull() & (F.col("_pstart") <= pos) & (pos < F.col("_pend"))
        return F.min(F.when(hit, F.col(v)))

    aggs = [F.max("_pn").alias("_pn")]
    if rows_name:
        aggs.append(F.sum(c).cast("bigint").alias(rows_name))
    for name, p in percentiles.items():
        pos = position(p)
        aggs.append(value_at(F.floor(pos)).alias(f"_lo_{name}"))
        aggs.append(value_at(F.ceil(pos)).alias(f"_hi_{name}"))
    grouped = placed.groupBy(*keys).agg(*aggs)

    out = [F.col(k) for k in keys]
    if rows_name:
        out.append(F.col(rows_name))
    if values_name:
        out.append(F.col("_pn").cast("bigint").alias(values_name))
    for name, p in percentiles.items():
        pos = position(p)
        frac = (pos - F.floor(pos)).cast("decimal(10,9)")
        lo = F.col(f"_lo_{name}").cast(DEC_SQL)
        hi = F.col(f"_hi_{name}").cast(DEC_SQL)
        step = (frac * (hi - lo).cast("decimal(28,9)")).cast(DEC_SQL)
        out.append((lo + step).cast(DEC_SQL).alias(name))
    return grouped.select(*out)


def attach_group_values(rows: DataFrame, summary: DataFrame, keys: Sequence[str], broadcast_limit: int | None = None) -> DataFrame:
    """Repeat each group's summary values on every row of the group (a window-free window).

    Keys match NULL-safely. With ``broadcast_limit`` the summary is checkpointed, which
    computes it once, and broadcast if it holds at most that many rows; the rows then stay
    where they are. Without it AQE may broadcast the summary at run time.
    """
    from cabflow.operators.relational import bounded_broadcast

    if broadcast_limit is not None:
        checkpoint_root(rows.sparkSession)
        summary = summary.checkpoint()

    renamed = summary.select(*[F.col(k).alias(f"_k_{k}") for k in keys], *[c for c in summary.columns if c not in keys])
    if broadcast_limit is not None:
        renamed = bounded_broadcast(renamed, broadcast_limit)
    cond = None
    for k in keys:
        term = rows[k].eqNullSafe(renamed[f"_k_{k}"])
        cond = term if cond is None else cond & term
    joined = rows.join(renamed, cond, "inner")
    return joined.drop(*[f"_k_{k}" for k in keys])


def percentile_by(df: DataFrame, keys: Sequence[str], value: str, p: float | str | Decimal, name: str = "percentile", rows_name: str | None = None) -> DataFrame:
    """One exact percentile of ``value`` per group of ``keys`` (see ``exact_percentiles``)."""
    return exact_percentiles(df, keys, value, {name: p}, rows_name=rows_name)


def percentiles_over(df: DataFrame, keys: Sequence[str], value: str, percentiles: Mapping[str, float | str | Decimal], broadcast_limit: int | None = None) -> DataFrame:
    """Every row of ``df`` with its group's exact percentiles of ``value`` added as columns.

    The same result as a percentile over a window partitioned by ``keys``, computed as a
    per-group summary joined back to the rows: no group's rows are ever gathered in one
    task. The summary is a shuffle output, so AQE measures it at run time and broadcasts
    it when it is small; ``broadcast_limit`` adds an explicit (eager) size check instead.
    """
    summary = exact_percentiles(df, keys, value, percentiles)
    return attach_group_values(df, summary, keys, broadcast_limit=broadcast_limit)
