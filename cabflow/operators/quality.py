"""Data-quality checks over whole tables, and a report that gives each check a status.

Each ``check_*`` returns the violating rows (or values with counts): empty means pass.
``failure_count`` turns a check's violations into one number. The report runs a list of
named checks, one row per check with its severity and a status of ``pass``, ``warn`` or
``error``; ``raise_on_error`` lets a caller stop a build on an ``error`` status while
``warn`` results are only reported.

The checks are ordinary aggregates and anti joins: the zone lookup in the relationship check
is small and broadcast after a size check, so the trip side is never shuffled for it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.operators.relational import bounded_broadcast

PASS, WARN, ERROR = "pass", "warn", "error"

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


class QualityCheckError(RuntimeError):
    """Raised when a check with severity ``error`` finds violations."""

    def __init__(self, failed: Sequence[str]):
        super().__init__("data checks failed with status error: " + ", ".join(failed))
        self.failed = list(failed)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` held by more than one row, with ``occurrences``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_relationships(df: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Rows whose non-NULL ``column`` equals no ``field`` value of ``parent``."""
    keys = bounded_broadcast(parent.select(F.col(field).alias("_parent_key")).distinct())
    return df.where(F.col(column).isNotNull()).join(keys, F.col(column) == keys["_parent_key"], "left_anti")


def check_accepted_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Non-NULL values of ``column`` outside ``values``, with the number of rows holding each."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def flag_missing_parent_key(df: DataFrame, column: str, parent: DataFrame, field: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: ``column`` is non-NULL and equals no ``field`` value of ``parent``.

    The same test as ``check_relationships``, kept as a column so several checks can be
    counted in one pass. The parent's distinct keys are broadcast when within the bound, so
    ``df`` keeps its partitioning and row count.
    """
    key = f"_ref_{flag}"
    keys = bounded_broadcast(parent.select(F.col(field).alias(key)).distinct())
    joined = df.join(keys, df[column] == keys[key], "left")
    return joined.withColumn(flag, F.col(column).isNotNull() & F.col(key).isNull()).drop(key)


def not_null_failures(column: str) -> Column:
    """Aggregate: rows whose ``column`` is NULL (the failure count of ``check_not_null``)."""
    return F.count_if(F.col(column).isNull())


def accepted_values_failures(column: str, values: Iterable) -> Column:
    """Aggregate: distinct non-NULL values outside ``values`` (the failure count of ``check_accepted_values``)."""
    c = F.col(column)
    return F.count_distinct(F.when(c.isNotNull() & ~c.isin(list(values)), c))


def count_failures(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Evaluate several failure-count aggregates in one pass over ``df``.

    Returns one row per measure, in the given order: ``check_name`` and ``failures``.
    """
    names = list(measures)
    totals = df.agg(*[measures[n].cast("bigint").alias(n) for n in names])
    return totals.unpivot([], names, "check_name", "failures")


@dataclass(frozen=True)
class Check:
    """A named check: ``violations`` is the check's result, ``severity`` ``warn`` or ``error``.

    Its failure count is the number of rows of ``violations``: violating rows for a
    row-level check, distinct offending values for a grouped one.
    """

    name: str
    violations: DataFrame
    severity: str = WARN


def failure_count(check: Check) -> DataFrame:
    """One row: the check's name, severity and number of violations."""
    return check.violations.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(check.name).alias("check_name"), F.lit(check.severity).alias("severity"), "failures"
    )


def with_status(counts: DataFrame) -> DataFrame:
    """Add ``status``: ``pass`` when there are no failures, else the check's severity."""
    return counts.select(
        "check_name",
        "severity",
        F.col("failures").cast("bigint").alias("failures"),
        F.when(F.coalesce(F.col("failures"), F.lit(0)) == 0, F.lit(PASS)).otherwise(F.col("severity")).alias("status"),
    )


def quality_report(checks: Sequence[Check]) -> DataFrame:
    """One row per check in the given order: name, severity, failures and status."""
    out = None
    for c in checks:
        part = failure_count(c)
        out = part if out is None else out.unionByName(part)
    return with_status(out)


def raise_on_error(report_rows: Sequence) -> None:
    """Raise ``QualityCheckError`` when any collected report row has status ``error``."""
    failed = [r["check_name"] for r in report_rows if r["status"] == ERROR]
    if failed:
        raise QualityCheckError(failed)


def empty_report(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], REPORT_SCHEMA)
