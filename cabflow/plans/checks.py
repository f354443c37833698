"""The ten declared checks on staged green and yellow trips, and the reports built on them.

Per service: the trip id is unique and never NULL, both location ids exist in the whole
zone lookup (Unknown zones pass), and the payment code is in the accepted list. All are
``warn`` except the green drop-off zone relationship check, whose severity is ``error``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.operators.quality import (
    ERROR,
    WARN,
    Check,
    accepted_values_failures,
    check_accepted_values,
    check_not_null,
    check_relationships,
    check_unique,
    count_failures,
    flag_missing_parent_key,
    not_null_failures,
    with_status,
)
from cabflow.plans.core import GREEN_LABEL, YELLOW_LABEL

#: Payment codes the checks accept; 6 (voided) is decoded by staging but not accepted.
ACCEPTED_PAYMENT_TYPES = (0, 1, 2, 3, 4, 5)

#: Checks whose severity is ``error``; every other check warns.
ERROR_CHECKS = frozenset({"green_dropoff_locationid_relationships"})


def taxi_checks(
    green_staged: DataFrame,
    yellow_staged: DataFrame,
    zones: DataFrame,
    accepted: Sequence[int] = ACCEPTED_PAYMENT_TYPES,
) -> list[Check]:
    """The ten checks, green first, in declaration order."""
    checks = []
    for prefix, staged in (("green", green_staged), ("yellow", yellow_staged)):
        named = {
            f"{prefix}_tripid_unique": check_unique(staged, "tripid"),
            f"{prefix}_tripid_not_null": check_not_null(staged, "tripid"),
            f"{prefix}_pickup_locationid_relationships": check_relationships(staged, "pickup_locationid", zones, "locationid"),
            f"{prefix}_dropoff_locationid_relationships": check_relationships(staged, "dropoff_locationid", zones, "locationid"),
            f"{prefix}_payment_type_accepted_values": check_accepted_values(staged, "payment_type", accepted),
        }
        for name, violations in named.items():
            checks.append(Check(name, violations, ERROR if name in ERROR_CHECKS else WARN))
    return checks


def service_failures(prefix: str, staged: DataFrame, zones: DataFrame, accepted: Sequence[int] = ACCEPTED_PAYMENT_TYPES) -> DataFrame:
    """Failure counts of one service's five checks, in declaration order: check_name, failures.

    The four row-level checks are counted in a single aggregate over the staged rows (the
    zone references as flags from broadcast joins); only the uniqueness check needs its own
    shuffle, by trip id. Each check's count equals the row count of its ``taxi_checks``
    violations.
    """
    rows = staged.select("tripid", "pickup_locationid", "dropoff_locationid", "payment_type")
    for end in ("pickup", "dropoff"):
        rows = flag_missing_parent_key(rows, f"{end}_locationid", zones, "locationid", f"_{end}_missing")
    row_level = count_failures(
        rows,
        {
            f"{prefix}_tripid_not_null": not_null_failures("tripid"),
            f"{prefix}_pickup_locationid_relationships": F.count_if("_pickup_missing"),
            f"{prefix}_dropoff_locationid_relationships": F.count_if("_dropoff_missing"),
            f"{prefix}_payment_type_accepted_values": accepted_values_failures("payment_type", accepted),
        },
    )
    unique = count_failures(check_unique(staged, "tripid"), {f"{prefix}_tripid_unique": F.count(F.lit(1))})
    return unique.unionByName(row_level)


def taxi_quality_report(
    green_staged: DataFrame,
    yellow_staged: DataFrame,
    zones: DataFrame,
    accepted: Sequence[int] = ACCEPTED_PAYMENT_TYPES,
) -> DataFrame:
    """Ten rows, green first in declaration order: check_name, severity, failures, status."""
    counts = service_failures("green", green_staged, zones, accepted).unionByName(
        service_failures("yellow", yellow_staged, zones, accepted)
    )
    return graded(counts)


def graded(counts: DataFrame) -> DataFrame:
    """Add severity and status to failure counts: check_name, severity, failures, status."""
    severity = F.when(F.col("check_name").isin(sorted(ERROR_CHECKS)), F.lit(ERROR)).otherwise(F.lit(WARN))
    return with_status(counts.select("check_name", severity.alias("severity"), "failures"))


def batch_failures(tagged: DataFrame, zones: DataFrame, accepted: Sequence[int] = ACCEPTED_PAYMENT_TYPES) -> DataFrame:
    """What one batch of tagged taxi trips adds to the checks: check_name, value, failures.

    Rejected payment codes have a row each, with the code as ``value``, since a code counts once
    however many batches hold it. The other counts have no value and add up.
    """
    parts = []
    for prefix, service in (("green", GREEN_LABEL), ("yellow", YELLOW_LABEL)):
        staged = tagged.where(F.col("service_type") == service)
        codes = f"{prefix}_payment_type_accepted_values"
        counts = service_failures(prefix, staged, zones, accepted).where(F.col("check_name") != codes)
        parts.append(counts.select("check_name", F.lit(None).cast("string").alias("value"), "failures"))
        rejected = check_accepted_values(staged, "payment_type", accepted)
        parts.append(rejected.select(F.lit(codes).alias("check_name"), F.col("payment_type").cast("string").alias("value"), F.lit(1).cast("bigint").alias("failures")))
    return reduce(DataFrame.unionByName, parts)


def report_of_batches(failures: DataFrame) -> DataFrame:
    """The quality report over the ``batch_failures`` of all batches; without any, every check passes."""
    names = [
        f"{prefix}_{check}"
        for prefix in ("green", "yellow")
        for check in ("tripid_unique", "tripid_not_null", "pickup_locationid_relationships", "dropoff_locationid_relationships", "payment_type_accepted_values")
    ]
    counted = F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("failures"))), F.lit(0)) + F.count_distinct("value")
    totals = failures.groupBy("check_name").agg(counted.alias("failures"))
    every = failures.sparkSession.createDataFrame([(name,) for name in names], "check_name string")
    return graded(every.join(totals, "check_name", "left").withColumn("failures", F.coalesce("failures", F.lit(0))))


def _tagged_pair(green_staged: DataFrame, yellow_staged: DataFrame, fn) -> DataFrame:
    return fn(green_staged).select(F.lit(GREEN_LABEL).alias("service_type"), "*").unionByName(
        fn(yellow_staged).select(F.lit(YELLOW_LABEL).alias("service_type"), "*")
    )


def check_zone_references(green_staged: DataFrame, yellow_staged: DataFrame, zones: DataFrame) -> DataFrame:
    """One row per staged trip end whose non-NULL location id is missing from the lookup."""

    def ends(staged: DataFrame) -> DataFrame:
        out = None
        for end, column in (("pickup", "pickup_locationid"), ("dropoff", "dropoff_locationid")):
            part = check_relationships(staged, column, zones, "locationid").select(
                "vendorid", "pickup_datetime", F.lit(end).alias("trip_end"), F.col(column).alias("location_id")
            )
            out = part if out is None else out.unionByName(part)
        return out

    return _tagged_pair(green_staged, yellow_staged, ends)


def check_payment_type_accepted(
    green_staged: DataFrame, yellow_staged: DataFrame, accepted: Sequence[int] = ACCEPTED_PAYMENT_TYPES
) -> DataFrame:
    """Per service, staged payment codes outside ``accepted`` with the rows holding each."""
    return _tagged_pair(green_staged, yellow_staged, lambda s: check_accepted_values(s, "payment_type", accepted))


def duplicate_tripids(green_staged: DataFrame, yellow_staged: DataFrame) -> DataFrame:
    """Trip ids held by more than one staged trip across both services, with their counts."""
    both = green_staged.select("tripid").unionByName(yellow_staged.select("tripid"))
    return check_unique(both, "tripid")
