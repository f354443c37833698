"""Staged taxi trips stored by service and pickup month, and the reports made from them.

Staging reads every raw column to choose among repeated rows. Once its result is stored, a report
reads only the columns it needs, and only the months and the service that it is about.
"""

from __future__ import annotations

import hashlib
import inspect
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions import columns, extract_date_parts
from cabflow.plans import core, marts, staging
from cabflow.schemas import STAGED_TAXI_COLUMNS
from cabflow.sources.sinks import publish_table

PARTITIONS = ("service_type", "pk_year", "pk_month")


def store_staged_trips(tagged: DataFrame, target: str) -> DataFrame:
    """Store tagged taxi trips as table ``target``, replacing it in full; return it read back.

    Adds ``pk_year`` and ``pk_month``, both NULL for a NULL pickup. Rows are written by the tasks that
    hold them: stage them with ``by_month``, so that a month has few files.
    """
    parts = extract_date_parts("pickup_datetime", ("year", "month"))
    dated = tagged.withColumns({"pk_year": parts["year"], "pk_month": parts["month"]})
    return publish_table(dated, target, PARTITIONS)


def source_version(*feeds: DataFrame) -> str:
    """A digest of the files behind ``feeds`` (paths, sizes, times of change) and of the staging code.

    Reads no column of the feeds.
    """
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = reduce(DataFrame.unionAll, [feed.select(file.alias("file")).distinct() for feed in feeds])
    state = files.agg(F.count("*"), F.bit_xor("file")).first()
    code = inspect.getsource(staging) + inspect.getsource(columns)
    return hashlib.sha256(f"{tuple(state)} {code}".encode()).hexdigest()[:24]


def staged_service(stored: DataFrame, service: str) -> DataFrame:
    """The staged trips of one service, read from its partitions alone."""
    return stored.where(F.col("service_type") == service).select(*STAGED_TAXI_COLUMNS)


def refresh_taxi_reports(
    stored: DataFrame, zone_dim: DataFrame, target: str, years: Sequence[int] = (2019, 2020), year: int = 2020, month: int = 4
) -> DataFrame:
    """Build the fact table and both taxi reports from stored trips, each as a table under ``target``.

    Revenue growth covers ``years``, the fare percentiles one month. Returns the results' figures: model,
    service_type, period, measure and value. A service without rows in a model has no figure for it.
    """

    def services(trips: DataFrame) -> list[DataFrame]:
        return [staged_service(trips, label) for label in (core.GREEN_LABEL, core.YELLOW_LABEL)]

    in_month = stored.where((F.col("pk_year") == year) & (F.col("pk_month") == month))
    models = {
        "build_fact_trips": core.build_fact_trips(*services(stored), zone_dim),
        "quarterly_revenue_growth": marts.quarterly_revenue_growth(*services(stored.where(F.col("pk_year").isin(list(years)))), years),
        "monthly_fare_percentiles": marts.monthly_fare_percentiles(*services(in_month), year, month),
    }
    tables = {name: publish_table(model, f"{target}/{name}") for name, model in models.items()}
    trips = tables["build_fact_trips"].groupBy("service_type").agg(F.count("*").alias("value"))
    growth = tables["quarterly_revenue_growth"].withColumnRenamed("change_percentage", "value")
    fares = tables["monthly_fare_percentiles"].distinct()
    fares = fares.unpivot("service_type", list(marts.FARE_PERCENTILES), "measure", "value")
    figures = [
        ("build_fact_trips", trips, F.lit("all"), F.lit("trips")),
        ("quarterly_revenue_growth", growth, F.col("year_quarter"), F.lit("change_percentage")),
        ("monthly_fare_percentiles", fares, F.lit(f"{year:04d}/{month:02d}"), F.col("measure")),
    ]
    return reduce(
        DataFrame.unionAll,
        [
            rows.select(F.lit(model).alias("model"), "service_type", period.alias("period"), measure.alias("measure"), F.col("value").cast("double"))
            for model, rows, period, measure in figures
        ],
    )
