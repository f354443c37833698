"""The full refresh: build every model from the raw feeds in dependency order, with checks.

Staging and the zone dimension are written first, then the ten data checks run on the
written staging tables. A check with status ``error`` marks the model it tests as failed;
every model that reads a failed model, directly or through others, is skipped and its
earlier output is left as it was. Every other model is written in full, replacing its
earlier output, from the tables written before it in the same run, so the raw feeds are
read and staged once.

Each model is a deterministic function of the raw feeds (staging's dedup survivor does not
depend on partitioning), so running the build again, also after a stop part-way, leaves
the same outputs.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cabflow.operators.quality import ERROR
from cabflow.plans import checks, core, marts, staging
from cabflow.schemas import FHV_ZONE_TRIP_COLUMNS
from cabflow.sources.feeds import TripFeeds
from cabflow.sources.sinks import materialize_table, scan_model

BUILD_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)

#: Which staging model each check prefix tests.
CHECKED_MODELS = {"green": "stage_green_trips", "yellow": "stage_yellow_trips"}


@dataclass(frozen=True)
class Model:
    """A model: its name, the models it reads, how to build it from them, its partitioning."""

    name: str
    reads: tuple[str, ...]
    build: Callable[..., DataFrame]
    partition_by: tuple[str, ...] = ()
    columns: tuple[str, ...] = ()


def _models(feeds: TripFeeds) -> list[Model]:
    return [
        Model("stage_green_trips", (), lambda: staging.stage_green_trips(feeds.green())),
        Model("stage_yellow_trips", (), lambda: staging.stage_yellow_trips(feeds.yellow())),
        Model("stage_fhv_trips", (), lambda: staging.stage_fhv_trips(feeds.fhv())),
        Model("build_zone_dimension", (), lambda: core.build_zone_dimension(feeds.zones())),
        Model("build_fact_trips", ("stage_green_trips", "stage_yellow_trips", "build_zone_dimension"), core.build_fact_trips),
        Model(
            "build_fhv_zone_trips",
            ("stage_fhv_trips", "build_zone_dimension"),
            core.build_fhv_zone_trips,
            partition_by=("pk_year", "pk_month"),
            columns=tuple(FHV_ZONE_TRIP_COLUMNS),
        ),
        Model("quarterly_revenue_growth", ("stage_green_trips", "stage_yellow_trips"), marts.quarterly_revenue_growth),
        Model("monthly_fare_percentiles", ("stage_green_trips", "stage_yellow_trips"), marts.monthly_fare_percentiles),
        Model("slow_dropoff_zones", ("build_fhv_zone_trips", "build_zone_dimension"), marts.slow_dropoff_zones),
    ]


def _upstream(models: dict[str, Model], name: str) -> set[str]:
    seen: set[str] = set()
    stack = list(models[name].reads)
    while stack:
        m = stack.pop()
        if m not in seen:
            seen.add(m)
            stack.extend(models[m].reads)
    return seen


def full_refresh_build(spark: SparkSession, feeds: TripFeeds, target: str) -> tuple[DataFrame, DataFrame]:
    """Build every model under ``target/<model>``; return (build result, check report).

    The build result has one row per model: ``model``, ``status`` (``written`` or
    ``skipped``) and ``row_count`` (rows written, NULL when skipped).
    """
    models = {m.name: m for m in _models(feeds)}
    results: list[tuple[str, str, int | None]] = []
    failed: set[str] = set()
    report = None

    def path(name: str) -> str:
        return os.path.join(target, name)

    def read(name: str) -> DataFrame:
        df = scan_model(spark, path(name))
        cols = models[name].columns
        return df.select(*cols) if cols else df

    for name, model in models.items():
        if model.reads and (_upstream(models, name) | {name}) & failed:
            results.append((name, "skipped", None))
            continue
        df = model.build(*[read(r) for r in model.reads])
        results.append((name, "written", materialize_table(df, path(name), model.partition_by)))
        if name == "stage_yellow_trips":
            report = checks.taxi_quality_report(read("stage_green_trips"), read("stage_yellow_trips"), feeds.zones())
            rows = report.collect()
            for row in rows:
                if row["status"] == ERROR:
                    failed.add(CHECKED_MODELS[row["check_name"].split("_", 1)[0]])
            report = spark.createDataFrame(rows, report.schema)
    return spark.createDataFrame(results, BUILD_SCHEMA), report
