"""Publishing results: session views, stored tables and reading them back."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` under ``name`` for the rest of the session without storing it."""
    df.createOrReplaceTempView(name)
    return df


#: The record of a table's versions. ``at`` grows from version to version, ``layout`` is the schema as JSON.
VERSIONS = "at long, path string, layout string"


def last_version(spark: SparkSession, target: str) -> Row | None:
    """The record of the version of table ``target`` that was published last; None without any."""
    try:
        log = spark.read.schema(VERSIONS).parquet(f"{target}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return log.agg(F.max_by(F.struct("*"), "at").alias("last")).first().last


def _read_version(spark: SparkSession, version: Row) -> DataFrame:
    if version.layout is None:
        return spark.read.parquet(version.path)
    layout = T.StructType.fromJson(json.loads(version.layout))
    return spark.read.schema(layout).parquet(version.path).select(*layout.names)


def publish_table(df: DataFrame, target: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the current version of table ``target`` and return it read back.

    Every version has a folder of its own and is recorded only once it is complete. A write that
    stops half-way leaves the earlier version current, and DataFrames on it stay readable. Columns keep
    their order and types, those that the table is partitioned by included.
    """
    spark = df.sparkSession
    path = f"{target}/versions/{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).option("compression", "zstd").parquet(path)
    last = last_version(spark, target)
    # A clock that was set back must not make the earlier version the current one again.
    at = max(time.time_ns(), last.at + 1 if last else 0)
    version = Row(at=at, path=path, layout=df.schema.json())
    spark.range(1).select(*[F.lit(value).alias(name) for name, value in version.asDict().items()]).write.mode("append").parquet(f"{target}/log")
    return _read_version(spark, version)


def materialize_table(df: DataFrame, target: str, partition_by: Sequence[str] = ()) -> int:
    """Publish ``df`` in full as table ``target`` and return its row count, taken from the written files."""
    return publish_table(df, target, partition_by).count()


def current_table(spark: SparkSession, target: str) -> DataFrame:
    """The version of table ``target`` that was published last."""
    version = last_version(spark, target)
    if version is None:
        raise LookupError(f"no table was published under {target}")
    return _read_version(spark, version)


def scan_model(spark: SparkSession, target: str) -> DataFrame:
    """Read a model stored by ``materialize_table``."""
    return current_table(spark, target)


def overwrite_partitions(df: DataFrame, target: str, partition_by: Sequence[str], fmt: str = "parquet") -> None:
    """Replace only the partitions of ``target`` that ``df`` has rows for (dynamic overwrite)."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.mode("overwrite").format(fmt).partitionBy(*partition_by).save(target)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
