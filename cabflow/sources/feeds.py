"""Scans of the raw trip feeds and the zone lookup, always with declared schemas.

A feed is read from a path (Parquet, or CSV with a header) or from a catalog table.
Declaring the schema means no inference pass over the data and a failure when a row
does not fit: CSV is read in ``FAILFAST`` mode, and Parquet files whose physical types
disagree with the declaration fail the scan.
"""

from __future__ import annotations

import csv
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.schemas import FHV_RAW, GREEN_RAW, YELLOW_RAW, ZONES_RAW

GREEN = "green_trips"
YELLOW = "yellow_trips"
FHV = "fhv_trips"
ZONES = "taxi_zones"


def feed_path(folder: str, table: str, fmt: str = "parquet") -> str:
    """Where ``table`` lives: ``<folder>/<table>.parquet`` or ``<folder>/<table>.csv``, or for
    ``fmt="table"`` the catalog name ``<folder>.<table>`` (``folder`` naming the database,
    or empty for the current one)."""
    if fmt == "table":
        return f"{folder}.{table}" if folder else table
    return os.path.join(folder, f"{table}.{fmt}")


def scan_declared(spark: SparkSession, source: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``source`` with ``schema``.

    ``fmt`` is ``parquet``, ``csv`` (headed, quoted, every text kept as text, so ``NA``
    and ``N/A`` are never NULL) or ``table`` (``source`` names a catalog table).
    """
    if fmt == "table":
        df = spark.table(source)
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True).option("mode", "FAILFAST").option("nullValue", "").option("quote", '"')
        return reader.csv(source)
    return reader.format(fmt).load(source)


def scan_green_trips(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Raw street-hail trips (``lpep_*`` times)."""
    return scan_declared(spark, source, GREEN_RAW, fmt)


def scan_yellow_trips(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Raw medallion trips, every column text."""
    return scan_declared(spark, source, YELLOW_RAW, fmt)


def scan_fhv_trips(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Raw for-hire-vehicle trips."""
    return scan_declared(spark, source, FHV_RAW, fmt)


def load_zone_lookup(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """The zone lookup with declared column types."""
    return scan_declared(spark, source, ZONES_RAW, fmt)


def seed_from_lines(lines: DataFrame, column_types: dict[str, str] | None = None, required: tuple[str, ...] = ()) -> DataFrame:
    """A headed, quoted CSV lookup delivered as rows of ``line_no`` and ``line``; see ``load_seed``.

    Line 1 names the columns. A record that has other than that many fields, or a value that does
    not convert to its declared type, fails the job, and so does an empty field of a column in
    ``required``. Only an empty field without quotes is NULL.
    """
    column_types = column_types or {}
    header = lines.orderBy("line_no").select("line").first()[0]
    names = next(csv.reader([header]))
    text = ", ".join(f"`{name}` string" for name in names)
    options = {"mode": "FAILFAST", "quote": '"', "escape": '"', "nullValue": "\u0000", "emptyValue": ""}
    first = lines.agg(F.min("line_no")).first()[0]
    fields = lines.where(F.col("line_no") > first).select(F.from_csv("line", text, options).alias("r"))

    def value(name: str) -> Column:
        kind = column_types.get(name, "string")
        found = F.col(f"r.`{name}`").cast(kind)
        return F.coalesce(found, F.raise_error(F.lit(f"{name} is missing")).cast(kind)) if name in required else found

    return fields.select(*[value(n).alias(n) for n in names])


def load_seed(spark: SparkSession, path: str, column_types: dict[str, str] | None = None) -> DataFrame:
    """A headed, quoted CSV lookup: every column text except those in ``column_types``.

    Text is kept as written, spaces included (``NA`` and ``N/A`` stay text, only an empty
    field is NULL);
    the listed columns convert strictly, so a value that does not convert fails the load.
    """
    column_types = column_types or {}
    reader = spark.read.option("header", True).option("mode", "FAILFAST").option("quote", '"').option("nullValue", "")
    raw = reader.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    return raw.select(*[F.col(c).cast(column_types[c]).alias(c) if c in column_types else F.col(c) for c in raw.columns])


class TripFeeds:
    """The three raw feeds and the zone lookup of one data folder."""

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt

    def path(self, table: str) -> str:
        return feed_path(self.folder, table, self.fmt)

    def green(self) -> DataFrame:
        return scan_green_trips(self.spark, self.path(GREEN), self.fmt)

    def yellow(self) -> DataFrame:
        return scan_yellow_trips(self.spark, self.path(YELLOW), self.fmt)

    def fhv(self) -> DataFrame:
        return scan_fhv_trips(self.spark, self.path(FHV), self.fmt)

    def zones(self) -> DataFrame:
        return load_zone_lookup(self.spark, self.path(ZONES), self.fmt)
