"""Staging: clean, type, key and deduplicate the raw trip feeds.

Taxi staging (green and yellow) drops rows with no vendor, converts every column in one
projection, then keeps one row per (vendor, pickup instant). Ids and codes convert
leniently (NULL when they do not convert); the vendor, both times, the distance and the
amounts convert strictly, so a malformed value fails the job (ANSI casts). The casts run
before the dedup, so the dedup key is the converted vendor and pickup time and the time
filters of later jobs can be pushed below the dedup shuffle. The survivor is the row with the
smallest digest of its raw columns: every job picks the same row, yet converts and shuffles
only the columns that it reads.

For-hire staging only types and renames; it neither deduplicates nor filters by date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.functions import (
    cast_decimal,
    cast_int,
    cast_timestamp,
    coalesce_default,
    payment_type_description,
    safe_cast_int,
    surrogate_key,
    timestamp_text,
)
from cabflow.operators.relational import dedup_by_key, filter_not_null, project_rename
from cabflow.schemas import DEC_SQL, STAGED_FHV_COLUMNS, STAGED_TAXI_COLUMNS

TAXI_KEY = ["vendorid", "pickup_datetime"]
ROW_DIGEST = "row_digest"
#: Trips that a task sorts to find repeated ones; 100,000 take about 40 MB of memory. Up to ``DIRECT_TASKS`` of them,
#: a scan writes its rows straight to the shuffle's files; for more, it has to gather them in memory first.
TRIPS_PER_TASK, MOST_TRIPS_PER_TASK = 100_000, 1_000_000
MIN_TASKS, DIRECT_TASKS = 8, 200
AMOUNT_COLUMNS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount"]
LENIENT_CODE_COLUMNS = ["RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "payment_type"]


def _raw_text(df: DataFrame, name: str) -> Column:
    """Text of a raw column as the feed holds it; typed times render as ``yyyy-MM-dd HH:mm:ss``."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        return F.col(name)
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return timestamp_text(name)
    return F.col(name).cast("string")


def typed_taxi_columns(raw: DataFrame, pickup: str, dropoff: str, has_trip_type: bool, has_ehail_fee: bool) -> list[Column]:
    """The staged columns as expressions over one raw taxi row, but for the trip id and payment description."""
    types = {f.name: f.dataType for f in raw.schema.fields}

    def lenient(name: str) -> Column:
        return safe_cast_int(name, types[name])

    columns = {
        "vendorid": cast_int("VendorID"),
        "ratecodeid": lenient("RatecodeID"),
        "pickup_locationid": lenient("PULocationID"),
        "dropoff_locationid": lenient("DOLocationID"),
        "pickup_datetime": cast_timestamp(pickup),
        "dropoff_datetime": cast_timestamp(dropoff),
        "store_and_fwd_flag": F.col("store_and_fwd_flag").cast("string"),
        "passenger_count": lenient("passenger_count"),
        "trip_distance": cast_decimal("trip_distance"),
        "trip_type": lenient("trip_type") if has_trip_type else F.lit(1).cast("bigint"),
        "ehail_fee": cast_decimal("ehail_fee") if has_ehail_fee else F.lit(0).cast(DEC_SQL),
        "payment_type": coalesce_default(lenient("payment_type"), 0),
    }
    for amount in AMOUNT_COLUMNS:
        columns.setdefault(amount, cast_decimal(amount))
    return [columns[name].alias(name) for name in STAGED_TAXI_COLUMNS if name in columns]


#: Text of the vendor and pickup where it differs from how the converted values read.
KEY_TEXTS = ["vendor_text", "pickup_text"]


def _plain_texts() -> list[Column]:
    return [F.col("vendorid").cast("string"), timestamp_text("pickup_datetime")]


def trip_key_texts(raw: DataFrame, pickup: str) -> list[Column]:
    """``KEY_TEXTS`` of a raw taxi row: nearly always NULL, so they cost less to shuffle than a trip id."""
    plain = [F.col("VendorID").cast("bigint").cast("string"), timestamp_text(cast_timestamp(pickup))]
    texts = [_raw_text(raw, "VendorID"), _raw_text(raw, pickup)]
    return [F.nullif(text, value).alias(name) for text, value, name in zip(texts, plain, KEY_TEXTS)]


def trip_id() -> Column:
    """The trip id of a row with ``KEY_TEXTS``."""
    return surrogate_key([F.coalesce(name, value) for name, value in zip(KEY_TEXTS, _plain_texts())])


def row_digest(raw: DataFrame) -> Column:
    """A 60-bit number made from the text of all columns of a raw taxi row that staging uses."""
    used = [_raw_text(raw, c) for c in raw.columns if c != "congestion_surcharge"]
    return F.conv(F.substring(surrogate_key(used), 1, 15), 16, 10).cast("bigint")


def sort_tasks(trips: int) -> int:
    """How many tasks to deal ``trips`` to, so that each sorts its share in memory."""
    return max(MIN_TASKS, min(DIRECT_TASKS, -(-trips // TRIPS_PER_TASK)), -(-trips // MOST_TRIPS_PER_TASK))


def one_row_per_trip(dated: DataFrame, undated: DataFrame, keys: Sequence[str] = TAXI_KEY, by_month: bool = False) -> DataFrame:
    """Of the rows that share ``keys``, the one with the smallest ``row_digest``.

    Rows with a pickup time are counted first, to deal them to enough tasks. All trips of a vendor without one
    share a key, however many they are, so ``undated`` has these apart. With ``by_month`` a task gets whole
    slices of a pickup month, as suits a table stored by month.
    """
    if by_month:
        months = dated.withColumn("pickup_month", F.trunc("pickup_datetime", "month"))
        trips, most = (n or 0 for n in months.groupBy("pickup_month").count().agg(F.sum("count"), F.max("count")).first())
        tasks = sort_tasks(trips)
        # Slices meet in a task by chance. With about four for each, no task has far more rows than others.
        slices = max(1, -(-4 * most // max(trips // tasks, TRIPS_PER_TASK)))
        sliced = months.withColumn("month_slice", F.pmod(F.xxhash64(*keys), F.lit(slices)))
        kept = dedup_by_key(sliced, keys, ROW_DIGEST, together=["pickup_month", "month_slice"], tasks=tasks).select(*dated.columns)
    else:
        kept = dedup_by_key(dated, keys, ROW_DIGEST, tasks=sort_tasks(dated.count()))
    return kept.unionAll(dedup_by_key(undated, keys, ROW_DIGEST, few_keys=True))


def stage_taxi_trips(
    raw: DataFrame, pickup: str, dropoff: str, has_trip_type: bool, has_ehail_fee: bool, dedup: bool = True, keep_digest: bool = False, by_month: bool = False
) -> DataFrame:
    """Shared builder of green and yellow staging; ``keep_digest`` adds the column ``row_digest``.

    ``by_month`` deals the trips out as suits a table stored by month.
    """
    typed = typed_taxi_columns(raw, pickup, dropoff, has_trip_type, has_ehail_fee)

    def typed_rows(kept: DataFrame) -> DataFrame:
        return filter_not_null(kept, "VendorID").select(*typed, *trip_key_texts(raw, pickup), row_digest(raw).alias(ROW_DIGEST))

    if dedup:
        rows = one_row_per_trip(typed_rows(raw.where(F.col(pickup).isNotNull())), typed_rows(raw.where(F.col(pickup).isNull())), by_month=by_month)
    else:
        rows = typed_rows(raw)
    described = rows.withColumns({"tripid": trip_id(), "payment_type_description": payment_type_description("payment_type")})
    return described.select(*STAGED_TAXI_COLUMNS, *[ROW_DIGEST] * keep_digest)


def stage_green_trips(raw: DataFrame, keep_digest: bool = False, by_month: bool = False, dedup: bool = True) -> DataFrame:
    """Staged street-hail trips: one row per (vendor, pickup instant), 21 columns."""
    return stage_taxi_trips(raw, "lpep_pickup_datetime", "lpep_dropoff_datetime", True, True, dedup=dedup, keep_digest=keep_digest, by_month=by_month)


def stage_yellow_trips(raw: DataFrame, keep_digest: bool = False, by_month: bool = False, dedup: bool = True) -> DataFrame:
    """Staged medallion trips from the all-text feed, in the same 21 columns as green.

    ``trip_type`` is 1 and ``ehail_fee`` 0 on every row.
    """
    return stage_taxi_trips(raw, "tpep_pickup_datetime", "tpep_dropoff_datetime", False, False, dedup=dedup, keep_digest=keep_digest, by_month=by_month)


def stage_fhv_trips(raw: DataFrame) -> DataFrame:
    """Staged for-hire trips: typed and renamed, rows without a dispatching base dropped.

    Repeated rows stay repeated and out-of-year pickups stay; every conversion is strict.
    """
    return project_rename(
        filter_not_null(raw, "dispatching_base_num"),
        {
            "dispatching_base_num": F.col("dispatching_base_num").cast("string"),
            "pickup_datetime": cast_timestamp("pickup_datetime"),
            "dropoff_datetime": cast_timestamp("dropoff_datetime"),
            "pickup_location_id": cast_int("pulocationid"),
            "dropoff_location_id": cast_int("dolocationid"),
            "sr_flag": F.col("sr_flag").cast("string"),
            "affiliated_base_number": F.col("affiliated_base_number").cast("string"),
        },
    ).select(*STAGED_FHV_COLUMNS)


# --- quarantine of unusable yellow text -------------------------------------------------

YELLOW_TIME_COLUMNS = ["tpep_pickup_datetime", "tpep_dropoff_datetime"]
YELLOW_AMOUNT_COLUMNS = ["trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount"]


def _any(conditions: list[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out | c
    return out


def yellow_problems(raw: DataFrame) -> Column:
    """Ascending distinct list of the problems of one raw yellow row (empty when none).

    ``bad_vendor``: a vendor that is not an integer; ``bad_time``: a time that does not
    convert; ``bad_amount``: a distance or amount that is not a decimal; ``bad_code``: an
    id or code that lenient conversion turns into NULL. Padded digits are no problem.
    """
    bad_vendor = F.col("VendorID").isNotNull() & F.col("VendorID").try_cast("bigint").isNull()
    bad_time = _any([F.col(c).isNotNull() & F.col(c).try_cast("timestamp_ntz").isNull() for c in YELLOW_TIME_COLUMNS])
    bad_amount = _any([F.col(c).isNotNull() & F.col(c).try_cast(DEC_SQL).isNull() for c in YELLOW_AMOUNT_COLUMNS])
    bad_code = _any([F.col(c).isNotNull() & safe_cast_int(c, T.StringType()).isNull() for c in LENIENT_CODE_COLUMNS])
    flags = [
        F.when(bad_amount, F.lit("bad_amount")),
        F.when(bad_code, F.lit("bad_code")),
        F.when(bad_time, F.lit("bad_time")),
        F.when(bad_vendor, F.lit("bad_vendor")),
    ]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def quarantine_yellow_trips(raw: DataFrame) -> DataFrame:
    """Raw yellow rows with at least one problem, unchanged, plus ``reasons``."""
    return raw.withColumn("reasons", yellow_problems(raw)).where(F.size("reasons") > 0)


def stage_yellow_trips_tolerant(raw: DataFrame) -> DataFrame:
    """Stage only the yellow rows whose strict conversions succeed, instead of failing."""
    problems = yellow_problems(raw)
    usable = raw.where(~F.array_contains(problems, "bad_vendor") & ~F.array_contains(problems, "bad_time") & ~F.array_contains(problems, "bad_amount"))
    return stage_yellow_trips(usable)


def keyed_raw(raw: DataFrame, pickup: str) -> DataFrame:
    """Raw rows with a vendor, plus the converted ``vendorid`` and ``pickup_datetime`` staging groups by."""
    return filter_not_null(raw, "VendorID").withColumns({"vendorid": cast_int("VendorID"), "pickup_datetime": cast_timestamp(pickup)})
