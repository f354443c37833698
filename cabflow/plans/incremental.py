"""Incremental jobs: fold arriving batches of raw rows into stored tables.

* ``merge_staged_trips`` keeps one staged row per (service, vendor, pickup instant). The
  stored table is partitioned by service and pickup month; a batch reads and writes only the
  partitions its rows fall in. The survivor of a key is the row with the smallest digest, as in
  staging, so merging a batch twice, or in any order, gives the same table as staging
  everything at once.
* ``append_fhv_zone_trips`` stages and zone-joins each batch and adds it exactly once.
* ``refresh_quarterly_revenue`` recomputes the totals of the quarters a merged batch touched
  (reading only their partitions) and the growth result from the small totals table.

All state is kept in ``StoredBatches`` tables under a folder of the caller's choice. Given the same
folder again, a job skips what is recorded there and goes on with the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.config import fresh_work_path
from cabflow.functions import pickup_month, pickup_year
from cabflow.operators.relational import tag_service
from cabflow.plans import core, marts, staging
from cabflow.schemas import FHV_ZONE_TRIP_COLUMNS, TAGGED_TAXI_COLUMNS
from cabflow.sources.batches import StoredBatches
from cabflow.sources.sinks import publish_table

TAXI_PARTITIONS = {"service_type": "string", "pk_year": "bigint", "pk_month": "bigint"}
TAXI_KEY = ["service_type", "vendorid", "pickup_datetime"]


def _staged_table(spark: SparkSession, state_dir: str) -> StoredBatches:
    return StoredBatches(spark, f"{state_dir}/staged_trips", TAXI_PARTITIONS)


def staged_batch(green_raw: DataFrame, yellow_raw: DataFrame) -> DataFrame:
    """A batch's raw rows staged and tagged, repeated trips included, with row digests and the stored table's partition columns."""
    green = tag_service(staging.stage_green_trips(green_raw, keep_digest=True, dedup=False), core.GREEN_LABEL)
    yellow = tag_service(staging.stage_yellow_trips(yellow_raw, keep_digest=True, dedup=False), core.YELLOW_LABEL)
    return green.unionByName(yellow).withColumns({"pk_year": pickup_year("pickup_datetime"), "pk_month": pickup_month("pickup_datetime")})


def merge_staged_trips(spark: SparkSession, batches: Sequence[tuple[str, DataFrame, DataFrame]], state_dir: str) -> DataFrame:
    """Merge each (batch_id, green raw, yellow raw) batch into the stored staged table.

    A batch with a value that does not convert fails and leaves the table unchanged. Returns the
    stored table with the tagged staged columns.
    """
    table = _staged_table(spark, state_dir)
    done = table.done([batch_id for batch_id, *_ in batches])
    for batch_id, green_raw, yellow_raw in batches:
        if batch_id in done:
            continue
        # Staged once, for the list of partitions and for the merge; far smaller as a table than as a checkpoint.
        # The merge drops repeated trips, those within the batch as well, so each trip is shuffled once.
        incoming = publish_table(staged_batch(green_raw, yellow_raw), fresh_work_path(spark, "incoming_trips"))
        touched = incoming.select(*TAXI_PARTITIONS).distinct().collect()
        if not touched:
            table.add(batch_id, None)
            continue
        stored = table.read(touched)
        rows = incoming if stored is None else stored.unionByName(incoming)
        dated = F.col("pickup_datetime").isNotNull()
        table.add(batch_id, staging.one_row_per_trip(rows.where(dated), rows.where(~dated), TAXI_KEY, by_month=True), touched)
    stored = table.read()
    if stored is None:
        raise ValueError("no trips have been merged yet")
    return stored.select(*TAGGED_TAXI_COLUMNS)


def append_fhv_zone_trips(spark: SparkSession, batches: Sequence[tuple[str, DataFrame]], zones: DataFrame, state_dir: str) -> DataFrame:
    """Append each (batch_id, raw FHV rows) batch, staged and zone-joined, exactly once."""
    table = StoredBatches(spark, f"{state_dir}/fhv_zone_trips")
    done = table.done([batch_id for batch_id, _ in batches])
    zone_dim = core.build_zone_dimension(zones)
    for batch_id, raw in batches:
        if batch_id not in done:
            table.add(batch_id, core.build_fhv_zone_trips(staging.stage_fhv_trips(raw), zone_dim))
    stored = table.read()
    if stored is None:
        raise ValueError("no batch has been appended yet")
    return stored.select(*FHV_ZONE_TRIP_COLUMNS)


QUARTERS = {"service_type": "string", "pk_year": "bigint", "pk_quarter": "bigint"}


def refresh_quarterly_revenue(
    spark: SparkSession,
    batches: Sequence[tuple[str, DataFrame, DataFrame]],
    state_dir: str,
    years: Sequence[int] = (2019, 2020),
) -> DataFrame:
    """Merge batches into staging and keep the quarterly revenue growth result current.

    After each merged batch the totals of the quarters it touched are recomputed from their staged
    partitions, and the growth result is published anew under ``quarterly_revenue_growth`` in
    ``state_dir`` (``sources.sinks.current_table`` reads it). Returns that result.
    """
    staged = _staged_table(spark, state_dir)
    totals = StoredBatches(spark, f"{state_dir}/quarterly_totals", QUARTERS)

    def publish() -> DataFrame:
        stored = totals.read()
        if stored is None:
            raise ValueError("no dated trips have been merged yet")
        growth = marts.quarterly_revenue_growth_from_totals(stored.where(F.col("pk_year").isin(list(years))))
        result = growth.select("service_type", "year_quarter", F.col("change_percentage").cast("double"))
        return publish_table(result.coalesce(1), f"{state_dir}/quarterly_revenue_growth")

    done = totals.done([batch_id for batch_id, *_ in batches])
    result = None
    for batch in batches:
        if batch[0] in done:
            continue
        merge_staged_trips(spark, [batch], state_dir)
        # NULL pickups are not in the totals, so only dated partitions matter.
        touched = {(p.service_type, p.pk_year, (p.pk_month - 1) // 3 + 1) for p in staged.touched(batch[0]) if p.pk_year is not None}
        if not touched:
            totals.add(batch[0], None)
            continue
        months = [{"service_type": s, "pk_year": y, "pk_month": m} for s, y, q in touched for m in range(3 * q - 2, 3 * q + 1)]
        fresh = marts.quarterly_revenue(staged.read(months))
        totals.add(batch[0], fresh.coalesce(1), sorted(touched))
        result = publish()
    return result if result is not None else publish()
