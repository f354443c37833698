"""Stored staging, the reports made from it, and the jobs that follow events through time, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cabflow import runs
from cabflow.operators.quality import QualityCheckError
from cabflow.plans import core, fleet, reports, staging, stored_trips
from cabflow.schemas import YELLOW_RAW
from cabflow.sources.sinks import current_table, publish_table
from tests.helpers import df_bag

FHV = (
    "dispatching_base_num string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pickup_location_id bigint, "
    "dropoff_location_id bigint, sr_flag string, affiliated_base_number string"
)
ZONES = "locationid bigint, borough string, zone string, service_zone string"


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def random_trips(n: int) -> list[tuple]:
    """Made-up trips of two bases, some of them backwards, repeated, without times or weeks long."""
    draw, start = random.Random(3), at("2019-01-30 20:00:00")
    rows = []
    for _ in range(n):
        pickup = start + dt.timedelta(minutes=draw.randint(0, 3000))
        dropoff = pickup + dt.timedelta(minutes=draw.choice([-5, 0, 10, 30, 30, 90, 50_000]))
        rows.append((draw.choice(["B1", "B1", "b1 "]), pickup, draw.choice([dropoff] * 9 + [None]), draw.choice([1, 2, 3, None]), draw.choice([1, 2]), None, None))
    return rows + rows[: n // 10] + [("B1", None, start, 1, 1, None, None)]


def test_peak_equals_a_count_at_every_start(spark):
    rows = random_trips(300)
    trips = {r for r in rows if r[1] and r[2] and r[2] > r[1]}
    expected = set()
    for base in {r[0] for r in trips}:
        own = [r for r in trips if r[0] == base]
        first = at("2019-01-01 00:00:00")
        while any(r[2] > first for r in own):
            after = (first + dt.timedelta(days=32)).replace(day=1)
            inside = [r for r in own if r[1] < after and r[2] > first]
            levels = {max(r[1], first): 0 for r in inside}
            for moment in levels:
                levels[moment] = sum(r[1] <= moment < r[2] for r in inside)
            if levels:
                peak = max(levels.values())
                expected.add((base, first.year, first.month, len(inside), peak, min(m for m, n in levels.items() if n == peak)))
            first = after
    got = fleet.peak_concurrent_trips(spark.createDataFrame(rows, FHV)).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) >= 4


def test_last_dropoff_equals_a_search_through_all(spark):
    rows = random_trips(300)
    zones = spark.createDataFrame([(1, "North", "A", "x"), (2, "South", "B", "x"), (3, "Unknown", "C", "x")], ZONES)
    reached = [(r[4], r[2]) for r in rows if r[1] and r[2] and r[2] > r[1]]
    expected = Counter()
    for base, pickup, _, zone, *_ in rows:
        if pickup and zone in (1, 2):
            last = max((t for z, t in reached if z == zone and t <= pickup), default=None)
            expected[base, pickup, zone, last, last and int((pickup - last).total_seconds())] += 1
    got = fleet.time_since_last_dropoff(spark.createDataFrame(rows, FHV), zones).collect()
    assert Counter(tuple(r) for r in got) == expected


def test_gaps(spark):
    day = "2019-01-01"
    pickups = [("A", at(f"{day} 05:59:59")), ("A", at(f"{day} 12:00:00")), ("A", at(f"{day} 18:00:00")), ("A", at("2018-12-31 23:00:00")), ("A", None)]
    pickups = spark.createDataFrame(pickups * 2, "service_type string, pickup_datetime timestamp_ntz")
    period = (f"{day} 00:00:00", "2019-01-02 00:00:00")
    got = {tuple(r) for r in fleet.pickup_gaps(pickups, {"A": period, "B": period}).collect()}
    assert got == {("A", at(f"{day} 05:59:59"), at(f"{day} 12:00:00"), 21_601), ("B", at(period[0]), at(period[1]), 86_400)}


def test_a_month_of_stored_trips_is_read_from_its_own_partition(spark, sf_small, scratch_dir):
    stored = runs.staged_trips_partitioned_write(spark, sf_small, scratch_dir)
    month = stored.where("service_type = 'Green' and pk_year = 2020 and pk_month = 4")
    files = month.select("_metadata.file_path").distinct().collect()
    assert files and all("service_type=Green/pk_year=2020/pk_month=4/" in r.file_path for r in files)
    assert "PartitionFilters: [isnotnull" in month._jdf.queryExecution().toString()
    keys = df_bag(stored.select("service_type", "vendorid", "pickup_datetime"))
    assert max(keys.values()) == 1
    again = runs.staged_trips_partitioned_write(spark, sf_small, scratch_dir)
    assert df_bag(again.select("service_type", "vendorid", "pickup_datetime")) == keys
    assert again.schema == current_table(spark, scratch_dir).schema == stored.schema


def test_storing_by_month_shuffles_each_trip_once(spark, sf_small, scratch_dir, monkeypatch):
    written = []
    monkeypatch.setattr(stored_trips, "publish_table", lambda df, *a: written.append(df) or df)
    runs.staged_trips_partitioned_write(spark, sf_small, scratch_dir)
    plan = written[0]._jdf.queryExecution().executedPlan().toString()
    # One shuffle for each feed's trips, and one for those without a pickup time.
    assert plan.count("Exchange hashpartitioning") == 4 and "REBALANCE" not in plan


def test_more_trips_are_staged_by_more_tasks(spark, monkeypatch):
    rows = [{"VendorID": str(i % 2), "tpep_pickup_datetime": f"2019-01-{1 + i % 28:02d} 00:{i % 60:02d}:00", "fare_amount": str(i)} for i in range(2000)]
    raw = spark.createDataFrame([{**dict.fromkeys(YELLOW_RAW.names), **row} for row in rows], YELLOW_RAW)
    expected = df_bag(staging.stage_yellow_trips(raw))
    assert len(expected) == 420
    monkeypatch.setattr(staging, "TRIPS_PER_TASK", 50)
    for by_month in (False, True):
        staged = staging.stage_yellow_trips(raw, by_month=by_month)
        plan = staged._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"Exchange hashpartitioning\([^)]*, 40\)", plan)
        assert df_bag(staged) == expected
    assert staging.sort_tasks(10**9) == 1000


def test_reports_from_stored_trips_are_stored_and_repeatable(spark, sf_small, scratch_dir):
    stored = runs.staged_trips_partitioned_write(spark, sf_small, f"{scratch_dir}/trips")
    zones = core.build_zone_dimension(spark.read.parquet(f"{sf_small}/taxi_zones.parquet"))
    figures = stored_trips.refresh_taxi_reports(stored, zones, f"{scratch_dir}/reports")
    sources = {path.rsplit("/versions/", 1)[0].removeprefix("file://") for path in figures.inputFiles()}
    assert sources == {f"{scratch_dir}/reports/{m}" for m in ("build_fact_trips", "quarterly_revenue_growth", "monthly_fare_percentiles")}
    again = stored_trips.refresh_taxi_reports(stored, zones, f"{scratch_dir}/reports")
    assert df_bag(again) == df_bag(figures)


def test_reports_stage_again_only_after_a_new_delivery(spark, sf_small, scratch_dir, monkeypatch):
    for feed in ("green_trips", "yellow_trips"):
        spark.read.parquet(f"{sf_small}/{feed}.parquet").limit(50).write.parquet(f"{scratch_dir}/{feed}.parquet")
    stagings = []
    store = stored_trips.store_staged_trips
    monkeypatch.setattr(stored_trips, "store_staged_trips", lambda *a: stagings.append(1) or store(*a))
    before = runs.monthly_service_summary(spark, scratch_dir).agg(F.sum("trips")).first()[0]
    assert runs.quarterly_revenue_totals(spark, scratch_dir).agg(F.sum("trips")).first()[0] == before and len(stagings) == 1
    more = spark.read.parquet(f"{sf_small}/green_trips.parquet").limit(200)
    more.write.mode("append").parquet(f"{scratch_dir}/green_trips.parquet")
    assert runs.monthly_service_summary(spark, scratch_dir).agg(F.sum("trips")).first()[0] > before and len(stagings) == 2


def test_an_earlier_version_stays_behind_when_the_clock_is_set_back(spark, scratch_dir, monkeypatch):
    publish_table(spark.range(3), scratch_dir)
    monkeypatch.setattr("cabflow.sources.sinks.time.time_ns", lambda: 5)
    publish_table(spark.range(4), scratch_dir)
    assert current_table(spark, scratch_dir).count() == 4


def test_quality_errors_reach_the_caller(spark, sf_small, monkeypatch):
    report = runs.taxi_quality_report(spark, sf_small)
    for status in ("warn", "error"):
        monkeypatch.setattr(runs.checks, "taxi_quality_report", lambda *a, s=status: report.withColumn("status", F.lit(s)))
        assert runs.taxi_quality_report(spark, sf_small).count() == 10
        if status == "warn":
            assert runs.taxi_quality_report(spark, sf_small, fail_on_error=True).count() == 10
        else:
            with pytest.raises(QualityCheckError, match="green_tripid_unique"):
                runs.taxi_quality_report(spark, sf_small, fail_on_error=True)


def test_profile_of_a_table_without_rows(spark):
    rows = reports.raw_column_profile({"zones": spark.createDataFrame([], ZONES)}).collect()
    assert {tuple(r) for r in rows} == {("zones", c, 0, 0, 0) for c in ("locationid", "borough", "zone", "service_zone")}
