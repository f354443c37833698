"""Building blocks checked against brute-force versions on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cabflow.functions import extract_date_parts
from cabflow.operators.percentiles import percentile_by, percentiles_over
from cabflow.operators.relational import default_columns, distinct_rows, project_rename, sum_by_quarter
from cabflow.sources import load_seed, load_zone_lookup
from tests.conftest import data_root


def _exact(values, p):
    vals = sorted(v for v in values if v is not None)
    if not vals:
        return None
    pos = Decimal(str(p)) * (len(vals) - 1)
    lo, frac = int(pos), pos - int(pos)
    hi = min(lo + 1, len(vals) - 1)
    return vals[lo] + frac * (vals[hi] - vals[lo])


def test_percentiles_over_repeats_exact_group_values(spark):
    # made-up fares: repeated values, a NULL, a one-row group and an all-NULL group
    rows = [("a", Decimal(v)) for v in ("1.00", "2.50", "2.50", "9.75", "4.10")] + [("a", None)]
    rows += [("b", Decimal("3.30")), ("c", None), (None, Decimal("8.00")), (None, Decimal("2.00"))]
    df = spark.createDataFrame(rows, "k string, v decimal(38,9)")
    out = percentiles_over(df, ["k"], "v", {"p90": "0.9", "p50": "0.5"}).collect()
    assert len(out) == len(rows)
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    for r in out:
        assert r.p90 == _exact(groups[r.k], "0.9")
        assert r.p50 == _exact(groups[r.k], "0.5")


def test_percentile_by_matches_spark_percentile(spark):
    # made-up durations in seconds per route
    rows = [(i % 3, (i * 37) % 101 - 20) for i in range(300)]
    df = spark.createDataFrame(rows, "route int, secs int")
    got = {r.route: float(r.p) for r in percentile_by(df, ["route"], "secs", 0.9, name="p", rows_name="n").collect()}
    want = {r.route: r.p for r in df.groupBy("route").agg(F.percentile("secs", 0.9).alias("p")).collect()}
    assert got.keys() == want.keys()
    for k in got:
        assert got[k] == pytest.approx(want[k], abs=1e-9)


def test_sum_by_quarter_skips_null_instants_and_values(spark):
    # made-up trips: a NULL pickup, a NULL amount, a negative amount
    rows = [
        ("G", dt.datetime(2020, 1, 5), Decimal("10")),
        ("G", dt.datetime(2020, 3, 31, 23, 59), Decimal("-2")),
        ("G", dt.datetime(2020, 4, 1), None),
        ("G", None, Decimal("100")),
        ("Y", dt.datetime(2019, 12, 31), Decimal("5")),
    ]
    df = spark.createDataFrame(rows, "s string, ts timestamp_ntz, amt decimal(38,9)")
    got = {(r.s, r.pk_year, r.pk_quarter): (r.trips, r.revenue) for r in sum_by_quarter(df, ["s"], "ts", "amt").collect()}
    assert got == {("G", 2020, 1): (2, Decimal("8")), ("G", 2020, 2): (1, None), ("Y", 2019, 4): (1, Decimal("5"))}


def test_projection_defaults_distinct_and_date_parts(spark):
    df = spark.createDataFrame([(1, "x", dt.datetime(2019, 11, 3, 7)), (1, "x", dt.datetime(2019, 11, 3, 7))], "a int, b string, ts timestamp_ntz")
    renamed = project_rename(df, {"id": "a", "label": F.upper("b")})
    assert renamed.columns == ["id", "label"]
    filled = default_columns(renamed, {"trip_type": F.lit(1).cast("bigint")})
    assert [r.trip_type for r in filled.collect()] == [1, 1]
    assert distinct_rows(renamed, ["id", "label"]).count() == 1
    parts = extract_date_parts("ts", ("year", "quarter", "month", "hour"))
    r = df.select(*[c.alias(n) for n, c in parts.items()]).first()
    assert (r.year, r.quarter, r.month, r.hour) == (2019, 4, 11, 7)


def test_load_seed_reads_csv_lookup_like_parquet(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.001")
    zones = load_zone_lookup(spark, os.path.join(folder, "taxi_zones.parquet"))
    csv_path = str(tmp_path / "taxi_zones_csv")
    writer = zones.write.option("header", True).option("quote", '"').option("nullValue", "")
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(csv_path)
    seed = load_seed(spark, csv_path, {"locationid": "bigint"})
    assert dict(seed.dtypes)["locationid"] == "bigint"
    key = ["locationid", "borough", "zone", "service_zone"]
    assert sorted(tuple(r) for r in seed.select(*key).collect()) == sorted(
        tuple(r) for r in zones.select(F.col("locationid").cast("bigint"), "borough", "zone", "service_zone").collect()
    )


def test_load_seed_keeps_na_text_and_fails_on_bad_ids(spark, tmp_path):
    path = tmp_path / "lookup.csv"
    # made-up lookup rows
    path.write_text('"LocationID","Borough","Zone"\n1,"EWR","NA"\n2,"N/A",\n3,"Queens","Park "\n')
    rows = load_seed(spark, str(path), {"LocationID": "bigint"}).orderBy("LocationID").collect()
    assert [tuple(r) for r in rows] == [(1, "EWR", "NA"), (2, "N/A", None), (3, "Queens", "Park ")]
    bad = tmp_path / "bad.csv"
    bad.write_text('"LocationID","Borough"\nx1,"EWR"\n')
    with pytest.raises(Exception):
        load_seed(spark, str(bad), {"LocationID": "bigint"}).collect()


def test_sizing_conf_scales_shuffle_partitions_with_input():
    from cabflow.config import sizing_conf

    small = sizing_conf(10 << 20)
    assert small["spark.sql.shuffle.partitions"] == "200"
    big = sizing_conf(100 * 10**12)
    assert (big["spark.sql.shuffle.partitions"], big["spark.sql.files.maxPartitionBytes"]) == ("20000", str(2 * 10**9))
    middle = sizing_conf(1 << 40)
    assert (middle["spark.sql.shuffle.partitions"], middle["spark.sql.files.maxPartitionBytes"]) == ("4096", str(256 << 20))
    assert big["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == big["spark.sql.shuffle.partitions"]
    with pytest.raises(ValueError):
        sizing_conf(-1)


def test_csv_feeds_stage_like_parquet_feeds(spark, tmp_path):
    from cabflow.plans import core, staging
    from cabflow.sources import TripFeeds

    parquet = TripFeeds(spark, os.path.join(data_root(), "sf0.001"))
    folder = str(tmp_path)
    for name, df in (("green_trips", parquet.green()), ("yellow_trips", parquet.yellow()), ("fhv_trips", parquet.fhv()), ("taxi_zones", parquet.zones())):
        writer = df.write.option("header", True).option("nullValue", "").option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        writer.csv(os.path.join(folder, f"{name}.csv"))
    csv = TripFeeds(spark, folder, fmt="csv")

    def fact(feeds):
        return core.build_fact_trips(staging.stage_green_trips(feeds.green()), staging.stage_yellow_trips(feeds.yellow()), core.build_zone_dimension(feeds.zones()))

    def fhv(feeds):
        return core.build_fhv_zone_trips(staging.stage_fhv_trips(feeds.fhv()), core.build_zone_dimension(feeds.zones()))

    for build in (fact, fhv):
        a, b = build(csv), build(parquet)
        assert a.schema == b.schema
        assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_catalog_table_feeds(spark):
    from cabflow.sources import TripFeeds

    parquet = TripFeeds(spark, os.path.join(data_root(), "sf0.001"))
    parquet.zones().createOrReplaceTempView("taxi_zones")
    assert TripFeeds(spark, "", fmt="table").zones().count() == parquet.zones().count()
