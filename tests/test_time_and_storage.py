"""Times are read without a time zone, tables change only when complete, seeds fail on bad records."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cabflow.functions import duration_seconds, hour_start, instant_to_local, local_to_instant
from cabflow.operators.percentiles import percentiles_over
from cabflow.operators.sketches import approx_percentiles
from cabflow.sources.feeds import seed_from_lines
from cabflow.sources.sinks import current_table, publish_table


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_times_in_the_daylight_saving_gap(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = spark.sql("select timestamp_ntz'2019-03-10 02:30:00.5' a, timestamp_ntz'2019-03-10 03:10:00.5' b")
        found = row.select(duration_seconds("a", "b"), duration_seconds("b", "a"), hour_start("a"), instant_to_local(local_to_instant("a")))
        assert tuple(found.first()) == (2400, -2400, dt.datetime(2019, 3, 10, 2), dt.datetime(2019, 3, 10, 2, 30, 0, 500000))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_failed_write_leaves_the_published_table(spark, scratch_dir):
    target = f"{scratch_dir}/table"
    first = publish_table(spark.range(3), target)
    with pytest.raises(Exception):
        publish_table(spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id")), target)
    assert current_table(spark, target).count() == 3
    publish_table(spark.range(7), target)
    assert (current_table(spark, target).count(), first.count()) == (7, 3)


def test_seed_lines(spark):
    lines = ['"id","name","note"', '1,"a, ""b""",NA', '2,,"\\#"']
    rows = spark.createDataFrame(list(enumerate(lines, 1))[::-1], "line_no long, line string")
    found = seed_from_lines(rows, {"id": "bigint"}).orderBy("id").collect()
    assert [tuple(r) for r in found] == [(1, 'a, "b"', "NA"), (2, None, "\\#")]
    for bad in ('x,"a","b"', "1,2", "1,2,3,4"):
        with pytest.raises(Exception):
            seed_from_lines(spark.createDataFrame([(1, lines[0]), (2, bad)], "line_no long, line string"), {"id": "bigint"}).collect()


@pytest.mark.parametrize("size", [1, 2, 7, 3000])
def test_nearest_rank_in_groups_of_any_size(spark, size):
    rows = spark.range(size).select(F.lit("g").alias("k"), (F.col("id") * 2).alias("v")).unionAll(spark.sql("select 'g', null"))
    found = approx_percentiles(rows, ["k"], "v", {"p": 0.9}, rows_name="n").first()
    assert found.n == size + 1
    assert abs(found.p / 2 - 0.9 * (size - 1)) <= 0.5


def test_rows_stay_in_place_when_the_summary_is_small(spark):
    rows = spark.range(1000).select((F.col("id") % 2).alias("k"), F.col("id").alias("v"))
    plan = percentiles_over(rows, ["k"], "v", {"p": 0.5}, broadcast_limit=10)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning" not in plan


def test_quoted_empty_text_stays_text_and_a_missing_id_fails(spark):
    lines = [(1, '"id","name"'), (2, '1,""'), (3, "2,"), (4, '3,"a ""b"", c"')]
    seed = seed_from_lines(spark.createDataFrame(lines, "line_no long, line string"), {"id": "bigint"}, required=("id",))
    assert {tuple(r) for r in seed.collect()} == {(1, ""), (2, None), (3, 'a "b", c')}
    bad = seed_from_lines(spark.createDataFrame([*lines, (5, ',"x"')], "line_no long, line string"), {"id": "bigint"}, required=("id",))
    with pytest.raises(Exception, match="id is missing"):
        bad.collect()
