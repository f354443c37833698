"""Incremental jobs give the same tables as the one-shot jobs, also when batches are redone."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cabflow import runs
from cabflow.plans import incremental, marts
from cabflow.sources.sinks import current_table
from tests.test_semantics import green_df, green_row, yellow_df, yellow_row


def test_merge_keeps_no_uncompressed_copy_of_a_batch(spark, scratch_dir, monkeypatch):
    def refuse(*_):
        raise AssertionError("a checkpoint holds rows uncompressed, many times the size of a table")

    monkeypatch.setattr(type(spark.range(1)), "checkpoint", refuse)
    batch = ("00000", green_df(spark, [green_row(), green_row()]), yellow_df(spark, [yellow_row()]))
    assert incremental.merge_staged_trips(spark, [batch], os.path.join(scratch_dir, "merge")).count() == 2


def test_a_merge_shuffles_each_arriving_trip_once(spark, scratch_dir, monkeypatch):
    publish, plans = incremental.publish_table, []
    monkeypatch.setattr(incremental, "publish_table", lambda df, *a: plans.append(df._jdf.queryExecution().executedPlan().toString()) or publish(df, *a))
    batch = ("00000", green_df(spark, [green_row(), green_row()]), yellow_df(spark, [yellow_row(), yellow_row()]))
    assert incremental.merge_staged_trips(spark, [batch], os.path.join(scratch_dir, "merge")).count() == 2
    assert len(plans) == 1 and "Exchange" not in plans[0]


def test_full_build_skips_what_reads_a_failed_model_and_keeps_its_earlier_output(spark, sf_small, scratch_dir, monkeypatch):
    from cabflow.plans import build

    first = {r.model: r for r in runs.full_refresh_build(spark, sf_small, scratch_dir).collect()}
    skipped = {"build_fact_trips", "quarterly_revenue_growth", "monthly_fare_percentiles"}
    written = {m for m, r in first.items() if r.status == "written"}
    report = build.checks.taxi_quality_report
    for status in ("pass", "error"):
        monkeypatch.setattr(build.checks, "taxi_quality_report", lambda *a, s=status: report(*a).withColumn("status", F.lit(s)))
        result = {r.model: r for r in runs.full_refresh_build(spark, sf_small, scratch_dir).collect()}
        assert {m for m, r in result.items() if r.status == "skipped"} == (skipped if status == "error" else set())
        for model in skipped:
            assert current_table(spark, f"{scratch_dir}/{model}").count() > 0
    assert set(first) - written <= skipped
