"""The jobs publish and store their results: views for staging, tables for the models."""

from __future__ import annotations

import os

from cabflow import runs
from cabflow.sources.sinks import current_table
from tests.conftest import data_root


def test_staging_jobs_publish_views(spark):
    folder = os.path.join(data_root(), "sf0.001")
    for name in ("stage_green_trips", "stage_yellow_trips", "stage_fhv_trips"):
        df = getattr(runs, name)(spark, folder)
        assert spark.table(name).count() == df.count()


def test_model_jobs_replace_their_tables_in_full(spark):
    small, odd = (os.path.join(data_root(), n) for n in ("sf0.001", "odd"))
    for name in ("build_zone_dimension", "build_fhv_zone_trips", "quarterly_revenue_growth", "slow_dropoff_zones"):
        job = getattr(runs, name)
        first = job(spark, small)
        before = first.count()
        second = job(spark, odd)
        stored = current_table(spark, runs.model_table(spark, name))
        assert stored.count() == second.count()
        assert sorted(map(tuple, stored.collect()), key=repr) == sorted(map(tuple, second.collect()), key=repr)
        assert first.count() == before


def test_quarantine_writes_both_tables(spark):
    folder = os.path.join(data_root(), "odd")
    quarantined = runs.quarantine_unparseable_trips(spark, folder)
    assert current_table(spark, runs.model_table(spark, "quarantine_unparseable_trips")).count() == quarantined.count()
    staged = current_table(spark, runs.model_table(spark, "stage_yellow_trips_tolerant"))
    assert staged.count() > 0
