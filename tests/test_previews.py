"""Approximate, sampled and learned jobs checked against brute force and held-out data."""

from __future__ import annotations

import bisect
import collections
import os

import pytest
from pyspark.sql import functions as F

from cabflow import runs
from cabflow.functions import duration_seconds
from cabflow.plans import core, marts, previews, reports, staging, travel_time_model
from cabflow.sources import TripFeeds
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def _rank_ok(values: list, answer, p: float) -> bool:
    """``answer`` is a value of the group within 0.01 * n positions of p * (n - 1), or as
    close as any position can be when no position is that close."""
    n = len(values)
    target = p * (n - 1)
    first, last = bisect.bisect_left(values, answer), bisect.bisect_right(values, answer) - 1
    if first > last:
        return False
    nearest = min(abs(r - target) for r in range(first, last + 1))
    best = min(abs(target - int(target)), abs(int(target) + 1 - target))
    return nearest <= max(0.01 * n, best) + 1e-9


def _groups(rows, keys: int):
    out = collections.defaultdict(list)
    for r in rows:
        if r[keys] is not None:
            out[tuple(r[:keys])].append(float(r[keys]))
    return {k: sorted(v) for k, v in out.items()}


def test_approx_fare_percentiles_within_rank_bound(spark, folder):
    tagged = core.tagged_taxi_trips(staging.stage_green_trips(TripFeeds(spark, folder).green()), staging.stage_yellow_trips(TripFeeds(spark, folder).yellow()))
    rows = marts.qualifying_fares(reports.with_pickup_month(tagged.where(F.col("pickup_datetime").isNotNull())))
    groups = _groups(rows.select("service_type", "pk_year", "pk_month", "fare_amount").collect(), 3)
    got = previews.approx_monthly_fare_percentiles(tagged).collect()
    assert {(r.service_type, r.pk_year, r.pk_month) for r in got} == set(groups)
    for r in got:
        values = groups[(r.service_type, r.pk_year, r.pk_month)]
        assert r.trips == len(values)
        for name, p in (("fare_p90", 0.90), ("fare_p95", 0.95), ("fare_p97", 0.97)):
            assert _rank_ok(values, r[name], p), (r, name)


def test_approx_route_p90_within_rank_bound(spark, folder):
    trips = runs.build_fhv_zone_trips(spark, folder)
    keys = ["pk_year", "pk_month", "pickup_location_id", "dropoff_location_id"]
    durations = trips.select(*keys, duration_seconds("pickup_datetime", "dropoff_datetime").alias("d")).collect()
    groups = _groups(durations, 4)
    counts = collections.Counter(tuple(r[:4]) for r in durations)
    got = runs.approx_route_travel_time_p90(spark, folder).collect()
    assert len(got) == len(counts)
    for r in got:
        key = (r.pk_year, r.pk_month, r.pickup_location_id, r.dropoff_location_id)
        assert r.trips == counts[key]
        if key not in groups:
            assert r.trip_duration_p90 is None
        else:
            assert _rank_ok(groups[key], r.trip_duration_p90, 0.9), r


def test_approx_distinct_bases_within_five_percent(spark, folder):
    staged = runs.stage_fhv_trips(spark, folder)
    exact = {
        (r.pk_year, r.pk_month): (r.trips, r.bases)
        for r in reports.with_pickup_month(staged).groupBy("pk_year", "pk_month").agg(F.count(F.lit(1)).alias("trips"), F.count_distinct("dispatching_base_num").alias("bases")).collect()
    }
    got = runs.approx_distinct_bases_per_month(spark, folder).collect()
    assert {(r.pk_year, r.pk_month) for r in got} == set(exact)
    for r in got:
        trips, bases = exact[(r.pk_year, r.pk_month)]
        assert r.trips == trips
        assert abs(r.distinct_bases - bases) <= 0.05 * bases


def test_top_pickup_zones_meet_share_bounds(spark, folder):
    feeds = TripFeeds(spark, folder)
    rows = reports.service_rows(
        staging.stage_green_trips(feeds.green()),
        staging.stage_yellow_trips(feeds.yellow()),
        staging.stage_fhv_trips(feeds.fhv()),
        {"pk_year": F.year("pickup_datetime").cast("bigint"), "pk_month": F.month("pickup_datetime").cast("bigint"), "location_id": "location_id"},
    ).where(F.col("pk_year").isNotNull())
    per_id = collections.Counter()
    per_group = collections.Counter()
    for r in rows.collect():
        g = (r.service_type, r.pk_year, r.pk_month)
        per_id[(g, r.location_id)] += 1
        per_group[g] += 1
    got = runs.approx_top_pickup_zones(spark, folder).collect()
    listed = {((r.service_type, r.pk_year, r.pk_month), r.location_id): r for r in got}
    for (g, loc), count in per_id.items():
        n = per_group[g]
        if count >= 0.01 * n:
            assert (g, loc) in listed
        if (g, loc) in listed:
            assert count >= 0.005 * n
            assert abs(listed[(g, loc)].est_trips - count) <= 0.005 * n
            assert listed[(g, loc)].trips == n


def test_sampling_everything_gives_the_exact_totals(spark, folder):
    tagged = runs.tagged_taxi_trips(spark, folder)
    exact = {(r.service_type, r.pk_year, r.pk_quarter): (r.trips, float(r.revenue)) for r in marts.quarterly_revenue(tagged).collect()}
    full = previews.sampled_quarterly_revenue(tagged, fraction=1.0).collect()
    for r in full:
        trips, revenue = exact[(r.service_type, r.pk_year, r.pk_quarter)]
        assert r.est_trips == trips and r.sampled_trips == trips
        assert float(r.est_revenue) == pytest.approx(revenue, abs=1e-6)
    assert len(full) == len(exact)


def test_sample_estimate_is_close_for_big_groups(spark, folder):
    tagged = runs.tagged_taxi_trips(spark, folder)
    exact = {(r.service_type, r.pk_year, r.pk_quarter): r.trips for r in marts.quarterly_revenue(tagged).collect()}
    for r in previews.sampled_quarterly_revenue(tagged, fraction=0.5, seed=11).collect():
        n = exact[(r.service_type, r.pk_year, r.pk_quarter)]
        if n >= 2000:
            # six standard deviations of a Bernoulli(0.5) count, scaled back up
            assert abs(r.est_trips - n) <= 6 * 2 * (n * 0.25) ** 0.5


def test_travel_time_model_beats_the_global_mean_on_held_out_month(spark, folder):
    features = travel_time_model.trip_features(runs.build_fhv_zone_trips(spark, folder))
    scored = travel_time_model.fit_and_score(features, "2019-01-01", "2019-12-01", "2020-01-01")
    m = travel_time_model.model_metrics(scored).first()
    assert m.scored_trips > 0
    assert m.mae_seconds < m.baseline_mae_seconds


def test_quantile_summaries_meet_the_rank_bound_on_large_groups(spark):
    from cabflow.operators.sketches import approx_percentiles

    # made-up values: three groups of about 20,000 values with many repeats and a NULL
    df = spark.range(60_000).select(
        (F.col("id") % 3).alias("g"), F.when(F.col("id") == 5, None).otherwise((F.col("id") * 7919) % 4999).alias("v")
    )
    ps = {"p90": 0.90, "p95": 0.95, "p97": 0.97}
    got = approx_percentiles(df, ["g"], "v", ps, rows_name="rows").collect()
    groups = _groups(df.select("g", "v").collect(), 1)
    assert len(got) == 3
    for r in got:
        values = groups[(r.g,)]
        assert r.rows == 20_000
        for name, p in ps.items():
            assert _rank_ok(values, r[name], p), (r, name)
