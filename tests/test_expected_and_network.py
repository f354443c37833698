"""Demand forecast, fare audit, zone importance and changes after a new zone lookup."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabflow import runs
from cabflow.plans import core, expected, zone_network
from cabflow.schemas import FACT_TRIP_COLUMNS
from cabflow.sources import TripFeeds
from tests.helpers import df_bag

ZONES = "locationid bigint, borough string, zone string, service_zone string"


def test_demand_forecast_beats_last_week_and_ignores_the_month_itself(spark, sf_mid):
    feeds = TripFeeds(spark, sf_mid)
    staged = runs.staging.stage_fhv_trips(feeds.fhv())
    zones = core.build_zone_dimension(feeds.zones())
    rows = expected.zone_demand_forecast(staged, zones).toPandas()
    known = zones.where("borough <> 'Unknown'").count()
    assert len(rows) == 31 * known == len(rows.drop_duplicates(["pickup_location_id", "pickup_date"]))
    assert np.isfinite(rows.predicted_trips).all() and (rows.predicted_trips >= 0).all()

    december = staged.where("pickup_datetime >= '2019-12-01' and pickup_datetime < '2020-01-01'")
    ids = [r.locationid for r in zones.where("borough <> 'Unknown'").collect()]
    assert rows.actual_trips.sum() == december.where(F.col("pickup_location_id").isin(ids)).count()

    last_week = staged.where("pickup_datetime >= '2019-11-24' and pickup_datetime < '2019-12-01'")
    naive = {(r[0], r[1].weekday()): r[2] for r in last_week.groupBy("pickup_location_id", F.to_date("pickup_datetime")).count().collect()}
    repeated = np.array([naive.get((r.pickup_location_id, r.pickup_date.weekday()), 0) for r in rows.itertuples()])
    assert np.mean((rows.predicted_trips - rows.actual_trips) ** 2) < np.mean((repeated - rows.actual_trips) ** 2)

    without = expected.zone_demand_forecast(staged.where("pickup_datetime < '2019-12-01'"), zones).toPandas()
    order = ["pickup_location_id", "pickup_date"]
    assert (without.sort_values(order).predicted_trips.values == rows.sort_values(order).predicted_trips.values).all()
    assert {r.predicted_trips for r in expected.zone_demand_forecast(staged.limit(0), zones).collect()} == {0.0}


def test_expected_fares(spark, sf_mid):
    tagged = runs.tagged_taxi_trips(spark, sf_mid)
    rows = expected.fare_audit(tagged).toPandas()
    trips = runs.marts.qualifying_fares(tagged)
    assert len(rows) == trips.where("year(pickup_datetime) = 2020").count() and np.isfinite(rows.expected_fare).all()
    median = trips.where("year(pickup_datetime) = 2019").agg(F.median(F.col("fare_amount").cast("double"))).first()[0]
    fares = rows.fare_amount.astype(float)
    assert np.abs(fares - rows.expected_fare).mean() <= np.abs(fares - median).mean() / 2
    no_past = expected.fare_audit(tagged.where("year(pickup_datetime) = 2020")).toPandas()
    assert len(no_past) == len(rows) and (no_past.expected_fare == 0).all()


def test_importance_solves_its_equations(spark):
    zones = spark.createDataFrame([(i, "Unknown" if i == 9 else "B", "same name", None) for i in range(10)], ZONES)
    draw = np.random.default_rng(1)
    trips = [(int(a), int(b)) for a, b in draw.integers(0, 6, (60, 2)) if a != 5] + [(0, 8)] * 30  # 5 to 8: no departures; 6, 7: no trips
    importance = {r.locationid: r.importance for r in zone_network.zone_importance(spark.createDataFrame(trips, "pickup_location_id long, dropoff_location_id long"), zones).collect()}
    counts = np.zeros((9, 9))
    for a, b in trips:
        counts[a, b] += 1
    leaving = counts.sum(1, keepdims=True)
    shares = np.where(leaving > 0, counts / np.maximum(leaving, 1), 1 / 9)
    exact = np.linalg.solve(np.eye(9) - 0.85 * shares.T, np.full(9, 0.15 / 9))
    assert np.allclose([importance[i] for i in range(9)], exact, atol=1e-11) and len(importance) == 9
    two = spark.createDataFrame([(1, "A", "A", None), (2, "B", "B", None)], ZONES)
    pair = zone_network.zone_importance(spark.createDataFrame([(1, 2)], "pickup_location_id long, dropoff_location_id long"), two)
    assert {r.locationid: round(r.importance, 6) for r in pair.collect()} == {1: 0.350877, 2: 0.649123}


def test_changes_turn_the_old_fact_table_into_the_new_one(spark, sf_small):
    tagged = runs.tagged_taxi_trips(spark, sf_small)
    old = core.build_zone_dimension(TripFeeds(spark, sf_small).zones())
    # A made-up delivery: zones renamed, emptied, made unknown, made known, dropped and added.
    new = old.where("locationid % 10 <> 3").selectExpr(
        "locationid", "if(locationid % 10 = 5, 'Unknown', if(borough = 'Unknown', 'Queens', borough)) borough",
        "case locationid % 10 when 1 then upper(zone) when 2 then '' when 4 then null else zone end zone", "service_zone",
    ).unionAll(spark.createDataFrame([(9999, "Bronx", "New", None)], ZONES))

    def fact(zones):
        rows = core.attach_zones(tagged, zones, "pickup_locationid", "dropoff_locationid").select(*FACT_TRIP_COLUMNS)
        return {(r.service_type, r.vendorid, r.pickup_datetime): tuple(r) for r in rows.collect()}

    before, after = fact(old), fact(new)
    changes = zone_network.fact_changes(tagged, old, new).collect()
    assert {r.change for r in changes} == {"inserted", "deleted", "changed"}
    for r in changes:
        key = (r.service_type, r.vendorid, r.pickup_datetime)
        assert r.change == ("inserted" if key not in before else "deleted" if key not in after else "changed")
        assert tuple(r)[1:] == (before if r.change == "deleted" else after)[key] and before.get(key) != after.get(key)
    assert len(changes) == sum(before.get(k) != after.get(k) for k in before.keys() | after.keys())
    assert not df_bag(zone_network.fact_changes(tagged, old, old))
    with pytest.raises(ValueError, match="holds location 7 2 times"):
        zone_network.fact_changes(tagged, old, new.unionAll(new.where("locationid = 7")))
