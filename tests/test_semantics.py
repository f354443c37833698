"""Hand-built cases for the semantic rules of staging, the marts and the checks.

All trip rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException, NumberFormatException, SparkRuntimeException
from pyspark.sql import functions as F

from cabflow.plans import checks, core, marts, reports, staging
from cabflow.schemas import FHV_RAW, GREEN_RAW, YELLOW_RAW, ZONES_RAW

T0 = dt.datetime(2020, 4, 1, 8, 0, 0)


def green_row(**kw):
    row = {f.name: None for f in GREEN_RAW.fields}
    row.update(VendorID=2, lpep_pickup_datetime=T0, lpep_dropoff_datetime=T0 + dt.timedelta(minutes=10), store_and_fwd_flag="N",
               RatecodeID=1.0, PULocationID=1, DOLocationID=2, passenger_count=1.0, trip_distance=1.5, fare_amount=10.0,
               extra=0.0, mta_tax=0.5, tip_amount=0.0, tolls_amount=0.0, improvement_surcharge=0.3, total_amount=10.8,
               payment_type=1.0, trip_type=1.0)
    row.update(kw)
    return row


def yellow_row(**kw):
    row = {c: None for c in YELLOW_RAW.fieldNames()}
    row.update(VendorID="1", tpep_pickup_datetime="2020-04-01 08:00:00", tpep_dropoff_datetime="2020-04-01 08:10:00",
               passenger_count="1", trip_distance="1.5", RatecodeID="1", store_and_fwd_flag="N", PULocationID="1",
               DOLocationID="2", payment_type="2", fare_amount="10", extra="0", mta_tax="0.5", tip_amount="0",
               tolls_amount="0", improvement_surcharge="0.3", total_amount="10.8")
    row.update(kw)
    return row


def green_df(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in GREEN_RAW.fields) for r in rows], GREEN_RAW)


def yellow_df(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in YELLOW_RAW.fieldNames()) for r in rows], YELLOW_RAW)


def zones_df(spark):
    # A made-up four-zone lookup: two known zones sharing a name, one Unknown, one NULL borough.
    rows = [(1, "Alpha", "Harbor", "Airports"), (2, "Beta", "Harbor", "Boro Zone"), (3, "Alpha", "Mill", "Yellow Zone"),
            (264, "Unknown", "NV", "N/A"), (265, None, None, "N/A")]
    return spark.createDataFrame(rows, ZONES_RAW)


def test_green_staging_types_codes_and_key(spark):
    rows = [green_row(RatecodeID=1.5, passenger_count=-1.5, payment_type=None), green_row(VendorID=None)]
    out = staging.stage_green_trips(green_df(spark, rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert r.ratecodeid == 2 and r.passenger_count == -2
    assert r.payment_type == 0 and r.payment_type_description == "EMPTY"
    assert r.tripid == hashlib.md5(b"2-2020-04-01 08:00:00").hexdigest()
    assert r.fare_amount == Decimal("10.000000000")


def test_yellow_lenient_codes(spark):
    rows = [yellow_row(RatecodeID=" 1 ", PULocationID="1.0", DOLocationID="UNK", passenger_count="", payment_type="6")]
    r = staging.stage_yellow_trips(yellow_df(spark, rows)).collect()[0]
    assert (r.ratecodeid, r.pickup_locationid, r.dropoff_locationid, r.passenger_count) == (1, None, None, None)
    assert (r.payment_type, r.payment_type_description, r.trip_type, r.ehail_fee) == (6, "Voided trip", 1, Decimal(0))


def test_yellow_strict_amount_fails_the_job(spark):
    rows = [yellow_row(fare_amount="ten")]
    with pytest.raises((NumberFormatException, ArithmeticException, SparkRuntimeException)):
        staging.stage_yellow_trips(yellow_df(spark, rows)).collect()


def test_quarantine_lists_problems_and_tolerant_staging_keeps_the_rest(spark):
    rows = [yellow_row(fare_amount="ten", PULocationID="UNK"), yellow_row(tpep_pickup_datetime="2020-04-01 09:00:00")]
    raw = yellow_df(spark, rows)
    q = staging.quarantine_yellow_trips(raw).collect()
    assert [r.reasons for r in q] == [["bad_amount", "bad_code"]]
    assert staging.stage_yellow_trips_tolerant(raw).count() == 1


def test_dedup_survivor_does_not_depend_on_partitioning(spark):
    rows = [green_row(fare_amount=float(f), total_amount=float(f)) for f in (30, 10, 20)] * 3
    raw = green_df(spark, rows)
    a = staging.stage_green_trips(raw.repartition(1)).collect()
    b = staging.stage_green_trips(raw.repartition(7)).collect()
    assert a == b and len(a) == 1 and a[0].fare_amount in {Decimal(10), Decimal(20), Decimal(30)}


def test_monthly_fare_percentiles_examples(spark):
    fares = [10.0, 20.0, 30.0, 40.0]
    rows = [green_row(lpep_pickup_datetime=T0 + dt.timedelta(minutes=i), fare_amount=f) for i, f in enumerate(fares)]
    green = staging.stage_green_trips(green_df(spark, rows))
    yellow = staging.stage_yellow_trips(yellow_df(spark, [yellow_row(fare_amount="3.00"), yellow_row(fare_amount="3.50", tpep_pickup_datetime="2020-04-02 08:00:00")]))
    per_trip = marts.monthly_fare_percentiles(green, yellow).collect()
    greens = [tuple(r)[1:] for r in per_trip if r.service_type == "Green"]
    assert greens == [(37.0, 38.5, 39.1)] * 4
    summary = {r.service_type: r for r in marts.monthly_fare_percentiles(green, yellow, distinct=True).collect()}
    assert summary["Yellow"].fare_percentiles_p90 == 3.5 and summary["Yellow"].trips == 2


def test_quarterly_growth_example_and_calendar_variant(spark):
    revenue = {(2019, 1): 100, (2019, 2): 200, (2019, 3): 0, (2019, 4): 300, (2020, 1): 150, (2020, 2): 100, (2020, 3): 50, (2020, 4): 400}
    rows = [green_row(lpep_pickup_datetime=dt.datetime(y, 3 * q - 1, 5), total_amount=float(v)) for (y, q), v in revenue.items()]
    green = staging.stage_green_trips(green_df(spark, rows))
    yellow = staging.stage_yellow_trips(yellow_df(spark, []))
    got = {r.year_quarter: r.change_percentage for r in marts.quarterly_revenue_growth(green, yellow).collect()}
    assert got["2020/Q1"] == pytest.approx(50) and got["2020/Q2"] == pytest.approx(-50)
    assert got["2020/Q3"] is None and got["2020/Q4"] == pytest.approx(33.333333333)
    assert all(got[f"2019/Q{q}"] is None for q in range(1, 5))
    cal = {r.year_quarter: r for r in reports.quarterly_revenue_growth_by_calendar(green, yellow).collect()}
    assert cal["2020/Q1"].previous_revenue == Decimal(100) and cal["2020/Q3"].change_percentage is None


def fhv_df(spark, rows):
    return spark.createDataFrame(rows, FHV_RAW)


def test_duration_truncates_toward_zero(spark):
    t = dt.datetime(2019, 11, 1, 0, 0, 0, 900000)
    u = dt.datetime(2019, 11, 1, 0, 0, 2, 100000)
    rows = [("B00001", t, u, 1, 2, None, None), ("B00001", u, t, 1, 2, None, None)]
    zd = core.build_zone_dimension(zones_df(spark))
    trips = core.build_fhv_zone_trips(staging.stage_fhv_trips(fhv_df(spark, rows)), zd)
    assert sorted(r.trip_duration for r in core.fhv_trip_durations(trips).collect()) == [-1, 1]


def test_slow_dropoff_zone_ranks_ties_and_names(spark):
    base = dt.datetime(2019, 11, 3, 10, 0, 0)
    rows = []
    # Route p90 values: 1->1 is 190 (100, 200), 1->2 and 1->3 are 150, 1->264 is dropped (Unknown).
    for d in (100, 200):
        rows.append(("B1", base, base + dt.timedelta(seconds=d), 1, 1, None, None))
    rows.append(("B1", base, base + dt.timedelta(seconds=150), 1, 2, None, None))
    rows.append(("B1", base, base + dt.timedelta(seconds=150), 1, 3, None, None))
    rows.append(("B1", base, base - dt.timedelta(seconds=60), 2, 3, None, None))
    zd = core.build_zone_dimension(zones_df(spark))
    trips = core.build_fhv_zone_trips(staging.stage_fhv_trips(fhv_df(spark, rows)), zd)
    got = sorted(r.dropoff_zone for r in marts.slow_dropoff_zones(trips, zd, pickup_ids=(1,)).collect())
    # Pickup name Harbor covers ids 1 and 2: p90 190, 150, 150, -60 -> rank 2 is 150 (Harbor, Mill).
    assert got == ["Harbor", "Mill"]


def test_fact_keeps_only_known_zones_and_coverage_adds_up(spark):
    rows = [green_row(lpep_pickup_datetime=T0 + dt.timedelta(minutes=i), PULocationID=pu, DOLocationID=do)
            for i, (pu, do) in enumerate([(1, 2), (1, 264), (1, 999), (None, 2), (3, 265)])]
    green = staging.stage_green_trips(green_df(spark, rows))
    yellow = staging.stage_yellow_trips(yellow_df(spark, []))
    zd = core.build_zone_dimension(zones_df(spark))
    fact = core.build_fact_trips(green, yellow, zd).collect()
    assert [(r.pickup_locationid, r.dropoff_locationid, r.dropoff_zone) for r in fact] == [(1, 2, "Harbor")]
    cov = reports.fact_zone_coverage(core.tagged_taxi_trips(green, yellow), zd).collect()[0]
    assert (cov.staged, cov.kept, cov.null_zone, cov.unmatched, cov.unknown_zone) == (5, 1, 1, 1, 2)
    assert {r.service_zone for r in zd.collect()} == {"Airports", "Green Zone", "Yellow Zone", "N/A"}


def test_quality_report_severity_and_status(spark):
    rows = [green_row(DOLocationID=999, payment_type=6.0), green_row(lpep_pickup_datetime=T0 + dt.timedelta(minutes=1), payment_type=7.0)]
    green = staging.stage_green_trips(green_df(spark, rows))
    yellow = staging.stage_yellow_trips(yellow_df(spark, [yellow_row()]))
    report = {r.check_name: r for r in checks.taxi_quality_report(green, yellow, zones_df(spark)).collect()}
    assert len(report) == 10
    assert report["green_dropoff_locationid_relationships"].status == "error"
    assert report["green_payment_type_accepted_values"].failures == 2
    assert report["green_payment_type_accepted_values"].status == "warn"
    assert report["yellow_tripid_unique"].status == "pass"


def test_shared_zone_names(spark):
    got = reports.shared_zone_names(zones_df(spark)).collect()
    assert [(r.zone, r.location_ids) for r in got] == [("Harbor", [1, 2])]


def test_exact_percentile_weighted_equals_unweighted(spark):
    from cabflow.operators.percentiles import exact_percentiles

    values = spark.createDataFrame([("a", v) for v in (1, 2, 2, 3, 7, 7, 7, 10)], "g string, v long")
    plain = exact_percentiles(values, ["g"], "v", {"p": "0.9"}, rows_name="n").collect()
    counts = values.groupBy("g", "v").agg(F.count(F.lit(1)).alias("w"))
    weighted = exact_percentiles(counts, ["g"], "v", {"p": "0.9"}, rows_name="n", weight="w").collect()
    assert plain == weighted and plain[0].p == Decimal("7.900000000")


def test_trip_ids_follow_the_text_of_the_surviving_row(spark):
    # Made-up keys: padded, in another notation, and missing.
    keys = [(" 1", "2020-04-01 08:00:00"), ("1", "2020-04-01 8:00:01"), ("2", "2020-04-01 08:00:02.5"), ("2", None), ("2", None)]
    rows = [yellow_row(VendorID=vendor, tpep_pickup_datetime=pickup) for vendor, pickup in keys]
    found = sorted(r.tripid for r in staging.stage_yellow_trips(yellow_df(spark, rows)).collect())
    assert found == sorted(hashlib.md5(f"{vendor}-{pickup or '<null>'}".encode()).hexdigest() for vendor, pickup in set(keys))


def test_trips_with_a_pickup_are_not_sorted_before_the_shuffle(spark, tmp_path):
    # A scan task holds far more rows than fit in memory at once.
    yellow_df(spark, [yellow_row()]).write.parquet(str(tmp_path / "yellow"))
    raw = spark.read.schema(YELLOW_RAW).parquet(str(tmp_path / "yellow"))
    plan = staging.stage_yellow_trips(raw)._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan[plan.index("Exchange") :].split("Scan parquet")[0]
    assert "Sort" not in before_shuffle and "Aggregate" not in before_shuffle
