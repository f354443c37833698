"""What past trips lead one to expect: daily demand per zone, and the fare of a single trip."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.config import checkpoint_root
from cabflow.functions import duration_seconds
from cabflow.operators.relational import filter_known_zones
from cabflow.plans.marts import qualifying_fares

#: Trips' worth of trust in the usual week of all zones, against a zone's own record for a weekday.
USUAL_WEEK_TRIPS = 20.0

#: Trips that are alike in these respects, closest likeness first, and how many it takes for a median to count.
LIKENESS = (
    (("service_type", "rate", "miles", "minutes"), 10),
    (("service_type", "miles", "minutes"), 5),
    (("service_type", "minutes"), 5),
    (("service_type",), 1),
    ((), 1),
)


def _between(column: str, first: dt.date, after: dt.date) -> Column:
    moment = F.col(column)
    return (moment >= F.lit(str(first)).cast("timestamp_ntz")) & (moment < F.lit(str(after)).cast("timestamp_ntz"))


def zone_demand_forecast(fhv_staged: DataFrame, zone_dim: DataFrame, year: int = 2019, month: int = 12, weeks: int = 8) -> DataFrame:
    """For-hire pickups of every known zone on each day of a month, with a forecast from the ``weeks`` before it.

    A zone's trips on a weekday are expected to be its share of all trips times that weekday's. Its own
    record for the weekday corrects this, the more trips there are to go by. A zone without earlier
    trips is forecast none.
    """
    first = dt.date(year, month, 1)
    after = (first + dt.timedelta(days=31)).replace(day=1)
    zones = filter_known_zones(zone_dim).select(F.col("locationid").alias("pickup_location_id")).distinct()

    def daily(start: dt.date, end: dt.date) -> DataFrame:
        trips = fhv_staged.where(_between("pickup_datetime", start, end))
        return trips.groupBy("pickup_location_id", F.to_date("pickup_datetime").alias("pickup_date")).agg(F.count("*").alias("trips"))

    weekday = F.dayofweek("pickup_date").alias("weekday")
    past = daily(first - dt.timedelta(weeks=weeks), first).groupBy("pickup_location_id", weekday).agg(F.sum("trips").alias("own"))
    week = zones.withColumn("weekday", F.explode(F.sequence(F.lit(1), F.lit(7)))).join(past, ["pickup_location_id", "weekday"], "left").fillna(0, ["own"])

    # These windows hold seven rows a zone.
    of_zone, of_day, of_all = (F.sum("own").over(Window.partitionBy(*keys)) for keys in (["pickup_location_id"], ["weekday"], []))
    usual = F.coalesce(F.try_divide(of_zone.cast("double") * of_day, of_all), F.lit(0.0))
    record = (F.col("own") + USUAL_WEEK_TRIPS) / (F.col("usual") + USUAL_WEEK_TRIPS)
    forecast = week.withColumn("usual", usual).select("pickup_location_id", "weekday", (F.col("usual") * record / weeks).alias("predicted_trips"))

    last = after - dt.timedelta(days=1)
    days = zones.withColumn("pickup_date", F.explode(F.sequence(F.lit(first), F.lit(last)))).withColumn("weekday", F.dayofweek("pickup_date"))
    return days.join(forecast, ["pickup_location_id", "weekday"]).join(daily(first, after), ["pickup_location_id", "pickup_date"], "left").select(
        "pickup_location_id", "pickup_date", F.coalesce("trips", F.lit(0)).alias("actual_trips"), "predicted_trips"
    )


def fare_audit(tagged: DataFrame, learn_year: int = 2019, audit_year: int = 2020) -> DataFrame:
    """Each valid cash or card trip of ``audit_year`` with the fare that such a trip cost in ``learn_year``.

    The expected fare is the (approximate) median of the earlier trips most like it by ``LIKENESS``: rate,
    half miles and two-minute steps of travel time. Extreme values share one step, so the medians stay few
    whatever the data hold. Without any earlier trip it is 0.
    """
    seconds = duration_seconds("pickup_datetime", "dropoff_datetime")
    trips = qualifying_fares(tagged).withColumns(
        {
            "rate": F.when(F.col("ratecodeid").between(1, 6), F.col("ratecodeid")).otherwise(0),
            "miles": F.least(F.floor(F.col("trip_distance") * 2), F.lit(60)).cast("int"),
            "minutes": F.when(seconds > 0, F.least(F.floor(seconds / 120), F.lit(60))).otherwise(-1).cast("int"),
        }
    )

    def of_year(year: int) -> DataFrame:
        return trips.where(_between("pickup_datetime", dt.date(year, 1, 1), dt.date(year + 1, 1, 1)))

    steps = LIKENESS[0][0]
    median = F.percentile_approx(F.col("fare_amount").cast("double"), 0.5, 1000)
    sets = [[F.col(c) for c in keys] for keys, _ in LIKENESS]
    medians = of_year(learn_year).groupingSets(sets, *steps).agg(F.grouping_id().alias("level"), F.count("*").alias("n"), median.alias("fare"))
    checkpoint_root(tagged.sparkSession)  # ``checkpoint`` needs the folder to be set
    medians = medians.where("n > 0").checkpoint()

    found = of_year(audit_year)
    for number, (keys, fewest) in enumerate(LIKENESS):
        # The bits of a grouping id tell which columns were left out.
        level = sum(1 << (len(steps) - 1 - i) for i, column in enumerate(steps) if column not in keys)
        alike = medians.where((F.col("level") == level) & (F.col("n") >= fewest)).select(*keys, F.col("fare").alias(f"fare_{number}"))
        found = found.join(F.broadcast(alike), list(keys), "left") if keys else found.join(F.broadcast(alike), F.lit(True), "left")
    expected = F.coalesce(*[f"fare_{number}" for number in range(len(LIKENESS))], F.lit(0.0))
    return found.select("service_type", "vendorid", "pickup_datetime", "fare_amount", expected.alias("expected_fare"))
