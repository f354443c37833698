"""Taxi revenue explained: what drove its change from year to year, and subtotals at every level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions import extract_date_parts, pickup_in_years, pickup_quarter, pickup_year, year_quarter_label
from cabflow.schemas import DEC_SQL


def revenue_change_drivers(tagged: DataFrame, year: int = 2020) -> DataFrame:
    """Each quarter's revenue of ``year`` against the year before, per service and pickup location id.

    ``volume_effect`` is what the change in trips would have brought at last year's revenue per trip, all of the
    revenue where there were none; ``average_effect`` is the rest of the change. Both years are
    summed in one aggregation.
    """
    rows = tagged.where(pickup_in_years("pickup_datetime", (year - 1, year)))
    now = pickup_year("pickup_datetime") == year

    def trips(which):
        return F.count_if(which)

    def revenue(which):
        return F.coalesce(F.sum(F.when(which, F.col("total_amount"))), F.lit(0)).cast(DEC_SQL)

    sums = rows.groupBy("service_type", pickup_quarter("pickup_datetime").alias("quarter"), "pickup_locationid").agg(
        trips(now).alias("trips"), trips(~now).alias("previous_trips"), revenue(now).alias("revenue"), revenue(~now).alias("previous_revenue")
    )
    current, previous = F.col("revenue").cast("double"), F.col("previous_revenue").cast("double")
    more = F.col("trips") - F.col("previous_trips")
    volume = F.when(F.col("previous_trips") == 0, current).otherwise(more * previous / F.nullif("previous_trips", F.lit(0)))
    return sums.select(
        "service_type",
        year_quarter_label(F.lit(year), "quarter").alias("year_quarter"),
        "pickup_locationid",
        "trips",
        "previous_trips",
        "revenue",
        "previous_revenue",
        volume.alias("volume_effect"),
        (current - previous - volume).alias("average_effect"),
    )


def revenue_with_subtotals(fact: DataFrame) -> DataFrame:
    """Trips and revenue by service, pickup borough and month, with all subtotals and the grand total.

    ``level`` names the dimensions of a row, as in ``service+month``, or is ``total``; the others are NULL. Trips
    are summed once at the finest level, and the subtotals are made from those few rows.
    """
    month = extract_date_parts("pickup_datetime", ("year", "month"))
    dated = fact.select(
        F.col("service_type").alias("service"),
        F.col("pickup_borough").alias("borough"),
        F.struct(month["year"].alias("year"), month["month"].alias("month")).alias("month"),
        "total_amount",
    )
    dimensions = ["service", "borough", "month"]
    finest = dated.groupBy(*dimensions).agg(F.count("*").alias("trips"), F.sum("total_amount").cast(DEC_SQL).alias("revenue"))
    names = F.concat_ws("+", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in dimensions])
    levels = finest.cube(*dimensions).agg(names.alias("level"), F.sum("trips").alias("trips"), F.sum("revenue").cast(DEC_SQL).alias("revenue"))
    return levels.where("trips > 0").select(
        F.when(F.col("level") == "", "total").otherwise(F.col("level")).alias("level"),
        F.col("service").alias("service_type"),
        F.col("borough").alias("pickup_borough"),
        F.col("month.year").alias("pk_year"),
        F.col("month.month").alias("pk_month"),
        "trips",
        "revenue",
    )
