"""Operational reports over staged trips, the taxi fact and the FHV zone trips.

All reports are single aggregations (hash aggregates with a map-side partial phase), so a
hot key such as the busiest airport or the largest dispatching base is combined on every
input partition before the shuffle and never lands whole in one task. Where a report
compares a period with the one a year earlier, it uses a ``lag`` over the already
aggregated rows instead of a self-join: the window then sees one row per service and
period, which is small at any data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.functions import (
    cast_timestamp,
    duration_seconds,
    hour_start,
    percent_change,
    pickup_month,
    pickup_quarter,
    pickup_year,
    year_quarter_label,
)
from cabflow.operators.percentiles import exact_percentiles
from cabflow.operators.relational import bounded_broadcast, top_k_with_ties
from cabflow.plans.core import FHV_LABEL, GREEN_LABEL, YELLOW_LABEL, attach_zones, tagged_taxi_trips
from cabflow.plans.marts import fare_percentile_summary, qualifying_fares, quarterly_revenue
from cabflow.schemas import DEC_SQL

DAY_SECONDS = 86_400


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def with_pickup_month(df: DataFrame, ts: str = "pickup_datetime") -> DataFrame:
    """Add ``pk_year`` and ``pk_month`` of the pickup time (NULL for a NULL pickup)."""
    return df.withColumns({"pk_year": pickup_year(ts), "pk_month": pickup_month(ts)})


def service_rows(green_staged: DataFrame, yellow_staged: DataFrame, fhv_staged: DataFrame | None, columns: dict[str, Column | str]) -> DataFrame:
    """Project the same named expressions from each service's staged rows and tag them.

    ``columns`` maps output names to expressions over the staged columns; the location id
    columns differ between taxi and FHV staging, so ``location_id`` is filled per service.
    """

    def project(df: DataFrame, label: str, location: str) -> DataFrame:
        exprs = [F.lit(label).alias("service_type")]
        for name, expr in columns.items():
            if name == "location_id":
                exprs.append(F.col(location).alias(name))
            else:
                exprs.append((F.col(expr) if isinstance(expr, str) else expr).alias(name))
        return df.select(*exprs)

    out = project(green_staged, GREEN_LABEL, "pickup_locationid").unionByName(project(yellow_staged, YELLOW_LABEL, "pickup_locationid"))
    if fhv_staged is not None:
        out = out.unionByName(project(fhv_staged, FHV_LABEL, "pickup_location_id"))
    return out


# --- trip counts and growth -----------------------------------------------------------------


def daily_trip_counts(green_staged: DataFrame, yellow_staged: DataFrame, fhv_staged: DataFrame) -> DataFrame:
    """Trips per service and pickup date; NULL pickups left out, FHV repeats counted."""
    rows = service_rows(green_staged, yellow_staged, fhv_staged, {"pickup_date": F.to_date("pickup_datetime")})
    return rows.where(F.col("pickup_date").isNotNull()).groupBy("service_type", "pickup_date").agg(F.count(F.lit(1)).alias("trips"))


def _previous_year(df: DataFrame, partition_by: Sequence[str], value: str, name: str) -> DataFrame:
    """``name`` = ``value`` of the row one year earlier in the same partition, else NULL."""
    w = Window.partitionBy(*partition_by).orderBy("pk_year")
    prev_year = F.lag("pk_year", 1).over(w)
    prev_value = F.lag(value, 1).over(w)
    return df.withColumn(name, F.when(prev_year == F.col("pk_year") - 1, prev_value))


def monthly_trip_growth(green_staged: DataFrame, yellow_staged: DataFrame, fhv_staged: DataFrame) -> DataFrame:
    """Staged trips per service and month against the same month one year earlier."""
    rows = service_rows(
        green_staged, yellow_staged, fhv_staged, {"pk_year": pickup_year("pickup_datetime"), "pk_month": pickup_month("pickup_datetime")}
    ).where(F.col("pk_year").isNotNull())
    counts = rows.groupBy("service_type", "pk_year", "pk_month").agg(F.count(F.lit(1)).alias("trips"))
    lagged = _previous_year(counts, ["service_type", "pk_month"], "trips", "prev_year_trips")
    return lagged.select(
        "service_type",
        "pk_year",
        "pk_month",
        "trips",
        F.col("prev_year_trips").cast("bigint").alias("prev_year_trips"),
        percent_change("trips", "prev_year_trips").alias("change_percentage"),
    )


def quarterly_revenue_growth_by_calendar(green_staged: DataFrame, yellow_staged: DataFrame) -> DataFrame:
    """Each quarter's revenue against the same quarter of the previous calendar year."""
    totals = quarterly_revenue(tagged_taxi_trips(green_staged, yellow_staged))
    lagged = _previous_year(totals, ["service_type", "pk_quarter"], "revenue", "previous_revenue")
    return lagged.select(
        "service_type",
        year_quarter_label("pk_year", "pk_quarter").alias("year_quarter"),
        "revenue",
        F.col("previous_revenue").cast(DEC_SQL).alias("previous_revenue"),
        percent_change("revenue", "previous_revenue").alias("change_percentage"),
    )


def hourly_pickups_by_zone(green_staged: DataFrame, yellow_staged: DataFrame, fhv_staged: DataFrame) -> DataFrame:
    """Trips per service, pickup hour and pickup location id (any id, NULL included)."""
    rows = service_rows(
        green_staged,
        yellow_staged,
        fhv_staged,
        {"pickup_hour": hour_start("pickup_datetime"), "location_id": "location_id"},
    )
    return rows.where(F.col("pickup_hour").isNotNull()).groupBy("service_type", "pickup_hour", "location_id").agg(F.count(F.lit(1)).alias("trips"))


# --- taxi summaries -------------------------------------------------------------------------


def monthly_service_summary(tagged: DataFrame) -> DataFrame:
    """Trips, exact revenue, mean fare and mean distance per service and pickup month."""
    return with_pickup_month(tagged).groupBy("service_type", "pk_year", "pk_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").cast(DEC_SQL).alias("revenue"),
        F.avg(F.col("fare_amount")).cast("double").alias("mean_fare"),
        F.avg(F.col("trip_distance")).cast("double").alias("mean_distance"),
    )


def payment_mix_by_month(tagged: DataFrame) -> DataFrame:
    """Trips and revenue per service, pickup month and payment description."""
    return with_pickup_month(tagged).groupBy("service_type", "pk_year", "pk_month", "payment_type_description").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").cast(DEC_SQL).alias("revenue"),
    )


def refund_trips_by_month(tagged: DataFrame) -> DataFrame:
    """Number and exact amount of trips with a negative total per service and month."""
    return (
        with_pickup_month(tagged.where(F.col("total_amount") < 0))
        .groupBy("service_type", "pk_year", "pk_month")
        .agg(F.count(F.lit(1)).alias("refunds"), F.sum("total_amount").cast(DEC_SQL).alias("refund_amount"))
    )


def _duration_anomaly_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    d = duration_seconds("pickup_datetime", "dropoff_datetime")
    return with_pickup_month(df).withColumn("_d", d).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trips"),
        _count_if(F.col("_d") < 0).alias("negative"),
        _count_if(F.col("_d").isNull()).alias("missing"),
        _count_if(F.col("_d") > DAY_SECONDS).alias("over_day"),
    )


def taxi_duration_anomalies(tagged: DataFrame) -> DataFrame:
    """Per service and month, trips with negative, missing or longer-than-a-day durations."""
    return _duration_anomaly_counts(tagged, ["service_type", "pk_year", "pk_month"])


def fhv_duration_anomalies(fhv_staged: DataFrame) -> DataFrame:
    """Per month, for-hire trips with negative, missing or longer-than-a-day durations."""
    return _duration_anomaly_counts(fhv_staged, ["pk_year", "pk_month"])


def monthly_fare_percentiles_all_months(tagged: DataFrame) -> DataFrame:
    """Rounded exact p90 / p95 / p97 fares of valid cash and card trips for every month."""
    dated = with_pickup_month(tagged.where(F.col("pickup_datetime").isNotNull()))
    return fare_percentile_summary(dated, ["service_type", "pk_year", "pk_month"])


# --- zone coverage ---------------------------------------------------------------------------


def _classify_zones(trips: DataFrame, zone_dim: DataFrame, pickup_key: str, dropoff_key: str) -> Column:
    """Class of each trip under the zone join: null_zone, unmatched, unknown_zone or kept."""
    return F.when(F.col(pickup_key).isNull() | F.col(dropoff_key).isNull(), "null_zone").when(
        F.col("_pu_found").isNull() | F.col("_do_found").isNull(), "unmatched"
    ).when(~F.col("_pu_known") | ~F.col("_do_known"), "unknown_zone").otherwise("kept")


def _with_zone_flags(trips: DataFrame, zone_dim: DataFrame, pickup_key: str, dropoff_key: str) -> DataFrame:
    flags = bounded_broadcast(
        zone_dim.select(
            "locationid",
            F.lit(True).alias("_found"),
            F.coalesce(F.col("borough").isNotNull() & (F.col("borough") != "Unknown"), F.lit(False)).alias("_known"),
        )
    )
    pu = flags.select(F.col("locationid").alias("_pu_id"), F.col("_found").alias("_pu_found"), F.col("_known").alias("_pu_known"))
    do = flags.select(F.col("locationid").alias("_do_id"), F.col("_found").alias("_do_found"), F.col("_known").alias("_do_known"))
    joined = trips.join(pu, trips[pickup_key] == pu["_pu_id"], "left").join(do, F.col(dropoff_key) == do["_do_id"], "left")
    return joined.withColumn("_class", _classify_zones(joined, zone_dim, pickup_key, dropoff_key))


def _coverage(trips: DataFrame, zone_dim: DataFrame, keys: Sequence[str], pickup_key: str, dropoff_key: str, order: Sequence[str]) -> DataFrame:
    classified = _with_zone_flags(with_pickup_month(trips), zone_dim, pickup_key, dropoff_key)
    counts = {c: _count_if(F.col("_class") == c).alias(c) for c in ("kept", "null_zone", "unmatched", "unknown_zone")}
    return classified.groupBy(*keys).agg(F.count(F.lit(1)).alias("staged"), *[counts[c] for c in order])


def fact_zone_coverage(tagged: DataFrame, zone_dim: DataFrame) -> DataFrame:
    """Per service and month: staged trips, and how many the zone join keeps or drops and why."""
    return _coverage(
        tagged,
        zone_dim,
        ["service_type", "pk_year", "pk_month"],
        "pickup_locationid",
        "dropoff_locationid",
        ["kept", "null_zone", "unmatched", "unknown_zone"],
    )


def fhv_zone_coverage(fhv_staged: DataFrame, zone_dim: DataFrame) -> DataFrame:
    """Per month: staged for-hire trips, and how many the zone join keeps or drops and why."""
    return _coverage(
        fhv_staged,
        zone_dim,
        ["pk_year", "pk_month"],
        "pickup_location_id",
        "dropoff_location_id",
        ["kept", "null_zone", "unknown_zone", "unmatched"],
    )


# --- reports over the taxi fact -----------------------------------------------------------


def trips_per_pickup_zone_month(fact: DataFrame) -> DataFrame:
    """Trips and revenue per service, pickup month and known pickup zone."""
    return with_pickup_month(fact).groupBy("service_type", "pk_year", "pk_month", "pickup_locationid").agg(
        F.first("pickup_borough").alias("pickup_borough"),
        F.first("pickup_zone").alias("pickup_zone"),
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").cast(DEC_SQL).alias("revenue"),
    )


def top_revenue_pickup_zones(zone_month: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pickup zones with the highest revenue per service and month, ties kept."""
    ranked = top_k_with_ties(zone_month, "revenue", ["service_type", "pk_year", "pk_month"], k, "revenue_rank")
    return ranked.select("service_type", "pk_year", "pk_month", "pickup_locationid", "pickup_zone", "revenue", "revenue_rank")


def borough_flow_matrix(fact: DataFrame) -> DataFrame:
    """Trips between each pickup and drop-off borough per service and month."""
    return with_pickup_month(fact).groupBy("service_type", "pk_year", "pk_month", "pickup_borough", "dropoff_borough").agg(
        F.count(F.lit(1)).alias("trips")
    )


def revenue_by_pickup_borough_quarter(fact: DataFrame) -> DataFrame:
    """Revenue and trips per service, pickup quarter and pickup borough."""
    dated = fact.withColumns({"pk_year": pickup_year("pickup_datetime"), "pk_quarter": pickup_quarter("pickup_datetime")})
    return dated.groupBy("service_type", "pk_year", "pk_quarter", "pickup_borough").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").cast(DEC_SQL).alias("revenue"),
    )


def service_zone_trip_mix(fact: DataFrame, zone_dim: DataFrame) -> DataFrame:
    """Taxi trips per service, month and the pickup zone's service zone."""
    side = bounded_broadcast(zone_dim.select(F.col("locationid").alias("_sz_id"), F.col("service_zone").alias("pickup_service_zone")))
    joined = with_pickup_month(fact).join(side, F.col("pickup_locationid") == side["_sz_id"], "left")
    return joined.groupBy("service_type", "pk_year", "pk_month", "pickup_service_zone").agg(F.count(F.lit(1)).alias("trips"))


def borough_fare_percentiles(fact: DataFrame) -> DataFrame:
    """Exact, unrounded median and p90 fare of valid trips per service, month and pickup borough."""
    keys = ["service_type", "pk_year", "pk_month", "pickup_borough"]
    exact = exact_percentiles(qualifying_fares(with_pickup_month(fact)), keys, "fare_amount", {"fare_p50": "0.5", "fare_p90": "0.9"}, rows_name="trips")
    return exact.select(*keys, "trips", F.col("fare_p50").cast("double").alias("fare_p50"), F.col("fare_p90").cast("double").alias("fare_p90"))


def taxi_route_travel_time_p90(fact: DataFrame) -> DataFrame:
    """Exact p90 of signed whole-second durations and trips per service, month and route."""
    keys = ["service_type", "pk_year", "pk_month", "pickup_locationid", "dropoff_locationid"]
    durations = with_pickup_month(fact).withColumn("trip_duration", duration_seconds("pickup_datetime", "dropoff_datetime"))
    p90 = exact_percentiles(durations, keys, "trip_duration", {"trip_duration_p90": "0.9"}, rows_name="trips")
    return p90.select(*keys, "trips", F.col("trip_duration_p90").cast("double").alias("trip_duration_p90"))


def airport_trip_share_by_month(tagged: DataFrame, zone_dim: DataFrame, airport_zone: str = "Airports") -> DataFrame:
    """Per service and pickup month: trips between known zones, those starting or ending in
    an airport service zone, and their share.

    The zone lookup is joined once per trip end (broadcast after its size check), so the
    trips are never shuffled before the one aggregate.
    """
    trips = attach_zones(with_pickup_month(tagged), zone_dim, "pickup_locationid", "dropoff_locationid", columns=("service_zone",))
    airport = (F.col("pickup_service_zone") == airport_zone) | (F.col("dropoff_service_zone") == airport_zone)
    counts = trips.groupBy("service_type", "pk_year", "pk_month").agg(
        F.count(F.lit(1)).alias("trips"), _count_if(airport).alias("airport_trips")
    )
    return counts.withColumn("airport_share", F.col("airport_trips").cast("double") / F.col("trips"))


def weekday_hour_travel_time_p90(fhv_zone_trips: DataFrame) -> DataFrame:
    """Exact p90 of signed whole-second for-hire travel time and trips per pickup weekday
    (1 Sunday to 7 Saturday) and hour of day, over every route between known zones.

    Trips without a pickup time are left out. The value counts behind the percentile are
    combined map-side, so each of the 168 groups reaches its task as distinct durations.
    """
    rows = fhv_zone_trips.where(F.col("pickup_datetime").isNotNull()).select(
        F.dayofweek("pickup_datetime").cast("bigint").alias("pickup_weekday"),
        F.hour("pickup_datetime").cast("bigint").alias("pickup_hour"),
        duration_seconds("pickup_datetime", "dropoff_datetime").alias("trip_duration"),
    )
    keys = ["pickup_weekday", "pickup_hour"]
    p90 = exact_percentiles(rows, keys, "trip_duration", {"trip_duration_p90": "0.9"}, rows_name="trips")
    return p90.select(*keys, "trips", F.col("trip_duration_p90").cast("double").alias("trip_duration_p90"))


def all_service_zone_volume(fact: DataFrame, fhv_zone_trips: DataFrame) -> DataFrame:
    """Trips by green, yellow and for-hire vehicles side by side per month and known pickup zone."""
    taxi = with_pickup_month(fact).select(
        "pk_year", "pk_month", F.col("pickup_locationid").alias("pickup_location_id"), "pickup_zone", "service_type"
    )
    fhv = fhv_zone_trips.select("pk_year", "pk_month", "pickup_location_id", "pickup_zone", F.lit(FHV_LABEL).alias("service_type"))
    rows = taxi.unionByName(fhv)
    return rows.groupBy("pk_year", "pk_month", "pickup_location_id").agg(
        F.first("pickup_zone").alias("pickup_zone"),
        _count_if(F.col("service_type") == GREEN_LABEL).alias("green"),
        _count_if(F.col("service_type") == YELLOW_LABEL).alias("yellow"),
        _count_if(F.col("service_type") == FHV_LABEL).alias("fhv"),
    )


# --- for-hire reports -------------------------------------------------------------------------


def fhv_base_monthly_volume(fhv_staged: DataFrame) -> DataFrame:
    """Trips and shared rides per dispatching base (as given) and pickup month."""
    return with_pickup_month(fhv_staged).groupBy("dispatching_base_num", "pk_year", "pk_month").agg(
        F.count(F.lit(1)).alias("trips"), _count_if(F.col("sr_flag") == "1").alias("shared_trips")
    )


def fhv_affiliation_mismatch(fhv_staged: DataFrame) -> DataFrame:
    """Per dispatching base: trips, unaffiliated trips and trips naming a different base."""
    aff = F.col("affiliated_base_number")
    return fhv_staged.groupBy("dispatching_base_num").agg(
        F.count(F.lit(1)).alias("trips"),
        _count_if(aff.isNull()).alias("unaffiliated"),
        _count_if(aff.isNotNull() & (aff != F.col("dispatching_base_num"))).alias("mismatched"),
    )


def fhv_pickups_per_zone_month(fhv_zone_trips: DataFrame) -> DataFrame:
    """For-hire trips per pickup zone and month with the share of shared rides."""
    counts = fhv_zone_trips.groupBy("pk_year", "pk_month", "pickup_location_id").agg(
        F.first("pickup_borough").alias("pickup_borough"),
        F.first("pickup_zone").alias("pickup_zone"),
        F.count(F.lit(1)).alias("trips"),
        _count_if(F.col("sr_flag") == "1").alias("shared_trips"),
    )
    return counts.withColumn("shared_share", F.col("shared_trips").cast("double") / F.col("trips").cast("double"))


def busiest_fhv_routes(route_p90: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` routes with most trips per pickup month, ties at the boundary kept."""
    ranked = top_k_with_ties(route_p90, "trips", ["pk_year", "pk_month"], k, "route_rank")
    return ranked.select("pk_year", "pk_month", "pickup_location_id", "dropoff_location_id", "trips", "route_rank")


# --- raw-feed reports ------------------------------------------------------------------------


def null_vendor_rows(green_raw: DataFrame, yellow_raw: DataFrame) -> DataFrame:
    """Raw rows and raw rows without a vendor, per taxi service."""

    def one(df: DataFrame, label: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("raw_rows"), _count_if(F.col("VendorID").isNull()).alias("null_vendor_rows")).select(
            F.lit(label).alias("service_type"), "raw_rows", "null_vendor_rows"
        )

    return one(green_raw, GREEN_LABEL).unionByName(one(yellow_raw, YELLOW_LABEL))


#: Start and excluded end of the pickups that the feeds are expected to hold.
TAXI_PERIOD = ("2019-01-01 00:00:00", "2021-01-01 00:00:00")
FHV_PERIOD = ("2019-01-01 00:00:00", "2020-01-01 00:00:00")


def out_of_range_pickups(
    green_raw: DataFrame,
    yellow_raw: DataFrame,
    fhv_raw: DataFrame,
    taxi_period: tuple[str, str] = TAXI_PERIOD,
    fhv_period: tuple[str, str] = FHV_PERIOD,
) -> DataFrame:
    """Raw rows whose pickup is NULL or outside ``[start, end)`` of the service's period, by year."""

    def one(df: DataFrame, label: str, ts: str, period: tuple[str, str]) -> DataFrame:
        t = cast_timestamp(ts)
        start, end = (F.lit(p).cast("timestamp_ntz") for p in period)
        return df.select(F.lit(label).alias("service_type"), t.alias("_t")).where(F.col("_t").isNull() | (F.col("_t") < start) | (F.col("_t") >= end))

    rows = (
        one(green_raw, GREEN_LABEL, "lpep_pickup_datetime", taxi_period)
        .unionByName(one(yellow_raw, YELLOW_LABEL, "tpep_pickup_datetime", taxi_period))
        .unionByName(one(fhv_raw, FHV_LABEL, "pickup_datetime", fhv_period))
    )
    return rows.groupBy("service_type", pickup_year("_t").alias("pk_year")).agg(F.count(F.lit(1)).alias("rows"))


def dedup_loss_report(typed_raw: DataFrame, raw_columns: Sequence[str], label: str) -> DataFrame:
    """Per pickup month: raw rows, staged rows (groups), rows removed and conflicting groups.

    ``typed_raw`` holds the raw columns plus the converted ``vendorid`` and
    ``pickup_datetime`` that staging groups by. A group conflicts when its raw rows are
    not all equal in every raw column (NULL equal to NULL): the least and greatest row of
    the group then differ. One aggregate per group, with a map-side partial phase.
    """
    row = F.struct(*[F.col(c) for c in raw_columns])
    groups = typed_raw.groupBy("vendorid", "pickup_datetime").agg(
        F.count(F.lit(1)).alias("_rows"), F.min(row).alias("_lo"), F.max(row).alias("_hi")
    )
    per_group = with_pickup_month(groups).withColumn("_conflict", ~F.col("_lo").eqNullSafe(F.col("_hi")))
    return per_group.groupBy("pk_year", "pk_month").agg(
        F.sum("_rows").cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).alias("staged_rows"),
        _count_if(F.col("_conflict")).alias("conflicting_keys"),
    ).select(
        F.lit(label).alias("service_type"),
        "pk_year",
        "pk_month",
        "raw_rows",
        "staged_rows",
        (F.col("raw_rows") - F.col("staged_rows")).alias("removed"),
        "conflicting_keys",
    )


def raw_column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULL count and exact distinct non-NULL count of every column of every table; zeros for a table without rows.

    Each table is unpivoted to (column, value-as-text) and aggregated twice: first per
    distinct (column, value) with a map-side combine, then per column. Floating zeros are
    normalised first so ``-0.0`` and ``0.0`` count as one value, as they compare equal.
    """
    out = None
    for name, df in tables.items():
        values = []
        for f in df.schema.fields:
            c = F.col(f"`{f.name}`")
            if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
                c = F.when(c == 0, F.lit(0.0)).otherwise(c)
            values.append(F.struct(F.lit(f.name).alias("column_name"), c.cast("string").alias("value")))
        long = df.select(F.explode(F.array(*values)).alias("_cv")).select("_cv.column_name", "_cv.value")
        per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
        names = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in df.columns])), F.lit(None).cast("string"), F.lit(0))
        per_value = per_value.unionAll(names)
        per_column = per_value.groupBy("column_name").agg(
            F.sum("_n").cast("bigint").alias("rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("_n")).otherwise(0)).cast("bigint").alias("null_values"),
            F.count("value").alias("distinct_values"),
        )
        part = per_column.select(F.lit(name).alias("table_name"), "column_name", "rows", "null_values", "distinct_values")
        out = part if out is None else out.unionByName(part)
    return out


def shared_zone_names(zones: DataFrame) -> DataFrame:
    """Zone names given to more than one location id, with the ascending list of ids."""
    return (
        zones.where(F.col("zone").isNotNull())
        .groupBy("zone")
        .agg(F.sort_array(F.collect_list(F.col("locationid").cast("bigint"))).alias("location_ids"))
        .where(F.size("location_ids") > 1)
    )
