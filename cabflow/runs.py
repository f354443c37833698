"""Runnable jobs: each reads the raw tables of one data folder and returns its result.

Every function takes a Spark session and the folder holding ``green_trips.parquet``,
``yellow_trips.parquet``, ``fhv_trips.parquet`` and ``taxi_zones.parquet`` and returns a
DataFrame; nothing is collected to the driver.

* The staging jobs also publish their result as a session view named after the job, for
  later jobs of the same session.
* The model jobs (zone dimension, both fact tables, the three marts) write their result
  as a table named after the job under the session's ``spark.checkpoint.dir`` and return the
  stored table. A complete new version replaces the last one; a failed run changes nothing.
* Taxi reports read staged trips that are stored once, under the same folder, for each state of the raw
  feeds' files. The first report after a delivery stages and stores them; the others reuse them.
* The incremental jobs and the full build take the folder that holds their tables. Given the
  same folder again they resume, or replace what is there. Without one, each call starts anew in a
  folder of its own under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.config import fresh_work_path, work_path
from cabflow.operators.quality import raise_on_error
from cabflow.plans import build, checks, core, expected, fleet, incremental, marts, previews, reports, revenue, staging, stored_trips, travel_time_model, zone_network
from cabflow.schemas import TAGGED_TAXI_COLUMNS
from cabflow.sources import batches
from cabflow.sources import TripFeeds, materialize_view
from cabflow.sources.feeds import seed_from_lines
from cabflow.sources.sinks import current_table, last_version, publish_table


def _feeds(spark: SparkSession, folder: str) -> TripFeeds:
    return TripFeeds(spark, folder)


def _staged(spark: SparkSession, folder: str, by_month: bool = False) -> tuple[DataFrame, DataFrame]:
    """Green and yellow trips staged from the raw feeds; ``by_month`` for storing them by month."""
    feeds = _feeds(spark, folder)
    return staging.stage_green_trips(feeds.green(), by_month=by_month), staging.stage_yellow_trips(feeds.yellow(), by_month=by_month)


def _stored_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The stored taxi trips that all reports read; staged when the feeds' files have changed since."""
    feeds = _feeds(spark, folder)
    version = stored_trips.source_version(feeds.green(), feeds.yellow())
    target = work_path(spark, "staged_trips", version)
    if last_version(spark, target) is None:
        return stored_trips.store_staged_trips(core.tagged_taxi_trips(*_staged(spark, folder, by_month=True)), target)
    return current_table(spark, target)


def _green(spark: SparkSession, folder: str) -> DataFrame:
    return stored_trips.staged_service(_stored_trips(spark, folder), core.GREEN_LABEL)


def _yellow(spark: SparkSession, folder: str) -> DataFrame:
    return stored_trips.staged_service(_stored_trips(spark, folder), core.YELLOW_LABEL)


def _fhv(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_fhv_trips(_feeds(spark, folder).fhv())


def _zone_dim(spark: SparkSession, folder: str) -> DataFrame:
    return core.build_zone_dimension(_feeds(spark, folder).zones())


def _tagged(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_trips(spark, folder).select(*TAGGED_TAXI_COLUMNS)


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return core.build_fact_trips(_green(spark, folder), _yellow(spark, folder), _zone_dim(spark, folder))


def _fhv_zone_trips(spark: SparkSession, folder: str) -> DataFrame:
    return core.build_fhv_zone_trips(_fhv(spark, folder), _zone_dim(spark, folder))


def model_table(spark: SparkSession, name: str) -> str:
    """Where the model job ``name`` stores its table: under the shared checkpoint folder."""
    return work_path(spark, "tables", name)


def _store(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Publish ``df`` as the current version of the table of job ``name``; return it read back."""
    return publish_table(df, model_table(spark, name))


# --- staging and core models --------------------------------------------------------------


def stage_green_trips(spark: SparkSession, folder: str) -> DataFrame:
    return materialize_view(_staged(spark, folder)[0], "stage_green_trips")


def stage_yellow_trips(spark: SparkSession, folder: str) -> DataFrame:
    return materialize_view(_staged(spark, folder)[1], "stage_yellow_trips")


def stage_fhv_trips(spark: SparkSession, folder: str) -> DataFrame:
    return materialize_view(_fhv(spark, folder), "stage_fhv_trips")


def build_zone_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return _store(spark, "build_zone_dimension", _zone_dim(spark, folder))


def tagged_taxi_trips(spark: SparkSession, folder: str) -> DataFrame:
    return core.tagged_taxi_trips(*_staged(spark, folder))


def staged_trips_partitioned_write(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stage both taxi feeds and store them by service and pickup month as table ``target``, replacing it in full."""
    target = target or model_table(spark, "staged_trips_partitioned_write")
    return stored_trips.store_staged_trips(core.tagged_taxi_trips(*_staged(spark, folder, by_month=True)), target)


def refresh_taxi_reports_from_staging(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stage and store the taxi trips, then build the fact table and both taxi reports from them under ``target``."""
    target = target or fresh_work_path(spark, "refresh_taxi_reports_from_staging")
    stored = staged_trips_partitioned_write(spark, folder, f"{target}/staged_trips")
    return stored_trips.refresh_taxi_reports(stored, _zone_dim(spark, folder), target)


def _zone_dim_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    lines = spark.read.parquet(f"{folder}/taxi_zones_csv.parquet")
    return core.build_zone_dimension(seed_from_lines(lines, {"locationid": "bigint"}, required=("locationid",)))


def zone_dimension_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The zone dimension from the lookup's CSV file, held as numbered lines."""
    return _store(spark, "zone_dimension_from_csv", _zone_dim_from_csv(spark, folder))


def build_fact_trips(spark: SparkSession, folder: str) -> DataFrame:
    return _store(spark, "build_fact_trips", _fact(spark, folder))


def build_fhv_zone_trips(spark: SparkSession, folder: str) -> DataFrame:
    return _store(spark, "build_fhv_zone_trips", _fhv_zone_trips(spark, folder))


def fhv_trip_durations(spark: SparkSession, folder: str) -> DataFrame:
    return core.fhv_trip_durations(_fhv_zone_trips(spark, folder))


# --- marts ---------------------------------------------------------------------------------


def quarterly_revenue_totals(spark: SparkSession, folder: str) -> DataFrame:
    return marts.quarterly_revenue(_tagged(spark, folder)).select("service_type", "pk_year", "pk_quarter", "trips", "revenue")


def quarterly_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    return _store(spark, "quarterly_revenue_growth", marts.quarterly_revenue_growth(_green(spark, folder), _yellow(spark, folder)))


def monthly_fare_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return _store(spark, "monthly_fare_percentiles", marts.monthly_fare_percentiles(_green(spark, folder), _yellow(spark, folder)))


def monthly_fare_percentile_summary(spark: SparkSession, folder: str) -> DataFrame:
    return marts.monthly_fare_percentiles(_green(spark, folder), _yellow(spark, folder), distinct=True)


def route_travel_time_p90(spark: SparkSession, folder: str) -> DataFrame:
    return marts.route_travel_time_p90(_fhv_zone_trips(spark, folder))


def route_travel_time_ranks(spark: SparkSession, folder: str) -> DataFrame:
    return marts.route_travel_time_ranks(marts.route_travel_time_p90(_fhv_zone_trips(spark, folder), exact=True))


def slow_dropoff_zones(spark: SparkSession, folder: str) -> DataFrame:
    return _store(spark, "slow_dropoff_zones", marts.slow_dropoff_zones(_fhv_zone_trips(spark, folder), _zone_dim(spark, folder)))


def monthly_fare_percentiles_all_months(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_fare_percentiles_all_months(_tagged(spark, folder))


def nth_slowest_dropoff_zones_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return marts.nth_slowest_dropoff_zones(route_travel_time_ranks(spark, folder))


def busiest_fhv_routes_top10(spark: SparkSession, folder: str) -> DataFrame:
    return reports.busiest_fhv_routes(marts.route_travel_time_p90(_fhv_zone_trips(spark, folder)), 10)


# --- data checks -----------------------------------------------------------------------------


def taxi_quality_report(spark: SparkSession, folder: str, fail_on_error: bool = False) -> DataFrame:
    """The ten data checks. With ``fail_on_error`` a check with status ``error`` raises ``QualityCheckError``."""
    report = checks.taxi_quality_report(_green(spark, folder), _yellow(spark, folder), _feeds(spark, folder).zones())
    if fail_on_error:
        report = _store(spark, "taxi_quality_report", report)
        raise_on_error(report.collect())
    return report


def check_zone_references(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_zone_references(_green(spark, folder), _yellow(spark, folder), _feeds(spark, folder).zones())


def check_payment_type_accepted(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_payment_type_accepted(_green(spark, folder), _yellow(spark, folder))


def duplicate_tripids(spark: SparkSession, folder: str) -> DataFrame:
    return checks.duplicate_tripids(_green(spark, folder), _yellow(spark, folder))


def quarantine_unparseable_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantined yellow rows and the staging of the usable rest; return the former.

    Staging the rest instead of failing on the first bad value is the point of the job, so
    the tolerant staging is written to its own table beside the quarantine.
    """
    raw = _feeds(spark, folder).yellow()
    quarantined = _store(spark, "quarantine_unparseable_trips", staging.quarantine_yellow_trips(raw))
    _store(spark, "stage_yellow_trips_tolerant", staging.stage_yellow_trips_tolerant(raw))
    return quarantined


# --- reports ---------------------------------------------------------------------------------


def null_vendor_rows(spark: SparkSession, folder: str) -> DataFrame:
    feeds = _feeds(spark, folder)
    return reports.null_vendor_rows(feeds.green(), feeds.yellow())


def out_of_range_pickups(spark: SparkSession, folder: str) -> DataFrame:
    feeds = _feeds(spark, folder)
    return reports.out_of_range_pickups(feeds.green(), feeds.yellow(), feeds.fhv())


def dedup_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    feeds = _feeds(spark, folder)
    green, yellow = feeds.green(), feeds.yellow()
    return reports.dedup_loss_report(staging.keyed_raw(green, "lpep_pickup_datetime"), green.columns, core.GREEN_LABEL).unionByName(
        reports.dedup_loss_report(staging.keyed_raw(yellow, "tpep_pickup_datetime"), yellow.columns, core.YELLOW_LABEL)
    )


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    feeds = _feeds(spark, folder)
    return reports.raw_column_profile(
        {"taxi_zones": feeds.zones(), "green_trips": feeds.green(), "yellow_trips": feeds.yellow(), "fhv_trips": feeds.fhv()}
    )


def shared_zone_names(spark: SparkSession, folder: str) -> DataFrame:
    return reports.shared_zone_names(_feeds(spark, folder).zones())


def daily_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_trip_counts(_green(spark, folder), _yellow(spark, folder), _fhv(spark, folder))


def monthly_trip_growth(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_trip_growth(_green(spark, folder), _yellow(spark, folder), _fhv(spark, folder))


def hourly_pickups_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hourly_pickups_by_zone(_green(spark, folder), _yellow(spark, folder), _fhv(spark, folder))


def quarterly_revenue_growth_by_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return reports.quarterly_revenue_growth_by_calendar(_green(spark, folder), _yellow(spark, folder))


def monthly_service_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_service_summary(_tagged(spark, folder))


def payment_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.payment_mix_by_month(_tagged(spark, folder))


def refund_trips_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.refund_trips_by_month(_tagged(spark, folder))


def taxi_duration_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return reports.taxi_duration_anomalies(_tagged(spark, folder))


def fhv_duration_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fhv_duration_anomalies(_fhv(spark, folder))


def fact_zone_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fact_zone_coverage(_tagged(spark, folder), _zone_dim(spark, folder))


def fhv_zone_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fhv_zone_coverage(_fhv(spark, folder), _zone_dim(spark, folder))


def trips_per_pickup_zone_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.trips_per_pickup_zone_month(_fact(spark, folder))


def top_revenue_pickup_zones(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_revenue_pickup_zones(reports.trips_per_pickup_zone_month(_fact(spark, folder)), 10)


def borough_flow_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.borough_flow_matrix(_fact(spark, folder))


def revenue_by_pickup_borough_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_pickup_borough_quarter(_fact(spark, folder))


def service_zone_trip_mix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.service_zone_trip_mix(_fact(spark, folder), _zone_dim(spark, folder))


def borough_fare_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.borough_fare_percentiles(_fact(spark, folder))


def taxi_route_travel_time_p90(spark: SparkSession, folder: str) -> DataFrame:
    return reports.taxi_route_travel_time_p90(_fact(spark, folder))


def all_service_zone_volume(spark: SparkSession, folder: str) -> DataFrame:
    return reports.all_service_zone_volume(_fact(spark, folder), _fhv_zone_trips(spark, folder))


def fhv_base_monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fhv_base_monthly_volume(_fhv(spark, folder))


def fhv_affiliation_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fhv_affiliation_mismatch(_fhv(spark, folder))


def fhv_pickups_per_zone_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fhv_pickups_per_zone_month(_fhv_zone_trips(spark, folder))


def airport_trip_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.airport_trip_share_by_month(_tagged(spark, folder), _zone_dim(spark, folder))


def weekday_hour_travel_time_p90(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekday_hour_travel_time_p90(_fhv_zone_trips(spark, folder))


def revenue_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.revenue_change_drivers(_tagged(spark, folder))


def revenue_report_with_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.revenue_with_subtotals(_fact(spark, folder))


def fhv_peak_concurrent_trips(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.peak_concurrent_trips(_fhv(spark, folder))


def time_since_last_dropoff(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.time_since_last_dropoff(_fhv(spark, folder), _zone_dim(spark, folder))


def zone_importance(spark: SparkSession, folder: str) -> DataFrame:
    """How central each known zone is in the network of for-hire trips."""
    return zone_network.zone_importance(_fhv_zone_trips(spark, folder), _zone_dim(spark, folder))


def fact_changes_after_zone_update(spark: SparkSession, folder: str) -> DataFrame:
    """The fact rows that change when the lookup's CSV file replaces the stored zone lookup."""
    return zone_network.fact_changes(_tagged(spark, folder), _zone_dim(spark, folder), _zone_dim_from_csv(spark, folder))


def feed_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of more than six hours without a pickup in a raw feed, a sign of missing deliveries."""
    feeds = _feeds(spark, folder)
    pickups = fleet.raw_pickups(
        {
            core.GREEN_LABEL: (feeds.green(), "lpep_pickup_datetime"),
            core.YELLOW_LABEL: (feeds.yellow(), "tpep_pickup_datetime"),
            core.FHV_LABEL: (feeds.fhv(), "pickup_datetime"),
        }
    )
    periods = {core.GREEN_LABEL: reports.TAXI_PERIOD, core.YELLOW_LABEL: reports.TAXI_PERIOD, core.FHV_LABEL: reports.FHV_PERIOD}
    return fleet.pickup_gaps(pickups, periods)


# --- approximate, sampled and learned ----------------------------------------------------------


def approx_monthly_fare_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return previews.approx_monthly_fare_percentiles(_tagged(spark, folder))


def approx_route_travel_time_p90(spark: SparkSession, folder: str) -> DataFrame:
    return previews.approx_route_travel_time_p90(_fhv_zone_trips(spark, folder))


def approx_distinct_bases_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return previews.approx_distinct_bases_per_month(_fhv(spark, folder))


def approx_top_pickup_zones(spark: SparkSession, folder: str) -> DataFrame:
    return previews.approx_top_pickup_zones(_green(spark, folder), _yellow(spark, folder), _fhv(spark, folder))


def sampled_quarterly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return previews.sampled_quarterly_revenue(_tagged(spark, folder))


def fhv_travel_time_model(spark: SparkSession, folder: str) -> DataFrame:
    """Trips of December 2019 with the travel time predicted from January to November.

    ``travel_time_model.model_metrics`` gives the error over these rows.
    """
    features = travel_time_model.trip_features(_fhv_zone_trips(spark, folder))
    return travel_time_model.fit_and_score(features, "2019-01-01", "2019-12-01", "2020-01-01")


def fhv_zone_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Daily for-hire pickups per known zone in December 2019, beside a forecast from the weeks before."""
    return expected.zone_demand_forecast(_fhv(spark, folder), _zone_dim(spark, folder))


def taxi_fare_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The fares of 2020 beside what such trips cost in 2019."""
    return expected.fare_audit(_tagged(spark, folder))


# --- full build and incremental jobs -----------------------------------------------------------

#: Number of arrival batches the incremental jobs cut each stored feed into.
ARRIVAL_BATCHES = 4


def full_refresh_build(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Build every model as a table under ``target``, replacing its earlier version there."""
    result, _ = build.full_refresh_build(spark, _feeds(spark, folder), target or fresh_work_path(spark, "full_refresh_build"))
    return result


def _taxi_batches(spark: SparkSession, folder: str) -> list:
    feeds = _feeds(spark, folder)
    green, yellow = feeds.green(), feeds.yellow()
    green_parts = batches.file_order_batches(green, batches.batch_bounds(green.count(), ARRIVAL_BATCHES))
    yellow_parts = batches.file_order_batches(yellow, batches.batch_bounds(yellow.count(), ARRIVAL_BATCHES))
    return [(f"{i:05d}", g, y) for i, (g, y) in enumerate(zip(green_parts, yellow_parts))]


def incremental_staged_trips_merge(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Merge the taxi feeds in four arrival batches into a stored staged table."""
    return incremental.merge_staged_trips(spark, _taxi_batches(spark, folder), state_dir or fresh_work_path(spark, "incremental_staged_trips_merge"))


def incremental_fhv_zone_trips_append(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Append the FHV feed in four arrival batches to the stored FHV zone trips."""
    feeds = _feeds(spark, folder)
    fhv = feeds.fhv()
    parts = batches.file_order_batches(fhv, batches.batch_bounds(fhv.count(), ARRIVAL_BATCHES))
    return incremental.append_fhv_zone_trips(
        spark, [(f"{i:05d}", p) for i, p in enumerate(parts)], feeds.zones(), state_dir or fresh_work_path(spark, "incremental_fhv_zone_trips_append")
    )


def incremental_quarterly_revenue_refresh(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Keep quarterly revenue growth current while four taxi batches are merged."""
    return incremental.refresh_quarterly_revenue(
        spark, _taxi_batches(spark, folder), state_dir or fresh_work_path(spark, "incremental_quarterly_revenue_refresh")
    )
