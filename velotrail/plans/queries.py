"""Every report and job as a function of ``(spark, folder)``.

``folder`` holds the input tables as ``<name>.parquet`` (``trips_raw``,
``trip_files``, ``backfill_requests``). Read-only reports return a lazy
DataFrame over those tables. Jobs that write take the ``root`` of a warehouse and
continue it. Without one they start a warehouse in a fresh folder under the session's
shared root (``spark.checkpoint.dir``), whose landing table begins with the rows
of ``trips_raw`` where they lie. They return what the job reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrail import schemas
from velotrail.operators import clean, marts, quality, reports, stations
from velotrail.plans import refresh
from velotrail.session import new_work_dir, stage
from velotrail.sources import members, requests, tables
from velotrail.streaming import daily as daily_stream
from velotrail.streaming import landing as landing_stream

DEFAULT_MONTH = "202506"
# The trip columns that the checks and the tables under them read.
_CHECKED_COLUMNS = ["source_month", "ride_id", "started_at", "ended_at", "started_date", "member_casual", "start_station_name"]
# Row numbers that are broadcast at most: some 30 MB in each executor.
_BROADCAST_ROWS = 1_000_000


# ---------------------------------------------------------------- shared inputs


def _trips(spark: SparkSession, folder: str) -> DataFrame:
    return clean.clean_trips(tables.trips_raw(spark, folder))


def _legacy(spark: SparkSession, folder: str) -> DataFrame:
    return clean.legacy_clean_trips(tables.trips_raw(spark, folder))


def _monthly(spark: SparkSession, folder: str) -> DataFrame:
    return marts.station_monthly(_trips(spark, folder))


def _activity(spark: SparkSession, folder: str) -> DataFrame:
    # The per-batch table is small (batches x stations); materialising it once lets the
    # all-time total re-read it instead of re-cleaning the landing rows.
    return marts.station_activity(stage(_monthly(spark, folder), "station-monthly"))


def _daily(spark: SparkSession, folder: str) -> DataFrame:
    return marts.daily_trips(_trips(spark, folder))


# ---------------------------------------------------------------- cleaning


def clean_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, valid trips from the landing rows."""
    return _trips(spark, folder)


# ---------------------------------------------------------------- marts


def daily_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mart: trips per start date by rider type, with the mean exact length in minutes."""
    return _daily(spark, folder)


def station_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch and exact start station name: trip starts by rider type, first and last start."""
    return _monthly(spark, folder)


def station_activity(spark: SparkSession, folder: str) -> DataFrame:
    """All-time station mart with each station's percent of all station starts."""
    return _activity(spark, folder)


# ---------------------------------------------------------------- KPIs


def trips_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """KPI: trips per calendar month of the start."""
    return reports.trips_by_month(_legacy(spark, folder))


def trips_by_month_rider(spark: SparkSession, folder: str) -> DataFrame:
    """KPI: trips per calendar month and rider type, members against casual riders."""
    return reports.trips_by_month_rider(_legacy(spark, folder))


def trips_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """KPI: trips per ISO weekday of the start, Monday first."""
    return reports.trips_by_weekday(_legacy(spark, folder))


def trips_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """KPI: trips per hour of day of the start."""
    return reports.trips_by_hour(_legacy(spark, folder))


def duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    """KPI: mean and exact median trip minutes per rider type."""
    return reports.duration_stats(_legacy(spark, folder))


def duration_median_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median minutes per rider type, for trip tables too large for an exact median."""
    return reports.duration_median_approx(_legacy(spark, folder))


def top_stations(spark: SparkSession, folder: str) -> DataFrame:
    """KPI: the 20 start stations with the most trips."""
    return reports.top_stations(_legacy(spark, folder))


def kpi_report(spark: SparkSession, folder: str) -> DataFrame:
    """The six KPI questions from one scan and one shuffle of the trip table."""
    return reports.kpi_report(_legacy(spark, folder))


def trips_by_rideable_type(spark: SparkSession, folder: str) -> DataFrame:
    """Fleet mix: trips and mean minutes per calendar month and rideable type."""
    return reports.trips_by_rideable_type(_trips(spark, folder))


def station_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and mean minutes per start and end station pair, busiest first."""
    return reports.station_flows(_trips(spark, folder))


def late_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: trips, the overnight tail from the previous month, and trips that arrived late."""
    return reports.late_deliveries(_trips(spark, folder))


def station_name_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Start station names seen with more than one station id, which station reports merge."""
    return reports.station_name_ids(_trips(spark, folder))


def station_daily_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and day: departures, arrivals and the vehicles needed there at midnight."""
    return stations.station_daily_balance(_trips(spark, folder))


def station_directory(spark: SparkSession, folder: str) -> DataFrame:
    """One entry per station with its spellings, ids, position and period of use."""
    return stations.station_directory(_trips(spark, folder))


# ---------------------------------------------------------------- trend, pivots, stations


def rider_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily trips and mean minutes per rider type inside the full-day analysis window."""
    return reports.rider_trend(_trips(spark, folder))


def rider_trend_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first five rows of the daily rider trend in report order."""
    return reports.rider_trend_preview(reports.rider_trend(_trips(spark, folder)))


def trips_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Daily trips inside the analysis window, one column per rider type, gaps as 0."""
    return reports.trips_pivot(_trips(spark, folder))


def rider_share(spark: SparkSession, folder: str) -> DataFrame:
    """Daily share of trips per rider type inside the analysis window, unknown riders included."""
    return reports.rider_share(reports.trips_pivot(_trips(spark, folder)))


def duration_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean minutes per rider type inside the analysis window; absent types stay NULL."""
    return reports.duration_pivot(_trips(spark, folder))


def station_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Stations ranked by all-time starts, with the rank as a share of the station count."""
    return reports.station_rank(_activity(spark, folder))


def station_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Concentration curve: each station's share of starts and the running share by rank."""
    return reports.station_concentration(reports.station_rank(_activity(spark, folder)))


def top_station_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of all station starts held by the top 10% and top 20% of stations."""
    ranked = reports.station_rank(_activity(spark, folder))
    return reports.top_station_share(reports.station_concentration(ranked))


# ---------------------------------------------------------------- summaries


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row summary of the daily mart: rows, total trips, first and last date."""
    return reports.daily_summary(_daily(spark, folder))


def station_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row summary of the station mart: stations and total station starts."""
    return reports.station_summary(_activity(spark, folder))


def latest_days(spark: SparkSession, folder: str) -> DataFrame:
    """The five most recent days of the daily mart, newest first."""
    return reports.latest_days(_daily(spark, folder))


# ---------------------------------------------------------------- quality


def duplicate_ride_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Uniqueness check: every ride id found in more than one clean trip."""
    return quality.duplicate_values(_trips(spark, folder), "ride_id", "ride_id")


def raw_not_null_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Not-null checks on the landing table's batch tag, ride id and start time."""
    return quality.not_null_counts(tables.trips_raw(spark, folder), ["source_month", "ride_id", "started_at"])


def trips_not_null_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Not-null checks on the clean trips' ride id and start time."""
    return quality.not_null_counts(_trips(spark, folder), ["ride_id", "started_at"])


def check_rider_values(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted-values check: rider types other than member and casual."""
    return quality.unaccepted_values(_trips(spark, folder), "member_casual")


def check_station_month_key(spark: SparkSession, folder: str) -> DataFrame:
    """Composite-key check: batch-and-station pairs found more than once."""
    return quality.duplicate_station_month_keys(_monthly(spark, folder))


def reconcile_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the daily and station tables add up against the clean trips, one row per law."""
    trips = stage(_trips(spark, folder).select(*_CHECKED_COLUMNS), "trips")
    monthly = stage(marts.station_monthly(trips), "station-monthly")
    return quality.reconcile_marts(trips, marts.daily_trips(trips), monthly, marts.station_activity(monthly))


# ---------------------------------------------------------------- batches and calendar


def raw_batch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Landing rows per batch with a grand-total row, as a backfill summary reports them."""
    return reports.raw_batch_counts(tables.trips_raw(spark, folder))


def raw_month_rows(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Landing rows of one batch, to confirm a month's load."""
    return reports.raw_month_rows(tables.trips_raw(spark, folder), month)


def trips_before_batch_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: trips, and those that started before the batch's own month."""
    return reports.trips_before_batch_month(_trips(spark, folder))


def boundary_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Start dates whose trips came in several batches, which refreshes recompute across batches."""
    return reports.boundary_dates(_trips(spark, folder))


def month_attribution_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per month by file batch against by calendar month of the start."""
    return reports.month_attribution_gap(_trips(spark, folder))


def touched_dates(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Start dates of one batch's trips: the daily rows its refresh recomputes."""
    return reports.touched_dates(_trips(spark, folder), month)


def touched_date_trips(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Trips of every batch starting on a date one batch touches, so boundary days stay whole."""
    trips = _trips(spark, folder)
    return reports.touched_date_trips(trips, reports.touched_dates(trips, month))


# ---------------------------------------------------------------- deliveries


def select_csv_member(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered archive: its single trip CSV member, or why there is none."""
    return members.select_csv_member(tables.trip_files(spark, folder))


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Each selected CSV header field with the landing column name it maps to."""
    listing = tables.trip_files(spark, folder)
    return members.normalize_headers(members.header_records(members.csv_member_bodies(listing)))


def header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per selected CSV: landing columns missing from its header, extra names and repeated names."""
    listing = tables.trip_files(spark, folder)
    return members.header_drift(members.header_records(members.csv_member_bodies(listing)))


def refused_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine list: every archive that cannot be landed, with the first reason."""
    return members.refused_archives(tables.trip_files(spark, folder))


def locate_file_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Every record that makes a delivered CSV file unreadable, by line, for the publisher to mend."""
    return members.file_faults(tables.trip_files(spark, folder))


def parse_trip_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every landable CSV member as all-text landing rows, aligned by column name and tagged."""
    return members.parse_trip_files(tables.trip_files(spark, folder))


def delivery_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered month: archives received, accepted and refused, and records accepted."""
    return members.delivery_inventory(tables.trip_files(spark, folder))


def month_load_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every ride that loading the delivered months would add, remove or change; nothing is loaded."""
    return members.month_load_changes(tables.trip_files(spark, folder), tables.trips_raw(spark, folder))


def unparsable_times(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-empty time text, landed or delivered, that is not a valid trip timestamp."""
    parsed = members.parse_trip_files(tables.trip_files(spark, folder))
    return members.unparsable_times(tables.trips_raw(spark, folder), parsed)


def missing_months(spark: SparkSession, folder: str) -> DataFrame:
    """For each valid backfill request, the months of its range with no delivered archive."""
    return requests.missing_months(tables.backfill_requests(spark, folder), tables.trip_files(spark, folder))


def validate_backfill_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Per backfill request: valid month text and order, months spanned, and ready to load."""
    listing = tables.trip_files(spark, folder)
    refused = members.refused_archives(listing)
    return requests.validate_backfill_requests(tables.backfill_requests(spark, folder), listing, refused)


# ---------------------------------------------------------------- jobs that write
