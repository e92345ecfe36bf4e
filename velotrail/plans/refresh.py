"""Landing and refresh jobs that keep the stored tables equal to a full rebuild.

Stored tables (under one :class:`~velotrail.warehouse.Warehouse` root):

* ``trips_raw`` -- the landing table, all text, partitioned by ``source_month``;
* ``trips`` and ``station_monthly`` -- partitioned by ``source_month``, so a
  month's refresh rewrites one partition and every read of one batch prunes
  the others;
* ``daily_sums`` -- sums per date, partitioned by ``source_month`` too;
* ``daily_trips`` and ``station_activity`` -- small tables (one row per date or
  station) rewritten whole.

A monthly refresh reads one landing partition, rewrites the month's trips, station
rows and daily sums, then adds up the sums of all batches for every date the month
touched *before and after* its reload, so a date shared with another batch
stays whole and a date that drops out is deleted. The old dates are written
down before the trips are replaced, so a stop or a retry cannot lose them. The
result equals a full refresh whatever was loaded before.

Every run leaves a record of what it did (:func:`run_log`), and every refresh one of
the daily figures that it revised (:func:`daily_revisions`).
"""

from __future__ import annotations

import json
import re
import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from velotrail import schemas
from velotrail.functions import MONTH_TEXT_PATTERN
from velotrail.operators import clean, marts, quality, reports
from velotrail.sources import members, requests as req
from velotrail.warehouse import Warehouse

LANDING = "trips_raw"
DAILY_SUMS = "daily_sums"
DAILY_FIGURES = ["total_trips", "member_trips", "casual_trips", "avg_trip_duration_minutes"]
RUN_SCHEMA = ("job string, request_id bigint, months array<string>, loaded_months array<string>, outcome string, "
              "failed_checks array<string>")


class LoadRefused(RuntimeError):
    """A month could not be landed: malformed month, no archive, or a refused archive."""


class CleaningFailed(RuntimeError):
    """A batch holds time text that is not a timestamp, so its trips cannot be built."""


class BackfillRefused(RuntimeError):
    """A backfill request is invalid or its preflight failed; nothing was loaded."""


@dataclass
class RunResult:
    """What a refresh run reports: the summary row, the 17 checks, and the latest days."""

    summary: DataFrame
    checks: list[Row]
    latest: DataFrame
    passed: bool = field(init=False)

    def __post_init__(self):
        self.passed = not quality.failed_checks(self.checks)


def _require_month(month: str | None) -> str:
    if month is None or not re.match(MONTH_TEXT_PATTERN, month):
        raise LoadRefused(f"month must be 'YYYYMM' with month 01 to 12, got {month!r}")
    return month


def _is_bad_text(error: Exception) -> bool:
    text = str(error)
    return re.search(r"malformed [a-z_]+ text", text) is not None or "CAST_INVALID_INPUT" in text


# ---------------------------------------------------------------- run records


@contextmanager
def recorded_run(wh: Warehouse, job: str, months: Iterable[str] = (), request_id: int | None = None) -> Iterator[dict]:
    """Leave a lasting record of a run, however it ends; a job inside another one's run belongs to that run.

    The outcome is ``refused`` when a request or files were refused and nothing changed,
    else ``failed`` when cleaning, a check or anything else failed, else ``succeeded``.
    """
    if wh.open_run is not None:
        yield wh.open_run
        return
    run = wh.open_run = {"months": set(months), "loaded_months": set(), "failed_checks": set(), "refused": False, "failed": False}
    try:
        yield run
    except (LoadRefused, BackfillRefused):
        run["refused"] = True
        raise
    except BaseException:
        run["failed"] = True
        raise
    finally:
        wh.open_run = None
        write_run_record(wh, job, request_id, run)


def write_run_record(wh: Warehouse, job: str, request_id: int | None, run: dict) -> None:
    if run["refused"] and not run["loaded_months"] and not run["failed"]:
        outcome = "refused"
    else:
        outcome = "failed" if run["failed"] or run["failed_checks"] else "succeeded"
    record = {"job": job, "request_id": request_id, "outcome": outcome, "passed": outcome == "succeeded"}
    record |= {name: sorted(run[name]) for name in ("months", "loaded_months", "failed_checks")}
    wh.write_text(f"{wh.root}/_runs/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}.json", json.dumps(record))


def run_log(wh: Warehouse) -> DataFrame:
    """All recorded runs of a warehouse in order, numbered from 1."""
    if not wh.list_names(f"{wh.root}/_runs"):
        return wh.spark.createDataFrame([], f"run int, {RUN_SCHEMA}")
    records = wh.spark.read.schema(RUN_SCHEMA).json(f"{wh.root}/_runs")
    order = Window.orderBy(F.col("_metadata.file_name"))  # one row per run
    return records.select(F.row_number().over(order).alias("run"), *records.columns)


# ---------------------------------------------------------------- landing


def seed_landing(wh: Warehouse, raw: DataFrame) -> None:
    """Make ``raw`` the landing table, partitioned by batch."""
    wh.write_table(LANDING, raw.select(*schemas.RAW_COLUMNS), partition_by="source_month")


def attach_landing(wh: Warehouse, path: str) -> None:
    """Start the landing table with the rows that lie at ``path``, without copying them."""
    wh.create_table(LANDING, schemas.TRIPS_RAW, "source_month", outside=path)


def landing(wh: Warehouse) -> DataFrame:
    return wh.read(LANDING)


def stage_decoded(wh: Warehouse, archives: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode the selected CSV member of each archive once and stage the records.

    Returns the member selection and the records, both staged; the refusal checks and
    the landing both read the staged copy, so the bodies are parsed only once.
    """
    selection = wh.stage("selection", members.select_csv_member(archives))
    records = members.decode_records(members.csv_member_bodies(archives, selection))
    return selection, wh.stage("decoded", records)


def load_month(wh: Warehouse, listing: DataFrame, month: str) -> DataFrame:
    """Land one month's archives into the landing table, replacing that whole batch.

    Refuses a malformed month, a month without archives, and any archive with
    no CSV, several CSVs, a ragged record, or extra or repeated header names; a
    header lacking landing columns lands them as NULL. The batch is replaced as
    one unit, even when it becomes empty (a header-only file). A failure leaves
    the old batch in place. Loading the same month twice gives the same table.
    """
    with recorded_run(wh, "load_month", [] if month is None else [month]) as run:
        _load_month(wh, listing, _require_month(month))
        run["loaded_months"].add(month)
    return landing(wh)


def _load_month(wh: Warehouse, listing: DataFrame, month: str) -> None:
    archives = listing.where(F.col("archive_name").startswith(month))
    selection, records = stage_decoded(wh, archives)
    if selection.isEmpty():
        raise LoadRefused(f"no archive delivered for {month}")
    refused = wh.stage("refused", members.refused_archives(archives, records, selection, allow_missing_columns=True))
    refused_rows = refused.collect()
    if refused_rows:
        raise LoadRefused(f"refused archives for {month}: {[(r.archive_name, r.reason) for r in refused_rows]}")
    rows = members.align_records(records, members.landable_archives(selection, refused)).drop("archive_name")
    wh.create_table(LANDING, schemas.TRIPS_RAW, "source_month")
    wh.replace_partition(LANDING, month, rows.select(*schemas.RAW_COLUMNS), remember=True)
    wh.clear_staging()


# ---------------------------------------------------------------- incremental refresh


def _dates_folder(wh: Warehouse, month: str) -> str:
    return f"{wh.root}/_refresh/{month}"


def _open_date_records(wh: Warehouse, month: str) -> list[str]:
    """Old-date records of ``month`` whose daily refresh has not finished yet (this run's or a stopped one's)."""
    folder = _dates_folder(wh, month)
    return [
        f"{folder}/{run}"
        for run in wh.list_names(folder)
        if wh.exists(f"{folder}/{run}/old_dates/_SUCCESS") and not wh.exists(f"{folder}/{run}/done")
    ]


def record_old_dates(wh: Warehouse, month: str) -> None:
    """Write down the dates batch ``month`` touches now, before its trips are replaced.

    Records of earlier refreshes that stopped stay open beside it, and the daily
    refresh recomputes the dates of them all.
    """
    record = f"{_dates_folder(wh, month)}/{wh.run_id}-{uuid.uuid4().hex[:8]}"
    wh.write_record(f"{record}/old_dates", reports.touched_dates(wh.read("trips"), month))


def refresh_month_trips(wh: Warehouse, month: str | None, on_bad_text: str = "raise") -> DataFrame:
    """Replace batch ``month`` of the stored trips with the clean trips of that landing batch.

    ``on_bad_text='empty'`` empties the batch instead of failing when its time
    text is malformed, so a replay can go on without that batch.
    """
    if month is None:
        raise ValueError("a month is required unless it is a full refresh")
    raw_month = landing(wh).where(F.col("source_month") == F.lit(month))
    trips = clean.clean_trips(raw_month).sortWithinPartitions("started_date")
    try:
        wh.replace_partition("trips", month, trips)
    except Exception as error:
        if not _is_bad_text(error):
            raise
        if on_bad_text != "empty":
            raise CleaningFailed(f"batch {month} has malformed time text") from error
        wh.replace_partition("trips", month, wh.spark.createDataFrame([], schemas.TRIPS))
        raise CleaningFailed(f"batch {month} has malformed time text; its trips were emptied") from error
    return wh.read("trips").where(F.col("source_month") == F.lit(month))


def refresh_month_station_activity(wh: Warehouse, month: str) -> DataFrame:
    """Replace batch ``month`` of the stored per-station table from that batch's stored trips only."""
    trips = wh.read("trips").where(F.col("source_month") == F.lit(month))
    wh.replace_partition("station_monthly", month, marts.station_monthly(trips))
    return wh.read("station_monthly").where(F.col("source_month") == F.lit(month))


def refresh_touched_dates(wh: Warehouse, month: str) -> DataFrame:
    """Recompute the stored daily rows of every date batch ``month`` touched before or after its reload.

    The batch's own sums are refreshed first. Each touched date then adds up the
    stored sums of all batches, so no other batch's trips are read; a touched date
    left without trips is deleted. The touched dates are calendar days (a few dozen
    per batch), so they are collected.
    """
    trips = wh.read("trips")
    if wh.has_table(DAILY_SUMS):
        own = trips.where(F.col("source_month") == F.lit(month))
        wh.replace_partition(DAILY_SUMS, month, marts.daily_sums(own, "source_month"))
    else:
        wh.write_table(DAILY_SUMS, marts.daily_sums(trips, "source_month"), partition_by="source_month")
    sums = wh.read(DAILY_SUMS)
    dates = sums.where(F.col("source_month") == F.lit(month)).select(F.col("trip_date").alias("started_date"))
    records = _open_date_records(wh, month)
    for record in records:
        dates = dates.unionByName(wh.read_record(f"{record}/old_dates", dates.schema))
    touched = sorted({r.started_date for r in dates.distinct().collect()})
    recomputed = marts.daily_from_sums(marts.add_up_sums(sums.where(F.col("trip_date").isin(touched))))
    kept = wh.read("daily_trips").where(~F.col("trip_date").isin(touched))
    wh.write_table("daily_trips", kept.unionByName(recomputed), guard=True)
    for record in records:
        wh.write_text(f"{record}/done", "")
    return wh.read("daily_trips").where(F.col("trip_date").isin(touched))


def rebuild_station_activity(wh: Warehouse) -> DataFrame:
    """Rebuild the all-time station table from the stored per-batch partials."""
    wh.write_table("station_activity", marts.station_activity(wh.read("station_monthly")), guard=True)
    return wh.read("station_activity")


def incremental_refresh(wh: Warehouse, month: str, on_bad_text: str = "raise") -> RunResult:
    """Refresh batch ``month`` of every derived table, record the revised days, then check and summarise."""
    failure = refresh_derived_tables(wh, month, on_bad_text)
    result = check_and_summarise(wh)
    if failure is not None:
        raise failure
    return result


def refresh_derived_tables(wh: Warehouse, month: str, on_bad_text: str = "raise") -> CleaningFailed | None:
    """Refresh batch ``month`` of every derived table and record the revised days.

    Returns the failure of a batch that ``on_bad_text='empty'`` emptied, or None.
    """
    before = wh.version()
    record_old_dates(wh, month)
    failure = None
    try:
        refresh_month_trips(wh, month, on_bad_text)
    except CleaningFailed as error:
        if on_bad_text != "empty":
            raise
        failure = error
    refresh_month_station_activity(wh, month)
    refresh_touched_dates(wh, month)
    rebuild_station_activity(wh)
    record_revisions(wh, month, before)
    return failure


def record_revisions(wh: Warehouse, month: str, before: int) -> None:
    """Keep a lasting record of the days whose stored figures differ from those of version ``before``."""
    sides = [wh.read("daily_trips", version).select("trip_date", F.struct(*DAILY_FIGURES).alias(side))
             for side, version in (("old", before), ("new", wh.version()))]
    changed = sides[0].join(sides[1], "trip_date", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    figures = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in DAILY_FIGURES for side in ("old", "new")]
    revised = changed.select(F.lit(month).alias("source_month"), "trip_date", *figures)
    wh.write_record(f"{wh.root}/_revisions/{time.time_ns():020d}-{month}", revised.coalesce(1))  # one row per day at most


def daily_revisions(wh: Warehouse) -> DataFrame:
    """Every day that a month's refresh changed, with its old and new figures; null where it had no row."""
    figures = ", ".join(f"{side}_{c} {'decimal(18,2)' if c.startswith('avg') else 'bigint'}" for c in DAILY_FIGURES for side in ("old", "new"))
    schema = f"source_month string, trip_date date, {figures}"
    folders = [f"{wh.root}/_revisions/{name}" for name in wh.list_names(f"{wh.root}/_revisions")]
    done = [folder for folder in folders if wh.exists(f"{folder}/_SUCCESS")]
    return wh.spark.read.schema(schema).parquet(*done) if done else wh.spark.createDataFrame([], schema)


def undo_month_load(wh: Warehouse, month: str) -> DataFrame:
    """Bring back the batch that the latest load of ``month`` replaced, and refresh the derived tables.

    Fails, and changes nothing, when there is no load to undo. Returns the landing table.
    """
    with recorded_run(wh, "undo_month_load", [month]) as run:
        wh.undo(LANDING, _require_month(month))
        run["loaded_months"].add(month)
        try:
            incremental_refresh(wh, month, on_bad_text="empty")
        except CleaningFailed:
            run["failed"] = True
    return landing(wh)


# ---------------------------------------------------------------- full refresh


def build_derived_tables(wh: Warehouse) -> None:
    """Write trips, station_monthly, daily_trips and station_activity in full from the landing table."""
    trips = clean.clean_trips(landing(wh)).sortWithinPartitions("started_date")
    try:
        wh.write_table("trips", trips, partition_by="source_month")
    except Exception as error:
        if _is_bad_text(error):
            raise CleaningFailed("the landing table has malformed time text") from error
        raise
    stored = wh.read("trips")
    wh.write_table("station_monthly", marts.station_monthly(stored), partition_by="source_month")
    wh.write_table(DAILY_SUMS, marts.daily_sums(stored, "source_month"), partition_by="source_month")
    wh.write_table("daily_trips", marts.daily_from_sums(marts.add_up_sums(wh.read(DAILY_SUMS))))
    wh.write_table("station_activity", marts.station_activity(wh.read("station_monthly")))


def check_tables(wh: Warehouse) -> quality.CheckTables:
    return quality.CheckTables(**{name: wh.read(name) for name in (LANDING, *schemas.DERIVED_TABLES)})


def check_versions(wh: Warehouse, versions: list[int]) -> None:
    """Run the 17 checks on the tables of every listed version, and add those that fail in any to the run's record.

    Versions share most batches, so all are checked in one pass that reads each batch once.
    """
    if versions:
        tables = {name: wh.read_versions(name, versions) for name in (LANDING, *schemas.DERIVED_TABLES)}
        report = quality.quality_report(quality.CheckTables(**tables), [f"in_{v}" for v in versions])
        record_outcome(wh, report.collect())  # 17 rows


def summary_row(daily: DataFrame, activity: DataFrame) -> DataFrame:
    """One row: the daily-mart summary beside the station-mart summary."""
    station = reports.station_summary(activity)
    return reports.daily_summary(daily).select(
        "*",
        station.select("mart_station_activity_rows").scalar().alias("mart_station_activity_rows"),
        station.select("station_trip_starts").scalar().alias("station_trip_starts"),
    )


def check_and_summarise(wh: Warehouse) -> RunResult:
    """Run the 17 checks on the written tables, add the failed ones to the run's record, and summarise.

    The run is marked failed when any check fails; nothing is undone.
    """
    checks = quality.quality_report(check_tables(wh)).collect()  # 17 rows
    spark = wh.spark
    summary = summary_row(wh.read("daily_trips"), wh.read("station_activity"))
    summary = spark.createDataFrame(summary.collect(), summary.schema)  # one row, fixed at run time
    latest = reports.latest_days(wh.read("daily_trips"))
    latest = spark.createDataFrame(latest.collect(), latest.schema)  # five rows
    result = RunResult(summary=summary, checks=checks, latest=latest)
    record_outcome(wh, checks)
    return result


def record_outcome(wh: Warehouse, checks: list[Row]) -> None:
    """Note the failed checks, as ``table.check.column``, in the record of the run."""
    with recorded_run(wh, "quality_report") as run:
        run["failed_checks"] |= {f"{r.table_name}.{r.check_name}.{r.column_name}" for r in checks if not r.passed}


def full_refresh(wh: Warehouse) -> RunResult:
    """Rebuild all four derived tables from the whole landing table, check them and summarise them."""
    own = wh.open_run is None
    months = [r.source_month for r in landing(wh).select("source_month").distinct().collect()] if own else []  # one row per batch
    with recorded_run(wh, "full_refresh", months):
        build_derived_tables(wh)
        return check_and_summarise(wh)


def has_derived_tables(wh: Warehouse) -> bool:
    return all(wh.has_table(name) for name in schemas.DERIVED_TABLES)


def monthly_refresh(wh: Warehouse, listing: DataFrame, month: str, full: bool = False) -> RunResult:
    """The monthly job: land ``month``, refresh the derived tables, run the checks, summarise.

    The first run (no derived tables yet) and ``full=True`` rebuild everything;
    otherwise only batch ``month`` and its touched dates are refreshed. Either
    way the tables equal a full refresh over the landing table after the load,
    and running the same month again changes nothing.
    """
    with recorded_run(wh, "monthly_refresh", [month]):
        load_month(wh, listing, month)
        if full or not has_derived_tables(wh):
            build_derived_tables(wh)
            return check_and_summarise(wh)
        return incremental_refresh(wh, month)


# ---------------------------------------------------------------- replay and backfill


def delivery_order(listing: DataFrame) -> list[str]:
    """Delivered months in order of their latest publication time, ties by month."""
    rows = (
        listing.groupBy(members.batch_of("archive_name").alias("m"))
        .agg(F.max("modified_at").alias("t"))
        .orderBy("t", "m")
        .collect()  # one row per delivered month
    )
    return [r.m for r in rows]


def replay_month_loads(wh: Warehouse, listing: DataFrame) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Apply every delivered month in publication order, loading and refreshing incrementally.

    Outcomes per month: 'loaded'; 'refused' (the load failed, nothing changed);
    'failed' (the landed batch has malformed time text, so it keeps its landed
    rows but contributes no trips). The tables as each month left them are checked
    together at the end. The outcomes are also written under
    ``_replay`` in the warehouse, one file per run. Returns the stored daily table and the outcomes.
    """
    if not has_derived_tables(wh):
        full_refresh(wh)
    outcomes, months, refreshed = [], delivery_order(listing), []
    with recorded_run(wh, "replay_month_loads", months) as run:
        try:
            for month in months:
                try:
                    load_month(wh, listing, month)
                except LoadRefused:
                    outcomes.append((month, "refused"))
                    run["refused"] = True
                    continue
                failure = refresh_derived_tables(wh, month, on_bad_text="empty")
                refreshed.append(wh.version())
                outcomes.append((month, "failed" if failure else "loaded"))
                run["failed"] |= failure is not None
        finally:
            check_versions(wh, refreshed)
    wh.write_text(f"{wh.root}/_replay/{wh.run_id}-{uuid.uuid4().hex[:8]}.json", json.dumps(outcomes))
    return wh.read("daily_trips"), outcomes


def _pick_request(requests: DataFrame, request_id: int | None) -> DataFrame:
    if request_id is None:
        return requests.orderBy("requested_at", "request_id").limit(1)
    return requests.where(F.col("request_id") == F.lit(request_id))


def backfill_months(
    wh: Warehouse,
    requests: DataFrame,
    listing: DataFrame,
    request_id: int | None = None,
    on_month_done=None,
) -> DataFrame:
    """Load every month of a requested range, oldest first, after checking all of them; report rows per batch.

    Preflight, before anything loads: the request is valid, every month of the
    range has an archive, and no archive of those months is refused (here a
    missing column refuses too). Months already replaced by an earlier,
    stopped run of the same request are recorded durably and skipped, so a
    restart continues from the first unfinished month and a completed request
    changes nothing when run again. When the request asks for it, the derived
    tables are rebuilt and checked afterwards. ``on_month_done(month)`` is
    called after each month is recorded.
    """
    chosen = _pick_request(requests, request_id)
    info = req.with_validity(chosen).collect()  # one row
    if not info:
        raise BackfillRefused(f"no backfill request {request_id!r}")
    request = info[0]
    months = [r.source_month for r in req.request_months(chosen).orderBy("source_month").collect()]
    with recorded_run(wh, "backfill_months", months, request.request_id) as run:
        if not request.valid:
            raise BackfillRefused(f"request {request.request_id} is not a valid 'YYYYMM' range")
        _backfill(wh, request, months, listing, run, on_month_done)
        if request.run_models:
            full_refresh(wh)
    return reports.raw_batch_counts(landing(wh))


def _backfill(wh: Warehouse, request: Row, months: list[str], listing: DataFrame, run: dict, on_month_done) -> None:
    archives = listing.where(members.batch_of("archive_name").isin(months))
    delivered = {r.source_month for r in req.delivered_months(archives).collect()}
    missing = [m for m in months if m not in delivered]
    if missing:
        raise BackfillRefused(f"request {request.request_id}: no archive for {missing}")
    selection, records = stage_decoded(wh, archives)
    refused = wh.stage("refused", members.refused_archives(archives, records, selection, allow_missing_columns=False))
    refused_rows = refused.collect()
    if refused_rows:
        raise BackfillRefused(f"request {request.request_id}: refused {[(r.archive_name, r.reason) for r in refused_rows]}")
    landable = members.landable_archives(selection, refused)
    progress = f"{wh.root}/_backfill/{request.request_id}"
    wh.create_table(LANDING, schemas.TRIPS_RAW, "source_month")
    for month in months:
        marker = f"{progress}/{month}.done"
        if wh.exists(marker):
            continue
        month_records = records.where(F.col("archive_name").startswith(month))
        rows = members.align_records(month_records, landable).select(*schemas.RAW_COLUMNS)
        wh.replace_partition(LANDING, month, rows, remember=True)
        run["loaded_months"].add(month)
        wh.write_text(marker, month)
        if on_month_done is not None:
            on_month_done(month)
    wh.clear_staging()
