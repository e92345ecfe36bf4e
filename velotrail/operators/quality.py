"""Data-quality checks over the landing, trip, station and daily tables.

A check yields its offending values and passes when there are none. The
not-null checks of one table share a single aggregation (one scan); each
uniqueness check is one shuffle on its key, with partial counting before it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotrail.schemas import RIDER_TYPES

STATION_MONTH_KEY = "source_month|start_station_name"


class QualityCheckFailed(RuntimeError):
    """Raised when a run is marked failed because at least one check failed."""


def not_null_counts(table: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column with the rows where it is NULL ('' is not NULL) and whether that is none."""
    wide = table.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in columns])
    return wide.select(F.inline(rows)).withColumn("passed", F.col("null_rows") == 0)


def duplicate_values(table: DataFrame, column: str | Column, name: str, count_name: str = "rows", within: Sequence[str] = ()) -> DataFrame:
    """Every non-NULL value occurring in more than one row, with its row count.

    ``within`` names boolean columns that mark sets of rows. A value then has to
    repeat inside one of the sets, and the count is the largest in any of them.
    """
    value = F.col(column) if isinstance(column, str) else column
    if within:
        counts = table.select(value.alias(name), *within).where(F.col(name).isNotNull()).groupBy(name).agg(*[F.count_if(c).alias(c) for c in within])
        return counts.select(name, F.array_max(F.array(*within)).alias(count_name)).where(F.col(count_name) > 1)
    return (
        table.select(value.alias(name))
        .where(F.col(name).isNotNull())
        .groupBy(name)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def unaccepted_values(table: DataFrame, column: str, accepted=tuple(RIDER_TYPES)) -> DataFrame:
    """Every distinct non-NULL value outside the accepted list, with its row count. NULL passes."""
    return (
        table.where(F.col(column).isNotNull() & ~F.col(column).isin(*accepted))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def station_month_key() -> Column:
    """'source_month|start_station_name' as text; NULL when either part is NULL."""
    return F.concat(F.col("source_month"), F.lit("|"), F.col("start_station_name"))


def duplicate_station_month_keys(monthly: DataFrame) -> DataFrame:
    """Composite-key check: every batch-and-station key found in more than one row."""
    return duplicate_values(monthly, station_month_key(), "station_month_key")


@dataclass(frozen=True)
class CheckTables:
    """The five tables the declared checks run over."""

    trips_raw: DataFrame
    trips: DataFrame
    station_monthly: DataFrame
    daily_trips: DataFrame
    station_activity: DataFrame


def _not_null_rows(table: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    return not_null_counts(table, columns).select(
        F.lit(table_name).alias("table_name"),
        F.lit("not_null").alias("check_name"),
        "column_name",
        F.col("null_rows").alias("failures"),
    )


def _unique_row(table: DataFrame, table_name: str, column: str | Column, column_name: str, within: Sequence[str]) -> DataFrame:
    dups = duplicate_values(table, column, "_value", "_rows", within)
    return dups.agg(
        F.lit(table_name).alias("table_name"),
        F.lit("unique").alias("check_name"),
        F.lit(column_name).alias("column_name"),
        F.count(F.lit(1)).alias("failures"),
    )


def _accepted_row(table: DataFrame, table_name: str, column: str) -> DataFrame:
    return unaccepted_values(table, column).agg(
        F.lit(table_name).alias("table_name"),
        F.lit("accepted_values").alias("check_name"),
        F.lit(column).alias("column_name"),
        F.count(F.lit(1)).alias("failures"),
    )


def quality_report(t: CheckTables, within: Sequence[str] = ()) -> DataFrame:
    """The 17 declared checks, one row each, with the failure count and whether it passed.

    ``failures`` counts NULL rows for not_null, distinct repeated non-NULL
    values for unique, and distinct values outside member/casual for
    accepted_values. To check several states of the tables in one pass, give their
    rows together, and in ``within`` the boolean columns that mark each state's rows;
    a check then passes when it passes for every state.
    """
    parts = [
        _not_null_rows(t.trips_raw, "trips_raw", ["source_month", "ride_id", "started_at"]),
        _not_null_rows(t.trips, "trips", ["ride_id", "started_at"]),
        _unique_row(t.trips, "trips", "ride_id", "ride_id", within),
        _accepted_row(t.trips, "trips", "member_casual"),
        _not_null_rows(t.station_monthly, "station_monthly", ["source_month", "start_station_name", "trip_starts"]),
        _unique_row(t.station_monthly, "station_monthly", station_month_key(), STATION_MONTH_KEY, within),
        _not_null_rows(t.daily_trips, "daily_trips", ["trip_date", "total_trips"]),
        _unique_row(t.daily_trips, "daily_trips", "trip_date", "trip_date", within),
        _not_null_rows(t.station_activity, "station_activity", ["start_station_name", "trip_starts"]),
        _unique_row(t.station_activity, "station_activity", "start_station_name", "start_station_name", within),
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.withColumn("passed", F.col("failures") == 0)


def failed_checks(report_rows) -> list[str]:
    """Names of the failed checks in collected report rows (17 rows at most)."""
    return [f"{r.table_name}.{r.check_name}({r.column_name})" for r in report_rows if not r.passed]


def reconcile_marts(trips: DataFrame, daily: DataFrame, monthly: DataFrame, activity: DataFrame) -> DataFrame:
    """Whether the derived tables add up against the clean trips, one row per law."""
    expected = trips.agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("member_casual").isNotNull()).alias("riders"),
        F.count_if(F.col("start_station_name").isNotNull()).alias("with_station"),
    )
    daily_totals = daily.agg(
        F.coalesce(F.sum("total_trips"), F.lit(0)).cast("long").alias("total"),
        F.coalesce(F.sum(F.col("member_trips") + F.col("casual_trips")), F.lit(0)).cast("long").alias("riders"),
    )
    monthly_total = monthly.agg(F.coalesce(F.sum("trip_starts"), F.lit(0)).cast("long").alias("n"))
    activity_total = activity.agg(F.coalesce(F.sum("trip_starts"), F.lit(0)).cast("long").alias("n"))
    laws = [
        ("daily_total", expected.select("trips").scalar(), daily_totals.select("total").scalar()),
        ("daily_riders", expected.select("riders").scalar(), daily_totals.select("riders").scalar()),
        ("station_monthly_starts", expected.select("with_station").scalar(), monthly_total.select("n").scalar()),
        ("station_starts", expected.select("with_station").scalar(), activity_total.select("n").scalar()),
    ]
    one_row = trips.sparkSession.range(1)
    rows = F.array(
        *[F.struct(F.lit(name).alias("law"), e.cast("long").alias("expected"), a.cast("long").alias("actual")) for name, e, a in laws]
    )
    return one_row.select(F.inline(rows)).withColumn("holds", F.col("expected") == F.col("actual"))
