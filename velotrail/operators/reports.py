"""Ridership reports over clean trips and the marts.

Each report is a lazy ``DataFrame -> DataFrame`` function. Aggregations are
algebraic (counts, sums, min/max) so hot keys are combined map-side; the exact
median works on whole seconds, whose distinct values per group are bounded by
the validity window (at most 86,341), so its partial aggregate stays small.
Windows without a partition key only run over one row per station, after the
trips have been aggregated away.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotrail.functions import iso_weekday, month_from_text, month_text, weekday_abbrev

# Full-day analysis window of the trend reports; the partial leading day falls outside.
ANALYSIS_START = dt.date(2024, 7, 1)
ANALYSIS_END = dt.date(2025, 6, 30)

# Fractions of the top stations whose share of trip starts is reported.
TOP_STATION_FRACTIONS = (0.10, 0.20)

TOP_STATIONS_K = 20
LATEST_DAYS_K = 5
PREVIEW_ROWS = 5

# Groups smaller than this get the exact median from the approximate report.
APPROX_MEDIAN_EXACT_BELOW = 50
APPROX_MEDIAN_ACCURACY = 10_000


# ---------------------------------------------------------------- KPIs


def trips_by_month(trips: DataFrame) -> DataFrame:
    """Trips per calendar month of the start, oldest first."""
    return trips.groupBy("started_month").agg(F.count(F.lit(1)).alias("trips")).orderBy("started_month")


def trips_by_month_rider(trips: DataFrame, rider_column: str = "rider_type") -> DataFrame:
    """Trips per calendar month and rider type; the unknown type is its own group, sorted last."""
    return (
        trips.groupBy("started_month", F.col(rider_column).alias("rider_type"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy(F.col("started_month"), F.col("rider_type").asc_nulls_last())
    )


def trips_by_weekday(trips: DataFrame) -> DataFrame:
    """Trips per ISO weekday of the wall-clock start, Monday (1) first."""
    return (
        trips.groupBy(
            iso_weekday("started_at").alias("day_of_week_num"),
            weekday_abbrev("started_at").alias("day_of_week"),
        )
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy("day_of_week_num")
    )


def trips_by_hour(trips: DataFrame) -> DataFrame:
    """Trips per hour of day of the wall-clock start; empty hours are absent."""
    return (
        trips.groupBy(F.hour("started_at").cast("int").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy("hour_of_day")
    )


def _duration_histogram(trips: DataFrame, rider_column: str) -> DataFrame:
    """Trips, mean and exact median of whole-second durations per rider type.

    Trips are first counted per rider type and second, at most 86,341 values each,
    so a very frequent rider type is spread over all tasks and no task merges raw values.
    """
    counts = trips.groupBy(F.col(rider_column).alias("rider_type"), "duration_seconds").agg(F.count(F.lit(1)).alias("_n"))
    return histogram_stats(counts, ["rider_type"], "duration_seconds", "_n")


def duration_stats(trips: DataFrame, rider_column: str = "rider_type") -> DataFrame:
    """Mean and exact interpolated median of whole-second durations, in minutes, per rider type."""
    return _duration_histogram(trips, rider_column).select(
        "rider_type",
        (F.col("_mean") / F.lit(60)).alias("avg_duration_minutes"),
        (F.col("_median") / F.lit(60)).alias("median_duration_minutes"),
    ).orderBy(F.col("rider_type").asc_nulls_last())


def duration_median_approx(trips: DataFrame, rider_column: str = "rider_type") -> DataFrame:
    """Median minutes per rider type for very large trip tables, as one of the group's own values.

    The counts per second already give the exact ranks, so the result is the value
    at the lower middle rank. Groups under 50 rows get the exact interpolated median.
    """
    counts = trips.groupBy(F.col(rider_column).alias("rider_type"), "duration_seconds").agg(F.count(F.lit(1)).alias("_n"))
    by_type = Window.partitionBy("rider_type")
    running = by_type.orderBy("duration_seconds").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("_cum", F.sum("_n").over(running)).withColumn("trips", F.sum("_n").over(by_type))
    at = lambda rank: F.min(F.when(F.col("_cum") >= rank, F.col("duration_seconds")))
    lower, upper = at(F.floor((F.col("trips") + 1) / 2)), at(F.floor(F.col("trips") / 2) + 1)
    middle = ranked.groupBy("rider_type", "trips").agg(lower.alias("_lower"), upper.alias("_upper"))
    exact = (F.col("_lower") + F.col("_upper")) / F.lit(2)
    seconds = F.when(F.col("trips") < APPROX_MEDIAN_EXACT_BELOW, exact).otherwise(F.col("_lower").cast("double"))
    return middle.select("rider_type", "trips", (seconds / F.lit(60)).alias("approx_median_minutes")).orderBy(F.col("rider_type").asc_nulls_last())


def top_stations(trips: DataFrame, k: int = TOP_STATIONS_K) -> DataFrame:
    """The k start stations with the most trips, ties by name in code-point order."""
    return (
        trips.where(F.col("start_station_name").isNotNull())
        .groupBy("start_station_name")
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy(F.desc("trips"), F.asc("start_station_name"))
        .limit(k)
    )


def kpi_report(trips: DataFrame, k: int = TOP_STATIONS_K, rider_column: str = "rider_type") -> DataFrame:
    """All six KPI questions from one scan of the trip table, in one long table.

    Every trip is expanded into one row per question (``kpi``), tagged with that
    question's keys, and a single aggregation answers them all: one scan, one
    shuffle, partial aggregation throughout. Only the duration question feeds
    the median, so the other groups carry no value maps. The station question
    keeps its top ``k`` by a window over station rows only.
    """
    null_s = F.lit(None).cast("string")
    null_d = F.lit(None).cast("date")
    null_i = F.lit(None).cast("int")
    null_l = F.lit(None).cast("long")

    def entry(kpi, month=None, rider=None, dow=None, dow_name=None, hour=None, station=None, seconds=None):
        return F.struct(
            F.lit(kpi).alias("kpi"),
            (month if month is not None else null_d).alias("started_month"),
            (rider if rider is not None else null_s).alias("rider_type"),
            (dow if dow is not None else null_i).alias("day_of_week_num"),
            (dow_name if dow_name is not None else null_s).alias("day_of_week"),
            (hour if hour is not None else null_i).alias("hour_of_day"),
            (station if station is not None else null_s).alias("start_station_name"),
            (seconds if seconds is not None else null_l).alias("seconds"),
        )

    rider = F.col(rider_column)
    station = F.col("start_station_name")
    entries = F.array(
        entry("trips_by_month", month=F.col("started_month")),
        entry("trips_by_month_rider", month=F.col("started_month"), rider=rider),
        entry("trips_by_weekday", dow=iso_weekday("started_at"), dow_name=weekday_abbrev("started_at")),
        entry("trips_by_hour", hour=F.hour("started_at").cast("int")),
        entry("duration_stats", rider=rider, seconds=F.col("duration_seconds")),
        entry("top_stations", station=station),
    )
    exploded = trips.select(F.inline(entries)).where(
        (F.col("kpi") != "top_stations") | F.col("start_station_name").isNotNull()
    )
    keys = ["kpi", "started_month", "rider_type", "day_of_week_num", "day_of_week", "hour_of_day", "start_station_name"]
    # Whole seconds are part of the key, so the duration question is pre-aggregated to a histogram
    # (at most 86,341 values per rider type) before the shuffle; the other questions carry NULL.
    histogram = exploded.groupBy(*keys, "seconds").agg(F.count(F.lit(1)).alias("_n"))
    answered = histogram_stats(histogram, keys, "seconds", "_n")
    agg = answered.select(
        *keys,
        "trips",
        (F.col("_mean") / F.lit(60)).alias("avg_duration_minutes"),
        (F.col("_median") / F.lit(60)).alias("median_duration_minutes"),
    )
    by_kpi = Window.partitionBy("kpi").orderBy(F.desc("trips"), F.asc("start_station_name"))
    ranked = agg.withColumn("_rank", F.when(F.col("kpi") == "top_stations", F.row_number().over(by_kpi)))
    return ranked.where(F.col("_rank").isNull() | (F.col("_rank") <= k)).drop("_rank")


def histogram_stats(histogram: DataFrame, keys: list[str], value: str, count: str) -> DataFrame:
    """Row count, mean and exact interpolated median per key from a (keys, value, count) histogram.

    The median is the mean of the values at ranks ``floor((n + 1) / 2)`` and
    ``floor(n / 2) + 1``, found from running counts in value order; a NULL value
    contributes to the count only. The window runs over the histogram, whose
    rows per key are bounded by the number of distinct values.
    """
    by_key = Window.partitionBy(*keys)
    running = by_key.orderBy(F.col(value).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    valued = F.when(F.col(value).isNotNull(), F.col(count)).otherwise(F.lit(0))
    ranked = histogram.withColumn("_valued", valued).withColumn("_cum", F.sum("_valued").over(running)).withColumn(
        "_m", F.sum("_valued").over(by_key)
    )
    lower_rank = F.floor((F.col("_m") + 1) / 2)
    upper_rank = F.floor(F.col("_m") / 2) + 1
    lower = F.min(F.when((F.col("_cum") >= lower_rank) & F.col(value).isNotNull(), F.col(value)))
    upper = F.min(F.when((F.col("_cum") >= upper_rank) & F.col(value).isNotNull(), F.col(value)))
    return ranked.groupBy(*keys).agg(
        F.sum(count).cast("long").alias("trips"),
        (F.sum(F.col(value) * F.col(count)) / F.sum(F.when(F.col(value).isNotNull(), F.col(count)))).alias("_mean"),
        ((lower + upper) / F.lit(2)).cast("double").alias("_median"),
    )


def trips_by_rideable_type(trips: DataFrame) -> DataFrame:
    """Fleet mix: trips and unrounded mean minutes per calendar month and rideable type (NULL its own group)."""
    return (
        trips.groupBy("started_month", "rideable_type")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            (F.avg("duration_seconds") / F.lit(60)).alias("avg_trip_minutes"),
        )
        .orderBy("started_month", F.col("rideable_type").asc_nulls_last())
    )


def station_flows(trips: DataFrame) -> DataFrame:
    """Trips and unrounded mean minutes per start and end station name pair (both known), busiest first.

    Pairs are bounded by the station count squared and combined map-side, so a
    hot pair costs no more than any other.
    """
    return (
        trips.where(F.col("start_station_name").isNotNull() & F.col("end_station_name").isNotNull())
        .groupBy("start_station_name", "end_station_name")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            (F.avg("duration_seconds") / F.lit(60)).alias("avg_trip_minutes"),
        )
        .orderBy(F.desc("trips"), "start_station_name", "end_station_name")
    )


def station_name_ids(trips: DataFrame) -> DataFrame:
    """Start station names seen with more than one station id, with the ids and the trips under that name.

    Stations are keyed by name, so a name shared by several ids merges them in
    every station report; this lists where that happens. Ids per name are few,
    so the id list per name stays small.
    """
    return (
        trips.where(F.col("start_station_name").isNotNull())
        .groupBy("start_station_name")
        .agg(
            F.array_sort(F.collect_set("start_station_id")).alias("station_ids"),
            F.count(F.lit(1)).alias("trips"),
        )
        .where(F.size("station_ids") > 1)
    )


# ---------------------------------------------------------------- trend and pivots


def in_analysis_window(trips: DataFrame, start: dt.date = ANALYSIS_START, end: dt.date = ANALYSIS_END) -> DataFrame:
    """Trips whose start date lies in the inclusive window."""
    return trips.where(F.col("started_date").between(F.lit(start), F.lit(end)))


def rider_trend(trips: DataFrame, start: dt.date = ANALYSIS_START, end: dt.date = ANALYSIS_END) -> DataFrame:
    """Daily trips and unrounded mean minutes per rider type inside the window, by date then type (NULL last)."""
    return (
        in_analysis_window(trips, start, end)
        .groupBy("started_date", F.col("member_casual").alias("rider_type"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            (F.avg("duration_seconds") / F.lit(60)).alias("avg_trip_minutes"),
        )
        .orderBy("started_date", F.col("rider_type").asc_nulls_last())
    )


def rider_trend_preview(trend: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first rows of the trend in its report order."""
    return trend.orderBy("started_date", F.col("rider_type").asc_nulls_last()).limit(n)


def _rider_is(label: str):
    rider = F.col("member_casual")
    return rider.isNull() if label == "unknown" else rider == label


def trips_pivot(trips: DataFrame, start: dt.date = ANALYSIS_START, end: dt.date = ANALYSIS_END) -> DataFrame:
    """Daily trips inside the window, one column per rider type (unknown included), gaps as 0.

    The pivot is conditional counting in the daily aggregation itself, so the
    trend rows are never shuffled a second time.
    """
    return (
        in_analysis_window(trips, start, end)
        .groupBy("started_date")
        .agg(*[F.count_if(_rider_is(lbl)).alias(lbl) for lbl in ("casual", "member", "unknown")])
    )


def rider_share(pivot: DataFrame) -> DataFrame:
    """Each rider type's share of the day's trips; unknown riders are in the denominator."""
    total = F.col("casual") + F.col("member") + F.col("unknown")
    return pivot.select(
        "started_date",
        *[(F.col(lbl) / total).cast("double").alias(lbl) for lbl in ("casual", "member", "unknown")],
    )


def duration_pivot(trips: DataFrame, start: dt.date = ANALYSIS_START, end: dt.date = ANALYSIS_END) -> DataFrame:
    """Daily mean minutes inside the window, one column per rider type; a type with no trip stays NULL."""
    seconds = F.col("duration_seconds")
    return (
        in_analysis_window(trips, start, end)
        .groupBy("started_date")
        .agg(
            *[
                (F.avg(F.when(_rider_is(lbl), seconds)) / F.lit(60)).alias(lbl)
                for lbl in ("casual", "member", "unknown")
            ]
        )
    )


# ---------------------------------------------------------------- stations


def station_rank(activity: DataFrame) -> DataFrame:
    """Stations ranked by all-time starts (ties by name), with the rank as a share of the station count.

    The window runs over one row per station; the station count is bounded by
    the network, not by the number of trips.
    """
    order = Window.orderBy(F.desc("trips"), F.asc("start_station_name"))
    return (
        activity.select("start_station_name", F.col("trip_starts").alias("trips"))
        .withColumn("station_rank", F.row_number().over(order).cast("int"))
        .withColumn("station_pct", F.col("station_rank") / F.count(F.lit(1)).over(Window.partitionBy()))
    )


def station_concentration(ranked: DataFrame) -> DataFrame:
    """Each station's share of starts and the running share by rank; the last rank reaches exactly 1.

    The running share is a running integer sum divided once by the total, over
    a ROWS frame so tied stations still rise one by one.
    """
    running = Window.orderBy("station_rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("trips").over(Window.partitionBy())
    return ranked.withColumn("trip_share", F.col("trips") / total).withColumn(
        "cumulative_share", F.sum("trips").over(running) / total
    )


def top_station_share(concentration: DataFrame, fractions=TOP_STATION_FRACTIONS) -> DataFrame:
    """Share of station starts held by the top fraction p of stations, for each p.

    The share is the running share at the smallest rank with
    ``rank * 100 >= p * 100 * stations``, compared exactly (p is taken as a
    decimal). One aggregation answers every p, with no join.
    """
    stations = F.count(F.lit(1))
    aggs = []
    for p in fractions:
        hundredths = Decimal(str(p)) * 100
        reached = F.col("station_rank") * 100 >= F.lit(hundredths) * F.col("_stations")
        aggs.append(F.min_by("cumulative_share", F.when(reached, F.col("station_rank"))).alias(f"_p{len(aggs)}"))
    with_count = concentration.withColumn("_stations", stations.over(Window.partitionBy()))
    wide = with_count.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(float(p)).alias("top_pct"), F.col(f"_p{i}").cast("double").alias("share"))
            for i, p in enumerate(fractions)
        ]
    )
    return wide.select(F.inline(rows))


# ---------------------------------------------------------------- mart summaries


def daily_summary(daily: DataFrame) -> DataFrame:
    """One row over the daily mart: rows, total trips (0 when empty), first and last date."""
    return daily.agg(
        F.count(F.lit(1)).alias("mart_trips_daily_rows"),
        F.coalesce(F.sum("total_trips"), F.lit(0)).cast("long").alias("total_trips"),
        F.min("trip_date").alias("first_trip_date"),
        F.max("trip_date").alias("last_trip_date"),
    )


def station_summary(activity: DataFrame) -> DataFrame:
    """One row over the station mart: stations and total station starts (0 when empty)."""
    return activity.agg(
        F.count(F.lit(1)).alias("mart_station_activity_rows"),
        F.coalesce(F.sum("trip_starts"), F.lit(0)).cast("long").alias("station_trip_starts"),
    )


def latest_days(daily: DataFrame, n: int = LATEST_DAYS_K) -> DataFrame:
    """The n most recent days of the daily mart, newest first."""
    return daily.orderBy(F.desc("trip_date")).limit(n)


# ---------------------------------------------------------------- batches and calendar


def raw_batch_counts(raw: DataFrame) -> DataFrame:
    """Landing rows per batch plus a grand-total row whose ``source_month`` is NULL."""
    counts = raw.groupBy("source_month").agg(F.count(F.lit(1)).alias("raw_rows"))
    # A rollup would leave out the total of an empty table.
    total = raw.agg(F.count(F.lit(1)).alias("raw_rows")).select(F.lit(None).cast("string").alias("source_month"), "raw_rows")
    return counts.unionByName(total)


def raw_month_rows(raw: DataFrame, month: str) -> DataFrame:
    """Landing rows of one batch; always one row, 0 when the batch is absent."""
    return raw.where(F.col("source_month") == F.lit(month)).agg(
        F.lit(month).alias("source_month"), F.count(F.lit(1)).alias("raw_rows")
    )


def trips_before_batch_month(trips: DataFrame) -> DataFrame:
    """Per batch: trips, and those that started before the month the batch names."""
    return trips.groupBy("source_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("started_date") < month_from_text("source_month")).alias("early_trips"),
    )


def late_deliveries(trips: DataFrame) -> DataFrame:
    """Per batch: trips, the overnight tail (started on the last day of the month before the batch's month)
    and the trips started earlier still, which arrived late rather than by crossing midnight."""
    batch_start = month_from_text("source_month")
    started = F.col("started_date")
    return trips.groupBy("source_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(started == F.date_sub(batch_start, 1)).alias("overnight_trips"),
        F.count_if(started < F.date_sub(batch_start, 1)).alias("late_trips"),
    )


def boundary_dates(trips: DataFrame) -> DataFrame:
    """Start dates whose trips arrived in two or more batches, with the batch count and all their trips."""
    per_batch = trips.groupBy("started_date", "source_month").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_batch.groupBy("started_date")
        .agg(F.count(F.lit(1)).alias("batches"), F.sum("_n").cast("long").alias("trips"))
        .where(F.col("batches") >= 2)
    )


def month_attribution_gap(trips: DataFrame) -> DataFrame:
    """Trips per month by file batch against by calendar month of the start, side by side.

    Each trip contributes one row to its batch month and one to its calendar
    month, so one aggregation builds both columns.
    """
    tagged = trips.select(
        F.inline(
            F.array(
                F.struct(F.col("source_month").alias("month"), F.lit(True).alias("_batch")),
                F.struct(month_text("started_month").alias("month"), F.lit(False).alias("_batch")),
            )
        )
    )
    return tagged.groupBy("month").agg(
        F.count_if(F.col("_batch")).alias("batch_trips"),
        F.count_if(~F.col("_batch")).alias("calendar_trips"),
    )


def touched_dates(trips: DataFrame, month: str) -> DataFrame:
    """Distinct start dates of one batch's trips: the daily rows its refresh must recompute."""
    return trips.where(F.col("source_month") == F.lit(month)).select("started_date").distinct()


def touched_date_trips(trips: DataFrame, dates: DataFrame) -> DataFrame:
    """Trips of every batch that start on one of the given dates, unchanged.

    ``dates`` holds one row per calendar day, so it is bounded by the calendar
    and is broadcast to the semi-join; the trip side is never shuffled.
    """
    return trips.join(F.broadcast(dates.select("started_date")), "started_date", "left_semi").select(trips.columns)
