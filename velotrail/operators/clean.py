"""Cleaning: all-text landing rows to typed, valid trips, and the rows it sets aside.

The cleaning is projections and one filter, with no shuffle, window or UDF,
so Catalyst pushes a batch filter (``source_month = M``) straight into the scan
and prunes partitions of a partitioned landing table.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotrail.functions import (
    empty_to_null,
    exact_seconds,
    month_start,
    rider_type,
    strict_double,
    strict_timestamp,
)
from velotrail.schemas import RAW_COLUMNS

# Validity bounds on the exact, unrounded trip length, both included.
MIN_TRIP_SECONDS = 60
MAX_TRIP_SECONDS = 86_400


def _timed(raw: DataFrame) -> DataFrame:
    """Landing rows with their two times typed, each parsed once.

    Catalyst would copy the parsing of a plain column into every expression that uses it,
    until the generated code is too large for the JVM to compile. It doesn't copy the
    output of ``inline``.
    """
    times = F.struct(*[strict_timestamp(c, c).alias(c) for c in ("started_at", "ended_at")])
    return raw.select(*[c for c in RAW_COLUMNS if c not in ("started_at", "ended_at")], F.inline(F.array(times)))


def _typed(raw: DataFrame) -> DataFrame:
    return _timed(raw).select(
        F.col("source_month"),
        empty_to_null("ride_id").alias("ride_id"),
        empty_to_null("rideable_type").alias("rideable_type"),
        "started_at",
        "ended_at",
        empty_to_null("start_station_name").alias("start_station_name"),
        empty_to_null("start_station_id").alias("start_station_id"),
        empty_to_null("end_station_name").alias("end_station_name"),
        empty_to_null("end_station_id").alias("end_station_id"),
        strict_double("start_lat", "start_lat").alias("start_lat"),
        strict_double("start_lng", "start_lng").alias("start_lng"),
        strict_double("end_lat", "end_lat").alias("end_lat"),
        strict_double("end_lng", "end_lng").alias("end_lng"),
        rider_type("member_casual").alias("member_casual"),
    )


def _valid_length(seconds: Column, min_seconds: int, max_seconds: int) -> Column:
    """``min <= seconds <= max`` as one comparison, so the length is computed once.

    A NULL time gives a NULL length, so this also requires both times and an end
    after the start.
    """
    middle = Decimal(min_seconds + max_seconds) / 2
    half_width = Decimal(max_seconds - min_seconds) / 2
    return F.abs(seconds - F.lit(middle)) <= F.lit(half_width)


def clean_trips(
    raw: DataFrame,
    min_seconds: int = MIN_TRIP_SECONDS,
    max_seconds: int = MAX_TRIP_SECONDS,
) -> DataFrame:
    """Typed, valid trips: the source of truth for every report.

    Empty text becomes NULL; times parse strictly (malformed text fails the
    job); a trip is kept when its exact length is within the bounds, measured
    before rounding; ``duration_seconds`` is that length rounded half away from
    zero; ``started_date`` and ``started_month`` come from the wall-clock start.
    Repeated rows all stay.
    """
    typed = _typed(raw)
    seconds = exact_seconds("started_at", "ended_at")
    return (
        typed.where(_valid_length(seconds, min_seconds, max_seconds))
        .withColumn("duration_seconds", F.round(seconds, 0).cast("long"))
        .withColumn("started_date", F.to_date("started_at"))
        .withColumn("started_month", month_start("started_at"))
    )


def legacy_clean_trips(raw: DataFrame) -> DataFrame:
    """The older reporting layer's trip table: clean trips with the rider column named ``rider_type``."""
    return clean_trips(raw).withColumnRenamed("member_casual", "rider_type")


def quarantine_invalid_trips(
    raw: DataFrame,
    min_seconds: int = MIN_TRIP_SECONDS,
    max_seconds: int = MAX_TRIP_SECONDS,
) -> DataFrame:
    """Every landing row the cleaning drops, unchanged as text, with the first rule it breaks.

    Reasons, first match wins: ``no_start``, ``no_end``, ``not_after_start``,
    ``under_1_minute``, ``over_24_hours``. Together with :func:`clean_trips`
    this accounts for every landing row.
    """
    started = strict_timestamp("started_at", "started_at")
    ended = strict_timestamp("ended_at", "ended_at")
    seconds = exact_seconds(started, ended)
    reason = (
        # Adding nothing from the end time still parses it, so malformed text fails the job here too.
        F.when(started.isNull(), F.concat(F.lit("no_start"), F.left(F.coalesce(ended.cast("string"), F.lit("")), F.lit(0))))
        .when(ended.isNull(), F.lit("no_end"))
        .when(ended <= started, F.lit("not_after_start"))
        .when(seconds < min_seconds, F.lit("under_1_minute"))
        .when(seconds > max_seconds, F.lit("over_24_hours"))
    )
    return (
        raw.select(*RAW_COLUMNS, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def latest_rides(trips: DataFrame) -> DataFrame:
    """``row_no`` of one trip per ride id, from the ride's latest batch; trips without an id have none.

    ``trips`` is a stored table with a unique ``row_no``. Only the winner's number
    travels, and rows are combined map-side, so a ride id repeated very often
    stays cheap, and the chosen row is always a whole one.
    """
    newest = F.max(F.struct("source_month", "row_no"))["row_no"]
    return trips.where("ride_id is not null").groupBy("ride_id").agg(newest.alias("row_no")).select("row_no")
