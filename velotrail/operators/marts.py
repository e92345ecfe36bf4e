"""The four derived tables: daily mart, per-batch station activity, all-time stations, older daily mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrail.functions import exact_micros, half_up_div

MICROS_PER_HUNDREDTH_MINUTE = 600_000


def daily_sums(trips: DataFrame, *keys: str) -> DataFrame:
    """Per start date (and ``keys``): trips, member and casual trips, and the exact duration sum in microseconds.

    Sums of parts add up to those of the whole, so batches can be kept apart and
    put together again. A trip with unknown rider type counts only in ``total_trips``.
    """
    micros = exact_micros("started_at", "ended_at").cast("decimal(38,0)")
    return trips.groupBy(*keys, F.col("started_date").alias("trip_date")).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.count_if(F.col("member_casual") == "member").alias("member_trips"),
        F.count_if(F.col("member_casual") == "casual").alias("casual_trips"),
        F.sum(micros).cast("decimal(38,0)").alias("duration_micros"),
    )


def daily_from_sums(sums: DataFrame) -> DataFrame:
    """The daily mart from one row of sums per date, with the mean rounded half away from zero to 2 places.

    Integer arithmetic: hundredths of a minute = ``sum(micros) / (n * 600000)``.
    """
    hundredths = half_up_div(F.col("duration_micros"), F.col("total_trips") * F.lit(MICROS_PER_HUNDREDTH_MINUTE))
    return sums.select(
        "trip_date",
        "total_trips",
        "member_trips",
        "casual_trips",
        (hundredths / F.lit(100)).cast("decimal(18,2)").alias("avg_trip_duration_minutes"),
    )


def add_up_sums(sums: DataFrame) -> DataFrame:
    """Put the sums of several batches together, one row per date."""
    names = ["total_trips", "member_trips", "casual_trips", "duration_micros"]
    return sums.groupBy("trip_date").agg(*(F.sum(c).cast(sums.schema[c].dataType).alias(c) for c in names))


def daily_trips(trips: DataFrame) -> DataFrame:
    """Trips per start date, split by member and casual, with the mean exact length in minutes.

    The mean uses the exact length to the microsecond, not the rounded
    ``duration_seconds``. Dates without trips are absent. One shuffle on the date,
    with partial aggregation.
    """
    return daily_from_sums(daily_sums(trips))


def station_monthly(trips: DataFrame) -> DataFrame:
    """Per batch and start station name: trip starts by rider type, first and last start.

    A station is its exact name (case, spaces and Unicode form matter), whatever
    its id; trips without a start station are left out. The month is the file
    batch. Counts, min and max are algebraic, so a hot station is combined
    map-side before the shuffle.
    """
    return (
        trips.where(F.col("start_station_name").isNotNull())
        .groupBy("source_month", "start_station_name")
        .agg(
            F.count(F.lit(1)).alias("trip_starts"),
            F.count_if(F.col("member_casual") == "member").alias("member_trip_starts"),
            F.count_if(F.col("member_casual") == "casual").alias("casual_trip_starts"),
            F.min("started_at").alias("first_trip_started_at"),
            F.max("started_at").alias("last_trip_started_at"),
        )
    )


def station_activity(monthly: DataFrame) -> DataFrame:
    """All-time station mart, re-aggregated from the per-batch table.

    ``pct_of_all_trip_starts`` is ``100 * trip_starts / total`` rounded half
    away from zero to 4 places, in integer arithmetic. The total is a scalar
    subquery over the station totals, so no window gathers the stations into
    one task.
    """
    per_station = monthly.groupBy("start_station_name").agg(
        F.sum("trip_starts").cast("long").alias("trip_starts"),
        F.sum("member_trip_starts").cast("long").alias("member_trip_starts"),
        F.sum("casual_trip_starts").cast("long").alias("casual_trip_starts"),
        F.min("first_trip_started_at").alias("first_trip_started_at"),
        F.max("last_trip_started_at").alias("last_trip_started_at"),
    )
    # The subquery repeats the per-station aggregate, so its shuffle is reused.
    total = per_station.select(F.sum("trip_starts")).scalar()
    per_station = per_station.withColumn("_total", total)
    ten_thousandths = half_up_div(F.col("trip_starts") * F.lit(1_000_000), F.col("_total"))
    return per_station.select(
        "start_station_name",
        "trip_starts",
        "member_trip_starts",
        "casual_trip_starts",
        (ten_thousandths / F.lit(10_000)).cast("decimal(18,4)").alias("pct_of_all_trip_starts"),
        "first_trip_started_at",
        "last_trip_started_at",
    )


def daily_by_rider(legacy_trips: DataFrame) -> DataFrame:
    """Older daily mart: trips and unrounded mean of whole-second durations per date, month and rider type."""
    return legacy_trips.groupBy("started_date", "started_month", "rider_type").agg(
        F.count(F.lit(1)).alias("trips"),
        (F.avg("duration_seconds") / F.lit(60)).alias("avg_trip_minutes"),
    )
