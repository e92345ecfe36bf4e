"""Stations over clean trips: the directory of stations, and how many vehicles each needs a day.

Both read a trip as two ends, so a start and an end at the same station count alike.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The name key runs on executors; ship it with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def name_key(name: str) -> str:
    """What all spellings of a station name share: composed, lower-case, single blanks between words."""
    return " ".join(unicodedata.normalize("NFC", name).lower().split())


@F.pandas_udf(T.StringType())
def _name_key(names: pd.Series) -> pd.Series:
    return names.map(name_key)


def _ends(trips: DataFrame, *parts: str) -> DataFrame:
    """One row per trip end with a station name: ``station_name``, ``at``, ``is_start`` and the named parts."""
    def end(side: str, at: str) -> Column:
        return F.struct(
            F.col(f"{side}_station_name").alias("station_name"), F.col(at).alias("at"), F.lit(side == "start").alias("is_start"),
            *(F.col(f"{side}_{p}").alias(p) for p in parts))

    return trips.select(F.inline(F.array(end("start", "started_at"), end("end", "ended_at")))).where("station_name is not null")


def station_daily_balance(trips: DataFrame) -> DataFrame:
    """Departures, arrivals and the vehicles needed at midnight, per station and day with any movement.

    ``vehicles_needed`` is the smallest stock at 00:00 that never falls below zero
    that day; movements at the same instant count together. The stock is followed
    within each minute first and then over a day's minutes, so a busy station's
    day is never sorted by one task.
    """
    minute = ["station_name", "movement_date", "minute"]
    instants = _ends(trips).groupBy("station_name", "at").agg(
        F.count_if("is_start").alias("departures"), F.count_if(~F.col("is_start")).alias("arrivals"))
    instants = instants.withColumns({"movement_date": F.to_date("at"), "minute": F.hour("at") * 60 + F.minute("at")})
    out = F.col("departures") - F.col("arrivals")
    minutes = (
        instants.withColumn("short", F.sum(out).over(Window.partitionBy(*minute).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*minute)
        .agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"), F.max("short").alias("short"))
    )
    earlier = Window.partitionBy("station_name", "movement_date").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    return (
        minutes.withColumn("short", F.col("short") + F.coalesce(F.sum(out).over(earlier), F.lit(0)))
        .groupBy("station_name", "movement_date")
        .agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"),
             F.greatest(F.max("short"), F.lit(0)).alias("vehicles_needed"))
    )


def station_directory(trips: DataFrame) -> DataFrame:
    """One row per station with its spellings, ids, median position, visits and period of use.

    Names are one station when they differ only in case, white space or Unicode
    composition. ``station_name`` is the spelling with the most visits. Visits are
    counted per exact name, and coordinates per exact value, before anything is
    merged, so a busy station costs no more than any other.
    """
    names = _ends(trips, "station_id").groupBy("station_name").agg(
        F.count(F.lit(1)).alias("visits"), F.collect_set("station_id").alias("ids"), F.min("at").alias("first"), F.max("at").alias("last"))
    stations = names.withColumn("key", _name_key("station_name")).groupBy("key").agg(
        F.min(F.struct(-F.col("visits"), "station_name"))["station_name"].alias("station_name"),
        F.sort_array(F.collect_set("station_name")).alias("spellings"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("ids")))).alias("station_ids"),
        F.sum("visits").alias("visits"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))
    return stations.join(_median_positions(trips), "key", "left").select(
        "station_name", "spellings", "station_ids", "visits", "lat", "lng", "first_seen", "last_seen")


def _median_positions(trips: DataFrame) -> DataFrame:
    """``key, lat, lng``: exact medians from a histogram of each coordinate."""
    values = F.array(*(F.struct(F.lit(axis).alias("axis"), F.col(axis).alias("value")) for axis in ("lat", "lng")))
    counts = (
        _ends(trips, "lat", "lng").select("station_name", F.inline(values)).where("value is not null")
        .groupBy("station_name", "axis", "value").count()
        .withColumn("key", _name_key("station_name"))
    )
    group = Window.partitionBy("key", "axis")
    upto = F.sum("count").over(group.orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.withColumns({"upto": upto, "n": F.sum("count").over(group)})
    # The two middle values; for an odd count they are the same one.
    low = F.min(F.when(F.col("upto") * 2 >= F.col("n"), F.col("value")))
    high = F.min(F.when(F.col("upto") * 2 > F.col("n"), F.col("value")))
    return ranked.groupBy("key").pivot("axis", ["lat", "lng"]).agg((low + high) / 2)
