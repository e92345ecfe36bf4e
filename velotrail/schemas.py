"""Column lists and Spark schemas of every table the package reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 columns of a monthly trip file, in landing order.
SOURCE_COLUMNS = [
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
]

# The landing table: the batch tag plus every source column as text.
RAW_COLUMNS = ["source_month", *SOURCE_COLUMNS]

# Rider types that the cleaning keeps; anything else becomes NULL.
RIDER_TYPES = ["member", "casual"]

# Labels of the pivoted rider columns; NULL rider types are reported as "unknown".
PIVOT_RIDER_LABELS = ["casual", "member", "unknown"]

STR = T.StringType()
TS = T.TimestampNTZType()
DBL = T.DoubleType()
LONG = T.LongType()
DATE = T.DateType()
INT = T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TRIPS_RAW = _struct(*[(c, STR) for c in RAW_COLUMNS])

TRIP_FILES = _struct(
    ("archive_name", STR),
    ("member_path", STR),
    ("modified_at", TS),
    ("body", T.BinaryType()),
)

BACKFILL_REQUESTS = _struct(
    ("request_id", LONG),
    ("start_month", STR),
    ("end_month", STR),
    ("run_models", T.BooleanType()),
    ("requested_at", TS),
)


def _trip_fields(rider_column: str) -> list[tuple[str, T.DataType]]:
    return [
        ("source_month", STR),
        ("ride_id", STR),
        ("rideable_type", STR),
        ("started_at", TS),
        ("ended_at", TS),
        ("start_station_name", STR),
        ("start_station_id", STR),
        ("end_station_name", STR),
        ("end_station_id", STR),
        ("start_lat", DBL),
        ("start_lng", DBL),
        ("end_lat", DBL),
        ("end_lng", DBL),
        (rider_column, STR),
        ("duration_seconds", LONG),
        ("started_date", DATE),
        ("started_month", DATE),
    ]


TRIPS = _struct(*_trip_fields("member_casual"))
LEGACY_TRIPS = _struct(*_trip_fields("rider_type"))

DAILY_TRIPS = _struct(
    ("trip_date", DATE),
    ("total_trips", LONG),
    ("member_trips", LONG),
    ("casual_trips", LONG),
    ("avg_trip_duration_minutes", T.DecimalType(18, 2)),
)

STATION_MONTHLY = _struct(
    ("source_month", STR),
    ("start_station_name", STR),
    ("trip_starts", LONG),
    ("member_trip_starts", LONG),
    ("casual_trip_starts", LONG),
    ("first_trip_started_at", TS),
    ("last_trip_started_at", TS),
)

STATION_ACTIVITY = _struct(
    ("start_station_name", STR),
    ("trip_starts", LONG),
    ("member_trip_starts", LONG),
    ("casual_trip_starts", LONG),
    ("pct_of_all_trip_starts", T.DecimalType(18, 4)),
    ("first_trip_started_at", TS),
    ("last_trip_started_at", TS),
)

DAILY_BY_RIDER = _struct(
    ("started_date", DATE),
    ("started_month", DATE),
    ("rider_type", STR),
    ("trips", LONG),
    ("avg_trip_minutes", DBL),
)

# Derived tables kept by the refresh jobs, with their stored schema and the
# column that partitions them on disk (None: one unpartitioned table).
DERIVED_TABLES = {
    "trips": (TRIPS, "source_month"),
    "station_monthly": (STATION_MONTHLY, "source_month"),
    "daily_trips": (DAILY_TRIPS, None),
    "station_activity": (STATION_ACTIVITY, None),
}
