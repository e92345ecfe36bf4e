"""Keep the daily trip table current while landing rows arrive as a stream.

The stream cleans each row (stateless) and keeps, per start date, the trip
counts and the exact duration sum in microseconds in Spark's state store. There
is no watermark: a late row for any earlier date revises that date, and the
state is one row per calendar day, so it stays small. Each micro-batch's
updated dates are upserted into a stored state table through ``foreachBatch``;
the upsert replaces whole dates, so replaying a batch after a restart writes
the same rows again. The checkpoint (offsets plus state) makes a stop and
restart neither lose nor repeat a row. The daily table is derived from the
stored sums with the same exact rounding as the batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velotrail import schemas
from velotrail.operators.clean import clean_trips
from velotrail.operators.marts import daily_from_sums, daily_sums
from velotrail.warehouse import Warehouse

STATE_TABLE = "daily_trip_sums"

STATE_SCHEMA = T.StructType(
    [
        T.StructField("trip_date", T.DateType()),
        T.StructField("total_trips", T.LongType()),
        T.StructField("member_trips", T.LongType()),
        T.StructField("casual_trips", T.LongType()),
        T.StructField("duration_micros", T.DecimalType(38, 0)),
    ]
)


def run_daily_stream(
    spark: SparkSession,
    source: str,
    wh: Warehouse,
    checkpoint: str | None = None,
    path_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the stream over landing-row Parquet files under ``source``; returns the running query.

    With ``available_now`` the query processes what has arrived and stops.
    """
    reader = spark.readStream.schema(schemas.TRIPS_RAW)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    sums = daily_sums(clean_trips(reader.parquet(source)))
    wh.create_table(STATE_TABLE, STATE_SCHEMA)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        updated = batch.select(*STATE_SCHEMA.names)
        kept = wh.read(STATE_TABLE).join(updated.select("trip_date"), "trip_date", "left_anti")
        wh.write_table(STATE_TABLE, kept.unionByName(updated))
        wh.clear_staging()

    writer = (
        sums.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint or f"{wh.root}/_streams/daily")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_daily_trips(spark: SparkSession, source: str, wh: Warehouse, **options) -> DataFrame:
    """Run the stream until all arrived rows are in, then return the daily table."""
    query = run_daily_stream(spark, source, wh, **options)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return daily_from_sums(wh.read(STATE_TABLE))
