"""Land archives as they are published, reading the delivery listing as a stream.

Each micro-batch of listing rows is decoded once; refused archives go to a
quarantine table with their reason, and every accepted archive's rows are
stored in their own partition of a ``landed_archives`` table (replacing that
archive's partition, so an archive listed twice or replayed after a restart
lands once). Each month that received an accepted archive is then rebuilt in
the landing table from all archives of that month landed so far: the month's
old rows are replaced when its first accepted archive arrives, and later
archives add to it. Months with no accepted archive keep their rows. The
streaming checkpoint makes a restart continue without losing or repeating an
archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velotrail import schemas
from velotrail.plans.refresh import LANDING, landing, stage_decoded
from velotrail.sources import members
from velotrail.warehouse import Warehouse

LANDED_TABLE = "landed_archives"
QUARANTINE_TABLE = "quarantined_archives"

LANDED_SCHEMA = T.StructType([T.StructField("archive_name", T.StringType())] + list(schemas.TRIPS_RAW.fields))
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("archive_name", T.StringType()),
        T.StructField("source_month", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def land_listing_batch(wh: Warehouse, batch: DataFrame) -> list[str]:
    """Land one batch of listing rows; returns the months rebuilt."""
    selection, records = stage_decoded(wh, batch)
    refused = wh.stage("refused", members.refused_archives(batch, records, selection))
    refused_rows = refused.collect()  # one row per refused archive of this batch
    if refused_rows:
        new = wh.spark.createDataFrame(refused_rows, QUARANTINE_SCHEMA)
        kept = wh.read(QUARANTINE_TABLE).join(new.select("archive_name"), "archive_name", "left_anti")
        wh.write_table(QUARANTINE_TABLE, kept.unionByName(new))
    landable = members.landable_archives(selection, refused)
    accepted = sorted(r.archive_name for r in landable.collect())  # archives of this batch
    if not accepted:
        wh.clear_staging()
        return []
    rows = members.align_records(records, landable).select(*LANDED_SCHEMA.names)
    wh.replace_partitions(LANDED_TABLE, rows, accepted)
    months = sorted({name[:6] for name in accepted})
    landed = wh.read(LANDED_TABLE)
    for month in months:
        month_rows = landed.where(F.col("archive_name").startswith(month)).select(*schemas.RAW_COLUMNS)
        wh.replace_partition(LANDING, month, month_rows)
    wh.clear_staging()
    return months


def run_landing_stream(
    spark: SparkSession,
    source: str,
    wh: Warehouse,
    checkpoint: str | None = None,
    path_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the landing stream over listing Parquet files under ``source``; returns the running query."""
    wh.create_table(LANDING, schemas.TRIPS_RAW, "source_month")
    wh.create_table(LANDED_TABLE, LANDED_SCHEMA, "archive_name")
    wh.create_table(QUARANTINE_TABLE, QUARANTINE_SCHEMA)
    reader = spark.readStream.schema(schemas.TRIP_FILES)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = (
        reader.parquet(source)
        .writeStream.foreachBatch(lambda batch, batch_id: land_listing_batch(wh, batch))
        .option("checkpointLocation", checkpoint or f"{wh.root}/_streams/landing")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_land_trip_files(spark: SparkSession, source: str, wh: Warehouse, **options) -> DataFrame:
    """Run the landing stream until the listing so far is in, then return the landing table."""
    query = run_landing_stream(spark, source, wh, **options)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return landing(wh)


def quarantine(wh: Warehouse) -> DataFrame:
    """Archives the stream refused, with their reason."""
    return wh.read(QUARANTINE_TABLE)
