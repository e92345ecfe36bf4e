"""Scans of the input tables by folder, always with an explicit schema (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velotrail import schemas

INPUT_SCHEMAS = {
    "trips_raw": schemas.TRIPS_RAW,
    "trip_files": schemas.TRIP_FILES,
    "backfill_requests": schemas.BACKFILL_REQUESTS,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema, so a batch tag never turns into a number."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def trips_raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trips_raw")


def trip_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trip_files")


def backfill_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "backfill_requests")


def stream_source(spark: SparkSession, folder: str, name: str) -> tuple[str, str | None]:
    """Where a stream finds a table: its own folder, or the folder around its single file and the file's name."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}.parquet")
    status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
    return (f"{folder}/{name}.parquet", None) if status.isDirectory() else (folder, f"{name}.parquet")


def register_views(spark: SparkSession, folder: str) -> list[str]:
    """Temp views over the input tables and over the cleaning rules, for SQL reports.

    ``trips`` is a view, never stored: the cleaning is projections and filters
    only, so a filter written against the view still reaches the landing scan.
    """
    from velotrail.operators.clean import clean_trips

    names = []
    for name in INPUT_SCHEMAS:
        read_table(spark, folder, name).createOrReplaceTempView(name)
        names.append(name)
    clean_trips(read_table(spark, folder, "trips_raw")).createOrReplaceTempView("trips")
    return names + ["trips"]


def run_sql(spark: SparkSession, folder: str, text: str, args: dict | None = None) -> DataFrame:
    """Run SQL over the views of :func:`register_views`, with named parameters bound by Spark (``:name``)."""
    register_views(spark, folder)
    return spark.sql(text, args=args or {})
