"""Zipped monthly deliveries read straight from storage into the member listing.

``spark.read.format("binaryFile")`` lists and reads the archives; each archive
is unpacked on an executor (``mapInArrow``) into one row per member with its
bytes, the same listing the landing jobs take. A zip cannot be split, so
parallelism comes from the number of archives. Selecting only ``path`` and
``modificationTime`` from the binary source lists archives without reading
them.
"""

from __future__ import annotations

import sys

import io
import zipfile

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrail import schemas

# Functions of this module run on executors; ship them with the task so the
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LISTING = pa.schema(
    [
        ("archive_name", pa.string()),
        ("member_path", pa.string()),
        ("modified_at", pa.timestamp("us")),
        ("body", pa.binary()),
    ]
)


def _unpack(batches):
    for batch in batches:
        paths = batch.column("path").to_pylist()
        times = batch.column("modified_at").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            out = {name: [] for name in _LISTING.names}
            with zipfile.ZipFile(io.BytesIO(contents[i].as_py())) as archive:
                for info in archive.infolist():
                    if info.is_dir():
                        continue
                    out["archive_name"].append(path.rsplit("/", 1)[-1])
                    out["member_path"].append(info.filename)
                    out["modified_at"].append(times[i])
                    out["body"].append(archive.read(info))
            yield pa.RecordBatch.from_pydict(out, schema=_LISTING)


def read_zip_archives(spark: SparkSession, path: str, pattern: str = "*.zip") -> DataFrame:
    """One row per member of every zip archive under ``path``: archive_name, member_path, modified_at, body."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(path)
    )
    return files.select(
        "path", F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"), "content"
    ).mapInArrow(_unpack, schemas.TRIP_FILES)


def list_archives(spark: SparkSession, path: str, pattern: str = "*.zip") -> DataFrame:
    """Archive names and publication times only; the archive bytes are not read."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(path)
    )
    return files.select(
        F.element_at(F.split("path", "/"), -1).alias("archive_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )
