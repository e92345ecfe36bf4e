"""Backfill requests: validate the month text, expand the range, find months without deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotrail.functions import MONTH_TEXT_PATTERN, month_from_text
from velotrail.sources.members import batch_of


def is_month_text(c: Column) -> Column:
    """Exactly six digits 'YYYYMM' with month 01 to 12; NULL is not a month."""
    return F.coalesce(c.rlike(MONTH_TEXT_PATTERN), F.lit(False))


def _month_index(c: Column) -> Column:
    return F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 5, 2).cast("int")


def with_validity(requests: DataFrame) -> DataFrame:
    """Add ``valid`` (both months well formed, start not after end) and ``months`` (range length or NULL)."""
    start, end = F.col("start_month"), F.col("end_month")
    valid = is_month_text(start) & is_month_text(end) & (start <= end)
    months = F.when(valid, _month_index(end) - _month_index(start) + 1).cast("int")
    return requests.withColumn("valid", valid).withColumn("months", months)


def request_months(requests: DataFrame) -> DataFrame:
    """One row per valid request and month of its inclusive range, month as 'YYYYMM'.

    A range is a few dozen months at most, so the explode is bounded per request.
    """
    valid = with_validity(requests).where("valid")
    months = F.sequence(month_from_text("start_month"), month_from_text("end_month"), F.expr("INTERVAL 1 MONTH"))
    return valid.select("request_id", F.explode(months).alias("_m")).select(
        "request_id", F.date_format("_m", "yyyyMM").alias("source_month")
    )


def delivered_months(listing: DataFrame) -> DataFrame:
    """Months named by at least one delivered archive, refused or not."""
    return listing.select(batch_of("archive_name").alias("source_month")).distinct()


def missing_months(requests: DataFrame, listing: DataFrame) -> DataFrame:
    """For each valid request, the months of its range with no delivered archive."""
    return request_months(requests).join(delivered_months(listing), "source_month", "left_anti").select(
        "request_id", "source_month"
    )


def validate_backfill_requests(requests: DataFrame, listing: DataFrame, refused: DataFrame) -> DataFrame:
    """Per request: whether its months are valid, how many it spans, and whether it could load now.

    ``ready`` needs a valid request, an archive for every month, and no refused
    archive among its months.
    """
    months = request_months(requests)
    missing = months.join(delivered_months(listing), "source_month", "left_anti").select("request_id").distinct()
    blocked = (
        months.join(refused.select("source_month").distinct(), "source_month", "left_semi").select("request_id").distinct()
    )
    flags = (
        with_validity(requests)
        .join(missing.withColumn("_missing", F.lit(True)), "request_id", "left")
        .join(blocked.withColumn("_blocked", F.lit(True)), "request_id", "left")
    )
    ready = F.col("valid") & F.col("_missing").isNull() & F.col("_blocked").isNull()
    return flags.select("request_id", "valid", "months", ready.alias("ready"))
