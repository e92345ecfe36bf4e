"""Column expressions shared by the operators; all run JVM-side except ``slug``."""

from velotrail.functions.columns import (
    TIME_TEXT_PATTERN,
    MONTH_TEXT_PATTERN,
    empty_to_null,
    exact_seconds,
    exact_micros,
    half_up_div,
    iso_weekday,
    weekday_abbrev,
    month_start,
    month_text,
    month_from_text,
    strict_timestamp,
    strict_double,
    is_valid_time_text,
    rider_type,
)
from velotrail.functions.slug import slug, slug_text, slug_array

__all__ = [
    "TIME_TEXT_PATTERN",
    "MONTH_TEXT_PATTERN",
    "empty_to_null",
    "exact_seconds",
    "exact_micros",
    "half_up_div",
    "iso_weekday",
    "weekday_abbrev",
    "month_start",
    "month_text",
    "month_from_text",
    "strict_timestamp",
    "strict_double",
    "is_valid_time_text",
    "rider_type",
    "slug",
    "slug_text",
    "slug_array",
]
