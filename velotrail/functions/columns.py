"""Scalar column expressions: typing, exact durations, decimal rounding, calendar parts.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from velotrail.schemas import RIDER_TYPES

# The very end of a text; ``$`` would also match before a line break that ends it.
_END = r"(?![\s\S])"

# Trip time text: 'YYYY-MM-DD HH:MM:SS', optionally '.' and 1 to 6 fraction digits.
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?" + _END

# Batch tag text: 'YYYYMM' with month 01 to 12.
MONTH_TEXT_PATTERN = r"^[0-9]{4}(0[1-9]|1[0-2])" + _END


# A plain decimal number, optionally signed or with an exponent. Spark's cast also
# takes type suffixes ('1.5d') and white space around the number.
NUMBER_TEXT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?" + _END


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c: Column | str) -> Column:
    """The empty string becomes NULL; nothing is trimmed."""
    c = _col(c)
    return F.nullif(c, F.lit(""))


def strict_timestamp(c: Column | str, label: str) -> Column:
    """Parse trip time text as ``timestamp_ntz``; NULL or '' give NULL, anything malformed fails the job.

    Spark's own cast accepts more shapes than the trip format (``'2024'`` is a
    timestamp to it), so the text must match the format and also name a real
    date and time of day (day 32 or hour 24 do not). The failure is raised
    explicitly, so it does not depend on the session's ANSI setting.
    """
    text = empty_to_null(c)
    # One format check and one parse per row; coalesce reaches raise_error only when both fail.
    parsed = F.when(text.rlike(TIME_TEXT_PATTERN), text.try_cast("timestamp_ntz"))
    failure = F.raise_error(F.concat(F.lit(f"malformed {label} text: "), text)).cast("timestamp_ntz")
    return F.when(text.isNotNull(), F.coalesce(parsed, failure))


def strict_double(c: Column | str, label: str) -> Column:
    """Parse coordinate text as ``double``; NULL or '' give NULL, text that is not a number fails the job."""
    text = empty_to_null(c)
    failure = F.raise_error(F.concat(F.lit(f"malformed {label} text: "), text)).cast("double")
    return F.when(text.isNotNull(), F.coalesce(F.when(text.rlike(NUMBER_TEXT_PATTERN), text.try_cast("double")), failure))


def is_valid_time_text(c: Column | str) -> Column:
    """True when the text is trip time text naming a real calendar date and time of day."""
    c = _col(c)
    return c.rlike(TIME_TEXT_PATTERN) & c.try_cast("timestamp_ntz").isNotNull()


def exact_seconds(started: Column | str, ended: Column | str) -> Column:
    """Exact trip length in seconds, to the microsecond, as ``decimal(18,6)``.

    Plain subtraction of two ``timestamp_ntz`` values gives a day-time interval
    with no zone or daylight shift; casting it to decimal is exact.
    """
    return (_col(ended) - _col(started)).cast("decimal(18,6)")


def exact_micros(started: Column | str, ended: Column | str) -> Column:
    """Exact trip length in whole microseconds, as ``bigint``."""
    return (exact_seconds(started, ended) * F.lit(1_000_000)).cast("long")


def half_up_div(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half away from zero to a whole number, for non-negative integers.

    Pure integer arithmetic on ``decimal(38,0)``, so ties never suffer binary
    rounding error: with ``n = 2a + b`` and ``d = 2b`` the result is
    ``(n - n mod d) / d``, a division that is always exact.
    """
    a = numerator.cast("decimal(38,0)")
    b = denominator.cast("decimal(38,0)")
    n = (a * 2 + b).cast("decimal(38,0)")
    d = (b * 2).cast("decimal(38,0)")
    return ((n - n % d) / d).cast("decimal(38,0)")


def rider_type(c: Column | str) -> Column:
    """Lower-cased rider type when it is 'member' or 'casual', else NULL (' member' stays unknown)."""
    text = empty_to_null(c)
    return F.when(F.lower(text).isin(*RIDER_TYPES), F.lower(text))


def iso_weekday(ts: Column | str) -> Column:
    """ISO weekday of the wall-clock start, Monday 1 to Sunday 7."""
    return (F.weekday(F.to_date(_col(ts))) + 1).cast("int")


def weekday_abbrev(ts: Column | str) -> Column:
    """English three-letter weekday name, 'Mon' to 'Sun', from the date (not the zoned timestamp)."""
    return F.date_format(F.to_date(_col(ts)), "E")


def month_start(d: Column | str) -> Column:
    """First day of the calendar month of a date or wall-clock timestamp."""
    return F.trunc(F.to_date(_col(d)), "month")


def month_text(d: Column | str) -> Column:
    """A date's month written 'YYYYMM'."""
    return F.date_format(F.to_date(_col(d)), "yyyyMM")


def month_from_text(c: Column | str) -> Column:
    """First day of the month that 'YYYYMM' text names."""
    return F.to_date(_col(c), "yyyyMM")
