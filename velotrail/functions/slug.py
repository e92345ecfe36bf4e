"""Header-name slugs: the landing column name a CSV header field maps to.

A slug drops accents and other marks from letters, lower-cases, turns every run of
characters other than ``a-z`` and ``0-9`` into one ``_`` and strips ``_`` from
both ends, so ``'Ride ID'`` becomes ``'ride_id'``. Spark has no Unicode
normalisation function, so the slug runs as a small vectorised pandas UDF over
header names only (a dozen per file), never over trip rows.
"""

from __future__ import annotations

import sys

import re
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Functions of this module run on executors; ship them with the task so the
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NON_ALNUM = re.compile(r"[^a-z0-9]+")


def slug_text(name: str | None) -> str | None:
    """The slug of one header name; None stays None."""
    if name is None:
        return None
    plain = "".join(c for c in unicodedata.normalize("NFKD", name) if not unicodedata.combining(c))
    return _NON_ALNUM.sub("_", plain.lower()).strip("_")


@F.pandas_udf(T.StringType())
def _slug_udf(names: pd.Series) -> pd.Series:
    return names.map(slug_text, na_action="ignore")


@F.pandas_udf(T.ArrayType(T.StringType()))
def _slug_array_udf(headers: pd.Series) -> pd.Series:
    return headers.map(lambda names: [slug_text(n) for n in names], na_action="ignore")


def slug(c: Column | str) -> Column:
    """Slug of a header-name column."""
    return _slug_udf(F.col(c) if isinstance(c, str) else c)


def slug_array(c: Column | str) -> Column:
    """Slugs of an ``array<string>`` header column, position by position."""
    return _slug_array_udf(F.col(c) if isinstance(c, str) else c)
