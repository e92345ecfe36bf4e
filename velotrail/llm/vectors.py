"""Checks and shapes of embedding columns, shared by the vector operators."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")


def is_usable(vector: Column) -> Column:
    """Whether a vector is there, not empty, and all its entries are finite numbers."""
    faulty = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == INFINITY))
    return F.coalesce((F.size(vector) > 0) & ~faulty, F.lit(False))


def matrix(column: pd.Series) -> np.ndarray:
    """The vectors of a batch, all of one length, as rows."""
    return np.stack(column.to_list())
