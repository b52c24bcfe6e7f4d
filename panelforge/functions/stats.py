"""Statistical expressions built from native window and aggregate functions, and their missing values in arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def safe_div(num: Column, den: Column) -> Column:
    """``num / den``, null where ``den`` is zero or null (never an error under ANSI mode)."""
    return F.try_divide(num, den)


def average_rank(value: str | Column, *partition: str) -> Column:
    """The 1-based rank of ``value`` within ``partition``, ties given the mean of their ranks.

    Both windows share the partitioning, so Spark sorts twice but shuffles once.
    """
    v = F.col(value) if isinstance(value, str) else value
    asc = Window.partitionBy(*partition).orderBy(v.asc())
    desc = Window.partitionBy(*partition).orderBy(v.desc())
    n = F.count(F.lit(1)).over(Window.partitionBy(*partition))
    low = F.rank().over(asc)
    high = n - F.rank().over(desc) + 1
    return (low + high) / 2.0


def pearson(x: str | Column, y: str | Column) -> Column:
    """Sample Pearson correlation as an aggregate, null where either side is constant."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    den = F.stddev_samp(x) * F.stddev_samp(y)
    return F.when(den > 0, F.covar_samp(x, y) / den)


def nullable(x: np.ndarray) -> pa.Array:
    """An Arrow column of ``x`` with nulls for NaN."""
    return pa.array(x, mask=np.isnan(x))
