"""Keeping one version per key.

Versions are reduced with ``max_by`` inside a ``groupBy``: the aggregate is partial, so every
map task combines its own copies before the shuffle and a key that holds a large share of the
rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BAR_KEY = ("DT", "TRADE_CODE")


def keep_latest(df: DataFrame, key: Sequence[str], order: Sequence[str | Column],
                columns: Sequence[str] | None = None) -> DataFrame:
    """One whole row per ``key``: the row with the greatest ``order`` tuple.

    ``order`` columns are compared left to right (later entries break ties). Rows that tie on
    the whole tuple are interchangeable by assumption; one of them is returned whole.
    """
    columns = list(columns or df.columns)
    payload = [c for c in columns if c not in key]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ranking = order_cols[0] if len(order_cols) == 1 else F.struct(*order_cols)
    winner = F.max_by(F.struct(*[F.col(c) for c in payload]), ranking).alias("_w")
    out = df.groupBy(*key).agg(winner)
    return out.select(*[F.col(k) for k in key], *[F.col(f"_w.{c}").alias(c) for c in payload]) \
        .select(*columns)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def latest_bars(marketinfo: DataFrame, partitions: int | None = None) -> DataFrame:
    """The source reduced to one bar per (DT, TRADE_CODE): the version with the latest UPDATE_TIME.

    Exact repeats collapse into one row; a later version wins even where its prices are null.
    The rows are first clustered by symbol (a symbol holds at most one bar per session plus its
    few corrections, so no cluster can grow beyond the calendar): the reduction and every later
    per-symbol window then reuse this single shuffle, and the explicit partition count keeps
    all cores busy even when the input is small.
    """
    n = partitions or shuffle_partitions(marketinfo)
    clustered = marketinfo.repartition(n, "TRADE_CODE")
    # Grouped by code first, the bars come out in the order that the per-symbol windows need.
    return keep_latest(clustered, BAR_KEY[::-1], ["UPDATE_TIME", *version_tiebreak(marketinfo.columns)],
                       marketinfo.columns)


def version_tiebreak(columns) -> list[str]:
    """Columns that order different versions written at the same UPDATE_TIME, so the choice
    among them is the same on every run (greatest values first, nulls lowest)."""
    return [c for c in columns if c not in (*BAR_KEY, "UPDATE_TIME")]
