"""Basket selection without look-ahead.

Scores are fixed on the signal date T-1 from bars up to T-1; stocks at limit-up on T-1 are
removed; the best ``top_n`` plus a reserve are ranked; on the execution date T the candidates
that cannot be bought (no bar, no volume, limit-up) are dropped and the basket is refilled from
the reserve in rank order. Per-date windows hold one cross-section each, bounded by the number
of listed stocks, and ``row_number() <= k`` lets Spark cut each partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.codes import MAIN_BOARD_PREFIXES, has_prefix
from panelforge.functions.limits import limit_pct, limit_up_price

SIGNAL_COLUMNS = ["TRADE_CODE", "weight", "pred", "signal_date", "exec_date"]


def limit_up_flags(bars: DataFrame) -> DataFrame:
    """``DT, TRADE_CODE, limit_price, limit_up`` for every bar.

    Listing days have no limit (null price, flag false); a null reference price or close makes
    the price or the flag null.
    """
    listing = F.col("TRADE_STATUS") == "NEW_LISTING"
    price = limit_up_price("PREV_CLOSE", limit_pct("TRADE_CODE", "IS_ST", "DT"))
    return bars.select(
        "DT", "TRADE_CODE",
        F.when(listing, F.lit(None).cast("decimal(12,2)")).otherwise(price).alias("limit_price"),
        F.when(listing, F.lit(False)).otherwise(F.col("CLOSE") >= price).alias("limit_up"),
    )


def buyable(flag_col: str = "limit_up"):
    """A limit-up flag that is false; a null flag counts as limit-up."""
    return F.coalesce(F.col(flag_col), F.lit(True)) == F.lit(False)


def signal_scores(scored_bars: DataFrame, flags: DataFrame, schedule: DataFrame,
                  prefixes: Sequence[str] = MAIN_BOARD_PREFIXES) -> DataFrame:
    """Scores on each schedule ``signal_date`` for main-board, non-ST stocks not at limit-up.

    ``scored_bars`` holds ``DT, TRADE_CODE, IS_ST, pred`` for traded bars; null scores drop.
    The schedule has one row per week, so it is broadcast.
    """
    s = scored_bars.where(has_prefix("TRADE_CODE", prefixes) & (F.col("IS_ST") == F.lit(False))
                          & F.col("pred").isNotNull() & ~F.isnan("pred"))
    s = s.join(F.broadcast(schedule.select(F.col("signal_date").alias("DT")).distinct()), "DT")
    s = s.join(flags.select("DT", "TRADE_CODE", "limit_up"), ["DT", "TRADE_CODE"], "left") \
        .where(buyable())
    return s.select(F.col("DT").alias("signal_date"), "TRADE_CODE", F.col("pred").cast("double"))


def top_n_candidates(scores: DataFrame, top_n: int = 10, reserve: int | None = None) -> DataFrame:
    """Per signal date the ``top_n + reserve`` best scores, ranked 1, 2, ... (ties to the lower code)."""
    reserve = top_n if reserve is None else reserve
    w = Window.partitionBy("signal_date").orderBy(F.col("pred").desc(), F.col("TRADE_CODE").asc())
    return scores.select("signal_date", "TRADE_CODE", "pred", F.row_number().over(w).alias("rank")) \
        .where(F.col("rank") <= top_n + reserve)


def execution_day_filter(candidates: DataFrame, schedule: DataFrame, bars: DataFrame,
                         flags: DataFrame) -> DataFrame:
    """Candidates buyable on their ``exec_date``: a bar with volume that is not limit-up.

    Only bars dated on an execution date are joined, so nothing after T is read.
    """
    c = candidates.join(F.broadcast(schedule.select("signal_date", "exec_date")), "signal_date")
    ok = bars.select("DT", "TRADE_CODE", "VOLUME") \
        .join(flags.select("DT", "TRADE_CODE", "limit_up"), ["DT", "TRADE_CODE"]) \
        .where((F.col("VOLUME") > 0) & buyable()) \
        .select(F.col("DT").alias("exec_date"), "TRADE_CODE")
    return c.join(ok, ["exec_date", "TRADE_CODE"], "left_semi") \
        .select("signal_date", "exec_date", "TRADE_CODE", "pred", "rank")


def backfill_basket(survivors: DataFrame, top_n: int = 10) -> DataFrame:
    """Keep the ``top_n`` survivors with the smallest original rank; ``pos`` numbers them."""
    w = Window.partitionBy("signal_date").orderBy("rank")
    return survivors.select("*", F.row_number().over(w).alias("pos")) \
        .where(F.col("pos") <= top_n) \
        .withColumn("from_reserve", F.col("rank") > top_n)


def assign_weights(basket: DataFrame) -> DataFrame:
    """Equal weights across the stocks actually picked on each signal date."""
    n = F.count(F.lit(1)).over(Window.partitionBy("signal_date"))
    return basket.select("TRADE_CODE", (F.lit(1.0) / n).alias("weight"), "pred",
                         "signal_date", "exec_date")


def latest_signal(signals: DataFrame) -> DataFrame:
    """Rows of the greatest ``signal_date``; the per-date maximum is one row, broadcast."""
    newest = signals.agg(F.max("signal_date").alias("signal_date"))
    return signals.join(F.broadcast(newest), "signal_date", "left_semi").select(*signals.columns)


def provisional_basket(scores: DataFrame, top_n: int = 10) -> DataFrame:
    """The best ``top_n`` of one date's scores with equal weights (no execution-day check)."""
    w = Window.partitionBy("signal_date").orderBy(F.col("pred").desc(), F.col("TRADE_CODE").asc())
    top = scores.select("*", F.row_number().over(w).alias("_rank")).where(F.col("_rank") <= top_n)
    n = F.count(F.lit(1)).over(Window.partitionBy("signal_date"))
    return top.select("TRADE_CODE", (F.lit(1.0) / n).alias("weight"), "pred", "signal_date", "exec_date")
