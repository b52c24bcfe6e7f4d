"""Bars and their momentum as they were known at the time, before later corrections."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.operators.factors import has_traded
from panelforge.operators.versions import keep_latest, latest_bars, version_tiebreak

_OPEN_END = np.iinfo(np.int64).max


def bars_on_time(marketinfo: DataFrame) -> DataFrame:
    """Each bar in the version it had at the end of its own day; bars written later are missing."""
    return latest_bars(marketinfo.where(F.to_date("UPDATE_TIME") <= F.col("DT")))


def momentum_as_known(marketinfo: DataFrame, schedule: DataFrame, window: int = 20) -> DataFrame:
    """``DT, TRADE_CODE, pred`` for each stock that traded on a ``signal_date`` of the schedule.

    ``pred`` is the price change over ``window`` traded bars, of which there must be more than
    twice as many. Both prices, and which bars count, are taken as they were known at the end of
    that day. All versions of a stock's bars form one group, whose size the calendar bounds: one
    row per bar and day on which it was written. The schedule has one row per week.
    """
    versions = keep_latest(
        marketinfo.where("UPDATE_TIME is not null").withColumn("known", F.to_date("UPDATE_TIME")),
        ["DT", "TRADE_CODE", "known"], ["UPDATE_TIME", *version_tiebreak(marketinfo.columns)])
    price = F.when(has_traded(), F.col("CLOSE").cast("double") * F.col("ADJ_FACTOR"))
    prices = versions.select("TRADE_CODE", F.unix_date("DT").alias("day"), F.unix_date("known").alias("known"), price.alias("price"))
    dates = np.array([r[0] for r in schedule.select(F.unix_date("signal_date")).distinct().collect()], "int64")
    found = prices.groupBy("TRADE_CODE").applyInPandas(_momentum(dates, window), "day int, TRADE_CODE string, pred double")
    return found.select(F.date_from_unix_date("day").alias("DT"), "TRADE_CODE", "pred")


def _momentum(dates: np.ndarray, window: int):
    def per_stock(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["day", "known"])
        day, known, price = rows["day"].to_numpy("int64"), rows["known"].to_numpy("int64"), rows["price"].to_numpy("float64")
        # A version holds until the next one of the same bar is known.
        replaced = np.append(day[1:] == day[:-1], False)
        until = np.where(replaced, np.append(known[1:], _OPEN_END), _OPEN_END)
        out = []
        for date in dates[np.isin(dates, day)]:
            past = np.searchsorted(day, date, "right")
            bars = np.flatnonzero((known[:past] <= date) & (date < until[:past]) & ~np.isnan(price[:past]))
            if len(bars) > 2 * window and day[bars[-1]] == date:
                out.append((date, price[bars[-1]] / price[bars[-1 - window]] - 1))
        found = pd.DataFrame(out, columns=["day", "pred"])
        return found.assign(TRADE_CODE=rows["TRADE_CODE"].iloc[0])[["day", "TRADE_CODE", "pred"]]

    return per_stock


def compare_baskets(then: DataFrame, now: DataFrame) -> DataFrame:
    """Two sets of baskets side by side: ``pred`` and ``weight`` of each, null where a stock is in one only."""
    side = lambda signals, name: signals.select(
        "signal_date", "exec_date", "TRADE_CODE", F.col("pred").alias(f"pred_{name}"), F.col("weight").alias(f"weight_{name}"))
    return side(then, "then").join(side(now, "now"), ["signal_date", "exec_date", "TRADE_CODE"], "full")
