"""Forward labels and the time split for training without look-ahead.

A label is a stock's return from a rebalance T to the next rebalance T'. Every traded bar is
assigned to the holding period that contains it (the first rebalance on or after its date, an
equi-join to a one-row-per-day calendar table), so "the latest close on or before T'" is the last
one of the stock's next period: a window over its bars instead of a range join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelforge.operators.calendar import weekly_schedule


def rebalance_pairs(calendar: DataFrame) -> DataFrame:
    """Schedule rows with ``next_exec_date``, the following rebalance (null for the last)."""
    sched = weekly_schedule(calendar)
    return sched.select("week_start", "signal_date", "exec_date",
                        F.lead("exec_date").over(Window.orderBy("exec_date")).alias("next_exec_date"))


def _days(calendar: DataFrame, last_dt) -> DataFrame:
    """Every calendar day with ``period``, the number of rebalances before it, and what it is in the schedule.

    ``ends`` is the next rebalance if the day is one itself and that is on or before ``last_dt``;
    ``signals`` tells whether it is a signal date. One row per day, so it can be broadcast.
    """
    pairs = rebalance_pairs(calendar)
    ends = pairs.select(F.col("exec_date").alias("DT"), F.lit(1).alias("_one"),
                        F.when(F.col("next_exec_date") <= F.lit(last_dt), F.col("next_exec_date")).alias("ends"))
    signals = pairs.select(F.col("signal_date").alias("DT"), F.lit(True).alias("signals"))
    before = Window.orderBy("DT").rowsBetween(Window.unboundedPreceding, -1)
    return calendar.select(F.col("CAL_DATE").alias("DT")).join(ends, "DT", "left").join(signals, "DT", "left") \
        .select("DT", F.coalesce(F.sum("_one").over(before), F.lit(0)).cast("int").alias("period"), F.col("_one").isNotNull().alias("rebalance"), "ends", "signals")


def _periods_on(periods: int) -> WindowSpec:
    """A stock's bars of the period so many after the current bar's."""
    return Window.partitionBy("TRADE_CODE").orderBy("period").rangeBetween(periods, periods)


def _labelled(traded: DataFrame, calendar: DataFrame, last_dt) -> DataFrame:
    """The bars with the columns of :func:`_days`, and ``_label`` on rebalances.

    The bars stay where they are: with those of a stock in one partition, nothing is shuffled.
    """
    end = F.coalesce(F.max_by("C", "DT").over(_periods_on(1)), F.col("C"))
    return traded.join(F.broadcast(_days(calendar, last_dt)), "DT", "left") \
        .withColumn("_label", F.when(F.col("ends").isNotNull(), end / F.col("C") - 1))


def forward_labels(traded: DataFrame, calendar: DataFrame, last_dt) -> DataFrame:
    """``exec_date, TRADE_CODE, next_exec_date, label`` for codes that traded on each rebalance
    whose next rebalance is on or before ``last_dt`` (the newest bar date)."""
    return _labelled(traded, calendar, last_dt).where("ends is not null") \
        .select(F.col("DT").alias("exec_date"), "TRADE_CODE", F.col("ends").alias("next_exec_date"), F.col("_label").alias("label"))


def with_samples(traded: DataFrame, calendar: DataFrame, last_dt) -> DataFrame:
    """Every traded bar with ``exec_date, next_exec_date, label``: those of its sample, if it is one, else nulls.

    A sample is a bar on a signal date of a code that has a label for the rebalance that follows.
    """
    labelled = _labelled(traded, calendar, last_dt)
    found = F.when(F.col("_label").isNotNull(), F.struct(F.col("DT").alias("exec_date"), F.col("ends").alias("next_exec_date"), F.col("_label").alias("label")))
    # The rebalance ends the signal date's own period, or the next one if the signal date is a rebalance too.
    own, following = (F.max("_found").over(_periods_on(k)) for k in (0, 1))
    sample = F.when(F.col("signals"), F.when(F.col("rebalance"), following).otherwise(own))
    return labelled.withColumn("_found", found).withColumn("_sample", sample) \
        .select(*traded.columns, "_sample.exec_date", "_sample.next_exec_date", "_sample.label")


def split_bounds(signal_dates: list, train_share: float = 0.6, valid_share: float = 0.8):
    """Default split ends: the floor(0.6k)-th and floor(0.8k)-th of k sorted dates (1-based)."""
    dates = sorted(signal_dates)
    if not dates:
        return None, None
    k = len(dates)

    def pick(share: float):
        # Exact arithmetic: floor(0.6 * 10) must be 6, not 5.
        return dates[max(1, math.floor(Fraction(str(share)) * k)) - 1]

    return pick(train_share), pick(valid_share)


def samples(traded: DataFrame, labels: DataFrame, calendar: DataFrame) -> DataFrame:
    """One sample per rebalance and code with a traded bar on the signal date and a label."""
    pairs = F.broadcast(rebalance_pairs(calendar).select("signal_date", "exec_date"))
    on_signal = traded.select(F.col("DT").alias("signal_date"), "TRADE_CODE").join(pairs, "signal_date")
    lab = labels.where(F.col("label").isNotNull())
    return on_signal.join(lab, ["exec_date", "TRADE_CODE"]) \
        .select("signal_date", "exec_date", "TRADE_CODE", "next_exec_date", "label")


def time_split(samples_df: DataFrame, train_end, valid_end, keep: Sequence[str] = ()) -> DataFrame:
    """Tag samples train / valid / test by signal date; drop train and valid samples whose label
    ends after their split's end. ``keep`` names more columns to carry along."""
    split = (F.when(F.col("signal_date") <= F.lit(train_end), "train")
             .when(F.col("signal_date") <= F.lit(valid_end), "valid").otherwise("test"))
    tagged = samples_df.withColumn("split", split)
    leak = ((F.col("split") == "train") & (F.col("next_exec_date") > F.lit(train_end))) | \
           ((F.col("split") == "valid") & (F.col("next_exec_date") > F.lit(valid_end)))
    return tagged.where(~leak).select("signal_date", "exec_date", "TRADE_CODE", "split", "label", *keep)
