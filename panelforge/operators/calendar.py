"""Exchange calendar: sessions, T-1/T pairs and the weekly rebalance schedule.

Calendar tables hold one row per day, so the few unpartitioned windows here (over dates only)
touch at most a few thousand rows per decade; no bar-level table is ever windowed this way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.dates import week_start



def sessions(calendar: DataFrame) -> DataFrame:
    """Open days as ``DT``, including future ones."""
    return calendar.where(F.col("IS_OPEN")).select(F.col("CAL_DATE").alias("DT"))


def session_pairs(calendar: DataFrame) -> DataFrame:
    """Every session T with the session before it: ``signal_date`` (T-1) and ``exec_date`` (T)."""
    s = sessions(calendar)
    return s.select(F.lag("DT").over(Window.orderBy("DT")).alias("signal_date"), F.col("DT").alias("exec_date")) \
        .where(F.col("signal_date").isNotNull())


def session_index(calendar: DataFrame) -> DataFrame:
    """Every calendar day with ``sessions_to_date``, the number of sessions on or before it.

    Mapping dates to session counts turns "sessions between two dates" into a subtraction and
    "the k-th session" into an equi-join, so no range join is needed anywhere.
    """
    return calendar.select(
        F.col("CAL_DATE").alias("DT"),
        F.col("IS_OPEN"),
        F.sum(F.when(F.col("IS_OPEN"), 1).otherwise(0))
        .over(Window.orderBy("CAL_DATE").rowsBetween(Window.unboundedPreceding, 0))
        .alias("sessions_to_date"),
    )


def weekly_schedule(calendar: DataFrame) -> DataFrame:
    """One rebalance per complete Monday-to-Sunday week with a session.

    ``exec_date`` is the week's last session (Thursday when Friday is a holiday) and
    ``signal_date`` the session before it, possibly in the previous week. A final week whose
    Sunday lies after the calendar's last day is unfinished and skipped.
    """
    days = calendar.select("CAL_DATE", "IS_OPEN",
                           F.max("CAL_DATE").over(Window.partitionBy()).alias("last_day"))
    weeks = days.where(F.col("IS_OPEN")) \
        .groupBy(week_start("CAL_DATE").alias("week_start")) \
        .agg(F.max("CAL_DATE").alias("exec_date"), F.max("last_day").alias("last_day")) \
        .where(F.date_add("week_start", 6) <= F.col("last_day"))
    return weeks.join(session_pairs(calendar), "exec_date") \
        .select("week_start", "signal_date", "exec_date")


def rebalances(calendar: DataFrame, first_exec, last_dt) -> DataFrame:
    """Schedule rows with ``first_exec <= exec_date <= last_dt`` (dates, or None for no bound)."""
    sched = weekly_schedule(calendar)
    if first_exec is None or last_dt is None:
        return sched.where(F.lit(False))
    return sched.where((F.col("exec_date") >= F.lit(first_exec)) & (F.col("exec_date") <= F.lit(last_dt)))
