"""Factors and model fits that go on from what earlier runs kept, so that a new day costs a day's work.

The factor table needs each stock's last bars and the market's mean returns from before; a refit
needs the sums of earlier samples. Both are kept in saved tables. A run reads only source bars after
the last one it knows. Later corrections of known bars are left out; start a new ``store`` to take them in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.operators import factors as fx
from panelforge.operators import labels as lb
from panelforge.operators import model as md
from panelforge.operators import research as rs
from panelforge.operators.calendar import weekly_schedule
from panelforge.operators.versions import latest_bars
from panelforge.session import run_folder
from panelforge.sources import saved, tables
from panelforge.sources.snapshots import write_parquet

#: The widest factors look at drawdowns within the last 60 bars, each from a peak in the 60 bars before it.
BARS_TO_KEEP = 2 * max(fx.WINDOWS)

_KEYS = [T.StructField("DT", T.DateType()), T.StructField("TRADE_CODE", T.StringType())]
FACTOR_SCHEMA = T.StructType(_KEYS + [T.StructField(name, T.DoubleType()) for name in fx.ALL_FACTORS])
_BARS = T.StructType(_KEYS + [T.StructField(name, T.DoubleType()) for name in "OHLCVA"])
_MARKET = T.StructType([_KEYS[0], T.StructField("m", T.DoubleType())])
_SUMS = T.StructType([T.StructField("known", T.DateType()), T.StructField("sums", T.ArrayType(T.DoubleType()))])


def _date(version: saved.Version, fact: str) -> dt.date:
    """A date that earlier runs reached; before the first run, one that lies before all bars."""
    return dt.date.fromisoformat(version.facts.get(fact, "1900-01-01"))


def model_dates(calendar: DataFrame) -> DataFrame:
    """``DT``: the signal dates, and all days from the last rebalance on, as a longer calendar may yet make them signal dates."""
    schedule = weekly_schedule(calendar)
    last = schedule.agg(F.max("exec_date").alias("last"))
    unsettled = calendar.join(F.broadcast(last), F.col("last").isNull() | (F.col("CAL_DATE") >= F.col("last")))
    return schedule.select(F.col("signal_date").alias("DT")).union(unsettled.select("CAL_DATE")).distinct()


def extend_factors(spark: SparkSession, folder: str, store: str, dates: DataFrame | None = None) -> saved.Version:
    """Add the factors of source bars newer than those in ``store``; the table is kept by month.

    With ``dates(DT)``, distinct ones, only the factors of these are kept, each still computed from all bars before.
    """
    before = saved.current(spark, store)
    since = _date(before, "last")
    new = tables.marketinfo(spark, folder).where(F.col("DT") > F.lit(since))
    last = new.agg(F.max("DT")).first()[0]
    if last is None:
        return before
    kept = saved.read_parts(spark, before, _BARS, ["bars"])
    bars = kept.unionByName(fx.traded_bars(latest_bars(new)).drop("n")).withColumn("n", F.row_number().over(fx.symbol_order()))
    bars = write_parquet(bars, run_folder(spark, "recent_bars"))
    fresh = F.col("DT") > F.lit(since)
    market = saved.read_parts(spark, before, _MARKET, ["market"]).unionByName(fx.market_mean(fx.with_returns(bars)).where(fresh))
    parts = {"bars": saved.new_part(store), "market": saved.new_part(store)}
    market = write_parquet(market, parts["market"])
    from_last = Window.partitionBy("TRADE_CODE").orderBy(F.desc("DT"))
    write_parquet(bars.withColumn("back", F.row_number().over(from_last)).where(F.col("back") <= BARS_TO_KEEP).select(*_BARS.names), parts["bars"])
    same_month = saved.read_parts(spark, before, FACTOR_SCHEMA, [since.strftime("%Y-%m")])
    months = saved.write_months(spark, store, same_month.unionByName(fx.factor_table(bars, market=market, dates=dates).where(fresh)))
    return saved.switch(spark, store, before, before.parts | months | parts, last=last.isoformat())


def factors_from(spark: SparkSession, version: saved.Version, first: dt.date) -> DataFrame:
    """The kept factor table from ``first`` on; other months aren't read."""
    months = [name for name in version.parts if name[:1].isdigit() and name >= first.strftime("%Y-%m")]
    return saved.read_parts(spark, version, FACTOR_SCHEMA, months).where(F.col("DT") >= F.lit(first))


def extend_sums(spark: SparkSession, folder: str, store: str, factors: saved.Version) -> saved.Version:
    """Add the sums of samples whose labels became known since the last run."""
    before = saved.current(spark, store)
    known, last = _date(before, "known"), _date(factors, "last")
    calendar = tables.trade_calendar(spark, folder)
    weeks = lb.rebalance_pairs(calendar).where((F.col("next_exec_date") > F.lit(known)) & (F.col("next_exec_date") <= F.lit(last)))
    first, newest = weeks.agg(F.min("signal_date"), F.max("next_exec_date")).first()
    if first is None:
        return before
    traded = fx.traded_bars(latest_bars(tables.marketinfo(spark, folder).where(F.col("DT") >= F.lit(first))))
    samples = lb.samples(traded, lb.forward_labels(traded, calendar, last), calendar)
    values = factors_from(spark, factors, first).join(F.broadcast(weeks.select(F.col("signal_date").alias("DT"))), "DT", "left_semi")
    # Labels join before the dates are dealt out, so that each date's samples are summed where they are standardised.
    labelled = values.join(samples.select(F.col("signal_date").alias("DT"), "TRADE_CODE", "next_exec_date", "label"), ["DT", "TRADE_CODE"], "left")
    part = saved.new_part(store)
    write_parquet(md.sums_by_date(rs.standardize(labelled, fx.ALL_FACTORS), fx.ALL_FACTORS), part)
    return saved.switch(spark, store, before, before.parts | {newest.isoformat(): part}, known=newest.isoformat())


def model_coefficient_history(spark: SparkSession, folder: str, store: str | None = None, lam: float = 0.1) -> DataFrame:
    """``signal_date, feature, samples, coefficient``: the ridge model of each week, fitted on all samples known by then.

    With the ``store`` of an earlier run only new bars are read and only new weeks are summed.
    """
    store = store or run_folder(spark, "model_coefficient_history")
    factors = extend_factors(spark, folder, f"{store}/factors", model_dates(tables.trade_calendar(spark, folder)))
    sums = saved.read_parts(spark, extend_sums(spark, folder, f"{store}/sums", factors), _SUMS)
    weeks = weekly_schedule(tables.trade_calendar(spark, folder)).where(F.col("signal_date") <= F.lit(_date(factors, "last")))
    models = md.models_known_by(sums, weeks.select(F.col("signal_date").alias("as_of")), fx.ALL_FACTORS, [lam])
    names = F.array(*[F.lit(name) for name in ("intercept", *fx.ALL_FACTORS)])
    return models.select(F.col("as_of").alias("signal_date"), "samples", F.explode(F.arrays_zip(names.alias("feature"), F.col("coef").alias("coefficient"))).alias("c")) \
        .select("signal_date", "c.feature", "samples", "c.coefficient")
