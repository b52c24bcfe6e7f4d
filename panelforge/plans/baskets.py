"""Weekly top-N baskets picked by 20-bar momentum, limit-aware on both T-1 and T.

This is the strategy's selection stage with a transparent score, so every step can be checked
exactly; the model-driven strategy swaps in model predictions. The single steps are shown on the
slower 60-bar momentum, as a stand-in for such predictions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.operators import calendar as cal_ops
from panelforge.operators import point_in_time as pit
from panelforge.operators import selection as sel
from panelforge.operators.factors import factor_table, traded_bars
from panelforge.operators.versions import latest_bars
from panelforge.plans import sql
from panelforge.sources import tables

# The 20-bar momentum factor (C / lag(C, 20) - 1), the transparent score of the weekly baskets.
MOMENTUM_FACTOR = "alpha_003"
# The 60-bar one, on which the single selection steps and the live basket are shown.
STAND_IN_FACTOR = "alpha_005"


@dataclass
class SelectionFrames:
    bars: DataFrame
    flags: DataFrame
    schedule: DataFrame
    scored: DataFrame
    scores: DataFrame
    candidates: DataFrame
    survivors: DataFrame
    basket: DataFrame
    signals: DataFrame


def momentum_scores(bars: DataFrame, factor: str = MOMENTUM_FACTOR) -> DataFrame:
    """``DT, TRADE_CODE, IS_ST, pred`` with pred one momentum factor of each traded bar."""
    traded = traded_bars(bars, keep=["IS_ST"])
    return factor_table(traded, [factor], keep=["IS_ST"]).withColumnRenamed(factor, "pred")


def select_baskets(bars: DataFrame, calendar: DataFrame, scored: DataFrame,
                   top_n: int = 10, reserve: int | None = None) -> SelectionFrames:
    """Run every selection step on ``scored`` (``DT, TRADE_CODE, IS_ST, pred``)."""
    flags = sel.limit_up_flags(bars)
    schedule = cal_ops.weekly_schedule(calendar)
    scores = sel.signal_scores(scored, flags, schedule)
    candidates = sel.top_n_candidates(scores, top_n, reserve)
    survivors = sel.execution_day_filter(candidates, schedule, bars, flags)
    basket = sel.backfill_basket(survivors, top_n)
    signals = sel.assign_weights(basket)
    return SelectionFrames(bars, flags, schedule, scored, scores, candidates, survivors, basket, signals)


def momentum_selection(spark: SparkSession, folder: str, top_n: int = 10,
                       reserve: int | None = None, factor: str = MOMENTUM_FACTOR) -> SelectionFrames:
    bars = latest_bars(tables.marketinfo(spark, folder))
    calendar = tables.trade_calendar(spark, folder)
    return select_baskets(bars, calendar, momentum_scores(bars, factor), top_n, reserve)


def weekly_momentum_baskets(spark: SparkSession, folder: str, top_n: int = 10,
                            reserve: int | None = None) -> DataFrame:
    """Each week's basket: ``TRADE_CODE, weight, pred, signal_date, exec_date``."""
    return momentum_selection(spark, folder, top_n, reserve).signals


def point_in_time_baskets(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    """Each week's basket from the bars known at the time, beside the one that today's bars give.

    Picks that are only on one side rest on bars that were corrected or added later.
    """
    marketinfo = tables.marketinfo(spark, folder)
    calendar = tables.trade_calendar(spark, folder)
    bars = pit.bars_on_time(marketinfo)
    scored = pit.momentum_as_known(marketinfo, cal_ops.weekly_schedule(calendar)) \
        .join(bars.select("DT", "TRADE_CODE", "IS_ST"), ["DT", "TRADE_CODE"])
    then = select_baskets(bars, calendar, scored, top_n).signals
    return pit.compare_baskets(then, weekly_momentum_baskets(spark, folder, top_n))


def signal_day_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Momentum scores on each signal date, minus stocks at limit-up that day."""
    return momentum_selection(spark, folder, factor=STAND_IN_FACTOR).scores


def top_n_candidates(spark: SparkSession, folder: str, top_n: int = 10,
                     reserve: int | None = None) -> DataFrame:
    """The best ``top_n`` plus ``reserve`` scores per signal date, with their rank."""
    return momentum_selection(spark, folder, top_n, reserve, STAND_IN_FACTOR).candidates


def execution_day_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates that can be bought on their execution date."""
    return momentum_selection(spark, folder, factor=STAND_IN_FACTOR).survivors


def backfill_basket(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    """Baskets refilled from the reserve after execution-day drops."""
    return momentum_selection(spark, folder, top_n, factor=STAND_IN_FACTOR).basket


def assign_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-weighted baskets in the five-column signal layout."""
    return momentum_selection(spark, folder).signals


def latest_signal(spark: SparkSession, folder: str) -> DataFrame:
    """The newest basket."""
    return sel.latest_signal(weekly_momentum_baskets(spark, folder))


def limit_up_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Limit price and limit-up flag of every bar."""
    return sel.limit_up_flags(latest_bars(tables.marketinfo(spark, folder)))


def provisional_signal(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    """The live basket formed after the latest close, for the next session.

    The signal date is the newest bar date and the execution date the next calendar session;
    both are single values, fetched as scalars and pushed into the scans as literals.
    """
    bars = latest_bars(tables.marketinfo(spark, folder))
    calendar = tables.trade_calendar(spark, folder)
    signal_date = tables.marketinfo(spark, folder).agg(F.max("DT")).first()[0]
    exec_date = cal_ops.sessions(calendar).where(F.col("DT") > F.lit(signal_date)) \
        .agg(F.min("DT")).first()[0] if signal_date is not None else None
    schedule = spark.createDataFrame([(signal_date, exec_date)], "signal_date date, exec_date date")
    scores = sel.signal_scores(momentum_scores(bars, STAND_IN_FACTOR), sel.limit_up_flags(bars), schedule)
    return sel.provisional_basket(scores.join(F.broadcast(schedule), "signal_date"), top_n)


def session_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every session with the session before it."""
    return cal_ops.session_pairs(tables.trade_calendar(spark, folder))


def weekly_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly rebalance dates."""
    return cal_ops.weekly_schedule(tables.trade_calendar(spark, folder))


# Reference SQL of the jobs above, over the raw tables registered as views.
WEEKLY_MOMENTUM_BASKETS_SQL = sql.with_ctes(*sql.SIGNALS_CTES, body="SELECT * FROM signals")
POINT_IN_TIME_BASKETS_SQL = f"""WITH then_signals AS (
  {sql.with_ctes(*sql.KNOWN_THEN_CTES, body="SELECT * FROM signals")}),
now_signals AS (
  {WEEKLY_MOMENTUM_BASKETS_SQL})
SELECT signal_date, exec_date, TRADE_CODE, t.pred AS pred_then, t.weight AS weight_then,
  n.pred AS pred_now, n.weight AS weight_now
FROM then_signals t FULL JOIN now_signals n USING (signal_date, exec_date, TRADE_CODE)"""
SIGNAL_DAY_FILTER_SQL = sql.with_ctes(*sql.STAND_IN_CTES, body="SELECT * FROM scores")
TOP_N_CANDIDATES_SQL = sql.with_ctes(*sql.STAND_IN_CTES, body="SELECT * FROM cands")
EXECUTION_DAY_FILTER_SQL = sql.with_ctes(*sql.STAND_IN_CTES, body="SELECT * FROM surv")
BACKFILL_BASKET_SQL = sql.with_ctes(
    *sql.STAND_IN_CTES, body="SELECT signal_date, exec_date, TRADE_CODE, pred, rank, pos, "
                            "rank > 10 AS from_reserve FROM basket")
ASSIGN_WEIGHTS_SQL = WEEKLY_MOMENTUM_BASKETS_SQL
LATEST_SIGNAL_SQL = sql.with_ctes(
    *sql.SIGNALS_CTES,
    body="SELECT * FROM signals WHERE signal_date = (SELECT max(signal_date) FROM signals)")
LIMIT_UP_FLAGS_SQL = sql.with_ctes(sql.BARS, sql.FLAGS, body="SELECT * FROM flags")
SESSION_PAIRS_SQL = sql.with_ctes(sql.SCHEDULE, body="SELECT * FROM pairs WHERE signal_date IS NOT NULL")
WEEKLY_SCHEDULE_SQL = sql.with_ctes(sql.SCHEDULE, body="SELECT * FROM sched")
PROVISIONAL_SIGNAL_SQL = sql.with_ctes(
    sql.BARS, sql.TRADED, sql.FLAGS, sql.SLOW_MOMENTUM,
    f"""live AS (
  SELECT (SELECT max(DT) FROM marketinfo) AS signal_date,
         (SELECT min(CAL_DATE) FROM trade_calendar WHERE IS_OPEN
            AND CAL_DATE > (SELECT max(DT) FROM marketinfo)) AS exec_date
),
scores AS (
  SELECT l.signal_date, l.exec_date, m.TRADE_CODE, m.pred
  FROM mom m JOIN live l ON m.DT = l.signal_date
  LEFT JOIN flags f ON f.DT = m.DT AND f.TRADE_CODE = m.TRADE_CODE
  WHERE substr(trim(m.TRADE_CODE), 1, 3) IN {sql.MAIN_BOARD_SQL_LIST} AND m.IS_ST = false
    AND m.pred IS NOT NULL AND NOT isnan(m.pred) AND coalesce(f.limit_up, true) = false
  ORDER BY pred DESC, TRADE_CODE LIMIT 10
)""",
    body="SELECT TRADE_CODE, CAST(1.0 AS DOUBLE) / count(*) OVER () AS weight, pred, signal_date, "
         "exec_date FROM scores")
