"""The full weekly strategy, the daily entry point and the basket export.

``run_strategy`` chains every stage: universe, factors, labels, penalty tuning, scoring,
limit-aware selection and the backtest tables. Each week's model and its penalty are chosen from
labels that were known on its signal date.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.operators import model as md
from panelforge.operators import selection as sel
from panelforge.operators.factors import ALL_FACTORS
from panelforge.plans import sql
from panelforge.plans.baskets import select_baskets, weekly_momentum_baskets
from panelforge.plans.portfolio import backtest_inputs, write_backtest
from panelforge.plans.refresh import refresh
from panelforge.plans.research import Research
from panelforge.session import published_file, run_folder
from panelforge.sources.snapshots import single_csv, write_parquet

SIGNAL_SCHEMA = "TRADE_CODE string, weight double, pred double, signal_date date, exec_date date"


@dataclass
class StrategyRun:
    folder: str
    signals: DataFrame
    returns: DataFrame


def _backtest(r: Research, scores: DataFrame, top_n: int, target: str) -> StrategyRun:
    """Pick baskets by ``scores(signal_date, TRADE_CODE, pred)`` and write them with their backtest."""
    scored = scores.join(r.bars.select(F.col("DT").alias("signal_date"), "TRADE_CODE", "IS_ST"), ["signal_date", "TRADE_CODE"]) \
        .select(F.col("signal_date").alias("DT"), "TRADE_CODE", "IS_ST", "pred")
    signals = write_parquet(select_baskets(r.bars, r.calendar, scored, top_n).signals, f"{target}/signals")
    return StrategyRun(target, signals, write_backtest(backtest_inputs(r.spark, r.folder, signals), target))


def strategy(spark: SparkSession, folder: str, top_n: int = 10, target: str | None = None) -> StrategyRun:
    """Run every stage and write scores, tuning, signals, holdings, trades, returns and the summary."""
    target = target or run_folder(spark, "run_strategy")
    r = Research(spark, folder, "run_strategy")
    every = write_parquet(md.walk_forward_grid(r.training, r.standardized, r.schedule, ALL_FACTORS), f"{target}/scores")
    tuning = write_parquet(md.penalties_known_by_date(every, r.samples), f"{target}/tuning")
    return _backtest(r, every.join(F.broadcast(tuning), ["signal_date", "lambda"]), top_n, target)


def model_backtest(spark: SparkSession, folder: str, top_n: int = 10, target: str | None = None) -> StrategyRun:
    """Retune and refit the ridge model for each signal date on the samples known by then, and backtest its baskets."""
    target = target or run_folder(spark, "model_basket_backtest")
    r = Research(spark, folder, "model_basket_backtest")
    sums = write_parquet(md.sums_by_date(r.training, ALL_FACTORS), f"{target}/sums")
    tuning = write_parquet(md.retuned_penalties(r.training, sums, r.schedule, ALL_FACTORS), f"{target}/tuning")
    models = md.models_known_by(sums, tuning.select(F.col("signal_date").alias("as_of")), ALL_FACTORS, md.LAMBDA_GRID)
    chosen = models.join(F.broadcast(tuning.select(F.col("signal_date").alias("as_of"), "lambda")), ["as_of", "lambda"])
    return _backtest(r, md.score(r.standardized, chosen, ALL_FACTORS), top_n, target)


def model_basket_backtest(spark: SparkSession, folder: str, target: str | None = None, basket_file: str | None = None) -> DataFrame:
    """Daily return and net value of the baskets that the model picks, retuned each week.

    Holdings, trades and the summary are written alongside. The newest basket replaces ``basket_file``,
    by default ``latest_model_basket.csv`` in the session's shared folder.
    """
    run = model_backtest(spark, folder, target=target)
    export_signal(run.signals, basket_file or published_file(spark, "latest_model_basket.csv"))
    return run.returns


def run_strategy(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    """The strategy's weekly baskets (its holdings, trades and returns are written alongside)."""
    return strategy(spark, folder, top_n).signals


def export_signal(signals: DataFrame, target: str) -> DataFrame:
    """Write the newest basket as one CSV (five columns, header, UTF-8) and return it read back."""
    newest = sel.latest_signal(signals).select(*sel.SIGNAL_COLUMNS) \
        .orderBy(F.col("weight").desc(), F.col("TRADE_CODE").asc())
    path = single_csv(newest, target, dateFormat="yyyy-MM-dd")
    spark = signals.sparkSession
    return spark.read.schema(SIGNAL_SCHEMA).option("header", "true").option("dateFormat", "yyyy-MM-dd").csv(path)


def signal_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The newest momentum basket exported for basket-trading tools."""
    target = target or f"{run_folder(spark, 'signal_export')}/latest_signal.csv"
    return export_signal(weekly_momentum_baskets(spark, folder), target)


def daily_run(spark: SparkSession, folder: str, store: str | None = None, basket_file: str | None = None) -> DataFrame:
    """Refresh the history, rerun the strategy whether or not rows arrived, export the newest basket.

    Give the same ``store`` every day, so that the refresh continues from the day before. The basket
    replaces ``basket_file``, by default ``latest_signal.csv`` in the session's shared folder.
    """
    refresh(spark, folder, store)
    return export_signal(strategy(spark, folder).signals, basket_file or published_file(spark, "latest_signal.csv"))


# Reference SQL: the newest momentum basket in export order.
SIGNAL_EXPORT_SQL = sql.with_ctes(*sql.SIGNALS_CTES, body="""SELECT * FROM signals
WHERE signal_date = (SELECT max(signal_date) FROM signals)""")
