"""Factor research and modelling jobs.

The factors of the signal dates are the heavy, shared input. Each stock's label goes with its factors
from the start, so that no job has to join or deal out wide rows again to bring them together. The
standardised form is written once per run to the shared folder, and every fit and score reads it back.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.operators import calendar as cal_ops
from panelforge.operators import labels as lb
from panelforge.operators import model as md
from panelforge.operators import research as rs
from panelforge.operators.factors import ALL_FACTORS, factor_table, to_long, traded_bars
from panelforge.operators.versions import latest_bars
from panelforge.plans import sql
from panelforge.plans.factors import FACTORS_CTE
from panelforge.session import run_folder
from panelforge.sources import tables
from panelforge.sources.snapshots import write_parquet


#: What a bar on a signal date has as a sample, beside its factors.
SAMPLE_COLUMNS = ("exec_date", "next_exec_date", "label")


class Research:
    """Lazily built, written-once inputs of the research and model jobs for one folder."""

    def __init__(self, spark: SparkSession, folder: str, job: str = "research"):
        self.spark, self.folder = spark, folder
        self.run = run_folder(spark, job)
        self.calendar = tables.trade_calendar(spark, folder)
        self.bars = latest_bars(tables.marketinfo(spark, folder))
        self.traded = traded_bars(self.bars)

    @cached_property
    def last_dt(self):
        return tables.marketinfo(self.spark, self.folder).agg(F.max("DT")).first()[0]

    @cached_property
    def sampled(self) -> DataFrame:
        """The traded bars, with ``exec_date, next_exec_date, label`` where a bar is a sample."""
        return lb.with_samples(self.traded, self.calendar, self.last_dt)

    @cached_property
    def schedule(self) -> DataFrame:
        return cal_ops.weekly_schedule(self.calendar)

    @cached_property
    def signal_factors(self) -> DataFrame:
        """The factors of every bar on a signal date, from all bars before; models and scores use no other date.

        Where the bar is a sample, it has the sample's ``exec_date, next_exec_date, label``, else nulls.
        """
        signal_dates = self.schedule.select(F.col("signal_date").alias("DT")).distinct()
        return factor_table(self.sampled, ALL_FACTORS, SAMPLE_COLUMNS, dates=signal_dates)

    @cached_property
    def standardized(self) -> DataFrame:
        return write_parquet(rs.standardize(self.signal_factors, ALL_FACTORS), f"{self.run}/standardized")

    @cached_property
    def samples(self) -> DataFrame:
        """Every sample without its factors; read from the standardised ones if these are written already."""
        rows = self.standardized if "standardized" in self.__dict__ else self.sampled
        return rows.where("label is not null").select(F.col("DT").alias("signal_date"), "exec_date", "TRADE_CODE", "next_exec_date", "label")

    @cached_property
    def training(self) -> DataFrame:
        """Every sample with its standardised factors."""
        return self.standardized.where("label is not null").withColumnRenamed("DT", "signal_date")

    @cached_property
    def bounds(self):
        dates = [r[0] for r in self.samples.select("signal_date").distinct().collect()]
        return lb.split_bounds(dates)

    @cached_property
    def split(self) -> DataFrame:
        train_end, valid_end = self.bounds
        return write_parquet(lb.time_split(self.samples, train_end, valid_end), f"{self.run}/split")

    def split_rows(self, name: str) -> DataFrame:
        return lb.time_split(self.training, *self.bounds, keep=ALL_FACTORS).where(F.col("split") == name)

    @cached_property
    def tuned(self):
        return md.tune_ridge(self.split_rows("train"), self.split_rows("valid"), ALL_FACTORS)

    def scores(self, model: md.Ridge) -> DataFrame:
        """One prediction per schedule signal date and code with factors that day."""
        return self.standardized.select(F.col("DT").alias("signal_date"), "TRADE_CODE", model.predict().alias("pred"))

    @cached_property
    def labelled_factors(self) -> DataFrame:
        """Every sample with its factors as they are."""
        return self.signal_factors.where("label is not null").withColumnRenamed("DT", "signal_date")


def standardize_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Per-date z-scores of every factor, clipped to +-3, missing as 0."""
    r = Research(spark, folder)
    return to_long(rs.standardize(factor_table(r.traded, ALL_FACTORS), ALL_FACTORS), ALL_FACTORS)


def factor_winsorize_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Every factor clipped per date to its approximate 1st and 99th percentiles."""
    r = Research(spark, folder)
    return to_long(rs.winsorize(factor_table(r.traded, ALL_FACTORS), ALL_FACTORS), ALL_FACTORS)


def factor_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and filled values per date and factor."""
    r = Research(spark, folder)
    return rs.coverage(factor_table(r.traded, ALL_FACTORS), ALL_FACTORS)


def factor_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """How stable each factor's ranking of stocks is from week to week."""
    r = Research(spark, folder)
    return rs.factor_turnover(r.signal_factors, r.schedule, ALL_FACTORS)


def factor_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily cross-sectional correlation of every pair of factors."""
    return rs.factor_correlation(factor_table(Research(spark, folder).traded, ALL_FACTORS), ALL_FACTORS)


def prune_factors(spark: SparkSession, folder: str, max_corr: float = 0.9) -> DataFrame:
    """The most predictive factors without near repeats, judged on training dates only."""
    r = Research(spark, folder)
    train = lb.time_split(r.labelled_factors, *r.bounds, keep=ALL_FACTORS).where(F.col("split") == "train")
    rows = write_parquet(train.select("signal_date", "TRADE_CODE", "label", *ALL_FACTORS), f"{r.run}/train")
    return rs.prune_factors(rows, ALL_FACTORS, max_corr)


def forward_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each stock's return from a rebalance to the next one."""
    r = Research(spark, folder)
    return lb.forward_labels(r.traded, r.calendar, r.last_dt)


def time_split(spark: SparkSession, folder: str) -> DataFrame:
    """Training samples tagged train / valid / test without label leakage across splits."""
    return Research(spark, folder).split


def factor_ic(spark: SparkSession, folder: str) -> DataFrame:
    """Rank IC of every factor on every signal date."""
    return rs.factor_ic(Research(spark, folder).labelled_factors, ALL_FACTORS)


def factor_ic_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, stability and hit rate of each factor's IC."""
    return rs.ic_summary(factor_ic(spark, folder))


def factor_quantile_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Mean next-period return of each factor quintile on each signal date."""
    return rs.quantile_returns(Research(spark, folder).labelled_factors, ALL_FACTORS)


def fit_model(spark: SparkSession, folder: str, lam: float = 0.1) -> DataFrame:
    """Ridge coefficients on the training split."""
    r = Research(spark, folder)
    return md.fit_ridge(r.split_rows("train"), ALL_FACTORS, lam).table(spark)


def tune_model(spark: SparkSession, folder: str) -> DataFrame:
    """Mean validation rank IC of each ridge penalty, the best one chosen."""
    return Research(spark, folder).tuned[0]


def score_stocks(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions of the tuned model for every stock on every signal date."""
    r = Research(spark, folder)
    return r.scores(r.tuned[1])


def model_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-sample rank IC and top-decile return on the test split."""
    r = Research(spark, folder)
    scores = r.scores(r.tuned[1])
    test = r.split.where(F.col("split") == "test").select("signal_date", "TRADE_CODE", "label")
    return md.evaluate(test.join(scores, ["signal_date", "TRADE_CODE"]))


def fit_gbt_model(spark: SparkSession, folder: str) -> DataFrame:
    """Feature importances of a gradient-boosted tree model fitted on the training split."""
    r = Research(spark, folder)
    return md.fit_gbt(r.split_rows("train"), ALL_FACTORS)[1]


def walk_forward_retrain(spark: SparkSession, folder: str, lam: float = 0.1) -> DataFrame:
    """Fully out-of-sample predictions: each date scored by a ridge fitted on what was known."""
    r = Research(spark, folder)
    return md.walk_forward(r.training, r.standardized, r.schedule, ALL_FACTORS, lam)


# ---------------------------------------------------------------------------------------------
# Reference SQL.

_LONG = f"""long AS (SELECT DT, TRADE_CODE, factor, value FROM
  (SELECT DT, TRADE_CODE, {", ".join(ALL_FACTORS)} FROM factors)
  UNPIVOT INCLUDE NULLS (value FOR factor IN ({", ".join(ALL_FACTORS)})))"""
LABELS = """rp AS (SELECT signal_date, exec_date, lead(exec_date) OVER (ORDER BY exec_date) AS next_exec_date FROM sched),
lab0 AS (SELECT r.exec_date, t.TRADE_CODE, r.next_exec_date, t.C FROM rp r JOIN traded t ON t.DT = r.exec_date
         WHERE r.next_exec_date <= (SELECT max(DT) FROM marketinfo)),
lab AS (SELECT l.exec_date, l.TRADE_CODE, l.next_exec_date, t2.C / l.C - 1 AS label
        FROM lab0 l ASOF JOIN traded t2 ON l.TRADE_CODE = t2.TRADE_CODE AND l.next_exec_date >= t2.DT),
samp AS (SELECT r.signal_date, r.exec_date, t.TRADE_CODE, l.next_exec_date, l.label
         FROM rp r JOIN traded t ON t.DT = r.signal_date
         JOIN lab l ON l.exec_date = r.exec_date AND l.TRADE_CODE = t.TRADE_CODE WHERE l.label IS NOT NULL),
sd AS (SELECT signal_date, row_number() OVER (ORDER BY signal_date) AS i, count(*) OVER () AS k
       FROM (SELECT DISTINCT signal_date FROM samp)),
bnd AS (SELECT max(signal_date) FILTER (WHERE i = greatest(1, (6 * k) // 10)) AS te,
               max(signal_date) FILTER (WHERE i = greatest(1, (8 * k) // 10)) AS ve FROM sd),
split AS (SELECT s.signal_date, s.exec_date, s.TRADE_CODE,
            CASE WHEN s.signal_date <= b.te THEN 'train' WHEN s.signal_date <= b.ve THEN 'valid' ELSE 'test' END AS split,
            s.label, s.next_exec_date, b.te, b.ve
          FROM samp s, bnd b)"""
PAIRS = """icp AS (SELECT s.signal_date, f.factor, f.TRADE_CODE, f.value, l.label
  FROM long f JOIN sched s ON f.DT = s.signal_date
  JOIN lab l ON l.exec_date = s.exec_date AND l.TRADE_CODE = f.TRADE_CODE
  WHERE f.value IS NOT NULL AND l.label IS NOT NULL),
rk AS (SELECT signal_date, factor,
   rank() OVER (PARTITION BY signal_date, factor ORDER BY value)
     + (count(*) OVER (PARTITION BY signal_date, factor, value) - 1) / 2.0 AS rx,
   rank() OVER (PARTITION BY signal_date, factor ORDER BY label)
     + (count(*) OVER (PARTITION BY signal_date, factor, label) - 1) / 2.0 AS ry
  FROM icp),
sums AS (SELECT signal_date, factor, count(*) AS n, CAST(count(*) AS DOUBLE) AS dn, sum(rx) AS sx, sum(ry) AS sy,
  sum(rx * rx) AS sxx, sum(ry * ry) AS syy, sum(rx * ry) AS sxy FROM rk GROUP BY 1, 2),
ic AS (SELECT signal_date, factor, n,
  CASE WHEN dn * sxx - sx * sx > 0 AND dn * syy - sy * sy > 0
       THEN (dn * sxy - sx * sy) / sqrt((dn * sxx - sx * sx) * (dn * syy - sy * sy)) END AS ic FROM sums),
ics AS (SELECT * FROM ic WHERE n >= 3 AND ic IS NOT NULL)"""
_BASE = (sql.BARS, sql.TRADED, FACTORS_CTE, sql.SCHEDULE, LABELS)

FORWARD_LABELS_SQL = sql.with_ctes(*_BASE, body="SELECT exec_date, TRADE_CODE, next_exec_date, label FROM lab")
TIME_SPLIT_SQL = sql.with_ctes(*_BASE, body="""SELECT signal_date, exec_date, TRADE_CODE, split, label FROM split
WHERE NOT ((split = 'train' AND next_exec_date > te) OR (split = 'valid' AND next_exec_date > ve))""")
FACTOR_IC_SQL = sql.with_ctes(*_BASE, _LONG, PAIRS, body="SELECT signal_date, factor, n, ic FROM ics")
FACTOR_IC_SUMMARY_SQL = sql.with_ctes(*_BASE, _LONG, PAIRS, body="""SELECT factor, count(*) AS dates, avg(ic) AS mean_ic,
  stddev_samp(ic) AS ic_std, CASE WHEN stddev_samp(ic) <> 0 THEN avg(ic) / stddev_samp(ic) END AS ic_ir,
  avg(CASE WHEN ic > 0 THEN 1.0 ELSE 0.0 END) AS hit_rate FROM ics GROUP BY factor""")
FACTOR_QUANTILE_RETURNS_SQL = sql.with_ctes(*_BASE, _LONG, PAIRS, """q AS (SELECT signal_date, factor, label,
  row_number() OVER (PARTITION BY signal_date, factor ORDER BY value, TRADE_CODE) AS k,
  count(*) OVER (PARTITION BY signal_date, factor) AS n FROM icp)""", body="""SELECT signal_date, factor,
  CAST(floor(5 * (k - 1) / n) + 1 AS INTEGER) AS bucket, count(*) AS stocks, avg(label) AS mean_label
FROM q WHERE n >= 5 GROUP BY 1, 2, 3""")
FACTOR_COVERAGE_SQL = sql.with_ctes(sql.BARS, sql.TRADED, FACTORS_CTE, _LONG, body="""SELECT DT, factor,
  count(*) AS rows, count(value) AS filled FROM long GROUP BY DT, factor""")
STANDARDIZE_FACTORS_SQL = sql.with_ctes(sql.BARS, sql.TRADED, FACTORS_CTE, _LONG, """st AS (SELECT *,
  avg(value) OVER (PARTITION BY DT, factor) AS m, stddev_samp(value) OVER (PARTITION BY DT, factor) AS s FROM long)""",
                                        body="""SELECT DT, TRADE_CODE, factor,
  CASE WHEN value IS NOT NULL AND s > 0 THEN greatest(-3.0, least(3.0, (value - m) / s)) ELSE 0.0 END AS value FROM st""")
FACTOR_CORRELATION_SQL = sql.with_ctes(sql.BARS, sql.TRADED, FACTORS_CTE, _LONG, """pr AS (
  SELECT a.DT, a.factor AS factor_a, b.factor AS factor_b, a.value AS x, b.value AS y
  FROM long a JOIN long b ON a.DT = b.DT AND a.TRADE_CODE = b.TRADE_CODE AND a.factor < b.factor
  WHERE a.value IS NOT NULL AND b.value IS NOT NULL),
dc AS (SELECT DT, factor_a, factor_b, count(*) AS n, stddev_samp(x) AS sx, stddev_samp(y) AS sy,
  covar_samp(x, y) AS cxy FROM pr GROUP BY 1, 2, 3)""", body="""SELECT factor_a, factor_b, count(*) AS dates,
  avg(cxy / (sx * sy)) AS mean_corr FROM dc WHERE n >= 3 AND sx > 0 AND sy > 0 GROUP BY 1, 2""")
