"""Backtest jobs on the weekly momentum baskets: holdings, trades, returns, risk, attribution.

The baskets are small (``top_n`` rows per week), so they are computed once and checkpointed
to the shared folder before the analytics fan out; the two range bounds (first execution date,
newest bar date) are single values fetched to the driver and pushed down as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.operators import portfolio as pf
from panelforge.operators.factors import traded_bars
from panelforge.operators.market import market_mean_return
from panelforge.operators.versions import latest_bars
from panelforge.plans import sql
from panelforge.plans.baskets import weekly_momentum_baskets
from panelforge.session import run_folder, shared_dir
from panelforge.sources import tables
from panelforge.sources.snapshots import write_parquet


@dataclass
class Backtest:
    signals: DataFrame
    traded: DataFrame
    calendar: DataFrame
    pool: DataFrame
    first_exec: object
    last_dt: object


def backtest_inputs(spark: SparkSession, folder: str, signals: DataFrame | None = None) -> Backtest:
    """Baskets (checkpointed), traded bars, calendar, pool and the range bounds."""
    shared_dir(spark)
    if signals is None:
        signals = weekly_momentum_baskets(spark, folder)
    signals = signals.checkpoint()
    mi = tables.marketinfo(spark, folder)
    traded = traded_bars(latest_bars(mi))
    first_exec = signals.agg(F.min("exec_date")).first()[0]
    last_dt = mi.agg(F.max("DT")).first()[0]
    return Backtest(signals, traded, tables.trade_calendar(spark, folder), tables.stock_pool(spark, folder),
                    first_exec, last_dt)


def _returns(b: Backtest) -> DataFrame:
    return pf.portfolio_returns(b.signals, b.traded, b.calendar, b.first_exec, b.last_dt)


def _trades(b: Backtest) -> DataFrame:
    return pf.rebalance_trades(b.signals, b.calendar, b.first_exec, b.last_dt)


def _attribution(b: Backtest) -> DataFrame:
    return pf.stock_attribution(b.signals, b.traded, b.calendar, b.first_exec, b.last_dt)


def holdings(spark: SparkSession, folder: str) -> DataFrame:
    """The basket held at the end of every session."""
    b = backtest_inputs(spark, folder)
    return pf.holdings(b.signals, b.calendar, b.first_exec, b.last_dt)


def rebalance_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Trades of each rebalance: the change of target weight per code."""
    return _trades(backtest_inputs(spark, folder))


def portfolio_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Daily return and net value of the strategy."""
    return _returns(backtest_inputs(spark, folder))


def performance_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Total and annual return, volatility, Sharpe ratio and maximum drawdown."""
    return pf.performance_summary(_returns(backtest_inputs(spark, folder)))


def stock_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Each holding period's return split over the stocks held."""
    return _attribution(backtest_inputs(spark, folder))


def style_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Each holding period's return split over growth and value styles."""
    b = backtest_inputs(spark, folder)
    return pf.style_attribution(_attribution(b), b.pool)


def style_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Growth and value split of each basket by weight and count."""
    b = backtest_inputs(spark, folder)
    return pf.style_exposure(b.signals, b.pool)


def turnover_costs(spark: SparkSession, folder: str, cost_bps: float = 0.0) -> DataFrame:
    """Turnover and trading cost of every rebalance."""
    b = backtest_inputs(spark, folder)
    return pf.turnover_costs(_trades(b), b.calendar, b.first_exec, b.last_dt, cost_bps)


def drawdown_periods(spark: SparkSession, folder: str) -> DataFrame:
    """The strategy's drawdown episodes."""
    return pf.drawdown_periods(_returns(backtest_inputs(spark, folder)))


def rolling_performance(spark: SparkSession, folder: str, window: int = 60) -> DataFrame:
    """Trailing return and volatility over a moving window of sessions."""
    return pf.rolling_performance(_returns(backtest_inputs(spark, folder)), window)


def write_backtest(b: Backtest, target: str) -> DataFrame:
    """Write returns, holdings, trades and the performance summary of baskets below ``target``; returns the returns.

    Returns are written first and the summary is derived from that written table.
    """
    returns = write_parquet(_returns(b), f"{target}/returns")
    write_parquet(pf.holdings(b.signals, b.calendar, b.first_exec, b.last_dt), f"{target}/holdings")
    write_parquet(_trades(b), f"{target}/trades")
    write_parquet(pf.performance_summary(returns), f"{target}/summary")
    return returns


def portfolio_backtest(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Daily returns and net value; holdings, trades and the summary are written alongside."""
    return write_backtest(backtest_inputs(spark, folder), target or run_folder(spark, "portfolio_backtest"))


def held_shares(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """What the strategy holds through each session, with shares of its value and the net value before; written once."""
    b = backtest_inputs(spark, folder)
    return write_parquet(pf.held_shares(b.signals, b.traded, b.calendar, b.first_exec, b.last_dt),
                         target or run_folder(spark, "held_shares"))


def benchmark_excess_returns(spark: SparkSession, folder: str) -> DataFrame:
    """The strategy's daily return set against the equal-weighted market's."""
    b = backtest_inputs(spark, folder)
    return pf.excess_returns(_returns(b), market_mean_return(b.traded))


# ---------------------------------------------------------------------------------------------
# Reference SQL.

PORTFOLIO = """bounds AS (SELECT (SELECT min(exec_date) FROM signals) AS first_exec,
                  (SELECT max(DT) FROM marketinfo) AS last_dt),
reb AS (SELECT exec_date FROM sched, bounds WHERE exec_date BETWEEN first_exec AND last_dt),
per AS (
  SELECT s.DT,
    (SELECT max(exec_date) FROM reb WHERE reb.exec_date <= s.DT) AS held_from,
    (SELECT max(exec_date) FROM reb WHERE reb.exec_date < s.DT) AS valued_from
  FROM sessions s, bounds WHERE s.DT BETWEEN first_exec AND last_dt
),
valued AS (SELECT p.DT, p.valued_from, g.TRADE_CODE, g.weight
           FROM per p JOIN signals g ON g.exec_date = p.valued_from),
vp AS (SELECT v.*, t.C AS p1 FROM valued v ASOF LEFT JOIN traded t
       ON v.TRADE_CODE = t.TRADE_CODE AND v.DT >= t.DT),
vpp AS (SELECT vp.*, t.C AS p0 FROM vp ASOF LEFT JOIN traded t
        ON vp.TRADE_CODE = t.TRADE_CODE AND vp.valued_from >= t.DT),
growth AS (SELECT DT, sum(weight * (p1 / nullif(p0, 0))) AS v FROM vpp GROUP BY DT),
daily AS (
  SELECT p.*, CASE WHEN p.valued_from IS NULL THEN 1.0
                   WHEN p.valued_from IN (SELECT exec_date FROM signals) THEN g.v
                   ELSE 1.0 END AS value
  FROM per p LEFT JOIN growth g USING (DT)
),
navt AS (SELECT held_from AS valued_from,
                product(value) OVER (ORDER BY held_from ROWS UNBOUNDED PRECEDING) AS nav_t
         FROM daily WHERE DT = held_from),
navs AS (SELECT d.DT, CASE WHEN d.valued_from IS NULL THEN 1.0 ELSE n.nav_t * d.value END AS nav
         FROM daily d LEFT JOIN navt n USING (valued_from)),
rets AS (SELECT DT, coalesce(nav / lag(nav) OVER (ORDER BY DT) - 1, 0.0) AS ret, nav FROM navs),
hp AS (SELECT exec_date, coalesce(lead(exec_date) OVER (ORDER BY exec_date), (SELECT last_dt FROM bounds))
              AS end_date FROM reb),
held AS (SELECT h.exec_date, h.end_date, g.TRADE_CODE, g.weight FROM hp h JOIN signals g USING (exec_date)),
a1 AS (SELECT held.*, t.C AS p0 FROM held ASOF LEFT JOIN traded t
       ON held.TRADE_CODE = t.TRADE_CODE AND held.exec_date >= t.DT),
a2 AS (SELECT a1.*, t.C AS p1 FROM a1 ASOF LEFT JOIN traded t
       ON a1.TRADE_CODE = t.TRADE_CODE AND a1.end_date >= t.DT),
attrib AS (SELECT exec_date, end_date, TRADE_CODE, weight, p1 / nullif(p0, 0) - 1 AS stock_return,
                  weight * (p1 / nullif(p0, 0) - 1) AS contribution FROM a2),
rebp AS (SELECT exec_date, lag(exec_date) OVER (ORDER BY exec_date) AS prev_exec FROM reb),
nw AS (SELECT r.exec_date, g.TRADE_CODE, g.weight FROM rebp r JOIN signals g USING (exec_date)),
od AS (SELECT r.exec_date, g.TRADE_CODE, g.weight FROM rebp r JOIN signals g ON g.exec_date = r.prev_exec),
tr AS (SELECT coalesce(n.exec_date, o.exec_date) AS exec_date, coalesce(n.TRADE_CODE, o.TRADE_CODE) AS TRADE_CODE,
              coalesce(n.weight, 0) - coalesce(o.weight, 0) AS delta_weight
       FROM nw n FULL OUTER JOIN od o ON n.exec_date = o.exec_date AND n.TRADE_CODE = o.TRADE_CODE),
trades AS (SELECT exec_date, TRADE_CODE, CASE WHEN delta_weight > 0 THEN 'buy' ELSE 'sell' END AS side,
                  delta_weight FROM tr WHERE delta_weight <> 0),
styled AS (SELECT a.*, coalesce(p.STYLE, 'unknown') AS style FROM attrib a LEFT JOIN stock_pool p USING (TRADE_CODE))"""

_CTES = (*sql.SIGNALS_CTES, PORTFOLIO)

HOLDINGS_SQL = sql.with_ctes(*_CTES, body="""SELECT p.DT, g.TRADE_CODE, g.weight, g.exec_date
FROM per p JOIN signals g ON g.exec_date = p.held_from""")
REBALANCE_TRADES_SQL = sql.with_ctes(*_CTES, body="SELECT * FROM trades")
PORTFOLIO_RETURNS_SQL = sql.with_ctes(*_CTES, body="SELECT DT, ret, nav FROM rets")
PORTFOLIO_BACKTEST_SQL = PORTFOLIO_RETURNS_SQL
STOCK_ATTRIBUTION_SQL = sql.with_ctes(*_CTES, body="SELECT * FROM attrib")
STYLE_ATTRIBUTION_SQL = sql.with_ctes(*_CTES, body="""SELECT exec_date, style, sum(weight) AS weight,
  sum(contribution) AS contribution, count(*) AS stocks FROM styled GROUP BY exec_date, style""")
STYLE_EXPOSURE_SQL = sql.with_ctes(*_CTES, body="""SELECT s.signal_date, coalesce(p.STYLE, 'unknown') AS style,
  sum(s.weight) AS weight, count(*) AS stocks
FROM signals s LEFT JOIN stock_pool p USING (TRADE_CODE) GROUP BY 1, 2""")
TURNOVER_COSTS_SQL = sql.with_ctes(*_CTES, body="""SELECT r.exec_date, coalesce(sum(abs(t.delta_weight)), 0.0) AS turnover,
  count(t.side) FILTER (WHERE t.side = 'buy') AS buys, count(t.side) FILTER (WHERE t.side = 'sell') AS sells,
  coalesce(sum(abs(t.delta_weight)), 0.0) * 0.0 / 10000.0 AS cost
FROM reb r LEFT JOIN trades t USING (exec_date) GROUP BY r.exec_date""")
PERFORMANCE_SUMMARY_SQL = sql.with_ctes(*_CTES, """body AS (SELECT * FROM rets WHERE DT > (SELECT min(DT) FROM rets)),
ddr AS (SELECT nav / max(nav) OVER (ORDER BY DT ROWS UNBOUNDED PRECEDING) - 1 AS dd FROM rets),
lastnav AS (SELECT nav FROM rets ORDER BY DT DESC LIMIT 1),
stats AS (SELECT count(*) AS n, avg(ret) AS mean_ret, stddev_samp(ret) * sqrt(252) AS vol FROM body)""",
                                        body="""SELECT n AS sessions, (SELECT nav FROM lastnav) - 1 AS total_return,
  pow((SELECT nav FROM lastnav), 252.0 / n) - 1 AS annual_return, vol AS annual_vol,
  CASE WHEN vol <> 0 THEN mean_ret * 252 / vol END AS sharpe,
  least((SELECT min(dd) FROM ddr), 0.0) AS max_drawdown
FROM stats""")
DRAWDOWN_PERIODS_SQL = sql.with_ctes(*_CTES, """u AS (
  SELECT DT, nav, nav < max(nav) OVER (ORDER BY DT ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS under,
         lag(DT) OVER (ORDER BY DT) AS prev_dt, lag(nav) OVER (ORDER BY DT) AS prev_nav,
         lead(DT) OVER (ORDER BY DT) AS next_dt
  FROM rets),
u2 AS (SELECT *, coalesce(lag(under) OVER (ORDER BY DT), false) AS prev_under FROM u),
g AS (SELECT *, sum(CASE WHEN under AND NOT prev_under THEN 1 ELSE 0 END)
              OVER (ORDER BY DT ROWS UNBOUNDED PRECEDING) AS ep FROM u2)""",
                                     body="""SELECT arg_min(prev_dt, DT) AS peak_dt, arg_min(DT, (nav, DT)) AS trough_dt,
  arg_max_null(next_dt, DT) AS recovery_dt, min(nav) / arg_min(prev_nav, DT) - 1 AS depth
FROM g WHERE under GROUP BY ep""")
ROLLING_PERFORMANCE_SQL = sql.with_ctes(*_CTES, """body AS (SELECT * FROM rets WHERE DT > (SELECT min(DT) FROM rets)),
rl AS (SELECT DT, count(*) OVER w AS n, product(1 + ret) OVER w - 1 AS trailing_return,
              stddev_samp(ret) OVER w * sqrt(252) AS trailing_vol
       FROM body WINDOW w AS (ORDER BY DT ROWS BETWEEN 59 PRECEDING AND CURRENT ROW))""",
                                        body="SELECT DT, trailing_return, trailing_vol FROM rl WHERE n >= 60")
BENCHMARK_EXCESS_RETURNS_SQL = sql.with_ctes(*_CTES, """rr AS (
  SELECT DT, C / nullif(lag(C) OVER (PARTITION BY TRADE_CODE ORDER BY DT), 0) - 1 AS r FROM traded),
mkt AS (SELECT DT, avg(r) AS market_ret FROM rr WHERE r IS NOT NULL GROUP BY DT),
ex AS (SELECT r.DT, r.ret, m.market_ret, r.ret - m.market_ret AS excess FROM rets r LEFT JOIN mkt m USING (DT)
       WHERE r.DT > (SELECT min(DT) FROM rets)),
te AS (SELECT *, stddev_samp(excess) OVER w * sqrt(252) AS tracking_error, avg(excess) OVER w AS mean_excess
       FROM ex WINDOW w AS (ORDER BY DT ROWS UNBOUNDED PRECEDING))""", body="""SELECT DT, ret, market_ret, excess, tracking_error,
  CASE WHEN tracking_error <> 0 THEN mean_excess * 252 / tracking_error END AS information_ratio FROM te""")
LIVE_PORTFOLIO_VALUE_SQL = sql.with_ctes(*_CTES, """ps AS (SELECT DT, lag(DT) OVER (ORDER BY DT) AS close_dt, valued_from FROM per),
hs AS (SELECT ps.*, g.TRADE_CODE, g.weight FROM ps JOIN signals g ON g.exec_date = ps.valued_from),
h1 AS (SELECT hs.*, t.C AS q1 FROM hs ASOF LEFT JOIN traded t ON hs.TRADE_CODE = t.TRADE_CODE AND hs.close_dt >= t.DT),
h0 AS (SELECT h1.*, t.C AS q0 FROM h1 ASOF LEFT JOIN traded t ON h1.TRADE_CODE = t.TRADE_CODE AND h1.valued_from >= t.DT),
shares AS (SELECT h0.DT, TRADE_CODE, n.nav, weight * q1 / q0 / sum(weight * q1 / q0) OVER (PARTITION BY h0.DT) AS share
           FROM h0 JOIN navs n ON n.DT = h0.close_dt),
msg AS (SELECT s.*, f.MSG_ID, f.COMMIT_TS, f.OP = 'U' AND f.CLOSE > 0 AND f.PREV_CLOSE > 0 AS priced,
               share * (CAST(f.CLOSE AS DOUBLE) / nullif(CAST(f.PREV_CLOSE AS DOUBLE), 0) - 1) AS gain
        FROM bar_feed f JOIN shares s ON f.DT = s.DT AND upper(trim(f.TRADE_CODE)) = s.TRADE_CODE WHERE CAST(f.COMMIT_TS AS DATE) = f.DT),
slot AS (SELECT DISTINCT DT, nav, time_bucket(INTERVAL 5 MINUTE, COMMIT_TS) AS slot_start FROM msg),
latest AS (SELECT s.DT, s.nav, s.slot_start, m.TRADE_CODE, arg_max(CASE WHEN coalesce(m.priced, false) THEN m.gain ELSE 'nan'::DOUBLE END,
                  (m.COMMIT_TS, m.MSG_ID)) AS gain
           FROM slot s JOIN msg m ON m.DT = s.DT AND m.COMMIT_TS < s.slot_start + INTERVAL 5 MINUTE GROUP BY ALL)""",
                                         body="""SELECT DT, slot_start, count(*) FILTER (WHERE NOT isnan(gain)) AS priced,
  coalesce(sum(gain) FILTER (WHERE NOT isnan(gain)), 0.0) AS day_return,
  nav * (1 + coalesce(sum(gain) FILTER (WHERE NOT isnan(gain)), 0.0)) AS nav FROM latest GROUP BY DT, slot_start, nav""")
