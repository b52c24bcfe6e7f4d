"""Market jobs: equal-weighted market return, daily breadth, return quantiles, adjusted prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelforge.operators import market as mk
from panelforge.operators.factors import traded_bars
from panelforge.operators.versions import latest_bars
from panelforge.plans import sql
from panelforge.sources import tables


def _bars(spark: SparkSession, folder: str) -> DataFrame:
    return latest_bars(tables.marketinfo(spark, folder))


def market_mean_return(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-weighted daily return of all traded stocks and its compounded index."""
    return mk.market_mean_return(traded_bars(_bars(spark, folder)))


def daily_market_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Advancers, decliners, limit moves, suspensions and traded value per session."""
    return mk.daily_breadth(_bars(spark, folder))


def approx_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate cross-sectional quantiles of daily returns per session."""
    return mk.return_quantiles(_bars(spark, folder))


def adjusted_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Forward- and backward-adjusted closes of every bar."""
    return mk.adjusted_prices(_bars(spark, folder))


# ---------------------------------------------------------------------------------------------
# Reference SQL.

MARKET_MEAN_RETURN_SQL = sql.with_ctes(sql.BARS, sql.TRADED, """r AS (SELECT DT,
  C / nullif(lag(C) OVER (PARTITION BY TRADE_CODE ORDER BY DT), 0) - 1 AS r, n FROM traded),
d AS (SELECT DT, count(r) AS stocks, avg(r) AS mean_ret FROM r WHERE n >= 2 GROUP BY DT HAVING count(r) > 0)""",
                                       body="""SELECT DT, stocks, mean_ret,
  product(1 + mean_ret) OVER (ORDER BY DT ROWS UNBOUNDED PRECEDING) AS index FROM d""")
DAILY_MARKET_BREADTH_SQL = sql.with_ctes(sql.BARS, sql.FLAGS, f"""x AS (SELECT b.*, f.limit_up,
  CAST(round(PREV_CLOSE * (1 - {sql.LIMIT_PCT}), 2) AS DECIMAL(12,2)) AS down_price,
  VOLUME > 0 AND CLOSE IS NOT NULL AND PREV_CLOSE IS NOT NULL AS live
  FROM bars b JOIN flags f USING (DT, TRADE_CODE))""", body="""SELECT DT, count(*) AS bars,
  count(*) FILTER (WHERE VOLUME = 0) AS suspended,
  count(*) FILTER (WHERE live AND CLOSE > PREV_CLOSE) AS advancers,
  count(*) FILTER (WHERE live AND CLOSE < PREV_CLOSE) AS decliners,
  count(*) FILTER (WHERE live AND CLOSE = PREV_CLOSE) AS unchanged,
  count(*) FILTER (WHERE limit_up) AS limit_up,
  count(*) FILTER (WHERE TRADE_STATUS IS DISTINCT FROM 'NEW_LISTING' AND CLOSE <= down_price) AS limit_down,
  CAST(sum(AMOUNT) AS DECIMAL(30,2)) AS amount
FROM x GROUP BY DT""")
ADJUSTED_PRICES_SQL = sql.with_ctes(sql.BARS, """base AS (SELECT TRADE_CODE, arg_max(ADJ_FACTOR, DT) AS f
  FROM bars WHERE ADJ_FACTOR IS NOT NULL GROUP BY 1)""", body="""SELECT DT, TRADE_CODE, CLOSE,
  CAST(CLOSE AS DOUBLE) * ADJ_FACTOR AS back_close, CAST(CLOSE AS DOUBLE) * ADJ_FACTOR / nullif(f, 0) AS fwd_close
FROM bars JOIN base USING (TRADE_CODE) WHERE CLOSE IS NOT NULL AND ADJ_FACTOR IS NOT NULL""")
