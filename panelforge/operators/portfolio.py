"""Portfolio analytics on weekly baskets: holdings, trades, returns, attribution and risk.

Baskets are bought at the close of their execution date T and held to the close of the next
rebalance. Prices are taken as of a date: the adjusted close of the code's latest traded bar on
or before it, which carries prices over suspensions. The as-of lookup is a union of the needed
(code, date) points with the code's bars and a forward fill partitioned by code - an equi-
partitioned window, never a range join. Per-session and per-rebalance tables hold one row per
date, so their ordered windows stay small whatever the number of symbols.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.operators.calendar import rebalances, sessions

TRADING_DAYS = 252


def rebalance_dates(calendar: DataFrame, first_exec, last_dt) -> DataFrame:
    """``exec_date, prev_exec, next_exec`` for every rebalance from ``first_exec`` to ``last_dt``."""
    r = rebalances(calendar, first_exec, last_dt).select("exec_date")
    order = Window.orderBy("exec_date")
    return r.select("exec_date", F.lag("exec_date").over(order).alias("prev_exec"),
                    F.lead("exec_date").over(order).alias("next_exec"))


def session_periods(calendar: DataFrame, first_exec, last_dt) -> DataFrame:
    """Every session ``DT`` in range with ``held_from`` (latest rebalance on or before it) and
    ``valued_from`` (latest rebalance strictly before it)."""
    reb = rebalances(calendar, first_exec, last_dt).select(F.col("exec_date").alias("DT"),
                                                           F.col("exec_date").alias("_reb"))
    s = sessions(calendar)
    if first_exec is None or last_dt is None:
        s = s.where(F.lit(False))
    else:
        s = s.where((F.col("DT") >= F.lit(first_exec)) & (F.col("DT") <= F.lit(last_dt)))
    s = s.join(reb, "DT", "left")
    upto = Window.orderBy("DT").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("DT").rowsBetween(Window.unboundedPreceding, -1)
    return s.select("DT", F.last("_reb", ignorenulls=True).over(upto).alias("held_from"),
                    F.last("_reb", ignorenulls=True).over(before).alias("valued_from"))


def holdings(signals: DataFrame, calendar: DataFrame, first_exec, last_dt) -> DataFrame:
    """``DT, TRADE_CODE, weight, exec_date``: the basket held at the end of every session."""
    periods = session_periods(calendar, first_exec, last_dt)
    basket = signals.select("exec_date", "TRADE_CODE", "weight")
    return periods.join(basket, periods.held_from == basket.exec_date) \
        .select("DT", "TRADE_CODE", "weight", "exec_date")


def rebalance_trades(signals: DataFrame, calendar: DataFrame, first_exec, last_dt) -> DataFrame:
    """``exec_date, TRADE_CODE, side, delta_weight``: change of target weight at each rebalance.

    New weights enter positively and the previous basket's weights negatively; a sum per
    (rebalance, code) - a partial aggregate - gives the change without an outer join.
    """
    reb = rebalance_dates(calendar, first_exec, last_dt)
    basket = signals.select("exec_date", "TRADE_CODE", "weight")
    new = basket.join(reb.select("exec_date"), "exec_date")
    old = basket.join(reb.select(F.col("prev_exec").alias("exec_date"), F.col("exec_date").alias("_to")),
                      "exec_date") \
        .select(F.col("_to").alias("exec_date"), "TRADE_CODE", (-F.col("weight")).alias("weight"))
    delta = new.unionByName(old).groupBy("exec_date", "TRADE_CODE") \
        .agg(F.sum("weight").alias("delta_weight")) \
        .where(F.col("delta_weight") != 0)
    return delta.select("exec_date", "TRADE_CODE",
                        F.when(F.col("delta_weight") > 0, "buy").otherwise("sell").alias("side"),
                        "delta_weight")


def prices_as_of(points: DataFrame, traded: DataFrame) -> DataFrame:
    """``TRADE_CODE, DT, P``: for each requested point the adjusted close of the code's latest
    traded bar on or before ``DT`` (null when the code has not traded yet)."""
    pts = points.select("TRADE_CODE", "DT").distinct()
    bars = traded.select("TRADE_CODE", "DT", "C").join(pts.select("TRADE_CODE").distinct(), "TRADE_CODE",
                                                       "left_semi")
    tagged = bars.select("TRADE_CODE", "DT", "C", F.lit(0).alias("_pt")) \
        .unionByName(pts.select("TRADE_CODE", "DT", F.lit(None).cast("double").alias("C"),
                                F.lit(1).alias("_pt")))
    w = Window.partitionBy("TRADE_CODE").orderBy("DT", "_pt").rowsBetween(Window.unboundedPreceding, 0)
    filled = tagged.select("TRADE_CODE", "DT", "_pt", F.last("C", ignorenulls=True).over(w).alias("P"))
    return filled.where(F.col("_pt") == 1).select("TRADE_CODE", "DT", "P")


def holding_periods(calendar: DataFrame, first_exec, last_dt) -> DataFrame:
    """``exec_date, end_date``: each rebalance's holding period, the last one ending at ``last_dt``."""
    reb = rebalance_dates(calendar, first_exec, last_dt)
    return reb.select("exec_date", F.coalesce("next_exec", F.lit(last_dt).cast("date")).alias("end_date"))


def stock_attribution(signals: DataFrame, traded: DataFrame, calendar: DataFrame, first_exec,
                      last_dt) -> DataFrame:
    """Per period and held code: weight, the stock's period return and its contribution."""
    periods = holding_periods(calendar, first_exec, last_dt)
    held = signals.select("exec_date", "TRADE_CODE", "weight").join(periods, "exec_date")
    points = held.select("TRADE_CODE", F.col("exec_date").alias("DT")) \
        .unionByName(held.select("TRADE_CODE", F.col("end_date").alias("DT")))
    px = prices_as_of(points, traded)
    start = px.select("TRADE_CODE", F.col("DT").alias("exec_date"), F.col("P").alias("_p0"))
    end = px.select("TRADE_CODE", F.col("DT").alias("end_date"), F.col("P").alias("_p1"))
    out = held.join(start, ["TRADE_CODE", "exec_date"], "left").join(end, ["TRADE_CODE", "end_date"], "left")
    sr = F.try_divide(F.col("_p1"), F.col("_p0")) - 1
    return out.select("exec_date", "end_date", "TRADE_CODE", "weight", sr.alias("stock_return"),
                      (F.col("weight") * sr).alias("contribution"))


def portfolio_returns(signals: DataFrame, traded: DataFrame, calendar: DataFrame, first_exec,
                      last_dt) -> DataFrame:
    """``DT, ret, nav`` for every session from the first rebalance to ``last_dt``.

    value(d) = sum of w * P(code, d) / P(code, T) over the basket of the latest rebalance T
    before d (1 for cash); nav(d) = nav(T) * value(d), and nav(T) chains the period growths.
    """
    periods = session_periods(calendar, first_exec, last_dt)
    basket = signals.select(F.col("exec_date").alias("valued_from"), "TRADE_CODE", "weight")
    valued = periods.where(F.col("valued_from").isNotNull()).join(basket, "valued_from")
    points = valued.select("TRADE_CODE", "DT") \
        .unionByName(valued.select("TRADE_CODE", F.col("valued_from").alias("DT")))
    px = prices_as_of(points, traded)
    now = px.select("TRADE_CODE", "DT", F.col("P").alias("_p1"))
    entry = px.select("TRADE_CODE", F.col("DT").alias("valued_from"), F.col("P").alias("_p0"))
    growth = valued.join(now, ["TRADE_CODE", "DT"], "left").join(entry, ["TRADE_CODE", "valued_from"], "left") \
        .groupBy("DT").agg(F.sum(F.col("weight") * F.try_divide(F.col("_p1"), F.col("_p0"))).alias("_v"))
    invested = basket.select("valued_from").distinct().withColumn("_invested", F.lit(True))
    daily = periods.join(growth, "DT", "left").join(invested, "valued_from", "left") \
        .withColumn("value", F.when(F.col("valued_from").isNull(), F.lit(1.0))
                    .when(F.col("_invested"), F.col("_v")).otherwise(F.lit(1.0)))
    # Growth of each completed period, recorded on the rebalance that ends it.
    period_growth = daily.where(F.col("DT") == F.col("held_from")) \
        .select(F.col("DT").alias("held_from"), "value")
    chain = Window.orderBy("held_from").rowsBetween(Window.unboundedPreceding, 0)
    nav_at = period_growth.select("held_from", F.product("value").over(chain).alias("_nav_t"))
    nav_at = nav_at.select(F.col("held_from").alias("valued_from"), "_nav_t")
    out = daily.join(nav_at, "valued_from", "left") \
        .withColumn("nav", F.when(F.col("valued_from").isNull(), F.lit(1.0))
                    .otherwise(F.col("_nav_t") * F.col("value")))
    by_date = Window.orderBy("DT")
    ret = F.coalesce(F.try_divide(F.col("nav"), F.lag("nav").over(by_date)) - 1, F.lit(0.0))
    return out.select("DT", ret.alias("ret"), "nav")


def held_shares(signals: DataFrame, traded: DataFrame, calendar: DataFrame, first_exec, last_dt) -> DataFrame:
    """``DT, TRADE_CODE, share, nav``: what the portfolio holds through each session, as known before it opens.

    ``share`` is the stock's part of the portfolio's value at the close before, and ``nav`` the net
    value then. There are rows for each session after a close from ``first_exec`` to ``last_dt``, so
    also for the one that comes next. A session on which the portfolio holds cash has none.
    """
    following = sessions(calendar).select(F.col("DT").alias("close_dt"), F.lead("DT").over(Window.orderBy("DT")).alias("DT"))
    periods = session_periods(calendar, first_exec, last_dt).select(F.col("DT").alias("close_dt"), F.col("held_from").alias("exec_date")) \
        .join(following, "close_dt").where(F.col("DT").isNotNull())
    held = periods.join(signals.select("exec_date", "TRADE_CODE", "weight"), "exec_date")
    prices = prices_as_of(held.select("TRADE_CODE", F.col("close_dt").alias("DT")).unionByName(
        held.select("TRADE_CODE", F.col("exec_date").alias("DT"))), traded)
    entry = prices.select("TRADE_CODE", F.col("DT").alias("exec_date"), F.col("P").alias("_p0"))
    last = prices.select("TRADE_CODE", F.col("DT").alias("close_dt"), F.col("P").alias("_p1"))
    value = F.col("weight") * F.try_divide("_p1", "_p0")
    valued = held.join(entry, ["TRADE_CODE", "exec_date"], "left").join(last, ["TRADE_CODE", "close_dt"], "left")
    nav = portfolio_returns(signals, traded, calendar, first_exec, last_dt).select(F.col("DT").alias("close_dt"), "nav")
    return valued.join(nav, "close_dt").select(
        "DT", "TRADE_CODE", F.try_divide(value, F.sum(value).over(Window.partitionBy("DT"))).alias("share"), "nav")


def performance_summary(returns: DataFrame) -> DataFrame:
    """One row: sessions, total and annual return, annual volatility, Sharpe, maximum drawdown.

    Return statistics skip the first row (the initial rebalance); the drawdown uses every row.
    """
    peak = F.max("nav").over(Window.orderBy("DT").rowsBetween(Window.unboundedPreceding, 0))
    marked = returns.select("DT", "ret", "nav", (F.col("nav") / peak - 1).alias("_dd"),
                            F.min("DT").over(Window.partitionBy()).alias("_first"))
    body = F.col("DT") > F.col("_first")
    n = F.count(F.when(body, 1))
    last_nav = F.max_by(F.col("nav"), F.col("DT"))
    vol = F.stddev_samp(F.when(body, F.col("ret"))) * math.sqrt(TRADING_DAYS)
    mean = F.avg(F.when(body, F.col("ret")))
    return marked.agg(
        n.cast("bigint").alias("sessions"),
        (last_nav - 1).alias("total_return"),
        (F.pow(last_nav, F.try_divide(F.lit(float(TRADING_DAYS)), n)) - 1).alias("annual_return"),
        vol.alias("annual_vol"),
        F.when(vol != 0, mean * TRADING_DAYS / vol).alias("sharpe"),
        F.least(F.min("_dd"), F.lit(0.0)).alias("max_drawdown"),
    )


def drawdown_periods(returns: DataFrame) -> DataFrame:
    """``peak_dt, trough_dt, recovery_dt, depth`` for every drawdown episode of ``nav``.

    An episode is a maximal run of sessions whose nav is below the maximum of all earlier navs;
    the peak is the session before the run and the recovery the session after it.
    """
    order = Window.orderBy("DT")
    prior_max = F.max("nav").over(order.rowsBetween(Window.unboundedPreceding, -1))
    s = returns.select("DT", "nav", (F.col("nav") < prior_max).alias("_under"))
    s = s.select("*", F.lag("DT").over(order).alias("_prev_dt"), F.lead("DT").over(order).alias("_next_dt"),
                 F.lag("nav").over(order).alias("_prev_nav"),
                 F.lag("_under").over(order).alias("_prev_under"))
    start = F.col("_under") & ~F.coalesce(F.col("_prev_under"), F.lit(False))
    s = s.withColumn("_episode", F.sum(F.when(start, 1).otherwise(0)).over(
        order.rowsBetween(Window.unboundedPreceding, 0)))
    under = s.where(F.col("_under"))
    episodes = under.groupBy("_episode").agg(
        F.min_by("_prev_dt", "DT").alias("peak_dt"),
        F.min_by("_prev_nav", "DT").alias("_peak_nav"),
        F.min_by("DT", F.struct("nav", "DT")).alias("trough_dt"),
        F.min("nav").alias("_trough_nav"),
        F.max_by("_next_dt", "DT").alias("recovery_dt"),
    )
    return episodes.select("peak_dt", "trough_dt", "recovery_dt",
                           (F.col("_trough_nav") / F.col("_peak_nav") - 1).alias("depth"))


def excess_returns(returns: DataFrame, market: DataFrame) -> DataFrame:
    """``DT, ret, market_ret, excess, tracking_error, information_ratio`` for each session after the first.

    The last two describe all sessions up to and including their own, so later bars change no
    earlier row. ``market`` has ``DT, mean_ret``; sessions that it lacks have no excess return.
    """
    body = returns.withColumn("_first", F.min("DT").over(Window.partitionBy())).where("DT > _first") \
        .join(market.select("DT", F.col("mean_ret").alias("market_ret")), "DT", "left") \
        .withColumn("excess", F.col("ret") - F.col("market_ret"))
    so_far = Window.orderBy("DT").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    error = F.stddev_samp("excess").over(so_far) * math.sqrt(TRADING_DAYS)
    out = body.select("DT", "ret", "market_ret", "excess", error.alias("tracking_error"), F.avg("excess").over(so_far).alias("_mean"))
    return out.select("DT", "ret", "market_ret", "excess", "tracking_error", F.when(
        F.col("tracking_error") != 0, F.col("_mean") * TRADING_DAYS / F.col("tracking_error")).alias("information_ratio"))


def rolling_performance(returns: DataFrame, window: int = 60) -> DataFrame:
    """Trailing compounded return and annualised volatility over ``window`` sessions."""
    first = F.min("DT").over(Window.partitionBy())
    body = returns.withColumn("_first", first).where(F.col("DT") > F.col("_first"))
    frame = Window.orderBy("DT").rowsBetween(-(window - 1), 0)
    out = body.select(
        "DT",
        F.count(F.lit(1)).over(frame).alias("_n"),
        (F.product(1 + F.col("ret")).over(frame) - 1).alias("trailing_return"),
        (F.stddev_samp("ret").over(frame) * math.sqrt(TRADING_DAYS)).alias("trailing_vol"),
    )
    return out.where(F.col("_n") >= window).select("DT", "trailing_return", "trailing_vol")


def turnover_costs(trades: DataFrame, calendar: DataFrame, first_exec, last_dt,
                   cost_bps: float = 0.0) -> DataFrame:
    """Per rebalance, including those without trades: turnover, buy and sell counts, cost."""
    reb = rebalance_dates(calendar, first_exec, last_dt).select("exec_date")
    per = trades.groupBy("exec_date").agg(
        F.sum(F.abs("delta_weight")).alias("turnover"),
        F.count(F.when(F.col("side") == "buy", 1)).alias("buys"),
        F.count(F.when(F.col("side") == "sell", 1)).alias("sells"),
    )
    out = reb.join(per, "exec_date", "left").select(
        "exec_date", F.coalesce("turnover", F.lit(0.0)).alias("turnover"),
        F.coalesce("buys", F.lit(0)).cast("bigint").alias("buys"),
        F.coalesce("sells", F.lit(0)).cast("bigint").alias("sells"))
    return out.withColumn("cost", F.col("turnover") * F.lit(float(cost_bps)) / 10000.0)


def with_style(df: DataFrame, pool: DataFrame) -> DataFrame:
    """Adds ``style``: the code's pool style, or ``unknown`` outside the pool."""
    styles = pool.select("TRADE_CODE", F.col("STYLE").alias("_style"))
    return df.join(styles, "TRADE_CODE", "left") \
        .withColumn("style", F.coalesce("_style", F.lit("unknown"))).drop("_style")


def style_attribution(attribution: DataFrame, pool: DataFrame) -> DataFrame:
    """Per period and style: summed weight and contribution and the number of stocks."""
    return with_style(attribution, pool).groupBy("exec_date", "style").agg(
        F.sum("weight").alias("weight"), F.sum("contribution").alias("contribution"),
        F.count(F.lit(1)).alias("stocks"))


def style_exposure(signals: DataFrame, pool: DataFrame) -> DataFrame:
    """Per basket and style: summed target weight and the number of stocks."""
    return with_style(signals, pool).groupBy("signal_date", "style").agg(
        F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("stocks"))
