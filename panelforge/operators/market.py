"""Market-wide daily statistics: breadth, equal-weighted mean return and return quantiles.

All of them are per-date aggregates with partial (map-side) aggregation; only their per-date
outputs, one row per session, are windowed in date order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.limits import limit_down_price, limit_pct, limit_up_price
from panelforge.operators.factors import with_returns

RETURN_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def market_mean_return(traded: DataFrame) -> DataFrame:
    """Per date: stocks with a return, their mean return and the compounded index."""
    r = with_returns(traded).where(F.col("n") >= 2)
    daily = r.groupBy("DT").agg(F.count("r").alias("stocks"), F.avg("r").alias("mean_ret")) \
        .where(F.col("stocks") > 0)
    growth = Window.orderBy("DT").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("DT", "stocks", "mean_ret", F.product(1 + F.col("mean_ret")).over(growth).alias("index"))


def daily_breadth(bars: DataFrame) -> DataFrame:
    """Per date: bars, suspensions, advancers, decliners, unchanged, limit moves, traded value."""
    listing = F.col("TRADE_STATUS") == "NEW_LISTING"
    pct = limit_pct("TRADE_CODE", "IS_ST", "DT")
    up = F.when(listing, F.lit(False)).otherwise(F.col("CLOSE") >= limit_up_price("PREV_CLOSE", pct))
    down = ~F.coalesce(listing, F.lit(False)) & (F.col("CLOSE") <= limit_down_price("PREV_CLOSE", pct))
    live = (F.col("VOLUME") > 0) & F.col("CLOSE").isNotNull() & F.col("PREV_CLOSE").isNotNull()
    return bars.groupBy("DT").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count(F.when(F.col("VOLUME") == 0, 1)).alias("suspended"),
        F.count(F.when(live & (F.col("CLOSE") > F.col("PREV_CLOSE")), 1)).alias("advancers"),
        F.count(F.when(live & (F.col("CLOSE") < F.col("PREV_CLOSE")), 1)).alias("decliners"),
        F.count(F.when(live & (F.col("CLOSE") == F.col("PREV_CLOSE")), 1)).alias("unchanged"),
        F.count(F.when(up, 1)).alias("limit_up"),
        F.count(F.when(down, 1)).alias("limit_down"),
        F.sum("AMOUNT").cast("decimal(30,2)").alias("amount"),
    )


def return_quantiles(bars: DataFrame, quantiles=RETURN_QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Per date and quantile: an approximate cross-sectional quantile of daily returns.

    ``percentile_approx`` keeps a small mergeable sketch per date (rank error 1/accuracy), so the
    cost stays one pass however many stocks trade.
    """
    ok = (F.col("VOLUME") > 0) & (F.col("CLOSE") > 0) & (F.col("PREV_CLOSE") > 0)
    values = bars.where(ok).select("DT", (F.col("CLOSE").cast("double") / F.col("PREV_CLOSE").cast("double") - 1)
                                   .alias("v"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    per = values.groupBy("DT").agg(F.percentile_approx("v", qs, accuracy).alias("_vals"))
    return per.select("DT", F.posexplode("_vals").alias("_i", "value")) \
        .select("DT", F.element_at(qs, F.col("_i") + 1).alias("q"), "value")


def adjusted_prices(bars: DataFrame) -> DataFrame:
    """Backward-adjusted (``CLOSE * ADJ_FACTOR``) and forward-adjusted closes per bar.

    The forward base is the adjustment factor of the code's latest bar that has one, so the
    newest bar's forward close equals its raw close.
    """
    base = bars.where(F.col("ADJ_FACTOR").isNotNull()).groupBy("TRADE_CODE") \
        .agg(F.max_by("ADJ_FACTOR", "DT").alias("_base"))
    rows = bars.where(F.col("CLOSE").isNotNull() & F.col("ADJ_FACTOR").isNotNull())
    back = F.col("CLOSE").cast("double") * F.col("ADJ_FACTOR")
    return rows.join(base, "TRADE_CODE").select(
        "DT", "TRADE_CODE", "CLOSE", back.alias("back_close"),
        F.try_divide(back, F.col("_base")).alias("fwd_close"))
