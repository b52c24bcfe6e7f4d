"""Change-feed jobs: replay removal, point-in-time state, delivery monitoring, reconciliation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from panelforge.operators import feed as fd
from panelforge.operators.versions import latest_bars
from panelforge.plans import sql
from panelforge.sources import tables
from panelforge.streaming import alerts as alert_job
from panelforge.streaming import intraday

DEFAULT_AS_OF = dt.datetime(2025, 12, 15, 14, 50, 0)


def feed_dedup_replays(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed message once, unchanged."""
    return fd.dedup_replays(tables.bar_feed(spark, folder))


def bar_state_as_of(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The bar table as the feed had built it at ``as_of``."""
    return fd.state_as_of(tables.bar_feed(spark, folder), as_of)


def feed_delivery_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery batch: rows, messages, copies, late messages and the worst delay."""
    return fd.delivery_lag(tables.bar_feed(spark, folder))


def approx_distinct_codes_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct codes and exact message count per commit day."""
    return fd.distinct_codes_per_day(tables.bar_feed(spark, folder))


def feed_source_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Feed keys whose final feed state disagrees with the vendor source."""
    return fd.source_reconcile(tables.bar_feed(spark, folder), latest_bars(tables.marketinfo(spark, folder)))


def intraday_limit_up_at_cutoff(spark: SparkSession, folder: str, cutoff: str = "14:50:00") -> DataFrame:
    """Which stocks sit at the limit price at the execution cutoff."""
    return fd.at_cutoff(tables.bar_feed(spark, folder), cutoff)


def intraday_bars_5min(spark: SparkSession, folder: str, lateness_minutes: int = 30) -> DataFrame:
    """Five-minute bars of the whole feed; the streaming job emits the same windows as they close."""
    return intraday.five_minute_bars(tables.bar_feed(spark, folder), lateness_minutes)


def limit_up_alerts_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The limit-up alerts of the whole feed in one pass."""
    return alert_job.alerts_batch(tables.bar_feed(spark, folder))


def feed_table(spark: SparkSession, folder: str) -> DataFrame:
    """The bar table after the whole feed, computed in one pass."""
    return fd.live_state(fd.key_winners(fd.normalized(tables.bar_feed(spark, folder))))


# ---------------------------------------------------------------------------------------------
# Reference SQL.

FEED = """feed AS (SELECT * REPLACE (upper(trim(TRADE_CODE)) AS TRADE_CODE) FROM bar_feed),
msgs AS (SELECT DISTINCT * FROM feed),
winners AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY DT, TRADE_CODE ORDER BY COMMIT_TS DESC, MSG_ID DESC) AS _rn
    FROM msgs) WHERE _rn = 1
)"""

FEED_LIMIT_PRICE = f"CAST(round(PREV_CLOSE * (1 + {sql.LIMIT_PCT}), 2) AS DECIMAL(12,2))"

FEED_DEDUP_REPLAYS_SQL = "SELECT DISTINCT * FROM bar_feed"
BAR_STATE_AS_OF_SQL = f"""WITH feed AS (SELECT * REPLACE (upper(trim(TRADE_CODE)) AS TRADE_CODE) FROM bar_feed
  WHERE COMMIT_TS <= TIMESTAMP '2025-12-15 14:50:00'),
w AS (SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY DT, TRADE_CODE ORDER BY COMMIT_TS DESC, MSG_ID DESC) AS _rn
    FROM feed) WHERE _rn = 1)
SELECT DT, TRADE_CODE, OPEN, HIGH, LOW, CLOSE, PREV_CLOSE, VOLUME, AMOUNT, IS_ST, COMMIT_TS FROM w WHERE OP <> 'D'"""
FEED_DELIVERY_LAG_SQL = """WITH b AS (SELECT *, strptime(CAST(BATCH_ID AS VARCHAR), '%Y%m%d%H%M') AS slot FROM bar_feed)
SELECT BATCH_ID, slot AS slot_start, count(*) AS rows, count(DISTINCT MSG_ID) AS messages,
  count(*) - count(DISTINCT MSG_ID) AS copies, count(DISTINCT MSG_ID) FILTER (WHERE COMMIT_TS < slot) AS late,
  max(epoch_us(slot + INTERVAL 5 MINUTE) - epoch_us(COMMIT_TS)) / 1e6 AS max_lag_s
FROM b GROUP BY BATCH_ID, slot"""
FEED_SOURCE_RECONCILE_SQL = sql.with_ctes(FEED, sql.BARS, """j AS (SELECT w.DT, w.TRADE_CODE, w.OP,
  w.CLOSE AS feed_close, b.CLOSE AS src_close, b.DT IS NOT NULL AS in_src,
  w.OPEN IS DISTINCT FROM b.OPEN OR w.HIGH IS DISTINCT FROM b.HIGH OR w.LOW IS DISTINCT FROM b.LOW
    OR w.CLOSE IS DISTINCT FROM b.CLOSE OR w.PREV_CLOSE IS DISTINCT FROM b.PREV_CLOSE
    OR w.VOLUME IS DISTINCT FROM b.VOLUME AS differs
  FROM winners w LEFT JOIN bars b ON w.DT = b.DT AND w.TRADE_CODE = b.TRADE_CODE),
s AS (SELECT DT, TRADE_CODE, CASE WHEN OP <> 'D' AND NOT in_src THEN 'missing_in_source'
  WHEN OP = 'D' AND in_src THEN 'deleted_in_feed' WHEN OP <> 'D' AND differs THEN 'different' END AS status,
  feed_close, src_close FROM j)""", body="SELECT * FROM s WHERE status IS NOT NULL")
INTRADAY_LIMIT_UP_AT_CUTOFF_SQL = sql.with_ctes(f"""feed AS (SELECT * REPLACE (upper(trim(TRADE_CODE)) AS TRADE_CODE)
  FROM bar_feed WHERE CAST(COMMIT_TS AS DATE) = DT AND COMMIT_TS <= DT + INTERVAL '14 hours 50 minutes'),
w AS (SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY DT, TRADE_CODE ORDER BY COMMIT_TS DESC, MSG_ID DESC) AS _rn
    FROM feed) WHERE _rn = 1)""", body=f"""SELECT DT, TRADE_CODE, COMMIT_TS AS snapshot_ts, CLOSE AS last_price,
  {FEED_LIMIT_PRICE} AS limit_price, CLOSE >= {FEED_LIMIT_PRICE} AS at_limit FROM w WHERE OP = 'U'""")
INTRADAY_BARS_5MIN_SQL = sql.with_ctes(FEED, """s AS (SELECT * FROM msgs WHERE OP = 'U' AND CAST(COMMIT_TS AS DATE) = DT
  AND CLOSE IS NOT NULL
  AND strptime(CAST(BATCH_ID AS VARCHAR), '%Y%m%d%H%M') <= COMMIT_TS + INTERVAL 30 MINUTE)""",
                                       body="""SELECT TRADE_CODE, time_bucket(INTERVAL 5 MINUTE, COMMIT_TS) AS window_start,
  arg_min(CLOSE, (COMMIT_TS, MSG_ID)) AS open_px, max(CLOSE) AS high_px, min(CLOSE) AS low_px,
  arg_max(CLOSE, (COMMIT_TS, MSG_ID)) AS close_px, count(*) AS messages, max(VOLUME) AS cum_volume
FROM s GROUP BY 1, 2""")
FEED_TABLE_SQL = sql.with_ctes(FEED, body="""SELECT DT, TRADE_CODE, OPEN, HIGH, LOW, CLOSE, PREV_CLOSE, VOLUME,
  AMOUNT, IS_ST, COMMIT_TS, MSG_ID FROM winners WHERE OP <> 'D'""")
LIMIT_UP_ALERTS_BATCH_SQL = sql.with_ctes(FEED, f"""h AS (SELECT *, {FEED_LIMIT_PRICE} AS lp FROM msgs
  WHERE OP = 'U' AND CAST(COMMIT_TS AS DATE) = DT AND CLOSE >= {FEED_LIMIT_PRICE})""",
                                              body="""SELECT DT, TRADE_CODE, arg_min(COMMIT_TS, (BATCH_ID, COMMIT_TS, MSG_ID)) AS alert_ts,
  arg_min(CLOSE, (BATCH_ID, COMMIT_TS, MSG_ID)) AS price, arg_min(lp, (BATCH_ID, COMMIT_TS, MSG_ID)) AS limit_price,
  arg_min(BATCH_ID, (BATCH_ID, COMMIT_TS, MSG_ID)) AS batch FROM h GROUP BY 1, 2""")
