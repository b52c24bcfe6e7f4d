"""The bar change feed: upserts (``OP = 'U'``) and deletes (``'D'``) of source bars.

Delivery is at least once, so a ``MSG_ID`` can arrive several times (always as an exact copy);
``COMMIT_TS`` orders the versions of a key, ties going to the greater ``MSG_ID``. Every
"latest version" here is a ``max_by`` inside a ``groupBy``: repeated copies cannot change a
maximum, and the partial aggregate keeps a hot code (one symbol can hold a tenth of the feed)
from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.functions.codes import clean_code
from panelforge.functions.dates import batch_slot_start
from panelforge.functions.limits import limit_pct, limit_up_price
from panelforge.operators.versions import BAR_KEY, keep_latest
from panelforge.sources.tables import FEED_COLUMNS

BAR_VALUES = ["OPEN", "HIGH", "LOW", "CLOSE", "PREV_CLOSE", "VOLUME", "AMOUNT", "IS_ST"]
VERSION_ORDER = ["COMMIT_TS", "MSG_ID"]


def normalized(feed: DataFrame) -> DataFrame:
    """Codes trimmed and upper-cased."""
    return feed.withColumn("TRADE_CODE", clean_code("TRADE_CODE"))


def dedup_replays(feed: DataFrame) -> DataFrame:
    """One row per ``MSG_ID``; repeated copies are identical, so any copy will do."""
    return feed.dropDuplicates(["MSG_ID"]).select(*FEED_COLUMNS)


def key_winners(feed: DataFrame) -> DataFrame:
    """Per (DT, TRADE_CODE) the message with the greatest (COMMIT_TS, MSG_ID), deletes included."""
    return keep_latest(feed, BAR_KEY, VERSION_ORDER, ["DT", "TRADE_CODE", "OP", *BAR_VALUES, *VERSION_ORDER])


def live_state(winners: DataFrame) -> DataFrame:
    """Keys whose winner is an upsert, with the winner's values."""
    return winners.where(F.col("OP") != "D") \
        .select("DT", "TRADE_CODE", *BAR_VALUES, "COMMIT_TS", "MSG_ID")


def state_as_of(feed: DataFrame, as_of) -> DataFrame:
    """The bar table as it stood at ``as_of`` (messages committed at or before it).

    ``as_of`` is exchange local time, so it travels as text: a Python time would become an instant
    of the machine's time zone first.
    """
    known = normalized(feed).where(F.col("COMMIT_TS") <= F.lit(str(as_of)).cast("timestamp_ntz"))
    return live_state(key_winners(known)).drop("MSG_ID")


def delivery_lag(feed: DataFrame) -> DataFrame:
    """Per delivery batch: rows, distinct messages, copies, late messages and the worst delay.

    Copies collapse in a first aggregate per (batch, message), so the per-batch aggregate only
    counts distinct messages; both aggregates are partial.
    """
    per_msg = feed.groupBy("BATCH_ID", "MSG_ID").agg(F.count(F.lit(1)).alias("_copies"),
                                                      F.min("COMMIT_TS").alias("COMMIT_TS"))
    slot = batch_slot_start("BATCH_ID")
    slot_end = slot + F.expr("INTERVAL 5 MINUTES")
    lag_s = F.timestamp_diff("MICROSECOND", F.col("COMMIT_TS"), slot_end) / 1e6
    out = per_msg.groupBy("BATCH_ID").agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("COMMIT_TS") < slot, 1)).alias("late"),
        F.max(lag_s).cast("double").alias("max_lag_s"))
    return out.select("BATCH_ID", slot.alias("slot_start"), F.col("rows").cast("bigint"), "messages",
                      (F.col("rows") - F.col("messages")).cast("bigint").alias("copies"), "late", "max_lag_s")


def distinct_codes_per_day(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per commit date: an estimate of distinct codes (HyperLogLog++) and the exact row count."""
    return feed.groupBy(F.to_date("COMMIT_TS").alias("day")).agg(
        F.approx_count_distinct(clean_code("TRADE_CODE"), rsd).alias("codes"),
        F.count(F.lit(1)).alias("messages"))


def _on_own_day() -> Column:
    return F.to_date("COMMIT_TS") == F.col("DT")


def feed_limit_price() -> Column:
    """Limit price of a feed bar from its reference price and ST flag (listing status unknown)."""
    return limit_up_price("PREV_CLOSE", limit_pct("TRADE_CODE", "IS_ST", "DT"))


def at_cutoff(feed: DataFrame, cutoff: str = "14:50:00") -> DataFrame:
    """Per (DT, code) the last message committed on DT up to ``cutoff``, when it is an upsert."""
    h, m, s = (int(x) for x in cutoff.split(":"))
    limit_ts = F.make_timestamp_ntz(F.year("DT"), F.month("DT"), F.dayofmonth("DT"), F.lit(h), F.lit(m), F.lit(s))
    msgs = normalized(feed).where(_on_own_day() & (F.col("COMMIT_TS") <= limit_ts))
    last = key_winners(msgs).where(F.col("OP") == "U")
    price = feed_limit_price()
    return last.select("DT", "TRADE_CODE", F.col("COMMIT_TS").alias("snapshot_ts"),
                       F.col("CLOSE").alias("last_price"), price.alias("limit_price"),
                       (F.col("CLOSE") >= price).alias("at_limit"))


def _same(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def source_reconcile(feed: DataFrame, source_bars: DataFrame) -> DataFrame:
    """Feed keys whose final feed state disagrees with the source's latest version."""
    winners = key_winners(normalized(feed)).select(
        "DT", "TRADE_CODE", "OP", *[F.col(c).alias(f"f_{c}") for c in BAR_VALUES])
    src = source_bars.select("DT", "TRADE_CODE", F.lit(True).alias("_in_src"),
                             *[F.col(c).alias(f"s_{c}") for c in BAR_VALUES])
    j = winners.join(src, ["DT", "TRADE_CODE"], "left")
    differs = F.lit(False)
    for c in ("OPEN", "HIGH", "LOW", "CLOSE", "PREV_CLOSE", "VOLUME"):
        differs = differs | ~_same(f"f_{c}", f"s_{c}")
    deleted = F.col("OP") == "D"
    status = (F.when(~deleted & F.col("_in_src").isNull(), "missing_in_source")
              .when(deleted & F.col("_in_src"), "deleted_in_feed")
              .when(~deleted & differs, "different"))
    return j.select("DT", "TRADE_CODE", status.alias("status"),
                    F.col("f_CLOSE").alias("feed_close"), F.col("s_CLOSE").alias("src_close")) \
        .where(F.col("status").isNotNull())


def limit_hits(feed: DataFrame) -> DataFrame:
    """Upserts committed on their own session whose last price reached the limit-up price."""
    price = feed_limit_price()
    return normalized(feed).where((F.col("OP") == "U") & _on_own_day()) \
        .withColumn("limit_price", price).where(F.col("CLOSE") >= F.col("limit_price"))


def first_hits(hits: DataFrame) -> DataFrame:
    """Per (DT, code) the first hit in delivery order: BATCH_ID, then COMMIT_TS, then MSG_ID."""
    order = F.struct("BATCH_ID", "COMMIT_TS", "MSG_ID")
    first = hits.groupBy("DT", "TRADE_CODE").agg(
        F.min_by(F.struct("COMMIT_TS", "CLOSE", "limit_price", "BATCH_ID"), order).alias("_h"))
    return first.select("DT", "TRADE_CODE", F.col("_h.COMMIT_TS").alias("alert_ts"),
                        F.col("_h.CLOSE").alias("price"), F.col("_h.limit_price").alias("limit_price"),
                        F.col("_h.BATCH_ID").alias("batch"))
