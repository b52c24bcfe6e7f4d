"""Five-minute price bars from the intraday snapshots in the feed.

A message is late, and ignored, when its delivery slot starts more than ``lateness`` after its
commit time: that rule is a plain filter, so the result does not depend on how deliveries are
grouped. The streaming job adds a watermark on ``COMMIT_TS`` with a delay of the lateness plus
one slot, so a window is emitted once no message that passes the rule can still reach it, and
its state is then dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelforge.functions.dates import batch_slot_start
from panelforge.operators import feed as fd

BAR_COLUMNS = ["TRADE_CODE", "window_start", "open_px", "high_px", "low_px", "close_px", "messages",
               "cum_volume"]


def snapshots(feed: DataFrame, lateness_minutes: int = 30) -> DataFrame:
    """Upserts committed on their own session, with a price and not late."""
    late = batch_slot_start("BATCH_ID") > F.col("COMMIT_TS") + F.expr(f"INTERVAL {lateness_minutes} MINUTES")
    return fd.normalized(feed).where((F.col("OP") == "U") & (F.to_date("COMMIT_TS") == F.col("DT"))
                                     & F.col("CLOSE").isNotNull() & ~late)


def five_minute_bars(feed: DataFrame, lateness_minutes: int = 30, watermark: str | None = None) -> DataFrame:
    """One row per code and five-minute window of ``COMMIT_TS`` that has a message.

    Event time is ``COMMIT_TS`` read in the session time zone; windows are aligned to whole
    five minutes and reported back as wall-clock times. Each ``MSG_ID`` counts once.
    """
    rows = snapshots(feed, lateness_minutes).withColumn("_event", F.col("COMMIT_TS").cast("timestamp"))
    if watermark:
        rows = rows.withWatermark("_event", watermark)
    rows = rows.dropDuplicates(["MSG_ID", "_event"])
    order = F.struct("COMMIT_TS", "MSG_ID")
    bars = rows.groupBy("TRADE_CODE", F.window("_event", "5 minutes").alias("w")).agg(
        F.min_by("CLOSE", order).alias("open_px"), F.max("CLOSE").alias("high_px"),
        F.min("CLOSE").alias("low_px"), F.max_by("CLOSE", order).alias("close_px"),
        F.count(F.lit(1)).alias("messages"), F.max("VOLUME").alias("cum_volume"))
    return bars.select("TRADE_CODE", F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                       *BAR_COLUMNS[2:])


def start(stream: DataFrame, sink: str, checkpoint: str, lateness_minutes: int = 30,
          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Stream finished windows to Parquet files under ``sink`` (append mode, exactly once)."""
    bars = five_minute_bars(stream, lateness_minutes, watermark=f"{lateness_minutes + 5} minutes")
    writer = bars.writeStream.format("parquet").outputMode("append") \
        .option("path", sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()
