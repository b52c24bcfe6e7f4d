"""Limit-up alerts as the feed arrives: once per stock and session, never retracted.

Per micro-batch the first hit per (DT, code) in delivery order is found with a partial
aggregate; keys already alerted in earlier epochs are removed with an anti-join against the
alert log, which is the job's per-key state. Delivery files are consumed in arrival order, so
the first alert of a key comes from the earliest delivery batch that hit the limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from panelforge.operators import feed as fd
from panelforge.streaming import epochs

ALERT_SCHEMA = T.StructType([
    T.StructField("DT", T.DateType()),
    T.StructField("TRADE_CODE", T.StringType()),
    T.StructField("alert_ts", T.TimestampNTZType()),
    T.StructField("price", T.DecimalType(12, 2)),
    T.StructField("limit_price", T.DecimalType(12, 2)),
    T.StructField("batch", T.LongType()),
])
ALERT_COLUMNS = [f.name for f in ALERT_SCHEMA.fields]


def new_alerts(batch: DataFrame, earlier: DataFrame) -> DataFrame:
    """First hits of this batch for keys without an earlier alert."""
    first = fd.first_hits(fd.limit_hits(batch))
    seen = earlier.select("DT", "TRADE_CODE")
    return first.join(seen, ["DT", "TRADE_CODE"], "left_anti").select(*ALERT_COLUMNS)


def apply_batch(rows: DataFrame, batch: epochs.Batch, log: str) -> None:
    earlier = epochs.read_log(rows.sparkSession, log, ALERT_SCHEMA)
    epochs.publish(new_alerts(rows, earlier), log, batch)


def start(stream: DataFrame, log: str, checkpoint: str, available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    return epochs.start(writer, lambda rows, batch: apply_batch(rows, batch, log), available_now, processing_time)


def alerts(spark: SparkSession, log: str) -> DataFrame:
    """Every alert emitted so far."""
    return epochs.read_log(spark, log, ALERT_SCHEMA).select(*ALERT_COLUMNS)


def alerts_batch(feed: DataFrame) -> DataFrame:
    """The alerts of the whole feed in one pass, for checks and backfills."""
    return fd.first_hits(fd.limit_hits(feed)).select(*ALERT_COLUMNS)
