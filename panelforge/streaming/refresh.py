"""Apply the bar change feed continuously to a bar table.

Each micro-batch is reduced to its winning message per (DT, TRADE_CODE) - deletes included, as
tombstones - and appended to the table's change log. The table is the log reduced again to the
winner per key, minus tombstones. Because "greatest (COMMIT_TS, MSG_ID) wins" is associative
and idempotent, replayed batches, restarts, late batches and any grouping of messages into
micro-batches all give the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from panelforge.operators import feed as fd
from panelforge.operators.versions import BAR_KEY, keep_latest
from panelforge.streaming import epochs

CHANGE_SCHEMA = T.StructType([
    T.StructField("DT", T.DateType()),
    T.StructField("TRADE_CODE", T.StringType()),
    T.StructField("OP", T.StringType()),
    T.StructField("OPEN", T.DecimalType(12, 2)),
    T.StructField("HIGH", T.DecimalType(12, 2)),
    T.StructField("LOW", T.DecimalType(12, 2)),
    T.StructField("CLOSE", T.DecimalType(12, 2)),
    T.StructField("PREV_CLOSE", T.DecimalType(12, 2)),
    T.StructField("VOLUME", T.LongType()),
    T.StructField("AMOUNT", T.DecimalType(20, 2)),
    T.StructField("IS_ST", T.BooleanType()),
    T.StructField("COMMIT_TS", T.TimestampNTZType()),
    T.StructField("MSG_ID", T.LongType()),
])


def batch_changes(batch: DataFrame) -> DataFrame:
    """The winning message per key within one batch of feed rows."""
    return fd.key_winners(fd.normalized(batch)).select(*[f.name for f in CHANGE_SCHEMA.fields])


def apply_batch(rows: DataFrame, batch: epochs.Batch, log: str) -> None:
    epochs.publish(batch_changes(rows), log, batch, fold=_winners)


def _winners(changes: DataFrame) -> DataFrame:
    return keep_latest(changes, BAR_KEY, fd.VERSION_ORDER)


def start(stream: DataFrame, log: str, checkpoint: str, available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    """Start applying a stream of feed rows to the table whose change log is ``log``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    return epochs.start(writer, lambda rows, batch: apply_batch(rows, batch, log), available_now, processing_time)


def table(spark: SparkSession, log: str) -> DataFrame:
    """The bar table: each key's latest committed version, deleted keys absent."""
    changes = epochs.read_log(spark, log, CHANGE_SCHEMA)
    return fd.live_state(fd.key_winners(changes))


def table_from_batch(feed: DataFrame) -> DataFrame:
    """The table a whole static feed converges to, in one pass (for backfills and checks)."""
    return fd.live_state(fd.key_winners(fd.normalized(feed)))
