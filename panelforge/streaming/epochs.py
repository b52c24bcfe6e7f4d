"""Change logs of streams: saved tables to which each micro-batch adds its rows exactly once.

The log remembers the last micro-batch of each query that it holds. A batch replayed after a
failure is recognised by that, and a query that starts anew from an empty checkpoint counts as
another one, so none of its batches is taken for an old one. Ten parts of a size are folded into a
larger one, so the number of folders to read grows with the logarithm of the number of batches;
readers that began before keep reading the old folders.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from panelforge.sources import saved

PARTS_TO_FOLD = 10


class Batch(NamedTuple):
    """A micro-batch; numbers of one query only grow."""

    query: str
    number: int


def start(writer: DataStreamWriter, apply: Callable[[DataFrame, Batch], object], available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    """Start a stream that calls ``apply`` with the rows and the name of each micro-batch.

    ``available_now`` works off what is there and ends; else a batch starts every ``processing_time``.
    """
    query_id: Future[str] = Future()
    writer = writer.foreachBatch(lambda rows, number: apply(rows, Batch(query_id.result(), number)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    query = writer.start()
    query_id.set_result(query.id)
    return query


def publish(df: DataFrame, log: str, batch: Batch, fold: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> bool:
    """Add ``df`` to the log unless it already holds ``batch``; returns whether it was added.

    ``published`` is added to the rows: a number that grows with each batch. ``fold`` reduces the rows
    of several batches, ``published`` included, to those that still matter.
    """
    spark = df.sparkSession
    before = saved.current(spark, log)
    if before.facts.get(batch.query, -1) >= batch.number:
        return False
    part = saved.new_part(log)
    df.withColumn("published", F.lit(before.number + 1).cast("long")).write.mode("errorifexists").parquet(part)
    version = saved.switch(spark, log, before, before.parts | {f"0-{before.number + 1}": part}, **{batch.query: batch.number})
    _fold_parts(spark, log, version, T.StructType([*df.schema.fields, T.StructField("published", T.LongType())]), fold)
    return True


def _fold_parts(spark: SparkSession, log: str, version: saved.Version, schema: T.StructType, fold: Callable[[DataFrame], DataFrame]) -> None:
    level = 0
    while len(names := [name for name in version.parts if name.startswith(f"{level}-")]) >= PARTS_TO_FOLD:
        part = saved.new_part(log)
        fold(saved.read_parts(spark, version, schema, names)).select(*schema.names).write.mode("errorifexists").parquet(part)
        level += 1
        rest = {name: folder for name, folder in version.parts.items() if name not in names}
        version = saved.switch(spark, log, version, rest | {f"{level}-{version.number + 1}": part})


def read_log(spark: SparkSession, log: str, schema: T.StructType) -> DataFrame:
    """All rows that still matter, with ``published``."""
    return saved.read_parts(spark, saved.current(spark, log), T.StructType([*schema.fields, T.StructField("published", T.LongType())]))
