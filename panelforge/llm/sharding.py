"""Contiguous shards of nearly equal size, cut from a global prefix sum of row sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from panelforge.session import run_folder
from panelforge.sources.snapshots import write_parquet

#: Bytes counted for each row besides its text.
ROW_BYTES = 8


def text_size(text: str | Column = "text") -> Column:
    """The UTF-8 bytes of a text (none if null) plus a fixed part for the row."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def place_in_shards(rows: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 in each shard, without gaps) to narrow rows.

    ``rows`` has the columns ``place``, by whose order shards are contiguous, and ``size``, in
    bytes and over 0; other columns pass through. Rows are range-partitioned by ``place`` and
    written once. The totals of the partitions, one row each, give every partition the bytes and
    rows before it; a running sum inside the partition does the rest. A row goes to the shard in
    which its middle byte falls when all bytes are cut into equal parts, so a shard differs from
    the mean by a row's size at most, and a shard can be empty if rows are fewer or very long.
    Rows with the same ``place`` are put in order of size.
    """
    spark = rows.sparkSession
    placed = write_parquet(
        rows.repartitionByRange("place", "size").withColumn("part", F.spark_partition_id()), run_folder(spark, "shard_sizes"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).select(
        "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"), F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"))
    inside = Window.partitionBy("part").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = 2 * (F.col("bytes_before") + F.sum("size").over(inside)) - F.col("size")
    numbered = placed.join(F.broadcast(totals), "part").select(
        *rows.columns, F.floor(middle * shards / (2 * F.col("all_bytes"))).cast("int").alias("shard"),
        (F.col("rows_before") + F.count("*").over(inside) - 1).alias("slot"))
    numbered = write_parquet(numbered, run_folder(spark, "shard_rows"))
    first = numbered.groupBy("shard").agg(F.min("slot").alias("first_slot"))
    return numbered.join(F.broadcast(first), "shard").withColumn("slot", F.col("slot") - F.col("first_slot")) \
        .select(*rows.columns, "shard", "slot")


def shard_by_bytes(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Where each row of ``docs(doc_id, text)`` goes when shards are contiguous in doc_id.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``. ``law`` is ``bytes``: the
    shards' sizes are nearly equal. ``grown_shard`` is null, as contiguous shards have no stable
    place when their number grows. A null text has the size of an empty one and no checksum. Null
    doc_ids come first. An empty table has no shards. Other columns are not looked at.
    """
    rows = docs.select(F.col("doc_id").alias("place"), text_size().alias("size"), F.crc32("text").alias("text_crc32"))
    return place_in_shards(rows, shards).select(
        F.col("place").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def shard_files(docs: DataFrame, shards: int = 24) -> DataFrame:
    """All rows and columns of a table read from files, with ``shard`` and ``slot``, in file order.

    The order of rows over the files (a shuffled one, say) is the order in the shards; rows that
    repeat a doc_id keep their own places. Columns named ``shard`` or ``slot`` are replaced.
    """
    keyed = docs.drop("shard", "slot").withColumn("place", F.struct("_metadata.file_path", "_metadata.row_index"))
    found = place_in_shards(keyed.select("place", text_size().alias("size")), shards).select("place", "shard", "slot")
    return keyed.join(found.hint("shuffle_hash"), "place").drop("place")
