"""Exact copies of texts, found by their lists of content-defined chunks.

A text is cut where its own content says so, at ends of sentences and lines, so texts with a common
passage share chunks. Each distinct chunk moves once, to check that no two of them have the same
identifier. After that a text is as good as its short list of identifiers: grouping texts moves
these lists, and a long text never moves as a whole.
"""

from __future__ import annotations

import itertools
import string

from pyspark.sql import Column, DataFrame, functions as F

from panelforge.session import run_folder
from panelforge.sources.snapshots import write_parquet

#: A chunk ends at the first end of a sentence or line after 512 characters, or after 4096 without one.
CHUNK = r"(?s).{512,4096}?(?<=[.!?\n。！？])|.{1,4096}"

#: Groups with more than one in so many rows are split over several tasks. There are fewer of them than this.
_HOT_SHARE = 500
_PARTS = 64


def normalised(text: str | Column = "text") -> Column:
    """The text with A-Z in lower case and every other character as it is; empty if null."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def chunks(text: Column) -> Column:
    """The chunks of a text, which give the text when put together again. An empty text has none."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def identifier(chunk: Column, attempt: int = 0) -> Column:
    """128 bits of hash as two numbers; another ``attempt`` gives other ones."""
    return F.array(F.xxhash64(F.lit(2 * attempt), chunk), F.xxhash64(F.lit(2 * attempt + 1), chunk))


def _recipes(docs: DataFrame, identify) -> DataFrame:
    """Each document's list of chunk identifiers, written once no two different chunks share one."""
    text = docs.select("doc_id", normalised().alias("text"))
    for attempt in itertools.count():
        distinct = text.select(F.explode(chunks(F.col("text"))).alias("chunk")) \
            .select(identify(F.col("chunk"), attempt).alias("id"), "chunk").distinct()
        if distinct.groupBy("id").agg(F.count("*").alias("chunks")).where("chunks > 1").isEmpty():
            recipe = F.flatten(F.transform(chunks(F.col("text")), lambda chunk: identify(chunk, attempt)))
            return write_parquet(text.select("doc_id", F.sha2("text", 256).alias("text_sha256"), recipe.alias("recipe")),
                                 run_folder(docs.sparkSession, "chunk_recipes"))


def exact_copies(docs: DataFrame, identify=identifier) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for each row of ``docs(doc_id, text)``.

    Texts are equal if they are identical once A-Z are in lower case; a null text counts as empty.
    ``keep_id`` is the greatest doc_id among equal texts and ``kept`` marks its row. Rows without a
    doc_id give way to those with one; a group without any has a null ``keep_id`` and keeps all its
    rows, as do rows that repeat the kept doc_id. Other columns are not looked at.

    ``identify(chunk, attempt)`` gives a chunk's identifier as an array of numbers. If two chunks
    ever have the same one, all are numbered anew with the next attempt.
    """
    recipes = _recipes(docs, identify)
    spark = docs.sparkSession
    groups = write_parquet(recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")),
                           run_folder(spark, "equal_texts"))
    # A row learns from its recipe's hash alone whether its group is a large one, whose rows go to many tasks.
    rows = groups.agg(F.sum("group_size")).first()[0] or 0
    hot = groups.where(F.col("group_size") * _HOT_SHARE > rows).select(F.xxhash64("recipe").alias("hash"), F.lit(_PARTS).alias("parts"))
    hot = F.broadcast(hot.distinct())
    split = lambda table: table.withColumn("hash", F.xxhash64("recipe")).join(hot, "hash", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    copies = split(groups).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    placed = split(recipes).withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts").cast("int"))
    return placed.drop("parts").join(copies.drop("parts"), ["hash", "part", "recipe"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
