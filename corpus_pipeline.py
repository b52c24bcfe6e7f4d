"""From raw documents to training shards, stage by stage.

Each stage reads the table that the one before it wrote and works on all of it. All stages but
the last return the columns of ``documents``; the last adds each row's shard and its place there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelforge.llm import decontamination, mixing, ngram_join, quality, sharding
from panelforge.session import run_folder
from panelforge.sources.snapshots import write_parquet

SHARDS = 24


def _good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality.keep_good(docs)


def _distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-copies."""
    return ngram_join.keep_one(docs)


def _unseen(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def _mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out until small sources weigh more, in a new global order."""
    return mixing.mix_sources(docs, mixing.tempered_weights(docs))


def _sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every row with its shard; shards keep the mixed order and have nearly equal bytes."""
    return sharding.shard_files(docs, SHARDS)


STAGES = [
    ("quality rules", _good),
    ("near-copies", _distinct),
    ("benchmark passages", _unseen),
    ("source mixture", _mixed),
    ("shards", _sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = write_parquet(stage(spark, docs, folder), run_folder(spark, name.replace(" ", "_")))
    return STAGES[-1][1](spark, docs, folder)
