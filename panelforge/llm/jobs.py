"""Complete jobs over a folder of tables: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from panelforge.llm import (clusters, decontamination, exact_copies, hard_negatives, html_text, language, licenses, mixing, ngram_join,
                            passages, quality, sharding)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents, repeated or left out until small sources weigh more, in a new global order."""
    docs = _table(spark, folder, "documents")
    return mixing.mix_sources(docs, mixing.tempered_weights(docs))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-copies of each document."""
    return ngram_join.near_copies(_table(spark, folder, "documents"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The documents' places in 24 contiguous shards of nearly equal bytes."""
    return sharding.shard_by_bytes(_table(spark, folder, "documents"), 24)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is verbatim benchmark text."""
    return decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's measures and the verdict of the quality rules."""
    return quality.quality_report(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labelled documents.

    The rest, picked by a checksum of the doc_id, is marked ``held_out`` to measure accuracy on.
    """
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return html_text.extract(_table(spark, folder, "pages"))


def license_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and texts in the documents, with their places."""
    return licenses.find_licenses(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents share with an earlier one."""
    return passages.repeated_passages(_table(spark, folder, "documents"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Three hard negatives for each of the five best positives of every 50th embedding.

    Every seventh embedding stands for a wrongly labelled one and counts under the next label.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(_table(spark, folder, "embeddings").withColumn("label", label), F.col("vec_id") % 50 == 0)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings in 16 clusters, after three rounds of k-means."""
    return clusters.cluster_vectors(_table(spark, folder, "embeddings"), k=16, rounds=3)


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the one that stays of all with the same text."""
    return exact_copies.exact_copies(_table(spark, folder, "documents"))
