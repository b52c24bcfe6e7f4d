"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F


def _uniform(seed: int, *cols: str | Column) -> Column:
    """A number from 0 to below 1 that depends on the values and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / F.lit(float(1 << 53))


def _poisson_steps(rate: float) -> list[float]:
    """The chances of at most 0, 1, 2, ... copies, until no double lies between them and 1."""
    steps, k = [], 0
    log_rate = math.log(rate)
    total = 0.0
    while total < 1 - 1e-15 and k < rate + 40 * math.sqrt(rate) + 40:
        total += math.exp(k * log_rate - rate - math.lgamma(k + 1))
        steps.append(total)
        k += 1
    return steps


def tempered_weights(docs: DataFrame, power: float = 0.5) -> dict[str | None, float]:
    """A weight for each source: its bytes of text to a power below 1, which lifts small sources.

    Sources are the collections that a corpus is made of, so there are few of them.
    """
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("double"))
    return {r.source: r.size**power for r in docs.groupBy("source").agg(size.alias("size")).collect() if r.size}


def mix_sources(docs: DataFrame, weights: dict[str | None, float], repetition: float = 1.0, seed: int = 17) -> DataFrame:
    """Repeat or leave out documents so that sources have their target shares of the bytes.

    ``weights`` has a few sources' target weights (any scale; None: rows without a source). The
    result has ``repetition`` times the bytes of the weighted sources on average. A source's mean
    number of copies follows from its share and its size. Each document's own number is the
    inverse of the Poisson distribution with that mean, at a number hashed from its doc_id, text
    and seed: every run gives the same copies, and no source has to be held together. Rows are
    then dealt over all partitions and put in order by another hash, so the copies of a document
    lie far apart.

    All columns are as in ``docs``. A source without a weight, or with weight 0, is no part of the
    mixture. Rows that are equal get equal numbers of copies. An empty table stays empty.
    """
    sizes = {r.source: r.size for r in docs.groupBy("source").agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("double")).alias("size")).collect()}
    wanted = {s: w for s, w in weights.items() if w > 0 and sizes.get(s)}
    if not wanted:
        return docs.limit(0)
    scale = repetition * sum(sizes[s] for s in wanted) / sum(wanted.values())
    steps = docs.sparkSession.createDataFrame(
        [(source, _poisson_steps(weight * scale / sizes[source])) for source, weight in wanted.items()], "__source string, __steps array<double>")
    position = _uniform(seed, "doc_id", "text")
    copies = F.size(F.filter("__steps", lambda chance: chance <= position))
    return (docs.join(F.broadcast(steps), F.col("source").eqNullSafe(F.col("__source")))
            .withColumn("__copy", F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies))))
            .withColumn("__deal", F.xxhash64(F.lit(seed + 1), "doc_id", "__copy"))
            .repartition("__deal").sortWithinPartitions("__deal").select(*docs.columns))
