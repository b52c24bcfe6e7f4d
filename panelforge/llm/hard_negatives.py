"""Hard negatives: for each anchor and positive, the best-scoring vectors of other labels below the positive.

Both searches are joins with a threshold on the inner product, over blocks of vectors. Each block
has an inverted index: dimensions come in order of weight, and a vector stays out of the lists of
the last ones if the norms of what is left can't reach the threshold on their own. Scores are added
up list by list, candidates that the remaining norms can't lift to the threshold are dropped, and
the others are completed. Thresholds start high and fall until each anchor has what it needs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from panelforge.llm.vectors import checked, matrix, whole_numbers
from panelforge.session import run_folder
from panelforge.sources.snapshots import write_parquet

#: Vectors in a block, and anchors that visit it at once; there are more, smaller blocks for small tables.
_BLOCK, _VISITORS, _LEAST_BLOCKS = 8192, 16384, 32
#: Anchors scored together, and dimensions in one list of the index.
_TOGETHER, _LIST = 512, 8
#: Thresholds start at this share of the greatest score possible and fall by the same share.
_FALL = 0.6
#: Components stay below this, and scores below 2^49, where floating-point sums are still exact.
_LARGEST = 1 << 21
_SHIFT = 50
_SLACK = 1 + 1e-9


class Index(NamedTuple):
    """Vectors of a block with dimensions in order of weight, and each one's norm from every list on."""

    vectors: np.ndarray
    order: np.ndarray
    norms: np.ndarray


def build_index(vectors: np.ndarray) -> Index:
    order = np.argsort(-(vectors**2).sum(axis=0), kind="stable")
    return Index(vectors[:, order], order, _norms(vectors[:, order]))


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Column k: the norm of the dimensions from list k on; the last column is 0."""
    squares = np.add.reduceat(vectors**2, np.arange(0, vectors.shape[1], _LIST), axis=1)
    return np.sqrt(np.append(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1], np.zeros((len(vectors), 1)), axis=1))


def pairs_from(index: Index, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of an anchor and a vector with an inner product of ``least[anchor]`` or more, and the products."""
    anchors = anchors[:, index.order]
    reach = _norms(anchors)
    with np.errstate(divide="ignore", invalid="ignore"):
        most = np.where(least > 0, reach[:, 0] / least, np.inf).max(initial=0) * _SLACK
    # The lists that a vector must be in: the norm from the first omitted one on can't reach any threshold.
    needed = (index.norms[:, :-1] * most >= 1).sum(axis=1) if np.isfinite(most) else np.full(len(index.vectors), index.norms.shape[1] - 1)
    by_need = np.argsort(-needed, kind="stable")
    vectors, norms, needed = index.vectors[by_need], index.norms[by_need], needed[by_need]
    scores = np.zeros((len(anchors), len(vectors)))
    for k in range(needed.max(initial=0)):
        listed, dims = np.searchsorted(-needed, -k), slice(k * _LIST, (k + 1) * _LIST)
        scores[:, :listed] += anchors[:, dims] @ vectors[:listed, dims].T
    found = []
    for k in np.unique(needed[needed > 0]):
        begin, end = np.searchsorted(-needed, [-k, 1 - k])
        part = scores[:, begin:end]
        hopeful = part + reach[:, k, None] * norms[begin:end, k] * _SLACK >= least[:, None]
        columns = np.flatnonzero(hopeful.any(axis=0))
        full = part[:, columns] + anchors[:, k * _LIST :] @ vectors[begin + columns, k * _LIST :].T
        i, j = np.nonzero(full >= least[:, None])
        found.append((i, by_need[begin + columns[j]], full[i, j].astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


class Wanted(NamedTuple):
    """Ranges of scores to fill, each for the anchor in row ``anchor`` of the block's visitors."""

    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray


def fill(index: Index, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, anchor_ids: np.ndarray, anchor_labels: np.ndarray,
         wanted: Wanted, most: int, same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each wanted range the ``most`` best vectors with a score in it: range, row in the block, score.

    Only vectors of the anchor's label count, or only those of other labels; ties go to the smaller id.
    """
    open_, out = np.arange(len(wanted.anchor)), []
    limit = np.linalg.norm(anchors, axis=1) * index.norms[:, 0].max(initial=0)
    top = np.full(len(anchors), -np.inf)
    np.maximum.at(top, wanted.anchor, wanted.high)
    threshold = np.minimum(limit, top)
    while len(open_):
        threshold = np.floor(threshold * _FALL)
        floor = np.full(len(anchors), np.inf)
        np.minimum.at(floor, wanted.anchor[open_], wanted.low[open_])
        visiting = np.flatnonzero(np.isfinite(floor))
        least = np.maximum(threshold, floor)
        i, j, score = pairs_from(index, anchors[visiting], least[visiting])
        i = visiting[i]
        right = ((labels[j] == anchor_labels[i]) == same_label) & (ids[j] != anchor_ids[i])
        i, j, score = i[right], j[right], score[right]
        place = (i << _SHIFT) - score
        order = np.lexsort((ids[j], place))
        place, j, score = place[order], j[order], score[order]
        begin = np.searchsorted(place, (wanted.anchor[open_] << _SHIFT) - wanted.high[open_])
        end = np.searchsorted(place, (wanted.anchor[open_] << _SHIFT) - np.maximum(wanted.low[open_], least[wanted.anchor[open_]].astype(np.int64)), "right")
        done = (end - begin >= most) | (least[wanted.anchor[open_]] <= wanted.low[open_])
        size = np.clip(end - begin, 0, most)[done]
        rows = np.repeat(begin[done] - np.cumsum(size) + size, size) + np.arange(size.sum())
        out.append((np.repeat(open_[done], size), j[rows], score[rows]))
        open_ = open_[~done]
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 3


def _search(rows: DataFrame, anchors: DataFrame, blocks: int, parts: int, most: int, same_label: bool) -> DataFrame:
    """``anchor_id, goal, vec_id, score``: per block, what fills each range in ``goals(goal, low, high)`` of an anchor."""
    def run(block: pa.Table, visitors: pa.Table) -> pa.Table:
        if not len(block) or not len(visitors):
            return pa.table({c: pa.array([], pa.int64()) for c in ("anchor_id", "goal", "vec_id", "score")})
        ids, first = np.unique(block.column("vec_id").to_numpy(), return_index=True)
        block = block.take(pa.array(first))
        labels, index = block.column("label").to_numpy(), build_index(matrix(block.column("vector"), np.float64))
        found = []
        for at in range(0, len(visitors), _TOGETHER):
            some = visitors.slice(at, _TOGETHER).combine_chunks()
            goals = some.column("goals").combine_chunks()
            goal, low, high = (goals.flatten().field(f).to_numpy() for f in ("goal", "low", "high"))
            anchor = np.repeat(np.arange(len(some)), goals.value_lengths().to_numpy())
            anchor_ids = some.column("anchor_id").to_numpy()
            k, j, score = fill(index, ids, labels, matrix(some.column("anchor_vector"), np.float64), anchor_ids, some.column("anchor_label").to_numpy(),
                               Wanted(anchor, low, high), most, same_label)
            found.append(pa.table({"anchor_id": anchor_ids[anchor[k]], "goal": goal[k], "vec_id": ids[j], "score": score}))
        return pa.concat_tables(found)

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    placed = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("part", every(parts))
    sent = anchors.withColumn("part", F.pmod(F.xxhash64("anchor_id"), F.lit(parts)).cast("int")).withColumn("block", every(blocks))
    found = placed.groupBy("block", "part").cogroup(sent.groupBy("block", "part")) \
        .applyInArrow(run, "anchor_id long, goal long, vec_id long, score long")
    best = Window.partitionBy("anchor_id", "goal").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
                   scale: int = 256, dims: int = 64) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` from ``vectors(vec_id, embedding, label)``.

    Scores are inner products after components are multiplied by ``scale`` and rounded down. An
    anchor's positives are the ``positives`` best other vectors of its label. For each of them the
    ``negatives`` best vectors of other labels whose score is ``least`` to ``most`` percent of the
    positive's are returned; ties go to the smaller vec_id. A positive with a negative score has no
    such range, so it has no rows.

    Rows with a null vec_id or label, or a vector that is null, has a null or non-finite component or
    not ``dims`` components, take no part. Of rows that repeat a vec_id, which should be copies, one
    counts. Other columns are not looked at. A component beyond 2^21 after scaling raises an error.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), is_anchor.alias("is_anchor"),
                          whole_numbers("embedding", scale, dims).alias("vector")).dropna(subset=["vec_id", "label", "vector"])
    rows = write_parquet(rows.withColumn("vector", checked("vector", _LARGEST)), run_folder(spark, "whole_vectors"))
    n, n_anchors = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    blocks, parts = max(_LEAST_BLOCKS, -(-n // _BLOCK)), max(1, -(-n_anchors // _VISITORS))
    anchors = rows.where("is_anchor").dropDuplicates(["vec_id"]).select(*[F.col(c).alias(f"anchor_{c.removeprefix('vec_')}") for c in ("vec_id", "label", "vector")])
    rows = rows.drop("is_anchor")
    everything = F.array(F.struct(F.lit(0).cast("long").alias("goal"), F.lit(0).cast("long").alias("low"), F.lit(1 << _SHIFT - 1).alias("high")))
    best = _search(rows, anchors.withColumn("goals", everything), blocks, parts, positives, True)
    best = write_parquet(best.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
                         run_folder(spark, "positives"))
    goal = F.struct(F.col("positive_id").alias("goal"), F.expr(f"({least} * positive_score + 99) div 100").alias("low"),
                    F.expr(f"{most} * positive_score div 100").alias("high"))
    goals = best.groupBy("anchor_id").agg(F.collect_list(goal).alias("goals"))
    found = _search(rows, anchors.join(goals, "anchor_id"), blocks, parts, negatives, False)
    return found.select("anchor_id", F.col("goal").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")) \
        .join(best, ["anchor_id", "positive_id"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
