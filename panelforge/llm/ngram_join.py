"""Near-copies by the Jaccard similarity of their 5-word shingles: a prefix-tree join.

The join compares sets of shingle hashes, all in one global order. Equal sets are merged first, so
exact copies, however many, are one set. Then:

1. *Subtrees.* The order is cut into 32 ranges. Within a range each set is a path in a prefix tree,
   and sets whose paths share their first two shingles fall into one subtree, the unit that Spark
   distributes. Two sets at the threshold share such a start in one range with a chance of 0.64,
   so all 32 miss them with a chance of about 1e-14, far below that of a colliding hash. Sets of
   a few shingles leave most ranges empty; they meet by single shingles instead, so many of their
   first ones that any linked set has one of them. Subtrees that hold the same sets are joined once.
2. *Traversal.* A task stores the full sets of its subtree in one prefix tree and walks it once for
   all of them together: overlaps with a shared path are computed once, and a set leaves the walk
   as soon as the remaining lengths can't lift its overlap to the threshold.
3. *Components.* Each subtree returns only links that hold its groups together, at most one per set.

A large subtree is cut into blocks, each a task of its own. As every subtree is cut differently, the
links within blocks join nearly all near-copies. Only sets outside the largest group of their
subtree must then still meet the other blocks, so a group of near-copies costs work by its size, not
its square. Many texts that share a subtree but aren't alike must all still meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from panelforge.llm.components import components
from panelforge.llm.words import SPACED_LOWER, mix, ngram_sets, pieces, split_words
from panelforge.session import run_folder
from panelforge.sources.snapshots import write_parquet

SHINGLE_WORDS = 5
RANGES = 32
#: Sets of up to so many shingles also meet by single shingles.
SHORT = 20
#: Sets of a block, and shingles in them, which bound a task's memory.
BLOCK, BLOCK_SHINGLES = 1000, 2_000_000
#: Bytes of the table that tells which set holds which shingle, for the sets that walk together.
_TABLE_BYTES = 32 << 20
#: Keeps the keys of single shingles apart from those of two.
_BY_ONE = 0x6A09E667F3BCC909


def _paths(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set's subtrees, of which linked sets share one."""
    few = len(grams) - -(-percent * len(grams) // 100) + 1 if 0 < len(grams) <= SHORT else 0
    single = mix(grams[:few] ^ np.uint64(_BY_ONE))
    return single if 100 * len(grams) <= percent * SHORT else np.concatenate((single, _starts(grams)))


def _starts(grams: np.ndarray) -> np.ndarray:
    """For each range of the global order that isn't empty, a key of the set's first two shingles in it."""
    bounds = np.searchsorted(grams, np.arange(RANGES, dtype=np.uint64) << np.uint64(59))
    sizes = np.diff(np.append(bounds, len(grams)))
    firsts = bounds[sizes > 0]
    second = np.where(sizes[sizes > 0] > 1, grams[np.minimum(firsts + 1, len(grams) - 1)], np.uint64(0))
    return mix(grams[firsts] * np.uint64(3) + second)


def _describe(percent: int):
    """Size, checksums and subtrees of each text's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in pieces(batch, "text"):
                sizes, sums, checks, paths = [], [], [], []
                for grams in ngram_sets(split_words(texts, SPACED_LOWER), SHINGLE_WORDS):
                    sizes.append(len(grams))
                    sums.append(grams.sum(dtype=np.uint64))
                    checks.append(mix(grams).sum(dtype=np.uint64))
                    paths.append(_paths(grams, percent).view(np.int64))
                offsets = np.cumsum([0] + [len(p) for p in paths], dtype=np.int32)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows.column("doc_id"), "n_shingles": np.array(sizes, np.int64),
                    "set_sum": np.array(sums, np.uint64).view(np.int64), "set_check": np.array(checks, np.uint64).view(np.int64),
                    "paths": pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(paths)))})

    return run


def walk_tree(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each sorted set, the number of the first one in its group.

    Sets are in one group if links join them: ``100 * shared >= percent * (size of the union)``.
    """
    n = len(sets)
    group = np.arange(n)
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    vocabulary, flat = np.unique(np.concatenate(sets), return_inverse=True)
    coded = np.split(flat.astype(">u4"), ends[:-1])
    order = sorted(range(n), key=lambda i: coded[i].tobytes())
    coded = [coded[i].astype(np.int64) for i in order]
    shared = [0] + [_common(a, b) for a, b in zip(coded, coded[1:], strict=False)] + [0]
    at_once = max(1, _TABLE_BYTES // len(vocabulary))
    longest = sizes.max()
    for begin in range(0, n, at_once):
        walkers = np.arange(begin, min(n, begin + at_once))
        holds = np.zeros((len(vocabulary), len(walkers)), np.uint8)
        for k, i in enumerate(walkers):
            holds[flat[ends[i] - sizes[i] : ends[i]], k] = 1
        # Branching points of the current path: depth and each walker's overlap down to it.
        path, closed = [(0, np.zeros(len(walkers), np.int64))], None
        for k, i in enumerate(order):
            while path[-1][0] > shared[k]:
                path.pop()
            if closed is not None and shared[k] >= closed:
                continue
            closed = None
            depth, overlap = path[-1]
            branch = shared[k + 1]
            if branch > depth:
                overlap = overlap + holds[coded[k][depth:branch]].sum(0, dtype=np.int64)
                depth = branch
                path.append((depth, overlap))
                # The size below the branch that suits each walker best: all that is left of both is shared.
                best = np.minimum(longest, sizes[walkers] - overlap + depth)
                if not _can_reach(overlap, best - depth, best, sizes[walkers], percent).any():
                    closed = depth
                    continue
            alive = np.flatnonzero(_can_reach(overlap, sizes[i] - depth, sizes[i], sizes[walkers], percent))
            overlap = overlap[alive]
            step = 32
            while len(alive) and depth < sizes[i]:
                part = holds[coded[k][depth : depth + step]]
                overlap = overlap + (part if len(alive) == len(walkers) else part[:, alive]).sum(0, dtype=np.int64)
                depth = min(depth + step, sizes[i])
                step *= 2
                stay = _can_reach(overlap, sizes[i] - depth, sizes[i], sizes[walkers[alive]], percent)
                alive, overlap = alive[stay], overlap[stay]
            if len(alive):
                joined = np.unique(group[np.append(walkers[alive], i)])
                if len(joined) > 1:
                    group[np.isin(group, joined)] = joined[0]
    return group


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many first elements two arrays share."""
    n = min(len(a), len(b))
    differ = a[:n] != b[:n]
    return int(differ.argmax()) if differ.any() else n


def _can_reach(overlap: np.ndarray, left: int | np.ndarray, size: int | np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether ``left`` more shared shingles at most can still lift an overlap to the threshold."""
    most = np.minimum(overlap + left, sizes)
    return (100 + percent) * most >= percent * (size + sizes)


def _joined(percent: int):
    """Turn rows of whole subtrees, one after another, into links (high, low)."""

    def links(held: list[tuple[int, bytes]]) -> pa.RecordBatch:
        ids = np.array([i for i, _ in held])
        sets = list(ngram_sets(split_words([t for _, t in held], SPACED_LOWER), SHINGLE_WORDS))
        order = np.argsort(ids)
        group = walk_tree([sets[i] for i in order], percent)
        ids = ids[order]
        moved = group != np.arange(len(group))
        return pa.RecordBatch.from_pydict({"high": ids[moved], "low": ids[group[moved]]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subtree, held = None, []
        for batch in batches:
            keys = zip(batch.column("path").to_pylist(), batch.column("block").to_pylist(), strict=True)
            rows = zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), strict=True)
            for key, row in zip(keys, rows, strict=True):
                if key != subtree and held:
                    yield links(held)
                    held = []
                subtree = key
                held.append(row)
        if held:
            yield links(held)

    return run


def _links(docs: DataFrame, placed: DataFrame, percent: int) -> DataFrame:
    """Links ``high, low`` among documents that ``placed(doc_id, path, block)`` puts into one block."""
    tasks = docs.join(placed, "doc_id") \
        .repartition("path", "block").sortWithinPartitions("path", "block")
    return tasks.mapInArrow(_joined(percent), "high long, low long").where("high > low").distinct()


def _across_blocks(members: DataFrame, found: DataFrame) -> DataFrame:
    """Blocks ``doc_id, path, block`` in which all members of a subtree meet that ``found`` doesn't join yet.

    Members outside the subtree's largest component are cut into blocks again, and each of these
    meets each block of all members.
    """
    held = members.join(found, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "path", "parts", F.coalesce("component", "doc_id").alias("component"))
    rest = held.groupBy("path", "component").agg(F.count("*").alias("n")).groupBy("path").agg(
        F.max(F.struct("n", "component")).alias("largest"), F.sum("n").alias("members")).where("largest.n < members")
    held = held.join(rest, "path").withColumn(
        "rest_parts", F.ceil(F.col("parts") * (F.col("members") - F.col("largest.n")) / F.col("members")).cast("int"))
    part = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    pairs = held.select("doc_id", "path", every("rest_parts").alias("a"), part("parts").alias("b")).unionByName(
        held.where("component <> largest.component").select("doc_id", "path", part("rest_parts").alias("a"), every("parts").alias("b")))
    return pairs.distinct().select("doc_id", "path", F.concat_ws(" ", "a", "b").alias("block"))


def near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs(doc_id, text)``.

    Documents link when ``100 * shared shingles >= percent * shingles of either``, with a ``percent``
    of 80 or more; the component is the least doc_id that links reach. Words are runs of characters
    other than ASCII white space, with A-Z in lower case. Fewer than five words are one shingle. A
    text without words, or a null one, has none and links with nothing. A row without a doc_id links
    with nothing either and has no component. Repeated rows are kept; rows with one doc_id and
    different texts share a component. Other columns are not looked at.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must be from 80 to 100")
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    sets = write_parquet(docs.mapInArrow(
        _describe(percent), "doc_id long, n_shingles long, set_sum long, set_check long, paths array<long>"),
        run_folder(spark, "shingle_sets"))
    same = ["n_shingles", "set_sum", "set_check"]
    full = sets.where("n_shingles > 0 and doc_id is not null")
    first = full.groupBy(*same).agg(F.min("doc_id").alias("first_id"))

    starts = full.join(first.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi") \
        .select("doc_id", "n_shingles", F.explode("paths").alias("path")).groupBy("doc_id", "path").agg(F.sum("n_shingles").alias("size"))
    subtrees = starts.groupBy("path").agg(
        F.count("*").alias("members"), F.sum("size").alias("size"), F.bit_xor(F.xxhash64("doc_id")).alias("content"), F.min("doc_id").alias("least")) \
        .where("members > 1").groupBy("members", "content", "least").agg(F.min("path").alias("path"), F.max("size").alias("size"))
    parts = F.ceil(F.greatest(F.col("members") / BLOCK, F.col("size") / BLOCK_SHINGLES)).cast("int")
    members = write_parquet(starts.drop("size").join(subtrees.select("path", parts.alias("parts")), "path"), run_folder(spark, "subtrees"))
    links = _links(docs, members.select(
        "doc_id", "path", F.pmod(F.xxhash64("doc_id", "path"), F.col("parts")).cast("string").alias("block")).hint("shuffle_hash"), percent)

    found = components(links)
    split = members.where("parts > 1")
    if not split.isEmpty():
        known = found.where("node > component").select(F.col("node").alias("high"), F.col("component").alias("low"))
        # Written, so that Spark knows the size and moves all texts again only if these rows are many.
        left = write_parquet(_across_blocks(split, found), run_folder(spark, "across_blocks"))
        found = components(known.unionByName(_links(docs, left, percent)))
    members = first.join(found, F.col("first_id") == F.col("node"), "left") \
        .select(*same, F.coalesce("component", "first_id").alias("component_id"))
    return sets.select("doc_id", *same).join(members, same, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def keep_one(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row of each group of near-copies: the one with the least doc_id, all columns as they are.

    Rows without a doc_id are kept. Rows that repeat a doc_id are one document; one of them stays.
    """
    lead = near_copies(docs, percent).where("doc_id <> component_id").select("doc_id").distinct()
    known = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).join(lead, "doc_id", "left_anti")
    return known.select(docs.columns).unionByName(docs.where("doc_id is null"))
