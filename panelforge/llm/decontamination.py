"""Verbatim benchmark passages in training documents, found with suffix arrays.

Each task turns its documents, a few megabytes at a time, into a shard: one byte string and the
sorted list of the places where a benchmark passage can begin (a suffix array that leaves out
places whose first bytes no passage has). Every window of every benchmark item is then a binary
search in that array, which gives all places where it occurs. Windows that touch join into one
hit. A second suffix array, over the benchmark, then tells how many words of a hit one item has in a
row. Documents never move between tasks.

Benchmark items are read in blocks of ``BLOCK_BYTES`` of text. The findings of each block are written
with the documents before the next is read, so neither the driver nor a task ever holds more than one block.
A benchmark below that size, the usual case, takes one pass and no writing.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from panelforge.llm.words import PLAIN_LOWER, pieces
from panelforge.session import run_folder
from panelforge.sources.snapshots import write_parquet

WINDOW_WORDS = 10
BLOCK_BYTES = 4 << 20

#: The columns that a search adds.
FOUND = ("n_words", "hits", "longest", "items")

_HEAD = 16


class Window(NamedTuple):
    text: bytes
    n_words: int
    items: tuple[int, ...]


def _plain(text: bytes) -> bytes:
    """The words of a text, each followed by one blank."""
    words = text.translate(PLAIN_LOWER).split()
    return b" ".join(words) + b" " if words else b""


def windows_of(items: list[tuple[int, str | None]]) -> list[Window]:
    """The distinct windows of some items; an item of fewer words, but not none, is one window."""
    found: dict[tuple[bytes, int], set[int]] = {}
    for item_id, text in items:
        words = _plain((text or "").encode()).split()
        for i in range(max(1, len(words) - WINDOW_WORDS + 1) if words else 0):
            part = words[i : i + WINDOW_WORDS]
            found.setdefault((b" ".join(part) + b" ", len(part)), set()).add(item_id)
    return [Window(text, n, tuple(sorted(ids))) for (text, n), ids in sorted(found.items())]


class ItemSuffixes:
    """The text of some benchmark items, each ended by a line break, and the places of its words in suffix order."""

    def __init__(self, items: list[tuple[int, str | None]]):
        words = [w for _, text in items for w in (*(_plain((text or "").encode()).split()), b"")]
        code = {w: i for i, w in enumerate(sorted(set(words)))}
        parts = [w + b" " if w else b"\n" for w in words]
        self.text = b"".join(parts)
        starts = np.cumsum([0] + [len(p) for p in parts])[:-1]
        order = suffix_order(np.array([code[w] for w in words], np.int64))
        self.places = starts[order]

    def has(self, part: bytes) -> bool:
        """Whether an item has these words, each followed by a blank, in a row."""
        at = bisect_left(self.places, part, key=lambda place: self.text[place : place + len(part)])
        return at < len(self.places) and self.text.startswith(part, self.places[at])

    def longest_match(self, hit: bytes) -> int:
        """The most words in a row of ``hit`` that one item has in a row too."""
        edges = [0, *(np.flatnonzero(np.frombuffer(hit, np.uint8) == 32) + 1).tolist()]
        first = longest = 0
        while first + longest + 1 < len(edges):
            if self.has(hit[edges[first] : edges[first + longest + 1]]):
                longest += 1
            else:
                first += 1
        return longest


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """The places of a sequence, ordered by all that follows: each pass doubles the length that is compared."""
    n, step = len(codes), 1
    _, rank = np.unique(codes, return_inverse=True)
    while step < n and rank.max() < n - 1:
        after = np.zeros(n, np.int64)
        after[:-step] = rank[step:] + 1
        _, rank = np.unique(rank * (n + 1) + after, return_inverse=True)
        step *= 2
    return np.argsort(rank, kind="stable")


def _heads(raw: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The first 16 bytes from each place, as one number."""
    eights = np.ndarray((len(raw) - 7,), "<u8", raw, strides=(1,))
    return eights[places] * np.uint64(0x9E3779B97F4A7C15) ^ eights[places + 8]


class Shard:
    """Documents as one string, each ended by a line break, with the places where words begin."""

    def __init__(self, texts: list[bytes]):
        plain = [_plain(t) for t in texts]
        self.text = b"\n".join(plain) + b"\n" + b" " * _HEAD
        raw = np.frombuffer(self.text, np.uint8)
        gap = raw <= 32
        self.starts = np.flatnonzero(~gap & np.concatenate(([True], gap[:-1])))
        begins = np.cumsum([0] + [len(t) + 1 for t in plain])
        self.first = np.searchsorted(self.starts, begins)
        self.heads = _heads(raw, self.starts)

    def part(self, first: int, end: int) -> bytes:
        """The words from number ``first`` to ``end`` of one document, each followed by a blank."""
        return self.text[self.starts[first] : self.text.index(b" ", self.starts[end - 1]) + 1]

    def occurrences(self, windows: list[Window]) -> Iterator[tuple[Window, np.ndarray]]:
        """Each window that occurs, and the numbers of the words at which it does."""
        long = [w for w in windows if len(w.text) >= _HEAD]
        joined = np.frombuffer(b"".join(w.text[:_HEAD] for w in long) + b" " * _HEAD, np.uint8)
        wanted = np.unique(_heads(joined, np.arange(len(long)) * _HEAD))
        near = wanted[np.minimum(np.searchsorted(wanted, self.heads), len(wanted) - 1)] == self.heads if len(wanted) else np.zeros(len(self.heads), bool)
        if short := {w.text[: w.text.index(b" ") + 1] for w in windows if len(w.text) < _HEAD}:
            ends = np.append(self.starts[1:], len(self.text))
            near |= np.fromiter((self.text[a:b].rstrip(b"\n ") + b" " in short for a, b in zip(self.starts, ends, strict=True)), bool, len(ends))
        words = np.flatnonzero(near)
        depth = max((len(w.text) for w in windows), default=0)
        suffixes = sorted((self.text[a : a + depth], k) for a, k in zip(self.starts[words].tolist(), words.tolist(), strict=True))
        if suffixes:
            texts = [s for s, _ in suffixes]
            for window in windows:
                low = bisect_left(texts, window.text)
                high = bisect_right(texts, window.text + b"\xff", low)
                if high > low:
                    yield window, np.array([k for _, k in suffixes[low:high]])


def _search(block: list[tuple[int, str | None]]):
    """Add what these benchmark items hit to each document's columns ``hits``, ``longest`` and ``items``."""
    windows, suffixes = windows_of(block), ItemSuffixes(block)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in pieces(batch, "text"):
                shard = Shard(texts)
                hit = np.zeros(len(shard.starts) + 1, bool)
                items: dict[int, set[int]] = {}
                for window, words in shard.occurrences(windows):
                    for shift in range(window.n_words):
                        hit[words + shift] = True
                    for doc in np.unique(np.searchsorted(shard.first, words, "right") - 1).tolist():
                        items.setdefault(doc, set()).update(window.items)
                n_words = np.diff(shard.first)
                hits, longest, names = (rows.column(c).to_pylist() for c in ("hits", "longest", "items"))
                for doc in items:
                    a, b = shard.first[doc], shard.first[doc + 1]
                    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit[a:b].view(np.int8), [0]))))
                    spans = edges.reshape(-1, 2).tolist()
                    longest[doc] = max(longest[doc], *(suffixes.longest_match(shard.part(a + i, a + j)) for i, j in spans))
                    hits[doc] = _merged(hits[doc], spans)
                    names[doc] = sorted({*names[doc], *items[doc]})
                columns = {c: rows.column(c) for c in rows.schema.names} | {
                    "n_words": pa.array(n_words, pa.int64()), "hits": pa.array(hits, pa.list_(pa.list_(pa.int64()))),
                    "longest": pa.array(longest, pa.int64()),
                    "items": pa.array(names, pa.list_(pa.int64()))}
                yield pa.RecordBatch.from_pydict(columns)

    return run


def _merged(known: list[list[int]], new: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for a, b in sorted(known + new):
        if out and a <= out[-1][1]:
            out[-1][1] = max(b, out[-1][1])
        else:
            out.append([a, b])
    return out


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str | None]]]:
    """The items, a block at a time; at least one block, though it may be empty."""
    block, held, given = [], 0, False
    for row in benchmark.where("item_id is not null").select("item_id", "text").toLocalIterator():
        block.append((row.item_id, row.text))
        held += len(row.text or "")
        if held >= BLOCK_BYTES:
            yield block
            block, held, given = [], 0, True
    if block or not given:
        yield block


def find_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``n_words``, ``hits``, ``longest`` and ``items`` to each row of ``docs``, by its text.

    ``hits`` lists the matches as word numbers [from, to), ``longest`` is the length in words of the longest
    passage that is in one item word for word, and ``items`` are the sorted ids of the items with a window in the text. A window is 10 consecutive words of an item; a shorter item, if it
    has a word, is one window. Words are runs of digits, letters A-Z in either case and non-ASCII
    characters. Matches that touch are one. A null text has no words. Items without an id are left
    out; rows with the same item_id are one item. Columns of ``docs`` with these names are replaced.
    """
    state = docs.drop(*FOUND).withColumns({
        "n_words": F.lit(0).cast("long"), "hits": F.array().cast("array<array<long>>"), "longest": F.lit(0).cast("long"),
        "items": F.array().cast("array<long>")})
    schema = state.schema
    for number, block in enumerate(_blocks(benchmark)):
        if number:
            state = write_parquet(state, run_folder(docs.sparkSession, "benchmark_blocks"))
        state = state.mapInArrow(_search(block), schema)
    return state


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """What ``find_benchmark`` found, as counts and a checksum for each row of ``docs``.

    ``items_sha256`` is the checksum of the items' ids, sorted as strings and joined by commas;
    ``longest_match`` is the length in words of the longest passage that one item has too.
    """
    lengths = F.transform("hits", lambda h: h[1] - h[0])
    n_hit = F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b)
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return find_benchmark(docs.select("doc_id", "text"), benchmark).select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
        F.col("longest").alias("longest_match"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any benchmark window, all columns as they are."""
    found = find_benchmark(docs.withColumns({f"_own_{c}": F.col(c) for c in docs.columns if c in FOUND}), benchmark)
    back = [F.col(f"_own_{c}" if f"_own_{c}" in found.columns else c).alias(c) for c in docs.columns]
    return found.where(F.size("hits") == 0).select(*back)
