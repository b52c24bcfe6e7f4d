"""Passages that repeat across documents, exactly or nearly, found with compact windows.

Every 5-word shingle of a text has a random hash. In the Cartesian tree over these hashes the
shingle with the least one is the root of the stretch that it rules: all subsequences that contain
it and stay in the stretch have the same min-hash. Such a compact window stands for all of them,
and only those of at least 50 words count, about 2n / 50 for n words. Two hashes give two sets of
windows; where a window of one and a window of the other share 50 words, both min-hashes together
are the signature of all passages there. Passages that share a signature are candidates.

Both min-hashes of two near-copies agree less often the more they differ: with one changed word in the
middle of 50, they do with a chance of 0.65. So there are six independent pairs of hashes, and passages
that share a signature of any pair are candidates, with a chance of 0.998 in this case.

The first document with a signature is compared with each other one, so work grows with the number
of copies, not its square. The words of both sides decide what really repeats. Where a signature comes
from a common phrase, the first document can lack the rest of a passage that others share, and what is
nearly a copy of the first document can be nearer still to another one. So each window that the first
document doesn't have word for word is looked at once more, without that document. Where it lacks the
passage, the shingles that it does have come last in the order of hashes: what is left decides which
documents meet. A hash of every 50 words also brings equal ones together, whatever else they share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from panelforge.llm.words import SPACED_LOWER, Words, hash_ngrams, hash_words, mix, pieces, split_words
from panelforge.session import run_folder
from panelforge.sources.snapshots import write_parquet

SHINGLE_WORDS = 5
PASSAGE_WORDS = 50
PASSAGE_COLUMNS = ["doc_id", "first_word", "end_word", "other_id", "other_first_word", "other_end_word"]
_SPAN = PASSAGE_WORDS - SHINGLE_WORDS + 1
#: Shingles without a match that a near-copy may have between matching ones: two changed words.
_GAP = 2 * SHINGLE_WORDS
#: How far a match may lie from where the others of its passage say, nearest places first.
_SHIFTS = np.array(sorted(range(-_GAP, _GAP + 1), key=abs))

#: Independent pairs of hashes, by their seeds.
_PAIRS = [(0x51ED270B, 0x2545F491), (0x9E3779B1, 0x85EBCA77), (0xC2B2AE3D, 0x27D4EB2F),
          (0x165667B1, 0xD6E8FEB8), (0xCC9E2D51, 0x1B873593), (0xE6546B64, 0x7FEB352D)]

#: Shingles compared on either side of the windows that two documents share, as a common passage can
#: go on where another document comes first.
_MARGIN = 2 * _SPAN


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest (``pick``) of each ``size`` values in a row."""
    step = 1
    while 2 * step <= size:
        values = pick(values[:-step], values[step:])
        step *= 2
    return pick(values[: len(values) - size + step], values[size - step :])


def compact_windows(hashes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``root, first, end`` of the Cartesian tree's nodes that rule ``least`` places or more.

    A hash of 0 belongs to no stretch. Nodes are in order of their roots. Both bounds come from a
    binary descent over minima of power-of-two stretches, for all nodes at once.
    """
    n = len(hashes)
    if n < least:
        return (np.zeros(0, np.int64),) * 3
    # Only the least hash of some ``least`` places in a row can rule so many.
    minimum = np.pad(_sliding(hashes, least, np.minimum), least - 1)
    roots = np.flatnonzero((hashes > 0) & (_sliding(minimum, least, np.maximum) == hashes))
    minima = [hashes]
    while (1 << len(minima)) <= n:
        half = 1 << (len(minima) - 1)
        minima.append(np.minimum(minima[-1][:-half], minima[-1][half:]))
    first, end = roots.copy(), roots + 1
    for k in range(len(minima) - 1, -1, -1):
        size, table = 1 << k, minima[k]
        fits = end + size <= n
        fits[fits] = table[end[fits]] > hashes[roots[fits]]
        end[fits] += size
        fits = first >= size
        fits[fits] = table[first[fits] - size] >= hashes[roots[fits]]
        first[fits] -= size
    wide = end - first >= least
    return roots[wide], first[wide], end[wide]


def signatures(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``signature, text number, first shingle, end shingle`` for passages of all texts of a piece."""
    grams = hash_ngrams(hash_words(words), SHINGLE_WORDS)
    crossing = np.zeros(len(grams) + SHINGLE_WORDS, bool)
    for back in range(1, SHINGLE_WORDS):
        crossing[np.maximum(words.first[1:] - back, 0)] = True
    crossing = crossing[: len(grams)]
    signature, begin, stop = (np.concatenate(x) for x in zip(*(_paired(grams, crossing, seeds) for seeds in _PAIRS), strict=True))
    text = np.searchsorted(words.first, begin, "right") - 1
    return signature, text, begin - words.first[text], stop - words.first[text]


def _paired(grams: np.ndarray, outside: np.ndarray, seeds: tuple[int, int],
            last: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``signature, first, end`` where windows of two hashes share a passage; shingles in ``last`` have the greatest hashes."""
    sides = []
    for seed in seeds:
        hashes = mix(grams ^ np.uint64(seed)) | np.uint64(1)
        if last is not None:
            hashes = (hashes >> np.uint64(1)) | (last.astype(np.uint64) << np.uint64(63)) | np.uint64(1)
        hashes[outside] = 0
        sides.append((hashes, *compact_windows(hashes, _SPAN)))
    (hashes, roots, first, end), (others, other_roots, other_first, other_end) = sides
    # Nodes nest or lie apart; the pairs that share a passage are few for each root, and near it.
    low = np.searchsorted(other_roots, roots - _SPAN + 1)
    count = np.searchsorted(other_roots, roots + _SPAN) - low
    a = np.repeat(np.arange(len(roots)), count)
    b = np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
    begin, stop = np.maximum(first[a], other_first[b]), np.minimum(end[a], other_end[b])
    inside = (begin <= np.minimum(roots[a], other_roots[b])) & (stop > np.maximum(roots[a], other_roots[b])) & (stop - begin >= _SPAN)
    a, b = a[inside], b[inside]
    return mix(hashes[roots[a]] * np.uint64(3) + others[other_roots[b]]), begin[inside], stop[inside]


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in pieces(batch, "text"):
            signature, text, first, end = signatures(split_words(texts, SPACED_LOWER))
            yield pa.RecordBatch.from_pydict({
                "signature": signature.view(np.int64), "doc_id": rows.column("doc_id").take(pa.array(text)),
                "first": first.astype(np.int32), "end": end.astype(np.int32)})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by its words from shingle ``first`` to shingle ``end``."""
    for batch in batches:
        first, end = batch.column("first").to_pylist(), batch.column("end").to_pylist()
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        cut = [b" ".join(t.translate(SPACED_LOWER).split()[a : b + SHINGLE_WORDS - 1]) for t, a, b in zip(texts, first, end, strict=True)]
        yield batch.drop_columns(["text"]).append_column("text", pa.array(cut, pa.binary()).cast(pa.string()))


def _dense_runs(hits: np.ndarray) -> Iterator[np.ndarray]:
    """Cut the places of matching shingles into runs that are long enough and match in 8 of 9 places."""
    runs = np.split(hits, np.flatnonzero(np.diff(hits) > _GAP) + 1)
    while runs:
        run = runs.pop()
        if not len(run) or (span := run[-1] - run[0] + 1) < _SPAN:
            continue
        if 9 * len(run) >= 8 * span:
            yield run
        else:
            widest = int(np.diff(run).argmax()) + 1
            runs += [run[:widest], run[widest:]]


def common_passages(text: np.ndarray, other: np.ndarray) -> list[tuple[int, int, int, int]]:
    """``first, end, other_first, other_end`` in shingles of the passages of one text that the other has.

    Both are shingle hashes in text order. Matching shingles join over gaps of two changed words. A
    passage counts if it is long enough and 8 of its 9 shingles match, a similarity of 0.8; one
    with fewer matches is cut at its widest gap, and its parts are looked at in turn. The matches
    must lie together in the other text too: all within two words' changes of one distance to it.
    """
    if len(text) >= _SPAN and len(begin := np.flatnonzero(other[: max(0, len(other) - len(text) + 1)] == text[0])) \
            and (text == other[begin[0] : begin[0] + len(text)]).all():
        return [(0, len(text), int(begin[0]), int(begin[0]) + len(text))]
    order = np.argsort(other, kind="stable")
    in_order = other[order]
    at = np.minimum(np.searchsorted(in_order, text), len(other) - 1)
    hits = np.flatnonzero(in_order[at] == text)
    out = []
    for run in _dense_runs(hits):
        # Each shingle votes for its distance to its first and its last place in the other text.
        last = order[np.searchsorted(in_order, text[run], "right") - 1]
        votes = np.stack((order[at[run]], last)) - run
        distances, counts = np.unique(votes, return_counts=True)
        left = np.ones(len(run), bool)
        for distance in distances[np.argsort(-counts, kind="stable")]:
            if not left.any():
                break
            if not (asked := run[left & (votes == distance).any(axis=0)]).size:
                continue
            # Only a passage that holds one of these can add anything.
            places = run[np.searchsorted(asked, run + _SPAN) > np.searchsorted(asked, run - _SPAN)]
            if len(places) < 8 * _SPAN // 9:
                continue
            there = np.clip(places + distance, 0, len(other) - 1)
            lost = np.flatnonzero(other[there] != text[places])
            moved = np.clip(places[lost, None] + (distance + _SHIFTS), 0, len(other) - 1)
            same = other[moved] == text[places[lost], None]
            there[lost] = np.where(same.any(axis=1), moved[np.arange(len(lost)), same.argmax(axis=1)], -1)
            for part in _dense_runs(places[there >= 0]):
                found = there[np.searchsorted(places, part)]
                out.append((int(part[0]), int(part[-1]) + 1, int(found.min()), int(found.max()) + 1))
                left[(run >= part[0]) & (run <= part[-1])] = False
    return out


def _shingles(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The shingle hashes of each text, in order."""
    words = split_words(texts)
    grams = hash_ngrams(hash_words(words), SHINGLE_WORDS)
    return (grams[a : max(a, b - SHINGLE_WORDS + 1)] for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True))


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages of each pair of texts, and (without ``other_id``) windows that the other text doesn't have word for word.

    Where it doesn't nearly have them either, ``seen`` lists the window's shingles that it has.
    """
    for batch in batches:
        for rows, texts in pieces(batch, "text"):
            others = [t or b"" for t in rows.column("other_text").cast(pa.binary()).to_pylist()]
            windows = rows.column("windows")
            bounds = np.append(0, np.cumsum(windows.value_lengths().to_numpy()))
            firsts, ends = (windows.flatten().field(f).to_numpy() for f in ("first", "end"))
            out, kept = [], ["doc_id", "other_id", "first", "other_first"]
            for k, (row, text, other) in enumerate(zip(rows.select(kept).to_pylist(), _shingles(texts), _shingles(others), strict=True)):
                alike, equal = np.zeros(len(text) + 1, np.int64), np.zeros(len(text) + 1, np.int64)
                for a, b, c, d in common_passages(text, other) if len(text) and len(other) else ():
                    alike[a + 1 : b + 1] = 1
                    if np.array_equal(text[a:b], other[c:d]):
                        equal[a + 1 : b + 1] = 1
                    out.append((row["doc_id"], row["first"] + a, row["first"] + b + SHINGLE_WORDS - 1,
                                row["other_id"], row["other_first"] + c, row["other_first"] + d + SHINGLE_WORDS - 1, None))
                window = slice(bounds[k], bounds[k + 1])
                for a, b in _uncovered(np.cumsum(equal), firsts[window] - row["first"], ends[window] - row["first"]):
                    seen = None if alike[a + 1 : b + 1].all() else np.flatnonzero(np.isin(text[a:b], other)) + row["first"] + a
                    out.append((row["doc_id"], row["first"] + a, row["first"] + b + SHINGLE_WORDS - 1, None, None, None, seen))
            if out:
                *places, seen = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in places), pa.array(seen, pa.list_(pa.int32()))], [*PASSAGE_COLUMNS, "seen"])


def _uncovered(covered: np.ndarray, first: np.ndarray, end: np.ndarray) -> list[tuple[int, int]]:
    """The windows that aren't covered whole, joined where they overlap; ``covered`` counts covered places so far."""
    end = np.minimum(end, len(covered) - 1)
    missed = covered[end] - covered[first] < end - first
    order = np.argsort(first[missed], kind="stable")
    first, end = first[missed][order], np.maximum.accumulate(end[missed][order])
    new = np.flatnonzero(np.append(True, first[1:] > end[:-1])) if len(first) else np.zeros(0, np.int64)
    return list(zip(first[new].tolist(), end[np.append(new[1:], len(end)) - 1].tolist(), strict=True)) if len(first) else []


def _sign_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signatures for passages inside the given windows of each text; see the end of the module's description."""
    for batch in batches:
        for rows, texts in pieces(batch, "text"):
            words = split_words(texts, SPACED_LOWER)
            hashes = hash_words(words)
            grams = hash_ngrams(hashes, SHINGLE_WORDS)
            asked, lacking, seen = (np.zeros(len(grams), bool) for _ in range(3))
            fifties = hash_ngrams(hashes, PASSAGE_WORDS)
            whole = np.zeros(len(fifties) + 1, np.int64)
            for begin, windows in zip(words.first[:-1].tolist(), rows.column("windows").to_pylist(), strict=True):
                for window in windows:
                    first, end = begin + window["first_word"], begin + window["end_word"]
                    asked[first : end - SHINGLE_WORDS + 1] = True
                    if window["seen"] is not None:
                        lacking[first : end - SHINGLE_WORDS + 1] = True
                        seen[begin + np.array(window["seen"], np.int64)] = True
                        if end - first >= PASSAGE_WORDS:
                            whole[first] += 1
                            whole[end - PASSAGE_WORDS + 1] -= 1
            at = np.flatnonzero(np.cumsum(whole)[:-1])
            signature, begin, stop = (np.concatenate(x) for x in zip(
                (fifties[at], at, at + _SPAN), _inside(grams, asked), _inside(grams, lacking, seen), strict=True))
            text = np.searchsorted(words.first, begin, "right") - 1
            yield pa.RecordBatch.from_pydict({
                "signature": signature.view(np.int64), "doc_id": rows.column("doc_id").take(pa.array(text)),
                "first": (begin - words.first[text]).astype(np.int32), "end": (stop - words.first[text]).astype(np.int32)})


def _inside(grams: np.ndarray, asked: np.ndarray, last: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``signature, first, end`` of passages in the stretches of ``asked`` shingles."""
    # One more shingle after each stretch keeps it apart from the next.
    at = np.flatnonzero(asked | np.append(False, asked[:-1])) if asked.any() else np.zeros(0, np.int64)
    found = (_paired(grams[at], ~asked[at], seeds, None if last is None else last[at]) for seeds in _PAIRS)
    signature, begin, stop = (np.concatenate(x) for x in zip(*found, strict=True))
    return signature, at[begin], at[stop - 1] + 1


def _compared(docs: DataFrame, signed: DataFrame) -> DataFrame:
    """Compare the texts that share a signature with the first one that has it; see :func:`_verify`."""
    group = Window.partitionBy("signature")
    in_order = group.orderBy("doc_id", "first", "end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    led = signed.select("*", *(F.first(c).over(in_order).alias(f"lead_{c}") for c in ("doc_id", "first", "end"))).where("doc_id > lead_doc_id")
    # What the first document lacks matters only if there are more than two.
    window = F.when(F.col("more"), F.struct("first", "end"))
    pairs = write_parquet(
        led.withColumn("more", F.min("doc_id").over(group) < F.max("doc_id").over(group)).groupBy("doc_id", F.col("lead_doc_id").alias("other_id")).agg(
            F.greatest(F.min("first") - _MARGIN, F.lit(0)).alias("first"), (F.max("end") + _MARGIN).alias("end"),
            F.greatest(F.min("lead_first") - _MARGIN, F.lit(0)).alias("other_first"), (F.max("lead_end") + _MARGIN).alias("other_end"),
            F.collect_set(window).alias("windows")),
        run_folder(docs.sparkSession, "passage_pairs"))
    # Pairs have no bound on their size, so no join may broadcast them.
    mine = docs.join(pairs.hint("merge"), "doc_id").select(*pairs.columns, "text").mapInArrow(
        _cut, "doc_id long, other_id long, first int, end int, other_first int, other_end int, windows array<struct<first: int, end: int>>, text string")
    asked = pairs.select(F.col("other_id").alias("doc_id"), F.col("other_first").alias("first"), F.col("other_end").alias("end")).distinct()
    theirs = docs.join(asked.hint("merge"), "doc_id").select("doc_id", "first", "end", "text").mapInArrow(
        _cut, "doc_id long, first int, end int, text string")
    found = mine.join(theirs.select(
        F.col("doc_id").alias("other_id"), F.col("first").alias("other_first"), F.col("end").alias("other_end"),
        F.col("text").alias("other_text")).hint("merge"), ["other_id", "other_first", "other_end"]).mapInArrow(
        _verify, ", ".join(f"{c} long" for c in PASSAGE_COLUMNS) + ", seen array<int>")
    return write_parquet(found, run_folder(docs.sparkSession, "compared_passages"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Each passage of 50 words or more that an earlier document has too, exactly or nearly.

    Returns ``doc_id, first_word, end_word, other_id, other_first_word, other_end_word`` with word
    numbers [first, end); ``other_id`` is the least doc_id with a signature of the passage, or the least but one or more. Words are
    runs of characters other than ASCII white space, A-Z in lower case. Passages can overlap if
    parts of them are known from different documents. Texts that are null or shorter than a passage
    have none, and so have rows without a doc_id. Of rows with one doc_id any may be compared.
    """
    docs = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    schema = "signature long, doc_id long, first int, end int"
    found = _compared(docs, docs.mapInArrow(_sign, schema))
    missed = found.where("other_id is null").groupBy("doc_id").agg(F.collect_set(F.struct("first_word", "end_word", "seen")).alias("windows"))
    again = _compared(docs, docs.join(missed.hint("merge"), "doc_id").mapInArrow(_sign_again, schema))
    return found.unionByName(again).where("other_id is not null").select(*PASSAGE_COLUMNS).distinct()
