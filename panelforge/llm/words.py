"""Words and n-grams of many texts at once, as NumPy arrays inside a Spark task.

A task gets its texts in Arrow batches. The texts of a batch are cut into pieces of about
a megabyte (a longer text is a piece of its own, never cut), and each piece is handled as one byte
array: no Python code runs per word, and memory depends on the piece, not on the batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20

_WHITE = b"\t\n\x0b\x0c\r"
#: Every kind of ASCII white space becomes a blank; all other bytes stay.
SPACED = bytes.maketrans(_WHITE, b" " * len(_WHITE))
#: The same, with A-Z in lower case.
SPACED_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in SPACED)
#: Only digits, letters and non-ASCII characters make words, with A-Z in lower case.
PLAIN_LOWER = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))

_BASE, _BASE_INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """The words of several texts: ``first[i]:first[i + 1]`` are those of text ``i``."""

    raw: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def pieces(batch: pa.RecordBatch, column: str, most: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of a batch with about ``most`` bytes of text each, and their texts (null: empty)."""
    texts = [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]
    begin, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > most:
            yield batch.slice(begin, i - begin), texts[begin:i]
            begin, held = i, 0
        held += len(text) + 1
    if begin < len(texts):
        yield batch.slice(begin), texts[begin:]


def split_words(texts: Iterable[bytes], table: bytes = SPACED) -> Words:
    """Find the words of UTF-8 texts; ``table`` maps each byte, and separators to a blank."""
    clean = [t.translate(table) for t in texts]
    raw = np.frombuffer(b"\n" + b"\n".join(clean) + b"\n", np.uint8)
    inside = (raw != 32) & (raw != 10)
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts = edges[0::2]
    begins = np.cumsum([1] + [len(t) + 1 for t in clean])
    return Words(raw, starts, edges[1::2], np.searchsorted(starts, begins))


def _power(base: int, n: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, PIECE_BYTES + (1 << 16)), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of a common 64-bit hash)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial over its bytes, taken from running sums."""
    n = len(words.raw)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((words.raw.astype(np.uint64) + np.uint64(1)) * _power(_BASE, n), out=sums[1:])
    return mix((sums[words.ends] - sums[words.starts]) * _power(_BASE_INVERSE, n)[words.starts])


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of the ``n`` words that begin at each word (the last ``n - 1`` have none)."""
    total = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + hashes[k : k + len(total)]
    return mix(total)


def ngram_sets(words: Words, n: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its n-grams.

    A text of fewer than ``n`` words has one, of all its words; a text without words has none.
    """
    hashes = hash_words(words)
    grams = hash_ngrams(hashes, n)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= n:
            found = np.sort(grams[a : b - n + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        else:
            yield hash_ngrams(hashes[a:b], b - a) if b > a else grams[:0]
