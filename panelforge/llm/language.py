"""Languages of texts, also of mixed ones: per-word scores joined by a Viterbi path.

A language is described by how often short byte sequences occur in its words. For a text, the
script of each word first narrows the languages that it can be in. Each word then has a score for
each of these, and the best path through all words, at a price for each switch of language, labels
them. The text's language is the one with the most letters; its spans show where others begin.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from panelforge.llm.words import SPACED_LOWER, Words, pieces, split_words

BUCKETS = 1 << 16
#: Bytes of text whose paths advance together; each word's step costs the same for few texts or many.
PATH_BYTES = 4 << 20
#: Log-likelihood that a switch of language must gain.
SWITCH_PRICE = 12.0

#: Scripts by the first and last code point of their main Unicode blocks.
SCRIPTS = {
    "Latin": [(0x00C0, 0x024F), (0x1E00, 0x1EFF)], "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)], "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)], "Hebrew": [(0x0590, 0x05FF)], "Arabic": [(0x0600, 0x077F)], "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)], "Tamil": [(0x0B80, 0x0BFF)], "Telugu": [(0x0C00, 0x0C7F)], "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)], "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)], "Kana": [(0x3040, 0x30FF)], "Han": [(0x3400, 0x9FFF)],
}
_LATIN = 1
_SCRIPT_OF = np.zeros(0x10000, np.uint8)
for _number, _ranges in enumerate(SCRIPTS.values(), 1):
    for _first, _last in _ranges:
        _SCRIPT_OF[_first : _last + 1] = _number
# Digits and signs of a script, as far as two bytes encode them, don't make a word one of its language.
_SCRIPT_OF[[point for point in range(0x800) if not chr(point).isalpha()]] = 0
_LETTER = np.isin(np.arange(256), range(97, 123))


class Model(NamedTuple):
    languages: list[str]
    scores: np.ndarray  # bucket x language
    scripts: np.ndarray  # script x language: whether words of the script are found in the language


def _buckets(words: Words) -> np.ndarray:
    """A number for each three bytes in a row."""
    raw = np.where(words.raw == 10, 32, words.raw).astype(np.uint32)
    return ((raw[:-2] * np.uint32(0x9E3779B1) ^ raw[1:-1] * np.uint32(0x85EBCA6B) ^ raw[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(7)) % BUCKETS


def _scripts(words: Words) -> np.ndarray:
    """Each word's script: that of its highest letter outside ASCII, else Latin if it has a-z, else 0."""
    if not len(words.starts):
        return np.zeros(0, np.uint8)
    a, b = words.raw[:-1].astype(np.uint16), words.raw[1:].astype(np.uint16)
    points = np.where(a >= 0xE0, (a & 15) << 12 | (b & 63) << 6, np.where(a >= 0xC3, (a & 31) << 6 | b & 63, 0))
    found = np.where(a < 0xF0, _SCRIPT_OF[points], 0)
    found = np.append(np.maximum(found, np.where(_LETTER[a], _LATIN, 0)), 0).astype(np.uint8)
    return np.maximum.reduceat(found, np.ravel((words.starts, words.ends), "F"))[::2]


def train(docs: DataFrame, max_rows: int = 20_000) -> Model:
    """Learn the languages named in ``docs(text, lang)`` from about ``max_rows`` rows.

    Rows are picked by a hash of the text. Rows without a text or language are left out.
    """
    docs = docs.where("text is not null and lang is not null").select("text", "lang")
    share = max_rows / max(1, docs.count())
    picked = docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in pieces(batch, "text"):
                lang = np.array(rows.column("lang").to_pylist(), object)
                for name in sorted(set(lang)):
                    words = split_words([texts[i] for i in np.flatnonzero(lang == name)], SPACED_LOWER)
                    grams = np.bincount(_buckets(words), minlength=BUCKETS)
                    scripts = np.bincount(_scripts(words), minlength=len(SCRIPTS) + 1)
                    both = np.concatenate((grams, scripts))
                    some = np.flatnonzero(both)
                    yield pa.RecordBatch.from_pydict({"lang": [name] * len(some), "item": some, "n": both[some]})

    counts = picked.mapInArrow(count, "lang string, item long, n long").groupBy("lang", "item").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(set(counts["lang"]))
    table = np.zeros((BUCKETS + len(SCRIPTS) + 1, len(languages)))
    table[counts["item"], [languages.index(x) for x in counts["lang"]]] = counts["n"]
    grams, scripts = table[:BUCKETS] + 0.5, table[BUCKETS:]
    return Model(languages, np.log(grams / grams.sum(0)), scripts > 0.01 * scripts.sum(0))


def word_scores(words: Words, scripts: np.ndarray, model: Model) -> np.ndarray:
    """How well each word fits each language; 0 for words without a letter."""
    grams = _buckets(words)
    out = np.zeros((len(words.starts), len(model.languages)), np.float32)
    for k in range(len(model.languages)):
        sums = np.concatenate(([0.0], np.cumsum(model.scores[grams, k])))
        out[:, k] = sums[words.ends - 1] - sums[words.starts - 1]
    allowed = model.scripts[scripts]
    allowed |= ~allowed.any(1, keepdims=True)
    out[~allowed] = -1e4
    out[scripts == 0] = 0
    return out


def best_paths(scores: np.ndarray, first: np.ndarray, price: float = SWITCH_PRICE) -> np.ndarray:
    """The language number of each word on the best path of its text; all texts advance together."""
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    begin, sizes = first[:-1][order], sizes[order]
    running = np.searchsorted(-sizes, -np.arange(1, sizes.max(initial=0) + 1), "right")
    came = np.zeros(scores.shape, np.uint8 if scores.shape[1] < 256 else np.int32)
    stay = np.arange(scores.shape[1], dtype=came.dtype)
    best = np.zeros((len(order), scores.shape[1]), np.float32)
    for t, n in enumerate(running.tolist()):
        now, at = best[:n], begin[:n] + t
        if t:
            top = now.argmax(1)
            entry = now[np.arange(n), top][:, None] - price
            came[at] = np.where(now >= entry, stay, top[:, None])
            now = np.maximum(now, entry)
        best[:n] = now + scores[at]
    out = np.zeros(len(scores), np.int64)
    label = best.argmax(1)
    for t in range(len(running) - 1, -1, -1):
        at = begin[: running[t]] + t
        out[at] = label[: running[t]]
        label[: running[t]] = came[at, label[: running[t]]]
    return out


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, lang_pred, score, spans`` for each row of ``docs(doc_id, text)``.

    ``lang_pred`` is the language with the most word bytes and ``score`` its share of them; spans
    are ``(first_word, end_word, lang)`` in text order. A text that is null or has no letter is
    ``und`` with score 0 and no spans, and so is every text if no language was learned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in pieces(batch, "text", PATH_BYTES):
                words = split_words(texts, SPACED_LOWER)
                scripts = _scripts(words)
                labels = best_paths(word_scores(words, scripts, model), words.first) if model.languages else None
                weights = (words.ends - words.starts) * (scripts > 0)
                names, shares, spans = [], [], []
                for text, a, b in zip(texts, words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
                    weight = weights[a:b]
                    if labels is None or not any(map(str.isalpha, text.decode())):
                        names.append("und"), shares.append(0.0), spans.append([])
                        continue
                    label = labels[a:b]
                    held = np.bincount(label, weight if weight.any() else None, len(model.languages))
                    names.append(model.languages[held.argmax()])
                    shares.append(float(held.max() / held.sum()))
                    cuts = [0, *(np.flatnonzero(np.diff(label)) + 1).tolist(), b - a]
                    spans.append([{"first_word": i, "end_word": j, "lang": model.languages[label[i]]} for i, j in zip(cuts, cuts[1:], strict=False)])
                kind = pa.list_(pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()), ("lang", pa.string())]))
                yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id"), "lang_pred": pa.array(names, pa.string()),
                                                  "score": pa.array(shares, pa.float64()), "spans": pa.array(spans, kind)})

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, spans array<struct<first_word: long, end_word: long, lang: string>>")
