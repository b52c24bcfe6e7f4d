"""Quality rules as a short-circuit cascade.

Each rule finds the texts that it rejects. The rules run in turn, each only on the texts that all
earlier ones kept. ``plan_cascade`` measures on a sample what a rule costs per text and which
share it rejects, and puts the rules with the most rejections per second first. The order changes
the cost, never the verdict: a text is kept if no rule rejects it.

Words are runs of characters other than ASCII white space. A null text has no words and is
rejected. Rows that are equal get equal verdicts; columns other than the text are not looked at.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from panelforge.llm.words import SPACED, Words, hash_ngrams, hash_words, pieces, split_words

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), range(65, 91))
_LOWER = np.isin(np.arange(256), range(97, 123))
_BLANKS = b" \t\n\x0b\x0c\r"


class Texts:
    """Some texts and what rules measure of them; shared parts are computed once, on first use."""

    def __init__(self, texts: list[bytes]):
        self.texts = texts

    @cached_property
    def words(self) -> Words:
        return split_words(self.texts, SPACED)

    @cached_property
    def _trigrams(self) -> np.ndarray:
        return hash_ngrams(hash_words(self.words), 3)

    def _count(self, flags: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How many bytes of each text have a flag."""
        ends = np.cumsum([1] + [len(t) + 1 for t in self.texts])
        sums = np.concatenate(([0], np.cumsum(flags)))
        return sums[ends[rows + 1] - 1] - sums[ends[rows]]

    def n_words(self, rows: np.ndarray) -> np.ndarray:
        return self.words.first[rows + 1] - self.words.first[rows]

    def word_chars(self, rows: np.ndarray) -> np.ndarray:
        """Code points in words: every byte but blanks and UTF-8 continuation bytes."""
        raw = self.words.raw
        return self._count((raw != 32) & ((raw & 0xC0) != 0x80), rows)

    def n_symbols(self, rows: np.ndarray) -> np.ndarray:
        return self._count(_SYMBOLS[self.words.raw], rows)

    def upper_share(self, rows: np.ndarray) -> np.ndarray:
        """The share of A-Z among the letters A-Z and a-z."""
        upper, lower = (self._count(kind[self.words.raw], rows) for kind in (_UPPER, _LOWER))
        return upper / np.maximum(upper + lower, 1)

    def n_lines(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lines that have a word, and how many of them are equal to an earlier one."""
        found = [[x for x in self.texts[i].split(b"\n") if x.strip(_BLANKS)] for i in rows.tolist()]
        total = np.array([len(x) for x in found], np.int64)
        return total, total - np.array([len(set(x)) for x in found], np.int64)

    def n_repeat_words(self, rows: np.ndarray) -> np.ndarray:
        """Words inside 3-word windows that the text holds at least twice, the first one included."""
        out = np.zeros(len(rows), np.int64)
        for k, i in enumerate(rows.tolist()):
            a, b = self.words.first[i], self.words.first[i + 1]
            if b - a < 4:
                continue
            grams = self._trigrams[a : b - 2]
            order = np.argsort(grams)
            same = grams[order[1:]] == grams[order[:-1]]
            if same.any():
                hit = np.zeros(b - a, bool)
                twice = np.concatenate((order[1:][same], order[:-1][same]))
                for shift in range(3):
                    hit[twice + shift] = True
                out[k] = hit.sum()
        return out


Rule = Callable[[Texts, np.ndarray], np.ndarray]

#: Each rule returns which of the given rows it rejects.
RULES: dict[str, Rule] = {
    "few_words": lambda t, rows: t.n_words(rows) < 50,
    "repeated_phrases": lambda t, rows: 100 * t.n_repeat_words(rows) > 50 * t.n_words(rows),
    "symbols": lambda t, rows: 10 * t.n_symbols(rows) > t.n_words(rows),
    "word_length": lambda t, rows: np.abs(2 * t.word_chars(rows) - 15 * t.n_words(rows)) > 11 * t.n_words(rows),
    "capitals": lambda t, rows: t.upper_share(rows) > 0.5,
    "repeated_lines": lambda t, rows: (lambda lines: 2 * lines[1] > lines[0])(t.n_lines(rows)),
}


def rejected_by(texts: Texts, order: list[str]) -> list[str | None]:
    """The first rule, in the given order, that rejects each text; None if all keep it."""
    out = np.full(len(texts.texts), None, object)
    alive = np.arange(len(texts.texts))
    for name in order:
        if len(alive):
            fails = RULES[name](texts, alive)
            out[alive[fails]] = name
            alive = alive[~fails]
    return out.tolist()


def plan_cascade(docs: DataFrame, sample_rows: int = 2000) -> list[str]:
    """The names of all rules, those with the most rejections per second first.

    About ``sample_rows`` rows, picked by a hash of the text, are measured; on an empty table the
    rules keep their written order.
    """
    share = sample_rows / max(1, docs.count())
    picked = F.pmod(F.coalesce(F.xxhash64("text"), F.lit(0)), F.lit(1 << 20)) < int(share * (1 << 20)) + 1

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in pieces(batch, "text"):
                for name, rule in RULES.items():
                    began = time.process_time()
                    fails = rule(Texts(texts), np.arange(len(texts)))
                    yield pa.RecordBatch.from_pylist([{
                        "rule": name, "rejected": int(fails.sum()), "seconds": time.process_time() - began}])

    found = docs.where(picked).select("text").mapInArrow(measure, "rule string, rejected long, seconds double")
    rate = {r.rule: r.rejected / max(r.seconds, 1e-6)
            for r in found.groupBy("rule").agg(F.sum("rejected").alias("rejected"), F.sum("seconds").alias("seconds")).collect()}
    return sorted(RULES, key=lambda name: -rate.get(name, 0.0))


def keep_good(docs: DataFrame, sample_rows: int = 2000) -> DataFrame:
    """The rows of ``docs`` that every rule keeps, all columns as they are."""
    order = plan_cascade(docs, sample_rows)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in pieces(batch, "text"):
                yield rows.filter(pa.array([x is None for x in rejected_by(Texts(texts), order)]))

    return docs.mapInArrow(keep, docs.schema)


def quality_report(docs: DataFrame, sample_rows: int = 2000) -> DataFrame:
    """For each row its base measures, whether a base rule fails, and the cascade's verdict.

    ``rejected_by`` names the rule that ended the cascade (null: kept). The base measures are taken
    of every text, also where the cascade itself would have stopped before needing them.
    """
    order = plan_cascade(docs, sample_rows)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw in pieces(batch, "text"):
                texts, every = Texts(raw), np.arange(len(raw))
                n_words, repeats = texts.n_words(every), texts.n_repeat_words(every)
                verdict = rejected_by(texts, order)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows.column("doc_id"), "n_words": n_words, "word_chars": texts.word_chars(every),
                    "n_symbols": texts.n_symbols(every), "n_dup_lines": texts.n_lines(every)[1], "n_repeat_words": repeats,
                    "base_failed": (n_words < 50) | (100 * repeats > 50 * n_words),
                    "kept": pa.array([x is None for x in verdict]), "rejected_by": pa.array(verdict, pa.string())})

    return docs.select("doc_id", "text").mapInArrow(
        report, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, rejected_by string")
