"""Licence wording in documents: fingerprints pick candidates, alignment confirms them.

Long templates are cut into sections of about 50 words. The 3-word sequences of each section are
winnowed: of every few in a row the one with the least hash is kept, which is enough to meet any
longer common passage. Short sections keep all, as a changed word spoils much of them. They make an
inverted index from hash to section and place. A document's own sequences are looked up in it; hits on
nearly the same diagonal are one candidate. A banded alignment then tells which words of the section
the document has, in order, with few insertions or changes between them. Sections that follow each
other in the document as in the template join into one passage, whatever was added between them.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelforge.llm.license_templates import Template, license_templates
from panelforge.llm.words import PLAIN_LOWER, hash_ngrams, hash_words, pieces, split_words

GRAM_WORDS, WINNOW, BAND = 3, 4, 8
SECTION_WORDS = 50
#: Sections of fewer words keep all their sequences.
SHORT = 40
#: Sections of fewer words need one common sequence to be compared, others two.
NOTICE = 20


class Section(NamedTuple):
    template: int
    number: int
    words: np.ndarray


class Match(NamedTuple):
    """Words ``first`` to ``end`` of a document have ``matched`` words of a section, or of several."""

    first: int
    end: int
    matched: int
    number: int


def winnow(grams: np.ndarray, window: int) -> list[int]:
    """The places with the least hash of each ``window`` in a row (of all, if fewer), without repeats."""
    last = max(1, len(grams) - window + 1) if len(grams) else 0
    return sorted({i + int(grams[i : i + window].argmin()) for i in range(last)})


def align(template: np.ndarray, words: np.ndarray, diagonal: int, band: int = BAND) -> tuple[int, int, int]:
    """``matched, first, end``: the best local alignment near a diagonal, and its span of words.

    A match counts 1, a changed, added or missing word -1. ``template[i]`` may only meet
    ``words[i + diagonal - band .. i + diagonal + band]``.
    """
    if diagonal >= 0 and np.array_equal(words[diagonal : diagonal + len(template)], template):
        return len(template), diagonal, diagonal + len(template)
    start = max(0, diagonal - band)
    near = words[start : max(0, diagonal + len(template) + band)].tolist()
    diagonal -= start
    empty = (0, 0, 0)
    best, best_end = empty, 0
    above: dict[int, tuple[int, int, int]] = {}
    for i, word in enumerate(template.tolist()):
        row: dict[int, tuple[int, int, int]] = {}
        for j in range(max(0, i + diagonal - band), min(len(near), i + diagonal + band + 1)):
            score, matched, first = above.get(j - 1, empty)
            same = word == near[j]
            cell = (score + 1, matched + 1, first if score else j) if same else (score - 1, matched, first)
            cell = max(cell, *((c[0] - 1, c[1], c[2]) for c in (above.get(j, empty), row.get(j - 1, empty))))
            if cell[0] > 0:
                row[j] = cell
                if same and cell[:2] > best[:2]:
                    best, best_end = cell, j + 1
        above = row
    return best[1], start + best[2], start + best_end


def join_sections(matches: list[Match]) -> list[Match]:
    """Passages of one template: its matched sections, joined where they follow each other.

    Words may have been added between two sections, up to the length of a section for each step.
    """
    done: list[Match] = []
    open_: list[Match] = []
    reach = 2 * SECTION_WORDS * max((m.number for m in matches), default=0)
    for match in sorted(matches):
        done += [p for p in open_ if match.first - p.end > reach]
        open_ = [p for p in open_ if match.first - p.end <= reach]
        before = [p for p in open_ if p.number < match.number and p.end <= match.first + BAND
                  and match.first - p.end <= 2 * SECTION_WORDS * (match.number - p.number)]
        if before:
            last = max(before, key=lambda p: (p.number, p.matched))
            open_.remove(last)
            match = Match(last.first, max(last.end, match.end), last.matched + match.matched, match.number)
        open_.append(match)
    return done + open_


class LicenseIndex:
    """The fingerprints of all templates, and the search of one document for them."""

    def __init__(self, templates: Sequence[Template]):
        self.templates = templates
        self.words = self._coded([t.text for t in templates])
        self.names = [[n.tobytes() for n in self._coded(t.names)] for t in templates]
        self.sections: list[Section] = []
        self.places: dict[int, list[tuple[int, int]]] = {}
        for template, words in enumerate(self.words):
            parts = np.array_split(words, max(1, round(len(words) / SECTION_WORDS)))
            for number, part in enumerate(parts):
                grams = hash_ngrams(part, GRAM_WORDS)
                for place in winnow(grams, WINNOW if len(part) >= SHORT else 1):
                    if len(words) >= NOTICE or self._tells(template, place):
                        self.places.setdefault(int(grams[place]), []).append((len(self.sections), place))
                self.sections.append(Section(template, number, part))
        self.known = np.array(sorted(self.places), np.uint64)

    @staticmethod
    def _coded(texts: Sequence[str]) -> list[np.ndarray]:
        words = split_words([t.encode() for t in texts], PLAIN_LOWER)
        hashes = hash_words(words)
        return [hashes[a:b] for a, b in zip(words.first, words.first[1:], strict=False)]

    def _tells(self, template: int, place: int) -> bool:
        """Whether a sequence of a short notice has a word of the licence's name, and not just "licensed under the"."""
        spans = [(self.words[template].tobytes().find(n) // 8, len(n) // 8) for n in self.names[template]]
        return not spans or any(place < at + length and at < place + GRAM_WORDS for at, length in spans)

    def _matches(self, section: Section, words: np.ndarray, diagonals: list[int]) -> Iterator[Match]:
        """Where a document has at least half of a section; ``diagonals`` are those of the common sequences."""
        band = min(BAND, max(1, len(section.words) // 4))
        diagonals.sort()
        begin = 0
        for i in range(1, len(diagonals) + 1):
            if i == len(diagonals) or diagonals[i] - diagonals[begin] > band // 2:
                if i - begin >= (1 if len(section.words) < NOTICE else 2):
                    matched, first, end = align(section.words, words, diagonals[(begin + i) // 2], band)
                    if 2 * matched >= len(section.words):
                        yield Match(first, end, matched, section.number)
                begin = i

    def search(self, words: np.ndarray, hits: list[tuple[int, int]], coverage: float) -> list[tuple[Match, int]]:
        """The passages of a document and their templates, in order; ``hits`` are its known sequences (hash, place)."""
        diagonals: dict[int, list[int]] = {}
        for gram, place in hits:
            for section, at in self.places[gram]:
                diagonals.setdefault(section, []).append(place - at)
        matches: dict[int, list[Match]] = {}
        for section, places in diagonals.items():
            matches.setdefault(self.sections[section].template, []).extend(self._matches(self.sections[section], words, places))
        found = []
        for template, parts in matches.items():
            length = len(self.words[template])
            for passage in join_sections(parts):
                if passage.matched >= coverage * length and all(n in words[passage.first : passage.end].tobytes() for n in self.names[template]):
                    found.append((length - 2 * passage.matched, passage, template))
        kept: list[tuple[Match, int]] = []
        for _, passage, template in sorted(found):
            at = bisect(kept, (passage, template))
            if (at == 0 or kept[at - 1][0].end <= passage.first) and (at == len(kept) or passage.end <= kept[at][0].first):
                insort(kept, (passage, template))
        return kept


def find_licenses(docs: DataFrame, templates: Sequence[tuple] | None = None, coverage: float = 0.8) -> DataFrame:
    """``doc_id, license, template, coverage, first_word, end_word`` for each licence passage found.

    A passage is reported if it has at least ``coverage`` of all the template's words and the names that the
    template requires; of overlapping ones the one with the most matched and fewest missing words is. Words
    are runs of digits, letters and non-ASCII characters, in lower case. ``template`` is the number of
    the wording in ``templates``, a list of at most a few thousand ``Template`` rows (by default those of
    ``license_templates``), of which those with fewer than three words are never found. A null or
    empty text has no passages. Repeated rows report repeatedly; other columns are not looked at.
    """
    index = LicenseIndex([Template(*t) for t in (license_templates() if templates is None else templates)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in pieces(batch, "text"):
                words = split_words(texts, PLAIN_LOWER)
                hashes = hash_words(words)
                grams = hash_ngrams(hashes, GRAM_WORDS)
                places = np.flatnonzero(np.isin(grams, index.known))
                docs_of = np.searchsorted(words.first, places, "right") - 1
                inside = places + GRAM_WORDS <= words.first[docs_of + 1]
                places, docs_of = places[inside], docs_of[inside]
                ids, out = rows.column("doc_id").to_pylist(), []
                edges = np.flatnonzero(np.diff(docs_of, prepend=-1, append=-1)).tolist() if len(docs_of) else []
                for a, b in zip(edges, edges[1:], strict=False):
                    doc = int(docs_of[a])
                    begin, end = words.first[doc], words.first[doc + 1]
                    hits = list(zip(grams[places[a:b]].tolist(), (places[a:b] - begin).tolist(), strict=True))
                    out += [{"doc_id": ids[doc], "license": index.templates[n].license, "template": n, "coverage": found.matched / len(index.words[n]),
                             "first_word": found.first, "end_word": found.end} for found, n in index.search(hashes[begin:end], hits, coverage)]
                if out:
                    yield pa.RecordBatch.from_pylist(out, pa.schema([
                        ("doc_id", pa.int64()), ("license", pa.string()), ("template", pa.int32()), ("coverage", pa.float64()),
                        ("first_word", pa.int64()), ("end_word", pa.int64())]))

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, license string, template int, coverage double, first_word long, end_word long")
