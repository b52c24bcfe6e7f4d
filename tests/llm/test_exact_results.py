"""Exact copies, clusters and hard negatives against plain Python, on small rows made up here."""

from __future__ import annotations

import hashlib
import random
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelforge.llm import clusters, exact_copies, hard_negatives

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
VECTORS = "vec_id long, embedding array<float>, label int, cluster string, score int"


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    rng = random.Random(3)
    sentence = lambda: " ".join(rng.choices(["Äpfel", "red", "Blue", "GREEN", "İstanbul", "ok"], k=rng.randrange(1, 30))) + rng.choice(". \n")
    long = "".join(sentence() for _ in range(3000))
    out = [long, long.upper(), long.translate(LOWER), long + " ", long[1:], "x" * 20_000, "X" * 20_000, "x" * 20_001, None, "", " ", "A", "a", "Ä", "ä"]
    out += ["".join(sentence() for _ in range(rng.choice([1, 2, 40]))) for _ in range(60)] * 2 + ["Same. " * 300] * 700
    return [(i, t, "kept?") for i, t in enumerate(out)]


def expected_copies(rows: list[tuple]) -> set[tuple]:
    groups: dict[str, list[int]] = {}
    for i, text, _ in rows:
        groups.setdefault((text or "").translate(LOWER), []).append(i)
    return {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}


def test_copies(spark, texts):
    found = exact_copies.exact_copies(spark.createDataFrame(texts, "doc_id long, text string, kept string"))
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert {tuple(r) for r in found.collect()} == expected_copies(texts)


def test_chunks_with_the_same_identifier_are_numbered_anew(spark, texts):
    """The first attempt has 16 identifiers for all chunks, so unlike texts would be taken for copies."""
    weak = lambda chunk, attempt: exact_copies.identifier(chunk, attempt) if attempt else F.array(F.xxhash64(chunk) % 16)
    found = exact_copies.exact_copies(spark.createDataFrame(texts, "doc_id long, text string, kept string"), weak)
    assert {tuple(r) for r in found.collect()} == expected_copies(texts)


def test_chunks_give_the_text_and_are_shared(spark, texts):
    rows = spark.createDataFrame(texts, "doc_id long, text string, kept string").where("text <> ''") \
        .select("doc_id", "text", exact_copies.chunks(F.col("text")).alias("chunks")).collect()
    assert all("".join(r.chunks) == r.text and max(map(len, r.chunks)) <= 4096 for r in rows)
    whole, changed = (set(next(r.chunks for r in rows if r.doc_id == i)) for i in (0, 4))
    assert len(whole & changed) > 0.9 * len(whole)


def test_copies_without_ids_or_rows(spark):
    rows = [(None, "a"), (None, "A"), (None, "b"), (5, "b"), (5, "b")]
    found = exact_copies.exact_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in found.collect()) == [
        ("5", "5", 3, True), ("5", "5", 3, True), ("None", "5", 3, False), ("None", "None", 2, True), ("None", "None", 2, True)]
    assert exact_copies.exact_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def vectors(rng: np.random.Generator, n: int, spread: float, dims: int = 8) -> list[tuple]:
    """Vectors around six centres, some of them repeated, and rows that can't be used."""
    centres = rng.normal(size=(6, dims))
    rows = [[int(i), (centres[i % 6] + spread * rng.normal(size=dims)).tolist(), int(i % 3), "x", 1] for i in range(n)]
    for i in range(0, n, 5):
        rows[i][1] = rows[0][1]
    rows[n - 2][1], rows[n - 3][1], rows[n - 4][2] = [0.0] * dims, [-x for x in rows[0][1]], None
    odd = [None, [], [None] * dims, [float("nan")] * dims, [float("inf")] + [0.0] * (dims - 1), [0.5] * (dims - 1)]
    return [tuple(r) for r in rows] + [(n + i, v, 1, None, None) for i, v in enumerate(odd)]


def usable(rows: list[tuple], scale: int, dims: int = 8) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    good = [r for r in rows if r[1] is not None and len(r[1]) == dims and all(x is not None and np.isfinite(x) for x in r[1])]
    whole = np.floor(scale * np.array([r[1] for r in good], np.float32).astype(float)).astype(int)
    return np.array([r[0] for r in good]), whole, np.array([-1 if r[2] is None else r[2] for r in good])


@pytest.mark.parametrize(("n", "k", "spread"), [(400, 6, 0.05), (400, 7, 1.0), (12, 16, 0.3)])
def test_clusters(spark, n, k, spread):
    rows = vectors(np.random.default_rng(n + k), n, spread)
    ids, whole, _ = usable(rows, 64)
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())
    centroids = whole[order[:k]].copy()
    for last in (False, False, False, True):
        distances = ((whole[:, None] - centroids[None]) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        for c in set() if last else set(nearest.tolist()):
            centroids[c] = whole[nearest == c].sum(axis=0) // (nearest == c).sum()
    least = distances.min(axis=1)
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    found = clusters.cluster_vectors(spark.createDataFrame(rows, VECTORS), k, dims=8).collect()
    assert {tuple(r)[:6] for r in found} == {
        (int(i), int(c), int(d), int(least[nearest == c].sum()), int(least.sum()), names[c]) for i, c, d in zip(ids, nearest, least)}
    if spread < 0.1:
        assert np.mean([r.scans for r in found]) < 3


def test_clusters_of_nothing(spark):
    assert clusters.cluster_vectors(spark.createDataFrame([(1, None, 1, "", 1)], VECTORS)).count() == 0


def test_bounds_loosen_less_than_the_drift_but_enough():
    rng = np.random.default_rng(8)
    less = 0
    for _ in range(300):
        before = rng.normal(size=(4, 3)) * 10
        after = before + rng.normal(size=(4, 3)) * rng.choice([0.1, 3])
        radius = rng.uniform(0, 8, 4)
        loose = clusters.loosening(before, after, radius)
        for i in range(4):
            away = rng.normal(size=(200, 3))
            inside = before[i] + away / np.linalg.norm(away, axis=1, keepdims=True) * radius[i] * rng.uniform(size=(200, 1)) ** 0.2
            others = [j for j in range(4) if j != i]
            gains = np.linalg.norm(inside[:, None] - before[others], axis=2) - np.linalg.norm(inside[:, None] - after[others], axis=2)
            assert gains.max() <= loose[i] + 1e-6
            less += loose[i] < 0.9 * np.linalg.norm(after - before, axis=1)[others].max()
    assert less > 300


@pytest.mark.parametrize("spread", [0.2, 1.0])
def test_hard_negatives(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "_VISITORS", 30)
    rows = vectors(np.random.default_rng(4), 400, spread)
    ids, whole, labels = usable(rows, 256)
    ids, whole, labels = ids[labels >= 0], whole[labels >= 0], labels[labels >= 0]
    expected = set()
    for a in np.flatnonzero(ids % 4 == 0):
        score = whole @ whole[a]
        best_first = np.lexsort((ids, -score))
        for p in [i for i in best_first if labels[i] == labels[a] and i != a][:5]:
            right = [i for i in best_first if labels[i] != labels[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            expected |= {(ids[a], ids[p], k + 1, ids[i], score[p], score[i]) for k, i in enumerate(right[:3])}
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows + rows[:9], VECTORS), F.col("vec_id") % 4 == 0, dims=8).collect()
    assert len(found) == len(expected) > 100 and {tuple(r) for r in found} == expected


def test_hard_negatives_of_nothing(spark):
    for rows in ([], [(4, [1.0] * 8, 1, "", 1)], [(4, None, 1, "", 1), (8, [1.0] * 8, None, "", 1)]):
        assert hard_negatives.hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 4 == 0, dims=8).count() == 0


def test_the_index_finds_all_pairs_and_omits_dimensions():
    rng = np.random.default_rng(2)
    vectors = np.floor(rng.normal(size=(300, 64)) * np.geomspace(200, 2, 64))
    index = hard_negatives.build_index(vectors)
    anchors = vectors[:40]
    products = anchors @ vectors.T
    for share in (0.0, 0.3, 0.9):
        least = np.floor(share * products.max(axis=1))
        i, j, score = hard_negatives.pairs_from(index, anchors, least)
        assert sorted(zip(i, j, score)) == sorted((a, b, products[a, b]) for a, b in zip(*np.nonzero(products >= least[:, None])))
