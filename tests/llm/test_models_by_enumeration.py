"""Models of pages, languages and mixtures against plain sums over every possible labelling or count."""

from __future__ import annotations

import math
import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelforge.llm import html_text, language, mixing, sharding
from panelforge.llm.labelled_pages import LABELLED_PAGES


def test_content_chances_are_sums_over_all_labellings():
    """A made-up page of few elements, so that each labelling of its tree can be weighed on its own."""
    page = ("<body><div class=menu><ul><li><a href=/>Home</a><li><a href=/b>News</a></ul></div>"
            "<article><h1>Rain</h1><p>It rained for days, and the river rose over its banks.</p></article><footer>Imprint</footer></body>")
    model = html_text.Model(LABELLED_PAGES)
    nodes, _ = html_text.parse(page)
    assert 6 <= len(nodes) <= 14
    weights = []
    for node in nodes:
        part = node.tag in html_text._PARTS
        weights.append(math.exp(sum(model.looks.get(x, 0.0) for x in html_text.looks(node)) * (1 if part else html_text._TEXT_WEIGHT)))
    total, content = 0.0, np.zeros(len(nodes))
    for labels in product((0, 1), repeat=len(nodes)):
        chance = model.root if labels[0] else 1 - model.root
        for k, node in enumerate(nodes):
            chance *= weights[k] if labels[k] else 1.0
            if k:
                chance *= model.edge[node.tag in html_text._PARTS][labels[node.parent]][labels[k]]
        total += chance
        content += chance * np.array(labels)
    assert model.chances(nodes) == pytest.approx((content / total).tolist(), abs=1e-9)


def test_language_paths_are_the_best_of_all():
    rng = np.random.default_rng(4)
    sizes = [5, 0, 1, 7, 3]
    first = np.cumsum([0, *sizes])
    for _ in range(10):
        scores = rng.normal(0, 2, (first[-1], 3)).astype(np.float32)
        found = language.best_paths(scores, first, price=1.5)
        for a, b in zip(first, first[1:], strict=False):
            value = lambda path, a=a: sum(float(scores[a + k, x]) for k, x in enumerate(path)) - 1.5 * sum(x != y for x, y in zip(path, path[1:], strict=False))
            assert value(found[a:b].tolist()) == pytest.approx(max(map(value, product(range(3), repeat=int(b - a)))), abs=1e-4)


def test_copies_invert_the_poisson_distribution(spark):
    """Each document's count is the least one whose summed chance exceeds the document's own number."""
    docs = spark.range(400).selectExpr("id doc_id", "concat('text ', id) text", "if(id % 4 = 0, 'a', 'b') source")
    weights = {"a": 3.0, "b": 1.0}
    own = F.shiftrightunsigned(F.xxhash64(F.lit(17), "doc_id", "text"), 11) / F.lit(float(1 << 53))
    rows = docs.select("*", own.alias("own"), F.length("text").alias("size")).collect()
    sizes = {s: sum(r["size"] for r in rows if r.source == s) for s in weights}
    counts = {r.doc_id: r["count"] for r in mixing.mix_sources(docs, weights, repetition=1.5).groupBy("doc_id").count().collect()}
    for row in rows:
        rate = 1.5 * sum(sizes.values()) * weights[row.source] / sum(weights.values()) / sizes[row.source]
        copies, chance = 0, math.exp(-rate)
        below = chance
        while below <= row.own:
            copies += 1
            chance *= rate / copies
            below += chance
        assert counts.get(row.doc_id, 0) == copies


def test_shards_follow_from_the_bytes_before_each_row(spark):
    rng = random.Random(6)
    rows = [(i, None if i % 50 == 0 else "é" * rng.choice([0, 1, 30, 400])) for i in rng.sample(range(10_000), 900)]
    found = {r.doc_id: r for r in sharding.shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), 24).collect()}
    sizes = {i: len((text or "").encode()) + 8 for i, text in rows}
    total, before, slots = sum(sizes.values()), 0, [0] * 24
    for i in sorted(sizes):
        shard = (2 * before + sizes[i]) * 24 // (2 * total)
        assert (found[i].size, found[i].shard, found[i].slot) == (sizes[i], shard, slots[shard])
        before += sizes[i]
        slots[shard] += 1
