"""Text operators against plain Python on small random rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest

from panelforge.llm import decontamination, html_text, language, licenses, mixing, ngram_join, passages, quality, sharding, url_filter
from panelforge.llm.license_templates import license_templates

VOCABULARY = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "ru", "sa", "té") for b in ("", "n", "rt", "s", "sch", "l")]


def changed(words: list[str], share: float, rng: random.Random) -> list[str]:
    return [rng.choice(VOCABULARY) if rng.random() < share else w for w in words]


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    """Made-up texts: groups of copies with 0 to 6 % of their words changed, and one passage that many share."""
    rng, out = random.Random(5), {}
    shared = rng.choices(VOCABULARY, k=70)
    for group in range(40):
        base = rng.choices(VOCABULARY, k=rng.choice([3, 7, 30, 120, 300]))
        for _ in range(rng.choice([1, 2, 9])):
            words = changed(base, rng.choice([0, 0.01, 0.06]), rng)
            if rng.random() < 0.2:
                words[len(words) // 2 : len(words) // 2] = shared
            out[len(out)] = "".join(w + rng.choice([" ", " ", "\n", "\t "]) for w in words)
    return out


def shingles(text: str) -> frozenset:
    words = text.split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def test_near_copies(spark, texts):
    group = {i: i for i in texts}
    sets = {i: shingles(t) for i, t in texts.items()}
    for a in texts:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = ngram_join.near_copies(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in texts}


@pytest.mark.parametrize("table_bytes", [1, 1500, 32 << 20])
def test_sets_of_very_different_sizes_link_in_one_tree(monkeypatch, table_bytes):
    monkeypatch.setattr(ngram_join, "_TABLE_BYTES", table_bytes)
    a, b, unlike = np.arange(1, 11), np.arange(1, 12), np.append(1, np.arange(100, 119))
    assert ngram_join.walk_tree([x.astype(np.uint64) for x in (a, b, unlike)], 80).tolist() == [0, 0, 2]
    rng = np.random.default_rng(12)
    for _ in range(40):
        sets = []
        for size in rng.choice([3, 10, 40, 300], 8):
            base = np.append(np.arange(rng.integers(1, 4)), rng.choice(np.arange(10, 2000), size, False))
            sets += [np.sort(rng.permutation(base)[: len(base) - rng.integers(0, 1 + len(base) // 6)]).astype(np.uint64) for _ in range(3)]
        group = np.arange(len(sets))
        for i, x in enumerate(sets):
            for j, y in enumerate(sets[:i]):
                if 100 * len(np.intersect1d(x, y)) >= 80 * len(np.union1d(x, y)):
                    group[np.isin(group, (group[i], group[j]))] = min(group[i], group[j])
        assert ngram_join.walk_tree(sets, 80).tolist() == group.tolist()


def test_short_texts_that_link_share_a_subtree():
    """Also where one range of the order holds all shingles, so that a changed one hides the others."""
    rng = np.random.default_rng(9)
    for size in range(1, 40):
        for _ in range(30):
            grams = np.sort(rng.choice(1 << 40, size, False).astype(np.uint64)) if size < 17 else np.sort(rng.integers(0, 1 << 63, size).astype(np.uint64) * 2)
            for lost in range(size):
                other = np.delete(grams, np.arange(lost, min(size, lost + size // 5)))
                assert np.isin(ngram_join._paths(grams, 80), ngram_join._paths(other, 80)).any()


def test_large_subtrees_are_split(spark, texts, monkeypatch):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    whole = {r.doc_id: r.component_id for r in ngram_join.near_copies(docs).collect()}
    monkeypatch.setattr(ngram_join, "BLOCK", 2)
    assert {r.doc_id: r.component_id for r in ngram_join.near_copies(docs).collect()} == whole


def test_verbatim_passages_are_found(spark, texts):
    found = passages.repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    words = {i: t.split() for i, t in texts.items()}
    first: dict[tuple, int] = {}
    hits = [any(r.doc_id == i and r.first_word <= k and k + 50 <= r.end_word for r in found)
            for i, w in words.items() for k in range(len(w) - 49) if first.setdefault(tuple(w[k : k + 50]), i) != i]
    assert len(hits) > 2000 and np.mean(hits) > 0.999
    for r in found:
        a, b = (shingles(" ".join(words[i][x:y])) for i, x, y in (
            (r.doc_id, r.first_word, r.end_word), (r.other_id, r.other_first_word, r.other_end_word)))
        assert r.other_id < r.doc_id and r.end_word - r.first_word >= 50 and len(a & b) >= 0.8 * len(a)


def test_passages_around_a_common_phrase_are_found(spark):
    """Many made-up documents hold one phrase of 42 words, and pairs of others a passage of 50 words around it."""
    rng = random.Random(11)
    words = lambda n: rng.choices(VOCABULARY, k=n)
    phrase, out = words(42), {}
    for _ in range(60):
        out[len(out)] = words(30) + phrase + words(30)
    pairs = []
    for _ in range(200):
        before = rng.randrange(9)
        shared = words(before) + phrase + words(8 - before)
        for _ in range(2):
            out[len(out)] = words(rng.randrange(10, 80)) + shared + words(30)
        pairs.append((len(out) - 1, shared))
    found = passages.repeated_passages(spark.createDataFrame([(i, " ".join(w)) for i, w in out.items()], "doc_id long, text string")).collect()
    spans = {}
    for r in found:
        spans.setdefault(r.doc_id, []).append(r)
        assert r.other_id < r.doc_id
    hit = [any(out[r.other_id][r.other_first_word : r.other_end_word] == out[i][r.first_word : r.end_word] and
               " ".join(shared) in " ".join(out[i][r.first_word : r.end_word]) for r in spans.get(i, [])) for i, shared in pairs]
    assert np.mean(hit) >= 0.99


def test_near_copies_around_a_common_phrase_are_found(spark):
    """Many made-up documents hold one phrase of 42 words, and pairs of others 50 words around it, of which one differs."""
    rng = random.Random(3)
    fresh = lambda k: [f"w{rng.randrange(10**9)}" for _ in range(k)]
    phrase = fresh(42)
    docs = [fresh(30) + phrase + fresh(30) for _ in range(40)]
    for _ in range(300):
        before, changed_at = rng.randrange(3, 6), rng.randrange(20, 30)
        shared = fresh(before) + phrase + fresh(8 - before)
        docs += [fresh(40) + shared + fresh(40), fresh(25) + shared[:changed_at] + fresh(1) + shared[changed_at + 1 :] + fresh(50)]
    found = passages.repeated_passages(spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(docs)], "doc_id long, text string")).collect()
    assert len({r.doc_id for r in found if r.other_id == r.doc_id - 1 and r.doc_id >= 40}) >= 0.96 * 300


def test_copies_nearer_to_each_other_than_to_the_first_are_found(spark):
    """Made-up passages of 50 words in three texts: the second differs from both others in one word, and these in two."""
    rng = random.Random(41)
    fresh = lambda k: [f"w{rng.randrange(10**9)}" for _ in range(k)]
    docs = []
    for _ in range(300):
        passage = fresh(50)
        second = passage[:16] + fresh(1) + passage[17:]
        docs += [fresh(30) + passage + fresh(30), fresh(20) + second + fresh(30), fresh(10) + second[:33] + fresh(1) + second[34:] + fresh(30)]
    found = passages.repeated_passages(spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(docs)], "doc_id long, text string")).collect()
    assert len({r.doc_id for r in found if r.doc_id % 3 == 2 and r.other_id == r.doc_id - 1}) >= 0.97 * 300


def test_matches_of_a_passage_lie_together_and_in_order():
    """Two pieces at opposite ends of the other text are no passage; a later copy after a lone phrase is."""
    text = np.arange(1, 65).astype(np.uint64)
    noise = np.arange(1000, 6000).astype(np.uint64)
    assert passages.common_passages(text, np.concatenate((text[:32], noise, text[32:]))) == []
    assert (0, 51, 5042, 5093) in passages.common_passages(text, np.concatenate((text[:42], noise, text, noise[:9], text[5:])))
    assert passages.common_passages(text, np.concatenate((noise, text[:30], noise[:1], text[30:]))) == [(0, 64, 5000, 5065)]
    assert passages.common_passages(text, text[::-1].copy()) == []
    again = np.tile(text[:3], 40)
    assert {k for a, b, *_ in passages.common_passages(again, again[1:]) for k in range(a, b)} == set(range(120))


def test_passages_with_a_changed_word_are_found(spark):
    """Made-up passages of 50 words, each in two texts that have nothing else in common; one middle word differs."""
    rng, docs = random.Random(21), []
    fresh = lambda k: [f"w{rng.randrange(10**9)}" for _ in range(k)]
    for i in range(400):
        passage = fresh(50)
        docs += [(2 * i, " ".join(fresh(60) + passage + fresh(60))), (2 * i + 1, " ".join(fresh(30) + passage[:25] + fresh(1) + passage[26:] + fresh(90)))]
    found = passages.repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert all((r.doc_id, r.first_word, r.end_word, r.other_first_word) == (r.other_id + 1, 30, 80, 60) for r in found)
    assert len({r.doc_id for r in found}) >= 0.98 * 400


def test_compact_windows_are_the_wide_nodes_of_the_cartesian_tree():
    hashes = np.random.default_rng(3).integers(0, 40, 200).astype(np.uint64)
    expected = []
    for i, h in enumerate(hashes):
        a, b = i, i + 1
        while a > 0 and hashes[a - 1] >= h:
            a -= 1
        while b < len(hashes) and hashes[b] > h:
            b += 1
        if h and b - a >= 6:
            expected.append((i, a, b))
    assert list(zip(*(x.tolist() for x in passages.compact_windows(hashes, 6)), strict=True)) == expected


@pytest.mark.parametrize("block_bytes", [50, 4 << 20])
def test_benchmark_windows(spark, texts, monkeypatch, block_bytes):
    """Two items that follow each other in a text are one hit, but not one match; small blocks change nothing."""
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = random.Random(7)
    items = {i: " ".join(rng.choices(VOCABULARY, k=k)) for i, k in enumerate((1, 4, 12, 30))}
    items[4] = " ".join(texts[3].split()[:15]).upper().replace(" ", "--").replace("É", "é")
    docs = texts | {1000: f"ka {items[2]} lo, {items[1]}. {items[3]}", 1001: f"{items[2]} {items[3]} {items[2]}"}
    windows = {i: [t.lower().replace("--", " ").split()[k : k + 10] for k in range(max(1, len(t.replace('--', ' ').split()) - 9))] for i, t in items.items()}
    found = decontamination.contamination(spark.createDataFrame(list(docs.items()), "doc_id long, text string"),
                                          spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    for row in found:
        words = re.findall(r"\w+", docs[row.doc_id])
        hit, seen = set(), set()
        for item, parts in windows.items():
            for part in parts:
                for k in range(len(words) - len(part) + 1):
                    if words[k : k + len(part)] == part:
                        hit.update(range(k, k + len(part)))
                        seen.add(item)
        assert (row.n_words, row.n_hit, row.n_items) == (len(words), len(hit), len(seen))
        assert row.items_sha256 == hashlib.sha256(",".join(sorted(map(str, seen))).encode()).hexdigest()
        whole = [f" {t.lower().replace('--', ' ')} " for t in items.values()]
        runs = (n for k in sorted(hit) for n in range(1, 31) if hit.issuperset(range(k, k + n)) and any(f" {' '.join(words[k : k + n])} " in t for t in whole))
        assert row.longest_match == max(runs, default=0)


def test_quality_measures_and_order(spark, texts):
    docs = texts | {1000: "buy now\n" * 60, 1001: "# win $ " * 60}
    found = {r.doc_id: r for r in quality.quality_report(spark.createDataFrame(list(docs.items()), "doc_id long, text string")).collect()}
    for i, text in docs.items():
        words, lines = text.split(), [x for x in text.split("\n") if x.strip()]
        windows = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        repeated = {k + s for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for s in range(3)}
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words)) and not (row.base_failed and row.kept)
    names = list(quality.RULES)
    texts_ = quality.Texts([t.encode() for t in docs.values()])
    assert [x is None for x in quality.rejected_by(texts_, names)] == [x is None for x in quality.rejected_by(texts_, names[::-1])]


def test_mixture_meets_its_weights_and_is_repeatable(spark):
    docs = spark.range(6000).selectExpr("id doc_id", "repeat('x', 10 + int(id % 7)) text", "if(id % 10 = 0, 'small', 'large') source")
    mixed = mixing.mix_sources(docs, {"small": 1.0, "large": 1.0}, repetition=2.0)
    counts = Counter((r.doc_id, r.source) for r in mixed.collect())
    assert counts == Counter((r.doc_id, r.source) for r in mixing.mix_sources(docs.repartition(7), {"small": 1.0, "large": 1.0}, 2.0).collect())
    for source, rate in (("small", 10.0), ("large", 2 / 1.8)):
        own = np.array([counts.get((i, source), 0) for i in range(6000) if (i % 10 == 0) == (source == "small")])
        assert own.mean() == pytest.approx(rate, rel=0.06) and own.var() == pytest.approx(rate, rel=0.2)


def test_shards_are_contiguous_and_nearly_equal(spark):
    rng = random.Random(2)
    rows = [(i, "x" * rng.randrange(200)) for i in range(3000)]
    found = sorted(sharding.shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string"), 7).collect())
    assert [(r.shard, r.slot) for r in found] == sorted((r.shard, r.slot) for r in found)
    sizes = Counter()
    for r in found:
        sizes[r.shard] += r.size
    assert len(sizes) == 7 and max(sizes.values()) - min(sizes.values()) <= 2 * 208
    assert all([r.slot for r in found if r.shard == s] == list(range(sum(r.shard == s for r in found))) for s in range(7))


def test_mixed_languages_are_split_into_spans(spark):
    rng = random.Random(4)
    kinds = {"aa": ["bana", "naba", "abana", "nana"], "bb": ["kirst", "tirsk", "skirt", "irkst"], "ru": ["вода", "река", "берег"]}
    docs = spark.createDataFrame([(" ".join(rng.choices(w, k=30)), lang) for lang, w in kinds.items() for _ in range(20)], "text string, lang string")
    text = " ".join(rng.choices(kinds["aa"], k=12) + rng.choices(kinds["bb"], k=20) + rng.choices(kinds["ru"], k=5))
    row = language.identify(spark.createDataFrame([(1, text)], "doc_id long, text string"), language.train(docs)).first()
    assert [(s.first_word, s.end_word, s.lang) for s in row.spans] == [(0, 12, "aa"), (12, 32, "bb"), (32, 37, "ru")]
    assert row.lang_pred == "bb" and 0 < row.score < 1


def test_license_with_small_changes(spark):
    license_text = next(t.text for t in license_templates() if t.license == "MIT")
    text = "Some words first. " + license_text.replace("publish, ", "").replace("Software without", "work without") + " And more."
    row, = licenses.find_licenses(spark.createDataFrame([(1, text), (2, "Permission is granted to no one.")], "doc_id long, text string")).collect()
    assert (row.doc_id, row.license, row.first_word) == (1, "MIT", 3) and 0.95 < row.coverage < 1


def test_short_notices_with_another_first_or_last_word(spark):
    """The notices are made up for the test."""
    notices = [(f"L{i}", " ".join(f"w{i}x{k}" for k in range(5))) for i in range(30)]
    texts = [x for _, notice in notices for x in (f"Other {notice.split(' ', 1)[1]}", f"{notice.rsplit(' ', 1)[0]} other")]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), notices).collect()
    assert sorted((r.doc_id, r.license, r.coverage) for r in found) == [(i, f"L{i // 2}", 0.8) for i in range(60)]


def test_every_license_text_is_found_in_a_changed_copy(spark):
    """One word in 15 is made up, and 60 words are put in between; copies are found whole and under their own name."""
    rng, full = random.Random(3), [t for t in license_templates() if len(t.text) > 400]
    texts = []
    for template in full:
        words = [w if i < 12 else changed([w], 1 / 15, rng)[0] for i, w in enumerate(template.text.split())]
        cut = len(words) // 3
        texts.append(" ".join(["Here"] * 20 + words[:cut] + rng.choices(VOCABULARY, k=60 if len(words) > 900 else 0) + words[cut:] + ["end"] * 9))
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    long = {r.doc_id: r for r in found if r.end_word - r.first_word > 40}
    assert [long[i].license for i in range(len(full))] == [t.license for t in full]
    assert all(0.85 < r.coverage < 1 and r.first_word < 24 for r in long.values()) and len(long) == len(full)


def test_notices_in_a_row_and_their_names(spark):
    rows = {
        1: ("Released under the MIT License. " * 250, ["MIT"] * 250),
        2: ("Licensed under the Apache License, Version 2.0. Released under the MIT License.", ["Apache-2.0", "MIT"]),
        3: ("Released under the Sunflower License. Licensed under the terms of the law.", []),
        4: ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
        5: ("This work is licensed under the GNU Lesser General Public License, version 3.", ["LGPL-3.0"]),
        6: ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", ["CC-BY-NC-4.0"]),
        7: ("Licensed under CC BY-NC-SA 4.0.", ["CC-BY-NC-SA-4.0"]),
        8: ("It is free: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the "
            "Free Software Foundation, either version 3 of the License, or any later version.", ["AGPL-3.0"]),
    }
    docs = spark.createDataFrame([(i, text) for i, (text, _) in rows.items()], "doc_id long, text string")
    found = sorted(licenses.find_licenses(docs).collect(), key=lambda r: (r.doc_id, r.first_word))
    assert {i: [r.license for r in found if r.doc_id == i] for i in rows} == {i: names for i, (_, names) in rows.items()}


def test_alignment_finds_the_longest_common_words_of_random_rows():
    """Within the band, an alignment of equal sequences with scattered changes has all their common words."""
    rng = random.Random(8)
    for _ in range(50):
        template = np.array(rng.sample(range(1000), 40), np.uint64)
        lost = set(rng.sample(range(2, 38), 5))
        copy = np.array([2000 + i if i in lost else w for i, w in enumerate(template.tolist())], np.uint64)
        before = rng.randrange(20)
        words = np.concatenate((np.full(before, 3000, np.uint64), copy, np.full(7, 3000, np.uint64)))
        assert licenses.align(template, words, before + rng.randint(-3, 3)) == (35, before, before + 40)


def test_main_text_of_a_page(spark):
    long = "Rain fell for days, and the river rose; nobody slept in the houses near the bank that week. " * 2
    page = (f"<html><head><title>T</title><script>var a = '<p>no</p>';</script></head><body><nav><a href='/'>Home</a></nav><article><h1>Rain &amp; mud</h1>"
            f"<p>{long}</p><p>It <b>end</b>ed.<br>Then\n\n sun.</article><aside><p>{long} ASIDE</p></aside><form><p>{long} FORM</p></form><footer>&copy; X</footer></body></html>")
    row = html_text.extract(spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")).first()
    assert row.text == f"Rain & mud {long.strip()} It ended. Then sun." and row.n_chars == len(row.text)


@pytest.mark.parametrize("opened", ["<button>Share", "<select><option>One<option>Two", "<svg><g><path d='M0 0'>", "<object><param name='a'>Old", "<canvas>Old"])
def test_text_after_an_element_without_end_tag_is_kept(opened):
    """The broken page is made up for the test."""
    long = "The committee met on Tuesday to discuss the harbour, which had been delayed for years. Few believed that it would open in May."
    model = html_text.Model(html_text.LABELLED_PAGES)
    for page in (f"<body><article><h1>Harbour</h1>{opened}<p>{long}</p><p>{long}</p></article></body>",
                 f"<body><div>{opened}</div><article><h1>Harbour</h1><p>{long}</p><p>{long}</p></article><footer><button>Top</button></footer></body>"):
        assert html_text.main_text(page, model) == f"Harbour {long} {long}"
    closed = "<noscript><p>Turn scripts on.</p></noscript><svg><svg></svg><text>No</text></svg>"
    assert html_text.main_text(f"<article><h1>Harbour</h1>{closed}<p>{long}</p><p>{long}</p></article>", model) == f"Harbour {long} {long}"


def test_comments_that_look_like_articles_are_left_out():
    long = "The committee met on Tuesday to discuss the harbour, which had been delayed for years. Few believed that it would open in May. "
    model = html_text.Model(html_text.LABELLED_PAGES)
    page = (f"<body><article><h1>Harbour</h1><p>{long}<p>{long}</article><section class='comments'><article class='comment'><p>{long} REPLY</p></article>"
            f"</section></body>")
    assert html_text.main_text(page, model) == f"Harbour {long}{long}".strip()
    assert html_text.main_text(f"<body><p>{long}</p><p>{long}</p></body>", model) == f"{long}{long}".strip()


def test_lists_as_of_the_fetch(spark):
    rng, start = random.Random(8), datetime(2024, 1, 1)
    hosts = ["a.org", "x.a.org", "b.net", "y.x.a.org"]
    changes = [(rng.choice("lm"), rng.choice([*hosts, "a.org/p/", "net"]), start + timedelta(hours=rng.randrange(50)), rng.random() < 0.6) for _ in range(60)]
    captures = [(f"https://{rng.choice(hosts)}:80/{rng.choice(['', 'p/', 'p/q/z?a=/b/', 'r'])}", start + timedelta(hours=rng.randrange(60))) for _ in range(200)]
    found = url_filter.judge_captures(spark.createDataFrame(captures, "url string, fetched_at timestamp"),
                                      spark.createDataFrame(changes, "list_name string, entry string, changed_at timestamp, listed boolean"))
    for row in found.collect():
        host, path = re.match(r"https://([^:]+):80/(.*)", row.url).groups()
        lists = set()
        for name, entry in {(c[0], c[1]) for c in changes}:
            domain, _, folder = entry.partition("/")
            if (host == domain or host.endswith("." + domain)) and path.split("?")[0].startswith(folder):
                past = [(c[2], c[3]) for c in changes if c[:2] == (name, entry) and c[2] <= row.fetched_at]
                if past and max(past)[1]:
                    lists.add(name)
        assert row.lists == sorted(lists), row
