"""Each text operator on null, empty, long, repeated and missing rows, with clashing extra columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelforge.llm import decontamination, html_text, language, licenses, mixing, ngram_join, passages, quality, sharding, url_filter

SCHEMA = "doc_id long, text string, lang string, source string, hits int, shard int, n_words string"
WORDS = " ".join(f"word{i} of the {i}th kind" for i in range(60))
ROWS = [
    (1, WORDS, "en", "a", 1, 1, "x"), (1, WORDS, "en", "a", 1, 1, "x"), (2, None, None, None, None, None, None),
    (3, "", "en", None, 2, 2, ""), (4, " \n\t ", None, "b", 3, 3, "y"), (5, "One.", "en", "b", 4, 4, "z"),
    (6, "длинный текст " * 40_000, "ru", "a", 5, 5, "x"), (None, WORDS, "en", "a", 6, 6, "x"), (7, "\x00 12 !?", "en", "a", 6, 6, "x"),
]


@pytest.fixture(scope="module", params=["odd", "empty"])
def docs(spark, request):
    return spark.createDataFrame(ROWS if request.param == "odd" else [], SCHEMA)


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, "word3 of the 3th kind word4 of the 4th kind"), (None, "One."), (2, None), (2, " ")], "item_id long, text string")


def test_every_row_has_a_result(docs, benchmark):
    n = docs.count()
    model = language.train(docs)
    reports = [quality.quality_report(docs), ngram_join.near_copies(docs), sharding.shard_by_bytes(docs, 4),
               decontamination.contamination(docs, benchmark), language.identify(docs, model),
               html_text.extract(docs.select(F.col("doc_id").alias("page_id"), F.col("lang").alias("url"), F.col("text").alias("html")))]
    for report in reports:
        assert len(report.collect()) == n


def test_filters_keep_all_columns(docs, benchmark):
    some = docs.count() > 0
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == ({1, None} if some else set())
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.schema == docs.schema
    assert {r.doc_id: r.hits for r in clean.collect()} == ({2: None, 3: 2, 4: 3, 5: 4, 6: 5, 7: 6} if some else {})
    one = ngram_join.keep_one(docs)
    assert one.columns == docs.columns and one.count() == (8 if some else 0)


def test_null_and_empty_texts_link_with_nothing(spark):
    found = {r.doc_id: r for r in ngram_join.near_copies(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items() if i in (2, 3, 4, 5)} == {2: (0, 2), 3: (0, 3), 4: (0, 4), 5: (1, 5)}
    assert found[None].component_id is None and found[None].n_shingles == found[1].n_shingles


def test_searches_return_only_found_rows(docs):
    assert licenses.find_licenses(docs).count() == 0
    assert passages.repeated_passages(docs).count() == 0


def test_mixture_of_nothing_and_of_null_sources(docs):
    assert mixing.mix_sources(docs, {}).count() == 0
    mixed = mixing.mix_sources(docs, mixing.tempered_weights(docs), repetition=3.0)
    assert mixed.columns == docs.columns
    assert {r.source for r in mixed.collect()} <= {"a", "b", None}


def test_urls_without_host_time_or_list(spark):
    captures = spark.sql("""SELECT * FROM VALUES ('http://a.org/x', timestamp'2024-01-02'), (null, timestamp'2024-01-02'), ('http://a.org/x', null),
        ('no url', timestamp'2024-01-02'), ('http://a.org/x', timestamp'2024-01-02') AS t(url, fetched_at)""").withColumn("lists", F.lit(1))
    changes = spark.sql("""SELECT * FROM VALUES ('l', 'a.org', timestamp'2024-01-01', true), ('l', null, timestamp'2024-01-01', true),
        ('m', 'a.org', null, true), (null, 'b.org', timestamp'2024-01-01', null) AS t(list_name, entry, changed_at, listed)""")
    assert sorted(r.blocked for r in url_filter.judge_captures(captures, changes).collect()) == [False, False, False, True, True]
    assert not any(r.blocked for r in url_filter.judge_captures(captures, changes.limit(0)).collect())
