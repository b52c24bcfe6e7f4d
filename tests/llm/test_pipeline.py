"""The chain from raw documents to shards, on made-up rows whose fate is known."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = ("the river rose and nobody in town slept that night because water came over old walls while people carried their "
         "books to upper rooms then waited for morning with lamps tea bread songs stories maps ropes boats dogs").split()


def prose(seed: int, n: int = 160) -> str:
    rng = random.Random(seed)
    words = [w for _ in range(n // 20) for w in rng.sample(WORDS, 20)]
    return ". ".join(" ".join(words[i : i + 10]).capitalize() for i in range(0, len(words), 10)) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    exam = prose(999, 40)
    rows = [(i, prose(i)) for i in range(60)]
    rows += [(100 + i, prose(i) + " Again.") for i in range(20)]
    rows += [(200 + i, f"{prose(500 + i)} {exam} {prose(600 + i)}") for i in range(5)]
    rows += [(300, None), (301, ""), (302, "Buy now! " * 80), (None, prose(700))]
    spark.createDataFrame([(i, t, None if i == 3 else "en", None if i == 4 else f"s{(i or 0) % 3}", len(t or "")) for i, t in rows], SCHEMA) \
        .write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, exam), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_takes_out_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.schema == spark.read.parquet(f"{folder}/documents.parquet").schema
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    good = {*range(60), *range(100, 120), *range(200, 205), None}
    assert kept[0] == good
    assert len(kept[1]) == len(good) - 20 and all((i in kept[1]) != (100 + i in kept[1]) for i in range(20))
    assert kept[2] == kept[1] - set(range(200, 205))


def test_the_result_is_sharded_and_holds_only_clean_documents(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    texts = {prose(i) for i in range(60)} | {prose(i) + " Again." for i in range(20)} | {prose(700)}
    assert len(rows) > 20 and {r.text for r in rows} <= texts
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_empty_documents_give_an_empty_result(spark, folder, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
