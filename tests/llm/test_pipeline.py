"""The corpus pipeline and each of its stages, on a small made-up corpus."""

import pytest

import corpus_pipeline
from tradelake.llm.language import keep_known_languages

ITEM = "A farmer has 17 sheep and buys 25 more at the market. How many sheep does the farmer have now?"


@pytest.fixture
def corpus(spark, prose, tmp_path):
    """Documents in two invented languages, with copies, a recurring line, a benchmark item and odd rows, written as tables."""
    def other(words, seed):
        return prose(words, seed).translate(str.maketrans("abdefiklmnorstu", "øåæðžþčšřżłńśťů"))

    rows = [(n, prose(60, n) if n % 2 else other(60, n), "en" if n % 2 else "pl") for n in range(1, 41)]
    rows += [(50, prose(60, 1) + " more", "en"), (51, prose(60, 3), "en"), (52, f"{prose(50, 52)} {ITEM} {prose(50, 53)}", "en"),
             (53, None, "en"), (54, "", None), (55, "12 34 !", "en"), (56, prose(60, 56), None), (56, prose(60, 56), None)]
    rows = [(i, f"{t}\nShare this page with your friends today" if i in (5, 7, 9, 11) else t, lang) for i, t, lang in rows]
    spark.createDataFrame([(*r, "web") for r in rows], "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_every_stage_takes_effect(spark, corpus):
    docs, left = spark.read.parquet(f"{corpus}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, corpus)
        assert kept.columns == docs.columns
        left.append(sorted(r.doc_id for r in kept.collect()))
        docs = kept
    known = [*range(1, 41), 50, 51, 52, 56, 56]
    assert left[0] == known
    assert left[1] == [n for n in known if n != 51]  # a copy of a long line and nothing else
    assert {r.doc_id for r in docs.collect() if "Share this page" in r.text} == {5}
    assert left[2] == [*range(1, 41), 52, 56]
    assert left[3] == [*range(1, 41), 56]
    encoded = {r.doc_id: r for r in corpus_pipeline.run(spark, corpus).collect()}
    assert sorted(encoded) == left[3]
    assert all(r.decodes and r.n_tokens for r in encoded.values())


def test_stages_take_empty_tables(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    assert keep_known_languages(spark, docs, corpus).count() == 0
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs, corpus).count() == 0
