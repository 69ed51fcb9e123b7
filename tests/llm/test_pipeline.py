"""The pipeline's stages one after another on odd documents."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tests.llm.samples import odd_documents, prose


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the word tokenizer file in TOKENIZER_DIR")
def test_stages_keep_clean_documents_and_columns(spark, scratch):
    item = prose(90, 20)
    rows = [(d, t, "aa", None, 7) for d, t in odd_documents()] + [
        (40, prose(91, 50) + " " + item + " " + prose(92, 50), "aa", "s", 1), (41, prose(93, 80), None, "s", 1),
        (None, "no id", "aa", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = f"{scratch}/{name.replace(' ', '-')}"
        result = stage(spark, docs, scratch)
        assert result.columns == docs.columns
        if not kept:
            assert {r.lang for r in result.collect()} == {"aa"}
        result.write.parquet(out)
        docs = spark.read.parquet(out)
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert {12, 13, 14, 16, 17, 18, None}.isdisjoint(kept[0]) and len(kept[0]) == docs.sparkSession.createDataFrame(
        rows, "a bigint, b string, c string, d string, e bigint").where("a is not null").select("a").distinct().count() - 6
    assert 3 in kept[1] and 5 not in kept[1] and 9 not in kept[1]
    assert kept[3][41] == prose(93, 80) and item not in kept[3][40] and item in kept[2][40]
    assert corpus_pipeline.STAGES[-1][1](spark, docs, scratch).select("doc_id").distinct().count() == len(kept[3])


def test_near_copies_from_four_fifths_go(spark, scratch):
    words = prose(94, 120).split()
    near, far = words.copy(), words.copy()
    near[30] = near[80] = "changed"  # 106 of 126 shingles shared: 0.84
    far[20] = far[50] = far[80] = "other"  # 101 of 131 shared: 0.77
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate((words, near, far))],
                                 "doc_id bigint, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, scratch).collect()} == {0, 2}


def test_documents_without_any_language_label_stay(spark, scratch):
    docs = spark.createDataFrame([(d, t, None) for d, t in odd_documents()] + [(50, "текст", None), (51, "日本", None)],
                                 "doc_id bigint, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, scratch).collect()}
    assert kept == {d for d, _ in odd_documents()} - {12, 13, 14, 16, 17, 18} | {50, 51}


def test_clashing_names_blank_rests_and_repeated_ids(spark, scratch):
    one, two = prose(95, 40), prose(96, 40)
    rows = [(1, one), (2, two), (3, one + "\n" + two), (4, "\u2003\n"), (5, prose(97, 30)), (5, prose(98, 30))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'clash' AS New_Text", "'x' AS found")
    kept = {r.doc_id: r.text for r in corpus_pipeline.cut_repeats(spark, docs, scratch).collect()}
    assert kept.keys() == {1, 2, 4, 5}  # nothing but the line break is left of 3
    assert {corpus_pipeline.tracked(docs.repartition(n)).where("doc_id = 5").first().text for n in (1, 2, 7)} == {kept[5]}
