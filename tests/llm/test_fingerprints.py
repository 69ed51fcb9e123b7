"""Fingerprints against full shingle sets."""

from __future__ import annotations

from pyspark.sql import functions as F

from heplens.llm import fingerprints
from tests.llm.samples import frame, odd_documents, prose


def shingles(text: str | None) -> set[bytes]:
    raw, n = (text or "").encode(), fingerprints.SHINGLE_BYTES
    return {raw[i:i + n] for i in range(max(len(raw) - n + 1, 1))} if raw else set()


def test_containment_of_unequal_texts_is_close_to_that_of_full_sets(spark):
    long = prose(1, 20_000)
    texts = {1: long, 2: long[:9000], 3: prose(2, 3000) + " " + long[50_000:70_000], 4: prose(3, 3000), 5: long}
    found = fingerprints.fingerprint_documents(frame(spark, list(texts.items())))
    pairs = found.alias("a").join(found.alias("b"), F.col("a.doc_id") < F.col("b.doc_id")).select(
        F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"),
        fingerprints.containment(F.col("a.fingerprint"), F.col("b.fingerprint")).alias("near"))
    for r in pairs.collect():
        a, b = shingles(texts[r.a]), shingles(texts[r.b])
        assert abs(r.near - len(a & b) / min(len(a), len(b))) < 0.06, (r.a, r.b)
    sizes = {r.doc_id: len(r.fingerprint) for r in found.collect()}
    assert abs(sizes[1] * 2 ** fingerprints.SCALE_BITS / len(shingles(long)) - 1) < 0.05


def test_odd_texts_and_merged_fingerprints(spark):
    docs = odd_documents()
    found = fingerprints.fingerprint_documents(frame(spark, docs))
    rows = found.collect()
    assert len(rows) == len(docs)
    by_text, by_id = {}, dict(docs)
    for r in rows:
        text = by_id[r.doc_id] or ""
        assert r.n_chars == len(text) and by_text.setdefault(text, r.fingerprint) == r.fingerprint
        assert r.fingerprint == sorted(set(r.fingerprint)) and bool(r.fingerprint) == bool(text)
    merged = fingerprints.merge_fingerprints(found.withColumn("odd", F.col("doc_id") % 2), "odd").collect()
    assert {r.odd: set(r.fingerprint) for r in merged} == {
        odd: {h for r in rows if r.doc_id % 2 == odd for h in r.fingerprint} for odd in (0, 1)}
    assert fingerprints.fingerprint_documents(frame(spark, [])).count() == 0


def test_empty_fingerprints_are_alike_only_to_each_other(spark):
    texts = [(1, None), (2, ""), (3, "x")]
    sketch = {r.doc_id: r.fingerprint for r in fingerprints.fingerprint_documents(frame(spark, texts)).collect()}
    pairs = spark.createDataFrame([(sketch[1], sketch[2]), (sketch[1], sketch[3]), (sketch[3], sketch[3])],
                                  "a array<int>, b array<int>")
    assert [r[0] for r in pairs.select(fingerprints.containment(F.col("a"), F.col("b"))).collect()] == [1.0, 0.0, 1.0]
