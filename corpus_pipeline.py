"""From raw documents to packed training sequences.

The stages run in order; each is written as Parquet and read again before the
next.  All but the last return documents with the columns they were given.
Documents are tracked by ``doc_id``: rows without one are left out, and of rows
that share one a single row stays.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heplens.llm import decontamination, language, near_copies, packing, suffixes
from heplens.sources.tables import read_table, stage_table

# Something other than white space of any kind.
VISIBLE = r"[^\s\p{Z}]"

# A document with so large a share of its words in benchmark passages goes as a whole.
MAX_CONTAMINATION = 0.8
# Documents whose shingle sets overlap by so many hundredths are near copies.
NEAR_COPY_PERCENT = 80


def tracked(docs: DataFrame) -> DataFrame:
    """The documents with ids, each id once; of rows that share one, that with the smallest hash stays."""
    docs = docs.where("doc_id is not null")
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    columns = [F.col(f"`{name}`") for name in docs.columns]
    return docs.groupBy("doc_id").agg(F.min_by(F.struct(*columns), F.xxhash64(*columns)).alias("_row")).select("_row.*")


def unused(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if the documents have a column of that name."""
    while name in map(str.lower, docs.columns):
        name += "_"
    return name


def with_texts(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """The documents in ``texts`` (doc_id, new_text), with the new text and its length."""
    new = unused(docs, "new_text")
    columns = {"text": F.col(new)}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.length(new).cast(docs.schema["n_chars"].dataType)
    kept = docs.drop("text").join(texts.select("doc_id", F.col("new_text").alias(new)), "doc_id")
    return kept.withColumns(columns).select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give documents without a ``lang`` the language found; drop those whose language cannot be told.

    These are null texts and texts without a letter.  Without a single labelled text no language can be learned; the
    same documents go, and ``lang`` stays null.
    """
    docs = tracked(docs)
    model = language.fit_language(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = unused(docs, "found")
    known = docs.withColumn(found, language.language_of(F.col("text"), model)).where(F.col(found) != language.UNKNOWN)
    return known.withColumn("lang", F.coalesce("lang", found)).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.  Null and empty texts stay."""
    docs = tracked(docs)
    copies = near_copies.find_near_copies(docs, NEAR_COPY_PERCENT).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 50 bytes that an earlier document has.

    A document that is left with white space only goes; one that loses nothing stays, be it null or empty.
    """
    docs = tracked(docs)
    cut = suffixes.remove_repeated_bytes(docs, whole_characters=True)
    text = F.col("kept").cast("string")
    return with_texts(docs, cut.where((F.col("n_removed") == 0) | text.rlike(VISIBLE)).select(
        "doc_id", text.alias("new_text")))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages; a document that is little else goes.  Null and empty texts stay."""
    docs = tracked(docs)
    found = decontamination.find_contamination(docs, read_table(spark, sf_dir, "benchmark"), with_text=True)
    return with_texts(docs, found.where(F.col("n_hit") <= MAX_CONTAMINATION * F.col("n_words")).select(
        "doc_id", F.col("clean_text").alias("new_text")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens, with their ids, into windows of up to 4096 tokens.  Null texts are empty."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer, with_ids=True)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-copy removal", drop_near_copies),
    ("repeated-string removal", cut_repeats),
    ("benchmark decontamination", cut_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
