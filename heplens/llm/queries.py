"""The corpus operators with production settings, each over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heplens.llm import (decontamination, language, near_copies, near_vectors, packing, passages, quality,
                         sharding, suffixes)
from heplens.sources.tables import read_table

SHARDS = 16


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents dealt to 16 equal shards, with the shard each would have among 17."""
    return sharding.assign_shards(read_table(spark, data_dir, "documents"), [1.0] * SHARDS)


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into windows of up to 4096 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file())


def fold(id_col: str, folds: int) -> Column:
    """A document's fold, by the CRC-32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels of four folds in five."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(fold("doc_id", 5) != 0)
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all documents, learned from three folds in four."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit_language(docs.where(fold("doc_id", 4) != 2))
    found = language.identify_language(docs, model)
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents holding ten words in a row of a benchmark item."""
    found = decontamination.find_contamination(read_table(spark, data_dir, "documents"),
                                               read_table(spark, data_dir, "benchmark"))
    items = F.sort_array("items")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def remove_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without strings of 50 bytes that an earlier document has."""
    cleaned = suffixes.remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def remove_repeated_word_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without passages of 35 words that stand anywhere else too."""
    cleaned = passages.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in groups of near copies, similarity 0.85 or more."""
    return near_copies.find_near_copies(read_table(spark, data_dir, "documents"))


def group_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of one label in groups of cosine 0.93 or more."""
    return near_vectors.find_near_vectors(read_table(spark, data_dir, "embeddings"))
