"""Dealing records to weighted shards by rendezvous hashing, in DataFrame operations only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of a shard are numbered bucket by bucket.  The number of buckets bounds
# the table of bucket offsets, whatever the number of records.
SLOT_BUCKETS = 4096


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard with the highest score for ``key``.

    Shard ``i`` scores ``weight / -ln(u)``, where ``u`` in (0, 1) is a hash of
    the key and ``i``.  Shards win keys in proportion to their weights, and a
    shard that is added or grows takes keys only into itself.  All null keys
    share one shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive, one for each shard")
    scores = F.array(*(F.lit(float(w)) / -F.log(
        (F.shiftrightunsigned(F.xxhash64(key, F.lit(i)), 11).cast("double") + 0.5) / float(1 << 53))
        for i, w in enumerate(weights)))
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def number_rows(rows: DataFrame, group: str, order: Sequence[str], number: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, with no group in one task.

    Rows fall into ``SLOT_BUCKETS`` buckets by a hash of the ``order`` columns;
    a row's number is its rank in its bucket plus the sizes of the buckets
    before it.  The offsets table has at most groups x ``SLOT_BUCKETS`` rows.
    """
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(SLOT_BUCKETS)).cast("int"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(group, "_bucket").count().select(
        group, "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    ranked = rows.withColumn("_rank", F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order)))
    return (ranked.join(F.broadcast(offsets), [group, "_bucket"])
            .withColumn(number, (F.col("_before") + F.col("_rank") - 1).cast("bigint"))
            .drop("_bucket", "_before", "_rank"))


def assign_shards(docs: DataFrame, weights: Sequence[float], new_weight: float = 1.0,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its shard, its place there, and its shard once one more is added.

    Only the id and the weights decide the shard, so copies of a text may go
    to different shards.  ``size`` is the text's UTF-8 bytes plus 1; a null
    text counts as empty.  Repeated ids share a shard and get slots of their
    own.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit("").cast("binary"))
    rows = docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"),
        rendezvous_shard(F.col(id_col), weights).alias("shard"),
        rendezvous_shard(F.col(id_col), [*weights, new_weight]).alias("grown_shard"))
    return number_rows(rows, "shard", ["doc_id", "text_crc32"], "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def write_shards(docs: DataFrame, path: str, weights: Sequence[float], id_col: str = "doc_id") -> None:
    """Write the documents with all their columns as one folder ``shard=<n>`` per shard."""
    docs.withColumn("shard", rendezvous_shard(F.col(id_col), weights)).write.partitionBy("shard").parquet(path)
