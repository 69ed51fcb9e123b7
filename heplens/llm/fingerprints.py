"""Document fingerprints: threshold-scaled sketches that compare texts of very unequal length."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heplens.llm.text import BYTE_VALUES, TextChunk, ship_package, span_hashes, text_chunks

# A shingle is a string of so many bytes, so texts without spaces between words have shingles too.
SHINGLE_BYTES = 12
# One shingle hash in 2^SCALE_BITS is kept, whatever the length of its text.
SCALE_BITS = 4
HASH_BITS = 31


def sketches(chunk: TextChunk) -> pa.Array:
    """The kept shingle hashes of each document, distinct and ascending."""
    size = np.diff(chunk.bounds)
    count = np.where(size > 0, np.maximum(size - SHINGLE_BYTES + 1, 1), 0)
    first = np.cumsum(count) - count
    doc = np.repeat(np.arange(len(size)), count)
    starts = np.arange(count.sum()) - first[doc] + chunk.bounds[doc]
    ends = np.minimum(starts + SHINGLE_BYTES, chunk.bounds[doc + 1])
    hashes = span_hashes(chunk.buf, starts, ends, BYTE_VALUES)
    keep = hashes >> np.uint64(64 - SCALE_BITS) == 0
    full = np.flatnonzero(count)
    if len(full):
        none_kept = full[np.add.reduceat(keep, first[full], dtype=np.int64) == 0]
        for i in none_kept:
            keep[first[i] + hashes[first[i]:first[i] + count[i]].argmin()] = True
    values = (hashes[keep] >> np.uint64(64 - SCALE_BITS - HASH_BITS)) & np.uint64((1 << HASH_BITS) - 1)
    kept = np.unique((doc[keep] << HASH_BITS) | values.astype(np.int64))
    bounds = np.searchsorted(kept >> HASH_BITS, np.arange(len(size) + 1))
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()),
                                    pa.array(kept & ((1 << HASH_BITS) - 1), pa.int32()))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a whole text, an ascending ``array<int>`` of shingle hashes.

    Every hash below a fixed fraction of the range stays, so the hashes that two
    texts share are a fair sample of the shingles they share, however unequal
    the texts are, and the fingerprint of several texts together is the union of
    theirs.  A text without any such hash keeps its smallest one instead.
    Equal texts have equal fingerprints.  That of a null or empty text is empty.
    """
    ship_package(SparkSession.active())

    @F.arrow_udf("array<int>")
    def sketch(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.concat_arrays([*map(sketches, text_chunks([batch])), pa.array([], pa.list_(pa.int32()))])

    return sketch(text.cast("binary"))


def containment(a: Column, b: Column) -> Column:
    """How much of the shorter text is in the longer one, from their fingerprints: 0 to 1.

    Two empty fingerprints are alike (1); an empty one has nothing in common with another (0).
    """
    smaller = F.least(F.size(a), F.size(b))
    return F.when(smaller > 0, F.size(F.array_intersect(a, b)) / smaller).otherwise((a == b).cast("double"))


def merge_fingerprints(rows: DataFrame, *keys: str, column: str = "fingerprint") -> DataFrame:
    """One fingerprint for all texts of each group of ``keys``: (keys, fingerprint).

    Hashes are made distinct before they are gathered, so copies of a text add nothing to a large group.
    """
    each = rows.select(*keys, F.explode(column).alias("_hash")).distinct()
    return each.groupBy(*keys).agg(F.sort_array(F.collect_list("_hash")).alias("fingerprint"))


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every whole text: (doc_id, n_chars, fingerprint).

    Null texts count as empty.  Repeated rows each get a row, and an empty
    table gives an empty result.  The work of a text grows with its length only.
    """
    return docs.select(F.col(id_col).alias("doc_id"),
                       F.coalesce(F.length(text_col), F.lit(0)).cast("bigint").alias("n_chars"),
                       fingerprint(F.col(text_col)).alias("fingerprint"))
