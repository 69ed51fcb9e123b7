"""Near copies among documents by min-max hashing, confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heplens.llm.components import connected_components, exact_clusters
from heplens.llm.text import (LOWER_VALUES, NOT_SPACE, TextChunk, id_and_text, mix, span_hashes, text_chunks,
                              window_hashes, word_bounds)
from heplens.sources.tables import stage_table

WORDS = 5
# Each permutation gives a minimum and a maximum, so 60 permutations fill 24
# bands of 5 values.  Documents of similarity 0.85 miss each other in all bands
# once in a million times.
PERMUTATIONS = 60
BAND_VALUES = 5
# Candidate groups beyond so many shingles are compared in pairs of blocks.
GROUP_SHINGLES = 1 << 23

_random = np.random.default_rng(20_240_501)
MULTIPLIERS = _random.integers(0, 1 << 63, PERMUTATIONS, np.uint64) * np.uint64(2) + np.uint64(1)
MASKS = _random.integers(0, 1 << 63, PERMUTATIONS, np.uint64)


def shingle_sets(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct hashed shingles, sorted, one after another, with their bounds."""
    starts, ends = word_bounds(chunk, NOT_SPACE)
    words = span_hashes(chunk.buf, starts, ends, LOWER_VALUES)
    bounds = np.searchsorted(starts, chunk.bounds).tolist()
    shingles = window_hashes(words, WORDS)
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= WORDS:
            sets.append(np.unique(shingles[a:b - WORDS + 1]))
        else:  # the whole sequence is the only shingle
            sets.append(window_hashes(words[a:b], b - a) + np.uint64(b - a) if a < b else words[:0])
    return np.concatenate([*sets, words[:0]]), np.cumsum([0, *map(len, sets)])


def band_hashes(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Band hashes of non-empty sets.  Minima and maxima of a permutation go to different bands."""
    low, high = [], []
    for factor, mask in zip(MULTIPLIERS, MASKS):
        placed = (values ^ mask) * factor
        low.append(np.minimum.reduceat(placed, bounds[:-1]))
        high.append(np.maximum.reduceat(placed, bounds[:-1]))
    signature = np.stack(low + high, 1).reshape(len(bounds) - 1, -1, BAND_VALUES)
    bands = np.zeros(signature.shape[:2], np.uint64) + np.arange(signature.shape[1], dtype=np.uint64)
    for i in range(BAND_VALUES):
        bands = mix(bands ^ signature[:, :, i])
    return bands.view(np.int64)


def _signature_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        values, bounds = shingle_sets(chunk)
        sizes = np.diff(bounds)
        full = np.flatnonzero(sizes)
        digest = np.zeros((2, len(sizes)), np.uint64)
        bands = [None] * len(sizes)
        if len(full):
            packed = np.append(bounds[full], bounds[-1])
            for i, salt in enumerate((np.uint64(1), np.uint64(1 << 40))):
                digest[i, full] = np.add.reduceat(mix(values + salt), packed[:-1])
            for i, row in zip(full.tolist(), band_hashes(values, packed)):
                bands[i] = row
        yield pa.RecordBatch.from_arrays(
            [chunk.table["id"].combine_chunks(), pa.array(sizes), *(pa.array(d.view(np.int64)) for d in digest),
             pa.array(bands, pa.list_(pa.int64()))], ["id", "n", "digest1", "digest2", "bands"])


def _set_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        values, bounds = shingle_sets(chunk)
        rows = [values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays([chunk.table["id"].combine_chunks(), chunk.table["component"].combine_chunks(),
                                          pa.array(rows, pa.binary())], ["id", "component", "shingles"])


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Clusters of sets linked by a similarity of at least ``percent`` hundredths."""
    size = np.array([len(s) for s in sets])
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(size)])
    owner = np.repeat(np.arange(len(sets)), size)[np.argsort(shingle, kind="stable")]
    count = np.bincount(shingle)
    first = np.cumsum(count) - count

    def links_of(item: int) -> np.ndarray:
        own = shingle[bounds[item]:bounds[item + 1]]
        n = count[own]
        holders = owner[np.repeat(first[own] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        shared = np.bincount(holders, minlength=len(sets))
        return np.flatnonzero(100 * shared >= percent * (size[item] + size - shared))

    common = np.add.reduceat(count[shingle], bounds[:-1])
    return exact_clusters(len(sets), np.argsort(-common, kind="stable"), links_of)


def _cluster_group(table: pa.Table, percent: int) -> pa.Table:
    """Exact clusters of all candidate groups in the table, as links to each cluster's first member."""
    table = table.sort_by([("group", "ascending"), ("id", "ascending")])
    ids, group = table["id"].to_numpy(), table["group"].to_numpy()
    sets = [np.frombuffer(s.as_py(), np.uint64) for s in table["shingles"]]
    edges = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]])).tolist()
    found = [np.zeros((0, 2), np.int64)]
    for a, b in zip(edges[:-1], edges[1:]):
        if b - a > 1:
            _, lead, cluster = np.unique(linked_sets(sets[a:b], percent), return_index=True, return_inverse=True)
            found.append(np.stack([ids[a:b], ids[a:b][lead[cluster]]], 1))
    a, b = np.concatenate(found).T
    return pa.table([pa.array(a), pa.array(b)], ["a", "b"])


def find_near_copies(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose five-word shingle sets overlap by at least ``percent`` hundredths.

    Words are runs of anything but ASCII white space, A-Z lower-cased; fewer
    than five words are one shingle.  Returns doc_id, n_shingles, component_id
    (the smallest id reachable over links) and kept (whether that is the
    document itself).

    Documents with one shingle set form a class, which goes on as its smallest
    id.  Classes that share a band are candidates; the candidates' groups are
    then clustered exactly on their full sets.  A group too large for one task
    is compared in pairs of blocks.

    Null and empty texts have no shingles and link with nothing.  Rows with a
    null id are kept and link with nothing; rows that share an id share its
    component.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = id_and_text(docs, id_col, text_col)
    signatures = stage_table(texts.mapInArrow(
        _signature_task, "id bigint, n bigint, digest1 bigint, digest2 bigint, bands array<bigint>"), "signatures")
    classes = stage_table(signatures.where("n > 0 and id is not null").groupBy("digest1", "digest2", "n").agg(
        F.min("id").alias("class"), F.any_value("bands").alias("bands")), "classes")
    # A band links its classes with the smallest one, not with each other.
    bands = classes.select("class", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("class").alias("b"), F.max("class").alias("_last")).where("b < _last")
    candidates = connected_components(bands.join(shared, "band").select(F.col("class").alias("a"), "b"))

    members = candidates.join(classes.select(F.col("class").alias("node"), "n"), "node")
    groups = members.groupBy("component").agg(F.ceil(F.sum("n") / GROUP_SHINGLES).alias("blocks"))
    chosen = candidates.select(F.col("node").alias("id"), "component")
    # The texts are dealt by id at every size; only candidates' texts go on to Python.
    sets = texts.join(chosen.hint("merge"), "id").select("id", "component", "text").mapInArrow(
        _set_task, "id bigint, component bigint, shingles binary")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    dealt = sets.join(groups, "component").select("id", "component", "shingles", block.alias("_own"), other.alias("_other"))
    pair = F.xxhash64("component", F.least("_own", "_other"), F.greatest("_own", "_other"))
    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def cluster(table):
        return _cluster_group(table, percent)

    links = (dealt.select("id", "shingles", pair.alias("group"), F.pmod(pair, F.lit(buckets)).alias("bucket"))
             .groupBy("bucket").applyInArrow(cluster, "a bigint, b bigint"))
    same = signatures.where("n > 0 and id is not null").join(
        classes.select("digest1", "digest2", "n", "class"), ["digest1", "digest2", "n"])
    copies = same.where("id <> class").select(F.col("id").alias("a"), F.col("class").alias("b"))
    components = connected_components(links.unionAll(copies)).withColumnRenamed("node", "id")
    component = F.coalesce("component", "id")
    return signatures.join(components, "id", "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
