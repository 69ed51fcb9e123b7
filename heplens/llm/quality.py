"""A text quality score from boosted trees over document statistics."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heplens.llm.text import LOWER_VALUES, NOT_SPACE, TextChunk, id_and_text, span_hashes, text_chunks, word_bounds

# At most so many labelled documents train the trees; more add little to
# trees over some twenty statistics.
TRAINING_ROWS = 20_000


def _bytes_of(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for first, last in ranges:
        table[first:last + 1] = 1
    return table


BYTE_SHARES = {
    "lower": _bytes_of((0x61, 0x7A)),
    "upper": _bytes_of((0x41, 0x5A)),
    "digit": _bytes_of((0x30, 0x39)),
    "space": _bytes_of((0x20, 0x20), (0x09, 0x09)),
    "newline": _bytes_of((0x0A, 0x0A), (0x0D, 0x0D)),
    "beyond_ascii": _bytes_of((0x80, 0xFF)),
    "sentence_marks": _bytes_of((0x2C, 0x2C), (0x2E, 0x2E)),
    "loud_marks": _bytes_of((0x21, 0x21), (0x3F, 0x3F)),
    "symbols": _bytes_of((0x22, 0x2B), (0x2F, 0x2F), (0x3C, 0x3E), (0x40, 0x40), (0x5B, 0x60), (0x7B, 0x7E)),
    "control": _bytes_of((0x00, 0x08), (0x0E, 0x1F), (0x7F, 0x7F)),
}
FEATURES = [*BYTE_SHARES, "log_words", "word_length", "long_words", "short_words", "capitalised", "marked_end",
            "repeats_last", "distinct_words", "words_a_line"]


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring bounds, 0 for empty ranges."""
    out = np.zeros(len(bounds) - 1)
    full = np.flatnonzero(bounds[:-1] < bounds[1:])
    if len(full):
        out[full] = np.add.reduceat(values, bounds[full], dtype=np.int64)
    return out


def document_statistics(chunk: TextChunk) -> np.ndarray:
    """One row of ``FEATURES`` for each document of the chunk."""
    size = np.maximum(np.diff(chunk.bounds), 1)
    columns = [_sums(table[chunk.buf], chunk.bounds) / size for table in BYTE_SHARES.values()]
    lines = columns[4] * size + 1
    starts, ends = word_bounds(chunk, NOT_SPACE)
    bounds = np.searchsorted(starts, chunk.bounds)
    n = np.diff(bounds)
    words = np.maximum(n, 1)
    doc = np.repeat(np.arange(len(n)), n)
    length = ends - starts
    hashes = span_hashes(chunk.buf, starts, ends, LOWER_VALUES)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])
    keys = np.sort((doc.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    letters = BYTE_SHARES["lower"] | BYTE_SHARES["upper"] | BYTE_SHARES["beyond_ascii"] | BYTE_SHARES["digit"]
    columns += [np.log1p(n), _sums(length, bounds) / words, _sums(length > 15, bounds) / words,
                _sums(length < 3, bounds) / words, _sums(BYTE_SHARES["upper"][chunk.buf[starts]], bounds) / words,
                _sums(1 - letters[chunk.buf[ends - 1]], bounds) / words, _sums(again, bounds) / words,
                _sums(new, bounds) / words, n / lines]
    return np.stack(columns, 1).astype(np.float32)


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth, node by node in arrays.

    The children of node ``i`` are ``2 i + 1`` (value at most the threshold)
    and ``2 i + 2``; ``leaves`` follow the last level.
    """

    prior: float
    features: np.ndarray  # trees x nodes
    thresholds: np.ndarray
    leaves: np.ndarray  # trees x leaves

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row, all trees at once."""
        trees = np.arange(len(self.features))
        node = np.zeros((len(rows), len(trees)), np.int64)
        inner = self.features.shape[1]
        while len(trees) and node.size and node[0, 0] < inner:
            values = rows[np.arange(len(rows))[:, None], self.features[trees, node]]
            node = 2 * node + 1 + (values > self.thresholds[trees, node])
        total = self.leaves[trees, node - inner].sum(1) if len(trees) else 0.0
        return 1 / (1 + np.exp(-(self.prior + total * np.ones(len(rows)))))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
              bins: int = 64, penalty: float = 1.0) -> BoostedTrees:
    """Gradient boosting of the log loss over histograms of binned features.

    Without labels of both kinds the score is a constant: the smoothed share of ones.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    prior = float(np.log(share / (1 - share)))
    inner, n_features = 2 ** depth - 1, rows.shape[1]
    if len(np.unique(labels)) < 2:
        return BoostedTrees(prior, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    cuts = np.quantile(rows, np.arange(1, bins) / bins, axis=0).astype(np.float32)
    binned = np.stack([np.searchsorted(cuts[:, f], rows[:, f]) for f in range(n_features)], 1)
    cell = binned + np.arange(n_features) * bins
    margin = np.full(len(rows), prior)
    features = np.zeros((trees, inner), np.int64)
    thresholds = np.full((trees, inner), np.inf, np.float32)
    leaves = np.zeros((trees, inner + 1))
    every = np.arange(len(rows))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            flat = ((node - first)[:, None] * (n_features * bins) + cell).ravel()
            shape = (width, n_features, bins)
            g, h = (np.bincount(flat, np.repeat(w, n_features), np.prod(shape)).reshape(shape).cumsum(2)
                    for w in (slope, curve))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + penalty) + (all_g - g) ** 2 / (all_h - h + penalty) - all_g ** 2 / (all_h + penalty)
            gain = gain[:, :, :-1].reshape(width, -1)
            best = gain.argmax(1)
            useful = gain[np.arange(width), best] > 1e-6
            feature, cut = best // (bins - 1), best % (bins - 1)
            features[tree, first:first + width] = feature
            thresholds[tree, first:first + width] = np.where(useful, cuts[cut, feature], np.inf)
            at = node - first
            node = 2 * node + 1 + (useful[at] & (binned[every, feature[at]] > cut[at]))
        leaf = node - inner
        leaves[tree] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + penalty)
        margin += leaves[tree][leaf]
    return BoostedTrees(prior, features, thresholds, leaves)


def _statistics_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        rows = document_statistics(chunk)
        yield pa.RecordBatch.from_arrays(
            [chunk.table["label"].combine_chunks(), pa.array(list(rows), pa.list_(pa.float32()))], ["label", "features"])


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS, id_col: str = "doc_id",
                text_col: str = "text", label_col: str = "quality") -> BoostedTrees:
    """Train on the texts of at most ``max_rows`` labelled documents, chosen by a hash of their id.

    Null ids and null labels are left out; of repeated labels each counts.
    """
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id", "label").limit(max_rows))
    texts = id_and_text(docs, id_col, text_col).join(F.broadcast(chosen), "id").select("label", "text")
    rows = texts.mapInArrow(_statistics_task, "label int, features array<float>").toPandas()
    features = np.stack(rows["features"]) if len(rows) else np.zeros((0, len(FEATURES)), np.float32)
    return fit_trees(features, rows["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: BoostedTrees, threshold: float = 0.3, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Score every whole text: (doc_id, score, predicted).

    Null and empty texts are scored by their zero statistics.  Repeated rows
    each get a row; an empty table gives an empty result.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def task(batches):
        for chunk in text_chunks(batches):
            scores = sent.value.scores(document_statistics(chunk))
            yield pa.RecordBatch.from_arrays([chunk.table["id"].combine_chunks(), pa.array(scores)], ["doc_id", "score"])

    return (id_and_text(docs, id_col, text_col).mapInArrow(task, "doc_id bigint, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
