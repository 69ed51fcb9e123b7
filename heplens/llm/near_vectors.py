"""Near copies among embedding vectors by an inverted multi-index."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heplens.llm.components import connected_components
from heplens.llm.text import ship_package
from heplens.sources.tables import stage_table

# Codebooks are fitted on at most so many vectors; every vector is indexed.
TRAINING_ROWS = 10_000
# So many of them are compared with all vectors of their label, to see in which cells true neighbours lie.
SAMPLE_QUERIES = 4096
# With fewer true neighbours than this, invented ones among the vectors' own directions count too.
FEW_NEIGHBOURS = 1000
TARGET_RECALL = 0.999
CELL_ROWS = 1000
BLOCK_ROWS = 16_384
QUERY_ROWS = 1024
# Distances to all cells are computed for as many sampled vectors at once as keep within so many numbers.
GRID_NUMBERS = 1 << 22


def fit_codebook(rows: np.ndarray, size: int, rounds: int = 10) -> np.ndarray:
    """Centroids of ``rows`` by Lloyd's algorithm."""
    centroids = rows[np.linspace(0, len(rows) - 1, min(size, len(rows))).astype(int)]
    for _ in range(rounds):
        nearest = distances(rows, centroids).argmin(1)
        count = np.bincount(nearest, minlength=len(centroids))
        total = np.stack([np.bincount(nearest, column, len(centroids)) for column in rows.T], 1)
        centroids = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], centroids)
    return centroids


def distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (rows ** 2).sum(1)[:, None] - 2 * rows @ centroids.T + (centroids ** 2).sum(1)


@dataclass
class MultiIndex:
    """A codebook for either half of the vectors; a pair of centroids is a cell of the grid."""

    halves: tuple[np.ndarray, np.ndarray]
    visits: int = 1

    def half_distances(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of the rows' halves to the centroids of either codebook."""
        middle = self.halves[0].shape[1]
        return distances(rows[:, :middle], self.halves[0]), distances(rows[:, middle:], self.halves[1])

    def home(self, rows: np.ndarray) -> np.ndarray:
        """The nearest cell of each row, which it is indexed in."""
        left, right = self.half_distances(rows)
        return left.argmin(1) * right.shape[1] + right.argmin(1)

    def nearest(self, rows: np.ndarray, reach: float) -> list[list[int]]:
        """The cells that each row visits, its own first: a walk over the two sorted lists of half distances.

        The walk takes the cells in the order of their distances and ends after ``visits`` of them.  It leaves out
        those that hold nothing within the distance ``reach``: to get there, a vector would have to cross the planes
        halfway between its own centroids and the cell's.
        """
        found = []
        gaps = [np.sqrt(np.maximum(distances(half, half), 1e-12)) for half in self.halves]
        for both in zip(*self.half_distances(rows)):
            order = [np.argsort(d, kind="stable") for d in both]
            (left, right) = (d[o].tolist() for d, o in zip(both, order))
            cross = [(((d - d[o[0]]) / (2 * gap[o[0]]))[o] ** 2).tolist() for d, o, gap in zip(both, order, gaps)]
            cells, taken, heap = [], 0, [(left[0] + right[0], 0, 0)]
            while heap and taken < self.visits:
                _, i, j = heappop(heap)
                taken += 1
                if cross[0][i] + cross[1][j] <= reach ** 2 or taken == 1:
                    cells.append(int(order[0][i]) * len(right) + int(order[1][j]))
                if j + 1 < len(right):
                    heappush(heap, (left[i] + right[j + 1], i, j + 1))
                if j == 0 and i + 1 < len(left):
                    heappush(heap, (left[i + 1] + right[0], i + 1, 0))
            found.append(cells)
        return found


def _unit(rows: np.ndarray) -> np.ndarray:
    norm = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(norm > 0, norm, 1)


def fit_index(rows: np.ndarray, codes: int, similarity: float) -> MultiIndex:
    """Fit the codebooks, and a least number of nearest cells to visit.

    That number finds the target recall of neighbours lying just at the
    threshold ``similarity`` in random directions.  ``widen`` raises it to
    what true neighbours take.
    """
    rows = _unit(rows)
    middle = (rows.shape[1] + 1) // 2
    index = MultiIndex((fit_codebook(rows[:, :middle], codes), fit_codebook(rows[:, middle:], codes)))
    index.visits = invented_visits(index, rows, np.random.default_rng(7).standard_normal(rows.shape), similarity)
    return index


def invented_visits(index: MultiIndex, rows: np.ndarray, towards: np.ndarray, similarity: float) -> int:
    """Cells to visit from unit vectors for neighbours just at the threshold, in the directions of ``towards``."""
    away = _unit(towards - (towards * rows).sum(1, keepdims=True) * rows)
    neighbours = similarity * rows + math.sqrt(1 - similarity ** 2) * away
    ranks = cell_ranks(index, rows, np.arange(len(rows)), index.home(neighbours))
    return int(np.quantile(ranks, TARGET_RECALL, method="higher")) + 1


def cell_ranks(index: MultiIndex, rows: np.ndarray, queries: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """How many cells are nearer to row ``queries[i]`` than ``cells[i]``; ``queries`` ascend."""
    ranks = np.empty(len(queries), np.int64)
    step = max(1, GRID_NUMBERS // math.prod(map(len, index.halves)))
    for start in range(0, len(rows), step):
        left, right = index.half_distances(rows[start:start + step])
        grid = (left[:, :, None] + right[:, None, :]).reshape(len(left), -1)
        a, b = np.searchsorted(queries, [start, start + step])
        asked = grid[queries[a:b] - start, cells[a:b]]
        grid.sort(axis=1)
        ranks[a:b] = [np.searchsorted(grid[q], value) for q, value in zip(queries[a:b] - start, asked)]
    return ranks


def widen(index: MultiIndex, rows: np.ndarray, similarity: float, queries: np.ndarray, cells: np.ndarray,
          count: np.ndarray) -> None:
    """Raise the visits until they find the target recall of true neighbours.

    Row ``queries[i]`` has ``count[i]`` of them in ``cells[i]``.  The recall
    holds over all neighbours and also as the mean over the rows that have any,
    so a dense group does not outweigh the rest.
    """
    rows = _unit(rows)
    if count.sum() < FEW_NEIGHBOURS:
        index.visits = max(index.visits, invented_visits(index, rows, np.roll(rows, 1, axis=0), similarity))
    if len(queries):
        ranks = cell_ranks(index, rows, queries, cells)
        order = np.argsort(ranks)
        for weight in (count, count / np.bincount(queries, count)[queries]):
            reached = np.cumsum(weight[order])
            last = np.searchsorted(reached, TARGET_RECALL * reached[-1])
            index.visits = max(index.visits, int(ranks[order[last]]) + 1)


def _neighbour_task(batches: Iterable[pa.RecordBatch], indexes: dict[int, MultiIndex], similarity: float,
                    asked: dict[tuple[int, str], tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    """Counts of the sampled vectors' true neighbours by cell.

    ``asked`` has the sample by dimension and label: numbers, classes and unit vectors.
    """
    for batch in batches:
        found = [np.zeros((0, 4), np.int64)]
        length = pc.list_value_length(batch["vector"])
        for size, index in indexes.items():
            part = batch.filter(pc.equal(length, size))
            rows = _unit(part["vector"].flatten().to_numpy().reshape(-1, size).astype(float)).astype(np.float32)
            ids, labels = part["class"].to_numpy(), part["label"].to_numpy(zero_copy_only=False)
            for label in set(labels):
                if (size, label) not in asked:
                    continue
                own = np.flatnonzero(labels == label)
                cells = np.concatenate([index.home(rows[own[i:i + QUERY_ROWS]].astype(float))
                                        for i in range(0, len(own), QUERY_ROWS)])
                own, cells = own[np.argsort(cells, kind="stable")], np.sort(cells)
                first = np.flatnonzero(np.diff(cells, prepend=-1))
                numbers, classes, queries = asked[size, label]
                for i in range(0, len(queries), QUERY_ROWS):
                    near = queries[i:i + QUERY_ROWS] @ rows[own].T >= similarity
                    near &= classes[i:i + QUERY_ROWS, None] != ids[own]
                    count = np.add.reduceat(near, first, axis=1, dtype=np.int64)
                    a, b = np.nonzero(count)
                    found.append(np.stack([np.full(len(a), size), numbers[i + a], cells[first[b]], count[a, b]], 1))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found).T], ["size", "query", "cell", "n"])


def fit_indexes(classes: DataFrame, similarity: float) -> dict[int, MultiIndex]:
    """An index for each dimension, from a sample of the classes and its true neighbours among all of them."""
    shape = classes.agg(F.count("*"), F.count_distinct("label")).first()
    codes = max(2, math.ceil(math.sqrt(shape[0] / max(shape[1], 1) / CELL_ROWS)))
    sample: dict[int, list] = {}
    for r in (classes.orderBy(F.xxhash64("class"), "class").limit(TRAINING_ROWS)
              .select("class", "label", "vector").toLocalIterator()):
        sample.setdefault(len(r[2]), []).append((r[0], r[1], np.array(r[2], np.float32)))
    sample = {n: rows for n, rows in sample.items() if n > 1}
    indexes = {n: fit_index(np.stack([r[2] for r in rows]).astype(float), codes, similarity)
               for n, rows in sample.items()}
    asked = {}
    for n, rows in sample.items():
        labels = np.array([r[1] for r in rows[:SAMPLE_QUERIES]], object)
        for label in set(labels):
            own = np.flatnonzero(labels == label)
            asked[n, label] = own, np.array([rows[i][0] for i in own]), _unit(
                np.stack([rows[i][2] for i in own]).astype(float)).astype(np.float32)
    sent = classes.sparkSession.sparkContext.broadcast((indexes, similarity, asked))

    def neighbours(batches):
        return _neighbour_task(batches, *sent.value)

    found = (classes.select("class", "label", "vector").mapInArrow(
        neighbours, "size bigint, query bigint, cell bigint, n bigint")
        .groupBy("size", "query", "cell").agg(F.sum("n").alias("n")).toPandas().sort_values(["size", "query"]))
    for n, rows in sample.items():
        own = found[found["size"] == n]
        widen(indexes[n], np.stack([r[2] for r in rows[:SAMPLE_QUERIES]]).astype(float), similarity,
              *(own[name].to_numpy(np.int64) for name in ("query", "cell", "n")))
    return indexes


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one dimension, sent as float32 bytes, in double precision."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(len(column), -1).astype(float)


def _place_task(batches: Iterable[pa.RecordBatch], indexes: dict[int, MultiIndex],
                similarity: float) -> Iterator[pa.RecordBatch]:
    """Cells that each vector visits, its own first; one without an index for its dimension goes to cell 0."""
    reach = math.sqrt(2 - 2 * similarity) + 1e-6  # of unit vectors with that cosine
    for batch in batches:
        vectors = [np.array(v, np.float32) for v in batch["vector"].to_pylist()]
        visits: list = [[0]] * len(vectors)
        for size, index in indexes.items():
            own = [i for i, v in enumerate(vectors) if len(v) == size]
            for a in range(0, len(own), QUERY_ROWS):
                rows = np.stack([vectors[i] for i in own[a:a + QUERY_ROWS]]).astype(float)
                for i, cells in zip(own[a:a + QUERY_ROWS], index.nearest(_unit(rows), reach)):
                    visits[i] = cells
        yield pa.RecordBatch.from_arrays(
            [batch["class"], batch["label"], batch["copies"], pa.array([v.tobytes() for v in vectors], pa.binary()),
             pa.array(visits, pa.list_(pa.int32()))], ["class", "label", "copies", "vector", "visits"])


def star_links(linked: np.ndarray, queries: np.ndarray, members: np.ndarray) -> np.ndarray:
    """The links' connected groups as pairs (id, smallest id in the group)."""
    rows, columns = linked.any(1), linked.any(0)
    linked, queries, members = linked[rows][:, columns], queries[rows], members[columns]
    low, least, none = queries.copy(), members.copy(), np.iinfo(np.int64).max
    while len(low):
        low = np.minimum(low, np.where(linked, least, none).min(1))
        lower = np.minimum(least, np.where(linked, low[:, None], none).min(0))
        if (lower == least).all():
            break
        least = lower
    return np.stack([np.concatenate([queries, members]), np.concatenate([low, least])], 1)


def _one_sided(linked: np.ndarray, copies: np.ndarray, homes: np.ndarray, visits: pa.Array) -> np.ndarray:
    """For each member, its links with visitors whose own cells (``homes``) it does not visit."""
    member, visited = pc.list_parent_indices(visits).to_numpy(), visits.flatten().to_numpy()
    count = np.zeros(linked.shape[1], np.int64)
    for home in np.unique(homes):
        own = homes == home
        links = copies[own] @ linked[own]
        links[member[visited == home]] = 0
        count += links
    return count


def _compare_cell(queries: pa.Table, members: pa.Table, similarity: float) -> pa.Table:
    """Exact cosines of a cell's visitors and members: link counts and the links' groups.

    A link counts for the visitor here.  It counts for the member where that visits the other's cell, or else here too.
    """
    found = []
    if queries.num_rows and members.num_rows:
        ids, copies, index = members["class"].to_numpy(), members["copies"].to_numpy(), _matrix(members["vector"])
        norms, visits = np.linalg.norm(index, axis=1), members["visits"].combine_chunks()
        for start in range(0, queries.num_rows, QUERY_ROWS):
            part = queries.slice(start, QUERY_ROWS)
            own, rows = part["class"].to_numpy(), _matrix(part["vector"])
            linked = rows @ index.T / (np.linalg.norm(rows, axis=1)[:, None] * norms) >= similarity
            linked &= own[:, None] != ids
            count = linked @ copies
            back = _one_sided(linked, part["copies"].to_numpy(), part["home"].to_numpy(), visits)
            some, missed = count > 0, back > 0
            stars = star_links(linked, own, ids)
            found.append(np.concatenate([np.stack([own[some], own[some], count[some]], 1),
                                         np.stack([ids[missed], ids[missed], back[missed]], 1),
                                         np.pad(stars, ((0, 0), (0, 1)))]))
    a, b, n = np.concatenate([*found, np.zeros((0, 3), np.int64)]).T
    return pa.table([pa.array(a), pa.array(b), pa.array(n)], ["a", "b", "links"])


def find_near_vectors(vectors: DataFrame, similarity: float = 0.93, id_col: str = "vec_id",
                      vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of one label whose cosine is at least ``similarity``.

    Returns vec_id, n_links (other vectors linked directly), component_id (the
    smallest id reachable) and kept (whether that is the vector itself).

    Equal vectors of a label form a class that is compared once.  Codebooks on
    vector halves make a grid of cells; every class is indexed in its own cell
    and compared exactly with the members of the nearest cells, as many as the
    target recall takes for the true neighbours of a sample.  Every link found
    counts at both ends.  A cell with very many members is compared in pairs
    of blocks.  Counts and groups leave a task, never all pairs.

    Null labels, and vectors that are null, zero or hold null or non-finite
    components, link with nothing, nor do vectors of different lengths.  Rows
    with a null id are left as they are; repeated rows are linked with each
    other.  An empty table gives an empty result.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("string").alias("label"),
                          F.col(vector_col).cast("array<float>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite
                        & F.exists("vector", lambda x: x != 0)).withColumns(
        {"hash1": F.xxhash64("vector"), "hash2": F.xxhash64(F.reverse("vector"), "label")})
    classes = stage_table(usable.groupBy("label", "hash1", "hash2").agg(
        F.min("id").alias("class"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")), "vectors")

    indexes = fit_indexes(classes, similarity)

    def place(batches):
        return _place_task(batches, indexes, similarity)

    placed = stage_table(classes.select("class", "label", "copies", "vector").mapInArrow(
        place, "class bigint, label string, copies bigint, vector binary, visits array<int>"), "cells")
    cell = ["label", "size", "cell"]
    placed = placed.withColumns({"size": F.length("vector"), "home": F.col("visits")[0]})
    members = placed.withColumn("cell", F.col("home"))
    blocks = members.groupBy(*cell).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    block, every = F.pmod(F.xxhash64("class"), F.col("blocks")), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    queries = placed.withColumn("cell", F.explode("visits")).drop("visits")
    queries = queries.join(blocks, cell).withColumn("visitor", block).withColumn("member", every)
    members = members.join(blocks, cell).withColumn("member", block).withColumn("visitor", every)
    group = [*cell, "visitor", "member"]
    columns = [F.col(name).alias(name) for name in (*group, "class", "copies", "vector")]  # apart in either use
    home, visits = F.col("home").alias("home"), F.col("visits").alias("visits")

    def compare(visitors, inside):
        return _compare_cell(visitors, inside, similarity)

    found = stage_table(queries.select(*columns, home).groupBy(*group).cogroup(
        members.select(*columns, visits).groupBy(*group))
        .applyInArrow(compare, "a bigint, b bigint, links bigint"), "vector-links")
    counts = found.groupBy(F.col("a").alias("class")).agg(F.sum("links").alias("links"))
    per_class = (classes.select("label", "hash1", "hash2", "class", "copies").join(counts, "class", "left")
                 .join(connected_components(found.select("a", "b")).withColumnRenamed("node", "class"), "class", "left"))
    known = usable.select("id", "label", "hash1", "hash2").join(per_class, ["label", "hash1", "hash2"]).select(
        "id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "class").alias("component_id"))
    lone = rows.where(~F.coalesce(F.col("id").isNotNull() & F.col("label").isNotNull() & finite
                                  & F.exists("vector", lambda x: x != 0), F.lit(False)))
    return known.unionAll(lone.select("id", F.lit(0).cast("bigint"), "id")).select(
        F.col("id").alias("vec_id"), "n_links", "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
