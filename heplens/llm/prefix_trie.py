"""The trie of shared conversation beginnings, built from range-partitioned sorted paths.

A conversation is a path of fixed-size turn records, so paths sort like the walk through their trie.  Sorted paths
are cut into ranges at splitter paths.  A node whose conversations lie in several ranges stands on a splitter's path;
these few nodes, the skeleton, are broadcast.  Each range finishes all its other nodes alone, in one pass that
remembers only the path it stands on, and adds up its part of the skeleton nodes.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heplens.llm.text import ship_package
from heplens.sources.tables import stage_table

# A turn's record: 12 bytes of the hash of its role and text, and its number of words.
HASH_BYTES, RECORD_BYTES = 12, 16
# Splitters are cut to so many turns, which bounds what is broadcast.
SPLITTER_TURNS = 256
SAMPLES_PER_RANGE = 20
# Conversations that end at one skeleton node travel in pieces of so many ids.
PIECE_IDS = 1 << 15
LOWEST_ID = -(1 << 63)
NOTHING = hashlib.sha256().hexdigest()

PARTS = ("conv_id bigint, depth bigint, parent_conv_id bigint, parent_joint int, n_convs bigint, n_children bigint, "
         "n_leaves bigint, saved_tokens bigint, ends_sha256 string, joint int, first_end bigint, ends binary")
NAMES = [c.split()[0] for c in PARTS.split(", ")]
TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
ARROW = pa.schema([(c.split()[0], TYPES[c.split()[1]]) for c in PARTS.split(", ")])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation's turn records in a row, in the order of its turns: (conv_id, path)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    record = F.concat(F.substring(F.md5(F.concat_ws(" ", F.length(role), role, text).cast("binary")), 1, 2 * HASH_BYTES),
                      F.lpad(F.hex(words), 2 * (RECORD_BYTES - HASH_BYTES), "0"))
    rows = turns.select("conv_id", F.struct("turn", record.alias("record")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = F.array_sort(F.collect_list("turn")).getField("record")
    return rows.where("conv_id is not null").groupBy("conv_id").agg(F.unhex(F.array_join(ordered, "")).alias("path"))


def records(path: bytes) -> list[bytes]:
    return [path[i:i + RECORD_BYTES] for i in range(0, len(path), RECORD_BYTES)]


class Skeleton:
    """The trie of the splitters' paths.  Its nodes are joints, numbered from the root (0), parents first."""

    def __init__(self, splitters: list[tuple[bytes, int]]):
        self.splitters = splitters
        self.joints: dict[tuple[int, bytes], int] = {}
        self.parents, self.depths, self.words = [-1], [0], [0]
        for path, _ in splitters:
            at = 0
            for record in records(path):
                new = self.joints.setdefault((at, record), len(self.parents))
                if new == len(self.parents):
                    self.parents.append(at)
                    self.depths.append(self.depths[at] + 1)
                    self.words.append(int.from_bytes(record[HASH_BYTES:], "big"))
                at = new


def fit_skeleton(paths: DataFrame, ranges: int) -> Skeleton:
    """Splitters that cut the sorted paths into about equal ranges, from a sample drawn by a hash of the ids."""
    step = max(1, paths.count() // (ranges * SAMPLES_PER_RANGE))
    size = SPLITTER_TURNS * RECORD_BYTES
    # Copies of one conversation are told apart by their ids, so they can fill several ranges.
    tie = F.when(F.length("path") <= size, F.col("conv_id")).otherwise(LOWEST_ID)
    sample = sorted((bytes(r[0]), r[1]) for r in paths.where(F.pmod(F.xxhash64("conv_id"), F.lit(step)) == 0).select(
        F.substring("path", 1, size), tie).collect())
    return Skeleton(sorted({sample[i * len(sample) // ranges] for i in range(1, ranges)} if sample else set()))


@dataclass(slots=True)
class _Node:
    """A node on the current path, with what its finished children and ended conversations add up to."""
    record: bytes
    joint: int | None
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    waiting: list = field(default_factory=list)  # rows of children that lack this node's conv_id
    digest: object = None
    ends: list = field(default_factory=list)

    def add(self, conv_id: int, n_convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs


class _Walk:
    """One pass over the sorted paths of a range; finished nodes gather in ``rows``."""

    def __init__(self, joints: dict):
        self.joints, self.stack, self.rows = joints, [], []

    def visit(self, path: bytes, conv_id: int) -> None:
        turns, depth = records(path), 0
        if not self.stack:
            self.stack.append(_Node(b"", 0))
        while depth < len(turns) and depth + 1 < len(self.stack) and self.stack[depth + 1].record == turns[depth]:
            depth += 1
        self.leave(depth + 1)
        for record in turns[depth:]:
            above = self.stack[-1].joint
            self.stack.append(_Node(record, None if above is None else self.joints.get((above, record))))
        node = self.stack[-1]
        node.add(conv_id, 1)
        if node.joint is not None:
            node.ends.append(conv_id)
            if len(node.ends) == PIECE_IDS:
                self._send_ends(node)
        elif node.digest is None:
            node.digest = hashlib.sha256(b"%d" % conv_id)
        else:
            node.digest.update(b",%d" % conv_id)

    def leave(self, height: int = 0) -> None:
        """Finish the nodes of the current path beyond the first ``height``."""
        while len(self.stack) > height:
            node = self.stack.pop()
            depth, above = len(self.stack), self.stack[-1] if self.stack else None
            if above:
                above.add(node.conv_id, node.n_convs)
            if node.joint is not None:
                if node.ends:
                    self._send_ends(node)
                self.rows.append((node.conv_id, depth, None, None, node.n_convs, node.n_children, node.n_leaves, node.saved,
                                  None, node.joint, None, None))
                continue
            leaves = node.n_leaves or 1
            saved = node.saved + (node.n_convs - 1) * int.from_bytes(node.record[HASH_BYTES:], "big")
            self.rows += [(*row[:2], node.conv_id, *row[3:]) for row in node.waiting]
            row = (node.conv_id, depth, None, above.joint, node.n_convs, node.n_children, leaves, saved,
                   node.digest.hexdigest() if node.digest else NOTHING, None, None, None)
            (above.waiting if above.joint is None else self.rows).append(row)
            above.n_children += 1
            above.n_leaves += leaves
            above.saved += saved

    def _send_ends(self, node: _Node) -> None:
        text = ",".join(map(str, node.ends)).encode()
        self.rows.append((None, None, None, None, 0, 0, 0, 0, None, node.joint, node.ends[0], text))
        node.ends = []

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [[]] * len(NAMES)
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, ARROW)], schema=ARROW)


def _digest_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each joint's pieces, which come in order, one after another."""
    joint, digest = None, None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["joint"] != joint:
                done.append((joint, digest))
                joint, digest = row["joint"], hashlib.sha256(row["ends"])
            else:
                digest.update(b"," + row["ends"])
        yield _digests(done)
    yield _digests([(joint, digest)])


def _digests(done: list) -> pa.RecordBatch:
    done = [(joint, digest.hexdigest()) for joint, digest in done if digest]
    return pa.RecordBatch.from_arrays([pa.array([j for j, _ in done], pa.int32()), pa.array([d for _, d in done], pa.string())],
                                      ["joint", "ends_sha256"])


def _joint_rows(parts: DataFrame, skeleton: Skeleton) -> DataFrame:
    """The skeleton's nodes, from the sums of their parts in all ranges; as many as the skeleton has."""
    sums = {r["joint"]: r for r in parts.where("joint is not null").groupBy("joint").agg(
        F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"))).collect()}
    children, leaves, saved = ({j: r[c] for j, r in sums.items()} for c in ("n_children", "n_leaves", "saved_tokens"))
    rows = []
    for joint in sorted(sums, reverse=True):  # children before parents
        above, r = skeleton.parents[joint], sums[joint]
        leaves[joint] = leaves[joint] or 1
        saved[joint] += (r["n_convs"] - 1) * skeleton.words[joint]
        if above >= 0:
            children[above] += 1
            leaves[above] += leaves[joint]
            saved[above] += saved[joint]
        rows.append((joint, r["conv_id"], skeleton.depths[joint], sums[above]["conv_id"] if above >= 0 else None, r["n_convs"],
                     children[joint], leaves[joint], saved[joint]))
    return parts.sparkSession.createDataFrame(
        rows, "joint int, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
              "n_leaves bigint, saved_tokens bigint")


def build_prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of conversations, with what sharing it would save.

    ``turns`` has conv_id, turn, role and text; a turn's words are runs of anything but ASCII white space.
    ``conversations`` (conv_id) may name more conversations, which have no turns.

    A node of depth d is a distinct sequence of d first turns (role and text); the root has depth 0.  Returns conv_id
    (the smallest of the conversations that begin so), depth, parent_conv_id (null for the root), n_convs, n_children,
    n_leaves (childless nodes from here down), saved_tokens (words not read again if every shared turn from here down is
    read once) and ends_sha256 (SHA-256 of the ids, ascending and comma-joined, of conversations that end here).

    Null turns come first, and turns with one number in the order of a hash of their content.  Null roles and texts are
    empty.  Repeated rows are repeated turns.  Rows without a conv_id are left out.  No conversation, no node.
    """
    spark = turns.sparkSession
    ship_package(spark)
    paths = stage_table(conversation_paths(turns, conversations), "paths")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    skeleton = fit_skeleton(paths, ranges)
    sent = spark.sparkContext.broadcast(skeleton)

    @F.arrow_udf("int")
    def range_of(path: pa.Array, conv_id: pa.Array) -> pa.Array:
        splitters = sent.value.splitters
        return pa.array([bisect_right(splitters, key) for key in zip(path.to_pylist(), conv_id.to_pylist())], pa.int32())

    def finish_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walk, current = _Walk(sent.value.joints), None
        for batch in batches:
            for number, path, conv_id in zip(*(batch.column(c).to_pylist() for c in ("range", "path", "conv_id"))):
                if number != current:
                    walk.leave()
                    current = number
                walk.visit(path, conv_id)
            yield walk.take()
        walk.leave()
        yield walk.take()

    dealt = paths.withColumn("range", range_of("path", "conv_id")).repartition(ranges, "range")
    parts = stage_table(dealt.sortWithinPartitions("range", "path", "conv_id").mapInArrow(finish_nodes, PARTS), "nodes")
    joints = _joint_rows(parts, skeleton)
    ends = parts.where("ends is not null").select("joint", "first_end", "ends").repartition("joint").sortWithinPartitions(
        "joint", "first_end").mapInArrow(_digest_ends, "joint int, ends_sha256 string")

    own: list[str | Column] = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                               "ends_sha256"]
    above = joints.select(F.col("joint").alias("parent_joint"), F.col("conv_id").alias("_above"))
    finished = parts.where("joint is null").join(F.broadcast(above), "parent_joint", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "_above"))
    shared = joints.join(ends, "joint", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NOTHING)))
    return finished.select(own).unionAll(shared.select(own))
