"""Image file listings straight from folders or zip archives.

Ingestion (:mod:`heplens.sources.images`) starts from a binary file listing
with the columns ``path, archive, modified, n_bytes, content``.  Two ways to
build it:

* :func:`scan_image_folder` reads an already extracted folder tree with
  Spark's binary file source.
* :func:`extract_archives` reads the members of zip archives without
  unpacking them to disk first.  One small task per archive reads the
  archive's central directory (names, sizes and offsets only); the member
  list is then spread over many tasks, and each task reads just its own
  members' bytes.  No archive passes through one task or the driver as a
  whole, so archives far larger than a task's memory work.  Archives must
  sit on a file system that every executor mounts under the same path.

:func:`scan_new_samples` only lists the samples of a folder tree, each scan those added since the last.
:func:`unpack_archives` writes the members as files instead, for trainers that read a folder tree.

Member paths become ``<out_root>/<top folder>/<rest>``, where an optional
``rename`` maps an archive's top folder to another name, as a ``mv`` after
unzipping would.  Members that would land outside ``out_root`` (absolute
names or ``..`` parts) are dropped, like directory entries.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import itertools
import os
import posixpath
import shutil
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from heplens.session import local_path, prepare_python_udfs
from heplens.sources.images import is_sample_path
from heplens.sources.tables import read_stored, write_table

LISTING_SCHEMA = "path string, archive string, modified timestamp_ntz, n_bytes bigint, content binary"
_MEMBER_SCHEMA = "archive_path string, archive string, member string, modified timestamp_ntz, n_bytes bigint"


def scan_image_folder(spark: SparkSession, root: str, archive: str | None = None,
                      glob: str | None = None) -> DataFrame:
    """Every file below ``root`` in the listing layout, read by Spark's binary file source.

    ``archive`` names the origin of the files (default: the last folder of
    ``root``); ``glob`` optionally keeps only file names matching it.
    Spark's file sources skip zero-byte files, so an empty file is missing
    here rather than quarantined as undecodable; :func:`extract_archives`
    lists empty members.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    origin = archive or posixpath.basename(root.rstrip("/"))
    return reader.load(root).select(
        F.col("path"), F.lit(origin).alias("archive"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified"),
        F.col("length").cast("long").alias("n_bytes"), F.col("content"))


SCAN_SCHEMA = "path string, dataset string, split string, class_name string, n_bytes bigint, scan int"


def _class_folders(root: str):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _ in batches:
            folders = [""]
            for _ in range(3):
                folders = [posixpath.join(folder, entry.name) for folder in folders
                           for entry in os.scandir(os.path.join(root, folder)) if entry.is_dir()]
            yield pd.DataFrame({"folder": folders}, dtype=object)
    return find


def _files_in(root: str, rows: int = 10_000):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for folder in batch["folder"]:
                with os.scandir(os.path.join(root, folder)) as entries:
                    while some := list(itertools.islice(entries, rows)):
                        yield pd.DataFrame([(f"{folder}/{entry.name}", entry.stat().st_size) for entry in some
                                            if entry.is_file()], columns=["path", "n_bytes"])
    return find


def scan_new_samples(spark: SparkSession, root: str, scans: str, scan: int) -> DataFrame:
    """The samples below ``root`` that no other scan has listed yet; nothing is decoded.

    Samples lie at ``DATASET/SPLIT/CLASS/NAME.png``, by the path rules of ingestion; empty and broken files count.  The
    table at ``scans`` remembers what every scan has listed.  Number the scans upwards: one that was interrupted is
    done again under its number, and one that had finished returns the same files again.  Each class folder is listed by
    one task, as a stream of names, so ``root`` must be a folder that every executor mounts under the same path.
    """
    prepare_python_udfs(spark)
    folder = local_path(root)
    folders = spark.range(0, 1, 1, 1).mapInPandas(_class_folders(folder), "folder string")
    files = folders.repartition(spark.sparkContext.defaultParallelism, "folder").mapInPandas(
        _files_in(folder), "path string, n_bytes bigint")
    parts = F.split("path", "/", -1)
    samples = files.where(is_sample_path(F.slice(parts, 2, F.size(parts)))).select(
        "path", parts[0].alias("dataset"), parts[1].alias("split"), parts[2].alias("class_name"), "n_bytes",
        F.lit(scan).alias("scan"))
    known = read_stored(spark, scans, SCAN_SCHEMA)
    if known is not None:
        samples = samples.join(known.where(F.col("scan") != scan).select("path"), "path", "left_anti")
    return write_table(samples, scans, ["scan"]).where(F.col("scan") == scan)


def safe_member_path(name: str, rename: dict[str, str] | None = None) -> str | None:
    """Relative output path of a zip member, or None for directories and escaping names."""
    if not name or name.endswith("/") or name.startswith("/") or "\\" in name:
        return None
    parts = name.split("/")
    if any(p in ("", ".", "..") for p in parts):
        return None
    if rename and parts[0] in rename:
        parts[0] = rename[parts[0]]
    return "/".join(parts)


def _list_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for path in batch["path"]:
            with zipfile.ZipFile(local_path(path)) as zf:
                for info in zf.infolist():
                    if info.is_dir():
                        continue
                    rows.append((path, posixpath.basename(path), info.filename, dt.datetime(*info.date_time),
                                 int(info.file_size)))
        yield pd.DataFrame(rows, columns=["archive_path", "archive", "member", "modified", "n_bytes"])


def _read_members(out_root: str, rename: dict[str, str] | None):
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_archives: dict[str, zipfile.ZipFile] = {}
        try:
            for batch in batches:
                out = []
                for rec in batch.itertuples(index=False):
                    rel = safe_member_path(rec.member, rename)
                    if rel is None:
                        continue
                    zf = open_archives.get(rec.archive_path)
                    if zf is None:
                        zf = open_archives[rec.archive_path] = zipfile.ZipFile(local_path(rec.archive_path))
                    out.append((f"{out_root}{rel}", rec.archive, rec.modified, int(rec.n_bytes),
                                zf.read(rec.member)))
                yield pd.DataFrame(out, columns=["path", "archive", "modified", "n_bytes", "content"])
        finally:
            for zf in open_archives.values():
                zf.close()
    return read


def list_archive_members(spark: SparkSession, archives: str) -> DataFrame:
    """File members of the zip archives matched by ``archives`` (a path or glob), without content."""
    prepare_python_udfs(spark)
    paths = spark.read.format("binaryFile").load(archives).select("path")
    return paths.mapInPandas(_list_members, _MEMBER_SCHEMA)


def extract_archives(spark: SparkSession, archives: str, out_root: str = "file:/scratch/datasets/",
                     rename: dict[str, str] | None = None, members_per_task: int = 2_000) -> DataFrame:
    """The listing of every file member of the matched zip archives, as if unzipped below ``out_root``.

    The member list is repartitioned to about ``members_per_task`` members
    per task before any bytes are read, so one large archive is read by many
    tasks in parallel.
    """
    if not out_root.endswith("/"):
        out_root += "/"
    members = list_archive_members(spark, archives)
    n_members = members.count()
    tasks = max(1, -(-n_members // members_per_task))
    spread = members.repartition(tasks, "member")
    return spread.mapInPandas(_read_members(out_root, rename), LISTING_SCHEMA)


@dataclass
class StagedFiles(WriterCommitMessage):
    """One task's folder of finished files; its ``index`` holds one target path a line, in the files' order."""

    folder: str


class MemberWriter(DataSourceWriter):
    """Writes archive members (archive_path, member, path) as files below a target folder, in two phases.

    Tasks copy members to files in staging folders of their own, a few bytes at a time.  Only when all tasks have
    succeeded are the files moved to their paths, each in one step, so nobody ever reads half a file and a lost task
    leaves nothing behind.  Files that are already there are replaced.
    """

    def __init__(self, target: str):
        self.target = target
        self.staging = os.path.join(target, f".staging-{uuid.uuid4().hex}")

    def write(self, iterator: Iterator) -> StagedFiles:
        folder = os.path.join(self.staging, uuid.uuid4().hex)
        os.makedirs(folder)
        opened: tuple[str | None, zipfile.ZipFile | None] = (None, None)
        with open(os.path.join(folder, "index"), "w", encoding="utf-8", errors="surrogateescape") as index:
            for number, row in enumerate(iterator):
                if row["archive_path"] != opened[0]:
                    if opened[1]:
                        opened[1].close()
                    opened = (row["archive_path"], zipfile.ZipFile(local_path(row["archive_path"])))
                with opened[1].open(row["member"]) as source, open(os.path.join(folder, str(number)), "wb") as file:
                    shutil.copyfileobj(source, file)
                index.write(row["path"].replace("\n", "\0") + "\n")
        if opened[1]:
            opened[1].close()
        return StagedFiles(folder)

    def commit(self, messages: list[StagedFiles | None]) -> None:
        made = set()
        for message in filter(None, messages):
            with open(os.path.join(message.folder, "index"), encoding="utf-8", errors="surrogateescape", newline="\n") as index:
                for number, line in enumerate(index):
                    path = os.path.join(self.target, line[:-1].replace("\0", "\n"))
                    if os.path.dirname(path) not in made:
                        os.makedirs(os.path.dirname(path), exist_ok=True)
                        made.add(os.path.dirname(path))
                    os.replace(os.path.join(message.folder, str(number)), path)
        shutil.rmtree(self.staging, ignore_errors=True)

    def abort(self, messages: list[StagedFiles | None]) -> None:
        shutil.rmtree(self.staging, ignore_errors=True)


class MemberFiles(DataSource):
    """``df.write.format("archive_members").mode("append").save(folder)``; see :class:`MemberWriter`."""

    @classmethod
    def name(cls) -> str:
        return "archive_members"

    def writer(self, schema, overwrite: bool) -> MemberWriter:
        return MemberWriter(local_path(self.options["path"]))


def _check_files(target: str):
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for path in batch["path"]:
                with open(os.path.join(target, path), "rb") as file:
                    found.append((os.fstat(file.fileno()).st_size, hashlib.file_digest(file, "sha256").hexdigest()))
            sizes, digests = zip(*found) if found else ((), ())
            yield batch[["archive", "member", "path"]].assign(status="extracted", n_bytes=sizes, sha256=digests)
    return check


def unpack_archives(spark: SparkSession, archives: str, target: str,
                    rename: dict[str, dict[str, str]] | None = None, members_per_task: int = 2_000) -> DataFrame:
    """Unpack the matched zip archives into the folder tree below ``target``; returns what became of every member.

    ``rename`` gives, for an archive's file name, new names of its top folders.  Members that would land outside
    ``target`` are rejected, and directory entries are left out.  Returns archive, member, status (``extracted`` or
    ``rejected``) and, read back from the extracted file, its path below ``target``, n_bytes and sha256.  A rerun
    replaces the files by equal ones.  ``target`` must be a folder that every executor mounts under the same path.
    """
    spark.dataSource.register(MemberFiles)

    @F.udf("string")
    def path_of(archive, member):
        return safe_member_path(member, (rename or {}).get(archive))

    members = list_archive_members(spark, archives).dropDuplicates(["archive_path", "member"]).withColumn(
        "path", path_of("archive", "member"))
    safe = members.where("path is not null").select("archive_path", "archive", "member", "path")
    tasks = safe.count() // members_per_task + 1
    dealt = safe.repartition(tasks, "member").sortWithinPartitions("archive_path")
    dealt.write.format("archive_members").mode("append").save(target)
    schema = "archive string, member string, path string, status string, n_bytes bigint, sha256 string"
    checked = dealt.mapInPandas(_check_files(local_path(target)), schema)
    rejected = members.where("path is null").select("archive", "member", F.lit("rejected").alias("status"))
    return checked.unionByName(rejected, allowMissingColumns=True).select(
        "archive", "member", "status", "path", "n_bytes", "sha256")
