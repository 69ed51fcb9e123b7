"""Ingesting extracted image archives into validated sample tables.

Input is a binary file listing of the extracted archives (path, archive,
modified, n_bytes, content), one row per file.  A file becomes a sample when
its path below the dataset root is ``SPLIT/CLASS/NAME.png`` and its bytes
decode to a raster of the expected shape; everything else goes to a
quarantine table with the first reason that applies.

Labels are the zero-based rank of the class folder name among the dataset's
accepted class names in code-point order, one dictionary shared by both
splits (so ``'10'`` sorts before ``'2'``).
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heplens.session import prepare_python_udfs
from heplens.sources.png import PngError, decode_grey
from heplens.sources.tables import RASTER_OPTIONS, WIDE_ARRAY_OPTIONS, stage_table, write_table

DEFAULT_ROOT = "file:/scratch/datasets/"
# Channel count of each dataset's images: Tau has 13 planes, Top 8, and
# Data_small is a subset copy of Top.
DEFAULT_CHANNELS = {"Tau": 13, "Top": 8, "Data_small": 8}
# Side of one channel plane in pixels.
IMAGE_SIDE = 125
SPLITS = ("Train", "Test")

ACCEPTED_COLUMNS = ["dataset", "split", "sample_id", "class_name", "label", "height", "width",
                    "channels", "raster"]
QUARANTINE_COLUMNS = ["path", "dataset", "reason", "n_bytes"]


def _channel_expr(channels: dict[str, int]):
    expr = F.lit(None).cast("int")
    for name, count in channels.items():
        expr = F.when(F.col("dataset") == name, F.lit(count)).otherwise(expr)
    return expr


def distinct_files(blobs: DataFrame) -> DataFrame:
    """One row per path, moving only the content of repeated ones.

    The repeated paths are found without reading content and stored, so the
    planner knows their size and sends them to the scan where they are few.
    """
    repeated = stage_table(blobs.groupBy("path").count().where("count > 1").select("path"), "repeated-paths")
    return blobs.join(repeated, "path", "left_anti").unionByName(
        blobs.join(repeated, "path", "left_semi").dropDuplicates(["path"]))


def spread_files(files: DataFrame, blobs: DataFrame) -> DataFrame:
    """Deal the compressed files to all cores where the listing lies in fewer files than there are cores.

    Decoding takes much longer than moving the small compressed images, and a single Parquet file may hold them all in
    one row group, which one task reads.
    """
    cores = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(cores, "path") if 0 < len(blobs.inputFiles()) < cores else files


def is_sample_path(parts: Column) -> Column:
    """Whether a path below its dataset's folder, cut at the slashes, is that of a sample."""
    split, class_name, name = (F.try_element_at(parts, F.lit(i)) for i in (1, 2, 3))
    return ((F.size(parts) == 3) & split.isin(*SPLITS) & (F.length(class_name) > 0) & ~class_name.startswith(".")
            & ~name.startswith(".") & F.lower(name).endswith(".png"))


def classify_files(blobs: DataFrame, root: str = DEFAULT_ROOT,
                   channels: dict[str, int] | None = None, side: int = IMAGE_SIDE) -> DataFrame:
    """One row per distinct path with its dataset, split, class and sample flag.

    Rows equal in path are copies of one file, so any one is kept.  ``side``
    is the expected height and per-channel width of an image.  The
    sample test uses the path only: split ``Train`` or ``Test`` (case
    sensitive), class and file names not starting with a dot, and a name
    ending in ``.png`` in any case.  Path text is kept byte for byte.
    """
    channels = channels or DEFAULT_CHANNELS
    pattern = "(?s)^" + re.escape(root) + "([^/]+)/(.*)$"
    files = spread_files(distinct_files(blobs), blobs)
    dataset = F.regexp_extract("path", pattern, 1)
    rest = F.regexp_extract("path", pattern, 2)
    parts = F.split(F.col("rest"), "/", -1)
    return (files
            .withColumn("dataset", F.when(dataset != "", dataset))
            .withColumn("rest", F.when(F.col("dataset").isNotNull(), rest))
            .withColumn("is_sample", F.coalesce(is_sample_path(parts), F.lit(False)))
            .withColumn("split", F.when(F.col("is_sample"), F.try_element_at(parts, F.lit(1))))
            .withColumn("class_name", F.when(F.col("is_sample"), F.try_element_at(parts, F.lit(2))))
            .withColumn("channels", F.when(F.col("is_sample"), _channel_expr(channels)))
            .withColumn("_side", F.lit(side)))


_DECODED_TYPE = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("raster", T.BinaryType()),
])


@F.arrow_udf(_DECODED_TYPE)
def _decode_batch(content: pa.Array, is_sample: pa.Array, channels: pa.Array, side: pa.Array) -> pa.Array:
    contents = content.to_pylist()
    samples = is_sample.to_pylist()
    chans = channels.to_pylist()
    sides = side.to_pylist()
    status, heights, widths, rasters = [], [], [], []
    for data, sample, c, n in zip(contents, samples, chans, sides):
        if not sample:
            status.append("not_sample"); heights.append(None); widths.append(None); rasters.append(None)
            continue
        try:
            grey = decode_grey(data)
        except PngError:
            status.append("undecodable"); heights.append(None); widths.append(None); rasters.append(None)
            continue
        h, w = grey.shape
        ok = c is not None and h == n and w == n * c
        status.append("ok" if ok else "bad_shape")
        heights.append(h)
        widths.append(w)
        rasters.append(grey.tobytes() if ok else None)
    return pa.StructArray.from_arrays(
        [pa.array(status, pa.string()), pa.array(heights, pa.int32()), pa.array(widths, pa.int32()),
         pa.array(rasters, pa.binary())],
        names=["status", "height", "width", "raster"])


def decode_files(classified: DataFrame) -> DataFrame:
    """Decode every sample file; adds status, height, width, raster and a content digest.

    ``status`` is ``ok``, ``not_sample``, ``undecodable`` or ``bad_shape``.
    The SHA-256 of the original bytes identifies identical files without
    shuffling the bytes themselves.
    """
    prepare_python_udfs(classified.sparkSession)
    decoded = _decode_batch(F.col("content"), F.col("is_sample"), F.col("channels"), F.col("_side"))
    return (classified
            .withColumn("_d", decoded)
            .withColumn("content_sha256", F.sha2(F.col("content"), 256))
            .select("*", "_d.*").drop("_d", "_side"))


def with_labels(accepted: DataFrame) -> DataFrame:
    """Attach the per-dataset label dictionary to accepted samples."""
    classes = accepted.select("dataset", "class_name").distinct()
    ranked = classes.withColumn(
        "label", (F.row_number().over(Window.partitionBy("dataset").orderBy("class_name")) - 1).cast("int"))
    # Stored first: the planner sees how small the dictionary is and leaves the pixels where they are.
    return accepted.join(stage_table(ranked, "labels"), ["dataset", "class_name"])


def accepted_samples(decoded: DataFrame, keep_digest: bool = False, stage: bool = True,
                     with_raster: bool = True) -> DataFrame:
    """Accepted samples in the sample-table layout (optionally with the content digest).

    The label dictionary is built from the accepted rows and joined back to
    them, so the accepted rows are read twice.  With ``stage`` they are
    stored once first and the image decoding runs once; pass ``False`` when
    ``decoded`` is already stored or persisted.  Without ``with_raster`` the
    pixels are left out, for jobs that only count, compare or order samples.
    """
    cols = [c for c in ACCEPTED_COLUMNS if with_raster or c != "raster"]
    cols += ["content_sha256"] if keep_digest else []
    ok = (decoded.filter(F.col("status") == "ok")
          .withColumn("sample_id", F.col("rest")))
    if stage:
        ok = stage_table(ok.select(*[c for c in cols if c != "label"]), "accepted",
                         options=RASTER_OPTIONS if with_raster else WIDE_ARRAY_OPTIONS)
    return with_labels(ok).select(*cols)


def rejected_files(decoded: DataFrame) -> DataFrame:
    """Every distinct path that is not an accepted sample, with the first failing reason."""
    return (decoded.filter(F.col("status") != "ok")
            .withColumn("reason", F.col("status"))
            .select(*QUARANTINE_COLUMNS))


def ingest_image_archives(blobs: DataFrame, samples_path: str, quarantine_path: str,
                          root: str = DEFAULT_ROOT, channels: dict[str, int] | None = None,
                          side: int = IMAGE_SIDE) -> DataFrame:
    """Validate, label and store samples; store rejected files with their reason.

    The sample table is partitioned by dataset and split.  Both tables are
    written with dynamic partition overwrite, so rerunning over the same
    input replaces partitions with identical rows and adds none.  Returns the
    stored sample table.
    """
    # Stored rather than cached: compressed rasters take a small part of the space that they take in an executor.
    decoded = stage_table(decode_files(classify_files(blobs, root, channels, side)).drop("content"), "decoded",
                          options=RASTER_OPTIONS)
    write_table(rejected_files(decoded), quarantine_path, ["dataset"])
    stored = write_table(accepted_samples(decoded, stage=False), samples_path, ["dataset", "split"], RASTER_OPTIONS)
    return stored.select(*ACCEPTED_COLUMNS)


def dataset_manifest(blobs: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Per archive: distinct files, bytes, PNG names and sample paths, before decoding."""
    files = classify_files(blobs, root)
    name = F.try_element_at(F.split("path", "/", -1), F.lit(-1))
    return (files.groupBy("archive").agg(
        F.count("*").alias("n_files"),
        F.sum("n_bytes").alias("n_bytes"),
        F.sum(F.lower(name).endswith(".png").cast("long")).alias("n_png"),
        F.sum(F.col("is_sample").cast("long")).alias("n_samples"),
        F.min("modified").alias("first_modified"),
        F.max("modified").alias("last_modified")))
