"""Loading the raw input tables and writing derived tables idempotently.

Each raw table is one Parquet dataset named ``<name>.parquet`` below a data
folder.  Schemas are declared rather than inferred so that a job fails early
when an input drifts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from heplens.session import work_path

SCHEMAS = {
    "image_blobs": "path string, archive string, modified timestamp_ntz, n_bytes bigint, content binary",
    "job_submissions": ("submit_id bigint, script string, trainer string, argv string, queue string, "
                        "wall_hours int, submitted_at timestamp_ntz"),
    "run_state": ("run_name string, run_id string, total_epochs int, present_lr double, present_wd double, "
                  "present_epoch int, is_new int, current_stage int, written_at timestamp_ntz"),
    "logit_rows": ("run_name string, stage int, epoch int, split string, batch_id bigint, sample_id string, "
                   "label int, logit double, scored_at timestamp_ntz, attempt int"),
    "loss_steps": ("run_name string, stage int, epoch int, split string, step bigint, loss double, "
                   "logged_at timestamp_ntz"),
    "epoch_log": ("run_name string, run_id string, stage int, epoch int, train_auc double, val_auc double, "
                  "train_loss double, val_loss double, logged_at timestamp_ntz"),
    "param_snapshots": ("run_name string, stage int, epoch int, param string, shape array<int>, "
                        "weights array<double>, moment1 array<double>, moment2 array<double>, steps bigint, "
                        "saved_at timestamp_ntz"),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(path)


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """A table that this library writes, or None before its first commit."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


# Writer options for tables of image rasters or tensors: dictionary pages
# rarely pay off for unique pixel data and make every later read decode
# them, while zstd keeps the mostly empty detector images as small as the
# dictionary would.
WIDE_ARRAY_OPTIONS = {"parquet.enable.dictionary": "false", "compression": "zstd"}
# Readers load a batch of rows at once, but never across row groups, and mostly
# empty images compress so well that a group would hold thousands of them.
# Rasters of 200 kB and tensors of near a million bytes therefore get few rows
# in a group, which keeps each reading task below 50 MB.
RASTER_OPTIONS = WIDE_ARRAY_OPTIONS | {"parquet.block.row.count.limit": "32"}
TENSOR_OPTIONS = WIDE_ARRAY_OPTIONS | {"parquet.block.row.count.limit": "8"}


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                options: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet, replacing only the partitions it holds, and read it back.

    With dynamic partition overwrite, writing the same rows again leaves the
    table unchanged and a retried task cannot add duplicates.  The returned
    DataFrame reads the written files, which also cuts the lineage, with the
    schema they were written with: guessed types would turn run ``001`` into 1.
    """
    spark = df.sparkSession
    if partition_by and options is None:
        # A few files per partition; adaptive execution splits large ones over tasks.  Pixels are not moved for it.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stage_table(df: DataFrame, name: str, partition_by: list[str] | None = None,
                options: dict[str, str] | None = None) -> DataFrame:
    """Write an intermediate result once below the checkpoint directory and read it back.

    Used where a plan would otherwise consume an expensive input several
    times (a self-join, a running total joined back to its own rows): Spark
    recomputes every consumer from the source unless a shuffle happens to be
    reused, so decoding or deduplicating the raw rows would run once per
    consumer.  The stored copy lives on the shared checkpoint storage, so it
    also survives the loss of the executors that wrote it.
    """
    return write_table(df, work_path(df.sparkSession, name), partition_by, options)
