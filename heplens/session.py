"""Session settings and shared-storage helpers.

Wide image rows need small Arrow and Parquet batches; everything else uses
Spark defaults with adaptive query execution switched on.  Intermediate
tables are written below the session's checkpoint directory, which on a
cluster must be shared storage that every executor can reach.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# A 13x224x224 float tensor is 2.6 MB, made of a raster of 200 kB, and both
# Python and the executor's off-heap memory hold a whole batch several times.
# Arrow batches are therefore capped at 16 rows and 1 MB on the way into
# Python: about five rasters or two tensors, while short rows keep all 16.
TENSOR_BATCH_ROWS = 16
TENSOR_BATCH_BYTES = 1024 * 1024

# Settings this library relies on.  Adaptive execution coalesces small shuffle
# partitions, splits skewed ones and turns joins whose build side is measured
# below the threshold into broadcast joins at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": str(TENSOR_BATCH_ROWS),
    "spark.sql.execution.arrow.maxBytesPerBatch": str(TENSOR_BATCH_BYTES),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

LOCAL_DRIVER_MEMORY = "8g"


def build_session(master: str = "local[*]", app_name: str = "heplens",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    A local master runs every task inside the one driver JVM, so it gets a
    driver heap sized for several image batches at once (``LOCAL_DRIVER_MEMORY``)
    unless ``extra`` names another; on a cluster, executor memory is the
    deployment's choice.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if master.startswith("local"):
        conf["spark.driver.memory"] = LOCAL_DRIVER_MEMORY
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# Parquet looks at the size of a page and of a row group for the first time
# after 100 rows, which are 260 MB of large tensors in one page.  Looking from
# the first row on costs narrow tables nothing, since the next look depends on
# what a row takes.  Dictionaries of pixel values take long to build and are
# given up in most pages; other columns keep theirs.
TENSOR_WRITER_CONF = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size.row.check.min": "1",
    "parquet.enable.dictionary#pixels.list.element": "false",
}


def prepare_python_udfs(spark: SparkSession) -> None:
    """Make the session ready for this library's Arrow UDFs.

    Called by every operator that runs Python code inside tasks, before the
    UDF is first used.  Three things:

    * Arrow batches are capped at ``TENSOR_BATCH_ROWS`` rows and
      ``TENSOR_BATCH_BYTES`` bytes, so a session built elsewhere, with Spark's
      default of 10,000 rows per batch, does not send hundreds of megabytes
      of tensors per task through one batch.  Smaller limits are kept.  The
      settings are read when a query runs, so they apply to every query
      started afterwards in the session.
    * Parquet files that the session writes afterwards take tensors in pages
      of few rows (``TENSOR_WRITER_CONF``), also where the caller stores an
      operator's result.  Settings that the session already has are kept.
    * On a local master, the folder holding this package is put on the
      Python workers' path, so the UDFs import it whatever the JVM's working
      directory is.  On a cluster the package must be installed on the
      executors or shipped with ``--py-files``.
    """
    for key, cap in (("spark.sql.execution.arrow.maxRecordsPerBatch", TENSOR_BATCH_ROWS),
                     ("spark.sql.execution.arrow.maxBytesPerBatch", TENSOR_BATCH_BYTES)):
        current = spark.conf.get(key, None)
        try:
            value = int(current) if current is not None else 0
        except ValueError:
            value = 0
        if value <= 0 or value > cap:
            spark.conf.set(key, str(cap))
    for key, value in TENSOR_WRITER_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        package_parent = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        current = sc.environment.get("PYTHONPATH", "")
        parts = [p for p in current.split(os.pathsep) if p]
        if package_parent not in parts:
            sc.environment["PYTHONPATH"] = os.pathsep.join([package_parent] + parts)


@contextmanager
def row_batches(spark: SparkSession, rows: int = 8192):
    """Queries run inside send short rows to Python in larger batches than images."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint directory.

    On a local master without one, a fresh folder under the system temp
    directory is created and registered; on a cluster the directory must be
    configured (``spark.checkpoint.dir``) because executor-local folders do
    not survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on storage shared by all executors")
    folder = tempfile.mkdtemp(prefix="heplens-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint directory for one job's tables."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so the standard library can open a local path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
