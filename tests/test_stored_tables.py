"""Stored tables keep their types, partial copies are redone, and image bytes are not shuffled."""

from __future__ import annotations

from datetime import datetime

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from heplens.plans import image_jobs
from heplens.session import local_path
from heplens.sources import images, runs
from heplens.sources.tables import SCHEMAS, read_table, write_table

NOW = datetime(2026, 2, 1)


def steps(spark, names=("001", "010")):
    return spark.createDataFrame([(n, 1, 0, "Train", s, 0.5, NOW) for n in names for s in (1, 2)], SCHEMAS["loss_steps"])


def test_run_names_that_look_like_numbers_stay_strings(spark, scratch):
    assert {r.run_name for r in runs.log_step_losses(steps(spark), f"{scratch}/steps").collect()} == {"001", "010"}
    log = spark.createDataFrame([(n, "id", 1, 0, 0.6, 0.7, 0.5, 0.4, NOW) for n in ("001", "010")], SCHEMAS["epoch_log"])
    assert {r.run_name for r in runs.log_epoch_metrics(log, f"{scratch}/epochs").collect()} == {"001", "010"}


def test_a_stored_run_has_few_files(spark, scratch):
    rows = steps(spark, ["a"]).crossJoin(spark.range(2000)).drop("id").repartition(16)
    stored = write_table(rows, f"{scratch}/table", ["run_name"])
    assert len(stored.inputFiles()) <= 2


def test_only_repeated_paths_move_their_content(spark, sf0001):
    blobs = read_table(spark, sf0001, "image_blobs")
    files = images.distinct_files(blobs)
    assert files.count() == blobs.select("path").distinct().count() == files.select("path").distinct().count()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    try:
        plan = images.distinct_files(blobs)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") == 2
    assert files.where(F.col("content").isNull()).count() == 0


def test_stored_rasters_lie_in_small_row_groups(spark, sf001):
    samples = image_jobs.accepted(spark, sf001)
    files = [pq.ParquetFile(local_path(f)).metadata for f in samples.inputFiles()]
    with_pixels = [f for f in files if "raster" in f.schema.names]
    assert sum(f.num_rows for f in with_pixels) == samples.count() > 32
    assert max(f.row_group(i).num_rows for f in with_pixels for i in range(f.num_row_groups)) <= 32


def test_ingested_samples_lie_in_small_row_groups(spark, sf001, scratch):
    samples = images.ingest_image_archives(read_table(spark, sf001, "image_blobs"), f"{scratch}/samples", f"{scratch}/bad")
    files = [pq.ParquetFile(local_path(f)).metadata for f in samples.inputFiles()]
    assert sum(f.num_rows for f in files) > 32
    assert max(f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)) <= 32
