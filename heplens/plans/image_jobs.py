"""Image jobs: ingestion, data checks, tensors, augmentation and batching.

Each job reads the extracted-archive listing ``image_blobs`` from a data
folder.  Jobs that store tables write them below the session's checkpoint
directory and return the stored rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heplens.functions.tensors import log_scale, unit_peak
from heplens.operators import batching, images
from heplens.session import work_path
from heplens.sources import images as ingest
from heplens.sources.tables import TENSOR_OPTIONS, read_table, write_table

# DuckDB reference SQL for the archive inventory, used by the tests: the path
# rules of ingestion over the default dataset root, without decoding.
DATASET_MANIFEST_SQL = """
WITH f AS (SELECT DISTINCT ON (path) * FROM image_blobs),
p AS (
  SELECT *, regexp_extract(path, '^file:/scratch/datasets/([^/]+)/(.*)$', 2, 's') AS rest,
         regexp_extract(path, '^file:/scratch/datasets/([^/]+)/(.*)$', 1, 's') AS dataset
  FROM f),
q AS (SELECT *, CASE WHEN dataset <> '' THEN string_split(rest, '/') END AS parts FROM p)
SELECT archive, CAST(count(*) AS BIGINT) AS n_files, CAST(sum(n_bytes) AS BIGINT) AS n_bytes,
       CAST(sum(CASE WHEN lower(string_split(path, '/')[-1]) LIKE '%.png' THEN 1 ELSE 0 END) AS BIGINT) AS n_png,
       CAST(sum(CASE WHEN len(parts) = 3 AND parts[1] IN ('Train', 'Test')
                          AND parts[2] <> '' AND NOT starts_with(parts[2], '.')
                          AND NOT starts_with(parts[3], '.') AND lower(parts[3]) LIKE '%.png'
                     THEN 1 ELSE 0 END) AS BIGINT) AS n_samples,
       min(modified) AS first_modified, max(modified) AS last_modified
FROM q GROUP BY archive
"""

TENSOR_COLUMNS = ["dataset", "split", "sample_id", "label", "c", "h", "w", "pixels"]


def _blobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_blobs")


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.decode_files(ingest.classify_files(_blobs(spark, data_dir)))


def accepted(spark: SparkSession, data_dir: str, keep_digest: bool = False,
             with_raster: bool = True) -> DataFrame:
    """Accepted, labelled samples decoded from the raw listing (decoded once per job)."""
    return ingest.accepted_samples(_decoded(spark, data_dir), keep_digest, with_raster=with_raster)


def _tensors(spark: SparkSession, data_dir: str, split: str | None = None) -> DataFrame:
    samples = accepted(spark, data_dir)
    if split:
        samples = samples.filter(F.col("split") == split)
    return images.tensors_from_rasters(samples)


def ingest_image_archives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and label every image, store samples by dataset and split and rejects in quarantine."""
    base = work_path(spark, "ingest")
    return ingest.ingest_image_archives(_blobs(spark, data_dir), f"{base}/samples", f"{base}/quarantine")


def quarantine_bad_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct path that ingestion rejects, with the first failing reason."""
    return ingest.rejected_files(_decoded(spark, data_dir))


def dataset_manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive inventory: files, bytes, PNG names and sample paths per archive."""
    return ingest.dataset_manifest(_blobs(spark, data_dir))


def label_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class folder to label dictionary per dataset, shared by both splits."""
    return images.label_index(accepted(spark, data_dir, with_raster=False))


def class_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted samples and positive share per dataset and split."""
    return images.class_balance(accepted(spark, data_dir, with_raster=False))


def duplicate_images_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted images whose bytes appear under more than one path."""
    return images.duplicate_images(accepted(spark, data_dir, keep_digest=True, with_raster=False))


def split_leakage_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset, test images with identical copies in the training split."""
    return images.split_leakage_check(accepted(spark, data_dir, keep_digest=True, with_raster=False))


def channel_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pixel statistics per dataset, split, label and channel."""
    return images.channel_statistics(accepted(spark, data_dir))


def decode_sample_tensors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled channel-first tensors of every accepted sample, stored by dataset and split."""
    tensors = _tensors(spark, data_dir).select(*TENSOR_COLUMNS)
    stored = write_table(tensors, work_path(spark, "tensors"), ["dataset", "split"], TENSOR_OPTIONS)
    return stored.select(*TENSOR_COLUMNS)


def pad_to_128_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero padding (2, 1, 2, 1) of every sample tensor: 125 to 128 per side."""
    return (images.pad_tensors(_tensors(spark, data_dir), 2, 1, 2, 1)
            .select("dataset", "sample_id", "c", "h", "w", "pixels"))


def resize_to_224_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bilinear resize of every channel of every sample tensor to 224 x 224."""
    return (images.resize_tensors(_tensors(spark, data_dir), 224, 224)
            .select("dataset", "sample_id", "c", "h", "w", "pixels"))


def max_pool_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """3 x 3, stride 2, padding 1 max pooling of every sample tensor."""
    return (images.max_pool_tensors(_tensors(spark, data_dir), 3, 2, 1)
            .select("dataset", "sample_id", "c", "h", "w", "pixels"))


def augment_draws_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draws of the flips and the rotation for every training sample of pass (42, 1, 0)."""
    train = accepted(spark, data_dir, with_raster=False).filter(F.col("split") == "Train")
    return images.augment_draws(train, 42, 1, 0)


def random_flips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random horizontal and vertical flips of every training sample for pass (42, 1, 0)."""
    return (images.random_flips(_tensors(spark, data_dir, "Train"), 42, 1, 0)
            .select("dataset", "sample_id", "hflip", "vflip", "pixels"))


def random_rotate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random rotation within +-60 degrees of every training sample for pass (42, 1, 0)."""
    return (images.random_rotate(_tensors(spark, data_dir, "Train"), 60.0, 42, 1, 0)
            .select("dataset", "sample_id", "angle", "pixels"))


def preprocess_preset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready tensors of every sample under each of the three presets for pass (42, 1, 0)."""
    samples = accepted(spark, data_dir)
    cols = ["preset", "dataset", "sample_id", "split", "label", "c", "h", "w", "pixels"]
    parts = [images.preprocess(samples, p, 42, 1, 0).select(*cols) for p in images.PRESETS]
    return reduce(DataFrame.unionByName, parts)


def preprocess_user_steps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first preset with two further steps: a logarithmic scale before augmentation, a peak of one at the end."""
    steps = [images.UserStep("scale", log_scale), images.UserStep("pad", unit_peak)]
    return (images.preprocess(accepted(spark, data_dir), "pad128_rot60", 42, 1, 0, steps)
            .select("dataset", "sample_id", "split", "label", "c", "h", "w", "pixels"))


def channel_plane_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pixel table of channel 6 of every sample that has it."""
    return images.channel_plane(_tensors(spark, data_dir), 6)


def channel_mean_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sample channel means of the scaled tensor."""
    return (images.channel_mean_features(accepted(spark, data_dir))
            .select("dataset", "split", "sample_id", "label", "features"))


def shuffle_epoch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible order of every split's samples for pass (42, 1, 0)."""
    return batching.shuffle_epoch(accepted(spark, data_dir, with_raster=False), 42, 1, 0).drop("n")


def assign_batches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches of 128 in shuffled order; the partial last training batch is dropped."""
    ranked = batching.shuffle_epoch(accepted(spark, data_dir, with_raster=False), 42, 1, 0)
    return batching.assign_batches(ranked, 128, ("Train",))


def take_batches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 100 batches of each split, as profiling runs use them."""
    return batching.take_batches(assign_batches_job(spark, data_dir), 100)
