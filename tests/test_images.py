"""Ingestion and image operators on a small listing built by the test.

The listing is made up for the test: valid grey and RGB PNGs, truncated and
mis-shaped files, junk paths and repeated rows, in two datasets.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from heplens.functions import tensors as K
from heplens.operators import images
from heplens.sources import images as ingest
from heplens.sources.png import encode_grey
from tests.test_kernels import _filtered_png

ROOT = "file:/scratch/datasets/"
SIDE = 5
CHANNELS = {"Aa": 3, "Bb": 2}


def raster(seed, c, side=SIDE):
    return np.random.default_rng(seed).integers(0, 256, (side, side * c), dtype=np.uint8)


@pytest.fixture(scope="module")
def listing(spark):
    t = dt.datetime(2026, 2, 1, 12, 0, 0)
    rows = []

    def add(path, content, archive="a.zip"):
        rows.append((ROOT + path, archive, t, len(content), content))

    for i in range(6):
        add(f"Aa/Train/{'10' if i % 2 else '2'}/{i:04d}.png", encode_grey(raster(i, 3)))
    for i in range(3):
        add(f"Aa/Test/2/{i:04d}.PNG", encode_grey(raster(100 + i, 3)))
    add("Aa/Test/10/copy of 0001.png", encode_grey(raster(1, 3)))
    add("Aa/Test/10/0009.png", _filtered_png(np.repeat(raster(9, 3)[..., None], 3, axis=2).reshape(SIDE, -1), 2, [1]))
    add("Aa/Train/2/bad.png", encode_grey(raster(5, 3))[:-20])
    add("Aa/Train/2/wide.png", encode_grey(raster(6, 4)))
    add("Aa/Train/2/.hidden.png", encode_grey(raster(7, 3)))
    add("Aa/Train/.ipynb_checkpoints/x.png", encode_grey(raster(8, 3)))
    add("Aa/__MACOSX/Train/2/._0000.png", b"junk")
    add("Aa/Train/notes.txt", b"text")
    add("Aa/train/2/0000.png", encode_grey(raster(0, 3)))
    for i in range(4):
        add(f"Bb/Train/{i % 2}/{i:04d}.png", encode_grey(raster(200 + i, 2)), "b.zip")
    add("Bb/Test/0/0000.png", encode_grey(raster(200, 2)), "b.zip")
    rows.append(rows[0])
    df = spark.createDataFrame(rows, "path string, archive string, modified timestamp_ntz, n_bytes bigint, "
                                     "content binary")
    return df


def decoded(listing):
    out = ingest.decode_files(ingest.classify_files(listing, ROOT, CHANNELS, SIDE)).persist()
    out.count()
    return out


@pytest.fixture(scope="module")
def dec(listing):
    return decoded(listing)


def test_accepted_and_rejected_cover_every_path_once(dec, listing):
    acc = ingest.accepted_samples(dec).collect()
    rej = {r["path"]: r["reason"] for r in ingest.rejected_files(dec).collect()}
    paths = {r["path"] for r in listing.collect()}
    acc_paths = {ROOT + r["dataset"] + "/" + r["sample_id"] for r in acc}
    assert acc_paths.isdisjoint(rej) and acc_paths | set(rej) == paths
    assert rej[ROOT + "Aa/Train/2/bad.png"] == "undecodable"
    assert rej[ROOT + "Aa/Train/2/wide.png"] == "bad_shape"
    for junk in ["Aa/Train/2/.hidden.png", "Aa/Train/.ipynb_checkpoints/x.png", "Aa/__MACOSX/Train/2/._0000.png",
                 "Aa/Train/notes.txt", "Aa/train/2/0000.png"]:
        assert rej[ROOT + junk] == "not_sample"
    assert len(acc) == 11 + 5


def test_labels_sorted_by_code_point(dec):
    labels = {(r["dataset"], r["class_name"]): r["label"] for r in
              images.label_index(ingest.accepted_samples(dec)).collect()}
    assert labels == {("Aa", "10"): 0, ("Aa", "2"): 1, ("Bb", "0"): 0, ("Bb", "1"): 1}


def test_rgb_file_is_greyed(dec):
    row = ingest.accepted_samples(dec).filter(F.col("sample_id") == "Test/10/0009.png").collect()[0]
    assert np.array_equal(np.frombuffer(row["raster"], np.uint8).reshape(SIDE, -1), raster(9, 3))


def test_ingest_rerun_adds_nothing(listing, scratch):
    first = ingest.ingest_image_archives(listing, f"{scratch}/s", f"{scratch}/q", ROOT, CHANNELS, SIDE).collect()
    second = ingest.ingest_image_archives(listing, f"{scratch}/s", f"{scratch}/q", ROOT, CHANNELS, SIDE).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, second), key=str)
    assert len({(r["dataset"], r["sample_id"]) for r in second}) == len(second) == 16


def test_duplicates_and_leakage(dec):
    acc = ingest.accepted_samples(dec, keep_digest=True)
    dups = {(r["dataset"], r["sample_id"]): r for r in images.duplicate_images(acc).collect()}
    pair = dups[("Aa", "Test/10/copy of 0001.png")]
    assert pair["group_size"] == 2 and pair["first_sample_id"] == "Test/10/copy of 0001.png" and pair["cross_split"]
    leak = {r["dataset"]: (r["n_test"], r["n_leaked"]) for r in images.split_leakage_check(acc).collect()}
    assert leak == {"Aa": (5, 1), "Bb": (1, 1)}


def test_manifest(listing):
    man = {r["archive"]: r for r in ingest.dataset_manifest(listing, ROOT).collect()}
    assert man["a.zip"]["n_files"] == 18 and man["b.zip"]["n_files"] == 5
    assert man["a.zip"]["n_samples"] == 13


def test_tensor_ops_match_kernels(dec):
    acc = ingest.accepted_samples(dec).filter(F.col("dataset") == "Aa")
    t = images.tensors_from_rasters(acc)
    rows = {r["sample_id"]: r for r in t.collect()}
    for sid, r in rows.items():
        want = K.unstack_channels(r["raster"], 3, SIDE)
        assert np.array_equal(np.array(r["pixels"], np.float32), want.reshape(-1))
    padded = {r["sample_id"]: r for r in images.pad_tensors(t).collect()}
    r0 = padded["Train/2/0000.png"]
    assert (r0["h"], r0["w"]) == (SIDE + 3, SIDE + 3)
    assert sum(r0["pixels"]) == pytest.approx(sum(rows["Train/2/0000.png"]["pixels"]), rel=1e-6)
    pooled = images.max_pool_tensors(t).collect()[0]
    assert (pooled["h"], pooled["w"]) == (3, 3)


def test_fused_preprocess_equals_separate_steps(dec):
    acc = ingest.accepted_samples(dec).filter(F.col("dataset") == "Aa")
    for preset in images.PRESETS:
        spec = images.PRESETS[preset]
        fused = {r["sample_id"]: r for r in images.preprocess(acc, preset, 42, 1, 0).collect()}
        t = images.tensors_from_rasters(acc)
        if spec["resize"]:
            t = images.resize_tensors(t, spec["resize"], spec["resize"])
        train = t.filter(F.col("split") == "Train")
        test = t.filter(F.col("split") == "Test")
        train = images.random_rotate(images.random_flips(train, 42, 1, 0).drop("hflip", "vflip"),
                                     spec["degrees"], 42, 1, 0).drop("angle")
        t = train.unionByName(test)
        if spec["pad"]:
            t = images.pad_tensors(t, *spec["pad"])
        for r in t.collect():
            f = fused[r["sample_id"]]
            assert (f["c"], f["h"], f["w"]) == (r["c"], r["h"], r["w"])
            assert np.array_equal(np.array(f["pixels"], np.float32), np.array(r["pixels"], np.float32))


def halve(x):
    return x[:, ::2, ::2]


def test_user_steps_equal_steps_applied_separately(dec):
    acc = ingest.accepted_samples(dec)
    plain = {(r.dataset, r.sample_id): r for r in images.preprocess(acc, "pad128_rot20").collect()}
    rasters = {(r.dataset, r.sample_id): r for r in acc.collect()}
    steps = [images.UserStep("pad", halve), images.UserStep("pad", K.unit_peak)]
    rows = images.preprocess(acc, "pad128_rot20", steps=steps).collect()
    assert len(rows) == len(plain) > 0
    for r in rows:
        p = plain[r.dataset, r.sample_id]
        want = K.unit_peak(halve(np.array(p.pixels, np.float32).reshape(p.c, p.h, p.w)))
        assert (r.c, r.h, r.w) == want.shape and np.array_equal(np.array(r.pixels, np.float32), want.ravel())
    for r in images.preprocess(acc, "pad128_rot20", steps=[images.UserStep("scale", K.log_scale)]).where("split = 'Test'").collect():
        x = K.unstack_channels(rasters[r.dataset, r.sample_id].raster, r.c, SIDE)
        want = K.pad(np.log(1 + 255 * x) / np.log(256), 2, 1, 2, 1)
        assert np.allclose(np.array(r.pixels).reshape(want.shape), want)
    assert np.array_equal(K.unit_peak(np.zeros((2, 2, 2))), np.zeros((2, 2, 2)))
    with pytest.raises(ValueError):
        images.preprocess(acc, "pad128_rot20", steps=[images.UserStep("rotate", halve)])


def test_channel_statistics_and_means_brute_force(dec):
    acc = ingest.accepted_samples(dec)
    rows = acc.collect()
    stats = {(r["dataset"], r["split"], r["label"], r["channel"]): r for r in images.channel_statistics(acc).collect()}
    for (ds, split, label, ch), s in stats.items():
        group = [r for r in rows if (r["dataset"], r["split"], r["label"]) == (ds, split, label)]
        c = CHANNELS[ds]
        vals = np.concatenate([np.frombuffer(r["raster"], np.uint8).reshape(-1, c)[:, ch] for r in group]) / 255
        assert s["n_samples"] == len(group)
        assert s["mean"] == pytest.approx(vals.mean()) and s["max"] == pytest.approx(vals.max())
        assert s["occupancy"] == pytest.approx((vals > 0).mean())
    for r in images.channel_mean_features(acc).collect():
        c = CHANNELS[r["dataset"]]
        want = K.unstack_channels(r["raster"], c, SIDE).reshape(c, -1).mean(axis=1, dtype=np.float64)
        assert np.allclose(r["features"], want)


def test_channel_plane(dec):
    acc = ingest.accepted_samples(dec).filter(F.col("dataset") == "Aa")
    t = images.tensors_from_rasters(acc)
    plane = images.channel_plane(t, 2).filter(F.col("sample_id") == "Train/2/0000.png").collect()
    assert len(plane) == SIDE * SIDE
    r = raster(0, 3)
    for p in plane:
        assert p["value"] == pytest.approx(r[p["y"], p["x"] * 3 + 2] / 255)
    assert images.channel_plane(t, 3).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_dataset_manifest_matches_reference_sql(spark, request, folder):
    from heplens.plans import image_jobs
    from tests.compare import assert_same
    data = request.getfixturevalue(folder)
    assert assert_same(image_jobs.dataset_manifest_job(spark, data), image_jobs.DATASET_MANIFEST_SQL, data,
                       ["archive"]) > 0


def test_results_with_tensors_are_written_a_few_rows_at_a_time(dec, scratch):
    """A writer that looks at its size only after 100 rows would hold all of these in one row group."""
    tensors = images.resize_tensors(images.tensors_from_rasters(ingest.accepted_samples(dec)), 224, 224)
    tensors.coalesce(1).write.option("parquet.block.size", 1 << 20).parquet(f"{scratch}/resized")
    [file] = Path(scratch, "resized").glob("*.parquet")
    assert pq.ParquetFile(file).metadata.num_row_groups > 1


def test_python_gets_few_images_at_a_time(spark):
    """Tensors take many times the room of the rasters they are made of, and a batch of them is held several times."""
    @F.arrow_udf("int")
    def batch_rows(raster: pa.Array) -> pa.Array:
        return pa.array([len(raster)] * len(raster), pa.int32())

    samples = spark.range(0, 32, 1, 1).select(
        F.lit(13).alias("channels"), F.lit(125).alias("height"), F.lit(1625).alias("width"),
        F.expr("cast(repeat(char(65 + id % 26), 125 * 1625) as binary)").alias("raster"))
    images.tensors_from_rasters(samples)
    assert samples.select(batch_rows("raster").alias("n")).agg(F.max("n")).first()[0] < 8


def test_features_of_many_passes_are_computed_by_many_tasks(dec):
    few = ingest.accepted_samples(dec).coalesce(1)
    features = images.pass_features(few, "pad128_rot60", [(1, 0), (1, 1)])
    assert features.select(F.spark_partition_id()).distinct().count() > 1
