"""Image tensor operators over sample tables.

Samples carry the decoded grey raster as bytes; tensors are computed late,
inside Arrow-batched UDFs that run the NumPy kernels of
:mod:`heplens.functions.tensors` on one batch of rows at a time.  Shapes
(``c, h, w``) are ordinary integer columns computed by Spark, so filters and
projections stay in the JVM and only the pixel work crosses to Python.

Random augmentations take their draws from :func:`augment_draws`, a pure
function of ``seed, stage, epoch, sample_id`` and the operation name, so a
retried task or a different partitioning produces the same tensors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heplens.functions import tensors as K
from heplens.functions.arrow import list_rows, to_list_array
from heplens.functions.columns import uniform_draw
from heplens.session import prepare_python_udfs

FLOATS = T.ArrayType(T.FloatType())
DOUBLES = T.ArrayType(T.DoubleType())

# Augmentation names used in the draws.
HFLIP, VFLIP, ROTATE, SHUFFLE = "hflip", "vflip", "rotate", "shuffle"

# Model-ready presets.  resize: output side or None; degrees: rotation range
# for training samples; pad: (left, right, top, bottom) zero padding or None.
PRESETS = {
    "pad128_rot60": {"resize": None, "degrees": 60.0, "pad": (2, 1, 2, 1)},
    "resize224_rot20": {"resize": 224, "degrees": 20.0, "pad": None},
    "pad128_rot20": {"resize": None, "degrees": 20.0, "pad": (2, 1, 2, 1)},
}


def _shapes(c, h, w):
    return [(int(a), int(b), int(d)) for a, b, d in zip(c.to_pylist(), h.to_pylist(), w.to_pylist())]


@F.arrow_udf(FLOATS)
def _unstack(raster: pa.Array, channels: pa.Array, height: pa.Array) -> pa.Array:
    out = []
    for data, c, h in zip(raster.to_pylist(), channels.to_pylist(), height.to_pylist()):
        out.append(None if data is None else K.unstack_channels(data, c, h))
    return to_list_array(out)


def tensors_from_rasters(samples: DataFrame) -> DataFrame:
    """Scaled channel-first tensors of accepted samples.

    Adds ``c, h, w`` and ``pixels``, where element ``(c*H + y)*W + x`` is
    ``raster[y, x*C + c] / 255``.  The accepted-sample table guarantees a
    raster width of ``W*C``; any other width raises rather than emitting a row.
    """
    prepare_python_udfs(samples.sparkSession)
    return (samples
            .withColumn("c", F.col("channels"))
            .withColumn("h", F.col("height"))
            .withColumn("w", (F.col("width") / F.col("channels")).cast("int"))
            .withColumn("pixels", _unstack(F.col("raster"), F.col("channels"), F.col("height"))))


def _map_tensor(kernel, extra_count: int = 0):
    """Arrow UDF applying ``kernel(x, *extras)`` to each row's ``C x H x W`` tensor."""
    if extra_count == 0:
        @F.arrow_udf(FLOATS)
        def apply0(pixels: pa.Array, c: pa.Array, h: pa.Array, w: pa.Array) -> pa.Array:
            rows = list_rows(pixels)
            return to_list_array([None if x is None else kernel(x.reshape(s))
                                  for x, s in zip(rows, _shapes(c, h, w))])
        return apply0

    @F.arrow_udf(FLOATS)
    def apply1(pixels: pa.Array, c: pa.Array, h: pa.Array, w: pa.Array, extra: pa.Array) -> pa.Array:
        rows = list_rows(pixels)
        extras = extra.to_pylist()
        return to_list_array([None if x is None else kernel(x.reshape(s), e)
                              for x, s, e in zip(rows, _shapes(c, h, w), extras)])
    return apply1


def pad_tensors(tensors: DataFrame, left: int = 2, right: int = 1, top: int = 2, bottom: int = 1) -> DataFrame:
    """Zero-pad the spatial axes; 125 becomes 128 with the default (2, 1, 2, 1)."""
    prepare_python_udfs(tensors.sparkSession)
    udf = _map_tensor(lambda x: K.pad(x, left, right, top, bottom))
    return (tensors.withColumn("pixels", udf("pixels", "c", "h", "w"))
            .withColumn("h", F.col("h") + top + bottom)
            .withColumn("w", F.col("w") + left + right))


def resize_tensors(tensors: DataFrame, out_h: int = 224, out_w: int = 224) -> DataFrame:
    """Bilinear resize of every channel, half-pixel centres, no antialiasing."""
    prepare_python_udfs(tensors.sparkSession)
    udf = _map_tensor(lambda x: K.resize_bilinear(x, out_h, out_w))
    return (tensors.withColumn("pixels", udf("pixels", "c", "h", "w"))
            .withColumn("h", F.lit(out_h)).withColumn("w", F.lit(out_w)))


def max_pool_tensors(tensors: DataFrame, kernel: int = 3, stride: int = 2, padding: int = 1) -> DataFrame:
    """Max pooling of every channel; padded cells never win."""
    prepare_python_udfs(tensors.sparkSession)
    udf = _map_tensor(lambda x: K.max_pool(x, kernel, stride, padding))

    def side(n):
        return (F.floor((n + 2 * padding - kernel) / stride) + 1).cast("int")

    return (tensors.withColumn("pixels", udf("pixels", "c", "h", "w"))
            .withColumn("h", side(F.col("h"))).withColumn("w", side(F.col("w"))))


def _flip_kernel(x, code):
    if code & 1:
        x = K.hflip(x)
    if code & 2:
        x = K.vflip(x)
    return x


def draw(seed: int, stage: int, epoch: int, op: str):
    """The uniform draw column of ``op`` for each row's ``sample_id``."""
    return uniform_draw(seed, stage, epoch, F.col("sample_id"), op)


def augment_draws(samples: DataFrame, seed: int = 42, stage: int = 1, epoch: int = 0,
                  ops=(HFLIP, VFLIP, ROTATE)) -> DataFrame:
    """One reproducible uniform draw per sample and augmentation."""
    op_array = F.array(*[F.lit(o) for o in ops])
    return (samples.select("dataset", "sample_id", F.explode(op_array).alias("op"))
            .withColumn("u", uniform_draw(seed, stage, epoch, F.col("sample_id"), F.col("op"))))


def random_flips(tensors: DataFrame, seed: int = 42, stage: int = 1, epoch: int = 0,
                 p: float = 0.5) -> DataFrame:
    """Horizontal then vertical flip, each applied when its draw is below ``p``."""
    flipped = (tensors
               .withColumn("hflip", draw(seed, stage, epoch, HFLIP) < p)
               .withColumn("vflip", draw(seed, stage, epoch, VFLIP) < p))
    code = F.col("hflip").cast("int") + F.col("vflip").cast("int") * 2
    prepare_python_udfs(tensors.sparkSession)
    udf = _map_tensor(_flip_kernel, 1)
    return flipped.withColumn("pixels", udf("pixels", "c", "h", "w", code))


def random_rotate(tensors: DataFrame, degrees: float = 60.0, seed: int = 42, stage: int = 1,
                  epoch: int = 0) -> DataFrame:
    """Rotation by ``(2u - 1) * degrees``, nearest neighbour, zero fill, same size."""
    angle = (draw(seed, stage, epoch, ROTATE) * 2.0 - 1.0) * float(degrees)
    prepare_python_udfs(tensors.sparkSession)
    udf = _map_tensor(lambda x, a: K.rotate(x, a), 1)
    return (tensors.withColumn("angle", angle)
            .withColumn("pixels", udf("pixels", "c", "h", "w", F.col("angle"))))


@dataclass(frozen=True)
class UserStep:
    """A transform of the user's own, run on every image right ``after`` a step of the preset.

    ``apply`` takes one C x H x W float tensor and returns another, of any size.  ``after`` is ``scale``, ``resize``,
    ``augment`` or ``pad``, in this order; a step that the preset lacks, or that only training samples take, still
    marks its place.  Several steps at one place run in the order given.
    """

    after: str
    apply: Callable[[np.ndarray], np.ndarray]


PLACES = ("scale", "resize", "augment", "pad")
_TENSOR = T.StructType([T.StructField("c", T.IntegerType()), T.StructField("h", T.IntegerType()),
                        T.StructField("w", T.IntegerType()), T.StructField("pixels", FLOATS)])


def _preprocess_udf(preset: str, steps: Sequence[UserStep]):
    spec = PRESETS[preset]
    own = {place: [step.apply for step in steps if step.after == place] for place in PLACES}

    def tensor(data, c, h, train, uh, uv, ur):
        def then(place, x):
            for apply in own[place]:
                x = apply(x)
            return x

        x = then("scale", K.unstack_channels(data, c, h))
        if spec["resize"]:
            x = K.resize_bilinear(x, spec["resize"], spec["resize"])
        x = then("resize", x)
        if train:
            if uh < 0.5:
                x = K.hflip(x)
            if uv < 0.5:
                x = K.vflip(x)
            x = K.rotate(x, (2.0 * ur - 1.0) * spec["degrees"])
        x = then("augment", x)
        if spec["pad"]:
            x = K.pad(x, *spec["pad"])
        return then("pad", x)

    # The user's steps may change a tensor's size, so it is returned with them.
    @F.arrow_udf(_TENSOR if steps else FLOATS)
    def run(raster: pa.Array, channels: pa.Array, height: pa.Array, train: pa.Array,
            u_h: pa.Array, u_v: pa.Array, u_r: pa.Array) -> pa.Array:
        columns = (a.to_pylist() for a in (raster, channels, height, train, u_h, u_v, u_r))
        out = [None if row[0] is None else tensor(*row) for row in zip(*columns)]
        pixels = to_list_array(out)
        if not steps:
            return pixels
        sizes = [pa.array([None if x is None else x.shape[axis] for x in out], pa.int32()) for axis in range(3)]
        return pa.StructArray.from_arrays([*sizes, pixels], names=_TENSOR.names)
    return run


def preprocess(samples: DataFrame, preset: str, seed: int = 42, stage: int = 1, epoch: int = 0,
               steps: Sequence[UserStep] = ()) -> DataFrame:
    """Model-ready tensors of one pass under a preset, in one fused UDF.

    Steps: scale and unstack; resize (resize presets); for training samples
    only, horizontal flip, vertical flip and rotation; then padding (pad
    presets).  Equal to applying the separate operators in that order.
    ``steps`` are the user's own, placed among them (see :class:`UserStep`).
    """
    if unknown := {step.after for step in steps} - set(PLACES):
        raise ValueError(f"no such place among the steps: {sorted(unknown)}; known are {PLACES}")
    spec = PRESETS[preset]
    side = spec["resize"]
    h = F.lit(side) if side else F.col("height")
    w = F.lit(side) if side else (F.col("width") / F.col("channels")).cast("int")
    if spec["pad"]:
        left, right, top, bottom = spec["pad"]
        h, w = h + top + bottom, w + left + right
    prepare_python_udfs(samples.sparkSession)
    train = F.col("split") == "Train"
    tensor = _preprocess_udf(preset, steps)(
        F.col("raster"), F.col("channels"), F.col("height"), train, draw(seed, stage, epoch, HFLIP),
        draw(seed, stage, epoch, VFLIP), draw(seed, stage, epoch, ROTATE))
    samples = samples.withColumn("preset", F.lit(preset))
    if steps:
        return samples.withColumn("_tensor", tensor).select("*", "_tensor.*").drop("_tensor")
    return (samples
            .withColumn("c", F.col("channels"))
            .withColumn("h", h.cast("int")).withColumn("w", w.cast("int"))
            .withColumn("pixels", tensor))


def pass_features(samples: DataFrame, preset: str, passes: list[tuple[int, int]], seed: int = 42) -> DataFrame:
    """Channel means of :func:`preprocess` for many passes (stage, epoch), each image decoded once.

    Training samples give one row per pass, with its augmentation; other samples give a single row with a null
    stage and epoch, since nothing about them changes between passes.

    The images are dealt to all cores first: many passes of one image take far longer than moving it, and mostly empty
    images are stored so small that a few tasks would read them all.
    """
    spec = PRESETS[preset]
    prepare_python_udfs(samples.sparkSession)

    def means(batches):
        for batch in batches:
            rows = {"dataset": [], "split": [], "sample_id": [], "label": [], "stage": [], "epoch": [], "features": []}
            for r in batch.to_pylist():
                x = K.unstack_channels(r["raster"], r["channels"], r["height"])
                if spec["resize"]:
                    x = K.resize_bilinear(x, spec["resize"], spec["resize"])
                left, right, top, bottom = spec["pad"] or (0, 0, 0, 0)
                size = (x.shape[1] + top + bottom) * (x.shape[2] + left + right)
                if r["split"] == "Train":
                    u = np.array(r["draws"], dtype=np.float64).reshape(-1, 3)
                    sums = K.augmented_sums(x, u[:, 0] < 0.5, u[:, 1] < 0.5, (2.0 * u[:, 2] - 1.0) * spec["degrees"])
                    of = passes
                else:
                    sums, of = x.reshape(1, x.shape[0], -1).sum(axis=2, dtype=np.float64), [(None, None)]
                for name in ("dataset", "split", "sample_id", "label"):
                    rows[name] += [r[name]] * len(of)
                rows["stage"] += [s for s, _ in of]
                rows["epoch"] += [e for _, e in of]
                rows["features"] += (sums / size).tolist()
            yield pa.RecordBatch.from_pydict(rows, schema=pa.schema([
                ("dataset", pa.string()), ("split", pa.string()), ("sample_id", pa.string()), ("label", pa.int32()),
                ("stage", pa.int32()), ("epoch", pa.int32()), ("features", pa.list_(pa.float64()))]))

    of_pass = F.array(*[F.struct(F.lit(s).alias("s"), F.lit(e).alias("e")) for s, e in passes])
    draws = F.flatten(F.transform(of_pass, lambda p: F.array(*[
        uniform_draw(seed, p["s"], p["e"], F.col("sample_id"), op) for op in (HFLIP, VFLIP, ROTATE)])))
    tasks = 4 * samples.sparkSession.sparkContext.defaultParallelism
    return (samples.select("dataset", "split", "sample_id", "label", "height", "channels", "raster")
            .repartition(tasks, "dataset", "sample_id")
            .withColumn("draws", F.when(F.col("split") == "Train", draws))
            .mapInArrow(means, "dataset string, split string, sample_id string, label int, stage int, epoch int, "
                               "features array<double>")
            .withColumn("preset", F.lit(preset)))


def channel_plane(tensors: DataFrame, k: int = 6) -> DataFrame:
    """One row per pixel of plane ``k`` of each sample that has more than ``k`` channels."""
    plane = F.slice("pixels", F.col("h") * F.col("w") * k + 1, F.col("h") * F.col("w"))
    return (tensors.filter(F.col("c") > k)
            .select("dataset", "sample_id", "w", F.posexplode(plane).alias("pos", "value"))
            .select("dataset", "sample_id",
                    (F.col("pos") / F.col("w")).cast("int").alias("y"),
                    (F.col("pos") % F.col("w")).cast("int").alias("x"),
                    F.col("value").cast("float").alias("value")))


@F.arrow_udf(DOUBLES)
def _channel_means(raster: pa.Array, channels: pa.Array, height: pa.Array) -> pa.Array:
    out = []
    for data, c, h in zip(raster.to_pylist(), channels.to_pylist(), height.to_pylist()):
        out.append(None if data is None else K.channel_means(K.unstack_channels(data, c, h)))
    return to_list_array(out, pa.float64())


def channel_mean_features(samples: DataFrame, from_tensor: str | None = None) -> DataFrame:
    """Global mean of each channel of the scaled tensor, one small array per sample.

    By default the means are computed from the raster bytes; with
    ``from_tensor`` they are taken of that tensor column (with ``c, h, w``),
    for example of a preprocessed, augmented tensor.
    """
    prepare_python_udfs(samples.sparkSession)
    if from_tensor is None:
        return samples.withColumn("features", _channel_means("raster", "channels", "height"))
    udf = _tensor_means()
    return samples.withColumn("features", udf(from_tensor, "c", "h", "w")).drop(from_tensor)


def _tensor_means():
    @F.arrow_udf(DOUBLES)
    def means(pixels: pa.Array, c: pa.Array, h: pa.Array, w: pa.Array) -> pa.Array:
        rows = list_rows(pixels)
        return to_list_array([None if x is None else K.channel_means(x.reshape(s))
                              for x, s in zip(rows, _shapes(c, h, w))], pa.float64())
    return means


_STATS_TYPE = T.StructType([
    T.StructField("sums", T.ArrayType(T.LongType())),
    T.StructField("maxes", T.ArrayType(T.IntegerType())),
    T.StructField("nonzero", T.ArrayType(T.LongType())),
    T.StructField("pixels", T.LongType()),
])


@F.arrow_udf(_STATS_TYPE)
def _channel_sums(raster: pa.Array, channels: pa.Array, height: pa.Array) -> pa.Array:
    sums, maxes, nonzero, pixels = [], [], [], []
    for data, c, h in zip(raster.to_pylist(), channels.to_pylist(), height.to_pylist()):
        planes = np.frombuffer(data, dtype=np.uint8).reshape(-1, c)
        sums.append(planes.sum(axis=0, dtype=np.int64))
        maxes.append(planes.max(axis=0).astype(np.int32))
        nonzero.append(np.count_nonzero(planes, axis=0).astype(np.int64))
        pixels.append(planes.shape[0])
    return pa.StructArray.from_arrays(
        [to_list_array(sums, pa.int64()), to_list_array(maxes, pa.int32()),
         to_list_array(nonzero, pa.int64()), pa.array(pixels, pa.int64())],
        names=["sums", "maxes", "nonzero", "pixels"])


def channel_statistics(samples: DataFrame) -> DataFrame:
    """Pixel mean, max and nonzero share per dataset, split, label and channel.

    Each sample contributes exact integer sums per channel; Spark adds them
    up with partial aggregation, so no pixel array is shuffled.
    """
    prepare_python_udfs(samples.sparkSession)
    per_sample = samples.select("dataset", "split", "label",
                                _channel_sums("raster", "channels", "height").alias("s"))
    exploded = per_sample.select(
        "dataset", "split", "label", F.col("s.pixels").alias("npix"),
        F.posexplode(F.arrays_zip("s.sums", "s.maxes", "s.nonzero")).alias("channel", "v"))
    return (exploded.groupBy("dataset", "split", "label", F.col("channel").cast("int").alias("channel"))
            .agg(F.count("*").alias("n_samples"),
                 F.sum("v.sums").alias("_sum"), F.max("v.maxes").alias("_max"),
                 F.sum("v.nonzero").alias("_nz"), F.sum("npix").alias("_npix"))
            .select("dataset", "split", "label", "channel", "n_samples",
                    (F.col("_sum") / (F.col("_npix") * 255.0)).alias("mean"),
                    (F.col("_max") / 255.0).alias("max"),
                    (F.col("_nz") / F.col("_npix")).alias("occupancy")))


def occupancy(samples: DataFrame) -> DataFrame:
    """The share of nonzero pixels of each sample, over all channels: (dataset, split, sample_id, occupancy)."""
    prepare_python_udfs(samples.sparkSession)
    filled = F.aggregate("_s.nonzero", F.lit(0).cast("bigint"), lambda total, n: total + n)
    return (samples.withColumn("_s", _channel_sums("raster", "channels", "height"))
            .select("dataset", "split", "sample_id", (filled / (F.col("_s.pixels") * F.col("channels"))).alias("occupancy")))


def class_balance(samples: DataFrame) -> DataFrame:
    """Accepted samples and positive share per dataset and split."""
    return (samples.groupBy("dataset", "split")
            .agg(F.count("*").alias("n_samples"), F.sum((F.col("label") == 1).cast("long")).alias("n_positive"))
            .withColumn("positive_share", F.col("n_positive") / F.col("n_samples")))


def label_index(samples: DataFrame) -> DataFrame:
    """Class folder to label dictionary per dataset, with per-split counts."""
    return (samples.groupBy("dataset", "class_name", "label")
            .agg(F.sum((F.col("split") == "Train").cast("long")).alias("n_train"),
                 F.sum((F.col("split") == "Test").cast("long")).alias("n_test")))


def duplicate_images(samples: DataFrame) -> DataFrame:
    """Accepted samples whose original bytes equal those of another accepted sample.

    Files are compared by the SHA-256 of their bytes.  Groups are summarised
    by aggregation (one row per digest) and joined back, so a digest shared
    by a huge number of copies is split across tasks by the join rather than
    collected into one window.
    """
    groups = (samples.groupBy("content_sha256")
              .agg(F.count("*").alias("group_size"),
                   F.min(F.struct("dataset", "sample_id")).alias("_first"),
                   F.max((F.col("split") == "Train").cast("int")).alias("_train"),
                   F.max((F.col("split") == "Test").cast("int")).alias("_test"))
              .filter(F.col("group_size") > 1))
    return (samples.select("dataset", "sample_id", "content_sha256").join(groups, "content_sha256")
            .select("dataset", "sample_id", "group_size",
                    F.col("_first.dataset").alias("first_dataset"),
                    F.col("_first.sample_id").alias("first_sample_id"),
                    ((F.col("_train") == 1) & (F.col("_test") == 1)).alias("cross_split")))


def split_leakage_check(samples: DataFrame) -> DataFrame:
    """Per dataset, test samples with an identical copy in the same dataset's training split."""
    train = (samples.filter(F.col("split") == "Train").select("dataset", "content_sha256").distinct())
    test = samples.filter(F.col("split") == "Test").select("dataset", "content_sha256")
    leaked = test.join(train, ["dataset", "content_sha256"], "left_semi").groupBy("dataset").count()
    totals = test.groupBy("dataset").agg(F.count("*").alias("n_test"))
    return (totals.join(leaked.withColumnRenamed("count", "n_leaked"), "dataset", "left")
            .select("dataset", "n_test", F.coalesce("n_leaked", F.lit(0)).cast("long").alias("n_leaked"))
            .withColumn("leaked_share", F.col("n_leaked") / F.col("n_test")))
