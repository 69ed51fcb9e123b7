"""Exact group-wide running totals without putting a group in one task.

A window ``partitionBy(group).orderBy(value)`` sends a whole group to one
task; with one run holding a third of all rows that task becomes the job.
Instead, each group's values are cut into ordered buckets, the small
per-bucket totals are prefix-summed (one row per bucket, so at most
``buckets`` rows per group), and the running total inside a bucket is a
window over ``(group, bucket)``.  Results are exact; only the work split
depends on the bucket boundaries.

Two ways to make buckets are provided: fixed logarithmic slices of a
double's magnitude (for scores of unknown range) and the leading bits of a
uniform draw (for random orders, where equal-width buckets are already
balanced).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Buckets per binary octave used by value_buckets (each about 1.1% wide).
PER_OCTAVE = 64
# Offset keeping bucket keys of every finite magnitude positive: log2 of a
# double lies in [-1075, 1024], so keys lie in (0, 2 * _OFFSET).
_OFFSET = 1100 * PER_OCTAVE


def value_buckets(value: str, name: str = "bucket"):
    """Fixed bucket expression that never decreases as ``value`` grows.

    The bucket of a positive double is ``floor(log2(x) * PER_OCTAVE)``
    (shifted positive), mirrored for negative values, with zero and the
    infinities in buckets of their own.  Logarithm, scaling and floor are all
    non-decreasing, which is the only property the running totals rely on;
    bucket widths are a fixed share of the magnitude wherever the values lie,
    so no statistics pass is needed and a group occupies at most about
    280,000 buckets whatever its size.
    """
    x = F.col(value).cast("double")
    key = F.floor(F.log2(F.abs(x)) * PER_OCTAVE) + _OFFSET
    bucket = (F.when(x == 0, F.lit(0))
              .when(x == float("inf"), F.lit(2 * _OFFSET))
              .when(x == float("-inf"), F.lit(-2 * _OFFSET))
              .when(x > 0, key)
              .otherwise(-key))
    return bucket.cast("int").alias(name)


def with_value_buckets(df: DataFrame, value: str, name: str = "bucket") -> DataFrame:
    """``df`` with a :func:`value_buckets` column."""
    return df.withColumn(name, value_buckets(value, name))


def uniform_buckets(draw: str, buckets: int, name: str = "bucket"):
    """Bucket expression for a column uniform in [0, 1): its leading bits."""
    return F.least(F.floor(F.col(draw) * buckets), F.lit(buckets - 1)).cast("int").alias(name)


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str], sums: Sequence[str],
                   bucket: str = "bucket", neighbours: Sequence[str] = ()) -> DataFrame:
    """Exclusive running totals of ``sums`` in ascending ``order`` within each group.

    ``df`` must hold ``keys``, a ``bucket`` column that never decreases along
    ``order`` within a group, the ``order`` columns (unique per group) and
    the ``sums`` columns.  Adds ``<s>_below`` for every sum column: the total
    over all rows of the group that sort before this one.  For every column
    in ``neighbours`` adds ``prev_<c>``, its value on the row just before
    (null on the first row of the group).
    """
    keys = list(keys)
    part = keys + [bucket]
    agg = [F.sum(s).alias(f"_bt_{s}") for s in sums]
    if neighbours:
        top_key = F.struct(*[F.col(o) for o in order])
        agg.append(F.max_by(F.struct(*[F.col(c) for c in neighbours]), top_key).alias("_bt_top"))
    per_bucket = df.groupBy(*part).agg(*agg)
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    prev_bucket = Window.partitionBy(*keys).orderBy(bucket)
    cols = [F.coalesce(F.sum(f"_bt_{s}").over(before), F.lit(0)).alias(f"_off_{s}") for s in sums]
    if neighbours:
        cols.append(F.lag("_bt_top").over(prev_bucket).alias("_prev_top"))
    offsets = per_bucket.select(*part, *cols)

    inside = Window.partitionBy(*part).orderBy(*order)
    inside_before = inside.rowsBetween(Window.unboundedPreceding, -1)
    out = df.join(offsets, part)
    for s in sums:
        out = out.withColumn(f"{s}_below",
                             F.col(f"_off_{s}") + F.coalesce(F.sum(s).over(inside_before), F.lit(0)))
    for c in neighbours:
        out = out.withColumn(f"prev_{c}",
                             F.coalesce(F.lag(c).over(inside), F.col("_prev_top").getField(c)))
    drop = [f"_off_{s}" for s in sums] + (["_prev_top"] if neighbours else [])
    return out.drop(*drop)
