"""Column expressions that stay inside Spark's JVM execution."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def uniform_draw(seed, stage, epoch, sample_id, op) -> Column:
    """Reproducible uniform draw in [0, 1) for one sample, pass and augmentation.

    ``u`` = integer value of the first 8 hex digits of the MD5 of the UTF-8 text
    ``"seed:stage:epoch:sample_id:op"``, divided by 2^32.  Being a pure function
    of its inputs, the draw is identical on retries and for any partitioning,
    unlike ``rand()``.  Arguments may be columns or Python values.
    """
    parts = [c if isinstance(c, Column) else F.lit(str(c)) for c in (seed, stage, epoch, sample_id, op)]
    text = F.concat_ws(":", *[p.cast("string") for p in parts])
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint").cast("double") / F.lit(TWO_POW_32)


def bce_with_logits(logit, label) -> Column:
    """Binary cross-entropy of a raw logit, stable for large magnitudes.

    ``max(z, 0) - z*y + log(1 + exp(-|z|))``.
    """
    z = F.col(logit) if isinstance(logit, str) else logit
    y = (F.col(label) if isinstance(label, str) else label).cast("double")
    return F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))


def argmax_first(scores) -> Column:
    """Zero-based position of the largest element, the first one on ties."""
    s = F.col(scores) if isinstance(scores, str) else scores
    return (F.array_position(s, F.array_max(s)) - 1).cast("int")


def micros(ts) -> Column:
    """Microseconds since 1970-01-01 of a timestamp without time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, t)


def scale_pixels(col) -> Column:
    """uint8 pixel values to [0, 1]: ``v / 255`` as float, element by element."""
    c = F.col(col) if isinstance(col, str) else col
    return F.transform(c, lambda v: (v.cast("float") / F.lit(255.0).cast("float")).cast("float"))
