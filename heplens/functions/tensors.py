"""NumPy kernels for channel-first image tensors.

Each kernel takes one ``C x H x W`` float32 array and returns a new one.
They run inside Arrow-batched UDFs (see :mod:`heplens.functions.arrow`), so
Spark partitions and schedules the work while NumPy does the per-pixel
arithmetic.  Indexing follows ``in[c, y, x]`` = element ``(c*H + y)*W + x`` of
the flat array, zero-based.
"""

from __future__ import annotations

import numpy as np


def unstack_channels(raster: bytes | np.ndarray, channels: int, height: int) -> np.ndarray:
    """Split an interleaved grey raster into a scaled ``C x H x W`` tensor.

    The raster is ``height`` rows of ``width * channels`` bytes with the
    channels interleaved per pixel: ``raster[y, x*C + c]``.  Values are divided
    by 255 in float32, as image-to-tensor conversion does.
    """
    flat = np.frombuffer(raster, dtype=np.uint8) if isinstance(raster, (bytes, bytearray, memoryview)) \
        else np.asarray(raster, dtype=np.uint8)
    if flat.size % (channels * height):
        raise ValueError("raster width is not a multiple of the channel count")
    width = flat.size // (channels * height)
    cube = flat.reshape(height, width, channels).transpose(2, 0, 1)
    return cube.astype(np.float32) / np.float32(255.0)


def pad(x: np.ndarray, left: int, right: int, top: int, bottom: int, value: float = 0.0) -> np.ndarray:
    """Pad the two spatial axes with a constant."""
    return np.pad(x, ((0, 0), (top, bottom), (left, right)), mode="constant", constant_values=value)


def _bilinear_matrix(n_in: int, n_out: int) -> np.ndarray:
    """Interpolation weights mapping ``n_in`` samples to ``n_out``, half-pixel centres, no antialiasing."""
    scale = n_in / n_out
    src = (np.arange(n_out, dtype=np.float64) + 0.5) * scale - 0.5
    src = np.clip(src, 0.0, n_in - 1)
    lo = np.floor(src).astype(np.int64)
    hi = np.minimum(lo + 1, n_in - 1)
    frac = src - lo
    m = np.zeros((n_out, n_in), dtype=np.float64)
    m[np.arange(n_out), lo] += 1.0 - frac
    m[np.arange(n_out), hi] += frac
    return m


def resize_bilinear(x: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Resize every channel independently by bilinear interpolation."""
    ry = _bilinear_matrix(x.shape[1], out_h)
    rx = _bilinear_matrix(x.shape[2], out_w)
    out = np.einsum("yi,cij,xj->cyx", ry, x.astype(np.float64), rx, optimize=True)
    return out.astype(np.float32)


def hflip(x: np.ndarray) -> np.ndarray:
    """``out[c, y, x] = in[c, y, W-1-x]``."""
    return x[:, :, ::-1].copy()


def vflip(x: np.ndarray) -> np.ndarray:
    """``out[c, y, x] = in[c, H-1-y, x]``."""
    return x[:, ::-1, :].copy()


def _rotation_sources(h: int, w: int, degrees: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which output pixels of a rotation lie inside the source image, and the source rows and columns they read."""
    theta = np.deg2rad(degrees)
    cos_t, sin_t = np.cos(theta), np.sin(theta)
    cy, cx = (h - 1) / 2.0, (w - 1) / 2.0
    yy, xx = np.meshgrid(np.arange(h, dtype=np.float64) - cy, np.arange(w, dtype=np.float64) - cx,
                         indexing="ij")
    xs = np.rint(cx + xx * cos_t - yy * sin_t).astype(np.int64)
    ys = np.rint(cy + xx * sin_t + yy * cos_t).astype(np.int64)
    inside = (xs >= 0) & (xs < w) & (ys >= 0) & (ys < h)
    return inside, ys[inside], xs[inside]


def rotate(x: np.ndarray, degrees: float) -> np.ndarray:
    """Rotate counter-clockwise about the centre, nearest neighbour, zero fill, same size.

    Output pixel (y, x) reads source (ys, xs) with ``dx = x - cx``,
    ``dy = y - cy``, ``xs = rint(cx + dx cos t - dy sin t)`` and
    ``ys = rint(cy + dx sin t + dy cos t)``; ``rint`` rounds half to even.
    """
    inside, ys, xs = _rotation_sources(x.shape[1], x.shape[2], degrees)
    out = np.zeros_like(x)
    out[:, inside] = x[:, ys, xs]
    return out


def augmented_sums(x: np.ndarray, hflips: np.ndarray, vflips: np.ndarray, degrees: np.ndarray,
                   block: int = 1 << 15) -> np.ndarray:
    """Channel sums of ``x`` after each of many flips and rotations, one row per augmentation.

    A rotated image only repeats or drops source pixels, so its sums need how often each pixel is read, not the rotated
    image itself.  Only pixels that are not zero count, and most are.  The output pixels that may read one are the four
    around the place it is turned to.  ``block`` bounds the pixels of all augmentations that are looked at together.
    """
    c, h, w = x.shape
    rows, cols = np.nonzero(x.any(axis=0))
    values = x[:, rows, cols].T.astype(np.float64)
    cy, cx = (h - 1) / 2.0, (w - 1) / 2.0
    out = np.empty((len(degrees), c))
    step = max(1, block // max(1, len(rows)))
    for start in range(0, len(degrees), step):
        part = slice(start, start + step)
        theta = np.deg2rad(degrees[part])[:, None]
        cos_t, sin_t = np.cos(theta), np.sin(theta)
        ys = np.where(vflips[part, None], h - 1.0 - rows, rows)
        xs = np.where(hflips[part, None], w - 1.0 - cols, cols)
        top = np.floor(cy - (xs - cx) * sin_t + (ys - cy) * cos_t)
        left = np.floor(cx + (xs - cx) * cos_t + (ys - cy) * sin_t)
        reads = np.zeros(ys.shape)
        for y in (top, top + 1):
            yy, y_inside = y - cy, (y >= 0) & (y < h)
            for x_out in (left, left + 1):
                xx = x_out - cx
                reads += (y_inside & (x_out >= 0) & (x_out < w) & (np.rint(cx + xx * cos_t - yy * sin_t) == xs)
                          & (np.rint(cy + xx * sin_t + yy * cos_t) == ys))
        out[part] = reads @ values
    return out


def max_pool(x: np.ndarray, kernel: int = 3, stride: int = 2, padding: int = 1) -> np.ndarray:
    """Max pooling per channel; padding counts as minus infinity, never as zero."""
    c, h, w = x.shape
    out_h = (h + 2 * padding - kernel) // stride + 1
    out_w = (w + 2 * padding - kernel) // stride + 1
    padded = np.pad(x, ((0, 0), (padding, padding), (padding, padding)),
                    mode="constant", constant_values=-np.inf)
    out = np.full((c, out_h, out_w), -np.inf, dtype=x.dtype)
    for dy in range(kernel):
        for dx in range(kernel):
            window = padded[:, dy:dy + stride * (out_h - 1) + 1:stride, dx:dx + stride * (out_w - 1) + 1:stride]
            np.maximum(out, window, out=out)
    return out


def channel_means(x: np.ndarray) -> np.ndarray:
    """Mean of each channel over all pixels, in float64."""
    return x.reshape(x.shape[0], -1).mean(axis=1, dtype=np.float64)


def log_scale(x: np.ndarray) -> np.ndarray:
    """Values in [0, 1] on a logarithmic scale, 0 and 1 staying: ``ln(1 + 255 v) / ln 256``; lifts faint pixels."""
    return (np.log1p(255.0 * x.astype(np.float64)) / np.log(256.0)).astype(np.float32)


def unit_peak(x: np.ndarray) -> np.ndarray:
    """The tensor divided by its greatest value; one of zeros stays as it is."""
    peak = x.max(initial=0)
    return x / peak if peak > 0 else x
