"""Golden cases and properties of the NumPy tensor kernels and the PNG codec."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pytest

from heplens.functions import tensors as K
from heplens.sources import png


def test_unstack_interleaved_channels():
    raster = np.arange(12, dtype=np.uint8).reshape(2, 6)
    out = K.unstack_channels(raster.tobytes(), 3, 2) * 255
    assert np.allclose(out.reshape(-1), [0, 3, 6, 9, 1, 4, 7, 10, 2, 5, 8, 11])


def test_scale_values():
    out = K.unstack_channels(bytes([0, 51, 255]), 1, 1)
    assert np.allclose(out.reshape(-1), [0, 0.2, 1])
    assert out.dtype == np.float32


def test_unstack_rejects_bad_width():
    with pytest.raises(ValueError):
        K.unstack_channels(bytes(10), 3, 2)


def test_resize_golden():
    x = np.array([[[0, 4], [8, 12]]], dtype=np.float32)
    want = [[0, 1, 3, 4], [2, 3, 5, 6], [6, 7, 9, 10], [8, 9, 11, 12]]
    assert np.allclose(K.resize_bilinear(x, 4, 4)[0], want)


def test_resize_constant_stays_constant():
    x = np.full((2, 125, 125), 0.25, dtype=np.float32)
    assert np.allclose(K.resize_bilinear(x, 224, 224), 0.25)


def test_pad_golden():
    out = K.pad(np.array([[[7]]], dtype=np.float32), 2, 1, 2, 1)
    want = np.zeros((4, 4))
    want[2, 2] = 7
    assert out.shape == (1, 4, 4) and np.array_equal(out[0], want)


def test_flips_golden_and_involution():
    x = np.array([[[1, 2], [3, 4]]], dtype=np.float32)
    assert np.array_equal(K.hflip(x)[0], [[2, 1], [4, 3]])
    assert np.array_equal(K.vflip(x)[0], [[3, 4], [1, 2]])
    rng = np.random.default_rng(1)
    y = rng.random((3, 5, 7)).astype(np.float32)
    assert np.array_equal(K.hflip(K.hflip(y)), y) and np.array_equal(K.vflip(K.vflip(y)), y)


def test_rotate_golden():
    x = np.arange(1, 10, dtype=np.float32).reshape(1, 3, 3)
    assert np.array_equal(K.rotate(x, 90)[0], [[3, 6, 9], [2, 5, 8], [1, 4, 7]])
    assert np.array_equal(K.rotate(x, 45)[0], [[2, 3, 6], [1, 5, 9], [4, 7, 8]])
    ones = K.rotate(np.ones((1, 5, 5), dtype=np.float32), 45)[0]
    corners = [(0, 0), (0, 4), (4, 0), (4, 4)]
    assert all(ones[c] == 0 for c in corners)
    assert ones.sum() == 21


def test_rotate_90_matches_rot90():
    x = np.random.default_rng(2).random((2, 9, 9)).astype(np.float32)
    assert np.array_equal(K.rotate(x, 90), np.rot90(x, 1, axes=(1, 2)))


def test_max_pool_matches_brute_force():
    x = np.random.default_rng(3).random((2, 7, 6)).astype(np.float32) - 0.5
    out = K.max_pool(x, 3, 2, 1)
    assert out.shape == (2, 4, 3)
    for c in range(2):
        for i in range(4):
            for j in range(3):
                ys = [y for y in range(2 * i - 1, 2 * i + 2) if 0 <= y < 7]
                xs = [v for v in range(2 * j - 1, 2 * j + 2) if 0 <= v < 6]
                assert out[c, i, j] == x[c][np.ix_(ys, xs)].max()


def test_max_pool_side_125():
    assert K.max_pool(np.zeros((1, 125, 125), np.float32)).shape == (1, 63, 63)


def _filtered_png(pixels: np.ndarray, colour: int, filters: list[int]) -> bytes:
    """Encode with a chosen scanline filter per row, to exercise every unfilter path."""
    h = pixels.shape[0]
    bpp = 1 if colour == 0 else 3
    rows = pixels.reshape(h, -1).astype(np.int64)
    out = bytearray()
    prev = np.zeros(rows.shape[1], dtype=np.int64)
    for y in range(h):
        line, f = rows[y], filters[y % len(filters)]
        left = np.concatenate([np.zeros(bpp, np.int64), line[:-bpp]])
        upleft = np.concatenate([np.zeros(bpp, np.int64), prev[:-bpp]])
        if f == 0:
            enc = line
        elif f == 1:
            enc = line - left
        elif f == 2:
            enc = line - prev
        elif f == 3:
            enc = line - (left + prev) // 2
        else:
            p = left + prev - upleft
            pa, pb, pc = abs(p - left), abs(p - prev), abs(p - upleft)
            pred = np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, prev, upleft))
            enc = line - pred
        out.append(f)
        out.extend((enc % 256).astype(np.uint8).tobytes())
        prev = line
    width = pixels.shape[1] // bpp
    header = struct.pack(">IIBBBBB", width, h, 8, colour, 0, 0, 0)
    return png.SIGNATURE + png._chunk(b"IHDR", header) + png._chunk(b"IDAT", zlib.compress(bytes(out))) \
        + png._chunk(b"IEND", b"")


def test_png_roundtrip_and_all_filters():
    rng = np.random.default_rng(4)
    grey = rng.integers(0, 256, (9, 11), dtype=np.uint8)
    assert np.array_equal(png.decode_grey(png.encode_grey(grey)), grey)
    assert np.array_equal(png.decode_grey(_filtered_png(grey, 0, [0, 1, 2, 3, 4])), grey)


def test_png_rgb_to_grey():
    rng = np.random.default_rng(5)
    rgb = rng.integers(0, 256, (4, 5, 3), dtype=np.uint8)
    want = np.floor(rgb[..., 0] * 0.299 + rgb[..., 1] * 0.587 + rgb[..., 2] * 0.114 + 0.5)
    got = png.decode_grey(_filtered_png(rgb.reshape(4, 15), 2, [4, 3, 1, 2]))
    assert np.array_equal(got, want.astype(np.uint8))


@pytest.mark.parametrize("cut", [10, 40, -12, -1])
def test_png_truncated_is_rejected(cut):
    data = png.encode_grey(np.zeros((5, 5), np.uint8))
    with pytest.raises(png.PngError):
        png.decode_grey(data[:cut])


def test_png_rejects_other_formats():
    with pytest.raises(png.PngError):
        png.decode_grey(b"not an image at all")
    header = struct.pack(">IIBBBBB", 2, 2, 16, 0, 0, 0, 0)
    sixteen = png.SIGNATURE + png._chunk(b"IHDR", header) + png._chunk(b"IDAT", zlib.compress(bytes(10))) \
        + png._chunk(b"IEND", b"")
    with pytest.raises(png.PngError):
        png.decode_grey(sixteen)


def test_png_diagonals_match_the_pixels_of_a_full_image():
    rng = np.random.default_rng(4)
    grey = rng.integers(0, 256, (125, 1625)).astype(np.uint8)
    assert np.array_equal(png.decode_grey(_filtered_png(grey, 0, [4])), grey)
    assert np.array_equal(png.decode_grey(_filtered_png(grey, 0, [3, 1, 0, 4, 2])), grey)


@pytest.mark.parametrize("filled", [0.0, 0.05, 1.0])
def test_augmented_sums_equal_those_of_the_augmented_images(filled):
    rng = np.random.default_rng(3)
    x = (rng.integers(1, 256, (3, 17, 12)) * (rng.random((17, 12)) < filled)).astype(np.float32) / 255
    degrees = np.array([0, 45, 90, -90, 180, 1e-9, *rng.uniform(-60, 60, 30)])
    hflips, vflips = rng.random((2, len(degrees))) < 0.5

    def augmented(h, v, angle):
        y = K.hflip(x) if h else x
        return K.rotate(K.vflip(y) if v else y, angle).sum(axis=(1, 2), dtype=np.float64)

    want = [augmented(*row) for row in zip(hflips, vflips, degrees)]
    assert np.allclose(K.augmented_sums(x, hflips, vflips, degrees), want, rtol=0, atol=1e-12)
    assert np.allclose(K.augmented_sums(x, hflips, vflips, degrees, block=1), want, rtol=0, atol=1e-12)
