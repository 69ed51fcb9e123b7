"""Minimal PNG decoding for 8-bit grey and RGB rasters.

Images arrive as bytes in a table, so Spark's file-based image source cannot
read them.  This decoder covers what the training data uses: 8-bit grey or
RGB, non-interlaced, any of the five scanline filters.  RGB is turned to grey
with the rounded luma weights 0.299 R + 0.587 G + 0.114 B.  Anything else,
and any truncated or corrupt file, is reported as undecodable rather than
guessed at.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Bytes per pixel of the supported colour types: 0 = grey, 2 = RGB.
_BYTES_PER_PIXEL = {0: 1, 2: 3}


class PngError(ValueError):
    """The bytes are not a complete, supported PNG."""


def _unfilter(raw: bytes, height: int, width: int, bpp: int) -> np.ndarray:
    stride = width * bpp
    if len(raw) != height * (stride + 1):
        raise PngError("image data has the wrong length")
    rows = np.frombuffer(raw, dtype=np.uint8).reshape(height, stride + 1)
    filters = rows[:, 0]
    data = rows[:, 1:].copy()
    if not filters.any():
        return data
    if (filters > 4).any():
        raise PngError("unknown scanline filter")
    if (filters > 2).any():
        return _unfilter_diagonals(data, filters, bpp)
    prev = np.zeros(stride, dtype=np.uint8)
    for y in range(height):
        line = data[y]
        if filters[y] == 1:  # Sub: add the byte one pixel to the left, cumulatively.
            lanes = line.reshape(width, bpp).astype(np.int64)
            line[:] = (np.cumsum(lanes, axis=0) % 256).astype(np.uint8).reshape(-1)
        elif filters[y] == 2:  # Up
            line += prev
        prev = line
    return data


def _unfilter_diagonals(data: np.ndarray, filters: np.ndarray, bpp: int) -> np.ndarray:
    """Undo any mix of scanline filters, one diagonal of pixels at a time.

    A pixel needs its left, upper and upper left neighbours.  All pixels whose
    row and column numbers have one sum lie on a diagonal and need only the two
    diagonals before it, so they are computed together.
    """
    height, width = len(data), data.shape[1] // bpp
    pixels = data.reshape(height, width, bpp)
    slant = np.zeros((width + height + 1, height + 1, bpp), np.int16)  # [row + column + 2, row + 1]
    for y in range(height):
        slant[y + 2:y + 2 + width, y + 1] = pixels[y]
    sub, up, average, paeth = (np.repeat((filters == f)[:, None], bpp, 1) for f in (1, 2, 3, 4))
    for d in range(2, len(slant)):
        a, b, c = slant[d - 1, 1:], slant[d - 1, :-1], slant[d - 2, :-1]
        pa, pb, pc = np.abs(b - c), np.abs(a - c), np.abs(a + b - 2 * c)
        nearest = np.where((pa <= pb) & (pa <= pc), a, np.where(pb <= pc, b, c))
        slant[d, 1:] += a * sub + b * up + ((a + b) >> 1) * average + nearest * paeth
        slant[d, 1:] &= 0xFF
    for y in range(height):
        pixels[y] = slant[y + 2:y + 2 + width, y + 1]
    return data


def decode_grey(content: bytes) -> np.ndarray:
    """Decode PNG bytes to a ``height x width`` uint8 grey array.

    Raises :class:`PngError` for anything that is not a complete 8-bit grey
    or RGB PNG: missing signature, bad chunk CRC, missing IEND, unsupported
    bit depth, colour type or interlacing, or corrupt image data.
    """
    if content is None or content[:8] != SIGNATURE:
        raise PngError("missing PNG signature")
    pos, end = 8, len(content)
    header = None
    idat = []
    seen_end = False
    while pos + 8 <= end:
        length, ctype = struct.unpack(">I4s", content[pos:pos + 8])
        body_end = pos + 8 + length
        if body_end + 4 > end:
            raise PngError("truncated chunk")
        body = content[pos + 8:body_end]
        (crc,) = struct.unpack(">I", content[body_end:body_end + 4])
        if zlib.crc32(ctype + body) & 0xFFFFFFFF != crc:
            raise PngError("chunk checksum mismatch")
        if ctype == b"IHDR":
            if length != 13:
                raise PngError("bad header")
            header = struct.unpack(">IIBBBBB", body)
        elif ctype == b"IDAT":
            idat.append(body)
        elif ctype == b"IEND":
            seen_end = True
            break
        pos = body_end + 4
    if header is None or not seen_end or not idat:
        raise PngError("incomplete PNG")
    width, height, depth, colour, compression, filter_method, interlace = header
    if depth != 8 or colour not in _BYTES_PER_PIXEL:
        raise PngError("not an 8-bit grey or RGB PNG")
    if compression != 0 or filter_method != 0 or interlace != 0:
        raise PngError("unsupported PNG encoding")
    if width == 0 or height == 0:
        raise PngError("empty image")
    try:
        raw = zlib.decompress(b"".join(idat))
    except zlib.error as exc:
        raise PngError("corrupt image data") from exc
    bpp = _BYTES_PER_PIXEL[colour]
    data = _unfilter(raw, height, width, bpp)
    if colour == 0:
        return data
    rgb = data.reshape(height, width, 3).astype(np.int64)
    # 0.299 R + 0.587 G + 0.114 B rounded half up, in exact integer arithmetic.
    grey = (rgb[..., 0] * 299 + rgb[..., 1] * 587 + rgb[..., 2] * 114 + 500) // 1000
    return grey.astype(np.uint8)


def _chunk(ctype: bytes, body: bytes) -> bytes:
    return (struct.pack(">I", len(body)) + ctype + body
            + struct.pack(">I", zlib.crc32(ctype + body) & 0xFFFFFFFF))


def encode_grey(pixels: np.ndarray) -> bytes:
    """Encode a ``height x width`` uint8 array as an 8-bit grey PNG (filter 0)."""
    pixels = np.ascontiguousarray(pixels, dtype=np.uint8)
    height, width = pixels.shape
    raw = np.concatenate([np.zeros((height, 1), np.uint8), pixels], axis=1).tobytes()
    header = struct.pack(">IIBBBBB", width, height, 8, 0, 0, 0, 0)
    return SIGNATURE + _chunk(b"IHDR", header) + _chunk(b"IDAT", zlib.compress(raw)) + _chunk(b"IEND", b"")
