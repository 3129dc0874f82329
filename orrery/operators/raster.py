"""Raster operators: separable box blur with windows, packing pixels back into rows,
and PNG encoding."""

from __future__ import annotations

import struct
import zlib

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orrery.functions.color import pack_rgba

CHANNELS = ["red", "green", "blue", "alpha"]


def box_blur(pixels: DataFrame, radius: int) -> DataFrame:
    """Per-channel floor(mean) over the (2r+1)^2 window clipped at the image edges.

    The window sum is separable: a window along each row (partitioned by image
    and row) gives row sums and counts, then a window along each column adds
    them up; one final division keeps the result exact.  Partitions are single
    rows and columns of an image, so no task holds a whole large image.
    """
    across = Window.partitionBy("image_id", "y").orderBy("x").rangeBetween(-radius, radius)
    down = Window.partitionBy("image_id", "x").orderBy("y").rangeBetween(-radius, radius)
    rows = pixels.select("image_id", "x", "y",
                         *[F.sum(c).over(across).alias(f"_h{c}") for c in CHANNELS],
                         F.count(F.lit(1)).over(across).alias("_hn"))
    cols = rows.select("image_id", "x", "y",
                       *[F.sum(f"_h{c}").over(down).alias(f"_s{c}") for c in CHANNELS],
                       F.sum("_hn").over(down).alias("_n"))
    return cols.select("image_id", "x", "y",
                       *[F.floor(F.col(f"_s{c}") / F.col("_n")).cast("int").alias(c) for c in CHANNELS])


def pack_rows(pixels: DataFrame) -> DataFrame:
    """``(image_id, width, height, pixels)`` with pixels packed and in row-major order."""
    packed = pixels.select("image_id", "x", "y", pack_rgba("red", "green", "blue", "alpha").alias("p"))
    return (packed.groupBy("image_id")
            .agg(F.sort_array(F.collect_list(F.struct("y", "x", "p"))).alias("_px"),
                 (F.max("x") + 1).alias("width"), (F.max("y") + 1).alias("height"))
            .select("image_id", F.col("width").cast("int"), F.col("height").cast("int"),
                    F.transform("_px", lambda s: s["p"]).alias("pixels")))


def _chunk(kind: bytes, data: bytes) -> bytes:
    return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)


def encode_png(rgba: np.ndarray) -> bytes:
    """An RGBA PNG (8 bits per channel, no filtering) from an ``(h, w, 4)`` uint8 array."""
    h, w, _ = rgba.shape
    raw = np.zeros((h, 1 + 4 * w), dtype=np.uint8)
    raw[:, 1:] = rgba.reshape(h, 4 * w)
    header = struct.pack(">IIBBBBB", w, h, 8, 6, 0, 0, 0)
    return (b"\x89PNG\r\n\x1a\n" + _chunk(b"IHDR", header)
            + _chunk(b"IDAT", zlib.compress(raw.tobytes(), 6)) + _chunk(b"IEND", b""))


def decode_png(data: bytes) -> np.ndarray:
    """Inverse of :func:`encode_png` for unfiltered 8-bit RGBA files."""
    pos, idat, w, h = 8, b"", 0, 0
    while pos < len(data):
        (length,) = struct.unpack(">I", data[pos:pos + 4])
        kind = data[pos + 4:pos + 8]
        body = data[pos + 8:pos + 8 + length]
        if kind == b"IHDR":
            w, h = struct.unpack(">II", body[:8])
        elif kind == b"IDAT":
            idat += body
        pos += 12 + length
    raw = np.frombuffer(zlib.decompress(idat), dtype=np.uint8).reshape(h, 1 + 4 * w)
    return raw[:, 1:].reshape(h, w, 4).copy()


def unpack_array(pixels: np.ndarray) -> np.ndarray:
    """``(n, 4)`` uint8 channels (red, green, blue, alpha) of packed int32 pixels."""
    u = pixels.astype(np.int64) & 0xFFFFFFFF
    return np.stack([(u >> 24) & 255, (u >> 16) & 255, (u >> 8) & 255, u & 255], axis=1).astype(np.uint8)
