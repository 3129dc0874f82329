"""Packed rasters: validation and unpacking into one row per pixel.

A raster row holds ``width``, ``height`` and a row-major ``array<int>`` of
pixels packing red (bits 24-31), green, blue and alpha (bits 0-7).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.functions.color import unpack_channel

CHANNELS = ["red", "green", "blue", "alpha"]
SHIFTS = {"red": 24, "green": 16, "blue": 8, "alpha": 0}


def split_rasters(rasters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rasters (exactly width x height pixels) and the rest as ``(image_id, reason)``."""
    expected = F.col("width").cast("long") * F.col("height").cast("long")
    ok = F.col("pixels").isNotNull() & (F.size("pixels").cast("long") == expected)
    valid = rasters.where(F.coalesce(ok, F.lit(False)))
    bad = rasters.where(~F.coalesce(ok, F.lit(False))).select(
        "image_id",
        F.when(F.col("pixels").isNull(), F.lit("no pixels"))
         .otherwise(F.format_string("%d pixels for %d x %d", F.size("pixels"), F.col("width"), F.col("height")))
         .alias("reason"))
    return valid, bad


def unpack_pixels(rasters: DataFrame) -> DataFrame:
    """``(image_id, x, y, red, green, blue, alpha)`` for every pixel of valid rasters."""
    exploded = rasters.select("image_id", "width", F.posexplode("pixels").alias("i", "p"))
    return exploded.select(
        "image_id", (F.col("i") % F.col("width")).cast("int").alias("x"),
        (F.col("i") / F.col("width")).cast("int").alias("y"),
        *[unpack_channel(F.col("p"), SHIFTS[c]).alias(c) for c in CHANNELS])
