"""Image jobs: pixel unpacking with quarantine, box blur, colour quantization and PNG export."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from orrery.operators.raster import box_blur, encode_png, pack_rows, unpack_array
from orrery.plans.quantize import compare_seedings, quantization_quality, quantized_pixels
from orrery.session import new_folder, new_run_dir, ship_package, spread
from orrery.sources.files import write_file
from orrery.sources.rasters import split_rasters, unpack_pixels
from orrery.sources.sinks import write_quarantine, write_table
from orrery.sources.tables import read_table

BLUR_RADIUS = 3
COLOURS = 16


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return split_rasters(read_table(spark, folder, "image_rasters"))[0]


def image_pixels(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One row per pixel of every valid raster; invalid rasters quarantined."""
    out = out_dir or new_run_dir(spark, "image_pixels")
    valid, bad = split_rasters(read_table(spark, folder, "image_rasters"))
    write_quarantine(bad, f"{out}/rejected_rasters")
    return unpack_pixels(valid)


def image_blur(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Radius-3 box blur of every valid image; the blurred rasters are written back packed."""
    out = out_dir or new_run_dir(spark, "image_blur")
    blurred = write_table(box_blur(unpack_pixels(_valid(spark, folder)), BLUR_RADIUS), f"{out}/blurred_pixels")
    pack_rows(blurred).write.parquet(f"{out}/blurred_rasters")
    return blurred


def color_quantization(spark: SparkSession, folder: str) -> DataFrame:
    return quantized_pixels(_valid(spark, folder), COLOURS)


def quantization_snr(spark: SparkSession, folder: str) -> DataFrame:
    return quantization_quality(_valid(spark, folder), COLOURS)


def palette_seedings(spark: SparkSession, folder: str) -> DataFrame:
    """How many rounds each image needs to a good palette of 32 colours from three ways to seed it."""
    return compare_seedings(_valid(spark, folder))


def write_pngs(rasters: DataFrame, out_dir: str) -> DataFrame:
    """Write each raster as ``images/<image_id>.png`` under ``out_dir``; one row per file.

    ``out_dir`` may be on any storage that all executors reach.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for row in pdf.itertuples(index=False):
                rgba = unpack_array(np.asarray(row.pixels, dtype=np.int64)).reshape(row.height, row.width, 4)
                rel = f"images/{row.image_id}.png"
                write_file(out_dir, rel, encode_png(rgba))
                rows.append((row.image_id, rel, row.width, row.height))
            yield pd.DataFrame(rows, columns=["image_id", "path", "width", "height"])

    ship_package(rasters.sparkSession)
    return spread(rasters.select("image_id", "width", "height", "pixels"), "image_id").mapInPandas(
        write, "image_id long, path string, width int, height int")


def image_png_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write every valid raster as a PNG file and list the files written; a rerun replaces the images."""
    out = out_dir or new_run_dir(spark, "image_png_export")
    return write_table(write_pngs(_valid(spark, folder), out), new_folder(f"{out}/files"))


# Equivalent SQL for DuckDB over a view named image_rasters.
_PIXELS_SQL = """
WITH valid AS (
    SELECT * FROM image_rasters WHERE pixels IS NOT NULL AND len(pixels) = width::BIGINT * height
), px AS (
    SELECT image_id, width, unnest(range(len(pixels))) AS i, unnest(pixels) AS p FROM valid
), pixels AS (
    SELECT image_id, (i % width)::INTEGER AS x, (i // width)::INTEGER AS y,
           ((p::BIGINT & 4294967295) >> 24)::INTEGER AS red, ((p::BIGINT >> 16) & 255)::INTEGER AS green,
           ((p::BIGINT >> 8) & 255)::INTEGER AS blue, (p::BIGINT & 255)::INTEGER AS alpha
    FROM px
)"""

IMAGE_PIXELS_SQL = _PIXELS_SQL + "\nSELECT * FROM pixels"

IMAGE_BLUR_SQL = _PIXELS_SQL + """
SELECT a.image_id, a.x, a.y,
       floor(sum(b.red) / count(*))::INTEGER AS red, floor(sum(b.green) / count(*))::INTEGER AS green,
       floor(sum(b.blue) / count(*))::INTEGER AS blue, floor(sum(b.alpha) / count(*))::INTEGER AS alpha
FROM pixels a JOIN pixels b
  ON a.image_id = b.image_id AND b.x BETWEEN a.x - 3 AND a.x + 3 AND b.y BETWEEN a.y - 3 AND a.y + 3
GROUP BY a.image_id, a.x, a.y"""
