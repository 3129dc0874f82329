"""Web-map tile pyramids: tile listings, interpolated and grid-sampled tile pixels, and
PNG files written one task per tile."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.functions.color import Stop, scale_colors_np
from orrery.operators.raster import encode_png
from orrery.plans.interpolation import finalize_idw_np, merge_tile_partials, tile_partials, tile_targets
from orrery.session import ship_package, spread
from orrery.sources.files import write_file

TILE_SIZE = 256
MAX_ZOOM = 3


def tiles_per_year(years: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """``(year, zoom, tile_x, tile_y)`` for every tile of zooms 0..max_zoom (85 for zoom 3)."""
    z = years.select("year", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))).alias("zoom"))
    span = F.sequence(F.lit(0), F.pow(F.lit(2), F.col("zoom")).cast("int") - 1)
    return (z.select("year", "zoom", F.explode(span).alias("tile_x"), span.alias("_ys"))
            .select("year", "zoom", "tile_x", F.explode("_ys").alias("tile_y"))
            .select("year", F.col("zoom").cast("int").alias("zoom"), F.col("tile_x").cast("int").alias("tile_x"),
                    F.col("tile_y").cast("int").alias("tile_y")))


PIXEL_SCHEMA = "year int, zoom int, tile_x int, tile_y int, px int, py int, red int, green int, blue int, alpha int"
FILE_SCHEMA = "year int, zoom int, tile_x int, tile_y int, path string"


def _file_row(year, zoom, tx, ty, rel) -> pd.DataFrame:
    return pd.DataFrame({"year": [year], "zoom": [zoom], "tile_x": [tx], "tile_y": [ty], "path": [rel]})


def read_tile_pngs(spark, out_dir: str, layer: str, years: Sequence[int]) -> DataFrame:
    """Pixel rows decoded from the tile PNGs of ``layer`` and ``years`` under ``out_dir``.

    The tile's year, zoom and position come from its path
    ``generated/<layer>/<year>/<zoom>/<tile_x>/<tile_y>.png``.
    """
    if not years:
        return spark.createDataFrame([], PIXEL_SCHEMA)
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.png")
             .load([f"{out_dir}/generated/{layer}/{year}" for year in years]))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from orrery.operators.raster import decode_png
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                year, zoom, tx, ty = (int(p) for p in path[:-4].split("/")[-4:])
                rgba = decode_png(bytes(content))
                h, w, _ = rgba.shape
                py, px = np.meshgrid(np.arange(h), np.arange(w), indexing="ij")
                flat = rgba.reshape(-1, 4).astype(np.int32)
                yield pd.DataFrame({"year": np.int32(year), "zoom": np.int32(zoom), "tile_x": np.int32(tx),
                                    "tile_y": np.int32(ty), "px": px.reshape(-1).astype(np.int32),
                                    "py": py.reshape(-1).astype(np.int32), "red": flat[:, 0],
                                    "green": flat[:, 1], "blue": flat[:, 2], "alpha": flat[:, 3]})

    ship_package(spark)
    return spread(files.select("path", "content")).mapInPandas(decode, PIXEL_SCHEMA)


BLOCK_SCHEMA = "year int, zoom int, tile_x int, tile_y int, off_x int, off_y int, size int, rgb binary"
TILE_OBSERVATIONS = 500_000  # most observations one task holds
PARTS = ("swt", "sw", "near_d", "near_lat", "near_lon", "near_v")


def interpolated_tiles(obs: DataFrame, stops: Sequence[Stop], alpha: int, out_dir: str, layer: str,
                       obs_block: int = TILE_OBSERVATIONS, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """Interpolate, colour and write every tile per year as a PNG; one row per file written.

    Every pixel of a tile at a lower zoom sits exactly on a pixel of the deepest
    zoom (coordinates scale by powers of two), so only the deepest tiles are
    interpolated, a column of them in each group.  Every deepest tile hands itself and its
    ancestors the subsampled block it covers; a small shuffle of those byte blocks then
    assembles and writes the tiles.  When a year has more observations
    than one block holds, each block of observations gives the partial sums of a
    tile as packed arrays, which are added up before colouring.
    """
    spark = obs.sparkSession
    obs = obs.where(F.col("year").isNotNull())
    side = 2 ** max_zoom
    years, most = obs.groupBy("year").count().agg(F.count("*"), F.max("count")).first()
    n_blocks = max(1, math.ceil((most or 0) / obs_block))
    column = F.explode(F.sequence(F.lit(0), F.lit(side - 1))).alias("tile_x")
    grouped = obs.select("year", "lat", "lon", "temperature", column,
                         F.pmod(F.xxhash64("lat", "lon"), F.lit(n_blocks)).alias("_ob"))

    def tiles(pdf: pd.DataFrame) -> Iterator[tuple[int, int, int, dict]]:
        year, tx = int(pdf["year"].iloc[0]), int(pdf["tile_x"].iloc[0])
        lat, lon, value = (pdf[c].to_numpy(float) for c in ("lat", "lon", "temperature"))
        for ty in range(side):
            yield year, tx, ty, tile_partials(max_zoom, tx, ty, lat, lon, value, TILE_SIZE)

    def blocks_of(year: int, tx: int, ty: int, part: dict) -> list[tuple]:
        rgb = scale_colors_np(finalize_idw_np(part), stops).astype(np.uint8).reshape(TILE_SIZE, TILE_SIZE, 3)
        rows = []
        for zoom in range(max_zoom, -1, -1):
            f = 2 ** (max_zoom - zoom)
            size = TILE_SIZE // f
            block = np.ascontiguousarray(rgb[::f, ::f])
            rows.append((year, zoom, tx // f, ty // f, size * (tx % f), size * (ty % f), size, block.tobytes()))
        return rows

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["year", "zoom", "tile_x", "tile_y", "off_x", "off_y", "size", "rgb"])

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        return frame([row for tile in tiles(pdf) for row in blocks_of(*tile)])

    def partial(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(year, tx, ty, np.stack([part[k] for k in PARTS]).tobytes())
                             for year, tx, ty, part in tiles(pdf)], columns=["year", "tile_x", "tile_y", "part"])

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        first = pdf.iloc[0]
        parts = [dict(zip(PARTS, np.frombuffer(p).reshape(len(PARTS), -1))) for p in pdf["part"]]
        return frame(blocks_of(int(first["year"]), int(first["tile_x"]), int(first["tile_y"]), merge_tile_partials(parts)))

    def assemble(pdf: pd.DataFrame) -> pd.DataFrame:
        first = pdf.iloc[0]
        rgba = np.zeros((TILE_SIZE, TILE_SIZE, 4), dtype=np.uint8)
        rgba[..., 3] = alpha
        for r in pdf.itertuples(index=False):
            block = np.frombuffer(r.rgb, dtype=np.uint8).reshape(r.size, r.size, 3)
            rgba[r.off_y:r.off_y + r.size, r.off_x:r.off_x + r.size, :3] = block
        rel = f"generated/{layer}/{first['year']}/{first['zoom']}/{first['tile_x']}/{first['tile_y']}.png"
        write_file(out_dir, rel, encode_png(rgba))
        return _file_row(first["year"], first["zoom"], first["tile_x"], first["tile_y"], rel)

    ship_package(spark)
    group = ["year", "tile_x", "_ob"]
    groups = grouped.repartition(max(1, 2 * years * side * n_blocks), *group).groupBy(*group)
    if n_blocks == 1:
        blocks = groups.applyInPandas(kernel, BLOCK_SCHEMA)
    else:
        parts = groups.applyInPandas(partial, "year int, tile_x int, tile_y int, part binary")
        tile = ["year", "tile_x", "tile_y"]
        blocks = spread(parts, *tile).groupBy(*tile).applyInPandas(merge, BLOCK_SCHEMA)
    keys = ["year", "zoom", "tile_x", "tile_y"]
    return spread(blocks, *keys).groupBy(*keys).applyInPandas(assemble, FILE_SCHEMA)


def dense_grids(grid: DataFrame, value: str) -> DataFrame:
    """One row per year with the whole-degree grid as a dense array, row = 90 - lat,
    column = lon + 180 (64,800 values whatever the data size)."""
    idx = ((F.lit(90) - F.col("lat")) * 360 + (F.col("lon") + 180)).cast("int")
    return (grid.groupBy("year").agg(F.sort_array(F.collect_list(F.struct(idx.alias("i"), F.col(value).alias("v"))))
                                     .alias("_cells"))
            .select("year", F.transform("_cells", lambda c: c["v"]).alias("grid")))


def sampled_tiles(grids: DataFrame, stops: Sequence[Stop], alpha: int, out_dir: str, layer: str) -> DataFrame:
    """Tiles sampled bilinearly from dense yearly grids, coloured and written as PNGs; one row per file."""
    blocks = tiles_per_year(grids.select("year")).join(grids, "year")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                g = np.asarray(row.grid, dtype=np.float64).reshape(180, 360)
                lat, lon, keys = tile_targets(row.zoom, row.tile_x, row.tile_y, TILE_SIZE)
                x0, x1 = np.floor(lon), np.ceil(lon)
                y0, y1 = np.floor(lat), np.ceil(lat)
                fx, fy = lon - x0, lat - y0

                def at(y, x):
                    r = (90 - np.clip(y, -89, 90)).astype(np.int64)
                    c = (np.mod(x + 180, 360)).astype(np.int64)
                    return g[r, c]

                a = at(y0, x0) + fx * (at(y0, x1) - at(y0, x0))
                b = at(y1, x0) + fx * (at(y1, x1) - at(y1, x0))
                colours = scale_colors_np(a + fy * (b - a), stops)
                rgba = np.zeros((TILE_SIZE, TILE_SIZE, 4), dtype=np.uint8)
                rgba[keys["py"], keys["px"], :3] = colours
                rgba[..., 3] = alpha
                rel = f"generated/{layer}/{row.year}/{row.zoom}/{row.tile_x}/{row.tile_y}.png"
                write_file(out_dir, rel, encode_png(rgba))
                yield _file_row(row.year, row.zoom, row.tile_x, row.tile_y, rel)

    ship_package(grids.sparkSession)
    return spread(blocks, "year", "zoom", "tile_x", "tile_y").mapInPandas(run, FILE_SCHEMA)
