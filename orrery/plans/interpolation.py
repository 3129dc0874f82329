"""Inverse-distance interpolation of yearly observations onto targets (grid cells or
map-tile pixels), and bilinear sampling of the resulting grids.

Work is split into (year, target block, observation block) groups.  Target
coordinates are generated inside each group from the block number, so only
observations travel: each year's observations are joined to that year's target
blocks (an equi-join on year), then every group computes its block of
targets x observations with vectorised NumPy.  A year with more observations
than ``obs_block`` is also split into observation blocks; each group then emits
partial sums that a Spark aggregate combines.  The result is exact: every
observation contributes to every target, as the weighting requires.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.functions.geo import EARTH_RADIUS_KM
from orrery.session import ship_package, spread

SNAP_KM = 1.0          # an observation closer than this gives the target its value
OBS_BLOCK = 20000      # most observations one group holds
TARGET_CHUNK = 8192    # most targets per vectorised step inside a group
MATRIX_CELLS = 10_000_000  # most distances held at a time, 80 MB

# Whole-degree world grid: latitudes 90 down to -89, longitudes -180 to 179.
GRID_LATS = np.arange(90, -90, -1)
GRID_LONS = np.arange(-180, 180)
GRID_CELLS = len(GRID_LATS) * len(GRID_LONS)


def grid_targets(block: int, blocks: int) -> tuple[np.ndarray, np.ndarray, dict]:
    """Grid cells of one block of latitude rows: (lat, lon, key columns)."""
    rows = np.array_split(np.arange(len(GRID_LATS)), blocks)[block]
    lat = np.repeat(GRID_LATS[rows], len(GRID_LONS)).astype(np.float64)
    lon = np.tile(GRID_LONS, len(rows)).astype(np.float64)
    return lat, lon, {"lat": lat.astype(np.int32), "lon": lon.astype(np.int32)}


def tile_targets(zoom: np.ndarray, tx: int, ty: int, size: int = 256, depth: int = 8):
    """North-west corners of the pixels of tile (zoom, tx, ty): (lat, lon, key columns)."""
    z = int(zoom) + depth
    py, px = np.meshgrid(np.arange(size), np.arange(size), indexing="ij")
    px, py = px.reshape(-1), py.reshape(-1)
    big_x = size * tx + px
    big_y = size * ty + py
    scale = float(2 ** z)
    lon = 360.0 * big_x / scale - 180.0
    lat = np.degrees(np.arctan(np.sinh(math.pi * (1.0 - 2.0 * big_y / scale))))
    return lat, lon, {"px": px.astype(np.int32), "py": py.astype(np.int32)}


def _unit(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    p, q = np.radians(lat), np.radians(lon)
    return np.stack([np.sin(p), np.cos(p) * np.cos(q), np.cos(p) * np.sin(q)], axis=1)


def _exact_pairs(t_lat, t_lon, o_lat, o_lon) -> tuple[np.ndarray, np.ndarray]:
    """(target index, observation index) of pairs at exactly the same coordinates."""
    if not (np.isin(o_lat, t_lat) | np.isnan(o_lat)).any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    obs = pd.DataFrame({"lat": o_lat, "lon": o_lon, "o": np.arange(len(o_lat))})
    tgt = pd.DataFrame({"lat": t_lat, "lon": t_lon, "t": np.arange(len(t_lat))})
    hit = tgt.merge(obs, on=["lat", "lon"])
    return hit["t"].to_numpy(), hit["o"].to_numpy()


def idw_partials(t_lat, t_lon, o_lat, o_lon, o_val, apart: bool = False) -> dict:
    """Per target: sum(v/d), sum(1/d), and the nearest observation (distance, lat, lon, value).

    Observations are sorted by (lat, lon) so the first minimum is the tie winner.
    Equal points are exactly 0 apart and antipodes exactly pi; both are rare and
    are looked up by coordinates rather than tested on every pair.  With ``apart``, an observation
    at exactly the target's coordinates does not count for it.
    """
    n, m = len(t_lat), len(o_lat)
    if m == 0:
        # an empty block adds nothing and is never the nearest
        return {"swt": np.zeros(n), "sw": np.zeros(n), "near_d": np.full(n, np.inf),
                "near_lat": np.full(n, np.nan), "near_lon": np.full(n, np.nan), "near_v": np.full(n, np.nan)}
    order = np.lexsort((o_lon, o_lat))
    o_lat, o_lon, o_val = o_lat[order], o_lon[order], o_val[order]
    ob_t = np.ascontiguousarray(_unit(o_lat, o_lon).T)
    out = {k: np.empty(n) for k in ("swt", "sw", "near_d", "near_lat", "near_lon", "near_v")}
    same_t, same_o = _exact_pairs(t_lat, t_lon, o_lat, o_lon)
    anti_lon = np.where(o_lon > 0, o_lon - 180.0, o_lon + 180.0)
    anti_t, anti_o = _exact_pairs(t_lat, t_lon, -o_lat, anti_lon)
    chunk = max(1, min(TARGET_CHUNK, MATRIX_CELLS // m))
    for s in range(0, n, chunk):
        e = min(n, s + chunk)
        d = _unit(t_lat[s:e], t_lon[s:e]) @ ob_t
        np.clip(d, -1.0, 1.0, out=d)
        np.arccos(d, out=d)
        for ts, os_, value in ((same_t, same_o, math.inf if apart else 0.0), (anti_t, anti_o, math.pi)):
            sel = (ts >= s) & (ts < e)
            d[ts[sel] - s, os_[sel]] = value
        d *= EARTH_RADIUS_KM
        near = np.argmin(d, axis=1)
        rows = np.arange(e - s)
        out["near_d"][s:e] = d[rows, near]
        out["near_lat"][s:e] = o_lat[near]
        out["near_lon"][s:e] = o_lon[near]
        out["near_v"][s:e] = o_val[near]
        zero = d == 0.0
        with np.errstate(divide="ignore"):
            np.reciprocal(d, out=d)
        if zero.any():
            d[zero] = 0.0
        out["swt"][s:e] = d @ o_val
        out["sw"][s:e] = d.sum(axis=1)
    return out


NODES = 20             # interpolation nodes along each side of a square of pixels
REACH = 3.0            # half sides from a square's centre beyond which an observation is far from it
LEAST_SIDE = 16        # pixels along a square that is not divided further
DIRECT_CELLS = 1 << 20  # distances up to which a square is computed pixel by pixel rather than divided
FAR_CHUNK = 1000       # far observations per vectorised step


def _chebyshev(at: np.ndarray) -> np.ndarray:
    """Weights of the values at ``NODES`` Chebyshev nodes in the polynomial through them, for places from -1 to 1."""
    degrees = np.arange(NODES)
    nodes = np.pi * (degrees + 0.5) / NODES
    weights = np.cos(np.outer(np.arccos(at), degrees)) @ np.cos(np.outer(degrees, nodes))
    return (2 * weights - 1) / NODES


def tile_partials(zoom: int, tx: int, ty: int, o_lat, o_lon, o_val, size: int = 256, depth: int = 8) -> dict:
    """What :func:`idw_partials` gives for the pixels of a tile, without a distance for every pixel and observation.

    Seen from a square of pixels, the inverse distance to a far observation is a smooth function of the place on the
    map.  The sums over all far observations are computed at ``NODES`` x ``NODES`` places, and the polynomial through
    them gives the pixels, as exactly as the rounding of the distances allows.  Squares are divided in four until few
    near observations are left, which are summed pixel by pixel.  The inverse distance is not smooth at an
    observation's antipode either, so that has to be far as well.  The nearest observation is only sought among the near
    ones; all within the snap distance are.
    """
    lat, lon, _ = tile_targets(zoom, tx, ty, size, depth)
    lat, lon = lat.reshape(size, size), lon.reshape(size, size)
    out = {k: np.full((size, size), start) for k, start in
           (("swt", 0.0), ("sw", 0.0), ("near_d", np.inf), ("near_lat", np.nan), ("near_lon", np.nan), ("near_v", np.nan))}
    unit = _unit(o_lat, o_lon)
    with np.errstate(divide="ignore", invalid="ignore"):
        o_x, o_y = np.arctan2(unit[:, 2], unit[:, 1]), np.arctanh(np.clip(unit[:, 0], -1.0, 1.0))
    summed = np.stack([o_val, np.ones(len(o_val))], axis=1)
    pixel = 2 * np.pi / 2 ** (int(zoom) + depth)
    nodes = np.cos(np.pi * (np.arange(NODES) + 0.5) / NODES)

    squares = [(0, 0, size, np.arange(len(o_val)))]
    while squares:
        left, top, side, seen = squares.pop()
        half = (side - 1) / 2
        x, y = pixel * (size * tx + left + half) - np.pi, np.pi - pixel * (size * ty + top + half)
        reach = REACH * pixel * side / 2
        dx = np.abs(np.mod(o_x[seen] - x + np.pi, 2 * np.pi) - np.pi)
        far = ((np.maximum(dx, np.abs(o_y[seen] - y)) >= reach)
               & (np.maximum(np.pi - dx, np.abs(o_y[seen] + y)) >= reach))
        if pixel * side > np.pi / 4 * 1.001:  # larger squares are not flat enough
            far[:] = False
        part = np.s_[top:top + side, left:left + side]
        if far.any():
            xs, ys = x + pixel * half * nodes, (y - pixel * half * nodes)[:, None]
            places = np.stack([np.tanh(ys) + 0 * xs, np.cos(xs) / np.cosh(ys), np.sin(xs) / np.cosh(ys)], axis=-1)
            places, chosen = places.reshape(-1, 3), seen[far]
            sums = np.zeros((NODES * NODES, 2))
            for s in range(0, len(chosen), FAR_CHUNK):
                some = chosen[s:s + FAR_CHUNK]
                d = places @ unit[some].T
                np.arccos(np.clip(d, -1.0, 1.0, out=d), out=d)
                sums += np.reciprocal(d, out=d) @ summed[some]
            weights = _chebyshev(np.linspace(-1, 1, side))
            for k, name in enumerate(("swt", "sw")):
                out[name][part] += weights @ (sums[:, k] / EARTH_RADIUS_KM).reshape(NODES, NODES) @ weights.T
        near = seen[~far]
        if len(near) and (side <= LEAST_SIDE or len(near) * side * side <= DIRECT_CELLS):
            found = idw_partials(lat[part].ravel(), lon[part].ravel(), o_lat[near], o_lon[near], o_val[near])
            for name, values in found.items():
                values = values.reshape(side, side)
                out[name][part] = out[name][part] + values if name in ("swt", "sw") else values
        elif len(near):
            side //= 2
            squares += [(left + i * side, top + j * side, side, near) for i in (0, 1) for j in (0, 1)]
    return {name: values.ravel() for name, values in out.items()}


def merge_tile_partials(parts: list[dict]) -> dict:
    """Partials of several sets of observations for the same targets, as those of all observations together."""
    best = dict(parts[0])
    for part in parts[1:]:
        nearer, even = part["near_d"] < best["near_d"], part["near_d"] == best["near_d"]
        for name in ("near_lat", "near_lon"):
            nearer = nearer | (even & (part[name] < best[name]))
            even = even & (part[name] == best[name])
        best = {k: best[k] + part[k] if k in ("swt", "sw") else np.where(nearer, part[k], best[k]) for k in best}
    return best


def finalize_idw_np(part: dict) -> np.ndarray:
    """NumPy twin of :func:`finalize_idw` for partials of a single observation block."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(part["near_d"] < SNAP_KM, part["near_v"], part["swt"] / part["sw"])


def observation_blocks(obs: DataFrame, obs_block: int = OBS_BLOCK) -> int:
    """How many observation blocks the busiest year needs (1 in the usual case)."""
    biggest = obs.groupBy("year").count().agg(F.max("count")).first()[0] or 0
    return max(1, math.ceil(biggest / obs_block))


def finalize_idw(df: DataFrame) -> DataFrame:
    """Temperature from partials: the nearest value under the snap distance, else the weighted mean."""
    return df.withColumn(
        "temperature",
        F.when(F.col("near_d") < SNAP_KM, F.col("near_v")).otherwise(F.try_divide("swt", "sw")))


PARTIAL_FIELDS = "swt double, sw double, near_d double, near_lat double, near_lon double, near_v double"


def _merge_partials(df: DataFrame, keys: list[str]) -> DataFrame:
    best = F.min(F.struct("near_d", "near_lat", "near_lon", "near_v")).alias("_n")
    return (df.groupBy(*keys).agg(F.sum("swt").alias("swt"), F.sum("sw").alias("sw"), best)
            .select(*keys, "swt", "sw", "_n.near_d", "_n.near_lat", "_n.near_lon", "_n.near_v"))


def interpolate_blocks(obs: DataFrame, blocks: DataFrame, block_keys: list[str], key_schema: str,
                       targets: Callable[[pd.Series], tuple], obs_block: int = OBS_BLOCK) -> DataFrame:
    """Interpolate ``obs (year, lat, lon, temperature)`` at the targets of every block.

    ``blocks`` lists ``(year, *block_keys)``; ``targets(row)`` returns the block's
    target (lat, lon, key columns), whose names and types ``key_schema`` gives.
    Returns ``(year, *block_keys, *target keys, temperature)``.
    """
    spark: SparkSession = obs.sparkSession
    ship_package(spark)
    n_oblocks = observation_blocks(obs, obs_block)
    o = obs.select("year", "lat", "lon", "temperature")
    if n_oblocks > 1:
        o = o.withColumn("_ob", F.pmod(F.xxhash64("lat", "lon"), F.lit(n_oblocks)))
    else:
        o = o.withColumn("_ob", F.lit(0))
    grouped = o.join(blocks, "year")
    keys = ["year", *block_keys, "_ob"]

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        first = pdf.iloc[0]
        t_lat, t_lon, tkeys = targets(first)
        part = idw_partials(t_lat, t_lon, pdf["lat"].to_numpy(float), pdf["lon"].to_numpy(float),
                            pdf["temperature"].to_numpy(float))
        frame = pd.DataFrame({"year": np.int32(first["year"]),
                              **{k: first[k] for k in block_keys}, **tkeys, **part})
        return frame

    block_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in blocks.schema.fields
                             if f.name in block_keys)
    schema = f"year int, {block_schema}, {key_schema}, {PARTIAL_FIELDS}"
    partials = spread(grouped, *keys).groupBy(*keys).applyInPandas(kernel, schema)
    tkey_names = [part.strip().split(" ")[0] for part in key_schema.split(",")]
    if n_oblocks > 1:
        partials = _merge_partials(partials, ["year", *block_keys, *tkey_names])
    return finalize_idw(partials).drop("swt", "sw", "near_d", "near_lat", "near_lon", "near_v")


def world_grid(obs: DataFrame, blocks_per_year: int = 8, obs_block: int = OBS_BLOCK) -> DataFrame:
    """``(year, lat, lon, temperature)`` at every whole-degree cell for each year with observations."""
    blocks = obs.select("year").distinct().select(
        "year", F.explode(F.sequence(F.lit(0), F.lit(blocks_per_year - 1))).alias("block"))
    out = interpolate_blocks(obs, blocks, ["block"], "lat int, lon int",
                             lambda row: grid_targets(int(row["block"]), blocks_per_year), obs_block)
    return out.select("year", "lat", "lon", "temperature")


def grid_corner(lat_col, lon_col, which: str):
    """Grid coordinates of one corner of the cell around (lat, lon): longitudes wrap into
    -180..179 and latitudes clamp to -89..90."""
    y = F.floor(lat_col) if which[0] == "0" else F.ceil(lat_col)
    x = F.floor(lon_col) if which[1] == "0" else F.ceil(lon_col)
    return (F.least(F.greatest(y, F.lit(-89)), F.lit(90)).cast("int"),
            (F.pmod(x + 180, F.lit(360)) - 180).cast("int"))


def sample_grid(points: DataFrame, grid: DataFrame, value: str = "temperature") -> DataFrame:
    """Bilinear sample of each year's grid at the points' (lat, lon); adds ``sampled``."""
    out = points.withColumn("_fx", F.col("lon") - F.floor("lon")).withColumn("_fy", F.col("lat") - F.floor("lat"))
    for corner in ("00", "01", "10", "11"):
        gy, gx = grid_corner(F.col("lat"), F.col("lon"), corner)
        g = grid.select("year", F.col("lat").alias(f"_y{corner}"), F.col("lon").alias(f"_x{corner}"),
                        F.col(value).alias(f"_g{corner}"))
        out = (out.withColumn(f"_y{corner}", gy).withColumn(f"_x{corner}", gx)
               .join(g, ["year", f"_y{corner}", f"_x{corner}"], "left"))
    fx, fy = F.col("_fx"), F.col("_fy")
    # corner names are (lat offset, lon offset): _g00 = (y0, x0), _g01 = (y0, x1), _g10 = (y1, x0)
    a = F.col("_g00") + fx * (F.col("_g01") - F.col("_g00"))
    b = F.col("_g10") + fx * (F.col("_g11") - F.col("_g10"))
    sampled = a + fy * (b - a)
    drop = [c for c in out.columns if c.startswith("_")]
    return out.withColumn("sampled", sampled).drop(*drop)


TARGET_BLOCK = 4096    # most explicit targets one group holds


def interpolate_points(obs: DataFrame, targets: DataFrame, keys: list[str], key_schema: str,
                       obs_block: int = OBS_BLOCK, target_block: int = TARGET_BLOCK, apart: bool = False) -> DataFrame:
    """Interpolate ``obs (year, lat, lon, temperature)`` at explicit ``targets (year, lat, lon, *keys)``.

    Targets of a year are hashed into blocks of about ``target_block``; each
    (year, target block, observation block) group receives its targets and its
    observations through one union and computes them together.  Returns
    ``(year, *keys, temperature)``.  With ``apart``, each target is interpolated from the
    observations at other coordinates; without any, its temperature is null.
    """
    spark = obs.sparkSession
    ship_package(spark)
    n_ob = observation_blocks(obs, obs_block)
    most = targets.groupBy("year").count().agg(F.max("count")).first()[0] or 0
    n_tb = max(1, math.ceil(most / target_block))
    t = targets.withColumn("_tb", F.pmod(F.xxhash64("lat", "lon"), F.lit(n_tb)))
    o = obs.select("year", "lat", "lon", "temperature").withColumn(
        "_ob", F.pmod(F.xxhash64("lat", "lon"), F.lit(n_ob)) if n_ob > 1 else F.lit(0).cast("long"))
    o = o.join(t.select("year", "_tb").distinct(), "year")
    t = t.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_ob - 1).cast("long"))).alias("_ob"))
    both = (t.select("year", "_tb", "_ob", F.lit(True).alias("_target"), "lat", "lon",
                     F.lit(None).cast("double").alias("temperature"), *keys)
            .unionByName(o.select("year", "_tb", "_ob", F.lit(False).alias("_target"), "lat", "lon", "temperature",
                                  *[F.lit(None).cast(targets.schema[k].dataType).alias(k) for k in keys])))

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        tg, ob = pdf[pdf["_target"]], pdf[~pdf["_target"]]
        part = idw_partials(tg["lat"].to_numpy(float), tg["lon"].to_numpy(float), ob["lat"].to_numpy(float),
                            ob["lon"].to_numpy(float), ob["temperature"].to_numpy(float), apart)
        return pd.DataFrame({"year": tg["year"].to_numpy(np.int32), **{k: tg[k].to_numpy() for k in keys}, **part})

    group = ["year", "_tb", "_ob"]
    partials = spread(both, *group).groupBy(*group).applyInPandas(
        kernel, f"year int, {key_schema}, {PARTIAL_FIELDS}")
    if n_ob > 1:
        partials = _merge_partials(partials, ["year", *keys])
    return finalize_idw(partials).select("year", *keys, "temperature")


def sample_at_points(obs: DataFrame, points: DataFrame, value: str = "temperature") -> DataFrame:
    """Bilinear sample of each year's interpolated grid at the points, interpolating only
    the grid cells at the points' cell corners (the values equal the full grid's)."""
    corners = points.select("year", F.explode(F.array(*[
        F.struct(*[c.alias(n) for c, n in zip(grid_corner(F.col("lat"), F.col("lon"), k), ("glat", "glon"))])
        for k in ("00", "01", "10", "11")])).alias("c")).select("year", "c.glat", "c.glon").distinct()
    targets = corners.select("year", F.col("glat").cast("double").alias("lat"), F.col("glon").cast("double")
                             .alias("lon"), "glat", "glon")
    cells = interpolate_points(obs, targets, ["glat", "glon"], "glat int, glon int")
    grid = cells.select("year", F.col("glat").alias("lat"), F.col("glon").alias("lon"),
                        F.col("temperature").alias(value))
    return sample_grid(points, grid, value)
