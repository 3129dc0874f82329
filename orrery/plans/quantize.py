"""Colour quantization of rasters by k-means over each image's colours.

Each raster is one input row, so each image is clustered inside the task that
reads it: the row's pixel array is decoded with NumPy and Lloyd rounds run
vectorised over its colours.  No shuffle is needed and no image is split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.operators.raster import unpack_array
from orrery.plans.kmeans import nearest_index
from orrery.session import ship_package, spread


def moved_means(points: np.ndarray, nearest: np.ndarray, means: np.ndarray,
                weights: np.ndarray | None = None) -> np.ndarray:
    """Each mean at the centre of the points nearest to it, ``weights`` times each; a mean without points stays."""
    counts = np.bincount(nearest, weights=weights, minlength=len(means))
    new = means.copy()
    for d in range(points.shape[1]):
        each = points[:, d] if weights is None else points[:, d] * weights
        sums = np.bincount(nearest, weights=each, minlength=len(means))
        new[:, d] = np.where(counts > 0, sums / np.maximum(counts, 1), means[:, d])
    return new


def quantize(points: np.ndarray, k: int, eta: float, max_rounds: int) -> tuple[np.ndarray, int]:
    """Lloyd's k-means from means at positions floor(n/k)*j; returns (means, rounds)."""
    n = len(points)
    means = points[[(n // k) * j for j in range(k)]].copy()
    rounds = 0
    while rounds < max_rounds:
        rounds += 1
        new = moved_means(points, nearest_index(points, means), means)
        moved = ((new - means) ** 2).sum(axis=1)
        means = new
        if (moved <= eta).all():
            break
    return means, rounds


def _column_major_points(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    w, h = int(row.width), int(row.height)
    ch = unpack_array(np.asarray(row.pixels, dtype=np.int64)).reshape(h, w, 4)
    xs, ys = np.meshgrid(np.arange(w), np.arange(h), indexing="ij")
    xs, ys = xs.reshape(-1), ys.reshape(-1)
    rgb = ch[ys, xs, :3].astype(np.float64) / 256.0
    return xs, ys, rgb


def quantized_pixels(rasters: DataFrame, k: int = 16, eta: float = 0.01, max_rounds: int = 50) -> DataFrame:
    """Every pixel repainted with its nearest final mean colour, fully opaque."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                xs, ys, pts = _column_major_points(row)
                if len(pts) == 0:
                    continue
                means, _ = quantize(pts, k, eta, max_rounds)
                colours = np.clip(np.floor(means[nearest_index(pts, means)] * 256), 0, 255).astype(np.int32)
                yield pd.DataFrame({"image_id": row.image_id, "x": xs.astype(np.int32), "y": ys.astype(np.int32),
                                    "red": colours[:, 0], "green": colours[:, 1], "blue": colours[:, 2],
                                    "alpha": np.int32(255)})

    ship_package(rasters.sparkSession)
    return spread(rasters.select("image_id", "width", "height", "pixels"), "image_id").mapInPandas(
        run, "image_id long, x int, y int, red int, green int, blue int, alpha int")


def quantization_quality(rasters: DataFrame, k: int = 16, eta: float = 0.01, max_rounds: int = 50) -> DataFrame:
    """Per image: pixels, rounds run, and signal / noise of the quantization (a plain ratio)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                _, _, pts = _column_major_points(row)
                if len(pts) == 0:
                    out.append((row.image_id, 0, 0, None))
                    continue
                means, rounds = quantize(pts, k, eta, max_rounds)
                signal = float((pts ** 2).sum())
                noise = float(((pts - means[nearest_index(pts, means)]) ** 2).sum())
                out.append((row.image_id, len(pts), rounds, signal / noise if noise > 0 else None))
            yield pd.DataFrame(out, columns=["image_id", "pixels", "rounds", "snr"])

    ship_package(rasters.sparkSession)
    return spread(rasters.select("image_id", "width", "height", "pixels"), "image_id").mapInPandas(
        run, "image_id long, pixels long, rounds int, snr double")


CUBE = 32  # colours per channel that share a cube of the histogram
LATTICE_STEPS = 4  # values per channel in the lattice


def stride_seeds(points: np.ndarray, k: int) -> np.ndarray:
    """``k`` points at equal steps."""
    return points[len(points) // k * np.arange(k)]


def density_seeds(points: np.ndarray, k: int) -> np.ndarray:
    """Points from each cube of the colour histogram, about 3 ``k`` in all, in proportion to the points it holds.

    Cubes with less than their share of one point give none, so there may be no seeds at all.
    """
    shares = (np.maximum((points * 256).astype(np.int64) - 1, 0) // CUBE) @ [64, 8, 1]
    by_cube = np.argsort(shares, kind="stable")
    sizes = np.bincount(shares, minlength=512)
    quotas = 3 * k * sizes // len(points)
    starts = np.cumsum(sizes) - sizes
    picks = [start + size // quota * np.arange(quota) for start, size, quota in zip(starts, sizes, quotas) if quota]
    return points[by_cube[np.concatenate(picks)]] if picks else points[:0]


def lattice_seeds(points: np.ndarray, k: int) -> np.ndarray:
    """Evenly spaced colours, whatever the points are."""
    steps = np.arange(LATTICE_STEPS) / LATTICE_STEPS
    return np.stack(np.meshgrid(steps, steps, steps, indexing="ij"), axis=-1).reshape(-1, 3)


BOUND_ERROR = 1e-9  # far more than the rounding of distances between colours
POINTS_AT_A_TIME = 4096  # their distances to all means stay in the processor's cache


def _nearest_two(points: np.ndarray, means: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest mean, the lowest of equals, and the distance to the nearest of the others."""
    nearest, rival = np.empty(len(points), np.int64), np.full(len(points), np.inf)
    for s in range(0, len(points), POINTS_AT_A_TIME):
        some = points[s:s + POINTS_AT_A_TIME]
        squares = np.zeros((len(means), len(some)))
        for d in range(points.shape[1]):
            squares += (some[:, d] - means[:, d, None]) ** 2
        nearest[s:s + len(some)] = best = squares.argmin(axis=0)
        squares[best, np.arange(len(some))] = np.inf
        rival[s:s + len(some)] = np.sqrt(squares.min(axis=0))
    return nearest, rival


SEEDINGS = {"stride": stride_seeds, "density": density_seeds, "lattice": lattice_seeds}


def rounds_to_quality(points: np.ndarray, means: np.ndarray, target: float, max_rounds: int) -> tuple[int, float | None]:
    """Move the means until the signal is ``target`` times the noise; returns the rounds run and the ratio reached.

    Signal and noise are sums of lengths, not of squares.  Without noise there is no ratio, and the rounds end.
    Each colour counts once, with the number of its points.  A colour is compared with all means only when its own may
    no longer be the nearest: ``rival`` is the least distance that any other mean can have after its moves.
    """
    points, weights = np.unique(points, axis=0, return_counts=True)
    signal = float(np.sqrt((points ** 2).sum(axis=1)) @ weights)
    nearest, rival = _nearest_two(points, means)
    ratio, rounds = None, 0
    while rounds < max_rounds:
        rounds += 1
        new = moved_means(points, nearest, means, weights)
        moves = np.sqrt(((new - means) ** 2).sum(axis=1))
        means, rival = new, rival - moves.max()
        distance = np.sqrt(((points - means[nearest]) ** 2).sum(axis=1))
        unsure = np.flatnonzero(distance >= rival - BOUND_ERROR)
        if len(unsure):
            nearest[unsure], rival[unsure] = _nearest_two(points[unsure], means)
            distance[unsure] = np.sqrt(((points[unsure] - means[nearest[unsure]]) ** 2).sum(axis=1))
        noise = float(distance @ weights)
        ratio = signal / noise if noise else None
        if ratio is None or ratio >= target:
            break
    return rounds, ratio


def compare_seedings(rasters: DataFrame, k: int = 32, target: float = 40.0, max_rounds: int = 50) -> DataFrame:
    """(image_id, seeding, rounds, snr) for every image and way to seed a palette of ``k`` colours.

    Every image and seeding is work of its own, dealt over all tasks.  Images without pixels and seedings that find no
    colour have no row.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                _, _, points = _column_major_points(row)
                seeds = SEEDINGS[row.seeding](points, k) if len(points) else points
                if len(seeds):
                    means = seeds[np.arange(k) * len(seeds) // k]
                    out.append((row.image_id, row.seeding, *rounds_to_quality(points, means, target, max_rounds)))
            yield pd.DataFrame(out, columns=["image_id", "seeding", "rounds", "snr"])

    ship_package(rasters.sparkSession)
    each = rasters.select("image_id", "width", "height", "pixels", F.explode(F.array(*map(F.lit, SEEDINGS))).alias("seeding"))
    return spread(each, "image_id", "seeding").mapInPandas(run, "image_id long, seeding string, rounds int, snr double")
