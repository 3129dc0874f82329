"""Spatial aggregates over weighted points: bounding boxes, sector grids, quadtree
cells, centres of mass and distance outliers.

All of them are grouped aggregates with map-side combining, so a group holding
most of the points still reduces inside each task before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounds(points: DataFrame, keys: Sequence[str] = (), x: str = "x", y: str = "y") -> DataFrame:
    """Per group: count, extremes, width, height, longer side (size) and centre."""
    agg = points.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("bodies"),
        F.min(x).alias("min_x"), F.min(y).alias("min_y"), F.max(x).alias("max_x"), F.max(y).alias("max_y"))
    width, height = F.col("max_x") - F.col("min_x"), F.col("max_y") - F.col("min_y")
    return agg.select(
        *keys, "bodies", "min_x", "min_y", "max_x", "max_y",
        width.alias("width"), height.alias("height"), F.greatest(width, height).alias("size"),
        ((F.col("min_x") + F.col("max_x")) / 2).alias("center_x"),
        ((F.col("min_y") + F.col("max_y")) / 2).alias("center_y"))


def cell_index(coord: Column, origin: Column, side: Column, cells: int) -> Column:
    """Half-open cell number of ``coord`` on a grid of ``cells`` cells of ``side`` from ``origin``,
    clamped to the grid; a zero side puts everything in cell 0."""
    raw = F.floor((coord - origin) / F.when(side > 0, side))
    return F.when(side > 0, F.least(F.greatest(raw, F.lit(0)), F.lit(cells - 1))).otherwise(F.lit(0)).cast("int")


def mass_summary(mass: str = "mass", x: str = "x", y: str = "y") -> list[Column]:
    """Partial sums that combine across tasks: count, mass, mass-weighted x and y."""
    return [F.count(F.lit(1)).alias("bodies"), F.sum(mass).alias("mass"),
            F.sum(F.col(mass) * F.col(x)).alias("_mx"), F.sum(F.col(mass) * F.col(y)).alias("_my")]


def centre_of_mass(centre_x: Column, centre_y: Column) -> list[Column]:
    """Weighted mean position, or the given centre when the total mass is not positive."""
    positive = F.col("mass") > 0
    return [F.when(positive, F.col("_mx") / F.when(positive, F.col("mass"))).otherwise(centre_x).alias("mass_x"),
            F.when(positive, F.col("_my") / F.when(positive, F.col("mass"))).otherwise(centre_y).alias("mass_y")]


def sectors(points: DataFrame, box: DataFrame, keys: Sequence[str], cells: int = 8) -> DataFrame:
    """Mass summary per non-empty sector of a ``cells`` x ``cells`` grid over each group's box.

    ``box`` holds one row per group (from :func:`bounds`); it is as small as the
    number of groups and joins on the group keys.
    """
    side = F.col("size") / cells
    binned = (points.where(F.col("mass").isNotNull())
              .join(box.select(*keys, "min_x", "min_y", "size"), list(keys))
              .select(*keys, "mass", "x", "y", "min_x", "min_y", "size",
                      cell_index(F.col("x"), F.col("min_x"), side, cells).alias("cell_x"),
                      cell_index(F.col("y"), F.col("min_y"), side, cells).alias("cell_y")))
    agg = binned.groupBy(*keys, "cell_x", "cell_y").agg(
        *mass_summary(), F.first("min_x").alias("min_x"), F.first("min_y").alias("min_y"),
        F.first("size").alias("size"))
    side = F.col("size") / cells
    return agg.select(*keys, "cell_x", "cell_y", "bodies", "mass",
                      *centre_of_mass(F.col("min_x") + (F.col("cell_x") + 0.5) * side,
                                      F.col("min_y") + (F.col("cell_y") + 0.5) * side))


def quadtree_cells(points: DataFrame, min_x: float, min_y: float, size: float, levels: int = 5) -> DataFrame:
    """Mass summary of every non-empty cell at quadtree levels ``0..levels-1``.

    Each point gets its cell at every level; points are first reduced per
    combination of cells (a table no larger than the finest grid), which is then
    expanded to one row per level and reduced again per cell.
    """
    ox, oy, side = F.lit(min_x), F.lit(min_y), F.lit(size)
    cell_cols = []
    for level in range(levels):
        n = 1 << level
        s = side / F.lit(float(n))
        cell_cols += [cell_index(F.col("x"), ox, s, n).alias(f"_x{level}"),
                      cell_index(F.col("y"), oy, s, n).alias(f"_y{level}")]
    fine = (points.where(F.col("mass").isNotNull()).select("mass", "x", "y", *cell_cols)
            .groupBy(*[f"_{a}{lv}" for lv in range(levels) for a in "xy"])
            .agg(*mass_summary()))
    per_level = fine.select(
        F.explode(F.array(*[F.struct(F.lit(lv).alias("level"), F.col(f"_x{lv}").alias("cell_x"),
                                     F.col(f"_y{lv}").alias("cell_y")) for lv in range(levels)])).alias("c"),
        "bodies", "mass", "_mx", "_my")
    agg = per_level.groupBy("c.level", "c.cell_x", "c.cell_y").agg(
        F.sum("bodies").alias("bodies"), F.sum("mass").alias("mass"),
        F.sum("_mx").alias("_mx"), F.sum("_my").alias("_my"))
    cell_side = F.lit(size) / F.pow(F.lit(2.0), F.col("level"))
    return agg.select(
        F.col("level").cast("int").alias("level"), "cell_x", "cell_y",
        F.col("bodies").cast("long").alias("bodies"), "mass",
        *centre_of_mass(F.lit(min_x) + (F.col("cell_x") + 0.5) * cell_side,
                        F.lit(min_y) + (F.col("cell_y") + 0.5) * cell_side))


def distance_outliers(points: DataFrame, keys: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """Points farther from their group's centre of mass than ``threshold`` times the
    group's longer bounding-box side, with that distance."""
    box = bounds(points, keys)
    com = points.where(F.col("mass").isNotNull()).groupBy(*keys).agg(*mass_summary())
    centre = (box.join(com, list(keys), "left")
              .select(*keys, "size", *centre_of_mass(F.col("center_x"), F.col("center_y"))))
    dist = F.sqrt((F.col("x") - F.col("mass_x")) ** 2 + (F.col("y") - F.col("mass_y")) ** 2)
    return (points.join(centre, list(keys)).withColumn("distance", dist)
            .where(F.col("distance") > F.lit(threshold) * F.col("size")))
