"""Point-mass jobs: galaxy bounds, sector matrices, quadtree cells, outliers and k-means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.operators.sampling import draw_with_replacement
from orrery.operators.spatial import bounds, distance_outliers, quadtree_cells, sectors
from orrery.plans.kmeans import lloyd, never_stop, stop_when_all_moves_at_most
from orrery.sources.tables import read_table

SECTORS = 8
QUADTREE_LEVELS = 5
CLUSTERS = 32
CLUSTER_ETA = 0.01
CLUSTER_MAX_ROUNDS = 120
FIXED_ROUNDS = 5


def _bodies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bodies")


def body_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return bounds(_bodies(spark, folder), ["galaxy"])


def body_sectors(spark: SparkSession, folder: str) -> DataFrame:
    b = _bodies(spark, folder)
    return sectors(b, bounds(b, ["galaxy"]), ["galaxy"], SECTORS)


def body_quadtree(spark: SparkSession, folder: str) -> DataFrame:
    """Quadtree over all bodies with a mass; the root square comes from one small aggregate."""
    b = _bodies(spark, folder).where(F.col("mass").isNotNull())
    root = bounds(b).first()
    if root is None or root["bodies"] == 0:
        return quadtree_cells(b, 0.0, 0.0, 0.0, QUADTREE_LEVELS)
    return quadtree_cells(b, root["min_x"], root["min_y"], root["size"], QUADTREE_LEVELS)


def body_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return distance_outliers(_bodies(spark, folder), ["galaxy"]).select("body_id", "galaxy", "distance")


def _cluster(spark: SparkSession, folder: str, stop, max_rounds: int):
    b = _bodies(spark, folder)
    seeds = [(r["x"], r["y"]) for r in b.orderBy("body_id").limit(CLUSTERS).select("x", "y").collect()]
    return lloyd(b, ["x", "y"], seeds, stop=stop, max_rounds=max_rounds)


def body_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """k-means (k = 32) from the first 32 bodies until every squared move is at most 0.01."""
    r = _cluster(spark, folder, stop_when_all_moves_at_most(CLUSTER_ETA), CLUSTER_MAX_ROUNDS)
    rows = [(j, float(m[0]), float(m[1]), int(r.counts[j]), r.rounds) for j, m in enumerate(r.means)]
    return spark.createDataFrame(rows, "cluster int, mean_x double, mean_y double, points long, rounds int")


def body_clusters_fixed_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """The same k-means stopped after exactly five rounds."""
    r = _cluster(spark, folder, never_stop, FIXED_ROUNDS)
    rows = [(j, float(m[0]), float(m[1]), int(r.counts[j])) for j, m in enumerate(r.means)]
    return spark.createDataFrame(rows, "cluster int, mean_x double, mean_y double, points long")


def cluster_seed_draw(spark: SparkSession, folder: str, seed: int | None = None) -> DataFrame:
    """Starting centres for as many clusters as ``body_clusters`` has, each drawn from all bodies."""
    return draw_with_replacement(_bodies(spark, folder).select("body_id", "x", "y"), CLUSTERS, seed)


# Equivalent SQL for DuckDB over a view named bodies.
BODY_BOUNDS_SQL = """
SELECT galaxy, count(*)::BIGINT AS bodies, min(x) AS min_x, min(y) AS min_y, max(x) AS max_x, max(y) AS max_y,
       max(x) - min(x) AS width, max(y) - min(y) AS height, greatest(max(x) - min(x), max(y) - min(y)) AS size,
       (min(x) + max(x)) / 2 AS center_x, (min(y) + max(y)) / 2 AS center_y
FROM bodies GROUP BY galaxy"""

BODY_SECTORS_SQL = """
WITH b AS (
    SELECT galaxy, min(x) AS min_x, min(y) AS min_y, greatest(max(x) - min(x), max(y) - min(y)) AS size
    FROM bodies GROUP BY galaxy
), binned AS (
    SELECT p.galaxy, p.mass, p.x, p.y, b.min_x, b.min_y, b.size / 8 AS side,
           CASE WHEN b.size > 0 THEN least(greatest(floor((p.x - b.min_x) / (b.size / 8)), 0), 7) ELSE 0 END::INTEGER AS cell_x,
           CASE WHEN b.size > 0 THEN least(greatest(floor((p.y - b.min_y) / (b.size / 8)), 0), 7) ELSE 0 END::INTEGER AS cell_y
    FROM bodies p JOIN b USING (galaxy) WHERE p.mass IS NOT NULL
)
SELECT galaxy, cell_x, cell_y, count(*)::BIGINT AS bodies, sum(mass) AS mass,
       CASE WHEN sum(mass) > 0 THEN sum(mass * x) / sum(mass) ELSE any_value(min_x) + (cell_x + 0.5) * any_value(side) END AS mass_x,
       CASE WHEN sum(mass) > 0 THEN sum(mass * y) / sum(mass) ELSE any_value(min_y) + (cell_y + 0.5) * any_value(side) END AS mass_y
FROM binned GROUP BY galaxy, cell_x, cell_y"""

BODY_QUADTREE_SQL = """
WITH p AS (SELECT * FROM bodies WHERE mass IS NOT NULL),
root AS (SELECT min(x) AS min_x, min(y) AS min_y, greatest(max(x) - min(x), max(y) - min(y)) AS size FROM p),
levels AS (SELECT range::INTEGER AS level FROM range(5)),
binned AS (
    SELECT l.level, p.mass, p.x, p.y, r.min_x, r.min_y, r.size / pow(2, l.level) AS side,
           CASE WHEN r.size > 0 THEN least(greatest(floor((p.x - r.min_x) / (r.size / pow(2, l.level))), 0), pow(2, l.level) - 1) ELSE 0 END::INTEGER AS cell_x,
           CASE WHEN r.size > 0 THEN least(greatest(floor((p.y - r.min_y) / (r.size / pow(2, l.level))), 0), pow(2, l.level) - 1) ELSE 0 END::INTEGER AS cell_y
    FROM p, root r, levels l
)
SELECT level, cell_x, cell_y, count(*)::BIGINT AS bodies, sum(mass) AS mass,
       CASE WHEN sum(mass) > 0 THEN sum(mass * x) / sum(mass) ELSE any_value(min_x) + (cell_x + 0.5) * any_value(side) END AS mass_x,
       CASE WHEN sum(mass) > 0 THEN sum(mass * y) / sum(mass) ELSE any_value(min_y) + (cell_y + 0.5) * any_value(side) END AS mass_y
FROM binned GROUP BY level, cell_x, cell_y"""

BODY_OUTLIERS_SQL = """
WITH b AS (
    SELECT galaxy, greatest(max(x) - min(x), max(y) - min(y)) AS size,
           (min(x) + max(x)) / 2 AS cx0, (min(y) + max(y)) / 2 AS cy0,
           sum(mass) AS m, sum(mass * x) AS mx, sum(mass * y) AS my
    FROM bodies GROUP BY galaxy
), c AS (
    SELECT galaxy, size,
           CASE WHEN m > 0 THEN mx / m ELSE cx0 END AS cx, CASE WHEN m > 0 THEN my / m ELSE cy0 END AS cy
    FROM b
)
SELECT p.body_id, p.galaxy, sqrt((p.x - c.cx) ^ 2 + (p.y - c.cy) ^ 2) AS distance
FROM bodies p JOIN c USING (galaxy)
WHERE sqrt((p.x - c.cx) ^ 2 + (p.y - c.cy) ^ 2) > 0.5 * c.size"""
