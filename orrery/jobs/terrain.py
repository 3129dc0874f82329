"""Terrain profile jobs: line of sight, per-profile sums and extremes, all/any tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.operators.sequence import prefix_max
from orrery.sources.tables import read_table


def _profiles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "terrain_profiles")


def line_of_sight(spark: SparkSession, folder: str) -> DataFrame:
    """Per (profile, pos): the greatest slope height/pos seen so far from the observer, never below 0.

    Copies of a row collapse first; the running maximum then uses the bucketed
    two-level scan, so one very long profile does not land in a single task.
    """
    points = _profiles(spark, folder).select(
        "profile_id", "pos", F.when(F.col("pos") > 0, F.col("height") / F.col("pos").cast("double")).alias("slope"))
    scanned = prefix_max(points, ["profile_id"], "pos", "slope", "running", drop_copies=True)
    return scanned.select("profile_id", "pos",
                          F.greatest(F.coalesce("running", F.lit(0.0)), F.lit(0.0)).alias("max_slope"))


def profile_sum_max(spark: SparkSession, folder: str) -> DataFrame:
    return _profiles(spark, folder).groupBy("profile_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.coalesce(F.sum("height"), F.lit(0.0)).alias("total"),
        F.max("height").alias("highest"))


def profile_all_any(spark: SparkSession, folder: str) -> DataFrame:
    return _profiles(spark, folder).groupBy("profile_id").agg(
        F.coalesce(F.bool_and(F.col("height") >= 0), F.lit(True)).alias("all_nonnegative"),
        F.coalesce(F.bool_or(F.col("height") > 100), F.lit(False)).alias("any_above_100"))


# Equivalent SQL for DuckDB over a view named terrain_profiles.
LINE_OF_SIGHT_SQL = """
WITH d AS (SELECT profile_id, pos, max(height) AS height FROM terrain_profiles GROUP BY profile_id, pos)
SELECT profile_id, pos,
       greatest(coalesce(max(CASE WHEN pos > 0 THEN height / pos END) OVER (
           PARTITION BY profile_id ORDER BY pos RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0), 0) AS max_slope
FROM d"""

PROFILE_SUM_MAX_SQL = """
SELECT profile_id, count(*)::BIGINT AS points, coalesce(sum(height), 0) AS total, max(height) AS highest
FROM terrain_profiles GROUP BY profile_id"""

PROFILE_ALL_ANY_SQL = """
SELECT profile_id, coalesce(bool_and(height >= 0), true) AS all_nonnegative,
       coalesce(bool_or(height > 100), false) AS any_above_100
FROM terrain_profiles GROUP BY profile_id"""
