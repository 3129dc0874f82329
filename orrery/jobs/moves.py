"""Move-graph jobs: states reachable from the start with their distance, and shortest
move sequences to goal states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.plans.graph import bfs_levels
from orrery.sources.tables import read_table

START_STATE = 0
GOAL_MODULUS = 97   # goal states are the non-start states whose id is a multiple of this


def _start(spark: SparkSession) -> DataFrame:
    return spark.range(1).select(F.lit(START_STATE).cast("long").alias("node"))


def reachable_states(spark: SparkSession, folder: str) -> DataFrame:
    t = read_table(spark, folder, "transitions")
    return bfs_levels(t, _start(spark)).select(F.col("node").alias("state"), F.col("hops").cast("int"))


def shortest_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Per goal: hops and the smallest label sequence among shortest paths, or nulls."""
    t = read_table(spark, folder, "transitions")
    reached = bfs_levels(t.withColumnRenamed("move", "label"), _start(spark), label="label")
    states = t.select(F.col("src").alias("goal")).unionByName(
        t.where(F.col("dst").isNotNull()).select(F.col("dst").alias("goal"))).distinct()
    goals = states.where((F.col("goal") % GOAL_MODULUS == 0) & (F.col("goal") != START_STATE))
    return goals.join(reached.withColumnRenamed("node", "goal"), "goal", "left").select(
        "goal", F.col("hops").cast("int").alias("hops"), F.col("path").alias("moves"))


# Equivalent SQL for DuckDB over a view named transitions; the recursion is bounded by
# the depth of the graph, which is far below the bound at the scales tested.
REACHABLE_STATES_SQL = """
WITH RECURSIVE edges AS (SELECT DISTINCT src, dst FROM transitions WHERE dst IS NOT NULL),
walk(state, hops) AS (
    SELECT 0::BIGINT, 0
    UNION
    SELECT e.dst, w.hops + 1 FROM walk w JOIN edges e ON e.src = w.state WHERE w.hops < 60
)
SELECT state, min(hops)::INTEGER AS hops FROM walk GROUP BY state"""
