"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.session import checkpoint_dir


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(id, component) for every ``id`` of ``nodes``: the smallest id that ``links`` (a, b) reach from it.

    In each round a node takes the smallest component among itself and its neighbours and then the component
    of that one, so the distance covered doubles.  Every round is checkpointed.
    """
    checkpoint_dir(nodes.sparkSession)
    # Links in both directions; a linked node is its own neighbour too.
    both = links.where("a <> b").selectExpr("stack(4, a, b, b, a, a, a, b, b) as (a, b)").distinct().checkpoint()
    state = nodes.select("id", F.col("id").alias("component")).distinct()
    linked = state.join(both.select(F.col("a").alias("id")).distinct(), "id", "left_semi").checkpoint()
    while True:
        near = both.join(linked.select(F.col("id").alias("b"), "component"), "b")
        step = near.groupBy(F.col("a").alias("id")).agg(
            F.max(F.when(F.col("a") == F.col("b"), F.col("component"))).alias("_old"),
            F.min("component").alias("_hop")).where("_old is not null")
        jump = linked.select(F.col("id").alias("_hop"), F.col("component").alias("_far"))
        step = step.join(jump, "_hop").select("id", "_old", F.least("_hop", "_far").alias("component")).checkpoint()
        linked = step.select("id", "component")
        if not step.where("_old <> component").take(1):  # unlike isEmpty(), this shuffles nothing
            break
    return state.select("id").join(linked, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component"))
