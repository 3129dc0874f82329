"""Breadth-first search over an edge table, level by level.

Each level joins the frontier to the edges (pre-partitioned by source and
persisted), keeps only nodes never seen before, and checkpoints the new level
to the session's reliable checkpoint folder so the plan never grows with the
depth and a lost executor only recomputes one level.  Cycles cannot loop: a
node enters the visited set once.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.session import checkpoint_dir


def bfs_levels(edges: DataFrame, start: DataFrame, label: str | None = None,
               max_levels: int | None = None) -> DataFrame:
    """``(node, hops[, path])`` for every node reachable from the ``start`` nodes.

    ``edges`` has ``src``, ``dst`` (and ``label`` when paths are wanted).  With
    ``label``, ``path`` is the label sequence of a shortest path that is smallest
    element by element: among parallel edges only the smallest label matters, and
    each new node keeps the smallest (parent path + label) over its parents.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    e = edges.where(F.col("dst").isNotNull())
    if label:
        e = e.groupBy("src", "dst").agg(F.min(label).alias("_label"))
    else:
        e = e.select("src", "dst").distinct()
    e = e.repartition(parts, "src").persist(StorageLevel.MEMORY_AND_DISK)

    frontier = start.select(F.col("node"))
    if label:
        frontier = frontier.withColumn("path", F.array().cast("array<string>"))
    frontier = frontier.withColumn("hops", F.lit(0)).checkpoint()
    levels = [frontier]
    visited = frontier.select("node")
    hops = 0
    try:
        while max_levels is None or hops < max_levels:
            hops += 1
            step = frontier.join(e, frontier["node"] == e["src"])
            if label:
                nxt = step.groupBy(F.col("dst").alias("node")).agg(
                    F.min(F.concat("path", F.array("_label"))).alias("path"))
            else:
                nxt = step.select(F.col("dst").alias("node")).distinct()
            nxt = nxt.join(visited, "node", "left_anti").withColumn("hops", F.lit(hops)).checkpoint()
            if nxt.isEmpty():
                break
            levels.append(nxt)
            visited = visited.unionByName(nxt.select("node"))
            if len(levels) % 8 == 0:
                visited = visited.checkpoint()
            frontier = nxt
    finally:
        e.unpersist()
    return reduce(lambda a, b: a.unionByName(b), levels)
