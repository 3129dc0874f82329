"""Searching one set of vectors with another in blocks, and merging what the shards find."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orrery.session import ship_package

SHARD = 8192  # candidate vectors that are searched together
LEAST = 1024  # candidates that a shard keeps where more shards would only use more cores
QUERIES = 1024  # queries that one search answers

Search = Callable[[pd.DataFrame], pd.DataFrame]


def finite_vectors(table: DataFrame, vector: str = "embedding") -> DataFrame:
    """(vec_id, vector) as doubles, without rows whose id or vector is null or that hold a null or non-finite part."""
    values = F.col(vector).cast("array<double>")
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.select("vec_id", values.alias("vector")).where(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & F.coalesce(sound, F.lit(False)))


def search_shards(vectors: DataFrame, queries: DataFrame, k: int, score_type: str,
                  prepare: Callable[[pd.DataFrame], Search]) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` best, ties to the smaller id.

    Candidates are dealt into shards, and each shard meets all queries in one task: ``prepare(shard)`` is called
    once, and the function that it returns gives the shard's best for one block of queries after the other.  A
    task holds one shard and one block, whatever their number, and no candidate is sent twice.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    number = vectors.count()
    shards = max(1, -(-number // SHARD), min(2 * spark.sparkContext.defaultParallelism, number // LEAST))
    own = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("_shard")
    each = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("_shard")
    dealt = vectors.select(own, F.lit(False).alias("_asks"), "vec_id", "vector").union(
        queries.select(each, F.lit(True).alias("_asks"), "vec_id", "vector"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, held, search = None, [], None
        for batch in batches:
            for (place, asks), rows in batch.groupby(["_shard", "_asks"]):
                if place != shard:
                    shard, held, search = place, [], None
                if not asks:
                    held.append(rows)
                    continue
                if held:
                    search = prepare(pd.concat(held).sort_values("vec_id", ignore_index=True))
                    held = []
                for start in range(0, len(rows) if search else 0, QUERIES):
                    yield search(rows.iloc[start:start + QUERIES])[["query_id", "vec_id", "score"]]

    found = (dealt.repartitionById(shards, F.col("_shard")).sortWithinPartitions("_shard", "_asks")
             .mapInPandas(run, f"query_id long, vec_id long, score {score_type}"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
