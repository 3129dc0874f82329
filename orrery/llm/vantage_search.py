"""Nearest neighbours by inner product with a vantage-point tree in every shard.

One more coordinate gives all vectors of a shard the same length, so that the largest
inner product is the smallest distance and the triangle inequality holds.  A node keeps
the distance that halves its vectors around a vantage point.  A side is skipped if the
inequality shows that it lies farther than the k-th neighbour found so far, divided by
the relaxing factor: 1 gives exact results, more skips more.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from orrery.llm.vectors import Search, finite_vectors, search_shards
from orrery.sources.tables import read_table

LEAF = 128
FACTOR = 1.15


class VantageTree:
    """A tree over the rows of ``points`` (all of one length after lifting)."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        lengths = (vectors ** 2).sum(axis=1)
        self.longest = lengths.max()
        self.points = np.column_stack([vectors, np.sqrt(np.maximum(0, self.longest - lengths))])
        self.root = self._build(np.arange(len(vectors)), np.random.default_rng(7))

    def _build(self, rows: np.ndarray, random: np.random.Generator):
        if len(rows) <= LEAF:
            return rows
        vantage = self.points[random.choice(rows)]
        away = np.sqrt(((self.points[rows] - vantage) ** 2).sum(axis=1))
        order = np.argsort(away, kind="stable")
        half = len(rows) // 2
        near, far = rows[order[:half]], rows[order[half:]]
        return vantage, away[order[half - 1]], away[order[half]], self._build(near, random), self._build(far, random)

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, factor: float) -> list[np.ndarray]:
        """The ``k`` nearest rows of each query, leaving out row ``own`` of each (-1 for none)."""
        lifted = np.column_stack([queries, np.zeros(len(queries))])
        size = (queries ** 2).sum(axis=1)
        rows = np.full((len(queries), k), -1)
        scores = np.full((len(queries), k), -np.inf)

        def radius(active: np.ndarray) -> np.ndarray:
            worst = scores[active, -1]
            return np.sqrt(np.maximum(0, np.where(np.isinf(worst), np.inf, size[active] + self.longest - 2 * worst)))

        def visit(node, active: np.ndarray) -> None:
            if not len(active):
                return
            if isinstance(node, np.ndarray):
                # Rounding makes equal vectors tie whatever their place in the product.
                new = np.round(queries[active] @ self.vectors[node].T, 10)
                new[node[None, :] == own[active, None]] = -np.inf
                every = np.concatenate([scores[active], new], axis=1)
                names = np.concatenate([rows[active], np.broadcast_to(node, new.shape)], axis=1)
                best = np.lexsort((names, -every), axis=1)[:, :k]
                scores[active] = np.take_along_axis(every, best, 1)
                rows[active] = np.where(np.isinf(scores[active]), -1, np.take_along_axis(names, best, 1))
                return
            vantage, inner, outer, near, far = node
            away = np.sqrt(((lifted[active] - vantage) ** 2).sum(axis=1))
            first = away <= (inner + outer) / 2
            for side, here in ((near, first), (far, ~first)):
                visit(side, active[here])
            # The other side of each query, if it can still hold a neighbour.
            gap = np.where(first, outer - away, away - inner)
            reached = gap <= radius(active) / factor + 1e-9
            visit(far, active[first & reached])
            visit(near, active[~first & reached])

        visit(self.root, np.arange(len(queries)))
        return [r[r >= 0] for r in rows]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int, factor: float = FACTOR) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest inner products found; a query's own id is no candidate.

    Both tables have vec_id and vector, all vectors of one length.  Scores are exact sums of the products.
    """
    def prepare(shard: pd.DataFrame) -> Search:
        ids, tree = shard["vec_id"].to_numpy(), VantageTree(np.stack(shard["vector"]).astype(float))

        def search(block: pd.DataFrame) -> pd.DataFrame:
            wanted = block["vec_id"].to_numpy()
            at = np.minimum(np.searchsorted(ids, wanted), len(ids) - 1)
            own = np.where(ids[at] == wanted, at, -1)
            values = np.stack(block["vector"]).astype(float)
            found = [(q, ids[r], math.fsum(values[i] * tree.vectors[r]))
                     for i, (q, rows) in enumerate(zip(wanted, tree.search(values, own, k, factor))) for r in rows]
            return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

        return search

    return search_shards(vectors, queries, k, "double", prepare)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all vectors for every twentieth one; zero vectors take no part."""
    vectors = finite_vectors(read_table(spark, folder, "embeddings")).where("exists(vector, x -> x <> 0)")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), 20)
