"""Exact top-k search by inner product with MaxScore pruning.

Every dimension is a term, its postings are the vectors that are not zero there, and a
vector's score is the sum of what its terms contribute.  Each term has an upper bound
for what it can add.  Once k scores are known, terms whose bounds together stay below
the k-th are non-essential: a vector found only there cannot win.  Only postings of the
essential terms are traversed; the others are probed, strongest first, for vectors
that can still compete.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.llm.vectors import Search, finite_vectors, search_shards
from orrery.sources.tables import read_table

SCALE = 256


def max_score(weights: np.ndarray, query: np.ndarray, k: int, skipped: int = -1) -> tuple[np.ndarray, np.ndarray]:
    """(rows, scores) of the ``k`` rows of ``weights`` with the largest inner product with ``query``.

    Ties go to the smaller row; row ``skipped`` takes no part.  All values are whole numbers.
    """
    allowed = np.ones(len(weights), bool)
    if skipped >= 0:
        allowed[skipped] = False
    k = min(k, int(allowed.sum()))
    if k == 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    bounds = np.maximum(0, np.maximum(query * weights.max(axis=0), query * weights.min(axis=0)))
    terms = np.argsort(-bounds, kind="stable")
    rest = np.append(np.cumsum(bounds[terms][::-1])[::-1], 0)  # what the terms from i on can add at most

    # The k-th score of any k candidates is a floor for the answer; vectors strong in the first terms make a high one.
    lead = terms[:max(1, len(terms) // 4)]
    candidates = np.flatnonzero(allowed)
    first = (weights[:, lead] @ query[lead])[candidates]
    seeds = candidates[np.argpartition(-first, k - 1)[:k]]
    floor = (weights[seeds] @ query).min()

    essential = int(np.argmax(rest < floor)) if (rest < floor).any() else len(terms)
    chosen = terms[:essential]
    rows = np.flatnonzero((weights[:, chosen] != 0).any(axis=1) & allowed) if essential < len(terms) \
        else np.flatnonzero(allowed)
    partial = weights[rows][:, chosen] @ query[chosen]
    for at in range(essential, len(terms), 8):
        competing = partial + rest[at] >= floor
        rows, partial = rows[competing], partial[competing]
        probed = terms[at:at + 8]
        partial = partial + weights[rows][:, probed] @ query[probed]
    best = np.lexsort((rows, -partial))[:k]
    return rows[best], partial[best]


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score) for integer vectors; a query's own id is no candidate.

    Both tables have vec_id and vector, all vectors of one length and with inner products within 64 bits.
    """
    def prepare(shard: pd.DataFrame) -> Search:
        ids = shard["vec_id"].to_numpy()
        whole = np.stack(shard["vector"]).astype(np.int64)
        real = whole.astype(float)  # much faster, and exact while every sum stays below 2 ** 53
        largest = np.abs(real).max(initial=0) * real.shape[1]

        def search(block: pd.DataFrame) -> pd.DataFrame:
            found = []
            for query_id, query in zip(block["vec_id"], block["vector"]):
                query = np.asarray(query, np.int64)
                exact = np.abs(query.astype(float)).max(initial=0) * largest < 2**53
                own = np.searchsorted(ids, query_id)
                own = int(own) if own < len(ids) and ids[own] == query_id else -1
                rows, scores = max_score(real if exact else whole, query.astype(float) if exact else query, k, own)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[rows],
                                           "score": scores.astype(np.int64)}))
            return pd.concat(found)

        return search

    return search_shards(vectors, queries, k, "long", prepare)


def top_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best of all scaled vectors for every fiftieth one."""
    scaled = finite_vectors(read_table(spark, folder, "embeddings")).select(
        "vec_id", F.transform("vector", lambda x: F.floor(x * SCALE)).alias("vector"))
    return exact_top_k(scaled, scaled.where("vec_id % 50 = 0"), 5)
