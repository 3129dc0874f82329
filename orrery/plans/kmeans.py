"""Lloyd's k-means over a DataFrame of points, with pluggable stop rules.

Only the k means live on the driver.  Each round is one distributed job: every
partition assigns its points to the nearest mean with vectorised NumPy and emits
at most k partial sums, which a Spark aggregate adds up to k rows.  Points are persisted once and released at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orrery.session import ship_package

Mean = tuple


def nearest_index(points: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Row-wise index of the nearest mean by squared distance; the lowest index wins ties."""
    best = np.zeros(len(points), dtype=np.int64)
    best_d = None
    for j in range(len(means)):
        diff = points - means[j]
        d = (diff * diff).sum(axis=1)
        if best_d is None:
            best_d = d
        else:
            closer = d < best_d
            best[closer] = j
            best_d = np.where(closer, d, best_d)
    return best


def assign_nearest(df: DataFrame, coords: Sequence[str], means: Sequence[Mean], out_col: str,
                   integer: bool = False) -> DataFrame:
    """``df`` plus ``out_col``: the index of each row's nearest mean."""
    coords = list(coords)
    dtype = np.int64 if integer else np.float64
    table = np.array(means, dtype=dtype).reshape(len(means), len(coords))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            pts = pdf[coords].to_numpy(dtype=dtype)
            pdf[out_col] = nearest_index(pts, table).astype(np.int32)
            yield pdf

    ship_package(df.sparkSession)
    schema = T.StructType(df.schema.fields + [T.StructField(out_col, T.IntegerType(), False)])
    return df.mapInPandas(assign, schema)


def _partial_sums(coords: list[str], table: np.ndarray, dtype) -> Callable:
    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(len(table), dtype=np.int64)
        sums = np.zeros((len(coords), len(table)), dtype=dtype)
        for pdf in batches:
            pts = pdf[coords].to_numpy(dtype=dtype)
            k = nearest_index(pts, table)
            counts += np.bincount(k, minlength=len(table))
            for d in range(len(coords)):
                sums[d] += np.bincount(k, weights=pts[:, d], minlength=len(table)) if dtype == np.float64 \
                    else np.array([pts[k == j, d].sum() for j in range(len(table))], dtype=np.int64)
        frame = pd.DataFrame({"_k": np.arange(len(table)), "_n": counts, **dict(zip(coords, sums))})
        yield frame[frame["_n"] > 0]
    return partials


POINTS_PER_TASK = 200_000


def _sized(points: DataFrame) -> DataFrame:
    """Persist the points in partitions of about ``POINTS_PER_TASK`` rows: every
    round is one task per partition, so tiny inputs stay in few tasks and the size of a
    task does not grow with the data."""
    parts = max(1, -(-points.count() // POINTS_PER_TASK))
    return points.repartition(parts).persist(StorageLevel.MEMORY_AND_DISK)


def _truncated_div(total: int, count: int) -> int:
    q = abs(total) // count
    return q if total >= 0 else -q


@dataclass
class KMeansResult:
    means: list[Mean]
    rounds: int
    counts: list[int]          # points assigned to each mean in the last round


def squared_move(a: Mean, b: Mean) -> float:
    return sum((x - y) ** 2 for x, y in zip(a, b))


def stop_when_total_move_below(eta: float) -> Callable[[list[Mean], list[Mean]], bool]:
    """Stop once the sum over means of squared moves is below ``eta``."""
    return lambda old, new: sum(squared_move(a, b) for a, b in zip(old, new)) < eta


def stop_when_all_moves_at_most(eta: float) -> Callable[[list[Mean], list[Mean]], bool]:
    """Stop once no mean moved by more than ``eta`` in squared distance."""
    return lambda old, new: all(squared_move(a, b) <= eta for a, b in zip(old, new))


def never_stop(old: list[Mean], new: list[Mean]) -> bool:
    """Fixed-step rule: run exactly ``max_rounds`` rounds."""
    return False


def lloyd(points: DataFrame, coords: Sequence[str], means: Sequence[Mean], *,
          stop: Callable[[list[Mean], list[Mean]], bool], max_rounds: int,
          integer: bool = False) -> KMeansResult:
    """Run Lloyd rounds until ``stop(old, new)`` or ``max_rounds``.

    A mean with no points keeps its place.  In ``integer`` mode coordinates are
    summed as longs and the mean is the sum divided by the count, truncated
    toward zero.
    """
    ship_package(points.sparkSession)
    coords = list(coords)
    kind, dtype = ("long", np.int64) if integer else ("double", np.float64)
    pts = _sized(points.select(*[F.col(c).cast(kind).alias(c) for c in coords]))
    current = [tuple(m) for m in means]
    counts = [0] * len(current)
    rounds = 0
    schema = ", ".join(["_k long", "_n long", *[f"{c} {kind}" for c in coords]])
    try:
        while rounds < max_rounds and current:
            rounds += 1
            table = np.array(current, dtype=dtype).reshape(len(current), len(coords))
            partials = pts.mapInPandas(_partial_sums(coords, table, dtype), schema)
            totals = partials.groupBy("_k").agg(*[F.sum(c).alias(c) for c in ["_n", *coords]]).toPandas().set_index("_k")
            new = list(current)
            counts = [0] * len(current)
            for k, row in totals.iterrows():
                k, n = int(k), int(row["_n"])
                counts[k] = n
                if integer:
                    new[k] = tuple(_truncated_div(int(row[c]), n) for c in coords)
                else:
                    new[k] = tuple(float(row[c]) / n for c in coords)
            done = stop(current, new)
            current = new
            if done:
                break
    finally:
        pts.unpersist()
    return KMeansResult(current, rounds, counts)
