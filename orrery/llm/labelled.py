"""Bounded labelled samples and score calibration shared by the text classifiers."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_fold(key: str, folds: int, fold: int):
    """True for rows whose crc32 of ``key`` written as text leaves ``fold`` modulo ``folds``; a null key is in no fold."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int,
                   max_chars: int = 200_000) -> list[tuple[str, int]]:
    """At most ``per_class`` texts of each label (0 and 1), as (text, label) pairs on the driver.

    Rows are drawn by the hash of their id, so a rerun draws the same ones.  A document
    with several labels counts with the largest; null ids and labels are skipped, and so
    are texts longer than ``max_chars``, which bounds what reaches the driver.
    The drawn ids are few and broadcast; the documents are scanned without a shuffle.
    """
    clean = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("_label")))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    drawn = (clean.where("_label = 1").orderBy(*order).limit(per_class)
             .unionByName(clean.where("_label = 0").orderBy(*order).limit(per_class)))
    rows = (docs.select("doc_id", "text").where(F.col("text").isNotNull() & (F.length("text") <= max_chars))
            .join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "_label").collect())
    return [(r["text"], r["_label"]) for r in sorted(rows, key=lambda r: (r["doc_id"], r["text"]))]


@dataclass(frozen=True)
class Logistic:
    """One-variable logistic curve that turns a raw score into a probability."""

    slope: float
    offset: float

    def __call__(self, x) -> np.ndarray:
        z = np.clip(self.slope * np.asarray(x, dtype=float) + self.offset, -500, 500)
        return 1.0 / (1.0 + np.exp(-z))

    def for_share(self, share: float | None) -> Logistic:
        """The curve for a population with this share of ones; it is fitted as if that were one half."""
        if not share or share >= 1 or not self.slope:
            return self
        return Logistic(self.slope, self.offset + math.log(share / (1 - share)))


def fit_logistic(x, y, rounds: int = 50, ridge: float = 1e-3) -> Logistic:
    """Fit the curve by Newton steps with both classes weighing the same.

    With one class or none in the sample the curve is flat at that class's share (0.5 for an empty sample).
    """
    x, y = np.asarray(x, dtype=float), np.asarray(y, dtype=float)
    if len(y) == 0 or y.min() == y.max():
        share = (y.sum() + 1) / (len(y) + 2)
        return Logistic(0.0, math.log(share / (1 - share)))
    mean, spread = x.mean(), x.std() or 1.0
    design = np.column_stack([(x - mean) / spread, np.ones_like(x)])
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    beta = np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (weight * (p - y)) / len(y) + ridge * beta
        hessian = (design * (weight * p * (1 - p) / len(y))[:, None]).T @ design + ridge * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        beta -= step
        if np.abs(step).max() < 1e-9:
            break
    return Logistic(float(beta[0] / spread), float(beta[1] - beta[0] * mean / spread))
