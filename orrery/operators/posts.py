"""Keyed post sets: first-by-key dedup, ordered union by key, top per group,
keyword filters, cross-group matches and removals.

Every "pick one row per key" step is a grouped ``min`` over a struct whose
leading fields are the ordering; Spark combines it inside each task before the
shuffle, so a text or feed that holds a third of all rows never meets in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key: str, order: Sequence[Column], payload: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row first in ``order`` (exact ties are identical rows)."""
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order)] + [F.col(p).alias(p) for p in payload]
    best = df.groupBy(key).agg(F.min(F.struct(*fields)).alias("_best"))
    return best.select(key, *[F.col(f"_best.{p}").alias(p) for p in payload])


def rank_in_list(col: str, ordered: Sequence[str]) -> Column:
    """Position of ``col`` in ``ordered``; values not in the list rank after it."""
    pos = F.array_position(F.array(*[F.lit(v) for v in ordered]), F.col(col))
    return F.when(pos > 0, pos).otherwise(F.lit(len(ordered) + 1)).cast("int")


def union_by_key(df: DataFrame, key: str, source: str, source_order: Sequence[str],
                 order: Sequence[Column], payload: Sequence[str]) -> DataFrame:
    """Union of the per-source sets keyed by ``key``: the source latest in ``source_order``
    wins a clash (unlisted sources come after it, by name); within a source the row
    first in ``order`` is kept.

    First reduce per (key, source) with a map-side combinable ``min``, then pick
    the winning source per key with a ``max`` over (source rank, unlisted name).
    """
    per_source = first_per_key(df.withColumn("_ks", F.struct(F.col(key), F.col(source))), "_ks", order,
                               [p for p in payload if p not in (key, source)])
    ranked = per_source.select(
        F.col("_ks").getField(key).alias(key), F.col("_ks").getField(source).alias(source),
        *[p for p in payload if p not in (key, source)])
    r = rank_in_list(source, source_order)
    unlisted_name = F.when(r > len(source_order), F.col(source)).otherwise(F.lit(""))
    cols = [p for p in payload if p != key]
    best = ranked.groupBy(key).agg(F.max(F.struct(r.alias("_r"), unlisted_name.alias("_u"),
                                                  *[F.col(c).alias(c) for c in cols])).alias("_b"))
    return best.select(key, *[F.col(f"_b.{c}").alias(c) for c in cols])


def contains_any(col: str, keywords: Sequence[str]) -> Column:
    """The text holds any keyword as a case-sensitive substring."""
    cond = F.lit(False)
    for k in keywords:
        cond = cond | F.col(col).contains(k)
    return cond


def keys_in_several_groups(df: DataFrame, key: str, group: str) -> DataFrame:
    """Keys that occur under at least two distinct groups (one row per key)."""
    return (df.select(key, group).distinct().groupBy(key).agg(F.count(F.lit(1)).alias("_groups"))
            .where(F.col("_groups") > 1).select(key))
