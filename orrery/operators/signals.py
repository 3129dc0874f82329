"""Latest-value tracking for named inputs of cells, with change-only output.

An update is applied when its name is one of the inputs, its value is set and
its sequence number exceeds every sequence number already applied to the
cell.  Because applied numbers only grow, that is the same as exceeding every
earlier *valid* update's number, which a prefix maximum computes without
replaying updates one by one.

A cell's updates are cut into buckets by their order.  What each bucket leaves behind is
carried into the later ones, so a cell that holds a third of all rows is spread over many tasks.
What is known of a cell after some updates is again a few updates: the last one applied to
each input.  They can stand before later updates in place of all earlier ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orrery.operators.sequence import prefix_max

INPUTS = ["a", "b", "c"]
BUCKET = 1 << 16  # update ids whose updates of a cell are ordered in one task
EARLIER = 1 << 62  # sets kept updates before all new ones


def discriminant(a: Column, b: Column, c: Column) -> Column:
    """b*b - 4*a*c in double arithmetic."""
    return b * b - F.lit(4.0) * a * c


def applied_updates(updates: DataFrame, inputs: Sequence[str] = INPUTS, kept: DataFrame | None = None,
                    bucket_size: int = BUCKET) -> DataFrame:
    """(cell, update_id, seq, name, value) of the updates that take effect, in the order of ``_at``.

    ``kept`` are the last updates applied to each input before; they come first and are marked by ``_kept``.
    """
    columns = ["cell", "update_id", "seq", "name", "value"]
    rows = updates.where(F.col("name").isin(*inputs) & F.col("value").isNotNull()).select(
        *columns, F.col("update_id").alias("_at"), F.lit(False).alias("_kept"))
    if kept is not None:
        rows = rows.unionByName(kept.select(*columns, (F.col("update_id") - EARLIER).alias("_at"),
                                            F.lit(True).alias("_kept")))
    scanned = prefix_max(rows, ["cell"], "_at", "seq", "_prev_seq", exclusive=True, bucket_size=bucket_size)
    return scanned.where(F.col("_kept") | F.col("_prev_seq").isNull() | (F.col("seq") > F.col("_prev_seq"))).drop("_prev_seq")


def last_applied(applied: DataFrame) -> DataFrame:
    """The last update applied to each input of each cell, which later updates can build on as ``kept``."""
    last = applied.groupBy("cell", "name").agg(F.max_by(F.struct("update_id", "seq", "value"), "_at").alias("_u"))
    return last.select("cell", "_u.update_id", "_u.seq", "name", "_u.value")


def latest_values(updates: DataFrame, inputs: Sequence[str] = INPUTS) -> DataFrame:
    """Per cell seen in ``updates``: the last applied value of each input, the last applied
    sequence number, and the discriminant when all inputs are set."""
    applied = applied_updates(updates, inputs)
    last = applied.groupBy("cell").agg(
        *[F.max_by(F.when(F.col("name") == n, F.col("value")), F.when(F.col("name") == n, F.col("update_id")))
          .alias(n) for n in inputs],
        F.max("seq").alias("last_seq"))
    cells = updates.select("cell").distinct()
    out = cells.join(last, "cell", "left")
    return out.select("cell", *inputs, "last_seq", discriminant(F.col("a"), F.col("b"), F.col("c")).alias("discriminant"))


def discriminant_changes(applied: DataFrame, inputs: Sequence[str] = INPUTS, bucket_size: int = BUCKET) -> DataFrame:
    """``(cell, seq, update_id, discriminant)`` for every applied update, kept ones aside, after which the
    discriminant exists and differs from the one before."""
    rows = applied.withColumn("_bucket", F.floor(F.col("_at") / F.lit(bucket_size)))

    def value(n: str) -> Column:
        return F.when(F.col("name") == n, F.col("value"))

    left = rows.groupBy("cell", "_bucket").agg(
        *[F.max_by(value(n), F.when(F.col("name") == n, F.col("_at"))).alias(n) for n in inputs])
    earlier = Window.partitionBy("cell").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = left.select("cell", "_bucket", *[F.last(n, ignorenulls=True).over(earlier).alias(f"_{n}") for n in inputs])
    within = Window.partitionBy("cell", "_bucket").orderBy("_at")

    def inputs_until(last_row: int) -> list[Column]:
        frame = within.rowsBetween(Window.unboundedPreceding, last_row)
        return [F.coalesce(F.last(value(n), ignorenulls=True).over(frame), F.col(f"_{n}")) for n in inputs]

    return (rows.join(carried, ["cell", "_bucket"])
            .select("cell", "seq", "update_id", "_kept", discriminant(*inputs_until(0)).alias("discriminant"),
                    discriminant(*inputs_until(-1)).alias("_before"))
            .where(~F.col("_kept") & F.col("discriminant").isNotNull()
                   & (F.col("_before").isNull() | (F.col("discriminant") != F.col("_before"))))
            .drop("_kept", "_before"))


def change_rows(updates: DataFrame, inputs: Sequence[str] = INPUTS, bucket_size: int = BUCKET) -> DataFrame:
    """Batch form of the change stream: all changes of the discriminant that ``updates`` bring about."""
    return discriminant_changes(applied_updates(updates, inputs, bucket_size=bucket_size), inputs, bucket_size)
