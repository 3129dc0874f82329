"""Scans over ordered data: bracket nesting inside texts and prefix maxima over rows.

Both are associative reductions.  Bracket nesting runs per text in one pass.
Prefix maxima over rows use a two-level plan (per-bucket maxima, a scan over the
small bucket table, then a window inside each bucket) so that one very long
series spreads across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orrery.functions.text import code_points


def bracket_balance(text, open_char: str = "(", close_char: str = ")") -> Column:
    """Struct ``(brackets, unmatched_open, unmatched_close)`` of ``text``.

    Other characters are dropped first; the fold keeps the open depth and the
    closes that found no open bracket, which is exactly how a stack would pair them.
    """
    t = F.col(text) if isinstance(text, str) else text
    kept = F.regexp_replace(t, "[^" + "\\" + open_char + "\\" + close_char + "]", "")
    init = F.struct(F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("closes"))

    def step(acc, ch):
        opening = ch == F.lit(open_char)
        return F.struct(
            F.when(opening, acc["depth"] + 1)
             .when(acc["depth"] > 0, acc["depth"] - 1)
             .otherwise(acc["depth"]).alias("depth"),
            F.when(~opening & (acc["depth"] == 0), acc["closes"] + 1)
             .otherwise(acc["closes"]).alias("closes"))

    folded = F.aggregate(code_points(kept), init, step)
    return F.struct(F.length(kept).cast("long").alias("brackets"),
                    folded["depth"].alias("unmatched_open"),
                    folded["closes"].alias("unmatched_close"))


def prefix_max(df: DataFrame, keys: Sequence[str], order_col: str, value_col: str,
               out_col: str, exclusive: bool = False, bucket_size: int = 1 << 16,
               drop_copies: bool = False) -> DataFrame:
    """Running maximum of ``value_col`` per ``keys`` in ``order_col`` order (nulls skipped).

    ``exclusive`` takes the maximum over strictly earlier rows; ``drop_copies``
    keeps one row per (keys, order value).  Rows are hash-partitioned once on
    (keys, bucket), where a bucket holds ``bucket_size`` consecutive order
    values; the copy removal, the per-bucket maxima and the final window all
    reuse that partitioning.  Only the small table of bucket maxima is scanned
    per key, and its carry joins back to seed each bucket's window, so no task
    ever holds more than one bucket of one key.
    """
    keys = list(keys)
    b = F.floor(F.col(order_col) / F.lit(bucket_size)).cast("long")
    rows = df.withColumn("_bucket", b).repartition(*keys, "_bucket")
    if drop_copies:
        rows = rows.dropDuplicates([*keys, "_bucket", order_col])
    bucket_max = rows.groupBy(*keys, "_bucket").agg(F.max(value_col).alias("_bmax"))
    carry = bucket_max.select(
        *keys, "_bucket",
        F.max("_bmax").over(Window.partitionBy(*keys).orderBy("_bucket")
                            .rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    within = Window.partitionBy(*keys, "_bucket").orderBy(order_col)
    frame = (within.rowsBetween(Window.unboundedPreceding, -1) if exclusive
             else within.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    joined = rows.join(carry, [*keys, "_bucket"], "left")
    running = F.max(value_col).over(frame)
    return (joined.withColumn(out_col, F.greatest(F.col("_carry"), running))
            .drop("_bucket", "_carry"))
