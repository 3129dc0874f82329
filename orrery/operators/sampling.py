"""Random draws of rows."""

from __future__ import annotations

import random
from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTITION_BITS = 33  # monotonically_increasing_id keeps the partition's number above these


def draw_with_replacement(rows: DataFrame, k: int, seed: int | None = None) -> DataFrame:
    """``k`` independent draws from ``rows``, each row with the same chance in every draw; ``draw`` numbers them from 0.

    The draws are positions among all rows.  The rows of each partition are counted, which needs no column of a Parquet
    table, and only the rows at the drawn positions are then kept, so neither sorting nor shuffling the table is needed.
    The same ``seed`` draws the same positions.  There are no draws from an empty table.
    """
    spark = rows.sparkSession
    placed = rows.withColumn("_at", F.monotonically_increasing_id())
    counts = (placed.groupBy(F.shiftright("_at", _PARTITION_BITS).alias("part")).agg(F.count(F.lit(1)).alias("n"))
              .orderBy("part").collect())
    ends = list(accumulate(r["n"] for r in counts))
    choose = random.Random(seed)
    drawn = []
    for draw in range(k if ends else 0):
        position = choose.randrange(ends[-1])
        part = bisect_right(ends, position)
        drawn.append((draw, (counts[part]["part"] << _PARTITION_BITS) + position - ends[part] + counts[part]["n"]))
    draws = spark.createDataFrame(drawn, "draw int, _at long")
    return placed.join(F.broadcast(draws), "_at").select("draw", *[F.col(f"`{c}`") for c in rows.columns])
