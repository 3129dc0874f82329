"""Ranking: term document counts, inverted indexes, and distributed 1..n ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orrery.functions.text import space_tokens
from orrery.session import checkpoint_dir

_POS_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def rank_rows(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
              num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1..n in ``order`` without funnelling rows into one task.

    Rows are range-partitioned on the order, sorted inside each partition and
    numbered locally; a per-partition count (one row per partition) turns the
    local numbers into global ones.  The numbered rows are checkpointed, since the
    range bounds are sampled anew whenever the exchange is computed again.
    """
    spark: SparkSession = df.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
               .withColumn("_mid", F.monotonically_increasing_id()).checkpoint())
    ordered = (ordered.withColumn("_part", F.shiftright("_mid", _POS_BITS))
               .withColumn("_pos", F.col("_mid").bitwiseAND((1 << _POS_BITS) - 1)))
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"))
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, (F.col("_off") + F.col("_pos") + 1).cast("int"))
            .drop("_mid", "_part", "_pos", "_off"))


def rank_small(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """1..n rank for results whose size is bounded by a parameter (a vocabulary, k)."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def term_mentions(docs: DataFrame, terms: Sequence[str], text_col: str = "text",
                  keep: Sequence[str] = ()) -> DataFrame:
    """One row ``(term, *keep)`` per document and vocabulary term its space tokens contain.

    Each document is tokenised once and intersected with the vocabulary, so the
    scan is shared by all terms and a term counts once per document.
    """
    vocab = F.array(*[F.lit(t) for t in terms])
    return docs.select(
        F.explode(F.array_intersect(space_tokens(text_col), vocab)).alias("term"), *keep)


def term_counts(mentions: DataFrame, term_col: str = "term") -> DataFrame:
    """Documents per term over the mention pairs; terms no document mentions have no row."""
    return mentions.groupBy(term_col).agg(F.count(F.lit(1)).alias("articles"))


def with_zero_terms(counts: DataFrame, terms: Sequence[str], term_col: str = "term") -> DataFrame:
    """Counts for every vocabulary term, 0 for terms that no document mentions."""
    spark = counts.sparkSession
    vocab = spark.createDataFrame([(t,) for t in terms], f"{term_col} string")
    return (vocab.join(counts, term_col, "left")
            .select(term_col, F.coalesce("articles", F.lit(0)).cast("long").alias("articles")))


def rank_terms(counts: DataFrame, term_col: str = "term") -> DataFrame:
    """Rank terms by document count, most first, ties by term ascending."""
    return rank_small(counts, [F.col("articles").desc(), F.col(term_col).asc()])
