"""Token counts for every context limit from one exact histogram of document lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orrery.llm.encoding import BYTE_BPE, token_counts, tokenizer_file
from orrery.session import checkpoint_dir
from orrery.sources.tables import read_table

BLOCK = 1024


def length_report(lengths: DataFrame) -> DataFrame:
    """One row per length that occurs in column ``n_tokens``, answering for a context limit of that length:

    ``documents`` of exactly that length, ``documents_longer``, ``share_within`` (the quantile at which the
    length stands), ``total_tokens`` of the corpus, and ``truncated_tokens``, what remains of them when each
    document is cut at the limit.  Null lengths are left out; an empty table gives no rows.

    Sums over all longer documents are taken in two levels, over blocks of lengths and inside each block.
    """
    checkpoint_dir(lengths.sparkSession)
    # The histogram is used twice, and counting the tokens again would take far longer than all the rest.
    counts = lengths.where("n_tokens is not null").groupBy("n_tokens").agg(F.count("*").alias("documents")).checkpoint()
    counts = counts.select("n_tokens", "documents", (F.col("n_tokens") * F.col("documents")).alias("_tokens"),
                           F.floor(F.col("n_tokens") / BLOCK).alias("_block"))
    longer = Window.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = counts.groupBy("_block").agg(F.sum("documents").alias("_d"), F.sum("_tokens").alias("_t"))
    blocks = blocks.select("_block", F.coalesce(F.sum("_d").over(longer), F.lit(0)).alias("_d"),
                           F.coalesce(F.sum("_t").over(longer), F.lit(0)).alias("_t"),
                           F.sum("_d").over(everything).alias("_documents"),
                           F.sum("_t").over(everything).alias("total_tokens"))
    inside = Window.partitionBy("_block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    over = F.coalesce(F.sum("documents").over(inside), F.lit(0)) + F.col("_d")
    tokens_over = F.coalesce(F.sum("_tokens").over(inside), F.lit(0)) + F.col("_t")
    return counts.join(blocks, "_block").select(
        "n_tokens", "documents", over.alias("documents_longer"),
        (1 - over / F.col("_documents")).alias("share_within"), "total_tokens",
        (F.col("total_tokens") - tokens_over + F.col("n_tokens") * over).alias("truncated_tokens"))


def document_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """The length report of all documents under the byte-level vocabulary."""
    return length_report(token_counts(read_table(spark, folder, "documents"), tokenizer_file(BYTE_BPE)))
