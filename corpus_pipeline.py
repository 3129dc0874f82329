"""From raw documents to packed training sequences.

Each stage takes what the one before it kept: toxic documents are dropped, one document
of each group of near duplicates stays, passages that repeat across documents are cut
out, personal data is replaced by its kind, and the remaining texts are packed into
sequences of 4,096 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.llm.encoding import WORD_BPE, tokenizer_file
from orrery.llm.near_duplicates import near_duplicates
from orrery.llm.packing import packed_pieces
from orrery.llm.personal import redacted
from orrery.llm.repeats import deduplicated
from orrery.llm.toxicity import learned_lexicon, without_toxic
from orrery.session import new_run_dir
from orrery.sources.sinks import write_table
from orrery.sources.tables import read_table

ROW = "_pipeline_row"
SIMILAR_PERCENT = 80  # shingles that near duplicates share at least
PASSAGE_WORDS = 51  # with the spaces between them, so many words have twice as many bytes less one at least


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a lexicon learned from the labelled documents in ``sf_dir`` does not reject.

    Each gets a number of its own in ``ROW``, which the next stage reads back: ids can be missing or repeated.
    """
    lexicon = learned_lexicon(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return without_toxic(docs, lexicon).withColumn(ROW, F.monotonically_increasing_id())


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group, that with the smallest id; documents without words all stay.

    Rows are told apart by ``ROW``, so repeated rows and rows without an id are compared like all others.  The
    dropped rows are written first, so that Spark knows their size and shuffles the texts only if they are many.
    """
    folder = new_run_dir(spark, "near_duplicates")
    if ROW not in docs.columns:
        docs = write_table(docs.withColumn(ROW, F.monotonically_increasing_id()), f"{folder}/numbered")
    found = near_duplicates(docs.select(F.col(ROW).alias("doc_id"), "text"), SIMILAR_PERCENT)
    groups = write_table(found.select(F.col("doc_id").alias(ROW), "component_id"), f"{folder}/groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW].alias(ROW)
    kept = groups.join(docs.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(first)
    dropped = write_table(groups.select(ROW).join(kept, ROW, "left_anti"), f"{folder}/dropped")
    return docs.join(dropped, ROW, "left_anti").drop(ROW)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of over 50 words, or of 400 bytes or more, that also occur elsewhere."""
    return deduplicated(docs, length=2 * PASSAGE_WORDS - 1, least_words=PASSAGE_WORDS)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return redacted(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document with its tokens and its place in a sequence."""
    return packed_pieces(docs, tokenizer_file(WORD_BPE), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written as Parquet and read by the next."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
