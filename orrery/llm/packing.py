"""Best-fit packing of tokenized documents into sequences of a fixed capacity.

Documents and gaps are kept in order of size, each size with its number of members.
Sizes are swept from the longest down: all documents of one length are matched at once
with the smallest gaps that hold them (their successors in the order), the document of
rank r taking the r-th gap, then the gaps shrink and the sweep goes on; what finds no
gap opens new sequences.  As lengths are at most the capacity, the sweep's state has a
fixed bound whatever the number of documents.  Spark counts the lengths, ranks the
documents within each length and gives every one the place that belongs to its rank.
"""

from __future__ import annotations

import bisect

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orrery.llm.encoding import WORD_BPE, map_text_batches, tokenizer_file, word_encoder
from orrery.session import checkpoint_dir, new_run_dir
from orrery.sources.sinks import write_table
from orrery.sources.tables import read_table

CAPACITY = 4096
END_ID = 1

PIECES = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """(doc_id, piece, start, length, ids): each document's tokens and ``end_id``, cut only where over ``capacity``.

    ``ids`` holds little-endian unsigned 32-bit integers.  A null or empty text gives one piece, the end id.
    """
    end = np.array([end_id], "<u4").tobytes()

    def work(ids, texts):
        encoder = word_encoder(tokenizer)
        rows = [(doc, i, i * capacity, packed[i * capacity * 4:(i + 1) * capacity * 4])
                for doc, packed in zip(ids.to_pylist(), (encoder.encode(t) + end for t in texts))
                for i in range(-(-len(packed) // (4 * capacity)))]
        doc, piece, start, data = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [pa.array(doc, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
             pa.array([len(d) // 4 for d in data], pa.int64()), pa.array(data, pa.binary())],
            ["doc_id", "piece", "start", "length", "ids"])

    return map_text_batches(docs, work, PIECES)


def best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` documents of each length, as (length, first rank, end rank, sequence, offset).

    The documents of that length with ranks from the first up to the end go to consecutive sequences
    from the given one on, each at that offset.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # size of the gap: runs of sequences, as (first, number)
    sizes: list[int] = []
    places, opened = [], 0

    def leave(size: int, first: int, number: int) -> None:
        if size and number:
            if size not in gaps:
                bisect.insort(sizes, size)
            gaps.setdefault(size, []).append((first, number))

    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            at = bisect.bisect_left(sizes, length)
            if at == len(sizes):
                new = -(-(total - rank) // (capacity // length))
                leave(capacity, opened, new)
                opened += new
                continue
            size = sizes[at]
            first, number = gaps[size].pop()
            if not gaps[size]:
                del gaps[size], sizes[at]
            taken = min(number, total - rank)
            places.append((length, rank, rank + taken, first, capacity - size))
            leave(size, first + taken, number - taken)
            leave(size - length, first, taken)
            rank += taken
    return places


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The rows of ``pieces`` with ``sequence_id`` and ``offset``: where each lies, gapless from offset 0.

    ``length`` must be from 1 to ``capacity``.  Other columns stay; columns already named like the two results
    are replaced.  The rows are checkpointed, for ranks and places must be read from the same rows.
    """
    spark = pieces.sparkSession
    checkpoint_dir(spark)
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    fixed = pieces.select(*kept, F.spark_partition_id().alias("_part"),
                          F.monotonically_increasing_id().alias("_row")).checkpoint()
    parts = fixed.groupBy("length", "_part").agg(F.count("*").alias("_n"))
    places = best_fit({r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("_n").alias("n")).collect()},
                      capacity)
    plan = spark.createDataFrame(places or [(0, 0, 0, 0, 0)],
                                 "length long, _from long, _to long, _sequence long, offset long")
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_part", "length").orderBy("_row")
    ranked = (fixed.withColumn("_rank", F.row_number().over(within) - 1).join(starts, ["length", "_part"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")))
    return (ranked.join(F.broadcast(plan), "length").where("_rank >= _from and _rank < _to")
            .select(*kept, (F.col("_sequence") + F.col("_rank") - F.col("_from")).alias("sequence_id"), "offset"))


def packed_pieces(docs: DataFrame, tokenizer: str, with_ids: bool = False) -> DataFrame:
    """Every piece of every document with its checksum and its place in a sequence.

    With ``with_ids`` the tokens come too, as little-endian unsigned 32-bit integers: the pieces of one
    ``sequence_id``, joined in order of ``offset``, are a sequence to train on.
    """
    pieces = token_pieces(docs, tokenizer).withColumn("ids_crc32", F.crc32("ids"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    if not with_ids:
        return pack(pieces.select(*columns))
    # Only numbers are ranked and placed.  Both tables are written, so Spark knows whether the places can be broadcast.
    folder = new_run_dir(docs.sparkSession, "packing")
    pieces = write_table(pieces.withColumn("_piece", F.monotonically_increasing_id()), f"{folder}/pieces")
    places = write_table(pack(pieces.select("_piece", "length")).drop("length"), f"{folder}/places")
    return pieces.join(places, "_piece").select(*columns, "sequence_id", "offset", "ids")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return packed_pieces(read_table(spark, folder, "documents"), tokenizer_file(WORD_BPE))
