"""Near-duplicate documents: b-bit minwise signatures joined by a multi-index over Hamming distance.

A signature has ``CHUNKS`` chunks of ``WIDTH`` symbols.  If two signatures differ in fewer
than ``2 * CHUNKS`` symbols, some chunk differs in one symbol at most (pigeonhole), so
every document is filed under each of its chunks with each one symbol left out, and all
pairs below that distance meet in some bucket.  Pairs are confirmed on their full
shingle sets, unless their parity sketches already show that these differ too much.

A bucket never gives all its pairs.  First every member is compared with one member of
its bucket, which joins nearly all copies.  Only buckets in which several components remain
are searched for all near pairs between those components, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType

from orrery.llm.components import connected_components
from orrery.llm.encoding import map_text_batches
from orrery.llm.repeats import mark_named
from orrery.llm.workers import prepare_workers
from orrery.session import checkpoint_dir
from orrery.sources.tables import read_table

SHINGLE = 5
SIMILAR_PERCENT = 85
CHUNKS, WIDTH = 10, 4
SYMBOLS = CHUNKS * WIDTH
FARTHEST = 2 * CHUNKS - 1  # symbols in which signatures may differ and still surely meet
BLOCK = 1000  # members of a bucket that one comparison holds
SKETCH_BITS = 2048

SLOTS = np.uint64(63)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = np.random.default_rng(11).integers(1, 2**63, (2, SYMBOLS), dtype=np.uint64) | np.uint64(1)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; fewer words than a shingle make one, no words none.

    Words are separated by ASCII white space, and the letters A to Z count as lower case.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = _mix(total * _ODD + hashes[i:len(words) - width + 1 + i])
    return np.unique(total)


def signature(hashes: np.ndarray) -> bytes:
    """The low 16 bits of the smallest hash under each of ``SYMBOLS`` permutations."""
    least = np.full(SYMBOLS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(hashes), 8192):
        part = (hashes[start:start + 8192, None] ^ _SEEDS[0]) * _SEEDS[1]
        least = np.minimum(least, part.min(axis=0))
    return _mix(least).astype("<u2").tobytes()


def parity_sketch(hashes: np.ndarray) -> bytes:
    """One bit for each remainder modulo ``SKETCH_BITS``: whether an odd number of hashes leave it.

    A hash that only one of two sets holds flips one bit, so sketches never differ in more bits than the
    sets do in members.
    """
    counts = np.bincount((hashes % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits(counts & 1).tobytes()


def _sketch_rows(sketches: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), np.uint64).reshape(-1, SKETCH_BITS // 64)


def may_be_similar(a: np.ndarray, b: np.ndarray, sizes: np.ndarray, percent: int = SIMILAR_PERCENT) -> np.ndarray:
    """False where sets with the sketches ``a`` and ``b`` and ``sizes`` members together cannot be similar."""
    apart = np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64)
    return (100 + percent) * apart <= (100 - percent) * sizes


def document_signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_id, signature, sketch) for every row; equal ``set_id`` means equal shingle sets."""
    def work(ids, texts):
        sets = [shingles(t) for t in texts]
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(map(len, sets), pa.int64()),
             pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
             pa.array([signature(s) if len(s) else None for s in sets], pa.binary()),
             pa.array([parity_sketch(s) if len(s) else None for s in sets], pa.binary())],
            ["doc_id", "n_shingles", "set_id", "signature", "sketch"])

    return map_text_batches(docs, work, "doc_id long, n_shingles long, set_id binary, signature binary, sketch binary")


def bucket_keys(signatures: DataFrame) -> DataFrame:
    """(key, id) for every chunk of every ``signature`` with each one of its symbols left out.

    The low bits of a key (``SLOTS``) tell which symbol that is.
    """
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = np.random.default_rng(12).integers(1, 2**63, (CHUNKS, WIDTH, WIDTH), dtype=np.uint64) | np.uint64(1)
        places[:, range(WIDTH), range(WIDTH)] = 0
        names = np.arange(CHUNKS * WIDTH, dtype=np.uint64).reshape(CHUNKS, WIDTH) * _ODD
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            symbols = np.frombuffer(b"".join(batch.column(1).to_pylist()), "<u2").reshape(-1, CHUNKS, WIDTH)
            mixed = _mix((symbols.astype(np.uint64) + np.uint64(1)) * _ODD)
            keys = _mix(np.einsum("ncw,cow->nco", mixed, places) + names)
            keys = (keys & ~SLOTS) | np.arange(SYMBOLS, dtype=np.uint64).reshape(CHUNKS, WIDTH)
            yield pa.RecordBatch.from_arrays([pa.array(keys.reshape(-1).view(np.int64)),
                                              pa.array(np.repeat(ids, SYMBOLS))], ["key", "id"])

    prepare_workers(signatures.sparkSession)
    return signatures.select("id", "signature").mapInArrow(file, "key long, id long")


@F.pandas_udf(IntegerType())
def _distance(a: pd.Series, b: pd.Series) -> pd.Series:
    left, right = (np.frombuffer(b"".join(s), "<u2").reshape(-1, SYMBOLS) for s in (a, b))
    return pd.Series((left != right).sum(axis=1).astype(np.int32))


def _sketches_allow(percent: int):
    @F.pandas_udf(BooleanType())
    def allow(a: pd.Series, b: pd.Series, sizes: pd.Series) -> pd.Series:
        return pd.Series(may_be_similar(_sketch_rows(a), _sketch_rows(b), sizes.to_numpy(), percent))

    return allow


def _similar(percent: int):
    def alike(x: bytes, y: bytes) -> bool:
        both = np.concatenate([np.frombuffer(x, "V5"), np.frombuffer(y, "V5")])
        values = np.zeros((len(both), 8), np.uint8)
        values[:, :5] = both.view(np.uint8).reshape(-1, 5)
        union = len(np.unique(values.view(np.uint64)))
        return 100 * (len(both) - union) >= percent * union

    @F.pandas_udf(BooleanType())
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([alike(x, y) for x, y in zip(a, b)], dtype=bool)

    return similar


def _full_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(id, shingles) of the wanted documents, and by chance of others; no text is shuffled.

    40 bits of each hash tell a document pair's shingles apart.
    """
    def work(ids, texts):
        packed = [shingles(t).view(np.uint8).reshape(-1, 8)[:, :5].tobytes() for t in texts]
        return pa.RecordBatch.from_arrays([ids, pa.array(packed, pa.binary())], ["id", "shingles"])

    marked = mark_named(docs.select("doc_id", "text", F.xxhash64("doc_id").alias("_hash")),
                        wanted.select(F.xxhash64("id").alias("_hash")))
    return map_text_batches(marked.where("_named"), work, "id long, shingles binary").dropDuplicates(["id"])


def _confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Those of the candidate ``pairs`` (a, b) whose full shingle sets are similar."""
    for side in "ab":
        pairs = pairs.join(classes.select(F.col("id").alias(side), F.col("signature").alias(f"_{side}"),
                                          F.col("sketch").alias(f"_s{side}"),
                                          F.col("n_shingles").alias(f"_n{side}")), side)
    pairs = pairs.where(100 * F.least("_na", "_nb") >= percent * F.greatest("_na", "_nb"))
    allowed = _sketches_allow(percent)("_sa", "_sb", F.col("_na") + F.col("_nb"))
    near = pairs.where((_distance("_a", "_b") <= FARTHEST) & allowed).select("a", "b").checkpoint()
    wanted = near.select(F.col("a").alias("id")).union(near.select("b"))
    sets = _full_sets(docs, wanted).checkpoint()
    for side in "ab":
        near = near.join(sets.select(F.col("id").alias(side), F.col("shingles").alias(f"_{side}")), side)
    return near.where(_similar(percent)("_a", "_b")).select("a", "b").checkpoint()


def _near_pairs(slot: int, ids: np.ndarray, sizes: np.ndarray, parts: np.ndarray, symbols: np.ndarray,
                sketches: np.ndarray, first: np.ndarray, second: np.ndarray, percent: int) -> list[np.ndarray]:
    """Near pairs of rows ``first`` and ``second`` of one bucket that lie in different components.

    A pair that shares several buckets is given by the first of them alone.  Pairs whose sizes or
    sketches show that the sets cannot be similar are left out.
    """
    found = []
    for start in range(0, len(first), 64):
        i = first[start:start + 64]
        differ = symbols[i][:, None] != symbols[second][None]
        wrong = differ.sum(axis=3)
        chunk = (wrong <= 1).argmax(axis=2)
        symbol = np.take_along_axis(differ, chunk[:, :, None, None], 2)[:, :, 0].argmax(axis=2)
        small, large = (f(sizes[i][:, None], sizes[second][None]) for f in (np.minimum, np.maximum))
        near = ((chunk * WIDTH + symbol == slot) & (wrong.sum(axis=2) <= FARTHEST)
                & (100 * small >= percent * large) & (parts[i][:, None] != parts[second][None]))
        a, b = np.nonzero(near)
        a, b = i[a], second[b]
        similar = may_be_similar(sketches[a], sketches[b], sizes[a] + sizes[b], percent)
        found.append(np.stack([ids[a[similar]], ids[b[similar]]]))
    return found


def _pairs_between(members: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs (a, b), a < b, of near signatures that share a bucket but not a component.

    ``members`` has key, _size (the bucket's number of members), id, component, n_shingles, signature and sketch.  Large
    buckets are cut into blocks, and each pair of blocks is compared on its own, so no task holds more than two blocks of
    a bucket.
    """
    placed = members.withColumn("_blocks", F.ceil(F.col("_size") / BLOCK).cast("int"))
    placed = placed.withColumn("_block", F.pmod(F.xxhash64("id"), F.col("_blocks")).cast("int"))
    met = placed.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))).select(
        "key", F.least("_block", "_other").alias("_low"), F.greatest("_block", "_other").alias("_high"),
        "_block", "id", "n_shingles", "component", "signature", "sketch")

    def compare(held: pa.Table) -> pa.RecordBatch:
        key, low, high, block, ids, sizes, parts = (held.column(i).to_numpy() for i in range(7))
        symbols = np.frombuffer(b"".join(held.column(7).to_pylist()), "<u2").reshape(-1, CHUNKS, WIDTH)
        sketches = _sketch_rows(held.column(8).to_pylist())
        new = np.flatnonzero((key[1:] != key[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])) + 1
        found = [np.empty((2, 0), np.int64)]
        for start, end in zip([0, *new], [*new, len(key)]):
            rows = np.arange(start, end)
            if parts[start:end].min() == parts[start:end].max():
                continue
            first = rows[block[start:end] == low[start]]
            second = rows if low[start] == high[start] else rows[block[start:end] == high[start]]
            found += _near_pairs(int(key[start]) & int(SLOTS), ids, sizes, parts, symbols,
                                 sketches, first, second, percent)
        a, b = np.concatenate(found, axis=1)
        pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]) if held else table
            names = [held.column(i).to_numpy() for i in range(3)]
            ended = np.flatnonzero(np.any([n[1:] != n[:-1] for n in names], axis=0))
            if len(ended):
                yield compare(held.slice(0, ended[-1] + 1))
                held = held.slice(ended[-1] + 1)
        if held and held.num_rows:
            yield compare(held)

    buckets = ["key", "_low", "_high"]
    return met.repartition(*buckets).sortWithinPartitions(*buckets).mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row.

    Documents whose shingle sets are alike by ``percent`` (80 or more) are linked, and ``component_id`` is the
    smallest id reachable over links; the document with that id is kept.  Documents without words are linked
    with nothing.  Rows that repeat an id share its component.  A row without an id is never compared:
    its component is null and it is kept.
    """
    checkpoint_dir(docs.sparkSession)
    signed = document_signatures(docs).checkpoint()
    words = signed.where("n_shingles > 0 and doc_id is not null")
    # Equal sets become one member, and only its smallest id is compared further.
    classes = words.groupBy("set_id").agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature"),
                                          F.first("sketch").alias("sketch"),
                                          F.first("n_shingles").alias("n_shingles"))
    classes = classes.dropDuplicates(["id"]).checkpoint()
    filed = bucket_keys(classes)
    hubs = filed.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("_last")).where("a < _last")
    # Most keys have one member; only the rows of the others are kept, for both searches.
    shared = filed.join(hubs.select("key", "a"), "key").checkpoint()
    stars = shared.where("id <> a").select("a", F.col("id").alias("b")).distinct()
    links = _confirmed(stars, classes, docs, percent)
    parts = connected_components(classes, links).checkpoint()
    members = shared.select("key", "id").join(parts, "id")
    mixed = members.groupBy("key").agg(F.min("component").alias("_low"), F.max("component").alias("_high"),
                                       F.count("*").alias("_size")).where("_low < _high").select("key", "_size")
    members = members.join(mixed, "key").join(classes.drop("set_id"), "id")
    links = links.union(_confirmed(_pairs_between(members, percent), classes, docs, percent))
    # A class's members and, where an id is repeated with another text, the classes that share it.
    same = words.join(classes.select("set_id", F.col("id").alias("_first")), "set_id", "left")
    same = same.select(F.coalesce("_first", "doc_id").alias("a"), F.col("doc_id").alias("b"))
    parts = connected_components(words.select(F.col("doc_id").alias("id")), links.union(same))
    return signed.join(parts.select(F.col("id").alias("doc_id"), "component"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        (F.col("doc_id").isNull() | (F.coalesce("component", "doc_id") == F.col("doc_id"))).alias("kept"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(read_table(spark, folder, "documents"))
