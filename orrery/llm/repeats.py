"""Exact repeats: removing every byte covered by a long string that occurs elsewhere in the corpus.

All strings of ``length`` bytes are judged, in groups that fit a task.  The smallest hash
inside such a string marks its anchor, so equal strings have equal anchors at the same
place, and the strings of one anchor form one stretch of text.  Equal stretches are
counted and repeat as a whole.  Where different stretches share an anchor, they are
sorted by the text from the anchor on, which is the anchor's interval of a suffix array,
and the bytes before the anchor are the columns of its Burrows-Wheeler transform.
Breadth-first backward extension splits the intervals byte by byte; what an interval's
neighbours have in common grows with each step, and a string repeats once that reaches
``length``.  Intervals with a single member end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from orrery.llm.workers import prepare_workers
from orrery.session import checkpoint_dir
from orrery.sources.tables import read_table

LENGTH = 400
PASSAGE_WORDS = 51
CODE_BYTES = 4  # of a word, where passages are compared word by word
SEED_BYTES = 32
CROWD = 2000  # different stretches of one anchor that one task compares
ROWS = 20_000  # stretches held at a time while a partition is read
SIEVE_BITS = 1 << 26
SLICE_BYTES = 1 << 18  # text searched at a time; the search itself takes many times as much memory

_BYTES = np.random.default_rng(5).integers(0, 2**63, 256, dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64((1 << 31) - 1)
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def _window_anchors(hashes: np.ndarray, window: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all seeds, and for each start of a window the place of its smallest one (the first of equals).

    ``hashes`` has one value for each byte or word code; ``window`` and ``seed`` are numbers of them.
    """
    for i in range(seed.bit_length() - 1):  # a seed is a power of two
        step = 1 << i
        hashes = hashes[:-step] * (_ODD ** np.uint64(i + 1)) + (hashes[step:] ^ (hashes[step:] >> np.uint64(29)))
    hashes *= _ODD
    least = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    width, span = window - seed + 1, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[:span - width], least[width - span:])
    return hashes, (least & _PLACE).astype(np.int64)


def _stretches(texts: list[bytes], length: int, unit: int) -> tuple[np.ndarray, ...]:
    """(text, anchor hash, start in all texts together, windows, anchor place from the start) of all stretches.

    With a ``unit`` of ``CODE_BYTES``, windows only begin at whole word codes.
    """
    data = b"".join(texts)
    if len(data) < length:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    codes = np.frombuffer(data, "<u4").astype(np.uint64) * _ODD if unit > 1 else _BYTES[np.frombuffer(data, np.uint8)]
    hashes, anchors = _window_anchors(codes, length // unit, SEED_BYTES // unit)
    sizes = np.array([len(t) // unit for t in texts])
    ends = np.cumsum(sizes)
    new = np.ones(len(anchors) + 1, bool)
    new[1:-1] = anchors[1:] != anchors[:-1]
    new[ends[ends < len(anchors)]] = True
    beyond = ends - length // unit + 1  # the first start whose window does not end in the same text
    new[beyond[(beyond > ends - sizes) & (beyond < len(anchors))]] = True
    breaks = np.flatnonzero(new)
    owner = np.searchsorted(ends, breaks[:-1], side="right")
    inside = breaks[:-1] < beyond[owner]
    first, after, owner = breaks[:-1][inside], breaks[1:][inside], owner[inside]
    place = anchors[first]
    return owner, hashes[place].view(np.int64), first * unit, (after - first - 1) * unit + 1, (place - first) * unit


def word_codes(texts: list[bytes]) -> list[bytes]:
    """Each text as the hashes of its words, ``CODE_BYTES`` each; words are runs of letters, digits and non-ASCII."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    inside = _IN_WORD[data]
    first = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    if not len(first):
        return [b""] * len(texts)
    at = np.flatnonzero(inside)
    begin = np.searchsorted(at, first)
    place = at - np.repeat(first, np.diff(np.append(begin, len(at))))
    mixed = (_BYTES[data[at]] + place.astype(np.uint64)) * _ODD
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _ODD
    codes = (np.add.reduceat(mixed ^ (mixed >> np.uint64(29)), begin) >> np.uint64(32)).astype("<u4")
    ends = np.searchsorted(first, np.cumsum([1, *(len(t) + 1 for t in texts)])).tolist()
    return [codes[a:b].tobytes() for a, b in zip(ends, ends[1:])]


def _encode_words(docs: DataFrame) -> DataFrame:
    """``docs``, which has _id, _hash and text, with the word codes of each text in its place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, codes in _slices(batch, CODE_BYTES):
                part = batch.slice(first, len(codes))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(codes, pa.binary())],
                                                 ["_id", "_hash", "text"])

    return docs.select("_id", "_hash", "text").mapInArrow(run, "_id long, _hash long, text binary")


def _slices(batch: pa.RecordBatch, unit: int = 1) -> Iterator[tuple[int, list[bytes]]]:
    """The batch's last column as UTF-8 texts, in slices of about ``SLICE_BYTES``; a null counts as empty.

    With a ``unit`` of ``CODE_BYTES``, the texts come as word codes.
    """
    column = batch.column(batch.num_columns - 1).cast(pa.binary())
    start, size, held = 0, 0, []
    for i, value in enumerate(column):
        held.append(value.as_py() or b"")
        size += len(held[-1])
        if size >= SLICE_BYTES or i == len(column) - 1:
            yield start, held if unit == 1 else word_codes(held)
            start, size, held = i + 1, 0, []


def _find_stretches(docs: DataFrame, length: int, unit: int, sieve: np.ndarray) -> DataFrame:
    """(_id, _hash, anchor, stretch, starts, windows, place): one row for each different stretch of a document.

    Stretches whose anchor the ``sieve`` (see ``_anchor_sieve``) does not hold are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in _slices(batch, unit):
                found = _stretches(texts, length, unit)
                bit = found[1] & (SIEVE_BITS - 1)
                held = (sieve[bit >> 3] >> (bit & 7)) & 1 == 1
                owner, seed, start, windows, place = (x[held] for x in found)
                data = b"".join(texts)
                whole = np.fromiter((xxhash.xxh3_64_intdigest(data[a:a + n + length - 1], p) for a, n, p in
                                     zip(start.tolist(), windows.tolist(), place.tolist())), np.uint64, len(start))
                whole = whole.view(np.int64)
                start = start - np.cumsum([0, *map(len, texts)])[owner]
                order = np.lexsort((whole, seed, owner))
                owner, seed, whole, start, windows, place = (x[order] for x in (owner, seed, whole, start, windows,
                                                                                place))
                new = np.ones(len(owner), bool)
                new[1:] = (owner[1:] != owner[:-1]) | (seed[1:] != seed[:-1]) | (whole[1:] != whole[:-1])
                at = np.flatnonzero(new)
                ends = np.append(at, len(owner))[1:]
                keys = [batch.column(i).take(pa.array(first + owner[at])) for i in (0, 1)]
                sizes = ends - at
                offsets = np.concatenate([[0], np.cumsum(sizes)])
                chosen = np.repeat(at - offsets[:-1], sizes) + np.arange(offsets[-1])
                starts = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(start[chosen], pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [*keys, pa.array(seed[at]), pa.array(whole[at]), starts, pa.array(windows[at], pa.int32()),
                     pa.array(place[at], pa.int32())],
                    ["_id", "_hash", "anchor", "stretch", "starts", "windows", "place"])

    return docs.select("_id", "_hash", "text").mapInArrow(
        run, "_id long, _hash long, anchor long, stretch long, starts array<int>, windows int, place int")


def _bitmaps(rows: DataFrame, name: str) -> DataFrame:
    """(_part, _bits): a bitmap of fixed size that holds every value of the column ``name``, and by chance others."""
    bit = F.col(name).bitwiseAND(F.lit(SIEVE_BITS - 1))
    return rows.groupBy(F.shiftright(bit, 15).alias("_part")).agg(
        F.bitmap_construct_agg(bit.bitwiseAND(F.lit((1 << 15) - 1))).alias("_bits"))


def mark_named(docs: DataFrame, named: DataFrame) -> DataFrame:
    """``docs`` with ``_named``: true for every text that ``named`` names, and by chance for others.

    Only a bitmap of the hashes is sent around, so the other texts need not be shuffled.
    """
    part = F.shiftright(F.col("_hash").bitwiseAND(F.lit(SIEVE_BITS - 1)), 15).alias("_part")
    byte = "conv(hex(substring(_bits, cast((_hash & 32767) div 8 as int) + 1, 1)), 16, 10)"
    held = F.expr(f"coalesce(getbit(cast({byte} as int), cast(_hash & 7 as int)) = 1, false)")
    joined = docs.select("*", part).join(F.broadcast(_bitmaps(named, "_hash")), "_part", "left")
    return joined.select(*docs.columns, held.alias("_named"))


def _anchor_sieve(docs: DataFrame, length: int, unit: int) -> np.ndarray:
    """A bitmap of fixed size that holds every anchor found twice or more, and by chance some others.

    Equal strings have equal anchors, so a stretch whose anchor is missing repeats nowhere.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in _slices(batch, unit):
                anchors, counts = np.unique(_stretches(texts, length, unit)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(counts)], ["anchor", "n"])

    anchors = docs.select("_id", "text").mapInArrow(run, "anchor long, n long")
    several = anchors.groupBy("anchor").agg(F.sum("n").alias("_n")).where("_n > 1")
    sieve = np.zeros((SIEVE_BITS >> 15, 1 << 12), np.uint8)
    for row in _bitmaps(several, "anchor").collect():
        sieve[row["_part"]] = np.frombuffer(row["_bits"], np.uint8)
    return sieve.ravel()


def repeated_windows(group: np.ndarray, before: list[bytes], behind: list[bytes], length: int) -> np.ndarray:
    """For texts that share an anchor within each ``group``: which strings around the anchor occur twice.

    ``before`` is the text up to the anchor and ``behind`` the text from it on, both as UTF-8.  Entry (i, e) of the result is
    true if the string of ``length`` bytes that begins e bytes before text i's anchor is also in another text.
    """
    count, reach = len(group), np.array([len(b) for b in before])
    flags = np.zeros((count, reach.max(initial=0) + 1), bool)
    right = np.frombuffer(b"".join(b[:length].ljust(length, b"\xff") for b in behind), np.uint8).reshape(count, length)
    left = np.frombuffer(b"".join(b[::-1].ljust(flags.shape[1], b"\xff") for b in before), np.uint8)
    left = left.reshape(count, flags.shape[1])
    # The interval of each anchor, in suffix order, and the common prefix of neighbours.
    dense = np.unique(group, return_inverse=True)[1]
    named = np.concatenate([dense.astype(">u4").view(np.uint8).reshape(count, 4), right], axis=1)
    order = np.argsort(np.ascontiguousarray(named).view(f"S{length + 4}").ravel(), kind="stable")
    order = order[np.argsort(dense[order], kind="stable")]
    unlike = right[order[1:]] != right[order[:-1]]
    common = np.where(unlike.any(axis=1), unlike.argmax(axis=1), length).astype(np.int16)
    levels = [common]  # levels[j][i] is the least of 2 ** j neighbours from i on
    while len(levels[-1]) > (1 << (len(levels) - 1)):
        step = 1 << (len(levels) - 1)
        levels.append(np.minimum(levels[-1][:-step], levels[-1][step:]))
    spans = np.zeros(count + 1, np.int64)
    spans[1:] = np.floor(np.log2(np.arange(1, count + 1)))

    rank, interval = np.arange(count), dense[order]
    for extent in range(flags.shape[1]):
        if extent:
            live = reach[order[rank]] >= extent
            rank, interval = rank[live], interval[live]
            split = interval * 256 + left[order[rank], extent - 1]
            moved = np.argsort(split, kind="stable")
            rank, split = rank[moved], split[moved]
            interval = np.cumsum(np.concatenate([[0], split[1:] != split[:-1]])) if len(split) else split
        together = interval[1:] == interval[:-1]
        kept = np.zeros(len(rank), bool)
        kept[1:] |= together
        kept[:-1] |= together
        if not kept.any():
            break
        low, high = rank[:-1][together], rank[1:][together]
        level = spans[high - low]
        shared = np.zeros(len(low), np.int16)
        for j in np.unique(level):
            at = level == j
            shared[at] = np.minimum(levels[j][low[at]], levels[j][high[at] - (1 << j)])
        found = shared >= length - extent
        flags[order[low[found]], extent] = True
        flags[order[high[found]], extent] = True
        rank, interval = rank[kept], interval[kept]
    # A text that ends early holds only the strings that begin far enough before its anchor.
    return flags & (np.arange(flags.shape[1]) + np.array([len(b) for b in behind])[:, None] >= length)


_FOUND = "_id long, _hash long, _from int, _to int"


def _found_rows(ids: list, hashes: list, anchors: np.ndarray, flags: np.ndarray) -> pa.RecordBatch:
    """Runs of true flags as stretches of window starts; flag (i, e) stands for the start ``anchors[i] - e``."""
    padded = np.zeros((flags.shape[0], flags.shape[1] + 2), np.int8)
    padded[:, 1:-1] = flags
    change = np.diff(padded, axis=1)
    row, first = np.nonzero(change == 1)
    last = np.nonzero(change == -1)[1] - 1
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()).take(pa.array(row)), pa.array(hashes, pa.int64()).take(pa.array(row)),
         pa.array(anchors[row] - last, pa.int32()), pa.array(anchors[row] - first, pa.int32())],
        ["_id", "_hash", "_from", "_to"])


def _extend(stretches: DataFrame, length: int) -> DataFrame:
    """Repeated windows of different stretches that share an anchor, by backward extension."""
    def work(rows: list[tuple]) -> pa.RecordBatch:
        ids, hashes, group, start, place, data = zip(*rows)
        flags = repeated_windows(np.array(group), [d[:p] for d, p in zip(data, place)],
                                 [d[p:] for d, p in zip(data, place)], length)
        return _found_rows(ids, hashes, np.array(start) + np.array(place), flags)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if len(held) >= ROWS and row[2] != held[-1][2]:
                    yield work(held)
                    held = []
                held.append(row)
        if held:
            yield work(held)

    return (stretches.select("_id", "_hash", "anchor", "start", "place", "data")
            .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, _FOUND))


def _count_windows(stretches: DataFrame, length: int, unit: int) -> DataFrame:
    """The same for anchors with very many stretches: every window is counted by itself, on all tasks."""
    window = F.explode(F.sequence(F.lit(0), F.col("windows") - 1, F.lit(unit)))
    each = stretches.select("_id", "_hash", "start", "data", window.alias("_at")).select(
        "_id", "_hash", (F.col("start") + F.col("_at")).alias("_from"),
        F.expr(f"xxhash64(substring(data, _at + 1, {length}))").alias("_window"),
        F.expr(f"hash(substring(data, _at + 1, {length}))").alias("_check"))
    several = each.groupBy("_window", "_check").agg(F.count("*").alias("_n")).where("_n > 1")
    return each.join(several, ["_window", "_check"]).select("_id", "_hash", "_from", F.col("_from").alias("_to"))


def _cut_stretches(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``wanted`` with the bytes of each stretch as ``data``; every document is read once for all of its stretches."""
    parts = wanted.groupBy("_id", "_hash").agg(F.collect_list(F.struct(
        "anchor", "start", "windows", "place", "crowded")).alias("_parts")).checkpoint()
    rows = mark_named(docs, parts).where("_named").join(parts, ["_id", "_hash"]).select(
        "_id", "_hash", F.col("text").cast("binary").alias("_bytes"), F.explode("_parts").alias("_part"))
    return rows.select("_id", "_hash", "_part.*", F.expr(
        f"substring(_bytes, _part.start + 1, _part.windows + {length - 1})").alias("data"))


def repeated_spans(docs: DataFrame, length: int = LENGTH, unit: int = 1) -> DataFrame:
    """(_id, _hash, spans) for documents with repeats; ``docs`` has _id, _hash (which name a text) and text.

    ``spans`` are the starts of repeated strings, as an array of (first, last).  With a ``unit`` of ``CODE_BYTES``, the
    word codes of the texts are searched instead.
    """
    checkpoint_dir(docs.sparkSession)
    prepare_workers(docs.sparkSession)
    # Most stretches have an anchor of their own and cannot repeat; they are not even written.
    found = _find_stretches(docs, length, unit, _anchor_sieve(docs, length, unit)).checkpoint()
    equal = found.groupBy("anchor", "stretch").agg(
        F.sum(F.size("starts")).alias("_n"),
        F.min(F.struct("_id", "_hash", F.element_at("starts", 1).alias("start"), "windows", "place")).alias("_one"))
    equal = equal.checkpoint()
    whole = found.join(equal.where("_n > 1").select("anchor", "stretch"), ["anchor", "stretch"]).select(
        "_id", "_hash", F.explode("starts").alias("_from"), "windows")
    whole = whole.select("_id", "_hash", "_from", (F.col("_from") + F.col("windows") - 1).alias("_to"))
    several = equal.groupBy("anchor").agg(F.count("*").alias("_kinds")).where("_kinds > 1")
    mixed = equal.join(several, "anchor").select("anchor", "_one.*", (F.col("_kinds") > CROWD).alias("crowded"))
    cut = _cut_stretches(docs if unit == 1 else _encode_words(docs), mixed, length).checkpoint()
    found = whole.union(_extend(cut.where("not crowded"), length)).union(_count_windows(cut.where("crowded"), length, unit))
    return found.groupBy("_id", "_hash").agg(F.collect_list(F.struct("_from", "_to")).alias("spans"))


def _joined(spans: list[tuple[int, int]]) -> list[list[int]]:
    """Sorted (first, last) spans, with those that follow each other without a gap made one."""
    joined: list[list[int]] = []
    for first, last in spans:
        if joined and first <= joined[-1][1] + 1:
            joined[-1][1] = max(joined[-1][1], last)
        else:
            joined.append([first, last])
    return joined


def _is_passage(text: bytes, start: int, end: int, least_words: int) -> bool:
    """Whether ``text[start:end]`` has ``LENGTH`` bytes or ``least_words`` words, not counting words it cuts through."""
    if end - start >= LENGTH:
        return True
    inner = [text[i - 1:i + 1] for i in (start, end) if 0 < i < len(text)]
    broken = sum(all(b >= 128 or chr(b).isalnum() for b in pair) for pair in inner)
    return len(text[start:end].split()) - broken >= least_words


def _runs(spans: list[tuple[int, int]], length: int) -> list[list[int]]:
    """The maximal (start, end) covered by the strings of ``length`` bytes that begin in the sorted ``spans``."""
    runs: list[list[int]] = []
    for start, last in spans:
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], last + length)
        else:
            runs.append([start, last + length])
    return runs


def without_repeats(docs: DataFrame, length: int = LENGTH, whole_characters: bool = False,
                    least_words: int = 0) -> DataFrame:
    """All rows with two more columns: ``kept``, the text's UTF-8 bytes that no repeat covers, and ``removed``.

    A byte is covered if it lies in a string of ``length`` bytes that also starts anywhere else, in the same
    document or another; overlapping occurrences count, and all are judged on the given texts, so every
    occurrence goes.  ``removed`` lists the maximal removed runs as (start, end) in bytes, end exclusive.
    A null text counts as empty.  Columns already named like the two are replaced.  With ``whole_characters``,
    ``kept`` also lacks what is left of a character that a cut goes through.  With ``least_words``, a repeated
    passage, which is a run of repeated strings that begin byte after byte, is only removed if it has that many
    words or ``LENGTH`` bytes.
    """
    rest = [c for c in docs.columns if c not in ("text", "kept", "removed")]
    keyed = docs.select(F.struct(*rest).alias("_rest"), *_text_key(), "text")
    spans = repeated_spans(keyed.select("_id", "_hash", "text"), length).checkpoint()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in _slices(batch):
                kept, removed = [], []
                for text, found in zip(texts, batch.column(1).slice(first, len(texts)).to_pylist()):
                    spans = sorted((s["_from"], s["_to"]) for s in found or ())
                    if least_words:
                        spans = [(a, b) for a, b in _joined(spans) if _is_passage(text, a, b + length, least_words)]
                    runs = _runs(spans, length)
                    edges = [0, *(e for r in runs for e in r), len(text)]
                    left = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                    kept.append(left.decode("utf-8", "ignore").encode() if whole_characters and runs else left)
                    removed.append([{"start": a, "end": b} for a, b in runs])
                part = batch.slice(first, len(texts))
                kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(kept, pa.binary()),
                                                  pa.array(removed, kind)], ["_rest", "text", "kept", "removed"])

    marked = mark_named(keyed, spans)
    joined = marked.where("_named").join(spans, ["_id", "_hash"], "left").unionByName(marked.where("not _named"), True)
    joined = joined.select("_rest", "spans", "text")
    schema = joined.select("_rest", "text").schema.add("kept", "binary").add(
        "removed", ArrayType(StructType().add("start", "integer").add("end", "integer")))
    done = joined.mapInArrow(run, schema)
    return done.select("_rest.*", "text", "kept", "removed")


def _text_key() -> list[Column]:
    """What names a text in the searches: ids can be missing or repeated."""
    return [F.coalesce("doc_id", F.lit(0)).alias("_id"), F.xxhash64("doc_id", "text").alias("_hash")]


def repeated_passages(docs: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """(_id, _hash, n_passages, n_passage_words) for documents with passages of ``words`` words that occur elsewhere.

    ``docs`` has _id, _hash (which name a text) and text.  Only the words count, not what stands between them.
    Overlapping passages are one, and its words count once.
    """
    length = words * CODE_BYTES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = []
            for found in batch.column(2).to_pylist():
                # The bytes beside a passage can be equal by chance, so spans are narrowed to whole words.
                spans = sorted((-(-s["_from"] // CODE_BYTES), s["_to"] // CODE_BYTES) for s in found)
                runs = _runs([(a, b) for a, b in spans if a <= b], words)
                sizes.append((len(runs), sum(b - a for a, b in runs)))
            columns = np.array(sizes, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *(pa.array(c) for c in columns)],
                                             ["_id", "_hash", "n_passages", "n_passage_words"])

    return repeated_spans(docs, length, CODE_BYTES).mapInArrow(
        count, "_id long, _hash long, n_passages long, n_passage_words long")


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how much of it repeats elsewhere and a digest of what remains.

    Only strings of ``LENGTH`` bytes are removed.  The last two columns count repeated passages of ``PASSAGE_WORDS``
    words or more, which can be shorter, and their words.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    report = without_repeats(docs).select(
        *_text_key(), "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        size.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
    passages = repeated_passages(docs.select(*_text_key(), "text"))
    return report.join(passages, ["_id", "_hash"], "left").drop("_id", "_hash").fillna(
        0, ["n_passages", "n_passage_words"])


def deduplicated(docs: DataFrame, length: int = LENGTH, least_words: int = 0) -> DataFrame:
    """The documents with repeats cut out of ``text``; ``n_chars``, where there is one, follows the text.

    Where a cut falls inside a character, the rest of that character goes too.  A null text stays null, and a
    document of which nothing is left keeps its row with an empty text.  ``least_words`` is that of ``without_repeats``.
    """
    rest = F.struct(*[c for c in docs.columns if c != "text"]).alias("_row")  # may have columns named like the new ones
    done = without_repeats(docs.select(rest, "doc_id", "text"), length, whole_characters=True, least_words=least_words)
    text = F.when(F.col("text").isNotNull(), F.col("kept").cast("string"))
    columns = {c: F.col("_row")[c] for c in docs.columns} | {"text": text}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return done.select(*[column.alias(name) for name, column in columns.items()])
