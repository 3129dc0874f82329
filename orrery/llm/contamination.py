"""Finds passages of benchmark items in documents.

An item is cut into windows of ten consecutive words.  Documents are searched for all windows at once, word by word,
by block shifts: a table gives for every pair of neighbouring words how far it stands from the end of any window, so a
search skips the words where no window can end; pairs in no window skip nine.  Where a window may end, the pair names
a bucket of windows, and comparing whole windows decides.

Only the windows travel to the tasks.  They are dealt into blocks of about ``BLOCK_WINDOWS`` windows or ``BLOCK_BYTES``
at most, each searched in a pass of its own, so neither a task nor Spark's driver holds more than one block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.llm.words import ascii_lower
from orrery.llm.workers import prepare_workers
from orrery.session import new_run_dir
from orrery.sources.sinks import write_table
from orrery.sources.tables import read_table

WINDOW_WORDS = 10
BLOCK_WINDOWS = 100_000
BLOCK_BYTES = 16_000_000
TEXTS = 200  # documents searched at a time
SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
# ASCII digits and letters (in lower case) and all bytes of other characters form words; every other byte parts them.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text; a null text has none."""
    return text.translate(WORD_BYTES).split() if text else []


class WindowSearch:
    """Searches lists of words for windows of one length."""

    def __init__(self, length: int, windows: Iterable[tuple[bytes, list[str]]]):
        self.length = length
        self.block = min(2, length)
        self.shifts: dict[bytes, int] = {}
        self.buckets: dict[bytes, dict[bytes, list[str]]] = {}
        for window, items in windows:
            words = window.split()
            for end in range(self.block, length + 1):
                pair = b" ".join(words[end - self.block:end])
                self.shifts[pair] = min(length - end, self.shifts.get(pair, length))
            self.buckets.setdefault(pair, {})[window] = items

    def find(self, words: list[bytes]) -> Iterator[tuple[int, list[str]]]:
        """(end, items) of every window that occurs, by the number of words before its end."""
        length, block, shifts = self.length, self.block, self.shifts
        furthest = length - block + 1
        end, last = length, len(words)
        while end <= last:
            pair = words[end - 2] + b" " + words[end - 1] if block == 2 else words[end - 1]
            shift = shifts.get(pair, furthest)
            if not shift:
                items = self.buckets[pair].get(b" ".join(words[end - length:end]))
                if items is not None:
                    yield end, items
                shift = 1
            end += shift


def windows_of(items: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """(window, n_words, item) for every window of the items' texts, once for each item.

    A text with fewer words than ``length`` is one window; a null text or one without words has none.  An item
    without an id counts as one with an empty id.
    """
    letters = F.regexp_extract_all(ascii_lower("text"), F.lit(r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"), 1)
    split = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), letters.alias("_words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("_words") - length + 1, F.lit(1)))
    return (split.where(F.size("_words") > 0).select("item", "_words", F.explode(starts).alias("_at"))
            .select(F.array_join(F.slice("_words", F.col("_at"), F.lit(length)), " ").alias("window"),
                    F.least(F.size("_words"), F.lit(length)).alias("n_words"), "item").distinct())


def searches_for(rows: Iterable[tuple[str, int, str]]) -> list[WindowSearch]:
    """One search for each length among the windows (window, n_words, item)."""
    found: dict[int, dict[bytes, list[str]]] = {}
    for window, n_words, item in rows:
        found.setdefault(n_words, {}).setdefault(window.encode(), []).append(item)
    return [WindowSearch(length, windows.items()) for length, windows in sorted(found.items())]


def hits_in(words: list[bytes], searches: list[WindowSearch]) -> tuple[list[dict[str, int]], list[str]]:
    """Runs of hit words, which neither meet nor overlap, and the items whose windows occur."""
    spans, items = [], set()
    for search in searches:
        for end, named in search.find(words):
            spans.append((end - search.length, end))
            items.update(named)
    runs: list[dict[str, int]] = []
    for start, end in sorted(spans):
        if runs and start <= runs[-1]["end"]:
            runs[-1]["end"] = max(end, runs[-1]["end"])
        else:
            runs.append({"start": start, "end": end})
    return runs, sorted(items)


def _search_block(docs: DataFrame, rows: list) -> DataFrame:
    """(doc_id, text_hash, n_words, hits, items) of every document for one block of windows."""
    block = docs.sparkSession.sparkContext.broadcast(searches_for(rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS):
                part = batch.slice(start, TEXTS)
                counts, hits, items = [], [], []
                for text in part.column(2):
                    words = words_of(text.as_py())
                    runs, named = hits_in(words, block.value)
                    counts.append(len(words))
                    hits.append(runs)
                    items.append(named)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(counts, pa.int64()), pa.array(hits, pa.list_(SPAN)),
                     pa.array(items, pa.list_(pa.string()))], ["doc_id", "text_hash", "n_words", "hits", "items"])

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, text_hash long, n_words long, hits array<struct<start:int,end:int>>, "
                                 "items array<string>")


def find_benchmark_passages(docs: DataFrame, items: DataFrame, folder: str) -> DataFrame:
    """(doc_id, n_words, hits, items) for every row of ``docs``.

    ``hits`` are runs of words (start, end), in order, that windows of ``items`` (item_id, text) cover; runs may overlap
    if there are several blocks of windows.  ``items`` are the ids of the items with such windows, sorted as strings.
    A null or empty text has no words; repeated rows each get their result.  Without items nothing is hit.  The
    windows are written to ``folder``.
    """
    prepare_workers(docs.sparkSession)
    windows = write_table(windows_of(items), f"{folder}/windows")
    n, size = windows.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("window")), F.lit(0))).first()
    blocks = max(-(-n // BLOCK_WINDOWS), -(-size // BLOCK_BYTES), 1)
    dealt = windows.withColumn("_block", F.pmod(F.xxhash64("window", "item"), F.lit(blocks)))
    found, *others = [_search_block(docs, dealt.where(F.col("_block") == b).drop("_block").collect())
                      for b in range(blocks)]
    if others:
        # Documents that later blocks hit are few; equal rows among them have equal results.
        key = ["doc_id", "text_hash"]
        more = others[0]
        for other in others[1:]:
            more = more.unionByName(other)
        more = more.where(F.size("hits") > 0).select(*key, "hits", "items").distinct().groupBy(*key).agg(
            F.flatten(F.collect_list("hits")).alias("_hits"), F.flatten(F.collect_list("items")).alias("_items"))
        none = F.array()
        found = found.alias("f").join(more.alias("m"), F.expr("f.doc_id <=> m.doc_id AND f.text_hash = m.text_hash"),
                                      "left").select(
            "f.doc_id", "n_words", F.array_sort(F.concat("hits", F.coalesce("_hits", none))).alias("hits"),
            F.array_sort(F.array_distinct(F.concat("items", F.coalesce("_items", none)))).alias("items"))
    return found.select("doc_id", "n_words", "hits", "items")


def covered_words(hits: str):
    """Number of words in sorted runs (start, end) that may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("reach"))
    return F.aggregate(hits, start, lambda done, run: F.struct(
        (done["n"] + F.greatest(run["end"] - F.greatest(run["start"], done["reach"]), F.lit(0))).alias("n"),
        F.greatest(run["end"], done["reach"]).alias("reach")), lambda done: done["n"])


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document belong to benchmark passages, and a digest of the items they come from."""
    found = find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"),
                                    new_run_dir(spark, "contamination"))
    return found.select("doc_id", "n_words", covered_words("hits").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))
