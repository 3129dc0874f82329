"""Symbol statistics: character counts and optimal prefix (Huffman) codes per group.

Counting runs as a Spark aggregate with map-side combining.  Only the counted
alphabet of each group (one row per distinct symbol) reaches Python, where the
greedy merge that builds an optimal code is a few lines over a heap.  Texts are coded
and decoded where they are, by column expressions over the joined code tables.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.functions.text import code_points
from orrery.session import ship_package


def symbol_counts(df: DataFrame, text_col: str, keys: Sequence[str] = ()) -> DataFrame:
    """``(*keys, symbol, occurrences)``: each code point's count across ``text_col``."""
    return (df.select(*keys, F.explode(code_points(text_col)).alias("symbol"))
            .groupBy(*keys, "symbol").agg(F.count(F.lit(1)).alias("occurrences")))


def huffman_codes(symbols: Sequence[str], weights: Sequence[int]) -> dict[str, str]:
    """An optimal binary prefix code; equal weights are broken by symbol, the lighter
    subtree takes bit 0, and a lone symbol gets the one-bit code ``0``."""
    order = sorted(range(len(symbols)), key=lambda i: (weights[i], symbols[i]))
    if not order:
        return {}
    if len(order) == 1:
        return {symbols[order[0]]: "0"}
    heap = [(int(weights[i]), rank, [symbols[i]]) for rank, i in enumerate(order)]
    heapq.heapify(heap)
    codes = {s: "" for s in symbols}
    tick = len(heap)
    while len(heap) > 1:
        w0, _, left = heapq.heappop(heap)
        w1, _, right = heapq.heappop(heap)
        for s in left:
            codes[s] = "0" + codes[s]
        for s in right:
            codes[s] = "1" + codes[s]
        heapq.heappush(heap, (w0 + w1, tick, left + right))
        tick += 1
    return codes


def huffman_cost(weights: Sequence[int]) -> int:
    """Total coded bits, sum(weight * code length), of an optimal prefix code.

    It equals the sum of all merged weights and does not depend on tie-breaking.
    """
    ws = [int(w) for w in weights if w > 0]
    if len(ws) == 1:
        return ws[0]
    heapq.heapify(ws)
    total = 0
    while len(ws) > 1:
        merged = heapq.heappop(ws) + heapq.heappop(ws)
        total += merged
        heapq.heappush(ws, merged)
    return total


def code_sizes(counts: DataFrame, key: str) -> DataFrame:
    """Per ``key``: distinct symbols, total characters and optimal coded size in bits."""
    def per_group(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({
            key: [pdf[key].iloc[0]],
            "symbols": [len(pdf)],
            "chars": [int(pdf["occurrences"].sum())],
            "total_bits": [huffman_cost(pdf["occurrences"].tolist())],
        })
    ship_package(counts.sparkSession)
    key_type = counts.schema[key].dataType.simpleString()
    return counts.groupBy(key).applyInPandas(
        per_group, f"{key} {key_type}, symbols int, chars long, total_bits long")


def code_tables(counts: DataFrame, key: str) -> DataFrame:
    """Per ``key`` and symbol: its weight, bit string and code length."""
    def per_group(pdf: pd.DataFrame) -> pd.DataFrame:
        codes = huffman_codes(pdf["symbol"].tolist(), pdf["occurrences"].tolist())
        return pd.DataFrame({
            key: pdf[key].values,
            "symbol": pdf["symbol"].values,
            "weight": pdf["occurrences"].astype("int64").values,
            "code": [codes[s] for s in pdf["symbol"]],
            "bits": [len(codes[s]) for s in pdf["symbol"]],
        })
    ship_package(counts.sparkSession)
    key_type = counts.schema[key].dataType.simpleString()
    return counts.groupBy(key).applyInPandas(
        per_group, f"{key} {key_type}, symbol string, weight long, code string, bits int")


def with_codebook(texts: DataFrame, tables: DataFrame, key: str) -> DataFrame:
    """``texts`` plus ``_book``, the code table of their ``key`` in one value; null where the key has none.

    Frequent symbols come first, so a look-up mostly ends after a few steps.  There is one book for each key, which
    Spark broadcasts while all of them are small.
    """
    entries = F.sort_array(F.collect_list(F.struct((-F.col("weight")).alias("order"), "symbol", "code")))
    books = tables.groupBy(key).agg(entries.alias("_e")).select(
        F.col(key).alias("_key"),
        F.struct(F.map_from_arrays("_e.symbol", "_e.code").alias("codes"),
                 F.map_from_arrays("_e.code", "_e.symbol").alias("symbols"),
                 F.concat(F.lit("("), F.array_join("_e.code", "|"), F.lit(")")).alias("any_code")).alias("_book"))
    return texts.join(books, F.col(key).eqNullSafe(F.col("_key")), "left").drop("_key")


def encode_texts(texts: DataFrame, tables: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``texts`` plus ``codes``, the code of each character by the table of the row's ``key``, and ``bits``, all of them
    joined.  A null text has neither; an empty text has no codes and empty bits."""
    coded = with_codebook(texts, tables, key).withColumn(
        "codes", F.when(F.col(text_col).isNotNull(),
                        F.transform(code_points(text_col), lambda c: F.col("_book.codes")[c])))
    return coded.withColumn("bits", F.array_join("codes", "")).drop("_book")


def decode_bits(coded: DataFrame, tables: DataFrame, key: str, bits_col: str = "bits") -> DataFrame:
    """``coded`` plus ``decoded``, the text that its bits stand for.

    No code begins another one, so a pattern of all codes can cut the bits in one way only.
    """
    found = F.regexp_extract_all(bits_col, F.col("_book.any_code"), F.lit(1))
    text = F.array_join(F.transform(found, lambda c: F.col("_book.symbols")[c]), "")
    return with_codebook(coded, tables, key).withColumn(
        "decoded", F.when(F.col(bits_col) == "", F.lit("")).otherwise(text)).drop("_book")
