"""Text quality by compression: how much better a text packs with a dictionary built
from good texts than with one built from bad texts.

Two zstandard dictionaries are trained on labelled samples.  A text is cut into blocks,
each block is compressed once with either dictionary, and the difference of the two
sums divided by the text's length is its raw score; a logistic curve fitted on the
sample turns it into a probability.  Blocks keep the dictionary relevant in long texts,
whose later parts would otherwise be packed from their own beginning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.llm.labelled import Logistic, fit_logistic, in_fold, labelled_texts
from orrery.llm.workers import prepare_workers
from orrery.sources.tables import read_table

BLOCK_BYTES = 1024
DICTIONARY_BYTES = 64 * 1024
LEVEL = 3
GOOD_FROM = 0.7


def _blocks(text: str) -> list[bytes]:
    data = text.encode("utf-8", "replace")
    return [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]


def _train(texts: list[str], size: int) -> bytes:
    """A trained dictionary, or the texts' first bytes as they are when there are too few to train on."""
    samples = [b for t in texts for b in _blocks(t)]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


@dataclass
class CompressionModel:
    """Two dictionaries and the curve that calibrates their difference."""

    good: bytes
    bad: bytes
    curve: Logistic

    def __getstate__(self):
        return {"good": self.good, "bad": self.bad, "curve": self.curve}

    @cached_property
    def _compressors(self) -> list:
        made = []
        for data in (self.good, self.bad):
            options = {"level": LEVEL, "write_checksum": False, "write_content_size": False, "write_dict_id": False}
            if data:
                words = zstandard.ZstdCompressionDict(data)
                words.precompute_compress(level=LEVEL)
                options["dict_data"] = words
            made.append(zstandard.ZstdCompressor(**options))
        return made

    def raw(self, text: str | None) -> float:
        """Bytes saved per byte by the good dictionary over the bad one; 0 for an empty text."""
        blocks = _blocks(text or "")
        if not blocks:
            return 0.0
        good, bad = (sum(len(c.compress(b)) for b in blocks) for c in self._compressors)
        return (bad - good) / sum(map(len, blocks))

    def scores(self, texts) -> list[float]:
        return self.curve([self.raw(t) for t in texts]).tolist()


def fit_compression_model(sample: list[tuple[str, int]], good_share: float | None = None) -> CompressionModel:
    """Fit on (text, label) pairs, label 1 for good text.

    ``good_share`` is the share of good texts to calibrate for (default: one half).
    """
    good, bad = ([t for t, y in sample if y == label] for label in (1, 0))
    model = CompressionModel(_train(good, DICTIONARY_BYTES), _train(bad, DICTIONARY_BYTES), Logistic(0, 0))
    model.curve = fit_logistic([model.raw(t) for t, _ in sample], [y for _, y in sample]).for_share(good_share)
    return model


def score_quality(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """(doc_id, score) for every row; a null text counts as empty, other columns are left behind."""
    prepare_workers(docs.sparkSession)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.scores(batch["text"])})

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, score double")


def quality_scores(spark: SparkSession, folder: str, per_class: int = 4000) -> DataFrame:
    """Quality of every document, learned from at most ``per_class`` labelled texts of each label.

    Documents in the held-out fold never serve as examples, so their labels measure the result.
    """
    docs = read_table(spark, folder, "documents")
    known = read_table(spark, folder, "labels").where(~in_fold("doc_id", 4, 2))
    share = known.where("quality in (0, 1)").agg(F.avg("quality")).first()[0]
    model = fit_compression_model(labelled_texts(docs, known, "quality", per_class), share)
    return score_quality(docs, model).select(
        "doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
