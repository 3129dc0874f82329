"""Encoding and decoding with public tokenizer files, by splitting texts where no token can reach across.

A pair of neighbouring bytes that occurs inside no token of the vocabulary is a certain
boundary: byte-pair merges on its two sides never meet.  A text is therefore cut there,
between letters and before spaces, each distinct fragment is encoded once, and the
results are put together.  (Between signs a cut could change how the tokenizer finds
words, so there is none.)  Most
fragments are words that recur, so nearly all of a large corpus is encoded by lookup,
and a very long text costs no more for each character than a short one.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orrery.llm.workers import prepare_workers
from orrery.sources.tables import read_table

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
WORD_END = b"\xff"
LAST_LATIN = "\u024f"
KEPT_FRAGMENTS = 300_000
# How byte-level vocabularies of this family divide a text into words before merging bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as letters from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class FragmentEncoder:
    """Encodes texts fragment by fragment and remembers the ids of up to ``KEPT_FRAGMENTS`` fragments.

    ``split`` cuts a text into fragments that the tokenizer treats independently of each other.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._known: dict[str, bytes] = {"": b""}

    def split(self, text: str) -> list[str]:
        raise NotImplementedError

    def _encode_new(self, fragments: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch(fragments, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def encode(self, text: str | None) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit integers; none for a null or empty text."""
        fragments = self.split(text or "")
        known = self._known
        new = list({f for f in fragments if f not in known})
        if len(known) + len(new) > KEPT_FRAGMENTS:
            known = self._known = {"": b""}
            new = list(set(fragments) - {""})
        known.update(zip(new, self._encode_new(new)))
        return b"".join(map(known.__getitem__, fragments))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _first_and_last_bytes(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last UTF-8 byte of each code point."""
    first = np.select([points < 0x80, points < 0x800, points < 0x10000],
                      [points, 0xC0 | points >> 6, 0xE0 | points >> 12], 0xF0 | points >> 18)
    return first, np.where(points < 0x80, points, 0x80 | points & 0x3F)


class ByteEncoder(FragmentEncoder):
    """For byte-level BPE files: cuts where the vocabulary shows that no token reaches across."""

    def __init__(self, path: str):
        super().__init__(path)
        with open(path, encoding="utf-8") as f:
            model = json.load(f)
        letters = _byte_of_letter()
        self.specials = {t["id"]: t["content"] for t in model["added_tokens"]}
        self.tokens = {i: bytes(letters[c] for c in t) for t, i in model["model"]["vocab"].items()
                       if i not in self.specials} | {i: t.encode() for i, t in self.specials.items()}
        self.joined = np.zeros((256, 256), dtype=bool)  # pairs of bytes that stand side by side in some token
        for token in self.tokens.values():
            pairs = np.frombuffer(token, dtype=np.uint8)
            self.joined[pairs[:-1], pairs[1:]] = True
        self.special_ids = {t: i for i, t in self.specials.items()}
        self._special = re.compile(f"({'|'.join(map(re.escape, self.special_ids))})")
        self._ranks = tiktoken.Encoding(os.path.basename(path), pat_str=WORD_PATTERN, special_tokens={},
                                        mergeable_ranks={t: i for i, t in self.tokens.items()
                                                         if i not in self.specials})

    def split(self, text: str) -> list[str]:
        points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        first, last = _first_and_last_bytes(points)
        letter = _letters()[points]
        certain = ~self.joined[last[:-1], first[1:]] & (letter[:-1] & letter[1:] | (points[1:] == ord(" ")))
        cuts = [0, *(np.flatnonzero(certain) + 1).tolist(), len(text)]
        return [text[a:b] for a, b in zip(cuts, cuts[1:])]

    def _encode_new(self, fragments: list[str]) -> list[bytes]:
        return list(map(self._encode_fragment, fragments))

    def _encode_fragment(self, fragment: str) -> bytes:
        """Ids of one fragment; a special token's string is that token."""
        ids = array("I")
        for part in self._special.split(fragment) if "<" in fragment else (fragment,):
            if part in self.special_ids:
                ids.append(self.special_ids[part])
            else:
                ids.extend(self._ranks.encode_ordinary(part))
        return ids.tobytes()

    def decode(self, ids: bytes) -> str:
        """The text of ids as ``encode`` returns them; bytes that form no character become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


class WordEncoder(FragmentEncoder):
    """For lower-casing BPE files with word ends, which drop white space: every word stands alone.

    Words of Latin letters are merged by rank; a word with any other letter goes through the tokenizer itself,
    which knows how to normalise it.
    """

    def __init__(self, path: str):
        super().__init__(path)
        with open(path, encoding="utf-8") as f:
            vocabulary = json.load(f)["model"]["vocab"]
        letters = _byte_of_letter()
        end = "</w>"
        # A byte that UTF-8 never uses marks the end of a word.
        ranks = {bytes(letters[c] for c in t.removesuffix(end)) + WORD_END * t.endswith(end): i
                 for t, i in vocabulary.items()}
        ranks[WORD_END] = max(ranks.values()) + 1
        self._ranks = tiktoken.Encoding(os.path.basename(path), pat_str=r"\S+", special_tokens={}, mergeable_ranks=ranks)
        self._words = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

    def split(self, text: str) -> list[str]:
        return text.replace("\n", " ").split(" ")

    def _encode_new(self, fragments: list[str]) -> list[bytes]:
        plain = [f for f in fragments if (f.isascii() or max(f) <= LAST_LATIN) and "<|" not in f]
        done = dict(zip(plain, map(self._encode_word, plain)))
        others = [f for f in fragments if f not in done]
        done.update(zip(others, super()._encode_new(others)) if others else ())
        return [done[f] for f in fragments]

    def _encode_word(self, word: str) -> bytes:
        ids = array("I")
        low = word.lower()
        for part in (low,) if low.isalpha() else self._words.findall(low):
            ids.extend(self._ranks._core_bpe.encode_single_piece(part.encode() + WORD_END))
        return ids.tobytes()


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each file and Python worker."""
    return WordEncoder(path)


@lru_cache(maxsize=2)
def byte_encoder(path: str) -> ByteEncoder:
    """One encoder for each file and Python worker."""
    return ByteEncoder(path)


def id_lists(packed: list[bytes]) -> pa.ListArray:
    """Packed ids as an Arrow column of integer lists."""
    offsets = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), "<i4")))


def map_text_batches(docs: DataFrame, work: Callable[[pa.Array, list], pa.RecordBatch], schema: str,
                     rows: int = 500) -> DataFrame:
    """Apply ``work(ids, texts)`` to slices of at most ``rows`` documents, so that results stay small."""
    prepare_workers(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                yield work(part.column(0), part.column(1).to_pylist())

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids, decoded) for every row: the token ids of the whole text and the text they decode to.

    A null text counts as empty: no ids and an empty text.  Other columns are left behind.
    """
    def work(ids, texts):
        encoder = byte_encoder(tokenizer)
        packed = [encoder.encode(t) for t in texts]
        return pa.RecordBatch.from_arrays([ids, id_lists(packed), pa.array(map(encoder.decode, packed), pa.string())],
                                          ["doc_id", "ids", "decoded"])

    return map_text_batches(docs, work, "doc_id long, ids array<int>, decoded string")


def token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, n_tokens) for every row."""
    def work(ids, texts):
        encoder = byte_encoder(tokenizer)
        return pa.RecordBatch.from_arrays([ids, pa.array([len(encoder.encode(t)) // 4 for t in texts], pa.int64())],
                                          ["doc_id", "n_tokens"])

    return map_text_batches(docs, work, "doc_id long, n_tokens long")


def encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Length and digests of every document's token ids and of the text decoded from them."""
    done = encode_and_decode(read_table(spark, folder, "documents"), tokenizer_file(BYTE_BPE))
    return done.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
