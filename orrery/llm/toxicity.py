"""Toxicity by a weighted lexicon, found with one Aho-Corasick pass per text.

Texts are folded first: lower case, look-alike letters of other scripts and digits
standing for letters become plain Latin, punctuation becomes a space.  Entries are
words or beginnings of words with a log-odds weight.  The weights found in a text,
without those inside an exception phrase, are added up and divided by a slowly growing
function of its length, so that a chance hit in a very long text weighs less.
"""

from __future__ import annotations

import math
import string
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.llm.labelled import Logistic, fit_logistic, in_fold, labelled_texts
from orrery.llm.workers import prepare_workers
from orrery.sources.tables import read_table

TOXIC_FROM = 0.7
STEM_LENGTHS = range(3, 11)
STRICTNESS = (8, 11, 14, 18)  # evidence an entry may need, in units of log-likelihood
LENGTH_OFFSET = 200  # characters; keeps one hit in a very short text from outweighing everything

# Letters of other scripts that look like Latin ones, and digits and signs written for letters.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y",
    "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "ԛ": "q", "ԝ": "w",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}
_FOLD = str.maketrans({**{c: " " for c in string.punctuation + string.whitespace}, **LOOKALIKES,
                       **{chr(0xFF41 + i): chr(97 + i) for i in range(26)},
                       "​": None, "‌": None, "‍": None, "­": None, "﻿": None})


def fold(text: str | None) -> str:
    """The folded text with one space before and after it; a null text folds like an empty one."""
    return f" {(text or '').lower().translate(_FOLD)} "


@dataclass
class ToxicLexicon:
    """Weighted entries (a trailing space marks a whole word), exception phrases and the calibrating curve."""

    weights: dict[str, float]
    exceptions: set[str] = field(default_factory=set)
    curve: Logistic = Logistic(1.0, 0.0)

    def __getstate__(self):
        return {"weights": self.weights, "exceptions": self.exceptions, "curve": self.curve}

    @cached_property
    def _automaton(self):
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(f" {entry}", (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 1, None))
        found.make_automaton()
        return found

    def hits(self, folded: str) -> list[tuple[int, float]]:
        """(start, weight) of the heaviest entry at each place, leaving out places inside an exception phrase."""
        if not self.weights:
            return []
        best: dict[int, float] = {}
        spared: list[tuple[int, int]] = []
        for end, (length, weight) in self._automaton.iter(folded):
            start = end - length + 1
            if weight is None:
                spared.append((start, end))
            else:
                best[start] = max(weight, best.get(start, weight))
        spared.sort()
        found, at, until = [], 0, -1
        for start, weight in sorted(best.items()):
            while at < len(spared) and spared[at][0] <= start:
                until = max(until, spared[at][1])
                at += 1
            if start >= until:
                found.append((start, weight))
        return found

    def raw(self, text: str | None) -> float:
        folded = fold(text)
        return sum(w for _, w in self.hits(folded)) / math.sqrt(LENGTH_OFFSET + len(folded))

    def scores(self, texts) -> list[float]:
        return self.curve([self.raw(t) for t in texts]).tolist()


def _stems(folded: str) -> set[str]:
    """Every word (with a trailing space) and every beginning of a word of a folded text."""
    words = set(folded.split())
    return {f"{w} " for w in words} | {w[:n] for w in words for n in STEM_LENGTHS if len(w) >= n}


@dataclass
class _Counted:
    """Folded texts with their labels, and where their words and beginnings of words occur."""

    texts: list[tuple[str, int]]
    size: tuple[int, int]  # toxic and other texts
    inside: dict[str, list[int]]
    outside: Counter


def _count(sample: Iterable[tuple[str, int]], least_texts: int) -> _Counted:
    """Count every stem that at least ``least_texts`` toxic texts have; repeated texts count once."""
    texts = sorted({(fold(t), y) for t, y in sample})
    toxic = [i for i, (_, y) in enumerate(texts) if y == 1]
    inside: dict[str, list[int]] = defaultdict(list)
    for i in toxic:
        for stem in _stems(texts[i][0]):
            inside[stem].append(i)
    inside = {s: found for s, found in inside.items() if len(found) >= least_texts}
    outside: Counter = Counter()
    for folded, y in texts:
        if y == 0:
            outside.update(s for s in _stems(folded) if s in inside)
    return _Counted(texts, (len(toxic), max(1, len(texts) - len(toxic))), inside, outside)


def _evidence(found: int, others: int, share: float) -> float:
    """Log-likelihood ratio of an entry's own share of toxic texts against the sample's ``share``."""
    total = found + others
    return found * math.log(found / total / share) + (others * math.log(others / total / (1 - share)) if others else 0)


def _choose(counted: _Counted, exceptions: Iterable[str], toxic_share: float | None, least_texts: int,
            least_odds: float, strictness: float) -> ToxicLexicon:
    texts, size, inside, outside = counted.texts, counted.size, counted.inside, counted.outside
    odds = {s: (len(f) + 0.5) / (size[0] + 1) * (size[1] + 1) / (outside[s] + 0.5) for s, f in inside.items()}
    proof = {s: _evidence(len(inside[s]), outside[s], size[0] / sum(size)) for s, o in odds.items() if o >= least_odds}
    weights: dict[str, float] = {}
    explained: dict[str, set[int]] = defaultdict(set)
    strength = {s: len(inside[s]) * math.log(odds[s]) * (1 + len(s) / 50) for s, e in proof.items() if e >= strictness}
    for stem in sorted(strength, key=lambda s: (-strength[s], s)):
        family = explained[stem[:min(STEM_LENGTHS)]]
        missed = len(inside[stem]) - len(family.intersection(inside[stem]))
        if missed >= least_texts and proof[stem] * missed / len(inside[stem]) >= strictness:
            weights[stem] = math.log(odds[stem])
            family.update(inside[stem])
    lexicon = ToxicLexicon(weights, {" ".join(fold(p).split()) for p in exceptions} - {""})
    lexicon = ToxicLexicon(weights, lexicon.exceptions | _harmless_phrases(texts, lexicon))
    lexicon.curve = fit_logistic([lexicon.raw(t) for t, _ in texts], [y for _, y in texts]).for_share(toxic_share)
    return lexicon


def fit_lexicon(sample: Iterable[tuple[str, int]], exceptions: Iterable[str] = (), toxic_share: float | None = None,
                least_texts: int = 3, least_odds: float = 8.0, strictness: float | None = None) -> ToxicLexicon:
    """Learn entries from (text, label) pairs, label 1 for toxic.

    An entry is a word or a beginning of words that occurs in at least ``least_texts`` toxic texts and is
    ``least_odds`` times as frequent there as in the others.  The evidence that this is no chance, a log-likelihood
    ratio, must reach ``strictness``; it grows with the texts that have the entry, whatever the size of the sample.
    Without a given ``strictness``, the one is taken that does best on a quarter of the sample kept aside.
    Of entries that begin alike the strongest is taken, a longer one if they are nearly equal, and another only if
    the toxic texts that the taken ones miss are evidence enough.  Repeated texts count once.
    Two-word phrases around an entry that only harmless texts use become exceptions, beside the given ones.
    """
    sample, exceptions = list(sample), list(exceptions)
    if strictness is None:
        aside = [zlib.crc32(t.encode("utf-8", "replace")) % 4 == 0 for t, _ in sample]
        trial = [row for row, a in zip(sample, aside) if a]
        counted = _count([row for row, a in zip(sample, aside) if not a], least_texts)
        strictness = min(STRICTNESS, key=lambda s: _log_loss(
            _choose(counted, exceptions, toxic_share, least_texts, least_odds, s), trial))
        del counted
    return _choose(_count(sample, least_texts), exceptions, toxic_share, least_texts, least_odds, strictness)


def _log_loss(lexicon: ToxicLexicon, rows: list[tuple[str, int]]) -> float:
    scores = lexicon.scores([t for t, _ in rows])
    return -sum(math.log(max(1e-6, p if y == 1 else 1 - p)) for p, (_, y) in zip(scores, rows))


def _word_before(folded: str, place: int) -> str:
    """The word that ends before ``place``, or an empty text at the beginning."""
    while place and folded[place - 1] == " ":
        place -= 1
    return folded[folded.rfind(" ", 0, place) + 1:place]


def _harmless_phrases(texts: list[tuple[str, int]], lexicon: ToxicLexicon, least: int = 3) -> set[str]:
    """Phrases of an entry's word and the word before it, used by ``least`` harmless texts and no toxic one."""
    seen: tuple[Counter, Counter] = (Counter(), Counter())
    for folded, y in texts:
        seen[y].update({" ".join([_word_before(folded, s), *folded[s:s + 100].split()[:1]])
                        for s, _ in lexicon.hits(folded)})
    return {p for p, n in seen[0].items() if n >= least and not seen[1][p] and " " in p.strip()}


def score_toxicity(docs: DataFrame, lexicon: ToxicLexicon) -> DataFrame:
    """(doc_id, score) for every row; a null text counts as empty, other columns are left behind."""
    prepare_workers(docs.sparkSession)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": lexicon.scores(batch["text"])})

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, score double")


def learned_lexicon(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> ToxicLexicon:
    """A lexicon from at most ``per_class`` labelled texts of each label, outside the held-out fold."""
    known = labels.where(~in_fold("doc_id", 3, 1))
    share = known.where("toxic in (0, 1)").agg(F.avg("toxic")).first()[0]
    return fit_lexicon(labelled_texts(docs, known, "toxic", per_class), toxic_share=share)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with the fold whose labels were not used to learn the lexicon."""
    docs = read_table(spark, folder, "documents")
    lexicon = learned_lexicon(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs, lexicon).select(
        "doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, lexicon: ToxicLexicon, limit: float = TOXIC_FROM) -> DataFrame:
    """The documents that score below ``limit``, with all their columns; rows without an id are scored too."""
    prepare_workers(docs.sparkSession)
    columns = docs.columns

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        return pd.Series(lexicon.scores(texts))

    return docs.where(toxicity(F.col("text")) < limit).select(*columns)
