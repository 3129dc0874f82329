"""Personal data in texts: patterns first, then a skip-chain conditional random field.

Patterns find well-formed e-mail addresses, IP addresses, card numbers and phone
numbers.  The same data often recurs in a document in a form that no pattern accepts: a
phone number without its country code, an address spelled with "at" and "dot".  Such
candidates are variables of a random field beside the well-formed ones.  Neighbours in
the text share weak potentials, distant candidates with the same characters share
strong ones, and similar candidates, such as a phone number without its area code or an
address at another domain, share weaker ones; messages run over this loopy graph until
labels within the document agree.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.llm.workers import prepare_workers
from orrery.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # index in KINDS, start, end (code points, end exclusive)

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits begins, so later starts in a long run need no trial.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]")
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

_NUMBER = re.compile(r"(?<![0-9A-Za-z])[+(]?[0-9](?:[ ().-]{0,2}[0-9])+(?![0-9A-Za-z])")
_SPELLED = re.compile(r"[\w.%+-]{1,64}(?: ?[(\[]?\bat\b[)\]]? ?|@)[\w-]{1,64}"
                      r"(?:(?: ?[(\[]?\bdot\b[)\]]? ?|\.)[\w-]{1,64}){1,4}", re.IGNORECASE)
_AT = re.compile(r"@|\bat\b", re.IGNORECASE)
MAILBOX_LETTERS = 5  # shorter mailbox names, such as "info", do not tell people apart
_SIGNS = re.compile(r"\b(?:at|dot)\b|[^0-9a-z]", re.IGNORECASE)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Every @ with a domain behind it, extended back over the characters that a local part may have."""
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(_DOUBLED[v] for v in values[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str | None) -> list[Span]:
    """Well-formed personal data, ordered by kind and start; matches of one kind do not overlap."""
    if not text or not _HINT.search(text):
        return []
    spans = [(0, *m) for m in _emails(text)]
    spans += [(1, *m.span()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split("."))]
    for m in _CARD.finditer(text):
        digits = _digits(m.group())
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            spans.append((2, *m.span()))
    spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m.group())) <= 15]
    return spans


@dataclass(frozen=True)
class Potentials:
    """Log-potentials of the field.  Label 0 is "no personal data", label i + 1 is KINDS[i]."""

    well_formed: float = 8.0  # for the kind whose pattern accepts the candidate
    unproven: float = -3.0  # for any kind, where no pattern does
    same_characters: float = 6.0  # for equal labels of candidates written with the same characters
    similar: float = 4.0  # for equal labels of candidates that share a subscriber number or a mailbox name
    neighbours: float = 0.2  # for equal labels of candidates that follow one another
    rounds: int = 30
    tolerance: float = 1e-4


def _marginals(unary: np.ndarray, edges: np.ndarray, agree: np.ndarray, potentials: Potentials) -> np.ndarray:
    """Label probabilities of every node by loopy sum-product messages; ``agree`` is each edge's potential."""
    nodes, labels = unary.shape
    source, target = np.concatenate([edges[:, 0], edges[:, 1]]), np.concatenate([edges[:, 1], edges[:, 0]])
    back = np.roll(np.arange(len(source)), len(edges))
    gain = np.expm1(np.concatenate([agree, agree]))[:, None]
    messages = np.zeros((len(source), labels))
    belief = unary
    for _ in range(potentials.rounds):
        sent = belief[source] - messages[back]
        sent = np.exp(sent - sent.max(axis=1, keepdims=True))
        # The sum over the sender's labels when only equal labels are rewarded.
        new = np.log(sent.sum(axis=1, keepdims=True) + gain * sent)
        new -= new.max(axis=1, keepdims=True)
        change = np.abs(new - messages).max(initial=0)
        messages = (messages + new) / 2
        belief = unary.copy()
        np.add.at(belief, target, messages)
        if change < potentials.tolerance:
            break
    weight = np.exp(belief - belief.max(axis=1, keepdims=True))
    return weight / weight.sum(axis=1, keepdims=True)


def _link_keys(written: str, potentials: Potentials) -> list[tuple[str, float]]:
    """What ties a candidate to others in its document: keys, each with the potential that candidates share by it."""
    if any(c.isalpha() for c in written):
        whole = _SIGNS.sub("", written).lower()
        mailbox = _SIGNS.sub("", _AT.split(written, maxsplit=1)[0]).lower()
        return [(key, value) for key, value in ((whole, potentials.same_characters), (f"{mailbox}@", potentials.similar))
                if len(key) > (MAILBOX_LETTERS if key[-1:] == "@" else 0)]
    # Phone numbers are alike in their last ten digits, with or without a country code.
    digits = _digits(written)
    return [(digits[-n:], value) for n, value in ((10, potentials.same_characters), (7, potentials.similar))
            if len(digits) >= n]


def linked_spans(text: str, found: list[Span], potentials: Potentials = Potentials()) -> list[Span]:
    """Further personal data that the field derives from the well-formed spans ``found`` in the same text.

    Without a well-formed span every candidate keeps label 0, so nothing is searched then.
    """
    if not found:
        return []
    nodes = list(found)
    taken = sorted((s, e) for _, s, e in found)
    starts = np.array([s for s, _ in taken])
    ends = np.maximum.accumulate([e for _, e in taken])
    for pattern, wanted in ((_NUMBER, any(k for k, _, _ in found)), (_SPELLED, not all(k for k, _, _ in found))):
        for m in pattern.finditer(text) if wanted else ():
            before = np.searchsorted(starts, m.end())
            if not before or ends[before - 1] <= m.start():
                nodes.append((-1, *m.span()))
    if len(nodes) == len(found):
        return []
    nodes.sort(key=lambda n: (n[1], n[2], n[0]))
    unary = np.zeros((len(nodes), len(KINDS) + 1))
    last: dict[str, int] = {}
    edges, agree = [], []
    for i, (kind, start, end) in enumerate(nodes):
        if kind < 0:
            unary[i, 1:] = potentials.unproven
        else:
            unary[i, kind + 1] = potentials.well_formed
        if i:
            edges.append((i - 1, i))
            agree.append(potentials.neighbours)
        tied = set()
        for key, value in _link_keys(text[start:end], potentials):
            if key in last and last[key] not in tied:  # each repeat is tied to the one before it, which ties them all
                edges.append((last[key], i))
                agree.append(value)
                tied.add(last[key])
            last[key] = i
    chance = _marginals(unary, np.array(edges, dtype=np.int64).reshape(-1, 2), np.array(agree), potentials)
    return [(int(label) - 1, start, end) for (kind, start, end), label in zip(nodes, chance.argmax(axis=1))
            if kind < 0 and label]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, base, spans) for every row: well-formed spans, and all spans with those the field adds.

    Both are arrays of (kind, start, end) ordered by kind and start, counted in code points, end exclusive.
    A null text counts as empty.  Other columns are left behind.
    """
    prepare_workers(docs.sparkSession)
    span = "array<struct<kind: string, start: int, end: int>>"

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        named = lambda spans: [{"kind": KINDS[k], "start": s, "end": e} for k, s, e in spans]
        for batch in batches:
            base = [pattern_spans(t) for t in batch["text"]]
            both = [sorted({*b, *linked_spans(t, b)}) for t, b in zip(batch["text"], base)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "base": list(map(named, base)),
                                "spans": list(map(named, both))})

    return docs.select("doc_id", "text").mapInPandas(search, f"doc_id long, base {span}, spans {span}")


def redact(text: str | None) -> str | None:
    """The text with each stretch of personal data replaced by its kind in brackets, such as [EMAIL]."""
    base = pattern_spans(text)
    if not base:
        return text
    parts, end = [], 0
    for start, stop, kind in sorted((s, e, k) for k, s, e in {*base, *linked_spans(text, base)}):
        if start >= end:
            parts += [text[end:start], f"[{KINDS[kind].upper()}]"]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def redacted(docs: DataFrame) -> DataFrame:
    """The documents with personal data in ``text`` replaced; ``n_chars``, where there is one, follows the text."""
    prepare_workers(docs.sparkSession)

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(redact, na_action="ignore")

    done = docs.withColumn("text", clean(F.col("text")))
    if "n_chars" in docs.columns:
        done = done.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return done


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and digest of the well-formed spans, and all spans as text."""
    found = find_personal_data(read_table(spark, folder, "documents"))

    def written(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, KINDS), F.sha2(written("base"), 256).alias("base_sha256"),
                        written("spans").alias("spans"))
