"""The jobs that run over whole tables: their columns, and values worked out plainly from the same tables."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from orrery.llm import encoding, exact_search, lengths, near_duplicates, packing, personal, quality, repeats, toxicity
from orrery.llm import vantage_search
from orrery.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in read_table(spark, folder, "documents").collect()}


def _sha(value: bytes | str) -> str:
    return hashlib.sha256(value.encode() if isinstance(value, str) else value).hexdigest()


def _types(frame) -> dict[str, str]:
    return dict(frame.dtypes)


def test_packed_sequences_can_be_rebuilt_from_the_pipelines_last_stage(spark, folder, texts):
    docs = read_table(spark, folder, "documents")
    rows = corpus_pipeline.pack_sequences(spark, docs, folder).collect()
    tokenizer = Tokenizer.from_file(encoding.tokenizer_file(encoding.WORD_BPE))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    sequences: dict[int, bytes] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert len(sequences.get(r.sequence_id, b"")) == 4 * r.offset and zlib.crc32(r.ids) == r.ids_crc32
        sequences[r.sequence_id] = sequences.get(r.sequence_id, b"") + r.ids
    assert max(map(len, sequences.values())) <= 4 * 4096
    total = sum(map(len, sequences.values())) // 4
    assert len(sequences) <= -(-total // 4096) + 1
    found: dict[int, list[int]] = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        part = sequences[r.sequence_id][4 * r.offset:4 * (r.offset + r.length)]
        assert r.start == len(found.setdefault(r.doc_id, []))
        found[r.doc_id] += np.frombuffer(part, "<u4").tolist()
    assert found == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 1] for i, t in texts.items()}
    light = packing.packed_documents(spark, folder)
    assert _types(light) == {"doc_id": "bigint", "piece": "int", "start": "bigint", "length": "bigint",
                             "ids_crc32": "bigint", "sequence_id": "bigint", "offset": "bigint"}


def test_encoding_and_lengths(spark, folder, texts):
    tokenizer = Tokenizer.from_file(encoding.tokenizer_file(encoding.BYTE_BPE))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    ids = {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in texts.items()}
    found = encoding.encoding_digests(spark, folder)
    assert _types(found) == {"doc_id": "bigint", "n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"}
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == {
        i: (len(v), _sha(",".join(map(str, v))), _sha(tokenizer.decode(v, skip_special_tokens=False)))
        for i, v in ids.items()}
    assert lengths.document_lengths(spark, folder).count() == len({len(v) for v in ids.values()})


@pytest.mark.parametrize("job, folds, fold", [(quality.quality_scores, 4, 2), (toxicity.toxicity_scores, 3, 1)])
def test_scores_keep_their_fold_and_threshold(spark, folder, texts, job, folds, fold):
    found = job(spark, folder)
    assert _types(found) == {"doc_id": "bigint", "held_out": "boolean", "score": "double", "predicted": "int"}
    rows = found.collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == fold)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7)


def test_personal_data_equals_plain_patterns(spark, folder, texts):
    def luhn(digits: str) -> bool:
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    def spans(text: str) -> list[str]:
        digits = lambda m: re.sub("[^0-9]", "", m.group())
        rules = [
            ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
            ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.group().split("."))),
            ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
            ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)]
        return [f"{kind}:{m.start()}:{m.end()}" for kind, rule, holds in rules for m in re.finditer(rule, text) if holds(m)]

    for r in personal.personal_data(spark, folder).collect():
        base = spans(texts[r.doc_id])
        assert r.base_sha256 == _sha(",".join(base)) and set(base) <= set(r.spans.split(",")) | {""}
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(
            sum(s.startswith(f"{kind}:") for s in base) for kind in ("email", "ip", "card", "phone"))


def test_repeats_and_near_duplicates(spark, folder, texts):
    seen: dict[bytes, int] = {}
    data = {i: t.encode() for i, t in texts.items()}
    for t in data.values():
        for at in range(len(t) - 399):
            key = hashlib.md5(t[at:at + 400]).digest()
            seen[key] = seen.get(key, 0) + 1
    for r in repeats.repeat_report(spark, folder).collect():
        t = data[r.doc_id]
        gone = np.zeros(len(t) + 1, np.int64)
        for at in range(len(t) - 399):
            if seen[hashlib.md5(t[at:at + 400]).digest()] > 1:
                gone[at] += 1
                gone[at + 400] -= 1
        cut = np.cumsum(gone)[:len(t)] > 0
        assert (r.n_bytes, r.n_removed) == (len(t), int(cut.sum()))
        assert r.n_spans == int((np.diff(cut.astype(int), prepend=0) == 1).sum())
        assert r.kept_sha256 == _sha(np.frombuffer(t, np.uint8)[~cut].tobytes())

    sets = {}
    for i, t in texts.items():
        words = [w for w in re.split("[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), t)) if w]
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    first = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0]
    for _ in links:
        for a, b in links:
            first[a] = first[b] = min(first[a], first[b])
    assert {tuple(r) for r in near_duplicates.near_duplicate_components(spark, folder).collect()} == {
        (i, len(s), first[i], first[i] == i) for i, s in sets.items()}


@pytest.mark.parametrize("job, every, k, kind", [(exact_search.top_vectors, 50, 5, "bigint"),
                                                 (vantage_search.similar_vectors, 20, 20, "double")])
def test_vector_jobs(spark, folder, job, every, k, kind):
    found = job(spark, folder)
    assert _types(found) == {"query_id": "bigint", "rank": "int", "vec_id": "bigint", "score": kind}
    rows = found.collect()
    vectors = {r.vec_id: np.array(r.embedding, float) for r in read_table(spark, folder, "embeddings").collect()}
    if kind == "bigint":
        vectors = {i: np.floor(256 * v) for i, v in vectors.items()}
    hits = 0
    for query in (q for q in vectors if q % every == 0):
        best = sorted((i for i in vectors if i != query), key=lambda i: (-(vectors[i] @ vectors[query]), i))[:k]
        mine = [r.vec_id for r in sorted(rows, key=lambda r: r.rank) if r.query_id == query]
        assert len(mine) == len(best) and (kind == "double" or mine == best)
        hits += len(set(mine) & set(best)) / k
    assert hits >= 0.9 * len([q for q in vectors if q % every == 0])
