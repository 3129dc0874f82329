"""Operators on single texts: classifiers, tokenizer encoding, packing and personal data."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orrery.llm import personal
from orrery.llm.encoding import (BYTE_BPE, WORD_BPE, byte_encoder, encode_and_decode, tokenizer_file, word_encoder)
from orrery.llm.labelled import labelled_texts
from orrery.llm.lengths import length_report
from orrery.llm.packing import CAPACITY, best_fit, pack, token_pieces
from orrery.llm.personal import find_personal_data, linked_spans, pattern_spans, redact, redacted
from orrery.llm.quality import fit_compression_model, score_quality
from orrery.llm.toxicity import fit_lexicon, score_toxicity, without_toxic

DOCS = "doc_id long, text string, score string, length int"  # two names that operators use themselves
ODD = [(1, None, "x", 1), (2, "", "x", 2), (3, "word " * 30_000, "x", 3), (4, "same", "x", 4), (4, "same", "x", 4),
       (None, "no id", None, None)]
PIECES = ["a", "b ", " 's", "'re", "  ", "\n", "\t!.", "09", "é", "ê", "ß", "Ж", "中", "😀", " ", "​", "́",
          "<|endoftext|>", "İ", "Σ"]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


@pytest.mark.parametrize("name,encoder", [(BYTE_BPE, byte_encoder), (WORD_BPE, word_encoder)])
def test_encoding_equals_the_tokenizer(name, encoder):
    path, draw = tokenizer_file(name), random.Random(4)
    texts = ["".join(draw.choices(PIECES, k=draw.randint(0, 40))) for _ in range(3000)]
    for text, right in zip(texts, Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(encoder(path).encode(text), "<u4").tolist() == right.ids, repr(text)


def test_decoding_gives_the_text_back(odd):
    rows = encode_and_decode(odd, tokenizer_file(BYTE_BPE)).collect()
    assert sorted((r.decoded for r in rows)) == sorted(t or "" for _, t, _, _ in ODD)
    assert {len(r.ids) for r in rows if r.doc_id in (1, 2)} == {0}


def test_length_report_answers_every_limit(spark):
    lengths = [0, 3, 3, 5, 1030, 2500, 2500]
    got = length_report(spark.createDataFrame([(n,) for n in [*lengths, None]], "n_tokens long")).collect()
    assert {r.n_tokens: (r.documents, r.documents_longer, r.truncated_tokens, r.total_tokens) for r in got} == {
        n: (lengths.count(n), sum(x > n for x in lengths), sum(min(x, n) for x in lengths), sum(lengths))
        for n in lengths}
    assert length_report(spark.createDataFrame([], "n_tokens long")).count() == 0


def test_packing_is_gapless_and_tight(spark, odd):
    pieces = token_pieces(odd, tokenizer_file(WORD_BPE))
    assert pieces.where("doc_id in (1, 2) and length = 1").count() == 2
    more = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit(0).alias("piece"),
                                    F.lit(0).cast("long").alias("start"), (F.col("id") * 7 % 1999 + 1).alias("length"))
    rows = pack(pieces.drop("ids").unionByName(more)).collect()
    assert len(rows) == pieces.count() + 3000
    held: dict[int, list] = {}
    for r in rows:
        held.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in held.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= CAPACITY
    assert len(held) <= 1.02 * sum(r.length for r in rows) / CAPACITY + 1
    assert best_fit({}) == [] and pack(more.limit(0)).count() == 0


def test_personal_data_patterns_and_linked_forms(odd):
    # Contact data invented for this test.
    text = "Call +1 (262) 555-0152 or 262-555-0152; mail jo.doe@mail.example.com or jo.doe at mail dot example dot com."
    base = pattern_spans(text)
    assert [text[s:e] for _, s, e in base] == ["jo.doe@mail.example.com", "+1 (262) 555-0152"]
    assert {text[s:e] for _, s, e in linked_spans(text, base)} == {
        "262-555-0152", "jo.doe at mail dot example dot com"}
    assert redact(text) == "Call [PHONE] or [PHONE]; mail [EMAIL] or [EMAIL]."
    assert pattern_spans("999.1.1.1 1.2.3.4 4111111111111112, 4111-1111-1111-1111") == [(1, 10, 17), (2, 36, 55)]
    assert find_personal_data(odd).where("size(spans) = 0").count() == len(ODD)
    assert sorted(map(str, redacted(odd).collect())) == sorted(map(str, odd.collect()))


def test_similar_candidates_take_the_label_of_well_formed_ones():
    # Contact data invented for this test.
    text = ("Call +1 262 555 0152, in the city 555-0152, not 555-0153. Mail jo.doe@mail.example.com, "
            "later jo.doe at example dot org; info at example dot net is a shop.")
    assert {text[s:e] for _, s, e in linked_spans(text, pattern_spans(text))} == {
        "555-0152", "jo.doe at example dot org"}


def test_texts_are_cut_where_no_token_reaches_across():
    encoder = byte_encoder(tokenizer_file(BYTE_BPE))
    inside = {pair for token in encoder.tokens.values() for pair in zip(token, token[1:])}
    for text in ("a plain text", "fooQZbarjQx", "\u4e2d\u6587" * 50, "".join(PIECES)):
        parts = encoder.split(text)
        assert "".join(parts) == text
        assert all((a.encode()[-1], b.encode()[0]) not in inside for a, b in zip(parts, parts[1:]))
    assert len(encoder.split("fooQZbarjQx")) > 1


def test_toxicity_finds_entries_in_disguise_and_spares_exceptions(spark, odd):
    # Insults and harmless sentences invented for this test.
    sample = [(f"a quiet blorkhead by the river on day {i}", 1) for i in range(40)]
    sample += [(f"a quiet walk by the river on day {i}", 0) for i in range(40)]
    lexicon = fit_lexicon(sample, exceptions=["saint blorkhead"])
    toxic, disguised, spared, clean = lexicon.scores(
        ["what a blorkhead", "what a BL0RKHЕAD", "the chapel of saint blorkhead", "a quiet day"])
    assert toxic >= 0.7 and disguised >= 0.7 and spared < 0.7 and clean < 0.7
    rows = score_toxicity(odd, lexicon).collect()
    assert len(rows) == len(ODD) and all(0 <= r.score <= 1 for r in rows)
    assert without_toxic(odd, lexicon).columns == odd.columns
    assert without_toxic(odd, lexicon).count() == len(ODD)
    assert fit_lexicon([]).scores([None]) == [0.5]


def test_toxicity_keeps_rare_entries_of_a_large_sample():
    # Insults and harmless sentences invented for this test.
    sample = [(f"you blorkhead number {i}", 1) for i in range(1470)]
    sample += [(f"you zwindling number {i}", 1) for i in range(25)]
    sample += [(f"you walk past number {i}", 0) for i in range(1500)]
    lexicon = fit_lexicon(sample)
    assert lexicon.raw("such a zwindling") > 0 == lexicon.raw("such a walk")


def test_quality_tells_prose_from_noise(odd):
    draw = random.Random(1)
    words = ["river", "stone", "walked", "quietly", "under", "the", "old", "bridge", "and", "waited"]
    good = [" ".join(draw.choices(words, k=60)) for _ in range(120)]
    bad = [" | ".join(str(draw.random())[2:8] for _ in range(40)) for _ in range(120)]
    model = fit_compression_model([(t, 1) for t in good[:90]] + [(t, 0) for t in bad[:90]])
    assert min(model.scores(good[90:])) > 0.7 > max(model.scores(bad[90:]))
    assert score_quality(odd, model).where("score between 0 and 1").count() == len(ODD)
    assert fit_compression_model([]).scores([""]) == [0.5]


def test_labelled_sample_is_bounded_and_skips_nulls(spark, odd):
    labels = spark.createDataFrame([(3, 0), (4, 1), (4, 0), (None, 1), (1, 1), (2, None)], "doc_id long, toxic int")
    assert labelled_texts(odd, labels, "toxic", per_class=5) == [("word " * 30_000, 0), ("same", 1), ("same", 1)]


def test_personal_data_report_counts_each_kind(spark, tmp_path):
    # Made-up addresses and numbers.
    rows = [(1, "a@b.org c@d.org 10.0.0.1 +44 20 7946 0000"), (2, "4111 1111 1111 1111"), (3, None), (None, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = personal.personal_data(spark, str(tmp_path)).collect()
    got = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in found}
    assert got == {1: (2, 1, 0, 1), 2: (0, 0, 1, 0), 3: (0, 0, 0, 0), None: (0, 0, 0, 0)}
