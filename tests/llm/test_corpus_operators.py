"""Operators that compare documents or vectors with each other, against brute force on small rows."""

from __future__ import annotations

import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import Row

import corpus_pipeline
from orrery.llm import near_duplicates as near_duplicates_module, repeats, vectors as vectors_module
from orrery.llm.components import connected_components
from orrery.llm.exact_search import exact_top_k, max_score
from orrery.llm.near_duplicates import may_be_similar, near_duplicates, parity_sketch, shingles
from orrery.llm.repeats import deduplicated, without_repeats
from orrery.llm.vantage_search import nearest_vectors
from orrery.llm.vectors import finite_vectors
from orrery.session import checkpoint_dir


def _covered(texts: list[bytes], length: int) -> list[bytes]:
    """What is left of each text without the strings of ``length`` bytes that occur twice."""
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    left = []
    for t in texts:
        gone = {j for i in range(len(t) - length + 1) if seen[t[i:i + length]] > 1 for j in range(i, i + length)}
        left.append(bytes(b for i, b in enumerate(t) if i not in gone))
    return left


@pytest.mark.parametrize("crowd", [2000, 3])
def test_repeats_equal_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    draw = random.Random(2)
    passages = ["".join(draw.choices("abcdefg é", k=700)) for _ in range(2)]
    rows = [(i, "".join(draw.choices("xyz ", k=draw.randint(0, 200))) + draw.choice(passages)[draw.randint(0, 300):]
             [:draw.randint(350, 500)]) for i in range(40)]
    rows += [(50, "ab" * 500), (51, None), (52, ""), (53, "q" * 400), (54, "w" * 401), (None, "no id"), (55, "twin" * 120),
             (55, "twin" * 120)]
    docs = spark.createDataFrame([(i, t, "k") for i, t in rows], "doc_id long, text string, kept string")
    got = sorted((r.doc_id or 0, bytes(r.kept)) for r in without_repeats(docs).collect())
    left = _covered([(t or "").encode() for _, t in rows], 400)
    assert got == sorted((i or 0, t) for (i, _), t in zip(rows, left))
    assert {r.kept for r in deduplicated(docs).collect()} == {"k"}
    assert deduplicated(docs).columns == docs.columns and deduplicated(docs.limit(0)).count() == 0


def test_pipeline_cuts_short_passages_of_over_fifty_words(spark):
    draw = random.Random(7)

    def words(n, size=4):
        return " ".join("".join(draw.choices("abcdefgh", k=size)) for _ in range(n))

    passage, tiny, below, unbroken = words(51), words(51, 1), words(50), "".join(draw.choices("ijklm", k=450))
    for text, left in ((passage, ""), (tiny, ""), (below, below), (unbroken, "")):
        own = [(words(30) + " (", ") " + words(30)), (words(30) + " [", "] " + words(30))]
        docs = spark.createDataFrame([(i, a + text + b) for i, (a, b) in enumerate(own)], "doc_id long, text string")
        got = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
        assert got == {i: a + left + b for i, (a, b) in enumerate(own)}


def test_report_counts_passages_too_short_to_be_removed(spark, tmp_path):
    draw = random.Random(9)

    def words(n):
        return " ".join("".join(draw.choices("abcdefgh", k=4)) for _ in range(n))

    short, below, long = words(51), words(50), words(90)
    texts = [f"{words(30)} ({short}) {words(30)}", f"{words(9)} [{short}] {words(9)} [{long}]", f"<{below}> {words(60)}",
             f"{words(20)} {{{below}}}", f"({long}) {words(20)}", words(200), "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in repeats.repeat_report(spark, str(tmp_path)).collect()}
    sizes = {i: (r.n_passages, r.n_passage_words, r.n_spans, r.n_removed) for i, r in found.items()}
    none = (0, 0, 0, 0)
    assert sizes == {0: (1, 51, 0, 0), 1: (2, 141, 1, 449), 2: none, 3: none, 4: (1, 90, 1, 449), 5: none, 6: none, 7: none}


@pytest.mark.parametrize("block", [1000, 5])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates_module, "BLOCK", block)
    draw = random.Random(3)
    page = [f"t{i}" for i in range(120)]  # pages of one template, two of them alike
    rows = [(2000 + i, " ".join(page + [f"p{draw.random()}" for _ in range(60)])) for i in range(40)]
    rows.append((3000, rows[17][1] + " and more"))
    for group in range(6):
        words = [f"w{draw.randint(0, 5000)}" for _ in range(120)]
        for _ in range(8):
            copy = list(words)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(len(copy))] = f"n{draw.random()}"
            rows.append((100 * group + len(rows), " ".join(copy)))
    rows += [(9001, None), (9002, ""), (9003, "Two Words"), (9004, "two\twords"), (9005, " "), (9006, "w " * 50_000)]
    sets = {i: set(shingles(t).tolist()) for i, t in rows}
    part = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                    part[a] = part[b] = min(part[a], part[b])
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, component int")
    got = near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in got} == part
    assert all(r.kept == (r.doc_id == r.component_id) and r.n_shingles == len(sets[r.doc_id]) for r in got)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_texts_are_not_shuffled_to_compare_candidates(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(50)], "doc_id long, text string")
    wanted = spark.createDataFrame([(3,), (7,), (7,)], "id long")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        sets = near_duplicates_module._full_sets(docs, wanted)
        assert "SortMergeJoin" not in sets._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.id for r in sets.collect()) == [3, 7]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_components_follow_links_between_given_nodes_only(spark):
    nodes = spark.createDataFrame([(i,) for i in range(12)], "id long")
    links = [(i + 1, i) for i in range(2, 8)] + [(9, 9), (10, 99), (11, 99)]  # 99 is no node
    found = connected_components(nodes, spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in found} == {i: 2 if 2 <= i <= 8 else i for i in range(12)}


def test_pipeline_drops_copies_that_are_four_fifths_alike(spark):
    words = [f"w{i}" for i in range(204)]  # 200 shingles
    copy = [*words[:182], *(f"n{i}" for i in range(22))]  # 178 of them, and 22 others: 80.2 %
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(copy))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()] == [1]


def test_pipeline_keeps_one_of_repeated_rows_and_of_rows_without_an_id(spark):
    twin, nameless, mixed = (" ".join(f"{c}{i}" for i in range(150)) for c in "tnm")
    rows = [(5, twin), (5, twin), (None, nameless), (None, nameless), (None, mixed), (7, mixed), (8, None), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(
        str(Row(doc_id=i, text=t)) for i, t in [(5, twin), (None, nameless), (7, mixed), (8, None), (8, None)])


def test_sketches_never_rule_out_similar_sets():
    draw = np.random.default_rng(4)
    ruled_out = 0
    for size in [1, 2, 20, 150, 3000, 20_000] * 20:
        both = draw.integers(0, 2**63, size, dtype=np.uint64)
        more = [draw.integers(0, 2**63, draw.integers(0, size // 5 + 1), dtype=np.uint64) for _ in "ab"]
        a, b = (np.concatenate([both, m]) for m in more)
        rows = [np.frombuffer(parity_sketch(s), np.uint64)[None] for s in (a, b)]
        kept = may_be_similar(*rows, np.array([len(a) + len(b)]))[0]
        assert kept or 100 * size < 85 * (len(a) + len(b) - size)
        ruled_out += not kept
    assert ruled_out > 10


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(5)
    values = draw.normal(size=(600, 8)).round(2)
    values[100:140] = values[100]  # ties
    values[7] = 0
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(values)]
    rows += [(1000, None), (1001, [None] * 8), (1002, [math.nan] * 8), (1003, [math.inf] * 8), (None, [1.0] * 8)]
    return values, finite_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))


def _best(values: np.ndarray, query: int, k: int) -> list[int]:
    scores = [math.fsum(v * values[query]) for v in values]
    return sorted((i for i in range(len(values)) if i != query), key=lambda i: (-scores[i], i))[:k]


@pytest.mark.parametrize("shard", [8192, 90])
def test_vector_searches_equal_brute_force(vectors, monkeypatch, shard):
    monkeypatch.setattr(vectors_module, "SHARD", shard)
    values, table = vectors
    assert table.count() == len(values)
    whole = np.floor(values * 256).astype(int)
    scaled = table.selectExpr("vec_id", "transform(vector, x -> floor(x * 256)) AS vector")
    for given, found in ((whole, exact_top_k(scaled, scaled.where("vec_id % 50 = 0"), 5)),
                         (values, nearest_vectors(table, table.where("vec_id % 50 = 0"), 5, factor=1.0))):
        rows = {(r.query_id, r.rank): r.vec_id for r in found.collect()}
        assert rows == {(q, n + 1): i for q in range(0, 600, 50) for n, i in enumerate(_best(given, q, 5))}
    assert exact_top_k(scaled.limit(0), scaled.limit(0), 5).count() == 0


def test_exact_search_finds_k_rows_when_only_some_are_close():
    weights = np.random.default_rng(6).integers(-9, 10, (50, 8))
    weights[10:15] = 1000 + np.arange(5)[:, None]  # the query's own row and k - 1 near copies
    rows, scores = max_score(weights, weights[12], 5, 12)
    given = weights @ weights[12]
    best = sorted(set(range(50)) - {12}, key=lambda i: (-given[i], i))[:5]
    assert rows.tolist() == best and scores.tolist() == given[best].tolist()


def test_stretches_that_cannot_repeat_are_not_written(spark):
    draw = random.Random(8)  # made-up texts without a repeat
    texts = [(i, "".join(draw.choices("abcdefgh ", k=20_000))) for i in range(100)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    folder = Path(checkpoint_dir(spark).removeprefix("file:"))

    def size() -> int:
        return sum(p.stat().st_size for p in folder.rglob("*") if p.is_file())

    before = size()
    assert all(len(r.kept) == 20_000 for r in without_repeats(docs).select("kept").collect())
    assert size() - before < 100_000  # of 2 MB of text
