"""Manifest, spelling variants and benchmark passages of small document tables, against plain-Python versions.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from orrery.llm import contamination, spelling
from orrery.llm.contamination import contaminated_documents
from orrery.llm.manifest import row_digest, verified, with_proofs
from orrery.llm.spelling import document_words, spelling_variants, word_counts

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int, tree string, place string, items string"


def _lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def _documents(spark, folder, rows):
    """Write ``rows`` (doc_id, text, lang, source, n_chars) with further columns whose names the operators use too."""
    spark.createDataFrame([(*r, "t", "p", "i") for r in rows], DOCUMENTS).write.parquet(f"{folder}/documents.parquet")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _top(digests):
    while len(digests) > 1:
        digests = [_digest(*digests[i:i + 8]) for i in range(0, len(digests), 8)]
    return digests[0]


def test_manifest_leads_from_every_leaf_to_one_root(spark, out_dir):
    rows = [(i, "en" if i < 75 else None if i < 84 else f"l{i}", _digest(str(i))) for i in range(86)]
    rows += [(None, "en", _digest("no id")), (5, "en", _digest("twin")), (5, "en", _digest("twin"))]
    leaves = spark.createDataFrame([(*r, _digest("other") if r[0] == 3 else None, "t") for r in rows],
                                   "doc_id long, lang string, digest string, received string, extra string")
    found = verified(with_proofs(leaves, "lang", ["doc_id"], out_dir), "received").collect()
    assert len(found) == len(rows) and {r.extra for r in found} == {"t"}
    groups = [sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
              for g in sorted({r[1] for r in rows}, key=lambda g: (g is not None, g or ""))]
    tops = [_top([r[2] for r in group]) for group in groups]
    assert {r.root for r in found} == {_top(tops)}
    assert {(r.lang, r.subroot) for r in found} == {(g[0][1], top) for g, top in zip(groups, tops)}
    for r in found:
        node = r.digest
        for step in r.proof:
            node = _digest(step.before, node, step.after)
        assert node == r.root and r.verified == (r.doc_id != 3)


def test_manifest_of_one_or_no_leaf(spark, out_dir):
    leaf = spark.createDataFrame([(1, None, _digest("x"))], "doc_id long, lang string, digest string")
    one = with_proofs(leaf, "lang", ["doc_id"], f"{out_dir}/one").first()
    assert one.root == one.subroot == one.digest and one.proof == []
    assert with_proofs(leaf.limit(0), "lang", ["doc_id"], f"{out_dir}/none").count() == 0


def test_row_digest_tells_nulls_from_texts(spark):
    rows = spark.createDataFrame([("é", None), ("", "-"), (None, "1:-")], "a string, b string")
    assert [r.d for r in rows.select(row_digest("a", "b").alias("d")).collect()] == [
        _digest("2:é-"), _digest("0:1:-"), _digest("-3:1:-")]


def _variants(counts):
    """All pairs compared: two words are near if they agree but for one character of one or of both."""
    near = {w: [] for w in counts}
    for a in counts:
        for b in counts:
            same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
            if a != b and (a[same + 1:] == b[same + 1:] or a[same + 1:] == b[same:] or a[same:] == b[same + 1:]):
                near[a].append(b)
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= 10 * counts[w]:
            form[w] = best
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        yield w, form.get(w), root, counts[w], len(near[w]), counts.get(form.get(w))


@pytest.mark.parametrize("crowd", [200, 2])
def test_spelling_variants_equal_comparing_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(spelling, "CROWD", crowd)
    draw = random.Random(4)
    words = {"governor": 5000, "governer": 400, "goverrner": 40, "overnor": 3, "régions": 90, "regions": 9, "région": 2,
             "aaaaaaaa": 20, "aaaaaaaaa": 2, "aaaaaaa": 200, "z" * 40: 2, "z" * 41: 30}
    for _ in range(400):
        words.setdefault("inter" + "".join(draw.choices("abé", k=draw.randint(2, 5))), draw.choice([2, 3, 30, 300]))
    got = spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long"))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert _rows(got) == sorted(_variants(words), key=str)


def test_words_are_counted_over_whole_texts(spark):
    texts = [(1, "Überraschung überraschung-ÜBERRASCHUNG"), (2, None), (3, ""), (4, "governor7GOVERNOR short"),
             (4, "a " * 9000 + "Governor")]
    counts = word_counts(document_words(spark.createDataFrame(texts, "doc_id long, text string")))
    assert _rows(counts) == [("governor", 3), ("Überraschung", 2)]


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text or ""))


@pytest.mark.parametrize("block", [100_000, 7])
def test_benchmark_passages_equal_plain_search(spark, out_dir, monkeypatch, block):
    monkeypatch.setattr(contamination, "BLOCK_WINDOWS", block)
    draw = random.Random(6)

    def words(n, of="ab cd é7 ef gh".split()):
        return " ".join(draw.choice(of) for _ in range(n))

    items = [(1, words(30)), (2, words(10)), (3, "Ab, CD; ab"), (4, "ß"), (5, None), (6, "?!"), (None, words(12)), (2, words(11)),
             (10, words(30)), (11, words(9))]
    texts = [words(draw.randint(0, 60)) for _ in range(60)] + [None, "", "..", "AB\tcd--ab", "ß", "x " * 5000 + items[1][1]]
    texts += [words(5, ["k", "l"]) + " " + items[0][1][a:b].upper() + " m" for a, b in ((0, 60), (6, 50), (20, 45))]
    rows = [(i, t, "en", "s", 0) for i, t in enumerate(texts)] + [(None, items[0][1], None, None, None)] * 2
    _documents(spark, out_dir, rows)
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{out_dir}/benchmark.parquet")
    windows = {}
    for item, text in items:
        found = _words(text)
        for at in range(max(len(found) - 9, 1) if found else 0):
            windows.setdefault(tuple(found[at:at + 10]), set()).add("" if item is None else str(item))
    expected = []
    for doc_id, text, *_ in rows:
        found, hit, named = _words(text), set(), set()
        for window, ids in windows.items():
            for at in range(len(found) - len(window) + 1):
                if tuple(found[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    named |= ids
        expected.append((doc_id, len(found), len(hit), len(named), _digest(",".join(sorted(named))), bool(hit)))
    got = contaminated_documents(spark, out_dir)
    assert got.columns == ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert _rows(got) == sorted(expected, key=str)
