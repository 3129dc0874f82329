"""Coded texts, palette seedings and random draws on small inputs made up for these tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from orrery.operators.sampling import draw_with_replacement
from orrery.operators.symbols import code_tables, decode_bits, encode_texts, symbol_counts
from orrery.plans import quantize
from orrery.plans.quantize import compare_seedings


def test_texts_of_any_characters_are_coded(spark):
    texts = [("a", "naïve 😀😀|(x)"), ("a", ""), ("a", None), ("b", "zzzz"), (None, "no key\n\t"), ("c", ""), ("a", "x" * 20_000)]
    df = spark.createDataFrame(texts, "feed string, text string")
    tables = code_tables(symbol_counts(df, "text", ["feed"]), "feed")
    coded = encode_texts(df, tables, "feed")
    assert {(r.bits, r.n) for r in coded.where("feed = 'b'").select("bits", F.size("codes").alias("n")).collect()} == {("0000", 4)}
    got = decode_bits(coded, tables, "feed").select("feed", "decoded").collect()
    assert sorted(map(tuple, got), key=str) == sorted(texts, key=str)


def _plain_seedings(points, k=32):
    n = len(points)
    cubes: dict[tuple, list] = {}
    for p in points:
        cubes.setdefault(tuple(next(i for i in range(8) if c <= 32 * (i + 1)) for c in p), []).append(p)
    density = [cubes[c][len(cubes[c]) // q * j] for c in sorted(cubes) if (q := 96 * len(cubes[c]) // n) for j in range(q)]
    levels = (0, 64, 128, 192)
    found = {"stride": [points[n // k * j] for j in range(k)], "density": density,
             "lattice": [(r, g, b) for r in levels for g in levels for b in levels]}
    for name, colours in found.items():
        if colours:
            yield name, [tuple(c / 256 for c in colours[i * len(colours) // k]) for i in range(k)]


def _plain_rounds(points, means):
    def nearest(p):
        return min(range(len(means)), key=lambda i: (sum((a - b) ** 2 for a, b in zip(p, means[i])), i))

    for rounds in range(1, 51):
        groups: dict[int, list] = {}
        for p in points:
            groups.setdefault(nearest(p), []).append(p)
        means = [tuple(sum(c) / len(groups[i]) for c in zip(*groups[i])) if i in groups else m for i, m in enumerate(means)]
        noise = sum(math.dist(p, means[nearest(p)]) for p in points)
        snr = sum(math.hypot(*p) for p in points) / noise if noise else None
        if snr is None or snr >= 40:
            break
    return rounds, snr


def test_palette_seedings_equal_plain_python(spark):
    draw = random.Random(3)
    images = {1: (5, 3, [(7, 7, 7)] * 15), 2: (1, 1, [(255, 0, 33)]), 3: (0, 4, []),
              4: (20, 9, [tuple(draw.choice((0, 32, 33, 64, 65, 224, 225, 255)) for _ in range(3)) for _ in range(180)]),
              5: (30, 20, [tuple(draw.randint(0, 255) for _ in range(3)) for _ in range(600)])}
    packed = [(i, w, h, [((r << 24 | g << 16 | b << 8 | 255) + 2 ** 31) % 2 ** 32 - 2 ** 31 for r, g, b in px])
              for i, (w, h, px) in images.items()]
    got = compare_seedings(spark.createDataFrame(packed, "image_id long, width int, height int, pixels array<int>"))
    found = {(r.image_id, r.seeding): (r.rounds, r.snr) for r in got.collect()}
    expected = {}
    for i, (w, h, px) in images.items():
        points = [px[y * w + x] for x in range(w) for y in range(h)]  # column by column
        for name, means in _plain_seedings(points) if points else ():
            expected[i, name] = _plain_rounds([tuple(c / 256 for c in p) for p in points], means)
    assert set(found) == set(expected)
    for key, (rounds, snr) in expected.items():
        assert found[key][0] == rounds and found[key][1] == (None if snr is None else pytest.approx(snr)), key


def test_draws_with_replacement(spark):
    few = spark.createDataFrame([(i, f"r{i}") for i in range(3)], "id long, `a.b` string").repartition(5)
    got = draw_with_replacement(few, 3000, seed=1)
    assert got.columns == ["draw", "id", "a.b"]
    rows = got.collect()
    assert sorted(r.draw for r in rows) == list(range(3000)) and all(r["a.b"] == f"r{r.id}" for r in rows)
    assert all(900 < sum(r.id == i for r in rows) < 1100 for i in range(3))
    assert draw_with_replacement(few.where("id > 9"), 32).count() == 0


def test_most_colours_are_not_compared_with_all_means_again(monkeypatch):
    points = np.random.default_rng(2).integers(0, 256, (20_000, 3)) / 256.0
    compared = []
    plain = quantize._nearest_two
    monkeypatch.setattr(quantize, "_nearest_two", lambda p, means: compared.append(len(p)) or plain(p, means))
    rounds, _ = quantize.rounds_to_quality(points, quantize.stride_seeds(points, 32), 1e9, 50)
    assert rounds == 50 and sum(compared) < rounds * len(points) / 2
