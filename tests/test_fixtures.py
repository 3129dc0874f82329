"""Small hand-built inputs with known answers, including odd rows (nulls, repeats, ties)."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from orrery.functions.color import TEMPERATURE_SCALE, scale_colors, scale_colors_np
from orrery.functions.geo import bilinear, central_angle, checked_date, tile_lat, tile_lon
from orrery.functions.text import budget_label, letter_signature, remaining_budget
from orrery.jobs.questions import best_answer_scores_of
from orrery.jobs.survey import survey_summary
from orrery.operators.anagrams import anagram_classes, anagram_pairs
from orrery.operators.posts import union_by_key
from orrery.operators.ranking import rank_rows
from orrery.operators.raster import box_blur
from orrery.operators.sequence import bracket_balance, prefix_max
from orrery.operators.signals import change_rows, latest_values
from orrery.operators.spatial import bounds, quadtree_cells, sectors
from orrery.operators.survey import classify_columns
from orrery.operators.symbols import huffman_codes, huffman_cost
from orrery.plans import interpolation
from orrery.plans.interpolation import finalize_idw_np, idw_partials, tile_targets
from orrery.plans.kmeans import lloyd, stop_when_all_moves_at_most
from orrery.sources.feeds import decode_feed_posts_strict, parse_feed_posts
from orrery.sources.postings import parse_posting_lines


def test_running_max_slope_is_partition_independent(spark):
    heights = [0, 3, 2, 12, 8, 10, 42, 7]
    rows = [(1, i, None if i == 0 else h / i) for i, h in enumerate(heights)]
    rows += [(2, 0, None), (2, 3, -1.0), (2, 3, -1.0), (2, 7, None)]  # repeats, negatives, a gap, a null
    df = spark.createDataFrame(rows, "p long, pos long, slope double")
    for bucket in (2, 3, 1 << 16):
        out = prefix_max(df, ["p"], "pos", "slope", "m", bucket_size=bucket).select(
            "p", "pos", F.greatest(F.coalesce("m", F.lit(0.0)), F.lit(0.0)).alias("m")).distinct()
        got = {(r.p, r.pos): r.m for r in out.collect()}
        assert [got[(1, i)] for i in range(8)] == [0, 3, 3, 4, 4, 4, 7, 7]
        assert got[(2, 3)] == 0 and got[(2, 7)] == 0


@pytest.mark.parametrize("text,balanced,opens,closes", [
    ("f(x) + g(y)", True, 0, 0), ("end) of (start", False, 1, 1), ("((one closes)", False, 1, 0), ("", True, 0, 0),
    ("plain words", True, 0, 0), ("))", False, 0, 2), ("(()())(", False, 1, 0)])
def test_bracket_balance(spark, text, balanced, opens, closes):
    r = spark.createDataFrame([(text,)], "t string").select(bracket_balance("t").alias("b")).first().b
    assert (r.unmatched_open, r.unmatched_close) == (opens, closes)
    assert (r.unmatched_open == 0 and r.unmatched_close == 0) == balanced


def test_box_blur_matches_known_values(spark):
    rows = [(7, x, 0, v, v, v, v) for x, v in enumerate([10, 20, 60, 90])]
    px = spark.createDataFrame(rows, "image_id long, x int, y int, red int, green int, blue int, alpha int")
    got = {r.x: r.red for r in box_blur(px, 1).collect()}
    assert got == {0: 15, 1: 30, 2: 56, 3: 75}


def test_sector_of_a_point_and_centre_of_mass(spark):
    rows = [(1, "g", 0.0, 0.0, 1.0), (2, "g", 80.0, 80.0, 1.0), (3, "g", 35.0, 62.0, 1.0),
            (4, "h", 10.0, 40.0, 2.0), (5, "h", 20.0, 50.0, 6.0), (6, "h", 30.0, 60.0, 2.0),
            (7, "h", 12.0, 41.0, None)]
    b = spark.createDataFrame(rows, "body_id long, galaxy string, x double, y double, mass double")
    s = sectors(b, bounds(b, ["galaxy"]), ["galaxy"], 8)
    assert (3, 6) in {(r.cell_x, r.cell_y) for r in s.where("galaxy = 'g'").collect()}
    h = s.where("galaxy = 'h'").groupBy().agg(F.sum("mass").alias("m"), F.sum("bodies").alias("n")).first()
    assert h.m == 10 and h.n == 3
    root = quadtree_cells(b.where("galaxy = 'h'"), 0.0, 0.0, 100.0, levels=1).first()
    assert root.bodies == 3 and root.mass == 10
    assert abs(root.mass_x - 20) < 1e-9 and abs(root.mass_y - 50) < 1e-9


def test_great_circle_and_interpolation(spark):
    r = spark.range(1).select(
        central_angle(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(90.0)).alias("a"),
        central_angle(F.lit(35.0), F.lit(-20.0), F.lit(-35.0), F.lit(160.0)).alias("b"),
        central_angle(F.lit(61.5), F.lit(8.25), F.lit(61.5), F.lit(8.25)).alias("c")).first()
    assert abs(r.a - math.pi / 2) < 1e-9 and r.b == math.pi and r.c == 0.0
    # Two observations at the same distance weigh the same.
    part = idw_partials(np.array([0.0]), np.array([0.0]), np.array([0.0, 0.0]), np.array([90.0, -90.0]),
                        np.array([10.0, 30.0]))
    assert abs(finalize_idw_np(part)[0] - 20.0) < 1e-9
    snapped = idw_partials(np.array([5.0]), np.array([6.0]), np.array([5.0, 40.0]), np.array([6.0, 41.0]),
                           np.array([-3.5, 12.0]))
    assert finalize_idw_np(snapped)[0] == -3.5


def test_colour_scale_and_bilinear_and_tiles(spark):
    stops = [(0, (0, 0, 0)), (10, (200, 100, 50))]
    r = spark.range(1).select(*scale_colors(F.lit(5.0), stops),
                              bilinear(F.lit(0.25), F.lit(0.5), F.lit(0.0), F.lit(8.0), F.lit(4.0),
                                       F.lit(20.0)).alias("v"),
                              tile_lat(F.lit(2), F.lit(2)).alias("lat"), tile_lon(F.lit(3), F.lit(2)).alias("lon"),
                              tile_lat(F.lit(0), F.lit(0)).alias("lat0"), tile_lon(F.lit(1), F.lit(1)).alias("lon1")
                              ).first()
    assert (r.red, r.green, r.blue) == (100, 50, 25)
    assert abs(r.v - 6.0) < 1e-9
    assert abs(r.lat) < 1e-9 and r.lon == 90.0 and abs(r.lat0 - 85.0511) < 1e-4 and r.lon1 == 0.0
    values = np.array([-100.0, -60.0, -55.0, 0.0, 6.5, 32.0, 59.0, 60.0, 99.0])
    df = spark.createDataFrame([(float(v),) for v in values], "t double")
    spark_cols = [(r.red, r.green, r.blue) for r in df.select("t", *scale_colors("t", TEMPERATURE_SCALE))
                  .orderBy("t").collect()]
    assert spark_cols == [tuple(c) for c in scale_colors_np(values, TEMPERATURE_SCALE).tolist()]


def test_impossible_dates_become_null(spark):
    rows = [(2024, 2, 29), (2023, 2, 29), (2024, 13, 1), (2024, 4, 31), (2024, None, 1), (1900, 2, 29), (2000, 2, 29)]
    df = spark.createDataFrame(rows, "y int, m int, d int")
    got = [r.v for r in df.select(checked_date("y", "m", "d").alias("v")).collect()]
    assert [g is not None for g in got] == [True, False, False, False, False, False, True]


def test_prefix_codes():
    codes = huffman_codes(["a", "b", "c", "d"], [9, 5, 2, 1])
    assert {c: len(bits) for c, bits in codes.items()} == {"a": 1, "b": 2, "c": 3, "d": 3}
    assert not any(x != y and x.startswith(y) for x in codes.values() for y in codes.values())
    assert huffman_cost([9, 5, 2, 1]) == 9 * 1 + 5 * 2 + 2 * 3 + 1 * 3
    assert huffman_cost([5]) == 5 and huffman_cost([]) == 0


def test_anagrams(spark):
    words = spark.createDataFrame([(w,) for w in ["listen", "silent", "tinsel", "enlist", "Anna", "Eva", "eva",
                                                  "eva"]], "word string").distinct()
    classes = {r.signature: r.words for r in anagram_classes(words).collect()}
    assert classes["eilnst"] == ["enlist", "listen", "silent", "tinsel"]
    assert classes["aev"] == ["Eva", "eva"] and classes["aann"] == ["Anna"]
    pairs = anagram_pairs(words)
    assert pairs.where("word = 'tinsel'").count() == 4 and pairs.count() == 16 + 1 + 4


def test_lower_case_is_taken_for_each_character_alone(spark):
    df = spark.createDataFrame([("ΟΔΟΣ",), ("οδοσ",), ("İ",)], "w string")
    capital, small, dotted = [r.s for r in df.select(letter_signature("w").alias("s")).collect()]
    assert capital == small and dotted == "i"


def test_length_budget(spark):
    texts = ["x" * (140 - n) for n in (100, 15, 14, 0)] + ["x" * 143, "x" * 150]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(remaining_budget("t").alias("r"))
    got = [(r.r, r.l) for r in df.select("r", budget_label("r").alias("l")).collect()]
    assert got == [(100, "green"), (15, "green"), (14, "orange"), (0, "orange"), (-3, "red"), (-10, "red")]


def test_signal_discriminant_changes(spark):
    ups = [(1, "c1", 1, "a", 2.0), (2, "c1", 2, "b", 6.0), (3, "c1", 3, "c", 1.0), (4, "c1", 4, "a", 3.0),
           (5, "c1", 5, "c", -2.0), (6, "c1", 4, "a", 9.0), (7, "c1", 6, "d", 3.0), (8, "c1", 7, "b", None),
           (9, "c1", 8, "a", 3.0), (10, "c2", 1, "a", 1.0)]
    df = spark.createDataFrame(ups, "update_id long, cell string, seq long, name string, value double")
    got = [round(r.discriminant, 4) for r in change_rows(df).orderBy("update_id").collect()]
    assert got == [28.0, 24.0, 60.0]
    latest = {r.cell: r for r in latest_values(df).collect()}
    assert latest["c1"].last_seq == 8 and latest["c1"].a == 3.0 and latest["c2"].discriminant is None


def test_kmeans_converges_and_keeps_empty_means(spark):
    pts = spark.createDataFrame([(float(v), float(v), float(v)) for v in (0, 2, 4, 50, 52, 54)],
                                "x double, y double, z double")
    r = lloyd(pts, ["x", "y", "z"], [(1, 1, 1), (40, 40, 41)], stop=stop_when_all_moves_at_most(1), max_rounds=50)
    assert [tuple(round(v, 9) for v in m) for m in r.means] == [(2, 2, 2), (52, 52, 52)]
    r = lloyd(pts, ["x", "y", "z"], [(2, 2, 2), (52, 52, 52), (900, 900, 900)],
              stop=stop_when_all_moves_at_most(0), max_rounds=3)
    assert r.means[2] == (900, 900, 900) and r.counts[2] == 0


@pytest.mark.parametrize("line,parsed", [
    ("1,-507,,,-3", (1, -507, None, None, -3, None)),
    ("1,510,511,0,7,", (1, 510, 511, 0, 7, "")),
    ('2,512,,510,0, "Kept As It Is" ', (2, 512, None, 510, 0, ' "Kept As It Is" ')),
    ("2,513,,510,15,one,two,three", (2, 513, None, 510, 15, "one")),
    ("2,514,,510", None), ("", None),                                         # too few fields
    ("0,520,,,1", None), ("3,521,,,1", None), (",522,,,1", None),             # no such type
    ("1,+523,,,1", None), ("1,52.4,,,1", None), ("1, 525,,,1", None),         # no plain integer as id
    ("1,526,,,", None), ("1,527,,,1e2", None), ("1,528,,,1\r", None),         # nor as score
    ("1,529,none,,1", None), ("2,530,,5 1,1", None)])                         # nor as a reference
def test_posting_line(spark, line, parsed):
    accepted, rejected = parse_posting_lines(spark.createDataFrame([(line,), (line,)], "line string"))
    assert [tuple(r) for r in accepted.collect()] == ([parsed] * 2 if parsed else [])
    assert rejected.count() == (0 if parsed else 2)


def test_best_answer_score_is_never_below_zero(spark):
    rows = [(1, q, None, None, 100, "CSS") for q in (1, 2, 3, 3)]
    rows += [(2, 10 + i, None, q, score, None) for i, (q, score) in enumerate([(1, -4), (1, -9), (2, 3), (2, 11), (8, 50)])]
    p = spark.createDataFrame(rows, "posting_type int, id long, accepted_answer long, parent_id long, score int, tag string")
    assert {r.question_id: r.high_score for r in best_answer_scores_of(p).collect()} == {1: 0, 2: 11}


def test_feed_items_parse_and_strict_decode(spark):
    # made-up feed bodies: valid, truncated, mixed item types, duplicated key
    bodies = [
        (1, "f", '[{"user": "u", "text": "a", "retweets": 51.9}, {"user": "u", "text": "b", "retweets": 51.0}]'),
        (2, "f", '[{"user": "u", "text": "c", "retweets": "42"}, {"user": "u", "text": null, "retweets": 1}]'),
        (3, "f", '[{"user": "u", "text": "d", "retweets": 3e10}, {"text": "e", "retweets": 2}]'),
        (4, "f", '[{"user": "u", "text": "f", "retweets": 1, "text": "g"}, 5]'),
        (5, "f", '[{"user": "u", "text": "h", "retw'),
        (6, "f", '{"user": "u", "text": "i", "retweets": 1}'),
        (7, "f", '[]'),
        (8, "f", '\n[{"user": "u", "text": "j", "retweets": 4}]\r\n'),
        (9, "f", '[{"user": "u", "text": "k", "retweets": 4}] junk]'),
        (10, "f", '[{"text": "l", "retweets": -3e10}, "{\\"user\\": \\"u\\", \\"text\\": \\"m\\", \\"retweets\\": 1}", null]'),
        (11, "f", '["{\\"text\\": \\"n\\", \\"retweets\\": 1}", {"text": "o", "text": "p"}, {"text": "q", "retweets": 8.9}]')]
    df = spark.createDataFrame([(b, f, None, body) for b, f, body in bodies],
                               "batch_id long, feed string, fetched_at timestamp_ntz, body string")
    posts, bad = parse_feed_posts(df)
    got = sorted((r.batch_id, r.seq, r.text, r.retweets) for r in posts.collect())
    assert got == [(1, 0, "a", 51), (1, 1, "b", 51), (3, 0, "d", 2147483647), (3, 1, "e", 2), (8, 0, "j", 4),
                   (10, 0, "l", -2147483648), (11, 2, "q", 8)]
    assert {(r.batch_id, r.seq) for r in bad.where("seq is null").collect()} == {(5, None), (6, None), (9, None)}
    strict, rejected = decode_feed_posts_strict(df)
    assert sorted((r.batch_id, r.seq, r.retweets) for r in strict.collect()) == [(1, 1, 51), (8, 0, 4)]
    assert rejected.where("batch_id = 4 and seq = 0").count() == 1


def test_union_by_key_later_source_wins(spark):
    rows = [("a", "s1", 20, 1), ("b", "s1", 20, 2), ("c", "s1", 7, 3), ("a", "s2", 5, 1), ("b", "s2", 9, 2),
            ("d", "s2", 9, 3), ("a", "zz", 1, 9)]
    df = spark.createDataFrame(rows, "text string, feed string, retweets int, seq long")
    out = {r.text: r.feed for r in union_by_key(df, "text", "feed", ["s1", "s2"], [F.col("seq")],
                                                 ["text", "feed", "retweets"]).collect()}
    assert out == {"a": "zz", "b": "s2", "c": "s1", "d": "s2"}


def test_survey_column_classes():
    expected = {"t010299": "primary", "t110281": "primary", "t180199": "primary", "t180382": "primary",
                "t059999": "work", "t180502": "work", "t020904": "other", "t160107": "other", "t189999": "other",
                "t500101": None, "tesex": None, "X01": None}
    found = classify_columns(list(expected))
    assert {n: found.get(n) for n in expected} == expected


def test_survey_reads_the_columns_that_the_table_has(spark, out_dir):
    columns = "tucaseid string, telfs int, tesex int, teage int, t010101 int, t019876 int, t050101 int, t020101 int"
    row = ("20030100013280", 1, 1, 40, 60, 120, 30, 0)
    spark.createDataFrame([row], columns).write.parquet(f"{out_dir}/survey_responses.parquet")
    assert survey_summary(spark, out_dir).first().asDict() == {
        "working": "working", "sex": "male", "age": "active", "primaryNeeds": 3.0, "work": 0.5, "other": 0.0}


def test_distributed_rank_equals_window_rank(spark):
    rows = [(i % 7, (i * 37) % 101, f"t{i}") for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b int, t string").repartition(5)
    order = [F.col("a").desc(), F.col("t").asc()]
    got = {r.t: r.rank for r in rank_rows(df, order, num_partitions=6).collect()}
    expected = sorted(rows, key=lambda r: (-r[0], r[2]))
    assert [got[r[2]] for r in expected] == list(range(1, 501))


def test_distributed_rank_of_many_rows_gives_each_rank_once(spark):
    df = spark.range(1_000_000).select(F.xxhash64("id").alias("a"), F.col("id").alias("carried"))
    r = rank_rows(df, [F.col("a")]).agg(F.countDistinct("rank").alias("n"), F.min("rank").alias("low"),
                                        F.max("rank").alias("high")).first()
    assert (r.n, r.low, r.high) == (1_000_000, 1, 1_000_000)


def test_tile_sums_equal_those_over_every_pixel_and_observation(monkeypatch):
    """Made-up observations, some at a pole, at a pixel and at a pixel's antipode."""
    rng = np.random.default_rng(4)
    lat, lon, _ = tile_targets(3, 4, 3)
    o_lat = np.concatenate([[90.0, -90.0, lat[700], -lat[900]], np.degrees(np.arcsin(rng.uniform(-1, 1, 2500)))])
    o_lon = np.concatenate([[0.0, 7.0, lon[700], lon[900] - 180], rng.uniform(-180, 180, 2500)])
    value = rng.normal(10, 15, len(o_lat))
    some = rng.choice(len(lat), 500, replace=False)
    some[:2] = 700, 900
    expected = idw_partials(lat[some], lon[some], o_lat, o_lon, value)
    direct = []
    monkeypatch.setattr(interpolation, "idw_partials",
                        lambda *args: direct.append(len(args[0]) * len(args[2])) or idw_partials(*args))
    half = len(value) // 2
    parts = [interpolation.tile_partials(3, 4, 3, o_lat[s], o_lon[s], value[s]) for s in (np.s_[:half], np.s_[half:])]
    for part in (interpolation.tile_partials(3, 4, 3, o_lat, o_lon, value), interpolation.merge_tile_partials(parts)):
        assert np.allclose(part["sw"][some], expected["sw"], rtol=1e-11)
        assert np.allclose(finalize_idw_np(part)[some], finalize_idw_np(expected), rtol=0, atol=1e-9)
    assert 0 < sum(direct) < len(lat) * len(value) / 5
