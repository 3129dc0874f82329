"""Queries without a SQL form, checked against plain-Python implementations, exact round
trips, or the rules their results must satisfy."""

from __future__ import annotations

import collections
import heapq
import json
import math
import os
import random
import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import duckdb_result
from orrery.jobs import bodies, images, maps, moves, questions, weather
from orrery.operators.raster import decode_png, unpack_array
from orrery.sources.tables import read_table

SMALL = "sf0.001"


def _vectors(folder):
    v = duckdb_result(folder, questions.QUESTION_VECTORS_SQL)
    return [(int(a), int(b)) for a, b in zip(v.lang_index, v.high_score)]


def _trunc_div(a, b):
    return abs(a) // b * (1 if a >= 0 else -1)


def test_question_kmeans_matches_plain_python(spark, data_root):
    folder = f"{data_root}/{SMALL}"
    vecs = _vectors(folder)
    seeds = []
    for lang in sorted({x for x, _ in vecs}):
        seeds += sorted({(x, y) for x, y in vecs if x == lang}, key=lambda p: (p[1], p[0]))[:3]
    means, rounds = list(seeds), 0
    while True:
        rounds += 1
        groups = collections.defaultdict(list)
        for p in vecs:
            j = min(range(len(means)), key=lambda k: ((p[0] - means[k][0]) ** 2 + (p[1] - means[k][1]) ** 2, k))
            groups[j].append(p)
        new = [(_trunc_div(sum(p[0] for p in groups[j]), len(groups[j])),
                _trunc_div(sum(p[1] for p in groups[j]), len(groups[j]))) if groups[j] else means[j]
               for j in range(len(means))]
        moved = sum((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2 for a, b in zip(means, new))
        means = new
        if moved < 20 or rounds >= 120:
            break
    got = questions.question_kmeans(spark, folder).orderBy("mean_id").collect()
    assert [(r.x, r.y) for r in got] == means
    assert {r.rounds for r in got} == {rounds}
    assert [r.vectors for r in got] == [len(groups[j]) for j in range(len(means))]


def test_body_kmeans_fixed_rounds_matches_numpy(spark, data_root):
    folder = f"{data_root}/{SMALL}"
    b = pq.read_table(f"{folder}/bodies.parquet").to_pandas().sort_values("body_id")
    pts = b[["x", "y"]].to_numpy()
    means = pts[:32].copy()
    for _ in range(5):
        d = ((pts[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
        idx = d.argmin(axis=1)
        for j in range(32):
            if (idx == j).any():
                means[j] = pts[idx == j].mean(axis=0)
    got = bodies.body_clusters_fixed_rounds(spark, folder).orderBy("cluster").collect()
    assert np.allclose([(r.mean_x, r.mean_y) for r in got], means, rtol=1e-9, atol=1e-9)
    assert [r.points for r in got] == [int((idx == j).sum()) for j in range(32)]


def _quantize_reference(pixels, width, height):
    ch = unpack_array(np.asarray(pixels)).reshape(height, width, 4)
    pts = [tuple(ch[y, x, c] / 256 for c in range(3)) for x in range(width) for y in range(height)]
    n = len(pts)
    means = [pts[(n // 16) * j] for j in range(16)]
    rounds = 0
    while True:
        rounds += 1
        assign = [min(range(16), key=lambda j: (sum((p[c] - means[j][c]) ** 2 for c in range(3)), j)) for p in pts]
        new = []
        for j in range(16):
            members = [p for p, a in zip(pts, assign) if a == j]
            new.append(tuple(sum(m[c] for m in members) / len(members) for c in range(3)) if members else means[j])
        moved = [sum((a[c] - b[c]) ** 2 for c in range(3)) for a, b in zip(means, new)]
        means = new
        if max(moved) <= 0.01 or rounds >= 50:
            break
    return pts, means, rounds


def test_quantization_matches_plain_python(spark, data_root):
    folder = f"{data_root}/{SMALL}"
    rasters = pq.read_table(f"{folder}/image_rasters.parquet").to_pandas()
    rasters = rasters[[p is not None and len(p) == w * h for p, w, h in zip(rasters.pixels, rasters.width, rasters.height)]]
    snr = {r.image_id: r for r in images.quantization_snr(spark, folder).collect()}
    painted = {(r.image_id, r.x, r.y): (r.red, r.green, r.blue, r.alpha)
               for r in images.color_quantization(spark, folder).collect()}
    for row in rasters.itertuples():
        pts, means, rounds = _quantize_reference(row.pixels, row.width, row.height)
        assert snr[row.image_id].rounds == rounds
        near = [min(range(16), key=lambda j: (sum((p[c] - means[j][c]) ** 2 for c in range(3)), j)) for p in pts]
        noise = sum(sum((p[c] - means[j][c]) ** 2 for c in range(3)) for p, j in zip(pts, near))
        signal = sum(sum(v * v for v in p) for p in pts)
        assert snr[row.image_id].snr == pytest.approx(signal / noise, rel=1e-9)
        k = 0
        for x in range(row.width):
            for y in range(row.height):
                colour = tuple(min(255, max(0, math.floor(v * 256))) for v in means[near[k]])
                assert painted[(row.image_id, x, y)] == (*colour, 255)
                k += 1


def test_shortest_moves_match_plain_bfs(spark, data_root):
    folder = f"{data_root}/{SMALL}"
    t = pq.read_table(f"{folder}/transitions.parquet").to_pandas()
    edges = collections.defaultdict(dict)
    states = set(t.src.dropna().astype(int))
    for s, d, m in zip(t.src, t.dst, t.move):
        if d is None or (isinstance(d, float) and math.isnan(d)):
            continue
        d = int(d)
        states.add(d)
        edges[int(s)][d] = min(m, edges[int(s)].get(d, m))
    best = {0: []}
    frontier = [0]
    while frontier:
        nxt = {}
        for u in frontier:
            for v, m in edges[u].items():
                if v not in best:
                    cand = best[u] + [m]
                    if v not in nxt or cand < nxt[v]:
                        nxt[v] = cand
        best.update(nxt)
        frontier = list(nxt)
    got = {r.goal: (r.hops, r.moves) for r in moves.shortest_moves(spark, folder).collect()}
    goals = {s for s in states if s % 97 == 0 and s != 0}
    assert set(got) == goals
    for g in goals:
        assert got[g] == ((len(best[g]), best[g]) if g in best else (None, None))


def test_png_export_round_trip(spark, data_root, out_dir):
    folder = f"{data_root}/odd"
    files = images.image_png_export(spark, folder, out_dir).collect()
    rasters = pq.read_table(f"{folder}/image_rasters.parquet").to_pandas().set_index("image_id")
    for f in files:
        row = rasters.loc[f.image_id]
        with open(os.path.join(out_dir, f.path), "rb") as fh:
            rgba = decode_png(fh.read())
        assert rgba.shape == (row.height, row.width, 4)
        assert (rgba.reshape(-1, 4) == unpack_array(np.asarray(row.pixels))).all()


def test_temperature_tiles_pixels_match_direct_formula(spark, data_root, out_dir):
    folder = f"{data_root}/{SMALL}"
    obs = duckdb_result(folder, maps.GRID_CTE.replace("cells AS", "unused AS", 1).split(",\ncells AS")[0]
                        + "\nSELECT year, lat, lon, t FROM obs")
    pixels = maps.temperature_tiles(spark, folder, out_dir)
    sample = pixels.where("(px * 7 + py * 13) % 4001 = 0 and zoom in (0, 3)").toPandas()
    assert len(sample) > 0
    scale = sorted(maps.TEMPERATURE_SCALE)
    for r in sample.itertuples():
        z = r.zoom + 8
        lon = 360.0 * (256 * r.tile_x + r.px) / 2 ** z - 180
        lat = math.degrees(math.atan(math.sinh(math.pi * (1 - 2 * (256 * r.tile_y + r.py) / 2 ** z))))
        o = obs[obs.year == r.year]
        ds = []
        for a, b, t in zip(o.lat, o.lon, o.t):
            c = math.sin(math.radians(lat)) * math.sin(math.radians(a)) + math.cos(math.radians(lat)) * \
                math.cos(math.radians(a)) * math.cos(math.radians(lon) - math.radians(b))
            ds.append((6371 * math.acos(max(-1.0, min(1.0, c))), a, b, t))
        near = min(ds)
        temp = near[3] if near[0] < 1 else sum(t / d for d, _, _, t in ds) / sum(1 / d for d, _, _, _ in ds)
        if temp <= scale[0][0]:
            colour = scale[0][1]
        elif temp >= scale[-1][0]:
            colour = scale[-1][1]
        else:
            (v0, c0), (v1, c1) = next((a, b) for a, b in zip(scale, scale[1:]) if temp <= b[0])
            colour = tuple(math.floor(c0[i] + (c1[i] - c0[i]) * (temp - v0) / (v1 - v0) + 0.5) for i in range(3))
        assert (r.red, r.green, r.blue, r.alpha) == (*colour, 127)
    years = obs.year.nunique()
    assert pixels.count() == 85 * 256 * 256 * years
    assert pixels.select("year", "zoom", "tile_x", "tile_y").distinct().count() == 85 * years


def test_samples_follow_their_rules(spark, data_root):
    folder = f"{data_root}/sf0.01"
    pairs = set(_vectors(folder))
    strat = [(r.lang_index, r.high_score) for r in questions.stratified_question_sample(spark, folder).collect()]
    assert len(strat) == len(set(strat)) and set(strat) <= pairs
    for lang in {x for x, _ in pairs}:
        have = len({p for p in pairs if p[0] == lang})
        assert sum(1 for x, _ in strat if x == lang) == min(3, have)
    sample = [(r.lang_index, r.high_score) for r in questions.question_sample(spark, folder).collect()]
    assert len(sample) == len(set(sample)) == min(45, len(pairs)) and set(sample) <= pairs


def _split_table(src_folder, name, dst, key):
    os.makedirs(dst, exist_ok=True)
    table = pq.read_table(f"{src_folder}/{name}.parquet").to_pandas().sort_values(key)
    half = len(table) // 2
    return table.iloc[:half], table.iloc[half:]


def _write(df, path):
    import pyarrow as pa
    pq.write_table(pa.Table.from_pandas(df, preserve_index=False), path)


def test_observation_blocks_give_the_same_maps(spark, data_root, tmp_path):
    from orrery.functions.color import TEMPERATURE_SCALE
    from orrery.plans.interpolation import interpolate_points, world_grid
    from orrery.plans.tiles import interpolated_tiles, read_tile_pngs
    folder = f"{data_root}/{SMALL}"
    obs = weather.yearly_averages(spark, folder).select("year", "lat", "lon", "temperature").cache()
    one = world_grid(obs).toPandas().sort_values(["year", "lat", "lon"]).reset_index(drop=True)
    many = world_grid(obs, obs_block=2).toPandas().sort_values(["year", "lat", "lon"]).reset_index(drop=True)
    assert np.allclose(one.temperature, many.temperature, rtol=1e-9, atol=1e-9)
    targets = obs.select("year", "lat", "lon", F.col("lat").alias("k1"), F.col("lon").alias("k2"))
    a = interpolate_points(obs, targets, ["k1", "k2"], "k1 double, k2 double").toPandas()
    b = interpolate_points(obs, targets, ["k1", "k2"], "k1 double, k2 double", obs_block=2, target_block=3).toPandas()
    a, b = (x.sort_values(["year", "k1", "k2"]).reset_index(drop=True) for x in (a, b))
    assert np.allclose(a.temperature, b.temperature, rtol=1e-9, atol=1e-9)
    first = obs.where(F.col("year") == obs.agg(F.min("year")).first()[0])
    years = [first.first().year]
    fast, slow = str(tmp_path / "fast"), str(tmp_path / "slow")
    interpolated_tiles(first, TEMPERATURE_SCALE, 127, fast, "t").collect()
    interpolated_tiles(first, TEMPERATURE_SCALE, 127, slow, "t", obs_block=1).collect()
    p1 = read_tile_pngs(spark, fast, "t", years).toPandas().sort_values(["zoom", "tile_x", "tile_y", "py", "px"])
    p2 = read_tile_pngs(spark, slow, "t", years).toPandas().sort_values(["zoom", "tile_x", "tile_y", "py", "px"])
    assert len(p1) == 85 * 65536 and (p1.to_numpy() == p2.to_numpy()).all()


def test_title_word_containment_matches_enumeration(spark, data_root):
    from orrery.jobs import articles, words
    folder = f"{data_root}/odd"
    titles = sorted(set(articles.articles(spark, folder).toPandas().title))
    lexicon = sorted({w for w in pq.read_table(f"{folder}/lexicon.parquet").to_pandas().word if w})
    expected = []
    for title in titles:
        have = collections.Counter(title.replace(" ", "").lower())
        for word in lexicon:
            need = collections.Counter(word.lower())
            if all(have[c] >= n for c, n in need.items()):
                expected.append((title, word, "".join(sorted((have - need).elements()))))
    got = sorted(map(tuple, words.title_anagram_parts(spark, folder).toPandas().itertuples(index=False)))
    assert got == sorted(expected)


def test_image_export_replaces_images_on_a_rerun(spark, data_root, tmp_path):
    first, second = ({r.path for r in images.image_png_export(spark, f"{data_root}/sf0.001", str(tmp_path)).collect()}
                     for _ in range(2))
    assert first == second and first


def test_anomaly_tiles_of_a_rerun_are_those_of_its_own_years(spark, out_dir):
    from orrery.functions.color import DEVIATION_SCALE, scale_colors_np
    folder = f"{out_dir}/tables"
    spark.createDataFrame([("1", "1", 10.0, 20.0)], "stn string, wban string, lat double, lon double").write.parquet(
        f"{folder}/stations.parquet")

    def readings(years, name):  # made up: every year is three degrees (Fahrenheit 5.4) warmer than the one before
        rows = [("1", "1", 1, 1, 32.0 + 5.4 * (y - 2005), y) for y in years]
        spark.createDataFrame(rows, "stn string, wban string, month int, day int, temp_f double, year int").write.parquet(
            f"{folder}/{name}/readings.parquet")
        shutil.copytree(f"{folder}/stations.parquet", f"{folder}/{name}/stations.parquet")
        return maps.anomaly_tiles(spark, f"{folder}/{name}", f"{out_dir}/maps")

    first = readings([2005, 2007, 2010, 2011], "a")
    assert first.columns == ["year", "zoom", "tile_x", "tile_y", "px", "py", "red", "green", "blue", "alpha"]
    assert {r.year for r in first.select("year").distinct().collect()} == {2010, 2011}
    second = readings([2005, 2007, 2010], "b")
    colours = [tuple(r) for r in second.select("year", "red", "green", "blue", "alpha").distinct().collect()]
    assert colours == [(2010, *scale_colors_np(np.array([12.0]), DEVIATION_SCALE)[0].tolist(), 127)]
    assert second.count() == 85 * 65536


def test_files_go_to_any_storage(monkeypatch, tmp_path):
    from pyarrow.fs import FileSystem, LocalFileSystem, SubTreeFileSystem
    from orrery.sources import files
    store = SubTreeFileSystem(str(tmp_path), LocalFileSystem())

    class Stores(FileSystem):  # stands for an object store, which this test has none of
        @staticmethod
        def from_uri(address):
            return store, address.removeprefix("store://")

    monkeypatch.setattr(files, "FileSystem", Stores)
    for folder in ("store://bucket/maps", f"file:{tmp_path}/a b", str(tmp_path / "plain")):
        for content in (b"first", b"second"):
            files.write_file(folder, "x/1.png", content)
    assert [(tmp_path / f / "x/1.png").read_bytes() for f in ("bucket/maps", "a b", "plain")] == [b"second"] * 3


def test_question_clusters_and_their_members(spark, data_root):
    folder = f"{data_root}/odd"
    means = {r.mean_id: (r.x, r.y) for r in questions.question_kmeans(spark, folder).collect()}
    vectors = {int(r.question_id): (int(r.lang_index), int(r.high_score)) for r in
               duckdb_result(folder, questions.QUESTION_VECTORS_SQL).itertuples()}
    nearest = {q: min(means, key=lambda m: (math.dist(v, means[m]) ** 2, m)) for q, v in vectors.items()}
    names = questions.LANGUAGES
    clusters = collections.defaultdict(list)
    for q, m in nearest.items():
        clusters[m].append((names[vectors[q][0] // questions.LANG_SPREAD], vectors[q][1]))
    tops = {m: min(collections.Counter(n for n, _ in of).items(), key=lambda x: (-x[1], x[0])) for m, of in clusters.items()}
    members = {r.question_id: r for r in questions.question_cluster_members(spark, folder).collect()}
    assert set(members) == set(vectors)
    for q, r in members.items():
        assert (r.mean_id, r.dominant_language) == (nearest[q], tops[nearest[q]][0])
        assert r.language == names[vectors[q][0] // questions.LANG_SPREAD]
        assert r.distance == pytest.approx(math.dist(vectors[q], means[r.mean_id]))
    report = [tuple(r) for r in questions.question_cluster_report(spark, folder).collect()]
    scores = {m: sorted(s for _, s in of) for m, of in clusters.items()}
    assert sorted(report) == sorted((name, 100.0 * n / len(s), len(s), (s[(len(s) - 1) // 2] + s[len(s) // 2]) // 2)
                                    for m, (name, n) in tops.items() for s in [scores[m]])


def test_body_clusters_stand_still_at_the_end(spark, out_dir):
    # Made-up bodies: 32 places far apart, each with three bodies that lie close together.
    rows = [(i, "north", 100.0 * (i % 32) + i // 32, 50.0 * (i % 32), 1.0, 0.0, 0.0) for i in range(96)]
    spark.createDataFrame(rows, "body_id long, galaxy string, x double, y double, mass double, vx double, vy double").write.parquet(
        f"{out_dir}/bodies.parquet")
    got = bodies.body_clusters(spark, out_dir).orderBy("cluster").collect()
    assert [tuple(r) for r in got] == [(i, 100.0 * i + 1, 50.0 * i, 3, 2) for i in range(32)]
    drawn = bodies.cluster_seed_draw(spark, out_dir)
    assert drawn.columns == ["draw", "body_id", "x", "y"]
    assert {(r.body_id, r.x, r.y) for r in drawn.collect()} <= {(r[0], r[2], r[3]) for r in rows} and drawn.count() == 32


def test_interpolation_errors_leave_each_location_out(spark, out_dir):
    # Made-up stations: two lie within a kilometre of each other, and in 2006 there is only one.
    places = {"a": (10.0, 20.0), "b": (10.001, 20.001), "c": (-35.5, 170.0), "d": (80.0, -100.0), "e": (float("nan"), 1.0)}
    spark.createDataFrame([(k, None, *v) for k, v in places.items()], "stn string, wban string, lat double, lon double"
                          ).write.parquet(f"{out_dir}/stations.parquet")
    warm = {"a": 50.0, "b": 59.0, "c": 32.0, "d": -40.0, "e": 99.0}
    rows = [(k, None, 7, 1, t, 2005) for k, t in warm.items()] + [("c", None, 7, 1, 32.0, 2006)]
    spark.createDataFrame(rows, "stn string, wban string, month int, day int, temp_f double, year int").write.parquet(
        f"{out_dir}/readings.parquet")
    got = {(r.year, r.lat): r for r in maps.interpolation_errors(spark, out_dir).collect()}
    assert len(got) == 5 and got[2006, -35.5].predicted is None and got[2006, -35.5].error is None
    assert got[2005, 10.0].predicted == pytest.approx(15.0) and got[2005, 10.001].error == pytest.approx(5.0)

    def km(p, q):
        (a, b), (c, d) = (map(math.radians, x) for x in (p, q))
        return 6371 * math.acos(math.sin(a) * math.sin(c) + math.cos(a) * math.cos(c) * math.cos(b - d))

    for name in "cd":
        weights = {k: 1 / km(places[k], places[name]) for k in "abcd" if k != name}
        expected = sum(w * (warm[k] - 32) * 5 / 9 for k, w in weights.items()) / sum(weights.values())
        assert got[2005, places[name][0]].predicted == pytest.approx(expected, rel=1e-6)


def test_temperature_forecast_follows_the_seasons(spark, out_dir):
    # Made-up readings: waves over the year, reversed in the south; the last place has no earlier readings.
    draw = random.Random(5)
    places = [(f"{i}", None, lat, 10.0 * i) for i, lat in enumerate((60.0, 50.0, 5.0, -40.0, -45.0, 52.0))]
    rows = []
    for stn, _, lat, _ in places:
        for year in (2010, 2011, 2012)[2 * (stn == "5"):]:
            for month in range(1, 13):
                wave = lat / 3 * math.cos(2 * math.pi * (month - 7) / 12)
                rows.append((stn, None, month, 15, 32 + 1.8 * (20 - abs(lat) / 4 + wave + draw.uniform(-1, 1)), year))

    def results(name, rows):
        spark.createDataFrame(places, "stn string, wban string, lat double, lon double").write.parquet(
            f"{out_dir}/{name}/stations.parquet")
        spark.createDataFrame(rows, "stn string, wban string, month int, day int, temp_f double, year int").write.parquet(
            f"{out_dir}/{name}/readings.parquet")
        return {(r.date, r.lat): r for r in weather.temperature_forecast(spark, f"{out_dir}/{name}").collect()}

    got = results("a", rows)
    assert len(got) == 72 and all(r.predicted is not None for r in got.values())
    for lat in {p[2] for p in places} - {5.0}:
        errors = [abs(r.observed - r.predicted) for (_, at), r in got.items() if at == lat]
        assert sum(errors) / 12 < (8 if lat == 52.0 else 2)
    hot = results("b", [(*r[:4], r[4] + 50 * (r[5] == 2012), r[5]) for r in rows])
    assert all(hot[k].predicted == pytest.approx(r.predicted) for k, r in got.items())
    only = results("c", [r for r in rows if r[5] == 2012])
    assert len(only) == 72 and all(r.predicted is None for r in only.values())
