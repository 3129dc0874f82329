"""Nearest stations equal a comparison of all pairs, wherever the stations lie."""

import math
import random

from orrery.plans.nearest import nearest_stations

FIELDS = "stn string, wban string, lat double, lon double"


def angle(a, b):
    if a == b:
        return 0.0
    if a[0] == -b[0] and abs(a[1] - b[1]) == 180:
        return math.pi
    (p, q), (r, s) = [[math.radians(v) for v in x] for x in (a, b)]
    return math.acos(max(-1, min(1, math.sin(p) * math.sin(r) + math.cos(p) * math.cos(r) * math.cos(q - s))))


def by_all_pairs(rows):
    order = lambda key: tuple((part is not None, part or "") for part in key)
    result = {}
    for row in set(rows):
        others = [(angle(row[2:], o[2:]), o[2:], order(o[:2]), o[:2]) for o in set(rows) if o[:2] != row[:2]]
        if others:
            result[row] = min(others)
    return result


def assert_equals_all_pairs(spark, rows):
    got = {(r.stn, r.wban, r.lat, r.lon): r for r in nearest_stations(spark.createDataFrame(rows, FIELDS)).collect()}
    expected = by_all_pairs(rows)
    assert got.keys() == expected.keys()
    for row, (distance, _, _, key) in expected.items():
        assert abs(got[row].distance_km - 6371 * distance) < 1e-3
        assert (got[row].nearest_stn, got[row].nearest_wban) == key


def test_crowded_and_lonely_stations(spark):
    draw = random.Random(4)
    rows = [(f"c{i}", None, 50 + draw.randrange(400) / 1000, 8 + draw.randrange(400) / 1000) for i in range(250)]
    rows += [(None, f"w{i}", draw.uniform(-90, 90), draw.uniform(-180, 180)) for i in range(60)]
    rows += [("far", "1", -75.0, 120.0), ("pole", None, 90.0, 0.0), ("zero", None, 0.0, 0.0), ("edge", None, 0.0, 180.0)]
    assert_equals_all_pairs(spark, rows)


def test_shared_places_keys_and_rows(spark):
    # One key at three places, several keys at one place, and repeated rows.
    rows = [("a", "1", 10.0, 10.0), ("a", "1", 10.001, 10.0), ("a", "1", 10.002, 10.0), ("b", None, 11.0, 10.0),
            (None, None, 11.0, 10.0), ("c", None, 11.0, 10.0), ("c", None, 11.0, 10.0), (None, "2", -11.0, -170.0)]
    assert_equals_all_pairs(spark, rows)


def test_a_station_without_others_has_no_row(spark):
    assert_equals_all_pairs(spark, [("a", "1", 10.0, 10.0), ("a", "1", 20.0, 10.0)])
    assert_equals_all_pairs(spark, [])


def test_crowds_are_not_compared_in_pairs(spark):
    """3,000 stations within a degree, and one far away that widens the area."""
    draw = random.Random(5)
    rows = [(f"s{i}", None, 40 + draw.random(), 40 + draw.random()) for i in range(3000)] + [("far", None, -40.0, -140.0)]
    found = nearest_stations(spark.createDataFrame(rows, FIELDS))
    assert found.count() == len(rows)
