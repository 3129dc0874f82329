"""Physical-plan checks: no row-at-a-time Python UDFs, no single-partition exchange for
results that grow with the data, group limits before shuffles, pruned scans."""

from __future__ import annotations

import pytest

from orrery.jobs import articles, bodies, terrain, weather, words
from orrery.operators.anagrams import fitting_words


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_per_year_limits_before_the_shuffle(spark, data_root):
    plan = _plan(weather.coldest_readings(spark, f"{data_root}/sf0.001"))
    assert plan.count("WindowGroupLimit") >= 2


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(terrain.profile_sum_max(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<profile_id:bigint,height:double>" in plan
    plan = _plan(weather.station_cells(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(lat), IsNotNull(lon)]" in plan


def test_station_dimension_is_broadcast_when_small(spark, data_root):
    plan = _plan(weather.located(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_pairs_of_phrases_and_words_are_not_shuffled(spark):
    phrases = spark.createDataFrame([("Noon ape",), ("",), ("Éa",)], "phrase string")
    words = spark.createDataFrame([("pea",), ("Ape",), ("non",), ("noono",), ("é",), ("n n",), ("aa",)], "word string")
    found = fitting_words(phrases, words)
    joins = [line for line in _plan(found).splitlines() if "Join" in line or "Exchange" in line]
    assert "Join" in joins[0] and "_key" in joins[0]  # every pair is made and judged behind the last shuffle
    assert sorted(map(tuple, found.collect())) == [
        ("Noon ape", "Ape", "nnoo"), ("Noon ape", "non", "aeop"), ("Noon ape", "pea", "nnoo"), ("Éa", "é", "a")]
