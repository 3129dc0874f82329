"""Streams that merge micro-batches into tables; all rows are made up for these tests."""

from __future__ import annotations

import datetime
import json
import random

from orrery.jobs.signals import run_signal_stream
from orrery.operators.signals import applied_updates, change_rows, last_applied
from orrery.streaming.signals import read_signal_changes

UPDATES = "update_id long, cell string, seq long, name string, value double, sent_at timestamp_ntz"


def _updates(n: int, seed: int) -> list[tuple]:
    """Two thirds of the updates belong to one cell; some are late, repeated, unknown or null."""
    draw = random.Random(seed)
    return [(i, draw.choice(["busy", "busy", "x", "y"]), max(0, i + draw.choice([0, 0, 0, -30])), draw.choice("aabcd"),
             draw.choice([None, 0.0, 1.0, 2.0, 3.0]), None) for i in range(n)]


def _replay(updates: list[tuple]) -> list[tuple]:
    """Every update in turn, with one state for each cell."""
    state: dict[str, dict] = {}
    out = []
    for update_id, cell, seq, name, value, _ in updates:
        known = state.setdefault(cell, {"seq": -1})
        if name in "abc" and value is not None and seq > known["seq"]:
            known |= {"seq": seq, name: value}
            if {"a", "b", "c"} <= set(known):
                d = known["b"] ** 2 - 4 * known["a"] * known["c"]
                if d != known.get("d"):
                    out.append((cell, seq, update_id, d))
                known["d"] = d
    return sorted(out)


def test_a_busy_cell_is_split_without_changing_its_changes(spark):
    updates = _updates(2000, 1)
    df = spark.createDataFrame(updates, UPDATES).repartition(3)
    assert sorted(map(tuple, change_rows(df, bucket_size=40).collect())) == _replay(updates)
    applied = applied_updates(df.where("cell = 'busy'"), bucket_size=40)
    plan = applied._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(cell" in plan and "_bucket" in plan
    assert last_applied(applied).count() == 3


def test_change_stream_continues_from_kept_inputs(spark, out_dir):
    updates = _updates(900, 2)
    for part in range(3):
        rows = spark.createDataFrame(updates[part * 300:(part + 1) * 300], UPDATES)
        rows.coalesce(1).write.mode("append").parquet(f"{out_dir}/in/signal_updates.parquet")
        run_signal_stream(spark, f"{out_dir}/in", f"{out_dir}/out")
        run_signal_stream(spark, f"{out_dir}/in", f"{out_dir}/out")  # nothing new: nothing happens
    assert sorted(map(tuple, read_signal_changes(spark, f"{out_dir}/out").collect())) == _replay(updates)
