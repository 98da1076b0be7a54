"""Companion tracks, returning customers and compacted logs against plain Python."""

import datetime as dt
import random

import pytest

from starweave.operators.stretches import compact_copies, restore_copy

LOADS = [dt.datetime(2024, month, 1, 2) for month in range(1, 7)]


def test_compacted_log_restores_every_load(spark):
    dice, log = random.Random(6), []
    for key in range(12):
        for load in LOADS:
            if dice.random() < 0.8:
                log += [(key, dice.choice(["a", "A", "a ", None]), load)] * dice.choice([1, 1, 2])
    log += [(99, "x", LOADS[0]), (99, "y", LOADS[1]), (99, "x", LOADS[2]), (99, "x", LOADS[4]), (99, "x", LOADS[5])]
    frame = spark.createDataFrame(log, "id int, name string, date_integration timestamp_ntz")
    stretches = compact_copies(frame).checkpoint()
    for load in LOADS:
        restored = [tuple(r) for r in restore_copy(stretches, load).collect()]
        assert sorted(restored, key=str) == sorted({row for row in log if row[2] == load}, key=str)
    rows = stretches.collect()
    assert sum(r.loads for r in rows) == len(set(log))
    own = sorted((r.first_load, r.last_load, r["name"], r.loads) for r in rows if r.id == 99)
    assert own == [(LOADS[0], LOADS[0], "x", 1), (LOADS[1], LOADS[1], "y", 1), (LOADS[2], LOADS[2], "x", 1), (LOADS[4], LOADS[5], "x", 2)]
    # Neighbouring stretches of a record are apart.
    for a in rows:
        for b in rows:
            if (a.id, a["name"]) == (b.id, b["name"]) and a.last_load < b.first_load:
                assert LOADS.index(b.first_load) - LOADS.index(a.last_load) > 1
