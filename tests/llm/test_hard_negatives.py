"""Hard negatives against scores of all pairs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starweave.llm import hard_negatives
from starweave.llm.hard_negatives import mine_hard_negatives, vertical_scan

SCHEMA = "vec_id bigint, label int, embedding array<double>, score string"


def by_brute_force(rows, is_anchor, positives=5, negatives=3, low=50, high=95):
    usable = [
        (i, label, [int(np.floor(256 * x)) for x in vector])
        for i, label, vector, _ in rows
        if i is not None and label is not None and vector and all(x is not None and np.isfinite(x) for x in vector)
    ]
    clip = lambda x: min(max(x, -(2**63)), 2**63 - 1)
    out = []
    for i, label, own in usable:
        if is_anchor(i):
            others = [(-clip(sum(map(int.__mul__, own, v))), j, other) for j, other, v in usable if j != i and len(v) == len(own)]
            for score, positive, _ in sorted(x for x in others if x[2] == label)[:positives]:
                hard = sorted(x for x in others if x[2] != label and low * -score <= 100 * -x[0] <= high * -score)
                out += [(i, positive, rank + 1, j, -score, -s) for rank, (s, j, _) in enumerate(hard[:negatives])]
    return sorted(out)


@pytest.mark.parametrize("tile", [7, 4096])
def test_same_as_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(hard_negatives, "TILE", tile)
    monkeypatch.setattr(hard_negatives, "ANCHORS", tile)
    dice = np.random.default_rng(4)
    centres = dice.normal(size=(4, 20))
    rows = []
    for i in range(150):
        vector = (centres[i % 4] + dice.normal(size=20)).round(1 if i % 2 else 3).tolist()
        rows.append((i, i % 4 if i % 11 else None, vector, "clash"))
    rows += [(200, 1, None, None), (None, 1, [0.5] * 20, None), (201, 1, [None, *[0.1] * 19], None)]
    rows += [(202, 1, [float("nan")] * 20, None), (203, 1, [], None), (204, 1, [0.3] * 7, None), (205, 2, [0.3] * 7, None)]
    rows += [(206, 2, rows[2][2], None), (207, 3, rows[2][2], None), (210, 1, [0.0] * 20, None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, mine_hard_negatives(frame, F.col("vec_id") % 5 == 0).collect()))
    assert got and got == by_brute_force(rows, lambda i: i % 5 == 0)


def test_repeated_rows_huge_components_and_no_rows(spark):
    # Ids that repeat are no match of each other; components beyond 64 bits count as the largest score.
    rows = [(5, 1, [1e200, 1.0], None), (6, 1, [1e200, 2.0], None), (7, 2, [1.0, 1.0], None), (7, 2, [1.0, 1.0], None)]
    rows += [(10, 1, [1.0, 0.0], None), (10, 1, [1.0, 0.0], None), (11, 1, [1.0, 1.0], None), (12, 3, [0.75, 5.0], None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, mine_hard_negatives(frame, F.col("vec_id") % 5 == 0).collect()))
    assert got == by_brute_force(rows, lambda i: i % 5 == 0)
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, F.lit(True)).collect() == []


def test_most_candidates_leave_before_the_last_dimensions():
    dice = np.random.default_rng(5)
    columns, query = dice.integers(-20, 20, (64, 5000)), dice.integers(-20, 20, 64)
    query[:8] *= 20
    seen = []

    def hopeful(least, most):
        seen.append(len(least))
        return most >= 20_000

    places, scores = vertical_scan(columns, query, hopeful)
    want = query @ columns
    assert sorted(places) == np.flatnonzero(want >= 20_000).tolist() and (scores == want[places]).all()
    assert seen[-1] < 0.2 * seen[0]
