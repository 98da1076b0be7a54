"""Bounds within a tile of vectors, and vectors with huge components."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starweave.llm.vector_search import Tile, top_k


def whole_scores(query, matrix):
    return [max(-(2**63), min(2**63 - 1, sum(int(a) * int(b) for a, b in zip(query, row)))) for row in matrix]


@pytest.mark.parametrize("spread", [1, 300, 1e12])
def test_a_single_tile_drops_candidates_and_stays_exact(spread):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 64))
    matrix = np.floor(256 * spread * (centres[rng.integers(0, 20, 3000)] + rng.normal(0, 0.2, (3000, 64))))
    matrix[50:60] = matrix[0]  # ties
    ids = rng.permutation(3000)
    tile = Tile(ids, matrix, np.abs(matrix).max())
    for row in range(0, 200, 10):
        found = sorted(zip(*(x.tolist() for x in tile.best(matrix[row], ids[row], 5, -(2**63)))), key=lambda x: (-x[1], x[0]))
        scores = zip(ids.tolist(), whole_scores(matrix[row], matrix))
        assert found == sorted((x for x in scores if x[0] != ids[row]), key=lambda x: (-x[1], x[0]))[:5]
    if tile.bounded:
        assert tile.scored < 0.7 * 20 * matrix.size


def test_huge_components(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, rng.normal(size=20).tolist()) for i in range(100)]
    vectors += [(100, [1e200] * 20), (101, [-1e200] + [0.0] * 19), (102, [1e30] * 20), (103, [float("inf")] * 20)]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v in vectors[:-1]}
    got = {}
    for r in top_k(frame, F.col("vec_id") % 50 == 0, 5).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert set(got) == {0, 50, 100}
    for query, found in got.items():
        others = [i for i in whole if i != query]
        scores = sorted(zip((-s for s in whole_scores(whole[query], [whole[i] for i in others])), others))[:5]
        assert sorted(found) == [(k + 1, i, -s) for k, (s, i) in enumerate(scores)]
