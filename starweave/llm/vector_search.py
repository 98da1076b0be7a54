"""Exact nearest neighbours by inner product over integer vectors.

Each task lays its candidates out by dimension, in tiles.  For a query it adds
up the scores one block of dimensions after the other.  What the remaining
dimensions can still add is at most the product of the two remaining lengths;
candidates that cannot reach the query's k-th best score so far are dropped and
the survivors are moved together before the next block.  A tile finishes the
scores of its most promising candidates after the first block, so even the first
tile has such a score to compare with.  Nothing is approximate.

The queries are sent to the tasks in batches of at most ``QUERY_BYTES``,
whatever their number; each task returns k candidates per query at most.

Components are floor(256 * x).  Rows without an id or a vector, and vectors
with a component that is NULL or not finite, take no part, neither do vectors
of another length than the query's, nor a query's own row.  Repeated rows are
candidates, and queries, of their own.  Equal scores go to the smaller id.
Scores beyond 64 bits count as the largest or smallest such number.  Vectors with
components beyond ``LARGE`` are scored in whole Python integers, without bounds.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TILE = 16_384
DIMENSIONS = 16
QUERY_BYTES = 32 << 20
LARGE = 1 << 20
_INT64 = np.iinfo(np.int64)


def quantised(vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Row numbers and floor(256 * x) matrices of the usable vectors, by their length."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = np.asarray(vectors.value_lengths().fill_null(0))
    values = np.asarray(vectors.flatten().cast(pa.float64()).fill_null(np.nan))
    starts = np.cumsum(lengths) - lengths
    out = {}
    for n in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == n)
        matrix = np.floor(256 * values[starts[rows][:, None] + np.arange(n)])
        usable = np.isfinite(matrix).all(axis=1)
        if usable.any():
            out[int(n)] = rows[usable], matrix[usable]
    return out


def _integers(matrix: np.ndarray) -> np.ndarray:
    """The same numbers as Python integers, which have no largest."""
    return np.vectorize(int, otypes=[object])(matrix)


class Tile:
    """Candidates of one vector length, by dimension."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray, largest_query: float):
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        # The smallest type in which every sum is exact, if there is one.
        most = max(1.0, np.abs(matrix).max()) * max(1.0, largest_query) * matrix.shape[1]
        self.bounded = most < 2**53
        self.columns = matrix[order].T.astype(np.float32 if most < 2**24 else np.float64, order="C")
        if self.bounded:
            squares = np.square(self.columns[::-1], dtype=np.float64).cumsum(axis=0)[::-1]
            self.rest = np.sqrt(squares[DIMENSIONS::DIMENSIONS])  # length left after each block
        self.scored = 0  # components that searches multiplied

    @functools.cached_property
    def _exact(self) -> np.ndarray:
        return _integers(self.columns)

    def best(self, query: np.ndarray, own: int, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best candidates that reach ``least``; the first ids of equal scores."""
        if self.bounded and np.abs(query).max() <= LARGE:
            ids, scores = self._survivors(query.astype(self.columns.dtype), own, k, least)
        else:
            ids, scores = self.ids, np.clip(_integers(query) @ self._exact, _INT64.min, _INT64.max)
        found = np.flatnonzero((scores >= least) & (ids != own))
        if len(found) > k:
            edge = np.partition(scores[found], len(found) - k)[len(found) - k]
            above = found[scores[found] > edge]
            found = np.concatenate([above, found[scores[found] == edge][: k - len(above)]])
        return ids[found], scores[found].astype(np.int64)

    def _survivors(self, query: np.ndarray, own: int, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of all candidates that may be among the k best."""
        lengths = np.sqrt(np.square(query.astype(np.float64))[::-1].cumsum()[::-1])
        ids, columns, alive, scores = self.ids, self.columns, None, 0
        for block, start in enumerate(range(0, len(query), DIMENSIONS)):
            end = start + DIMENSIONS
            scores = scores + query[start:end] @ columns[start:end]
            self.scored += columns[start:end].size
            if end >= len(query):
                break
            if start == 0:
                others = np.flatnonzero(ids != own)
                if len(others) >= k:
                    # Any k whole scores are a limit; those that lead so far make a high one.
                    leading = others[np.argpartition(scores[others], len(others) - k)[len(others) - k :]]
                    least = max(least, (scores[leading] + query[end:] @ columns[end:, leading]).min())
            rest = self.rest[block] if alive is None else self.rest[block][alive]
            # A little more than the bound, for the rounding of the lengths.
            hopeful = np.flatnonzero(scores + (rest * lengths[end] * (1 + 1e-6) + 1) >= least)
            if 2 * len(hopeful) < len(rest):
                alive = hopeful if alive is None else alive[hopeful]
                ids, scores, columns = ids[hopeful], scores[hopeful], columns[:, hopeful]
        return ids, scores


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best rows of (vec_id, embedding) for every query row."""
    rows = vectors.select("vec_id", "embedding").where("vec_id is not null and embedding is not null")
    queries = rows.where(is_query)
    spark = vectors.sparkSession
    total = queries.agg(F.sum(8 * (F.size("embedding") + 2))).first()[0] or 0
    batches = -(-total // QUERY_BYTES) or 1
    found = None
    for number in range(batches):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(batches)) == number).toArrow()
        ids = own.column("vec_id").to_numpy().astype(np.int64)
        sent = spark.sparkContext.broadcast({n: (ids[r], m) for n, (r, m) in quantised(own.column("embedding")).items()})
        part = rows.mapInArrow(
            lambda batches, sent=sent: _search(sent.value, k, batches),
            "query_id bigint, query_row bigint, vec_id bigint, score bigint",
        ).withColumn("query_row", F.col("query_row") * batches + number)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("query_id", "query_row").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search(queries: dict, k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    best = {n: [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(ids) for n, (ids, _) in queries.items()}
    largest = {n: min(np.abs(matrix).max(), LARGE) for n, (_, matrix) in queries.items()}

    def search(waiting: list[pa.RecordBatch]) -> None:
        table = pa.Table.from_batches(waiting)
        candidates = table.column("vec_id").to_numpy().astype(np.int64)
        for n, (rows, matrix) in quantised(table.column("embedding")).items():
            if n not in queries:
                continue
            large = np.abs(matrix).max(axis=1) > LARGE
            for part in (~large, large):
                if part.any():
                    search_tile(Tile(candidates[rows[part]], matrix[part], largest[n]), n)

    def search_tile(tile: Tile, n: int) -> None:
        for i, (own, query) in enumerate(zip(*queries[n])):
            ids, scores = best[n][i]
            more_ids, more = tile.best(query, own, k, scores[-1] if len(scores) == k else _INT64.min)
            if len(more):
                ids, scores = np.concatenate([ids, more_ids]), np.concatenate([scores, more])
                order = np.lexsort((ids, ~scores))[:k]
                best[n][i] = ids[order], scores[order]

    waiting, size = [], 0
    for batch in batches:
        for low in range(0, batch.num_rows, TILE):
            waiting.append(batch.slice(low, TILE))
            size += waiting[-1].num_rows
            if size >= TILE:
                search(waiting)
                waiting, size = [], 0
    if size:
        search(waiting)
    row = 0
    for n, (ids, _) in queries.items():
        counts = [len(x) for x, _ in best[n]]
        columns = [
            np.repeat(ids, counts),
            np.repeat(np.arange(row, row + len(ids)), counts),
            *(np.concatenate([x[i] for x in best[n]]) for i in range(2)),
        ]
        row += len(ids)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in columns], names=["query_id", "query_row", "vec_id", "score"]
        )
