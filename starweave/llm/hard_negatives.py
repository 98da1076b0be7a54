"""Hard negatives for contrastive training: near rows of another label.

An anchor's positives are its best matches of the same label.  A row of another
label is a hard negative for one of them if its score lies within a window
below the positive's: near enough to be hard, not so near that it may be an
unlabelled positive.

The vectors are stored by dimension, in tiles.  An anchor reads a tile's
dimensions by falling size of its own components, so the first few decide most
of each score.  From the smallest and largest value of every dimension follows
what those not yet read can still add; rows that can no longer be among the best
or within a window leave the candidates.  What stays has its exact score.

Anchors are gathered in blocks, and each block is sent to every tile, so no task
and not the driver holds all anchors or all rows.

Components are floor(256 * x).  Rows without an id, a label or a vector, and
vectors with a component that is NULL or not finite, take no part; vectors of
different lengths do not meet.  Equal scores go to the smaller id.  Rows with the
anchor's id are no match of it; other repeated rows count each.  Scores beyond
64 bits count as the largest or smallest such number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.llm.vector_search import quantised

TILE = 8192
ANCHORS = 1024
DIMENSIONS = 8
_INT64 = np.iinfo(np.int64)
_TILE = pa.schema(
    [("place", pa.int64()), ("size", pa.int64()), ("ids", pa.binary()), ("labels", pa.binary()), ("values", pa.binary())]
)
_TILE_COLUMNS = "place bigint, size bigint, ids binary, labels binary, values binary"
Bounds = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _by_dimension(rows: pa.Table) -> pa.Table:
    """The vectors of a place as one row per vector length, ordered by label and id."""
    out, (ids, labels) = [], (rows.column(c).to_numpy().astype("<i8") for c in ("vec_id", "label"))
    for size, (own, matrix) in quantised(rows.column("embedding")).items():
        order = np.lexsort((ids[own], labels[own]))
        row = {"place": rows.column("place")[0].as_py(), "size": size, "values": matrix[order].T.astype("<f8").tobytes()}
        out.append(row | {"ids": ids[own][order].tobytes(), "labels": labels[own][order].tobytes()})
    return pa.Table.from_pylist(out, schema=_TILE)


def _placed(vectors: DataFrame, rows_each: int) -> tuple[DataFrame, int]:
    """Tiles of about ``rows_each`` vectors, and the number of places they are in."""
    places = max(1, -(-vectors.count() // rows_each))
    place = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(places)).cast("bigint")
    return vectors.withColumn("place", place).groupBy("place").applyInArrow(_by_dimension, _TILE_COLUMNS), places


def vertical_scan(columns: np.ndarray, query: np.ndarray, hopeful: Bounds) -> tuple[np.ndarray, np.ndarray]:
    """Places and exact scores of the columns that stay hopeful.

    ``hopeful`` gets the least and greatest score that each candidate can still have.
    """
    order = np.argsort(-np.abs(query), kind="stable")
    ends = np.stack([query * columns.min(axis=1), query * columns.max(axis=1)])[:, order]
    # What the dimensions from each place on can add at least and at most.
    least, most = (np.append(np.cumsum(x[::-1])[::-1], 0) for x in (ends.min(axis=0), ends.max(axis=0)))
    alive, scores = np.arange(columns.shape[1]), 0
    for start in range(0, len(query), DIMENSIONS):
        now, end = order[start : start + DIMENSIONS], min(start + DIMENSIONS, len(query))
        scores = scores + query[now] @ columns[now]
        kept = hopeful(scores + least[end], scores + most[end])
        # Moving the survivors together pays once they are few, and settles the last dimensions' verdict.
        if 2 * np.count_nonzero(kept) < len(kept) or end == len(query):
            alive, scores, columns = alive[kept], scores[kept], columns[:, kept]
    return alive, scores


def _among_best(k: int) -> Bounds:
    """Candidates that can still be one of the k best."""

    def hopeful(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        if len(least) <= k:
            return np.ones(len(least), bool)
        return (most >= np.partition(least, len(least) - k)[len(least) - k]).astype(bool)

    return hopeful


class _Meeting:
    """A block of anchors and a tile of candidates of the same vector length."""

    def __init__(self, anchors: dict, tile: dict):
        self.anchors, self.anchor_labels = (np.frombuffer(anchors[c], "<i8") for c in ("ids", "labels"))
        self.ids, self.labels = (np.frombuffer(tile[c], "<i8") for c in ("ids", "labels"))
        queries, columns = (np.frombuffer(x["values"], "<f8").reshape(x["size"], -1) for x in (anchors, tile))
        # The smallest type in which every sum is exact.
        largest = float(np.abs(queries).max()) * float(np.abs(columns).max()) * len(columns)
        kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else object
        as_kind = np.vectorize(int, otypes=[object]) if kind is object else lambda x: x.astype(kind)
        self.queries, self.columns = as_kind(queries.T), as_kind(columns)

    def search(self, anchor: int, own_label: bool, hopeful: Bounds) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the hopeful rows with or without the anchor's label, the best first."""
        first, last = np.searchsorted(self.labels, self.anchor_labels[anchor] + np.array([0, 1]))
        parts = [(first, last)] if own_label else [(0, first), (last, len(self.ids))]
        ids, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for low, high in parts:
            if low < high:
                places, found = vertical_scan(self.columns[:, low:high], self.queries[anchor], hopeful)
                ids.append(self.ids[low:high][places])
                scores.append(np.array([min(max(int(s), _INT64.min), _INT64.max) for s in found], np.int64))
        ids, scores = np.concatenate(ids), np.concatenate(scores)
        order = np.lexsort((ids, ~scores))
        order = order[ids[order] != self.anchors[anchor]]
        return ids[order], scores[order]


def _batch(names: list[str], rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def _positives(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in batch.to_pylist():
            meeting, rows = _Meeting(pair["anchors"], pair["tile"]), []
            for i, own in enumerate(meeting.anchors):
                # Rows with the anchor's own id are left out afterwards.
                ids, scores = meeting.search(i, True, _among_best(k + np.count_nonzero(meeting.ids == own)))
                rows += [(pair["anchors"]["place"], pair["anchors"]["size"], i, *x) for x in zip(ids[:k], scores[:k])]
            yield _batch(["place", "size", "anchor", "vec_id", "score"], rows)


def _negatives(k: int, low: int, high: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["place", "size", "anchor", "anchor_id", "positive", "positive_id", "positive_score", "vec_id", "score"]
    for batch in batches:
        for pair in batch.to_pylist():
            meeting, rows = _Meeting(pair["anchors"], pair["tile"]), []
            windows: dict[int, list[tuple]] = {}
            for x in pair["anchors"]["positives"] or []:
                bottom, top = -(-low * x["score"] // 100), high * x["score"] // 100
                if bottom <= top:
                    windows.setdefault(x["anchor"], []).append((bottom, top, x["rank"], x["vec_id"], x["score"]))
            for i, own in windows.items():
                lowest, highest = min(w[0] for w in own), max(w[1] for w in own)
                within = lambda least, most: ((most >= lowest) & (least <= highest)).astype(bool)
                ids, scores = meeting.search(i, False, within)
                for bottom, top, *positive in own:
                    # Scores fall, so a window is a run of them.
                    first, last = np.searchsorted(~scores, [~top, ~bottom + 1])
                    found = slice(first, min(first + k, last))
                    key = (pair["anchors"]["place"], pair["anchors"]["size"], i, meeting.anchors[i], *positive)
                    rows += [(*key, *x) for x in zip(ids[found], scores[found])]
            yield _batch(names, rows)


def _meet(blocks: DataFrame, tiles: DataFrame, places: int) -> DataFrame:
    """Every block of anchors beside every tile."""
    # More partitions than places, so that few places share a task.
    spread = 4 * places
    sent = blocks.select(
        F.struct("*").alias("anchors"), "size", F.explode(F.sequence(F.lit(0), F.lit(places - 1))).alias("at")
    ).repartition(spread, "at", "size")
    held = tiles.select(F.struct("*").alias("tile"), "size", F.col("place").cast("int").alias("at"))
    return sent.join(held.repartition(spread, "at", "size"), ["at", "size"]).select("anchors", "tile")


def _first(rows: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The k best rows of each key with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95)
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) from (vec_id, label, embedding).

    For each anchor and each of its ``positives`` best matches of the same label: the ``negatives`` best rows of
    another label whose score is within ``window``, in percent of the positive's.
    """
    usable = vectors.select("vec_id", F.col("label").cast("bigint").alias("label"), "embedding").dropna()
    tiles, places = _placed(usable, TILE)
    blocks, _ = _placed(usable.where(is_anchor), ANCHORS)
    tiles, blocks = tiles.checkpoint(), blocks.checkpoint()

    key = ["place", "size", "anchor"]
    near = _meet(blocks, tiles, places).mapInArrow(
        lambda batches: _positives(positives, batches),
        "place bigint, size bigint, anchor bigint, vec_id bigint, score bigint",
    )
    found = _first(near, key, positives)
    found = found.groupBy("place", "size").agg(
        F.collect_list(F.struct("anchor", "rank", "vec_id", "score")).alias("positives")
    )
    hard = _meet(blocks.join(found, ["place", "size"]), tiles, places).mapInArrow(
        lambda batches: _negatives(negatives, *window, batches),
        "place bigint, size bigint, anchor bigint, anchor_id bigint, positive bigint, positive_id bigint, "
        "positive_score bigint, vec_id bigint, score bigint",
    )
    return _first(hard, [*key, "positive"], negatives).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
