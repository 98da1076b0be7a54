"""Packing documents into training sequences by the histogram of their lengths.

Shortest pack first: lengths are placed longest first, each into the open
sequences with the most room.  Sequences that hold the same lengths form a
pattern and are counted, not listed, so the plan depends on the number of
distinct lengths and not on that of documents.  Only the histogram, at most
``capacity`` counts, goes through the driver; documents then find their place
in the plan by their rank among those of equal length.

As many sequences are opened as the tokens fill.  Once all are open and a
document fits into none of them, it is cut at the largest gap and its rest
waits among the shorter lengths.  So every sequence is full.  The tokens that
fill no whole sequence get shorter ones, each a power of two long, which need
no padding either.

A document of more than ``capacity`` tokens is cut into full sequences and a
rest.  A NULL text is an empty one and still has its end id.  Repeated rows are
documents of their own.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starweave.llm.text import in_small_batches
from starweave.llm.tokens import encoder_of, ship_tokenizer
from starweave.session import new_run_dir

_RANK_BITS = 44


class Plan(NamedTuple):
    """Where pieces go, by length and rank; a row is a run of ranks that are treated alike.

    Rows are sorted by ``length`` and first ``rank``.  The i-th piece of a run puts its first ``taken`` tokens into
    sequence ``sequence + i`` at ``offset``; if that is not all, the rest has the length ``length - taken`` and the
    rank ``rest_rank + i``.
    """

    length: np.ndarray
    rank: np.ndarray
    taken: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    rest_rank: np.ndarray


def plan_packing(histogram: dict[int, int], capacity: int) -> Plan:
    """Place ``histogram[length]`` pieces of each length (1 .. capacity)."""
    counts = np.zeros(capacity + 1, object)
    for length, count in histogram.items():
        counts[length] = count
    total = sum(length * count for length, count in histogram.items())
    # Open patterns by their room: (-gap, first sequence, sequences, capacity).
    unopened, rest = divmod(total, capacity)
    sizes = [1 << bit for bit in range(capacity.bit_length()) if rest >> bit & 1]
    patterns = [(-size, unopened + i, 1, size) for i, size in enumerate(reversed(sizes))]
    heapq.heapify(patterns)
    rows, opened = [], 0
    for length in range(capacity, 0, -1):
        rank = 0
        while rank < counts[length]:
            left = counts[length] - rank
            if patterns and -patterns[0][0] >= length:
                gap, first, sequences, size = heapq.heappop(patterns)
            elif opened < unopened:
                gap, first, sequences, size = -capacity, opened, min(left, unopened - opened), capacity
                opened += sequences
            else:
                gap, first, sequences, size = heapq.heappop(patterns)
            placed, taken = min(left, sequences), min(length, -gap)
            rest_rank = counts[length - taken] if taken < length else 0
            rows.append((length, rank, taken, first, size + gap, rest_rank))
            if taken < length:
                counts[length - taken] += placed
            if placed < sequences:
                heapq.heappush(patterns, (gap, first + placed, sequences - placed, size))
            if taken < -gap:
                heapq.heappush(patterns, (gap + taken, first, placed, size))
            rank += placed
    rows.sort()
    return Plan(*np.array(rows, np.int64).reshape(-1, 6).T)


def place_pieces(plan: Plan, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, ...]:
    """(piece, start in the piece, length, sequence, offset) of all parts of pieces with a length and a rank each."""
    runs = (plan.length << _RANK_BITS) + plan.rank
    pieces, starts, out = np.arange(len(lengths)), np.zeros(len(lengths), np.int64), []
    while len(pieces):
        run = np.searchsorted(runs, (lengths << _RANK_BITS) + ranks, side="right") - 1
        taken, number = plan.taken[run], ranks - plan.rank[run]
        out.append((pieces, starts, taken, plan.sequence[run] + number, plan.offset[run]))
        on = taken < lengths
        pieces, starts, ranks = pieces[on], (starts + taken)[on], (plan.rest_rank[run] + number)[on]
        lengths = (lengths - taken)[on]
    return tuple(np.concatenate(columns) for columns in zip(*out)) if out else tuple(np.zeros((5, 0), np.int64))


_PIECES = "task bigint, length int, number bigint, doc_id bigint, start bigint, doc_tokens bigint, ids binary"


def _encode_pieces(definition, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of at most ``capacity`` tokens, numbered per task and length."""
    encode = partial(encoder_of(definition.value).encode, special_tokens=True)
    end = np.array([end_id], "<u4").tobytes()
    task, numbers = TaskContext.get().partitionId(), [0] * (capacity + 1)
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    names = [column.split()[0] for column in _PIECES.split(", ")]
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids = encode(text.as_py()) + end
            for start in range(0, len(ids) // 4, capacity):
                own = ids[4 * start : 4 * (start + capacity)]
                length = len(own) // 4
                rows.append((task, length, numbers[length], doc_id, start, len(ids) // 4, own))
                numbers[length] += 1
        columns = zip(*rows) if rows else [[]] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def pack_by_histogram(documents: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """(doc_id, start, length, ids, doc_tokens, sequence_id, offset) per piece of every document.

    ``ids`` are unsigned 32-bit integers, ``start`` counts the document's ids before the piece.
    """
    spark, folder = documents.sparkSession, new_run_dir(documents.sparkSession, "histogram-packing")
    definition = ship_tokenizer(spark, tokenizer)
    encoded = in_small_batches(documents).select("doc_id", "text").mapInArrow(
        lambda batches: _encode_pieces(definition, end_id, capacity, batches), _PIECES
    )
    # Written once, so that the numbers hold whatever happens to the tasks.
    encoded.write.option("compression", "zstd").parquet(folder)
    pieces = spark.read.parquet(folder)

    per_task = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    # At most one row per length.
    histogram = {row["length"]: row["n"] for row in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.sparkContext.broadcast(plan_packing(histogram, capacity))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(ranks, ["task", "length"]).select(
        "doc_id", "start", "length", "ids", "doc_tokens", (F.col("before") + F.col("number")).alias("rank")
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = (batch.column(c).to_numpy().astype(np.int64) for c in ("length", "rank"))
            piece, start, length, sequence, offset = place_pieces(plan.value, lengths, ranks)
            texts, rows = batch.column("ids").to_pylist(), pa.array(piece)
            ids = [texts[i][4 * a : 4 * (a + n)] for i, a, n in zip(piece.tolist(), start.tolist(), length.tolist())]
            columns = {
                "doc_id": batch.column("doc_id").take(rows),
                "start": pa.array(batch.column("start").to_numpy()[piece] + start),
                "length": pa.array(length),
                "ids": pa.array(ids, pa.binary()),
                "doc_tokens": batch.column("doc_tokens").take(rows),
                "sequence_id": pa.array(sequence),
                "offset": pa.array(offset),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return ranked.mapInArrow(
        place,
        "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint",
    )
