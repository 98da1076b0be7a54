"""Best-fit packing of documents into training sequences of a fixed length.

Sum-of-squares packing: a piece goes to the open sequence, of those it fits,
after which the squared counts of open sequences per remaining gap add up to
the least; a new one is opened only if it fits none.  This keeps the gaps
varied, so later pieces find one that they fill.  Pieces are placed longest
first.

A document longer than a sequence is cut into full pieces after a shorter
first one.  The pieces are dealt evenly over shards of about ``SHARD``
documents, each packed by one task, so no task grows with the corpus; a shard
leaves only a few sequences unfilled.  Full pieces are sequences of their own and
pass through without waiting for others, so long documents need no more memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm.text import in_small_batches
from starweave.llm.tokens import encoder_of, ship_tokenizer

SHARD = 10_000


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each length (1 .. capacity), longest first."""
    counts = np.zeros(capacity + 1, np.int64)  # open sequences per gap
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets, used = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        gap, fits = capacity, counts[size:] > 0
        if fits.any():
            # Moving a sequence from gap g to g - size changes the sum by 2 * (N(g - size) - N(g) + 1).
            change = 2 * (counts[: capacity - size + 1] - counts[size:] + 1)
            change[0] = 1 - 2 * counts[size]  # a full sequence is no longer open
            gap = size + int(np.where(fits, change, np.iinfo(np.int64).max).argmin())
            bins[i] = open_bins[gap].pop()
            counts[gap] -= 1
        else:
            bins[i], used = used, used + 1
        offsets[i] = capacity - gap
        if gap > size:
            open_bins[gap - size].append(int(bins[i]))
            counts[gap - size] += 1
    return bins, offsets


def tokenize_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """The pieces of every document: doc_id, piece, start, length and ids (unsigned 32-bit integers).

    A NULL text is an empty one and still has its end id.  Repeated rows are documents of their own.
    """
    definition: Broadcast = ship_tokenizer(documents.sparkSession, tokenizer)
    names = ["doc_id", "piece", "start", "length", "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = partial(encoder_of(definition.value).encode, special_tokens=True)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encode(text.as_py()) + end
                n = len(ids) // 4
                edges = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                rows += [(doc_id, k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return in_small_batches(documents).select("doc_id", "text").mapInArrow(cut, schema)


def pack_pieces(pieces: DataFrame, capacity: int, documents: int) -> DataFrame:
    """Add sequence_id and offset to rows with a ``length`` of 1 .. capacity.

    ``documents`` is the number of pieces that may be shorter than a sequence; it sets the number of shards.
    The other columns are kept.
    """
    shards, given = max(1, -(-documents // SHARD)), pieces.columns

    def packed(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(parts)
        bins, offsets = place(table.column("length").to_numpy(), capacity)
        yield from placed(table, bins, offsets)

    def placed(table: pa.Table, bins: np.ndarray, offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
        ids = (table.column("__shard").to_numpy() << 32) + bins
        table = table.select(given).append_column("sequence_id", pa.array(ids, pa.int64()))
        yield from table.append_column("offset", pa.array(offsets, pa.int64())).to_batches()

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A partition holds whole shards, one after the other.
        waiting: list[pa.RecordBatch] = []
        last, full = None, 0
        for batch in batches:
            shard = batch.column("__shard").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(shard)) + 1).tolist(), len(shard)]
            for low, high in zip(edges, edges[1:]):
                if high > low and waiting and last != shard[low]:
                    yield from packed(waiting)
                    waiting = []
                if high > low and shard[low] < 0:
                    full = full if last == shard[low] else 0
                    pieces = pa.Table.from_batches([batch.slice(low, high - low)])
                    yield from placed(pieces, np.arange(full, full + high - low), np.zeros(high - low, np.int64))
                    full += high - low
                elif high > low:
                    waiting.append(batch.slice(low, high - low))
                last = shard[low] if high > low else last
        if waiting:
            yield from packed(waiting)

    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("bigint"), "offset": F.lit(0).cast("bigint")}).schema
    shard = F.pmod(F.xxhash64(*given), F.lit(shards).cast("bigint"))
    return (
        # Full pieces have shards of their own, with numbers below zero.
        pieces.withColumn("__shard", F.when(F.col("length") == capacity, -1 - shard).otherwise(shard))
        .repartition("__shard")
        .sortWithinPartitions("__shard", *given)
        .mapInArrow(fill, schema)
    )


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Every piece of every document with its ids and its place: doc_id, piece, ..., sequence_id, offset."""
    pieces = tokenize_pieces(documents, tokenizer, end_id, capacity)
    return pack_pieces(pieces, capacity, documents.count())
