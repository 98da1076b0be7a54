"""Token-id files: the corpus as one long sequence of ids, in document order.

A file is a Parquet table, so that Spark commits and reads it in any store.
Each row is a page: whole consecutive documents, about a million ids.  A
page keeps its ids in blocks of 256 by patched frame of reference: the
block's minimum is subtracted, the rest packed at the width that holds a
chosen share of the block's values, and the values that need more bits are
kept in a list of exceptions.  ``starts`` gives the word at which each block
begins, so a reader can unpack any block alone.

Documents are ordered by ``doc_id`` (NULL first), repeated ids by text.  A
NULL text is an empty one; every document ends with the end id.  An empty
table gives an empty file.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.llm.text import in_small_batches
from starweave.llm.tokens import encoder_of, ship_tokenizer

BLOCK = 256
PAGE_IDS = 1 << 20
PAGE_SCHEMA = (
    "shard int, page int, start bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "minimums binary, widths binary, starts binary, packed binary, exception_at binary, exceptions binary"
)


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 256 values as rows of 4 * width 64-bit words."""
    groups = values.reshape(-1, 64)
    words = np.zeros((len(groups), width), np.uint64)
    for i in range(64 if width else 0):
        word, bit = divmod(i * width, 64)
        words[:, word] |= groups[:, i] << np.uint64(bit)
        if bit + width > 64:
            words[:, word + 1] |= groups[:, i] >> np.uint64(64 - bit)
    return words.reshape(-1, 4 * width)


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    """The inverse of ``_pack``."""
    groups = words.reshape(-1, width) if width else words.reshape(-1, 1)
    values = np.zeros((len(words) * 4, 64), np.uint64)
    for i in range(64 if width else 0):
        word, bit = divmod(i * width, 64)
        values[:, i] = groups[:, word] >> np.uint64(bit)
        if bit + width > 64:
            values[:, i] |= groups[:, word + 1] << np.uint64(64 - bit)
    return (values & np.uint64((1 << width) - 1)).reshape(-1, BLOCK)


def encode_blocks(ids: np.ndarray, share: float = 0.9) -> dict[str, bytes]:
    """Pack ids; ``share`` of each block's values sets its width, the rest are exceptions."""
    blocks = -(-len(ids) // BLOCK)
    values = np.full(blocks * BLOCK, ids[-1] if len(ids) else 0, np.uint64)
    values[: len(ids)] = ids
    values = values.reshape(-1, BLOCK)
    minimums = values.min(axis=1) if blocks else np.zeros(0, np.uint64)
    values = values - minimums[:, None]
    ranked = np.partition(values, int(share * (BLOCK - 1)), axis=1)[:, int(share * (BLOCK - 1))]
    widths = np.ceil(np.log2(ranked.astype(np.float64) + 1)).astype(np.uint8)
    starts = np.concatenate([[0], np.cumsum(4 * widths.astype(np.uint32))]).astype("<u4")
    over = values >> widths[:, None].astype(np.uint64) > 0
    at = np.flatnonzero(over).astype("<u4")
    packed = np.zeros(int(starts[-1]), "<u8")
    kept = np.where(over, np.uint64(0), values)
    for width in np.unique(widths[widths > 0]):
        rows = np.flatnonzero(widths == width)
        packed[starts[rows][:, None] + np.arange(4 * width)] = _pack(kept[rows], int(width))
    return {
        "minimums": minimums.astype("<u4").tobytes(),
        "widths": widths.tobytes(),
        "starts": starts.tobytes(),
        "packed": packed.tobytes(),
        "exception_at": at.tobytes(),
        "exceptions": values[over].astype("<u4").tobytes(),
    }


def decode_blocks(page: dict[str, bytes], first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of blocks first .. last - 1 (all by default), the last one padded."""
    widths = np.frombuffer(page["widths"], np.uint8)[first:last]
    starts = np.frombuffer(page["starts"], "<u4")[first : first + len(widths)].astype(np.int64)
    packed = np.frombuffer(page["packed"], "<u8")
    values = np.zeros((len(widths), BLOCK), np.uint64)
    for width in np.unique(widths[widths > 0]):
        rows = np.flatnonzero(widths == width)
        values[rows] = _unpack(packed[starts[rows][:, None] + np.arange(4 * width)], int(width))
    at = np.frombuffer(page["exception_at"], "<u4").astype(np.int64)
    low, high = np.searchsorted(at, [first * BLOCK, (first + len(widths)) * BLOCK])
    values.reshape(-1)[at[low:high] - first * BLOCK] = np.frombuffer(page["exceptions"], "<u4")[low:high]
    minimums = np.frombuffer(page["minimums"], "<u4")[first : first + len(widths)]
    return (values + minimums[:, None].astype(np.uint64)).astype("<u4").reshape(-1)


def _pages(definition: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encode = partial(encoder_of(definition.value).encode, special_tokens=True)
    end = np.array([end_id], "<u4").tobytes()
    schema = pa.schema(
        [("shard", pa.int32()), ("page", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64())]
        + [(c, pa.list_(pa.int64())) for c in ("doc_ids", "lengths")]
        + [(c, pa.binary()) for c in ("minimums", "widths", "starts", "packed", "exception_at", "exceptions")]
    )
    shard, page, start = TaskContext.get().partitionId(), 0, 0
    doc_ids, texts, size = [], [], 0

    def filled() -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(texts), "<u4")
        row = {"shard": shard, "page": page, "start": start, "n_ids": len(ids), "doc_ids": doc_ids}
        return pa.RecordBatch.from_pylist(
            [row | {"lengths": [len(t) // 4 for t in texts]} | encode_blocks(ids)], schema=schema
        )

    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            texts.append(encode(text.as_py()) + end)
            doc_ids.append(doc_id)
            size += len(texts[-1]) // 4
            if size >= PAGE_IDS:
                yield filled()
                page, start, doc_ids, texts, size = page + 1, start + size, [], [], 0
    if texts:
        yield filled()


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every document's text and write the ids to a new folder, in ``doc_id`` order."""
    definition = ship_tokenizer(documents.sparkSession, tokenizer)
    (
        in_small_batches(documents)
        .select("doc_id", "text")
        .repartitionByRange(F.col("doc_id").asc_nulls_first())
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), F.col("text").asc_nulls_first())
        .mapInArrow(lambda batches: _pages(definition, end_id, batches), PAGE_SCHEMA)
        .write.parquet(path)
    )


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for page in batch.to_pylist():
            ids = decode_blocks(page)[: page["n_ids"]]
            ends = np.cumsum(page["lengths"])
            for low in range(0, len(ends), 4096):
                own = ends[low : low + 4096]
                starts = own - page["lengths"][low : low + 4096]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(page["doc_ids"][low : low + 4096], pa.int64()),
                        pa.array(page["start"] + starts, pa.int64()),
                        pa.array([ids[a:b].tobytes() for a, b in zip(starts, own)], pa.binary()),
                    ],
                    names=["doc_id", "start", "ids"],
                )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids before it in the corpus) and ids (unsigned 32-bit integers)."""
    pages = spark.read.parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per written partition, so small enough to broadcast.
    offsets = (
        pages.groupBy("shard")
        .agg(F.sum("n_ids").alias("n"))
        .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before_shard"))
    )
    pages = pages.join(F.broadcast(offsets), "shard").withColumn("start", F.col("start") + F.col("before_shard"))
    columns = ["start", "n_ids", "doc_ids", "lengths", "minimums", "widths", "starts", "packed"]
    return pages.select(*columns, "exception_at", "exceptions").mapInArrow(
        _documents, "doc_id bigint, start bigint, ids binary"
    )
