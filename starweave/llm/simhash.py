"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set if it is set in more than half of the
hashes of the document's word shingles.  Documents whose fingerprints differ
in at most ``radius`` bits are linked, and linked documents form a group.

The comparison is exact.  Equal fingerprints are merged first.  The distinct
ones are cut into tiles by the set bits in each half of the fingerprint; two
fingerprints cannot be within the radius if those counts differ by more than
it, so only tiles with near counts meet.  A pair of tiles is compared with
exclusive-or and bit counts, and gives no list of all close pairs but just
enough links to connect them.

A NULL text or one without words has the fingerprint zero and is linked like
any other.  Repeated rows share a group; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starweave.llm.components import connected_components
from starweave.llm.text import in_small_batches

TILE = 16_384
_COMPARED_AT_ONCE = 1 << 16
_WORDS = re.compile(rb"[^\x20\x09-\x0D]+")
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_HASHES_AT_ONCE = 1 << 16


def fingerprint_text(text: str | None, shingle: int) -> int:
    """The fingerprint of one text as a signed 64-bit integer."""
    words = _WORDS.findall((text or "").encode().translate(_LOWER))
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    reach = min(shingle, len(words))
    slices = map(slice, starts[: len(words) - reach + 1].tolist(), ends[reach - 1 :].tolist())
    hashes = np.fromiter(map(xxh64_intdigest, map(line.__getitem__, slices), repeat(42)), np.uint64)
    counts = np.zeros(64, np.int64)
    for low in range(0, len(hashes), _HASHES_AT_ONCE):
        bits = np.unpackbits(hashes[low : low + _HASHES_AT_ONCE].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """The SimHash of a text column over shingles of ``shingle`` words, lower-cased from A to Z."""

    @F.pandas_udf("bigint")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_text(t, shingle) for t in texts], dtype="int64")

    return fingerprints(text)


def _merge(roots: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the groups of i and j; ``roots`` names the smallest member of each member's group."""
    while True:
        a, b = roots[i], roots[j]
        apart = a != b
        if not apart.any():
            return
        np.minimum.at(roots, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (deeper := roots[roots]).tobytes() != roots.tobytes():
            roots[:] = deeper


def link_tiles(one: np.ndarray, other: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of two tiles that are within the radius."""
    both = np.concatenate([one, other])
    roots, step = np.arange(len(both)), max(1, _COMPARED_AT_ONCE // max(1, len(other)))
    for low in range(0, len(one), step):
        near = np.bitwise_count(one[low : low + step, None] ^ other) <= radius
        if near.any():
            i, j = np.nonzero(near)
            _merge(roots, i + low, j + len(one))
    linked = np.flatnonzero(both != both[roots])
    return both[linked], both[roots[linked]]


def close_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect the distinct values of ``fingerprint`` within the radius."""
    halves = {
        "high": F.bit_count(F.shiftrightunsigned("fingerprint", 32)),
        "low": F.bit_count(F.col("fingerprint").bitwiseAND(0xFFFFFFFF)),
    }
    values = fingerprints.withColumns(halves)
    # At most 33 * 33 rows: one for each pair of bit counts.
    slots = values.groupBy("high", "low").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("slots"))
    tiles = (
        values.join(F.broadcast(slots), ["high", "low"])
        .withColumn("slot", F.pmod(F.xxhash64("fingerprint"), "slots"))
        .groupBy("high", "low", "slot")
        .agg(F.collect_list("fingerprint").alias("values"))
        .checkpoint()
    )
    steps = [(h, w) for h in range(radius + 1) for w in range(-radius, radius + 1) if h + abs(w) <= radius]
    steps = F.array(*[F.struct(F.lit(h).alias("h"), F.lit(w).alias("w")) for h, w in steps if (h, w) >= (0, 0)])
    # A tile goes to each tile it must meet by that tile's own key, so a crowded cell is spread out.
    met = (
        tiles.withColumn("step", F.explode(steps))
        .select(
            (F.col("high") + F.col("step.h")).alias("high"),
            (F.col("low") + F.col("step.w")).alias("low"),
            F.when((F.col("step.h") == 0) & (F.col("step.w") == 0), F.col("slot")).alias("from"),
            F.col("values").alias("one"),
        )
        .join(F.broadcast(slots), ["high", "low"])
        .withColumn("slot", F.explode(F.sequence(F.coalesce("from", F.lit(0)), F.col("slots") - 1)))
        .join(tiles, ["high", "low", "slot"])
        .select("one", F.col("values").alias("other"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, other in zip(batch.column("one"), batch.column("other")):
                one, other = (x.values.to_numpy().view(np.uint64) for x in (one, other))
                a, b = link_tiles(one, other, radius)
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (a, b)], names=["a", "b"])

    return met.mapInArrow(compare, "a bigint, b bigint")


def near_duplicate_groups(documents: DataFrame, shingle: int, radius: int) -> DataFrame:
    """(doc_id, text_hash, fingerprint, component_id, root) per document.

    A group is named after its smallest doc_id; ``root`` is its smallest fingerprint.
    """
    prints = in_small_batches(documents).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), fingerprint(F.col("text"), shingle).alias("fingerprint")
    )
    prints = prints.checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    links = close_links(distinct.select("fingerprint"), radius)
    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    groups = (
        distinct.join(roots, "fingerprint", "left")
        .withColumn("root", F.coalesce("root", "fingerprint"))
        .checkpoint()
    )
    names = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    named = groups.join(names, "root").select("fingerprint", "component_id", "root")
    return prints.join(named, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id", "root")


def drop_near_duplicates(documents: DataFrame, shingle: int, radius: int) -> DataFrame:
    """One whole document of each group: the one with its smallest doc_id (NULL last).

    If several texts have that doc_id, the one with the smallest hash stays; of
    rows that repeat both, the first in the order of their columns.
    """
    groups = near_duplicate_groups(documents, shingle, radius)
    members = groups.groupBy("root", "doc_id", "text_hash").agg(F.count(F.lit(1)).alias("copies"))
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash", "copies"))
    kept = members.groupBy("root").agg(first.alias("first")).select("first.*").checkpoint()
    # Rows are found again by a hash of their text, which costs less than a second fingerprint.
    rows = documents.withColumn("__hash", F.xxhash64("text"))
    same = rows["doc_id"].eqNullSafe(kept["doc_id"]) & (rows["__hash"] == kept["text_hash"])
    single = rows.join(kept.where("copies = 1"), same, "left_semi").drop("__hash")
    if kept.where("copies > 1").isEmpty():
        return single
    repeated = rows.join(kept.where("copies > 1"), same, "left_semi").groupBy("doc_id", "__hash")
    return single.unionByName(repeated.agg(F.min(F.struct(*documents.columns)).alias("row")).select("row.*"))
