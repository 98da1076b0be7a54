"""Packing by the length histogram: nothing lost, nothing padded, few documents cut."""

import os
import random
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from starweave.llm import queries
from starweave.llm.histogram_packing import pack_by_histogram, place_pieces, plan_packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def assert_sequences_are_full(rows, capacity):
    """Rows of (sequence, offset, length) leave no gap; a shorter sequence is a power of two long."""
    ends = Counter()
    for sequence, offset, length in sorted(rows):
        assert offset == ends[sequence]
        ends[sequence] += length
    assert all(end == capacity or end & (end - 1) == 0 for end in ends.values())
    assert sum(end < capacity for end in ends.values()) <= capacity.bit_length()


def test_every_token_of_every_piece_has_one_place():
    dice = random.Random(3)
    for _ in range(100):
        capacity = dice.choice([8, 16, 64])
        lengths = np.array([dice.randint(1, capacity) for _ in range(dice.randint(1, 60))])
        seen, ranks = Counter(), []
        for length in lengths.tolist():
            ranks.append(seen[length])
            seen[length] += 1
        pieces, starts, sizes, sequences, offsets = place_pieces(plan_packing(seen, capacity), lengths, np.array(ranks))
        tokens = sorted((p, s + i) for p, s, n in zip(pieces, starts, sizes) for i in range(n))
        assert tokens == [(p, i) for p, n in enumerate(lengths) for i in range(n)]
        assert_sequences_are_full(zip(sequences.tolist(), offsets.tolist(), sizes.tolist()), capacity)


def test_documents_that_fit_are_not_cut():
    plan = plan_packing({5: 4, 3: 4}, 8)
    assert (plan.taken == plan.length).all()


def test_documents_come_back_whole(spark):
    texts = [None, "", "short", "short", "a long one " * 40, "x" * 500, "naïve 日本 \n\n " * 9, "<|endoftext|> said"]
    rows = [(i, text, 1) for i, text in enumerate(texts)] + [(2, "short", 1), (None, "nameless", None)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, length int").repartition(3)
    packed = pack_by_histogram(frame, TOKENIZER, 1, 16).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = Counter((i, tuple([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])) for i, text, _ in rows)
    found = Counter()
    for doc_id in {row["doc_id"] for row in packed}:
        own = sorted((row["start"], row["ids"]) for row in packed if row["doc_id"] == doc_id)
        copies = sum(start == 0 for start, _ in own)
        ids = np.frombuffer(b"".join(ids for _, ids in own[::copies]), "<u4") if copies == 1 else None
        if copies == 1:
            found[doc_id, tuple(ids.tolist())] += 1
    assert {key for key, n in want.items() if n == 1} == set(found)
    assert sum(row["length"] for row in packed) == sum(len(ids) * n for (_, ids), n in want.items())
    assert_sequences_are_full([(r["sequence_id"], r["offset"], r["length"]) for r in packed], 16)
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert pack_by_histogram(empty, TOKENIZER, 1, 16).collect() == []


def test_the_query_reports_checksums_of_the_ids(spark, smallest):
    documents = dict(spark.read.parquet(f"{smallest}/documents.parquet").select("doc_id", "text").collect())
    rows, tokenizer = queries.full_sequences(spark, smallest).collect(), Tokenizer.from_file(TOKENIZER)
    encoded = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in documents.items()}
    assert sum(row["length"] for row in rows) == sum(map(len, encoded.values()))
    for row in rows:
        ids = encoded[row["doc_id"]]
        own = np.array(ids[row["start"] : row["start"] + row["length"]], "<u4").tobytes()
        assert (row["ids_crc32"], row["doc_tokens"]) == (zlib.crc32(own), len(ids))
    assert_sequences_are_full([(r["sequence_id"], r["offset"], r["length"]) for r in rows], 2048)
