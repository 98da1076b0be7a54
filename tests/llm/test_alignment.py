"""Token alignment against a version that looks at every token of whole texts."""

import functools
import hashlib
import os
import random
from collections import Counter
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starweave.llm import alignment, queries
from starweave.llm.alignment import Aligner, Fragment, align_documents, compose, cut_ranges, listing
from starweave.llm.tokens import _byte_values

BYTES, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
# Made-up parts of texts: odd spaces, marks of the tokenizers and several scripts.
PARTS = (
    ["foo", "Hello", "don't", "  ", " ", "\n", "\t", "naïve", "été", "日本語", "123", "<|endoftext|>", "..."]
    + ["\xa0", "▁", "x" * 30, "\r", "'s", "🎉", "\x1c", "<0x41>"]
)


@functools.cache
def tokenizers():
    a, b = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    return a, b, _byte_values()


def groups_of(text):
    """The groups of a text as lists of ids, None without tokens."""
    (a, b, values), data = tokenizers(), f" {text}".encode()
    ids_a, ids_b = a.encode(f" {text}", add_special_tokens=False).ids if text else [], b.encode(text or "")
    parts_a = [bytes(values[c] for c in a.id_to_token(i)) for i in ids_a]
    names = [(i, b.id_to_piece(i)) for i in ids_b]
    parts_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in names]
    if not text or b"".join(parts_a) != data or b"".join(parts_b) != data:
        return None
    ends_a, ends_b = ({sum(map(len, p[: i + 1])): t for i, t in enumerate(x)} for p, x in ((parts_a, ids_a), (parts_b, ids_b)))
    out, low = [], 0
    for end in sorted(ends_a.keys() & ends_b.keys()):
        out.append(tuple(tuple(i for e, i in ends.items() if low < e <= end) for ends in (ends_a, ends_b)))
        low = end
    return out


def made_up_texts(count, seed, longest=40):
    dice = random.Random(seed)
    word = lambda: dice.choice(PARTS) + " " * dice.randint(0, 1)
    return ["".join(word() for _ in range(dice.randint(0, longest))) for _ in range(count)]


def test_ranges_compose_to_the_whole_text():
    aligner, cut = Aligner(Path(BYTES).read_text(encoding="utf-8"), Path(PIECES).read_bytes()), 0
    for i, text in enumerate(made_up_texts(600, seed=1)):
        want = groups_of(text)
        ranges = cut_ranges(text, size=3 + i % 50, longest=20)
        fragments = [aligner.range(*part) for part in ranges] if text else [None]
        if want is None:
            assert None in fragments
            continue
        in_turn = functools.reduce(Fragment.then, fragments, Fragment())
        assert in_turn == Fragment().then(compose(fragments))
        assert in_turn.groups == "".join(listing(*group) for group in want) and in_turn.tail == ((), ())
        cut += len(ranges) > 2
    assert cut > 50


@pytest.mark.parametrize("longest_range", [alignment.RANGE, 40])
def test_documents_match_counts_over_the_corpus(spark, monkeypatch, longest_range):
    monkeypatch.setattr(alignment, "RANGE", longest_range)
    monkeypatch.setattr(alignment.cut_ranges, "__defaults__", (longest_range, 20))
    texts = [None, "", " ", "a b", "a b", "same words " * 30] + made_up_texts(60, seed=2)
    rows = [(i, text, "clash") for i, text in enumerate(texts)] + [(3, "a b", "clash"), (None, "x y", None)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, groups string").repartition(3)
    got = sorted(map(tuple, align_documents(frame, BYTES, PIECES, digests=True).collect()), key=str)
    groups = [groups_of(text) or [] for _, text, _ in rows]
    links = Counter((a[-1], b[-1]) for own in groups for a, b in own)
    highest = {}
    for (_, b), n in links.items():
        highest[b] = max(n, highest.get(b, 0))
    want = []
    for (doc_id, _, _), own in zip(rows, groups):
        found = [links[a[-1], b[-1]] for a, b in own]
        best = sum(n == highest[b[-1]] for n, (_, b) in zip(found, own))
        shown = "".join(listing(*group) for group in own)[:-1]
        digest = hashlib.sha256(shown.encode()).hexdigest() if own else ""
        sizes = (sum(len(x[side]) for x in own) for side in (0, 1))
        want.append((doc_id, *sizes, len(own), len(own), best, sum(found), digest))
    assert got == sorted(want, key=str)


def test_few_blocks_are_stored_together(spark):
    """Spark holds a row group in memory; random bytes made up for the test stand for the links of 60 large blocks."""
    blocks = spark.range(60, numPartitions=1).select("id", F.expr("cast(randstr(1000000, 0) as binary)").alias("links"))
    stored = alignment._stored(blocks)
    assert stored.agg(F.sum(F.octet_length("links"))).first()[0] == 60_000_000
    metadata = [pq.ParquetFile(unquote(urlparse(file).path)).metadata for file in stored.inputFiles()]
    assert max(part.row_group(i).total_byte_size for part in metadata for i in range(part.num_row_groups)) < 24 << 20


def test_more_blocks_are_answered_by_more_tasks(spark):
    """A task takes its blocks together, so a larger corpus must not mean more of them."""
    rows = [(i, f"text {i} of many") for i in range(48)]
    texts = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(48, "doc_id")
    aligned = align_documents(texts, BYTES, PIECES)
    blocks = texts.select(F.spark_partition_id()).distinct().count()  # each task makes one at least
    assert aligned.rdd.getNumPartitions() >= blocks / 4 > 5
    assert aligned.count() == 48


def test_an_empty_table_and_the_query(spark, smallest):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert align_documents(empty, BYTES, PIECES).collect() == []
    rows = {row["doc_id"]: row for row in queries.aligned_tokens(spark, smallest).collect()}
    documents = spark.read.parquet(f"{smallest}/documents.parquet").select("doc_id", "text").collect()
    assert len(rows) == len(documents)
    for doc_id, text in documents[:20]:
        shown = "".join(listing(*group) for group in groups_of(text) or [])[:-1]
        assert rows[doc_id]["groups_sha256"] == (hashlib.sha256(shown.encode()).hexdigest() if shown else "")
