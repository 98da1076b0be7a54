"""Alignment of two tokenizers' tokens over the same bytes.

Both tokenizers encode a space and the text.  Where a token of each ends at the
same byte, the tokens so far form a group: the smallest runs of tokens that
stand for the same bytes.  The two tokens that end there are linked.

The alignment of a range of bytes is a ``Fragment``: the tokens up to its first
common end (open, since their group may have begun before), the closed groups,
and the tokens after its last common end.  Fragments of neighbouring ranges
compose to that of both, in any grouping, so a text is aligned in parts:

* words recur, so the fragment of each is computed once and looked up;
* a text of more than ``RANGE`` characters is cut into ranges that other tasks
  align, and a tree of tasks composes their fragments.

Both tokenizers end a token before a space that follows something else than
white space, so each range is encoded with the whole words at its edges.  A
range goes on where a word of more than ``LONGEST_WORD`` characters stands.

How often two ids are linked is counted over all documents.  Documents go
through the tasks in blocks; a block asks for the counts of its distinct pairs
once, so neither the counts nor the links ever meet in one place.  Blocks are
large rows, so few of them are stored or answered together, however large the
corpus is.

A NULL or empty text has no tokens, nor has one that a tokenizer changes, such
as one with the mark that it puts for spaces.  Repeated rows are documents of
their own, and their links count each time.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from itertools import chain, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm.text import in_small_batches
from starweave.llm.tokens import ByteEncoder
from starweave.session import new_run_dir

RANGE = 1 << 16
LONGEST_WORD = 1 << 12
BLOCK_WORDS = 1 << 18
_BLOCKS_OF_A_TASK = 4
_KEPT_WORDS = 100_000
_READ_AT_ONCE, _LEARNED_AT_ONCE = 250, 4096
_COMPOSED_AT_ONCE = 16
_NEXT_WORD = re.compile(r"(?<=\S) ")
_SPACE_MARK = "▁"

Ids = tuple[int, ...]


def listing(a: Ids, b: Ids) -> str:
    """A group as text, such as ``1,2|7;``."""
    return f"{','.join(map(str, a))}|{','.join(map(str, b))};"


class Fragment(NamedTuple):
    """The alignment of a range of bytes.

    ``closed`` says whether two tokens end together anywhere in the range; if none do, all tokens are in the head.
    The groups between head and tail are listed, with a link and the token counts of each.
    """

    closed: bool = True
    head: tuple[Ids, Ids] = ((), ())
    groups: str = ""
    links: tuple[int, ...] = ()
    n_a: int = 0
    n_b: int = 0
    tail: tuple[Ids, Ids] = ((), ())

    def then(self, other: Fragment) -> Fragment:
        """The fragment of this range and the one that follows it."""
        open_here = self.tail if self.closed else self.head
        a, b = open_here[0] + other.head[0], open_here[1] + other.head[1]
        if not other.closed:
            return self._replace(tail=(a, b)) if self.closed else Fragment(False, (a, b))
        if not self.closed:
            return other._replace(head=(a, b))
        met, link = (listing(a, b), (a[-1] << 32 | b[-1],)) if a else ("", ())
        groups, links = self.groups + met + other.groups, (*self.links, *link, *other.links)
        n_a, n_b = self.n_a + len(a) + other.n_a, self.n_b + len(b) + other.n_b
        return Fragment(True, self.head, groups, links, n_a, n_b, other.tail)


def compose(fragments: list[Fragment]) -> Fragment:
    """The fragment of neighbouring ranges, joined two by two."""
    while len(fragments) > 1:
        pairs = zip(fragments[::2], fragments[1::2])
        fragments = [a.then(b) for a, b in pairs] + (fragments[-1:] if len(fragments) % 2 else [])
    return fragments[0] if fragments else Fragment(False)


class Tokens(NamedTuple):
    """Both tokenizers' ids of some bytes, and the places where each token ends."""

    a: np.ndarray
    b: np.ndarray
    ends_a: np.ndarray
    ends_b: np.ndarray

    def within(self, low: int, high: int) -> Tokens:
        """The tokens that end in (low, high]."""
        (a, c), (b, d) = (np.searchsorted(ends, [low, high], side="right") for ends in (self.ends_a, self.ends_b))
        return Tokens(self.a[a:c], self.b[b:d], self.ends_a[a:c], self.ends_b[b:d])


class Aligner:
    """Aligns texts word by word; the first words met, which are mostly the frequent ones, are kept."""

    def __init__(self, definition: str, model: bytes):
        encoder = ByteEncoder(json.loads(definition))
        self._encode_a = encoder.ids
        self._encode_b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._lone_space = self._encode_b.piece_to_id(_SPACE_MARK)
        self._bytes_b = [self._piece_bytes(i) for i in range(self._encode_b.get_piece_size())]
        self._sizes_a = np.array([len(x) for x in encoder.vocabulary()], np.int64)
        self._sizes_b = np.array([len(x) for x in self._bytes_b], np.int64)
        # How an id is listed within a group and at the end of one, first those of a.
        marks = [(len(self._sizes_a), "|"), (len(self._sizes_b), ";")]
        self._shown = [f"{i}{mark}" for count, last in marks for i in range(count) for mark in (",", last)]
        self.numbers: dict[str, int] = {}
        self.forget()

    def forget(self, kept: int = 0) -> None:
        """Forget all but the first words."""
        while len(self.numbers) > kept:
            self.numbers.popitem()
        if not kept:
            self.listings: list[str] = []
            self.n_a: list[int] = []
            self.n_b: list[int] = []
            self.links: list[bytes] = []  # of 64 bits each, a pair of ids as one number
            self.changed: set[int] = set()  # words that a tokenizer does not keep as they are
        for column in (self.listings, self.n_a, self.n_b, self.links):
            del column[kept:]
        self.changed = {number for number in self.changed if number < kept}

    def _piece_bytes(self, token: int) -> bytes:
        piece = self._encode_b.id_to_piece(token)
        return bytes([int(piece[3:5], 16)]) if self._encode_b.is_byte(token) else piece.replace(_SPACE_MARK, " ").encode()

    def tokens(self, text: str) -> Tokens | None:
        """The tokens of a space and a text; None if they do not stand for these bytes."""
        ids = self._encode_b.encode(text) if text else [self._lone_space]
        if b"".join(map(self._bytes_b.__getitem__, ids)) != b" " + text.encode():
            return None
        a, b = np.array(self._encode_a(f" {text}"), np.int64), np.array(ids, np.int64)
        return Tokens(a, b, np.cumsum(self._sizes_a[a]), np.cumsum(self._sizes_b[b]))

    def _groups(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[str]]:
        """The common ends, the tokens of a and of b up to each, the links there, and all ids as they are listed."""
        ends = np.intersect1d(tokens.ends_a, tokens.ends_b, assume_unique=True)
        last_a, last_b = np.searchsorted(tokens.ends_a, ends), np.searchsorted(tokens.ends_b, ends)
        links = tokens.a[last_a] << 32 | tokens.b[last_b]
        n_a, n_b = last_a + 1, last_b + 1
        a, b = 2 * tokens.a[: n_a[-1] if len(ends) else 0], 2 * (tokens.b[: n_b[-1] if len(ends) else 0] + len(self._sizes_a))
        a[last_a] += 1
        b[last_b] += 1
        # Each group lists its tokens of a, then those of b.
        order, place = np.zeros(len(a) + len(b), np.int64), np.arange(max(len(a), len(b)))
        order[place[: len(a)] + np.repeat(np.append(0, n_b)[: len(ends)], np.diff(n_a, prepend=0))] = a
        order[place[: len(b)] + np.repeat(n_a, np.diff(n_b, prepend=0))] = b
        return ends, n_a, n_b, links, list(map(self._shown.__getitem__, order.tolist()))

    def _learn(self, words: list[str]) -> None:
        """Align new words, all at once; each begins with a space."""
        tokens = self.tokens(" ".join(words))
        if tokens is None and len(words) > 1:
            # Find the word that a tokenizer changes.
            self._learn(words[: len(words) // 2])
            self._learn(words[len(words) // 2 :])
            return
        self.numbers.update(zip(words, range(len(self.listings), len(self.listings) + len(words))))
        if tokens is None:
            self.changed.add(len(self.listings))
            tokens = Tokens(*[np.zeros(0, np.int64)] * 4)
        ends, n_a, n_b, links, shown = self._groups(tokens)
        last = np.searchsorted(ends, np.cumsum([len(word.encode()) + 1 for word in words]), side="right")
        edges, n_a, n_b = np.append(0, last), np.append(0, n_a), np.append(0, n_b)
        self.n_a += np.diff(n_a[edges]).tolist()
        self.n_b += np.diff(n_b[edges]).tolist()
        places, links, edges = (n_a + n_b)[edges].tolist(), links.astype("<i8").tobytes(), edges.tolist()
        self.listings += ["".join(shown[i:j]) for i, j in zip(places, places[1:])]
        self.links += [links[8 * i : 8 * j] for i, j in zip(edges, edges[1:])]

    def words(self, words: list[str]) -> list[int]:
        """The numbers of words, under which all else is found."""
        new = [word for word in dict.fromkeys(words) if word not in self.numbers]
        # Only the last word of a text can end in white space, which may belong to a token with what follows.
        for word in [word for word in new if not word or word[-1].isspace()]:
            self._learn([word])
        new = [word for word in new if word and not word[-1].isspace()]
        for start in range(0, len(new), _LEARNED_AT_ONCE):
            self._learn(new[start : start + _LEARNED_AT_ONCE])
        return list(map(self.numbers.__getitem__, words))

    def range(self, text: str, low: int, high: int) -> Fragment | None:
        """The fragment of the bytes (low, high] of a space and a text of whole words; None if its bytes change."""
        tokens = self.tokens(text)
        if tokens is None:
            return None
        tokens = tokens.within(low, high)
        ends, n_a, n_b, links, shown = self._groups(tokens)

        def ids(first: tuple[int, int], last: tuple[int | None, int | None]) -> tuple[Ids, Ids]:
            return tuple(tokens.a[first[0] : last[0]].tolist()), tuple(tokens.b[first[1] : last[1]].tolist())

        if not len(ends):
            return Fragment(False, ids((0, 0), (None, None)))
        head, tail = (int(n_a[0]), int(n_b[0])), (int(n_a[-1]), int(n_b[-1]))
        groups, sizes = "".join(shown[sum(head) :]), (tail[0] - head[0], tail[1] - head[1])
        return Fragment(True, ids((0, 0), head), groups, tuple(links[1:].tolist()), *sizes, ids(tail, (None, None)))


_BLOCK = pa.schema(
    [("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("groups", pa.list_(pa.string()))]
    + [(c, pa.list_(pa.int64())) for c in ("n_a", "n_b", "n_links", "pairs", "counts")]
    + [("links", pa.binary())]
)
_BLOCK_COLUMNS = (
    "block bigint, doc_ids array<bigint>, groups array<string>, n_a array<bigint>, n_b array<bigint>, "
    "n_links array<bigint>, pairs array<bigint>, counts array<bigint>, links binary"
)


def _block_row(row: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([row[f.name]], f.type) for f in _BLOCK], schema=_BLOCK)


def _shown(groups: str, digest: bool) -> str:
    """A listing without its last mark, or the digest of it; empty without groups."""
    return hashlib.sha256(groups[:-1].encode()).hexdigest() if digest and groups else groups[:-1]


def _blocks(
    tokenizers: Broadcast, digests: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Blocks of aligned documents: what each has, and its links as places in the block's list of distinct pairs."""
    aligner, number = Aligner(*tokenizers.value), TaskContext.get().partitionId() << 32
    doc_ids, groups, words = [], [], []

    def block() -> pa.RecordBatch:
        edges, joined = np.cumsum([0, *map(len, words)]), np.concatenate(words).tolist()
        links = list(map(aligner.links.__getitem__, joined))
        sizes = {name: map(getattr(aligner, name).__getitem__, joined) for name in ("n_a", "n_b")}
        sizes["n_links"] = (len(own) // 8 for own in links)
        columns = {
            name: np.diff(np.append(0, np.cumsum(np.fromiter(own, np.int64, len(joined))))[edges])
            for name, own in sizes.items()
        }
        pairs, places, counts = np.unique(
            np.frombuffer(b"".join(links), "<i8"), return_inverse=True, return_counts=True
        )
        row = {"block": number, "doc_ids": doc_ids, "groups": groups, **columns, "pairs": pairs, "counts": counts}
        return _block_row(row | {"links": places.astype("<u4").tobytes()})

    waiting = 0
    for batch in (batch.slice(i, _READ_AT_ONCE) for batch in batches for i in range(0, batch.num_rows, _READ_AT_ONCE)):
        texts = [text.as_py() or "" for text in batch.column("text")]
        split = [_NEXT_WORD.split(text) if text else [] for text in texts]
        found = iter(aligner.words(list(chain.from_iterable(split))))
        for doc_id, own in zip(batch.column("doc_id").to_pylist(), split):
            numbers = list(islice(found, len(own)))
            if not aligner.changed.isdisjoint(numbers):
                numbers = []
            doc_ids.append(doc_id)
            groups.append(_shown("".join(map(aligner.listings.__getitem__, numbers)), digests))
            words.append(np.array(numbers, np.int32))
            waiting += len(numbers)
        if waiting >= BLOCK_WORDS or len(aligner.numbers) > 2 * _KEPT_WORDS:
            yield block()
            aligner.forget(_KEPT_WORDS)
            number, doc_ids, groups, words, waiting = number + 1, [], [], [], 0
    if doc_ids:
        yield block()


def cut_ranges(text: str, size: int = RANGE, longest: int = LONGEST_WORD) -> list[tuple[str, int, int]]:
    """Ranges of about ``size`` characters as (whole words around it, low, high), in bytes after a leading space."""

    def word_edge(at: int, step: int) -> int | None:
        """The nearest place, from ``at`` on, where both tokenizers begin a token."""
        for place in range(at, at + step * longest, step):
            if place <= 0 or place >= len(text):
                return None
            if text[place] == " " and not text[place - 1].isspace():
                return place
        return None

    cuts = [(-1, 0, 0)]  # begin of the word at a cut, the cut, the word's end
    for at in range(size, len(text), size):
        begin, end = word_edge(at, -1), word_edge(at + 1, 1)
        if begin is not None and end is not None:
            cuts.append((begin, at, end))
    cuts.append((len(text), len(text), len(text)))
    out = []
    for (begin, low, _), (_, high, end) in zip(cuts, cuts[1:]):
        before = len(text[begin:low].encode()) if low else 0
        out.append((text[begin + 1 : end], before, len(text[begin + 1 : high].encode()) + 1))
    return out


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    document = TaskContext.get().partitionId() << 32
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            rows = [(document, doc_id, i, *part) for i, part in enumerate(cut_ranges(text))]
            document += 1
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
            names = ["document", "doc_id", "place", "text", "low", "high"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


_FRAGMENT = pa.schema(
    [("document", pa.int64()), ("doc_id", pa.int64()), ("place", pa.int64()), ("kept", pa.bool_())]
    + [("closed", pa.bool_()), ("groups", pa.string()), ("n_a", pa.int64()), ("n_b", pa.int64())]
    + [(c, pa.list_(pa.int64())) for c in ("links", "head_a", "head_b", "tail_a", "tail_b")]
)
_FRAGMENT_COLUMNS = (
    "document bigint, doc_id bigint, place bigint, kept boolean, closed boolean, groups string, n_a bigint, "
    "n_b bigint, links array<bigint>, head_a array<bigint>, head_b array<bigint>, tail_a array<bigint>, "
    "tail_b array<bigint>"
)


def _fragment_row(document: int, doc_id: int | None, place: int, fragment: Fragment | None) -> dict:
    """A fragment as a row; None marks bytes that a tokenizer changes."""
    row = {"document": document, "doc_id": doc_id, "place": place, "kept": fragment is not None}
    row |= (fragment or Fragment())._asdict()
    for name in ("head", "tail"):
        row[f"{name}_a"], row[f"{name}_b"] = row.pop(name)
    return row


def _fragment_of(row: dict) -> Fragment | None:
    edges = {c: (tuple(row[f"{c}_a"]), tuple(row[f"{c}_b"])) for c in ("head", "tail")}
    sizes = {c: row[c] for c in ("closed", "groups", "n_a", "n_b")}
    return Fragment(**sizes, links=tuple(row["links"]), **edges) if row["kept"] else None


def _align_ranges(tokenizers: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    aligner = Aligner(*tokenizers.value)
    for batch in batches:
        for row in batch.to_pylist():
            fragment = aligner.range(row["text"], row["low"], row["high"])
            row = _fragment_row(row["document"], row["doc_id"], row["place"], fragment)
            yield pa.RecordBatch.from_pylist([row], schema=_FRAGMENT)


def _compose_ranges(parts: pa.Table) -> pa.Table:
    """One fragment from those of neighbouring ranges."""
    rows = sorted(parts.to_pylist(), key=lambda row: row["place"])
    fragments = [_fragment_of(row) for row in rows]
    whole = None if None in fragments else compose(fragments)
    row = _fragment_row(rows[0]["document"], rows[0]["doc_id"], rows[0]["place"] // _COMPOSED_AT_ONCE, whole)
    return pa.Table.from_pylist([row], schema=_FRAGMENT)


def _blocks_of_fragments(digests: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A block for each long document."""
    for batch in batches:
        for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
            # The text's begin and end are common ends.
            whole = Fragment().then(_fragment_of(row) or Fragment())
            pairs, places, counts = np.unique(np.array(whole.links, np.int64), return_inverse=True, return_counts=True)
            out = {"block": -1 - row["document"], "doc_ids": [row["doc_id"]], "groups": [_shown(whole.groups, digests)]}
            out |= {"n_a": [whole.n_a], "n_b": [whole.n_b], "n_links": [len(whole.links)]}
            yield _block_row(out | {"pairs": pairs, "counts": counts, "links": places.astype("<u4").tobytes()})


def _long_documents(documents: DataFrame, tokenizers: Broadcast, digests: bool) -> DataFrame:
    """Blocks of the documents that are cut into ranges."""
    ranges = documents.mapInArrow(
        _ranges, "document bigint, doc_id bigint, place bigint, text string, low bigint, high bigint"
    )
    fragments = (
        ranges.repartition("document", "place")
        .mapInArrow(lambda batches: _align_ranges(tokenizers, batches), _FRAGMENT_COLUMNS)
        .checkpoint()
    )
    last = fragments.agg(F.max("place")).first()[0] or 0
    while last:
        together = F.floor(F.col("place") / _COMPOSED_AT_ONCE).alias("together")
        fragments = fragments.groupBy("document", together).applyInArrow(_compose_ranges, _FRAGMENT_COLUMNS)
        last //= _COMPOSED_AT_ONCE
    # In a stage of its own, so that a task needs one Python worker at a time.
    return fragments.checkpoint().mapInArrow(lambda batches: _blocks_of_fragments(digests, batches), _BLOCK_COLUMNS)


def _with_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of blocks, with the sums of what the corpus says of their links."""
    for batch in batches:
        for i in range(batch.num_rows):
            column = lambda name: batch.column(name)[i].values
            n_links = column("n_links").to_numpy()
            links = np.frombuffer(batch.column("links")[i].as_py(), "<u4")
            scores = np.zeros((batch.column("n_pairs")[i].as_py(), 2), np.int64)
            if len(scores):
                answers = column("answers")
                scores[answers.field("place").to_numpy()] = np.column_stack(
                    [answers.field(name).to_numpy() for name in ("best", "total")]
                )
            edges = np.concatenate([[0], np.cumsum(n_links)])
            sums = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(scores[links], axis=0)])[edges]
            n_best, count_sum = np.diff(sums, axis=0).T
            columns = [column(name) for name in ("doc_ids", "n_a", "n_b")] + [pa.array(n_links)] * 2
            columns += [pa.array(n_best), pa.array(count_sum), column("groups")]
            names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
            yield pa.RecordBatch.from_arrays(columns, names=names)


def _stored(blocks: DataFrame) -> DataFrame:
    """The same blocks, computed now, in row groups of 16 MB.

    A row group is held in memory as it is written and as it is read.  Parquet looks at its size only after a
    hundred rows unless it is told to look sooner, and a block can take megabytes.
    """
    folder = new_run_dir(blocks.sparkSession, "alignment")
    sizes = {"parquet.block.size": 16 << 20, "parquet.block.size.row.check.min": 1, "parquet.page.size.row.check.min": 1}
    blocks.write.options(**sizes).parquet(folder)
    return blocks.sparkSession.read.parquet(folder)


def align_documents(documents: DataFrame, byte_tokenizer: str, piece_model: str, digests: bool = False) -> DataFrame:
    """One row per document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups.

    ``byte_tokenizer`` is the definition of a byte-level tokenizer (a), ``piece_model`` a sentencepiece model (b).
    ``n_best`` counts the links that are the most frequent one of their b id in the corpus (ties included),
    ``count_sum`` adds up the frequencies of all links.  ``groups`` lists the aligned ids, such as ``1,2|7;3|8,9``;
    with ``digests`` it is the SHA-256 of that list, or empty without tokens.
    """
    spark = documents.sparkSession
    tokenizers = spark.sparkContext.broadcast(
        (Path(byte_tokenizer).read_text(encoding="utf-8"), Path(piece_model).read_bytes())
    )
    texts = in_small_batches(documents).select("doc_id", "text")
    long = F.coalesce(F.length("text"), F.lit(0)) > RANGE
    short = texts.where(~long).mapInArrow(lambda batches: _blocks(tokenizers, digests, batches), _BLOCK_COLUMNS)
    blocks = _stored(short.unionByName(_long_documents(texts.where(long), tokenizers, digests)))

    asked = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "asked")).select(
        "block", "place", F.col("asked.pairs").alias("pair"), F.col("asked.counts").alias("n")
    )
    totals = asked.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    totals = totals.join(highest, "b").select(
        "pair", "total", (F.col("total") == F.col("highest")).cast("bigint").alias("best")
    )
    tasks = -(-blocks.count() // _BLOCKS_OF_A_TASK) or 1
    answers = (
        asked.join(totals, "pair")
        .select("block", "place", "best", "total")
        .repartition(tasks, "block")
        .groupBy("block")
        .agg(F.collect_list(F.struct("place", "best", "total")).alias("answers"))
    )
    aligned = blocks.withColumn("n_pairs", F.size("pairs")).drop("pairs", "counts").repartition(tasks, "block")
    return aligned.join(answers, "block", "left").mapInArrow(
        _with_counts,
        "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
        "groups string",
    )
