"""Token ids of texts, by the definition file of a ``tokenizers`` tokenizer.

The ids are those that the ``tokenizers`` library gives for the whole text.
Two encoders reach them faster than a call per text does: byte-level
vocabularies run on tiktoken's core; those with word ends are encoded word by
word, and words met before are looked up.  The string of a special token is
ordinary text to them; where it shall get the token's id, the rare text that
holds one goes to the library itself.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata
from pathlib import Path

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# The split of byte-level vocabularies without a pattern of their own.
_BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# White space as tokenizers see it: Python's, without the separators 1C to 1F.
_SEPARATORS = re.compile(r"[\x1c-\x1f]")
_WORDS = re.compile(r"[\S\x1c-\x1f]+")
_WORD_END = "</w>"
_LONGEST_KEPT = 48


def _byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters stand for themselves, the other bytes follow from 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class _Library:
    """The ``tokenizers`` library, for texts with strings of special tokens; loaded when the first one comes."""

    def __init__(self, settings: dict):
        self._settings = settings
        self.strings = [token["content"] for token in settings["added_tokens"]]

    @functools.cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(json.dumps(self._settings))

    def encode(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


class ByteEncoder:
    """Encodes texts with a byte-level vocabulary whose ids rank its merges."""

    def __init__(self, settings: dict):
        values = _byte_values()
        self._library = _Library(settings)
        special = set(self._library.strings)
        ranks = {
            bytes(map(values.__getitem__, token)): i
            for token, i in settings["model"]["vocab"].items()
            if token not in special
        }
        self._core = tiktoken.Encoding("texts", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.ids = self._core.encode_ordinary

    def vocabulary(self) -> list[bytes]:
        """The bytes that each id stands for."""
        return [self._core.decode_single_token_bytes(i) for i in range(self._core.max_token_value + 1)]

    def encode(self, text: str | None, special_tokens: bool = False) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers; none for NULL.

        With ``special_tokens`` their strings get the tokens' ids, as the library does unless told otherwise.
        """
        text = text or ""
        if special_tokens and any(string in text for string in self._library.strings):
            return self._library.encode(text)
        return np.array(self.ids(text), "<u4").tobytes()


class WordEncoder:
    """Encodes texts with a vocabulary that drops white space and marks the ends of words.

    The first ``kept`` words met are kept, which are mostly the frequent ones.
    """

    def __init__(self, settings: dict, kept: int = 400_000):
        self._library = _Library(settings)
        steps = [step["type"] for step in (settings["normalizer"] or {}).get("normalizers", [])]
        self._lowers, self._composes = "Lowercase" in steps, "NFC" in steps
        self._tokenizer = Tokenizer.from_str(json.dumps(settings | {"normalizer": None}))
        self._tokenizer.encode_special_tokens = True
        # Tokens are written with one character per byte.
        self._bytes = np.zeros(self._tokenizer.get_vocab_size(), np.int64)
        for token, i in self._tokenizer.get_vocab().items():
            self._bytes[i] = len(token.removesuffix(_WORD_END))
        self._known: dict[str, bytes] = {}
        self._kept = kept

    def _normal(self, text: str) -> str:
        if self._composes:
            text = unicodedata.normalize("NFC", text)
        if self._lowers:
            # The tokenizer lowers each character alone; Python treats a final sigma apart.
            text = "".join(map(str.lower, text)) if "Σ" in text else text.lower()
        return text

    def _encode_new(self, words: list[str]) -> list[bytes]:
        """The ids of words in one call, told apart by the bytes they stand for."""
        encoded = self._tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids
        ids = np.array(encoded, "<u4")
        ends = np.searchsorted(np.cumsum(self._bytes[ids]), np.cumsum([len(w.encode()) for w in words]), side="right")
        joined, edges = ids.tobytes(), [0, *(4 * ends).tolist()]
        return [joined[a:b] for a, b in zip(edges, edges[1:])]

    def encode(self, text: str | None, special_tokens: bool = False) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers; none for NULL.

        With ``special_tokens`` their strings get the tokens' ids, as the library does unless told otherwise.
        """
        text = text or ""
        if special_tokens and any(string in text for string in self._library.strings):
            return self._library.encode(text)
        text = self._normal(text)
        words = _WORDS.findall(text) if _SEPARATORS.search(text) else text.split()
        ids = list(map(self._known.get, words))
        if None in ids:
            places = [i for i, known in enumerate(ids) if known is None]
            new = [words[i] for i in places]
            for i, word, own in zip(places, new, self._encode_new(new)):
                ids[i] = own
                if len(self._known) < self._kept and len(word) <= _LONGEST_KEPT:
                    self._known[word] = own
        return b"".join(ids)


def ship_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Send a tokenizer's definition (a few MB, whatever the corpus) to the executors."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


@functools.lru_cache(maxsize=2)
def encoder_of(definition: str) -> ByteEncoder | WordEncoder:
    """The worker's encoder for a definition, kept between its tasks."""
    settings = json.loads(definition)
    return WordEncoder(settings) if settings["model"].get("end_of_word_suffix") else ByteEncoder(settings)
