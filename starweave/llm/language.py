"""Language identification by words first, then by character n-grams.

Every known word has a log frequency in each language.  A word that was not
learned is scored by its longest n-grams that were, from five characters down
to one.  A text gets the language with the highest sum over all its words; the
score is that language's share when the average per word decides, from 0 to 1.

The model is fitted on about ``LANGUAGE_TEXTS`` labelled texts of each language,
chosen by a hash of their id, or on all if there are no more.  It holds all words
and n-grams of these texts, as hashes: it grows with the number of languages but
not with the corpus, and what one language has learned does not depend on others.
Every text is classified, by all of it.

A NULL text or one without a letter is undetermined (``und``, score 0), as is
every text if there is nothing to learn from.  Equal scores go to the
alphabetically first language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
LANGUAGE_TEXTS = 2_500
LONGEST_GRAM = 5
_WORDS = re.compile(r"[^\W\d_]+")


def fit_language_model(labelled: DataFrame) -> dict[str, object]:
    """Log frequencies per language from rows of (doc_id, text, lang) with a known language.

    ``entries`` are the sorted hashes of words and n-grams.  Entry i is known in the languages
    ``known[starts[i]:starts[i + 1]]``, and ``gains`` says by how much its log frequency there is
    above that of an entry which a language lacks.
    """
    known = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    limits = [F.lit(x) for lang, n in sizes.items() if n > LANGUAGE_TEXTS for x in (lang, int(LANGUAGE_TEXTS / n * (1 << 30)))]
    chosen = known
    if limits:
        limit = F.coalesce(F.create_map(*limits)[F.col("lang")], F.lit(1 << 30))
        chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < limit)
    words = (
        chosen.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("entry"))
        .where("entry <> ''")
        .groupBy("lang", "entry")
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint()
    )
    framed = F.concat(F.lit("<"), F.col("entry"), F.lit(">"))

    def grams_of(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(framed) - (size - 1)))
        return F.transform(starts, lambda i: F.concat(F.lit(str(size)), F.substr(framed, i, F.lit(size))))

    grams = F.explode(F.flatten(F.array(*map(grams_of, range(1, LONGEST_GRAM + 1)))))
    grams = words.select("lang", grams.alias("entry"), "n").groupBy("lang", "entry").agg(F.sum("n").alias("n"))
    # Digits mark the n-grams' lengths; frequencies are relative to the entries of the same kind.
    kind = F.coalesce(F.substring("entry", 1, 1).try_cast("int"), F.lit(0))
    languages = sorted(row["lang"] for row in words.select("lang").distinct().collect())
    number = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")) - 1 if languages else F.lit(0)
    rows = words.unionByName(grams).select(
        F.xxhash64("entry").alias("entry"), kind.cast("byte").alias("kind"), number.cast("short").alias("lang"), "n"
    )
    entry, kinds, known, n = (column.to_numpy() for column in rows.toArrow().columns)
    order = np.lexsort((known, entry))
    entry, kinds, known, n = entry[order], kinds[order], known[order], n[order]
    totals = np.zeros((LONGEST_GRAM + 1, len(languages)))
    np.add.at(totals, (kinds, known), n)
    # What a language lacks is equally rare in all, however few texts it was learned from.
    least = 0.5 / np.maximum(totals.max(axis=1, initial=1), 1)
    gains = np.log1p(n / totals[kinds, known] / least[kinds]).astype(np.float32)
    entries, starts = np.unique(entry, return_index=True)
    return {
        "languages": languages,
        "entries": entries,
        "starts": np.append(starts, len(entry)),
        "known": known,
        "gains": gains,
    }


class WordScores:
    """The words met so far with their log frequencies per language; unseen words back off to n-grams."""

    def __init__(self, model: dict[str, object], kept: int = 150_000):
        self._model, self._kept = model, kept
        self._rows: dict[str, int] = {}
        self._table = np.zeros((1024, len(model["languages"])), np.float32)

    def _find(self, texts: list[str]) -> np.ndarray:
        """The entries' numbers, -1 for those not learned."""
        entries = self._model["entries"]
        hashes = np.fromiter((xxhash.xxh64_intdigest(t.encode(), 42) for t in texts), np.uint64, len(texts)).view(np.int64)
        places = np.minimum(np.searchsorted(entries, hashes), len(entries) - 1)
        return np.where(entries[places] == hashes, places, -1)

    def _entries(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a word's place and an entry: its own, or else all of its longest known n-grams."""
        found = self._find(words)
        places = [np.flatnonzero(found >= 0)]
        entries = [found[places[0]]]
        left = np.flatnonzero(found < 0)
        for size in range(LONGEST_GRAM, 0, -1):
            framed = [f"<{words[i]}>" for i in left]
            counts = [max(0, len(word) - size + 1) for word in framed]
            found = self._find([f"{size}{word[i : i + size]}" for word, n in zip(framed, counts) for i in range(n)])
            owners = np.repeat(left, counts)[found >= 0]
            places.append(owners)
            entries.append(found[found >= 0])
            left = np.setdiff1d(left, owners)
        return np.concatenate(places), np.concatenate(entries)

    def _learn(self, words: list[str]) -> None:
        """Score new words, all at once."""
        places, entries = self._entries(words)
        starts = self._model["starts"]
        counts = starts[entries + 1] - starts[entries]
        # Every language that knows an entry adds its gain there.
        which = np.repeat(starts[entries] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        scores = np.zeros((len(words), self._table.shape[1]), np.float32)
        np.add.at(scores, (np.repeat(places, counts), self._model["known"][which]), self._model["gains"][which])
        scores /= np.maximum(np.bincount(places, minlength=len(words)), 1)[:, None]
        used = len(self._rows)
        if used + len(words) > len(self._table):
            more = np.zeros((used + len(words), self._table.shape[1]), np.float32)
            self._table = np.concatenate([self._table, more])
        self._table[used : used + len(words)] = scores
        self._rows.update(zip(words, range(used, used + len(words))))

    def total(self, words: list[str]) -> np.ndarray:
        """Sum of the words' scores per language."""
        if len(self._rows) > self._kept:
            self._rows.clear()
        if new := [word for word in dict.fromkeys(words) if word not in self._rows]:
            self._learn(new)
        rows = np.fromiter(map(self._rows.__getitem__, words), np.int64, len(words))
        return self._table[rows].sum(axis=0, dtype=np.float64)


def classify(text: str | None, languages: list[str], scores: WordScores) -> tuple[str, float]:
    """The language of one text and its score."""
    words = _WORDS.findall((text or "").lower())
    if not languages or not any(c.isalpha() for word in words for c in word):
        return UNDETERMINED, 0.0
    mean = scores.total(words) / len(words)
    share = np.exp(mean - mean.max())
    return languages[int(mean.argmax())], float(1 / share.sum())


def language_of(text: Column, model: Broadcast) -> Column:
    """A struct (lang, score) for a text column; ``model`` holds what ``fit_language_model`` returns.

    A worker holds the model and the scores of words only while a task runs.
    """

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        languages, scores = model.value["languages"], WordScores(model.value)
        for texts in batches:
            yield pd.DataFrame([classify(t, languages, scores) for t in texts], columns=["lang", "score"])

    return predict(text)
