"""Quality rules by robust multivariate outliers.

Each document has counts of words, symbols, repeated lines and repeated word
sequences.  Per language and source, the minimum-covariance-determinant
estimate finds the centre and spread of the ordinary documents: starting from
medians, it is fitted again and again to the three quarters of the documents
nearest to it, so that bad documents, even many, do not shift it.  Documents
too far from the centre (Mahalanobis distance) are rejected.

Every language and source has an estimate of its own, so a verdict does not
depend on what other sources hold.  Every spread has a floor, since most
documents have no symbols or repeats at all and a few are no fault; the floors
also keep groups of a few documents regular.

A NULL text has no words and fails the base rules, like every text under 50
words.  NULL languages and sources are groups like others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.llm.text import SPACE, let

_PARTS = 64  # tasks that the documents of one group are spread over
NEAREST = 0.75
STEPS = 4
# 0.9999 and 0.5 quantiles of the chi-squared distribution with four degrees of freedom.
FARTHEST, MIDDLE = 23.51, 3.357
# Least standard deviations of the statistics in ``_statistics``.
FLOORS = {"word_length": 0.5, "symbols": 0.5, "dup_lines": 0.7, "repeats": 0.9}


def _covered(hashes: Column, width: int) -> Column:
    """Number of places covered by windows of ``width`` whose hash occurs twice or more."""
    placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(rows: Column) -> Column:
        def same(k: Column, x: Column) -> Column:
            return F.coalesce(F.get(rows, k)["h"] == x["h"], F.lit(False))

        return F.array_sort(
            F.transform(F.filter(rows, lambda x, k: same(k - 1, x) | same(k + 1, x)), lambda x: x["i"])
        )

    # Each window adds the places that the one before it does not cover.
    zero = F.struct(F.lit(-width).alias("last"), F.lit(0).alias("n"))
    return F.aggregate(
        let(placed, repeated),
        zero,
        lambda sum_, i: F.struct(i.alias("last"), (sum_["n"] + F.least(F.lit(width), i - sum_["last"])).alias("n")),
        lambda sum_: sum_["n"],
    )


def text_counts(text: Column) -> Column:
    """A struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))

    def counts(words: Column) -> Column:
        windows = F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
            lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)),
        )
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
            _covered(windows, 3).cast("bigint").alias("n_repeat_words"),
        )

    return let(F.filter(F.split(text, f"[{SPACE}]+"), lambda word: word != ""), counts)


def _statistics() -> dict[str, Column]:
    """The transformed statistics whose joint distribution is judged; rates are per 100."""
    per_word = 100 / F.greatest("n_words", F.lit(1))
    return {
        "word_length": F.col("word_chars") / F.greatest("n_words", F.lit(1)),
        "symbols": F.log1p(F.col("n_symbols") * per_word),
        "dup_lines": F.log1p(F.col("n_dup_lines") * per_word),
        "repeats": F.log1p(F.col("n_repeat_words") * per_word),
    }


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Join documents to the one row of their group, which every part of the group gets a copy of."""
    return rows.join(groups.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1)))), ["group", "part"])


def _estimate(rows: DataFrame, names: list[str]) -> DataFrame:
    """Per group the centre and the whitening matrix (inverse Cholesky factor) of its rows."""
    p = range(len(names))
    covariances = [F.covar_pop(names[i], names[j]).alias(f"c{i}{j}") for i in p for j in range(i + 1)]
    out = rows.groupBy("group").agg(*[F.avg(n).alias(f"m{i}") for i, n in enumerate(names)], *covariances)
    for i in p:
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") + (F.lit(FLOORS[names[i]] ** 2) if i == j else F.lit(0.0))
            for k in range(j):
                rest -= F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            out = out.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    return out.select("group", *[f"m{i}" for i in p], *[f"l{i}{j}" for i in p for j in range(i + 1)]).checkpoint()


def _with_distance(rows: DataFrame, estimate: DataFrame, names: list[str]) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance from the group's centre."""
    rows = _with_group(rows, estimate)
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"m{i}")
        for k in range(i):
            rest -= F.col(f"l{i}{k}") * F.col(f"z{k}")
        rows = rows.withColumn(f"z{i}", rest / F.col(f"l{i}{i}"))
    distance = sum((F.col(f"z{i}") * F.col(f"z{i}") for i in range(1, len(names))), F.col("z0") * F.col("z0"))
    made = [c for c in rows.columns if c[0] in "mlz" and c[1:].isdigit()]
    return rows.withColumn("distance", distance).drop(*made)


def _quantiles(rows: DataFrame, column: str, share: float) -> DataFrame:
    """Per group a quantile of a column in steps of a hundredth: exact, in little memory and in any order."""
    return rows.groupBy("group").agg(F.percentile(F.round(column, 2), F.lit(share)).alias("limit"))


def judge_documents(documents: DataFrame) -> DataFrame:
    """(doc_id, counts ..., base_failed, distance, kept) per document; distance is NULL where a base rule failed."""
    counted = documents.select("doc_id", "lang", "source", text_counts(F.col("text")).alias("n")).select(
        "doc_id", "lang", "source", "n.*"
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = counted.withColumns({"base_failed": failed, **_statistics()}).checkpoint()
    names = list(FLOORS)

    judged = counted.where(~F.col("base_failed")).withColumns(
        {
            "group": F.to_json(F.struct("lang", "source")),
            "part": F.pmod(F.xxhash64("doc_id", "n_words", "word_chars"), F.lit(_PARTS)).cast("int"),
        }
    )

    # The first fit is to the rows that are nearest to the medians, each statistic in units of its floor.
    medians = judged.groupBy("group").agg(
        *[F.percentile(F.round(n, 2), F.lit(0.5)).alias(f"median_{n}") for n in names]
    )
    offsets = [F.abs(F.col(n) - F.col(f"median_{n}")) / FLOORS[n] for n in names]
    near = _with_group(judged, medians).withColumn("distance", F.greatest(*offsets)).select(*judged.columns, "distance")
    for _ in range(STEPS):
        inside = near.withColumn("rank", F.log1p("distance"))
        limits = _quantiles(inside, "rank", NEAREST)
        inside = _with_group(inside, limits).where(F.round("rank", 2) <= F.col("limit"))
        near = _with_distance(judged, _estimate(inside, names), names)
    # The nearest rows alone understate the spread; the median distance sets it right.
    middle = _quantiles(near, "distance", 0.5).withColumn("scale", F.greatest(F.lit(1.0), F.col("limit") / MIDDLE))
    near = _with_group(near, middle.select("group", "scale")).withColumn("distance", F.col("distance") / F.col("scale"))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    unjudged = counted.where("base_failed").select(*columns, F.lit(None).cast("double").alias("distance"))
    rows = near.select(*columns, "distance").unionByName(unjudged)
    return rows.withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= FARTHEST))
