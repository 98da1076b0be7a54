"""Near-duplicates, mixing, quality and languages on rows made up for the tests."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starweave.llm.components import connected_components
from starweave.llm.language import fit_language_model, language_of
from starweave.llm.mixing import mix, take_mix
from starweave.llm.outliers import judge_documents, text_counts
from starweave.llm.simhash import drop_near_duplicates, link_tiles, near_duplicate_groups

SCHEMA = "doc_id bigint, text string, lang string, source string, copies int"
WORD = r"[^\x20\x09-\x0D]+"


def prose(seed: int, n: int, letters: str = "abcdefg") -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list(letters), rng.integers(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    """Texts with near copies, repeated rows, NULLs, an extra column and one very long text."""
    long = prose(1, 400)
    rows = [
        (1, long, "en", "a", 7),
        (2, long.replace(" ", "\n", 3), "en", "a", 7),
        (3, long.upper(), "en", "b", 7),
        (4, prose(2, 300), None, None, None),
        (5, prose(3, 20_000), "de", "b", 7),
        (6, None, None, "b", 7),
        (7, "", "de", None, 7),
        (8, " \t\n", "de", "b", 7),
        (9, "one", "en", "c", 7),
        (9, "one", "en", "c", 7),
        (None, "two words", "en", "c", 7),
    ]
    return spark.createDataFrame(rows + [(100 + i, prose(100 + i, 60 + i), "en", "abc"[i % 3], 1) for i in range(60)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def simhash(text):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_equal_a_comparison_of_all_pairs(documents):
    rows = documents.select("doc_id", "text").collect()
    prints = [simhash(row["text"]) for row in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    names = {g: min(r["doc_id"] for r, h in zip(rows, group) if h == g and r["doc_id"]) for g in group if any(
        r["doc_id"] for r, h in zip(rows, group) if h == g)}
    want = Counter((r["doc_id"], p, names.get(g)) for r, p, g in zip(rows, prints, group))
    got = near_duplicate_groups(documents, 3, 3).collect()
    assert Counter((r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in got) == want


def test_one_document_of_each_group_stays(documents, nothing):
    kept = drop_near_duplicates(documents, 3, 3)
    assert kept.columns == documents.columns
    groups = near_duplicate_groups(documents, 3, 3).select("root").distinct().count()
    ids = [row["doc_id"] for row in kept.collect()]
    assert len(ids) == groups
    assert {1, 4, 5, 6, 9, None} <= set(ids) and not {2, 3, 7, 8} & set(ids)
    assert drop_near_duplicates(nothing, 3, 3).count() == 0


def test_tiles_are_joined_by_links_within_the_radius():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 20, dtype=np.uint64)
    values = np.concatenate([base, base ^ np.uint64(7), base ^ np.uint64(7 << 20)])
    a, b = link_tiles(values, values, 3)
    assert len(set(zip(a, b))) == 40 and set(np.concatenate([a, b])) == set(values)
    assert len(link_tiles(base, base, 3)[0]) == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(0, 200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    links = links.union(spark.createDataFrame([(500, 501), (501, 500), (7, 7)], "a long, b long"))
    found = {row["node"]: row["root"] for row in connected_components(links).collect()}
    assert found == {i: 0 for i in range(201)} | {500: 500, 501: 500}


def test_mix_reaches_the_targets_and_repeats_itself(documents, nothing):
    rows = mix(documents).collect()
    assert len(rows) == documents.count()
    sizes = {r["source"]: r["source_size"] for r in rows}
    targets = {r["source"]: r["target"] for r in rows}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    taken, largest = Counter(), Counter()
    for r in rows:
        assert r["taken"] == r["copies"] * r["size"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
    for source, target in targets.items():
        assert target <= 3 * sizes[source] + 1e-6
        assert abs(taken[source] - target) <= max(largest.values())
    assert sorted(map(str, rows)) == sorted(map(str, mix(documents.repartition(5)).collect()))
    mixed = take_mix(documents)
    assert mixed.columns == documents.columns and mixed.count() == sum(r["copies"] for r in rows)
    assert mix(nothing).count() == 0


def test_targets_share_what_small_sources_cannot_give(spark):
    from starweave.llm.mixing import source_targets

    sizes = spark.createDataFrame([("a", 900), ("b", 10), ("c", 50), (None, 40)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in source_targets(sizes, (1, 2, 3), 3).collect()}
    # b, c and NULL stop at three times their sizes; a gets the rest.
    assert got == pytest.approx({"a": 700.0, "b": 30.0, "c": 150.0, None: 120.0})


def test_counts_equal_plain_python(spark):
    texts = ["a b c a b c", "x\nx\n x\n\n\nx", "a a a a", "#$ <b> | &", "é ü x ß", "", None, "one two", prose(9, 500, "ab")]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    for text, row in zip(texts, rows.select(text_counts(F.col("text")).alias("n")).select("n.*").collect()):
        words = re.findall(WORD, text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        assert tuple(row) == (len(words), len("".join(words)), symbols, len(lines) - len(set(lines)), len(repeated))


def test_odd_documents_are_rejected_and_ordinary_ones_kept(spark, nothing):
    good = [(i, prose(i, 80 + i), "en", "a", 1) for i in range(250)]
    bad = [(1000 + i, prose(i, 90).replace(" ", " ### "), "en", "a", 1) for i in range(60)]
    short = [(2000, "few words", "en", "a", 1), (2001, None, None, None, None), (2002, "so it goes " * 40, "en", "a", 1)]
    verdicts = judge_documents(spark.createDataFrame(good + bad + short, SCHEMA)).collect()
    kept = {r["doc_id"] for r in verdicts if r["kept"]}
    assert len(verdicts) == 313 and kept == set(range(250))
    assert {r["doc_id"] for r in verdicts if r["base_failed"]} == {2000, 2001, 2002}
    assert judge_documents(nothing).count() == 0


def test_held_out_languages(spark, data_root, nothing):
    rows = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = spark.sparkContext.broadcast(fit_language_model(rows.where("doc_id % 3 <> 1")))
    found = rows.where("doc_id % 3 = 1").select("lang", language_of(F.col("text"), model).alias("found"))
    right = found.agg(F.avg((F.col("lang") == F.col("found.lang")).cast("int"))).first()[0]
    assert right > 0.98
    odd = spark.createDataFrame([(None,), ("",), ("12 ½ ²!",), ("你好",)], "text string")
    langs = [r[0] for r in odd.select(language_of(F.col("text"), model)["lang"]).collect()]
    assert langs[:3] == ["und"] * 3 and langs[3] in ("de", "en", "es", "fr")
    untaught = spark.sparkContext.broadcast(fit_language_model(nothing))
    assert {r[0] for r in odd.select(language_of(F.col("text"), untaught)["lang"]).collect()} == {"und"}


def test_a_rare_language_is_learned(spark):
    common = spark.range(200_000).select(
        F.col("id").alias("doc_id"),
        F.concat(F.lit("the old town by the river "), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")).alias("text"),
        F.lit("en").alias("lang"),
    )
    rare = [(-i, "gamli bærinn við ána er fallegur og gamli bærinn er stór", "is") for i in range(1, 4)]
    model = fit_language_model(common.unionByName(spark.createDataFrame(rare, common.schema)))
    assert model["languages"] == ["en", "is"]
    texts = spark.createDataFrame([("bærinn er gamli",), ("the town by a river",), ("the old abcde",)], "text string")
    found = texts.select(language_of(F.col("text"), spark.sparkContext.broadcast(model))["lang"]).collect()
    assert [r[0] for r in found] == ["is", "en", "en"]


def test_documents_without_a_source_do_not_judge_small_sources(spark):
    long_words = [(i, prose(i, 60, "abcdefghij").replace(" ", "abcdefgh "), "en", None, 1) for i in range(300)]
    small = [(1000 + i, prose(1000 + i, 60), "en", "small", 1) for i in range(40)]
    judged = judge_documents(spark.createDataFrame(long_words + small, SCHEMA))
    assert judged.where("doc_id >= 1000 and kept").count() == 40
