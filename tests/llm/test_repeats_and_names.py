"""Repeated rows in a mix, names of participants, and what languages learn beside others; all rows are made up for the test."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starweave.llm.language import WordScores, classify, fit_language_model
from starweave.llm.mixing import mix, take_mix
from starweave.llm.outliers import judge_documents
from starweave.llm.perspectives import rotate_perspectives


def test_the_budget_may_end_between_repeated_rows(spark):
    same = [(1, "word " * 100, "a")] * 30
    other = [(100 + i, f"w{i} " * 100, "b") for i in range(40)]
    documents = spark.createDataFrame(same + other, "doc_id long, text string, source string")
    rows = mix(documents).collect()
    assert len(rows) == 70
    taken = Counter()
    for row in rows:
        taken[row["source"]] += row["taken"]
    # A third and two thirds of 7,000 words.
    assert taken["a"] == pytest.approx(7000 / 3, abs=100) and taken["b"] == pytest.approx(14000 / 3, abs=100)
    mixed = {r["source"]: r["count"] for r in take_mix(documents).groupBy("source").count().collect()}
    assert mixed == {source: words // 100 for source, words in taken.items()}


def test_participants_keep_distinct_names(spark):
    people = ["Ann B", "Ann_B", "?!", "_", "Zoë", "a\nb", "%20", " "]
    turns = [(1, i, name, "hi") for i, name in enumerate(people)]
    rows = rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    names = {r["turn"]: r["name"] for r in rows if r["name"] is not None}
    assert len(set(names.values())) == len(people)
    assert names[0] == "Ann%20B" and names[1] == "Ann_B" and names[4] == "Zoë"
    assert not any(c.isspace() for name in names.values() for c in name)


def test_other_languages_do_not_change_what_one_has_learned(spark):
    rows = spark.createDataFrame([(1, "the old town by the river", "en"), (2, "a town", "en")], "doc_id long, text string, lang string")
    others = spark.range(50).select(
        (F.col("id") + 10).alias("doc_id"), F.lit("der alte fluss the river").alias("text"), F.concat(F.lit("x"), "id").alias("lang")
    )

    def learned(model):
        owners = np.repeat(model["entries"], np.diff(model["starts"]))
        return set(owners[model["known"] == model["languages"].index("en")].tolist())

    alone = learned(fit_language_model(rows))
    assert alone and alone == learned(fit_language_model(rows.unionByName(others)))


def test_unseen_words_back_off_to_their_ngrams(spark):
    rows = [(i, text, lang) for i, (text, lang) in enumerate([("wandering whispering", "en"), ("Wanderung Flüsterung", "de")])]
    model = fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    scores = WordScores(model)
    assert [classify(word, model["languages"], scores)[0] for word in ("murmuring", "Murmelung")] == ["en", "de"]


def test_verdicts_do_not_depend_on_other_sources(spark):
    def document(i, source, mark=""):
        words = [f"{'abcdefghij'[(i * k) % 10] * (3 + (i + k) % 5)}{k}" for k in range(1, 80)]
        return (i, " ".join(words) + mark, "en", source)

    few = [document(i, "few") for i in range(1, 12)] + [document(12, "few", " # $ % &" * 20)]
    many = [document(100 + i, "many", " # $ % &" * 20) for i in range(250)]
    schema = "doc_id long, text string, lang string, source string"

    def verdicts(rows):
        return {r["doc_id"]: r["kept"] for r in judge_documents(spark.createDataFrame(rows, schema)).where("doc_id < 100").collect()}

    alone = verdicts(few)
    assert alone == verdicts(few + many) == {i: i < 12 for i in range(1, 13)}
