"""The stages of the corpus pipeline on odd documents made up for the tests."""

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size int, copies string"
ENGLISH = "the quick fox walks over the green hill and looks for the river near the old town"
GERMAN = "der schnelle Fuchs geht über den Hügel und sucht den Fluss bei der alten Stadt"
# An invented credential that only has the form of one.
SECRET = "password: madeup123456"


def rows():
    texts = [
        (1, ENGLISH, "en", "a"),
        (2, ENGLISH.upper(), "en", "b"),
        (3, GERMAN, "de", "b"),
        (4, f"here somebody wrote {SECRET} into a note", None, None),
        (5, " ".join(f"word{i % 977}x{i % 31}" for i in range(30_000)), "en", "a"),
        (6, None, "en", "a"),
        (7, "", None, "a"),
        (8, "12 34 ...", "de", "b"),
        (3, GERMAN, "de", "b"),
    ]
    return [(i, text, lang, source, len(text or ""), 1, "x") for i, text, lang, source in texts]


@pytest.fixture
def folder(spark, workdir):
    spark.createDataFrame(rows(), SCHEMA).write.parquet(f"{workdir}/documents.parquet")
    return workdir


def test_every_stage_takes_effect_on_what_the_last_one_kept(spark, folder):
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        seen[name] = docs.collect()
        if name != "pack":
            assert docs.columns == spark.read.parquet(f"{folder}/documents.parquet").columns
    assert sorted(row["doc_id"] for row in seen["language"]) == [1, 2, 3, 3, 4, 5]
    assert sorted(row["doc_id"] for row in seen["near_duplicates"]) == [1, 3, 4, 5]
    cleaned = {row["doc_id"]: row for row in seen["secrets"]}
    assert cleaned[4]["text"] == "here somebody wrote [SECRET] into a note"
    assert cleaned[4]["n_chars"] == len(cleaned[4]["text"]) and cleaned[1]["text"] == ENGLISH
    assert {row["doc_id"] for row in seen["mix"]} <= set(cleaned) and seen["mix"]
    ends = docs.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert ends.where("n <> end or n > 1024").count() == 0
    assert {row["doc_id"] for row in seen["pack"]} == {row["doc_id"] for row in seen["mix"]}


def test_no_documents_give_no_sequences(spark, workdir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{workdir}/documents.parquet")
    assert run(spark, workdir).count() == 0


def test_documents_without_any_label_stay(spark, workdir):
    unlabelled = spark.createDataFrame(rows(), SCHEMA).withColumn("lang", F.lit(None).cast("string"))
    unlabelled.write.parquet(f"{workdir}/documents.parquet")
    kept = dict(STAGES)["language"](spark, spark.read.parquet(f"{workdir}/documents.parquet"), workdir)
    assert sorted(row["doc_id"] for row in kept.collect()) == [1, 2, 3, 3, 4, 5]
    assert run(spark, workdir).count() > 0
