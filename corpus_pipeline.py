"""From raw documents to packed training sequences.

``run`` applies the stages to the documents of a source folder.  Each stage is
a function of (session, documents, source folder); its result is stored as
Parquet and read again before the next stage, so a lost executor or a failed
stage costs no earlier one.  All stages but the last return documents with the
columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.language import UNDETERMINED, fit_language_model, language_of
from starweave.llm.mixing import take_mix
from starweave.llm.packing import pack_documents
from starweave.llm.queries import END_ID, SEQUENCE_LENGTH, tokenizer_file
from starweave.llm.secret_scan import redact_secrets
from starweave.llm.simhash import drop_near_duplicates
from starweave.llm.text import in_small_batches
from starweave.session import new_run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: those without text or without a letter.

    Without labelled documents there is no language to compare with, and the letters alone decide.
    """
    model = fit_language_model(docs)
    if not model["languages"]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    model = spark.sparkContext.broadcast(model)
    return in_small_batches(docs).where(language_of(F.col("text"), model)["lang"] != UNDETERMINED)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle=3, radius=3)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of every secret; the documents stay."""
    clean = in_small_batches(docs).withColumn("text", redact_secrets(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for."""
    return take_mix(docs, weights=(1, 2, 3), most_repeats=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), END_ID, SEQUENCE_LENGTH)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_copies),
    ("secrets", remove_secrets),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of all documents of a source folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
