"""The operators applied to the tables of a source folder.

Each function takes (spark, folder) and reads whole tables from the folder's
Parquet files.  The vocabulary files are looked up in the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.alignment import align_documents
from starweave.llm.histogram_packing import pack_by_histogram
from starweave.llm.language import fit_language_model, language_of
from starweave.llm.mixing import mix
from starweave.llm.outliers import judge_documents
from starweave.llm.packing import pack_pieces, tokenize_pieces
from starweave.llm.page_text import extract_main_text
from starweave.llm.perspectives import rotate_perspectives
from starweave.llm.secret_scan import find_secrets
from starweave.llm.simhash import near_duplicate_groups
from starweave.llm.text import in_small_batches
from starweave.llm.token_files import read_token_files, write_token_files
from starweave.llm.vector_search import top_k
from starweave.session import new_run_dir

END_ID = 2
SEQUENCE_LENGTH = 1024


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return in_small_batches(spark.read.parquet(f"{folder}/{table}.parquet"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best matches by inner product for every fiftieth vector."""
    return top_k(_read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights 1, 2, 3 takes."""
    mixed = mix(_read(spark, folder, "documents"), (1, 2, 3), 3)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = _read(spark, folder, "pages").select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per document, and whether it is ordinary for its language and source."""
    judged = judge_documents(_read(spark, folder, "documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "distance")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document, by three-word SimHash within three bits."""
    groups = near_duplicate_groups(_read(spark, folder, "documents"), shingle=3, radius=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as a token-id file and report each document as read back from it."""
    path = new_run_dir(spark, "token-ids")
    write_token_files(_read(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), END_ID)
    n_tokens = (F.octet_length("ids") / 4).cast("bigint")
    return read_token_files(spark, path).select(
        "doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    documents = _read(spark, folder, "documents")
    pieces = tokenize_pieces(documents, tokenizer_file("byte_bpe_50k.json"), END_ID, SEQUENCE_LENGTH)
    # Only the checksum of the ids is reported, so the ids need not move.
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(pieces, SEQUENCE_LENGTH, documents.count())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document by a model that never saw a third of them."""
    documents = _read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = spark.sparkContext.broadcast(fit_language_model(documents.where(~held_out)))
    found = documents.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def dialogue_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered from each participant's point of view."""
    return rotate_perspectives(_read(spark, folder, "conversations"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts and a digest of the plain rules, and all spans."""
    documents = _read(spark, folder, "documents").select("doc_id", find_secrets(F.col("text")).alias("found"))
    plain = ("assign", "access", "hex")

    def of_kinds(*kinds: str):
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return documents.select(
        "doc_id",
        *[F.size(of_kinds(kind)).cast("bigint").alias(f"n_{kind}") for kind in plain],
        F.sha2(joined(of_kinds(*plain)), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual their links are in the corpus."""
    aligned = align_documents(
        _read(spark, folder, "documents"),
        tokenizer_file("byte_bpe_50k.json"),
        tokenizer_file("piece_bpe_32k.model"),
        digests=True,
    )
    return aligned.withColumnRenamed("groups", "groups_sha256")


def full_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in full training sequences of 2048 tokens."""
    pieces = pack_by_histogram(_read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), 1, 2048)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
