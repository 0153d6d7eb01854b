"""Training-data jobs over a folder of corpus tables, one Parquet dataset per table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslens.llm import bpe, chat, exact_dedup, licenses, mixing, near_vectors, quality, simhash, token_files, token_pairs, turn_repair, urls, warc
from opslens.llm.common import stored


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes all texts with a byte-level BPE tokenizer, decodes them again and digests both."""
    return bpe.digest_round_trip(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def linked_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings that links of cosine 0.9 or more connect."""
    return near_vectors.near_vector_groups(_table(spark, tables_dir, "embeddings"), cosine=0.9)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents carry a known license notice, and how much of it."""
    return licenses.scan_licenses(_table(spark, tables_dir, "documents"))


def equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold the same text but for blanks, and which of each group stays."""
    return exact_dedup.exact_dedup(_table(spark, tables_dir, "documents"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A corpus of the same expected size in which small sources weigh more, in random order."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Writes conversations as training text, reads it back and digests what it holds."""
    return chat.digest_conversations(stored(chat.format_conversations(conversations), "chat_text"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints over four-word shingles differ in at most four bits."""
    return simhash.simhash_groups(_table(spark, tables_dir, "documents"), shingle=4, max_distance=4)


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as token ids, each with end mark 1, and reads the files back."""
    written = token_files.write_token_files(_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(written)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to web archives, equal payloads once, and reads the archives back."""
    return warc.read_archives(warc.write_archives(_table(spark, tables_dir, "pages")), payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents by a rule model that is fitted to the labelled ones, a quarter held out."""
    docs = _table(spark, tables_dir, "documents")
    return quality.score_documents(docs, quality.fit_on_labels(docs, _table(spark, tables_dir, "labels")))


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well a byte-level and a SentencePiece tokenizer agree on each document, measured against all documents."""
    return token_pairs.measure_alignment(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))


#: Where the words of a URL do not decide: whole top-level domains and languages, and exceptions to them.
SITE_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to leave out by their URL alone: by site rules, or else by the words in it."""
    return urls.judge_urls(_table(spark, tables_dir, "pages"), SITE_RULES)


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What it takes to repair each conversation; those of ``conversations`` (one column of ids) without turns need nothing."""
    id_col = conversations.columns[0]
    found = turn_repair.summarise_repairs(turn_repair.repair_turns(turns)).withColumnRenamed("conv_id", "found_id")
    every = conversations.distinct().join(found, F.col(id_col).eqNullSafe(F.col("found_id")), "left").drop("found_id")
    return every.na.fill(0).na.fill("", ["audit"]).na.fill(hashlib.sha256().hexdigest(), ["repaired_sha256"])
