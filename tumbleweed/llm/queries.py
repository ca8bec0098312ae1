"""The operators over a folder of tables, one function of ``(spark, folder)`` each."""

from __future__ import annotations

import os
from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession

from tumbleweed.llm import (
    bpe, collocations, decontaminate, exact_dedup, html_text, line_dedup, near_dedup, passages, pseudonyms,
    quality, secrets, toxicity)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pseudonymized_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms.

    The environment variable ``PSEUDONYM_KEY`` holds the secret key.  Where it is
    unset, each run takes a new random key, and pseudonyms link texts of that run only.
    """
    key = os.environ.get("PSEUDONYM_KEY") or token_hex(32)
    return pseudonyms.pseudonymize(table(spark, folder, "documents"), key)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document under the word-level BPE vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.token_digests(bpe.encode(table(spark, folder, "documents"), path))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, and which of each group stays."""
    return exact_dedup.dedup_fresh(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic."""
    return toxicity.toxicity_report(table(spark, folder, "documents"), table(spark, folder, "labels"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials found in each document."""
    return secrets.secret_digests(secrets.find_secrets(table(spark, folder, "documents")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return html_text.extract(table(spark, folder, "pages"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents on four-word shingles."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"), size=4)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return decontaminate.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def lines_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without later copies of repeated lines."""
    return line_dedup.dedup_lines(table(spark, folder, "documents").select("doc_id", "text"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of fifty words or more that an earlier document holds too."""
    return passages.repeated_passages(table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is of good quality."""
    return quality.quality_report(table(spark, folder, "documents"), table(spark, folder, "labels"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The two thousand phrases of each language that hold together most."""
    return collocations.collocations(table(spark, folder, "documents"))
