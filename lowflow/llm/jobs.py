"""Corpus jobs by folder: each takes (spark, root) and works on whole tables under ``root``.

Tokenizer files are looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowflow.llm.language import identify
from lowflow.llm.line_dedup import delete_repeated_lines
from lowflow.llm.near_dedup import near_duplicates
from lowflow.llm.ngram_quality import filter_by_perplexity
from lowflow.llm.packing import pack_documents
from lowflow.llm.personal_data import find_personal_data
from lowflow.llm.piece_codec import encode_documents
from lowflow.llm.sharding import shard
from lowflow.llm.token_counts import count_tokens
from lowflow.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls

URL_RULES = [
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    return pack_documents(_documents(spark, root), tokenizer_file("word_bpe_49k.json"))


def curve_shards(spark: SparkSession, root: str) -> DataFrame:
    """Forty shards of equal row counts along a Hilbert curve over language, source and size."""
    placed = shard(_documents(spark, root), ["lang", "source", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve")


def repeated_lines_deleted(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without runs of lines that came before, and how many lines that cost."""
    return delete_repeated_lines(_documents(spark, root).select("doc_id", "text"))


def perplexity_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents to keep by repetition and by perplexity within their language."""
    found = filter_by_perplexity(_documents(spark, root))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "bits", "low", "high")


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SentencePiece ids, with parity and round trip."""
    return encode_documents(_documents(spark, root), tokenizer_file("piece_bpe_32k.model"))


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near duplicates."""
    return near_duplicates(_documents(spark, root))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's languages."""
    return identify(_documents(spark, root))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages to fetch, by rules and by how the other URLs are spelt."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"), URL_RULES)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds personal data."""
    return find_personal_data(_documents(spark, root))


def tokens_per_document(spark: SparkSession, root: str) -> DataFrame:
    """How many SentencePiece tokens every document has, and which are longer than a training sequence."""
    return count_tokens(_documents(spark, root), tokenizer_file("piece_bpe_32k.model"))
