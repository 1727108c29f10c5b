"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, root) and returns a table that is stored before
the next stage reads it, so a lost executor never costs an earlier stage again.
All but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowflow.llm.jobs import tokenizer_file
from lowflow.llm.language import keep_known
from lowflow.llm.line_dedup import WORD, delete_repeated_lines
from lowflow.llm.near_dedup import near_duplicates
from lowflow.llm.packing import pack_documents
from lowflow.llm.personal_data import mask_personal_data
from lowflow.llm.storage import stored


def _counted(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The documents' columns with ``n_chars`` true to the text."""
    return docs.select(*(F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else c for c in columns))


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that show a language."""
    return keep_known(docs)


def first_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without runs of lines that came before; those left without a word go."""
    gone = "__deleted_lines"
    cut = delete_repeated_lines(docs, counted=gone)
    return _counted(cut.filter((F.col(gone) == 0) | F.col("text").rlike(WORD)), docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    kept = near_duplicates(docs).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def masked(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return _counted(mask_personal_data(docs), docs.columns)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", known_languages),
    ("repeated lines", first_lines),
    ("near duplicates", one_of_each),
    ("personal data", masked),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents`` under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
