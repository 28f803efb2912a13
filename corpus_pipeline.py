"""From raw documents to packed training sequences.

``run(spark, data_dir)`` applies the stages in order to ``documents``. Each stage
reads the table that the one before wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.common import kept_rows, saved
from tripstar.llm.exact_duplicates import exact_duplicates
from tripstar.llm.language_id import detect_languages, fit_language_model, has_letters
from tripstar.llm.near_duplicates import near_duplicate_classes
from tripstar.llm.packing import pack_documents
from tripstar.llm.queries import tokenizer_path
from tripstar.llm.repeated_passages import repeated_passages, without_passages
from tripstar.session import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose text has letters, in whatever language; without labels to learn from, too."""
    model = fit_language_model(docs)
    if model is None:
        return docs.where(has_letters(F.col("text")))
    languages = detect_languages(docs, model)
    return kept_rows(docs, languages.select("doc_id", "text_hash", (F.col("lang_pred") != "und").alias("kept")))


def without_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of identical texts."""
    return kept_rows(docs, exact_duplicates(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return kept_rows(docs, near_duplicate_classes(docs))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out passages that another document has first; every document stays."""
    return without_passages(docs, repeated_passages(docs))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document its place in training sequences."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("language identification", known_language),
    ("exact duplicates", without_exact_copies),
    ("near duplicates", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
