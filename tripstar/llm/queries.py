"""The text operators applied to whole tables: each query takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tripstar.llm.exact_duplicates import exact_duplicates
from tripstar.llm.language_id import detect_languages, fit_language_model
from tripstar.llm.lexical_search import ranked_search
from tripstar.llm.near_duplicates import near_duplicate_classes
from tripstar.llm.packing import pack_documents
from tripstar.llm.piece_transducer import encode_pieces
from tripstar.llm.quality_votes import quality_verdicts
from tripstar.llm.repeated_passages import repeated_passages
from tripstar.llm.token_counts import token_counts
from tripstar.llm.toxicity import fit_toxicity, toxicity_scores
from tripstar.llm.url_verdicts import url_verdicts
from tripstar.session import read_table


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds 512."""
    return token_counts(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents")).select("doc_id", "class_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are good enough to keep."""
    return quality_verdicts(read_table(spark, data_dir, "documents"))


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages to remove because another place in the corpus has them first."""
    return repeated_passages(read_table(spark, data_dir, "documents")).select("doc_id", "start", "stop", "words", "first_doc_id")


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical documents and which one stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by its url."""
    return url_verdicts(read_table(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return detect_languages(docs, fit_language_model(docs)).select("doc_id", "held_out", "lang_pred", "score")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids."""
    return encode_pieces(read_table(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity_scores(docs, fit_toxicity(docs, read_table(spark, data_dir, "labels")))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents closest to every benchmark item, to find leaked test passages."""
    return ranked_search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
