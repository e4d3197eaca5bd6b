"""The operators applied to a folder of tables: one ``(spark, data_dir)`` job each.

``data_dir`` holds ``documents``, ``labels``, ``pages``, ``benchmark`` and ``embeddings`` as
``<table>.parquet``.  Every job covers its whole table.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.centroids import cluster_vectors
from forecourt.llm.decontaminate import find_passages
from forecourt.llm.html_text import extract_main_text
from forecourt.llm.language_model import score_documents
from forecourt.llm.line_dedup import dedup_lines
from forecourt.llm.ngram_join import similar_documents
from forecourt.llm.packing import pack_documents
from forecourt.llm.quality import COUNTS, apply_quality_rules
from forecourt.llm.simhash import near_duplicates
from forecourt.llm.surrogates import replace_personal_data
from forecourt.llm.toxicity import fit_toxicity, score_toxicity


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity and verdict of every document."""
    docs = table(spark, data_dir, "documents")
    return score_toxicity(docs, fit_toxicity(docs, table(spark, data_dir, "labels")))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the lines that repeat earlier ones taken out."""
    return dedup_lines(table(spark, data_dir, "documents")).select("doc_id", "text", "n_removed")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(table(spark, data_dir, "pages"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the item and the place."""
    return find_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    return pack_documents(table(spark, data_dir, "documents"), vocabulary_file())


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; about a fifth of the documents is held out from training."""
    share = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5))
    return score_documents(table(spark, data_dir, "documents"), share == 1)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint in hexadecimal digits and near-duplicate group of every document."""
    return near_duplicates(table(spark, data_dir, "documents"), shingle=3, radius=3).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    judged = apply_quality_rules(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "failed_rules")


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with personal data replaced.

    The key comes from ``SURROGATE_KEY``.  Without it each run has a random one of its own, so its surrogates
    agree with each other but not with those of other runs.
    """
    return replace_personal_data(table(spark, data_dir, "documents"), os.environ.get("SURROGATE_KEY") or secrets.token_hex())


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every complete embedding, with the distances summed."""
    return cluster_vectors(table(spark, data_dir, "embeddings"))


def documents_sharing_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return similar_documents(table(spark, data_dir, "documents"), n=4, percent=85)
