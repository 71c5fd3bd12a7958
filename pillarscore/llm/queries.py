"""The operators of this package, applied to the tables of a data folder.

Each function takes a session and a folder with ``documents``, ``pages``,
``benchmark`` and ``labels`` as Parquet tables, and works on whole tables and
whole texts. Tokenizer files are looked up in the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillarscore.llm import (
    benchmark_leaks,
    chunk_dedup,
    compression_rules,
    cutting_stock,
    page_diff,
    shingle_join,
    suffix_dedup,
    token_planes,
    toxicity_chain,
    web_archive,
)
from pillarscore.session import fresh_dir


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and report what the files hold."""
    documents = _read(spark, data_dir, "documents")
    return token_planes.token_positions(documents, tokenizer_file("byte_bpe_50k.json"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_diff.main_text(_read(spark, data_dir, "pages"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity probabilities and verdict."""
    return toxicity_chain.toxicity(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"))


def without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, what is left without strings that start earlier, too."""
    return suffix_dedup.remove_repeated_strings(_read(spark, data_dir, "documents")).drop("kept")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces and their places in packed sequences."""
    documents = _read(spark, data_dir, "documents")
    return cutting_stock.pack_documents(documents, tokenizer_file("word_bpe_49k.json"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its number of shingles and its group of near copies."""
    groups = shingle_join.near_duplicates(_read(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the items."""
    documents, items = _read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark")
    return benchmark_leaks.find_leaks(documents, items).drop("crc")


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages that occurred earlier."""
    cleaned = chunk_dedup.remove_repeats(_read(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_removed", "n_spans", "text")


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its repetition and compression measures and the verdict."""
    documents = _read(spark, data_dir, "documents")
    bands = compression_rules.fitted_bands(documents, _read(spark, data_dir, "labels"))
    return documents.select("doc_id", compression_rules.quality(F.col("text"), bands).alias("q")).select("doc_id", "q.*")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and report what the archives hold."""
    archive = f"{fresh_dir(spark, 'archive')}/warc"
    web_archive.write_archive(_read(spark, data_dir, "pages"), archive)
    pages = web_archive.archived_pages(web_archive.read_archive(spark, archive))
    return pages.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
