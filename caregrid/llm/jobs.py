"""Jobs over a folder of text tables; each takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregrid.llm import (boilerplate, decontamination, html_text, mixing, near_duplicates, quality, sharding, token_counts,
                          toxicity, vector_search)
from caregrid.llm.sampling import id_fold
from caregrid.sources.tables import TableFolder


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out for evaluation."""
    t = TableFolder(spark, tables_dir)
    held_out = id_fold("doc_id", 3) == 1
    model = quality.fit_quality(t["documents"], t["labels"], ~held_out)
    scored = t["documents"].select("doc_id", held_out.alias("held_out"),
                                   quality.quality_score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def clean_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that five or more sites have in common."""
    return boilerplate.remove_shared_lines(TableFolder(spark, tables_dir)["documents"], min_sites=5)


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = TableFolder(spark, tables_dir)["pages"]
    text = html_text.main_text(spark, F.col("html")).alias("text")
    return pages.select("page_id", "url", text).withColumn("n_chars", F.length("text").cast("long"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their shard of at most 64 MiB."""
    return sharding.shard(TableFolder(spark, tables_dir)["documents"], ["doc_id", "text"])


def search_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest vectors of every hundredth one."""
    vectors = TableFolder(spark, tables_dir)["embeddings"]
    return vector_search.nearest_vectors(vectors, F.col("vec_id") % 100 == 0)


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and near-duplicate group."""
    groups = near_duplicates.near_duplicate_groups(TableFolder(spark, tables_dir)["documents"], shingle_words=4, max_bits=4)
    return groups.select("doc_id", "fingerprint", "component_id")


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out for evaluation."""
    t = TableFolder(spark, tables_dir)
    held_out = id_fold("doc_id", 5) == 0
    machine = toxicity.fit_toxicity(t["documents"], t["labels"], ~held_out)
    scored = t["documents"].select("doc_id", held_out.alias("held_out"),
                                   toxicity.toxicity_score(spark, machine, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document."""
    mixed = mixing.mix_sources(TableFolder(spark, tables_dir)["documents"])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand in a benchmark passage."""
    t = TableFolder(spark, tables_dir)
    scanner = decontamination.benchmark_scanner(t["benchmark"])
    found = t["documents"].select("doc_id", decontamination.contamination(spark, scanner, F.col("text")).alias("found"))
    return found.select("doc_id", *[f"found.{c}" for c in
                                    ("n_words", "n_hit", "n_items", "items_sha256", "contaminated")])


def count_tokens(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None, context: int = 1_024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model's context.

    The tokenizer is ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` unless another file is given.
    """
    docs = TableFolder(spark, tables_dir)["documents"]
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_counts.token_count(docs, "text", path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > context)
