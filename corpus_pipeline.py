"""Turn raw documents into shards of training text.

``run(spark, tables_dir)`` removes toxic documents, near-duplicates and
documents that contain benchmark passages, mixes the sources and cuts the
result into shards.  Every stage takes ``(spark, docs, tables_dir)`` and
returns the documents it keeps; they are written to the shared folder before
the next stage reads them, so a lost executor never sets the run back by more
than one stage.

Null and empty texts are documents like any other: they are scored as texts
without words, near-duplicates of each other, free of benchmark passages, and
of size 0 in the mix.  Documents without an id or a source are kept, repeated
rows count as near-duplicates, further columns travel along, and an empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregrid.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from caregrid.llm.sampling import id_fold
from caregrid.session import run_folder
from caregrid.sources.tables import TableFolder, write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model fitted on the labelled ones scores below 0.5."""
    machine = toxicity.fit_toxicity(docs, TableFolder(spark, tables_dir)["labels"], id_fold("doc_id", 5) != 0)
    return docs.where(toxicity.toxicity_score(spark, machine, F.col("text")) < 0.5)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    groups = near_duplicates.near_duplicate_groups(docs, shingle_words=4, max_bits=4)
    return near_duplicates.keep_first_of_groups(docs, groups)


def remove_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    scanner = decontamination.benchmark_scanner(TableFolder(spark, tables_dir)["benchmark"])
    return docs.where(~decontamination.contamination(spark, scanner, F.col("text"))["contaminated"])


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their weights."""
    return mixing.apply_mix(docs, mixing.mix_sources(docs))


def assign_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their shard of at most 64 MiB."""
    return sharding.shard(docs, ["doc_id", "text"])


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder; each shard is written to its own folder."""
    docs, folder = TableFolder(spark, tables_dir)["documents"], run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES[:-1]:
        docs = write_table(stage(spark, docs, tables_dir), f"{folder}/{name}")
    name, stage = STAGES[-1]
    return sharding.write_shards(stage(spark, docs, tables_dir), f"{folder}/{name}")
