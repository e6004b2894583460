"""Prepare a training corpus: filter, deduplicate, decontaminate, mix and encode its documents.

Each stage is a function of (spark, docs, data_dir); ``docs`` is what the stage
before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundflow.llm import decontamination, mixing, near_duplicates, quality_rules, token_files
from fundflow.llm.encoding import tokenizer_path
from fundflow.llm.text import read_documents, saved


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.keep_good(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that every source meets its share."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents' token ids to files; returns where each document is in them."""
    return token_files.read_token_files(token_files.write_token_files(docs, tokenizer_path()))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_distinct),
    ("benchmark decontamination", remove_benchmarks),
    ("source mixing", mix_sources),
    ("token files", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, each to the stored result of the one before."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir.rstrip("/")), name.replace(" ", "-"))
    return docs
