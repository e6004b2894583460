"""The corpus operators applied to the tables of a data folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.llm import (
    decontamination, html_text, license_scan, mixing, near_duplicates, quality_rules, sharding, token_counts, token_files,
    toxicity, warc,
)
from fundflow.llm.encoding import tokenizer_path
from fundflow.llm.text import read_documents


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from each document so that every source meets its share of the mix."""
    plan = mixing.plan_mix(read_documents(spark, data_dir))
    return plan.select("doc_id", "size", F.col("source_size"), "target", (F.col("copies") * F.col("size")).alias("taken"),
                       "source", "copies")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in passages of benchmark items."""
    found = decontamination.contamination(read_documents(spark, data_dir), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality metrics of each document and whether the selected rules keep it."""
    judged = quality_rules.judge(read_documents(spark, data_dir), _table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of 0.85 over four-word shingles."""
    groups = near_duplicates.near_duplicate_groups(read_documents(spark, data_dir), width=4, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its WARC record tells, found by its URL after writing the archives and their index."""
    pages = _table(spark, data_dir, "pages")
    index = warc.write_index(warc.write_archives(pages))
    return warc.read_records(warc.find_captures(index, pages))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from the labels that are not held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    known = _table(spark, data_dir, "labels").filter(~held_out)
    scored = toxicity.toxicity(read_documents(spark, data_dir), known)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), F.size("passages").alias("n_passages"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All visible text of each page, laid out in lines."""
    return html_text.extract_text(_table(spark, data_dir, "pages"), "page_id", "url")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place and checksum of each document's ids in the token files, read back from them."""
    return token_files.read_token_files(token_files.write_token_files(read_documents(spark, data_dir), tokenizer_path()))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in the documents."""
    return license_scan.find_licenses(read_documents(spark, data_dir))


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens in each line of the documents, counted in the encoding of the whole text."""
    return token_counts.count_tokens(read_documents(spark, data_dir), tokenizer_path())


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Place of each document in equal shards, read back from them, and its shard if there were one more."""
    docs = read_documents(spark, data_dir)
    text = F.coalesce("document.text", F.lit(""))
    stored = sharding.read_shards(spark, sharding.write_shards(docs, [1.0] * shards), docs.schema).withColumns(
        {"doc_id": F.col("document.doc_id"), "text": text})
    return stored.select("doc_id", (F.octet_length("text") + 1).cast("long").alias("size"), F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
                         F.lit("key").alias("law"), "shard", "slot",
                         sharding.shard_of(sharding.record_key(), [1.0] * (shards + 1)).alias("grown_shard"))
