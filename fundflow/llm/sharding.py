"""Deal documents out to weighted shards by rendezvous hashing, and store each shard's documents.

Every shard draws a number for a record's key, and the highest claim wins.  What a
shard draws depends on the key and its own number only, so a shard added at the end
takes records for itself and moves none between the others, and one taken off the
end gives up its own records only.  A shard of twice the weight wins twice as many.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from fundflow.llm.text import small_side
from fundflow.session import work_path

# Text bytes that one stored file holds on average.
FILE_BYTES = 128 << 20


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard, numbered from 0, that wins ``key``; ``weights`` has each shard's share."""
    def wait(i: int) -> Column:
        # A hash as a number between 0 and 1, then as a waiting time at the shard's rate.
        draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(i)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return -F.log(draw) / F.lit(float(weights[i]))

    return F.array_min(F.array(*[F.struct(wait(i).alias("wait"), F.lit(i).alias("shard")) for i in range(len(weights))])).shard


def record_key() -> Column:
    """What places a document: its id, or its text if it has none."""
    return F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text:"), F.sha1(F.coalesce("text", F.lit("")))))


def write_shards(docs: DataFrame, weights: Sequence[float], folder: str | None = None, file_bytes: int = FILE_BYTES) -> str:
    """Store the rows of ``docs`` (``doc_id``, ``text`` and any other columns) by shard; returns the folder.

    All rows are stored, also nulls and repeats; rows of one id share a shard.  A
    shard's rows are split by a hash over files of about ``file_bytes`` of text, so
    no task holds a shard.
    """
    folder = folder or work_path(docs.sparkSession, "shards")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(1, math.ceil(total / file_bytes / len(weights)))
    key = record_key()
    (docs.select(shard_of(key, weights).alias("shard"), F.pmod(F.xxhash64(key, "text"), F.lit(files)).alias("file"),
                 key.alias("key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
     .repartitionById(files * len(weights), F.col("shard") * files + F.col("file").cast("int")).sortWithinPartitions("shard", "file", "key").drop("file", "key")
     .write.partitionBy("shard").parquet(folder))
    return folder


def read_shards(spark: SparkSession, folder: str, columns: StructType) -> DataFrame:
    """``shard``, ``slot`` (the row's place in its shard, from 0 without gaps) and ``document``, a row of the stored table.

    ``columns`` is the schema of that table.
    """
    stored = spark.read.schema(StructType().add("document", columns).add("shard", IntegerType())).parquet(folder)
    rows = stored.select("shard", "document", F.col("_metadata.file_path").alias("path"),
                         F.col("_metadata.row_index").alias("row"))
    # One row per file.
    sizes = rows.groupBy("shard", "path").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    earlier = Window.partitionBy("shard").orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col("path").alias("_path"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    return (rows.join(small_side(starts), F.col("path") == F.col("_path"))
            .select("shard", (F.col("start") + F.col("row")).alias("slot"), "document"))
