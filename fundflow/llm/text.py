"""Column expressions and table helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.session import work_path

# Java patterns of what separates words.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# A table is broadcast only after its rows were counted and are no more than this.
MAX_BROADCAST_ROWS = 1_000_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; other letters stay as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column, gap: str = WHITE_SPACE) -> Column:
    """The words of a text in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), gap), "")


def shingle_hashes(tokens: Column, width: int) -> Column:
    """A 64-bit hash for each run of ``width`` tokens, in order.

    Fewer tokens than ``width`` make one shingle of them all; none make none.
    ``tokens`` must be cheap to name repeatedly: a column or a :func:`let` variable.
    """
    starts = F.slice(tokens, 1, F.greatest(F.size(tokens) - (width - 1), F.lit(1)))
    return F.transform(starts, lambda token, i: F.xxhash64(
        token, *[F.get(tokens, i + k) for k in range(1, width)]))


def row_key(*columns: str | Column) -> list[Column]:
    """Two independent 64-bit hashes that together identify a row's content.

    Equal rows share a key, so what is decided for a key holds for each of them.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    nulls = F.concat_ws("", *[F.when(c.isNull(), "0").otherwise("1") for c in cols])
    return [F.xxhash64(*cols, nulls).alias("key_a"), F.xxhash64(F.lit(11), nulls, *cols).alias("key_b")]


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts lineage: a lost executor costs its running tasks only, and no later
    step computes the rows again.  Parquet keeps the stored columns small and
    lets later steps read only those they use.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def saved_meanwhile(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """:func:`saved` for the length of a ``with`` block, for large tables that only a few steps read.

    The table is deleted at the end, so what the block makes of it must be stored by then.
    """
    spark, path = df.sparkSession, work_path(df.sparkSession, name)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows; otherwise leave the join to shuffle.

    ``df`` should be stored (:func:`saved`), as it is counted here.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def with_copies(docs: DataFrame, plan: DataFrame, key: list[str | Column]) -> DataFrame:
    """Repeat or drop the rows of ``docs`` as ``plan`` says.

    ``plan`` has ``key_a``, ``key_b`` (:func:`row_key` of ``key``), ``n_rows``
    (rows of that content) and ``copies`` (how many the result holds).  Keys
    with no copies may be missing.  Only contents that occur several times
    are shuffled to keep the right number of them.
    """
    names = docs.columns
    a, b = row_key(*key)
    plan = plan.filter("copies > 0").select(
        F.col("key_a").alias("_take_key_a"), F.col("key_b").alias("_take_key_b"), F.col("n_rows").alias("_take_rows"),
        F.col("copies").alias("_take_copies"))
    found = docs.withColumns({"_take_a": a, "_take_b": b}).join(
        small_side(plan), (F.col("_take_a") == F.col("_take_key_a")) & (F.col("_take_b") == F.col("_take_key_b")))
    once = found.filter("_take_rows = 1").select(*[F.col(f"`{c}`") for c in names], "_take_copies")
    several = (found.filter("_take_rows > 1").dropDuplicates(["_take_a", "_take_b"])
               .select(*[F.col(f"`{c}`") for c in names], "_take_copies"))
    return (once.unionByName(several)
            .withColumn("_take_copy", F.explode(F.sequence(F.lit(1), F.col("_take_copies").cast("int"))))
            .select(*[F.col(f"`{c}`") for c in names]))
