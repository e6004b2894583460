"""Text and CSV files: line-numbered reading, CSV loading and file sinks.

Paths carry no scheme of their own and resolve against the cluster's default
file system.  Writers never delete anything they did not create: exports
refuse an existing folder, tables overwrite only the partitions they own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundflow.functions.dates import format_date_key, parse_date_key
from fundflow.functions.numbers import trimmed_long
from fundflow.session import checkpoint_root
from fundflow.sources.lines import MAX_BROADCAST_FILES, bounded_broadcast, strip_one_cr

# Split tables up to this many rows (file splits) are broadcast.
MAX_BROADCAST_SPLITS = 200_000


def number_lines(text: DataFrame) -> DataFrame:
    """Add the file path and 1-based line number to a ``spark.read.text`` DataFrame.

    A file may be split across tasks and several small files may share one
    task, but the rows of one (file, split) are contiguous and in file order
    within a task.  So a row's number is its offset from the first row of its
    split plus the lines of the file's earlier splits, which a small table of
    per-split counts provides.  No file is ever read whole into one row.

    The lines are checkpointed first: counts and numbers must come from the
    same splits, and a second read may split the files otherwise.
    """
    checkpoint_root(text.sparkSession)
    tagged = text.select(
        "value", F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_idx")).checkpoint()
    splits = tagged.groupBy("file_path", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first"))
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    # One row per file split; broadcast after a size check, else a join whose
    # keys each cover one split.
    numbered = tagged.join(bounded_broadcast(splits.drop("_n"), MAX_BROADCAST_SPLITS), ["file_path", "_block"])
    return numbered.select(
        "file_path", (F.col("_before") + F.col("_idx") - F.col("_first") + 1).alias("line_no"),
        F.col("value").alias("line"))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every text file under ``path`` with file name and line number.

    Only ``\\n`` ends a line; a carriage return stays part of it.
    """
    numbered = number_lines(spark.read.text(path, lineSep="\n"))
    return numbered.select(F.element_at(F.split("file_path", "/"), -1).alias("source_file"),
                           "line_no", "line", "file_path")


def load_csv_by_header(spark: SparkSession, path: str) -> DataFrame:
    """Read ledger CSV files by header name, then cast the used columns.

    Each file's first line names its own columns (in any order and letter
    case), and every later non-empty line is a row, also one of spaces only or
    a repeated header.  Fields are separated by commas, without quoting.
    Missing fields are null.  Integers are taken after trimming spaces
    (optional minus, ASCII digits, 64 bits) and otherwise null; report dates
    must be valid ``yyyyMMdd``.
    """
    lines = read_numbered_lines(spark, path).withColumn("line", strip_one_cr(F.col("line")))
    names = F.transform(F.split(F.lower("line"), ",", -1), lambda name: F.trim(name))
    headers = lines.filter("line_no = 1").select(F.col("file_path").alias("_hfile"), names.alias("_names"))
    rows = (lines.filter("line_no > 1 AND length(line) > 0")
            .join(bounded_broadcast(headers, MAX_BROADCAST_FILES), F.col("file_path") == F.col("_hfile"))
            .select("_names", F.explode(F.array(F.split("line", ",", -1))).alias("_fields")))

    def field(name: str) -> Column:
        return F.get("_fields", (F.array_position("_names", name) - 1).cast("int"))

    amounts = ["tbalance", "total_purchase_amt", "direct_purchase_amt", "total_redeem_amt"]
    return rows.select(trimmed_long(field("user_id")).alias("user_id"),
                       parse_date_key(field("report_date")).alias("report_date"),
                       *[trimmed_long(field(name)).alias(name) for name in amounts])


def load_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read ledger CSV files with column types inferred from the data.

    Inference costs an extra pass over the files and its types depend on the
    data (a junk value turns a column into strings), so the typed jobs use
    :func:`load_csv_by_header`; this reader exists for exploration.
    """
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def flow_lines(daily: DataFrame) -> DataFrame:
    """``yyyyMMdd purchase redeem`` per day; nulls become empty fields, keeping positions."""
    return daily.select(F.concat_ws(
        " ", format_date_key("report_date"),
        F.coalesce(F.col("purchase").cast("string"), F.lit("")),
        F.coalesce(F.col("redeem").cast("string"), F.lit(""))).alias("value"))


def write_text(lines: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a one-column DataFrame as headerless text; fail if ``path`` exists."""
    out = lines.repartition(1) if single_file else lines
    out.write.mode("errorifexists").text(path)


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write CSV parts; fail if ``path`` exists."""
    df.write.mode("errorifexists").option("header", header).csv(path)


def compact_text(spark: SparkSession, src: str, dst: str) -> None:
    """Merge the text parts under ``src`` into one file under ``dst``.

    Meant for small exports (one line per day); the single output task is
    the point of the operation.
    """
    write_text(spark.read.text(src), dst, single_file=True)


def compact_forecast_csv(spark: SparkSession, src: str, dst: str) -> None:
    """Merge forecast CSV parts (with headers) into one headerless, date-ordered file.

    Amounts are read as text and cast through decimal, so values written in
    exponent form (``3.2046343E8``) come back as whole numbers, then written
    as plain integers.  One row per forecast day: small by construction.
    """
    parts = spark.read.option("header", True).option("inferSchema", False).csv(src)
    plain = parts.select(
        parse_date_key("report_date").alias("report_date"),
        *[F.col(c).cast("decimal(38,0)").cast("bigint").alias(c) for c in ("purchase", "redeem")])
    merged = (plain.repartition(1).sortWithinPartitions("report_date")
              .select(format_date_key("report_date").alias("report_date"), "purchase", "redeem"))
    merged.write.mode("errorifexists").option("header", False).csv(dst)
