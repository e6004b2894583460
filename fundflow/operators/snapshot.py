"""Persistent ledger tables: the latest row per user and day, and month partitions.

Tables are Parquet folders.  Before a write, rows are rebalanced by partition
key: Spark splits large partitions and joins small ones by their size, so files
are few and even, also where one user has most of a month's rows.

The latest-row table never overwrites what it holds.  A merge writes the report
days that its input touches under a new version, and a day's current rows are
those of its newest version.  A day appears by one folder rename, so a merge that
stops half-way leaves every day whole, either old or merged, and running it again
completes it.  Older versions may be deleted once no reader uses them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from fundflow.functions.dates import month_start, parse_date_key
from fundflow.operators.ledger import latest_rows, valid_rows
from fundflow.sources.schema import AMOUNT_FIELDS, LEDGER_SCHEMA

TABLE_COLUMNS = ["user_id", "report_date", *AMOUNT_FIELDS, "loaded_at"]
LATEST_SCHEMA = StructType([StructField(f.name, DateType()) if f.name == "report_date" else f for f in LEDGER_SCHEMA])
TABLE_SCHEMA = StructType([*LATEST_SCHEMA, StructField("rejected_date", StringType()),
                           StructField("report_month", DateType())])


def typed_ledger(ledger: DataFrame, require_user: bool = True) -> DataFrame:
    """Valid-date rows (with a user, unless ``require_user`` is false), report_date
    as date, plus ``report_month``."""
    rows = valid_rows(ledger)
    if require_user:
        rows = rows.filter(F.col("user_id").isNotNull())
    return (rows.select(*TABLE_COLUMNS, month_start("report_date").alias("report_month")))


def dated_ledger(ledger: DataFrame) -> DataFrame:
    """Every row of a raw ledger typed for the month table.

    A row whose day is not a valid ``yyyyMMdd`` date has no report_date and no
    report_month; ``rejected_date`` keeps what it says.
    """
    day = parse_date_key("report_date")
    return (ledger.withColumns({"rejected_date": F.when(day.isNull(), F.col("report_date")), "report_date": day})
            .select(*TABLE_COLUMNS, "rejected_date", month_start("report_date").alias("report_month")))


def _newest_days(spark: SparkSession, table_path: str) -> tuple[int, dict[str, str]]:
    """The table's last version, and the folder with the current rows of each report day."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table_path}/version=*/report_date=*")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    folders = sorted((int(p.getParent().getName().split("=")[1]), p.getName().split("=")[1], p.toString())
                     for p in (status.getPath() for status in found))
    return (folders[-1][0] if folders else 0), {day: folder for _, day, folder in folders}


def _read_days(spark: SparkSession, table_path: str, folders: list[str], schema: StructType) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("basePath", table_path).parquet(*folders)
            .select(*schema.names))


def read_days(spark: SparkSession, table_path: str, schema: StructType = LATEST_SCHEMA) -> DataFrame:
    """The current rows of a table kept by report day; later merges do not change what is read."""
    return _read_days(spark, table_path, list(_newest_days(spark, table_path)[1].values()), schema)


def read_latest(spark: SparkSession, table_path: str) -> DataFrame:
    """The current rows of a latest-row table."""
    return read_days(spark, table_path)


def _is_typed(ledger: DataFrame) -> bool:
    return isinstance(ledger.schema["report_date"].dataType, DateType)


def _touched_days(updates: DataFrame, stored: dict[str, str]) -> list[str]:
    """The stored report days, such as ``2014-08-01``, that updates have rows of; at most one per calendar day.

    A raw ledger's day keys are compared as they are, because parsing them costs more than reading the rows.
    """
    keys = {day: day for day in stored}
    if not _is_typed(updates):
        updates, keys = updates.filter(F.col("user_id").isNotNull()), {day.replace("-", ""): day for day in stored}
    found = updates.select(F.col("report_date").cast("string").alias("key")).filter(F.col("key").isin(*keys)).distinct()
    return [keys[row.key] for row in found.collect()]


def merge_days(spark: SparkSession, updates: DataFrame, table_path: str, settle: Callable[[DataFrame], DataFrame],
               schema: StructType = LATEST_SCHEMA, parts: tuple[str, ...] = ()) -> None:
    """Merge ledger rows into a table kept by report day: typed ones, or a raw ledger's rows with a user and a valid day.

    ``settle`` turns the ledger rows of a day, stored and new, into the rows to store,
    of the given ``schema`` and partitioned within the day by ``parts``.  Only the
    report days present in ``updates`` are read and written.  One merge may run at a time.
    """
    version, stored = _newest_days(spark, table_path)
    combined = (updates if _is_typed(updates) else typed_ledger(updates)).select(*TABLE_COLUMNS)
    if stored:
        folders = [stored[day] for day in _touched_days(updates, stored)]
        combined = combined.unionByName(_read_days(spark, table_path, folders, schema).select(*TABLE_COLUMNS))
    (settle(combined).hint("rebalance", F.col("report_date")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("report_date", *parts)
     .parquet(f"{table_path}/version={version + 1}"))


def upsert_latest(spark: SparkSession, updates: DataFrame, table_path: str) -> None:
    """Merge ledger rows, typed or raw, into the latest-row table at ``table_path``.

    A stored row is replaced only by a row with a greater ``loaded_at`` (ties
    resolve as in :func:`latest_rows`), so merging in any order, in any batch
    split, or replaying a batch gives the same table.
    """
    merge_days(spark, updates, table_path, latest_rows)


def write_month_partitions(rows: DataFrame, table_path: str, month_col: str = "report_month") -> None:
    """Overwrite only the months present in ``rows`` of a month-partitioned table."""
    (rows.hint("rebalance", F.col(month_col)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(month_col).parquet(table_path))


def read_table(spark: SparkSession, table_path: str, columns: list[str]) -> DataFrame:
    """Columns of the month table's loaded rows; the stated schema also reads a table without rows."""
    return (spark.read.schema(TABLE_SCHEMA).parquet(table_path).filter(F.col("report_month").isNotNull())
            .select(*columns))


def read_rejected(spark: SparkSession, table_path: str) -> DataFrame:
    """Rows that the month table set aside, with the day as they state it in ``rejected_date``."""
    return (spark.read.schema(TABLE_SCHEMA).parquet(table_path).filter(F.col("report_month").isNull())
            .drop("report_date", "report_month"))
