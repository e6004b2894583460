"""The history of each user's ledger day: what the ledger said about it, and from when until when.

The table is kept by report day as in :mod:`fundflow.operators.snapshot`.  It holds
every distinct delivery, also those that changed nothing, because a delivery that
arrives late may fall between two equal ones and so give a day another version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType, TimestampNTZType

from fundflow.operators.ledger import LEDGER_CTE
from fundflow.operators.snapshot import LATEST_SCHEMA, TABLE_COLUMNS, merge_days, read_days
from fundflow.sources.schema import AMOUNT_FIELDS

HISTORY_SCHEMA = StructType([*LATEST_SCHEMA, StructField("number", IntegerType()),
                             StructField("valid_to", TimestampNTZType()), StructField("unclear", BooleanType())])


def with_versions(deliveries: DataFrame) -> DataFrame:
    """The distinct rows of a typed ledger with the version of the user's day that each starts.

    A row whose amounts differ from those delivered before it (two nulls agree) starts
    the version in ``number``; one that changes nothing has no number.  If differing
    rows of a user and day share a ``loaded_at``, their order is unknown and all rows of
    that user and day are ``unclear``.  A version ends where the next one starts; the
    last has no ``valid_to``.
    """
    of_day = Window.partitionBy("user_id", "report_date")
    in_order = of_day.orderBy("loaded_at")
    amounts = F.struct(*AMOUNT_FIELDS)
    rows = deliveries.select(*TABLE_COLUMNS).distinct().withColumns({
        "_clash": F.coalesce(F.col("loaded_at") == F.lag("loaded_at").over(in_order), F.lit(False)),
        "_from": F.when(~amounts.eqNullSafe(F.lag(amounts).over(in_order)), F.col("loaded_at")),
    })
    rows = rows.withColumns({
        "unclear": F.max("_clash").over(of_day), "_number": F.count("_from").over(in_order).cast("int"),
        "_to": F.expr("lead(_from) IGNORE NULLS OVER (PARTITION BY user_id, report_date ORDER BY loaded_at)")})
    starts = F.col("_from").isNotNull() & ~F.col("unclear")
    return rows.withColumns({"number": F.when(starts, F.col("_number")), "valid_to": F.when(starts, F.col("_to"))}).select(
        *HISTORY_SCHEMA.names)


def merge_history(spark: SparkSession, updates: DataFrame, table_path: str) -> None:
    """Merge typed ledger rows into the history at ``table_path``.

    Merging in any order, in any batch split, or merging a row again gives the same history.
    """
    merge_days(spark, updates, table_path, with_versions, HISTORY_SCHEMA, ("unclear",))


def read_history(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per version of each user's day, valid from ``valid_from`` until just before ``valid_to``."""
    return (read_days(spark, table_path, HISTORY_SCHEMA).filter("NOT unclear AND number IS NOT NULL")
            .select("user_id", "report_date", F.col("number").alias("version"), F.col("loaded_at").alias("valid_from"),
                    "valid_to", *AMOUNT_FIELDS))


def read_unclear(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows set aside because the order of their user's day is unknown."""
    return read_days(spark, table_path, HISTORY_SCHEMA).filter("unclear").select(*TABLE_COLUMNS)


def as_known_at(history: DataFrame, at: str) -> DataFrame:
    """The versions of :func:`read_history` that were valid at a time, at most one per user and day."""
    time = F.lit(at).cast("timestamp_ntz")
    return history.filter((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time)))


_AMOUNTS = ", ".join(AMOUNT_FIELDS)
LEDGER_VERSION_HISTORY_SQL = LEDGER_CTE + f""", delivered AS (
  SELECT DISTINCT user_id, report_date, loaded_at, {_AMOUNTS} FROM valid WHERE user_id IS NOT NULL
), clear AS (
  SELECT * FROM delivered WHERE (user_id, report_date) NOT IN (
    SELECT (user_id, report_date) FROM delivered GROUP BY user_id, report_date, loaded_at HAVING count(*) > 1)
), started AS (
  SELECT * FROM (
    SELECT *, row({_AMOUNTS})::VARCHAR AS now, lag(row({_AMOUNTS})::VARCHAR) OVER (
      PARTITION BY user_id, report_date ORDER BY loaded_at) AS before FROM clear)
  WHERE now IS DISTINCT FROM before
)
SELECT user_id, report_date, CAST(row_number() OVER w AS INTEGER) AS version, loaded_at AS valid_from,
       lead(loaded_at) OVER w AS valid_to, {_AMOUNTS}
FROM started WINDOW w AS (PARTITION BY user_id, report_date ORDER BY loaded_at)"""
