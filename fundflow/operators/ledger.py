"""Row selection on the ledger shared by every analysis.

The ledger is the large table.  Every selection here is a plain filter or a
partial-aggregating ``groupBy`` so that Catalyst can push predicates into the
Parquet scan and combine rows on the map side before any shuffle.  In
particular the pooled account, which holds a large share of all rows with
many rows per day, is collapsed per (user, day) before it reaches a shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from fundflow.functions.dates import date_key, parse_date_key, to_date
from fundflow.sources.schema import AMOUNT_FIELDS

DateLike = str | dt.date


def valid_rows(ledger: DataFrame, start: DateLike | None = None,
               end: DateLike | None = None) -> DataFrame:
    """Rows whose report_date is a valid ``yyyyMMdd`` date, parsed to a date.

    With ``start``/``end`` (inclusive) only rows in that range are kept.  The
    range is applied twice: first on the raw key string, which Catalyst pushes
    into the Parquet scan so row groups outside the range are skipped (every
    valid key in the range sorts between the two bound keys), then exactly on
    the parsed date.

    A ledger whose ``report_date`` is already a date (a table this library wrote,
    a CSV file it read) is filtered on that date.  If it is partitioned by
    ``report_month``, the range also picks the partitions.
    """
    raw = F.col("report_date")
    if isinstance(ledger.schema["report_date"].dataType, DateType):
        by_month = "report_month" in ledger.columns
        rows = ledger.filter(raw.isNotNull())
        if start is not None:
            rows = rows.filter(raw >= F.lit(to_date(start)))
            rows = rows.filter(F.col("report_month") >= F.lit(to_date(start).replace(day=1))) if by_month else rows
        if end is not None:
            rows = rows.filter(raw <= F.lit(to_date(end)))
            rows = rows.filter(F.col("report_month") <= F.lit(to_date(end))) if by_month else rows
        return rows
    if start is not None:
        ledger = ledger.filter(raw >= date_key(start))
    if end is not None:
        ledger = ledger.filter(raw <= date_key(end))
    out = ledger.withColumn("report_date", parse_date_key(raw)).filter(F.col("report_date").isNotNull())
    if start is not None:
        out = out.filter(F.col("report_date") >= F.lit(to_date(start)))
    if end is not None:
        out = out.filter(F.col("report_date") <= F.lit(to_date(end)))
    return out


def is_active() -> Column:
    """A row is active when the user bought directly or redeemed that day.

    Credited yield alone (total minus direct purchase) is not activity; a null
    amount is not above zero.
    """
    return F.coalesce((F.col("direct_purchase_amt") > 0) | (F.col("total_redeem_amt") > 0), F.lit(False))


def active_rows(ledger: DataFrame, start: DateLike | None = None,
                end: DateLike | None = None) -> DataFrame:
    """Valid-date active rows, optionally within a date range."""
    return valid_rows(ledger, start, end).filter(is_active())


def active_user_days(ledger: DataFrame, start: DateLike | None = None,
                     end: DateLike | None = None) -> DataFrame:
    """Distinct (user_id, report_date) pairs of active rows.

    The distinct is planned as a partial aggregate, so repeated rows of one
    user and day, including the pooled account's many rows, are combined in
    each task before the shuffle.
    """
    return active_rows(ledger, start, end).select("user_id", "report_date").distinct()


def latest_rows(typed: DataFrame, last_amount: str = AMOUNT_FIELDS[-1]) -> DataFrame:
    """One row per (user_id, report_date) of a typed ledger: the latest delivery.

    The row with the greatest ``loaded_at`` wins; identical repeats are one
    row.  When differing rows share the greatest ``loaded_at`` the largest of
    them in column order wins, so the result is deterministic and the same
    whatever order or batches the rows come in.  ``max`` over a struct is a
    partial aggregate: each task keeps only its latest row per key before
    the shuffle, which then carries one row per task for a user's many rows of a day.

    Amounts after ``last_amount`` are neither read nor returned; as ties are settled
    in column order, the others are the same without them.
    """
    amounts = AMOUNT_FIELDS[:AMOUNT_FIELDS.index(last_amount) + 1]
    latest = F.max(F.struct("loaded_at", *amounts)).alias("latest")
    return (typed.groupBy("user_id", "report_date").agg(latest)
            .select("user_id", "report_date", *[F.col(f"latest.{c}").alias(c) for c in amounts],
                    F.col("latest.loaded_at").alias("loaded_at")))


def latest_per_user_day(ledger: DataFrame, last_amount: str = AMOUNT_FIELDS[-1]) -> DataFrame:
    """Latest row per (user_id, valid report_date) of the raw ledger, with the amounts up to ``last_amount``."""
    return latest_rows(valid_rows(ledger).filter(F.col("user_id").isNotNull()), last_amount)


# DuckDB reference SQL fragments over the raw tables.  ``ledger`` parses the
# date key; ``valid`` keeps valid-date rows.
LEDGER_CTE = """
WITH ledger AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(report_date, '[0-9]{8}')
         THEN CAST(try_strptime(report_date, '%Y%m%d') AS DATE) END AS report_date)
  FROM balance_ledger
), valid AS (
  SELECT * FROM ledger WHERE report_date IS NOT NULL
), active AS (
  SELECT * FROM valid WHERE coalesce(direct_purchase_amt > 0 OR total_redeem_amt > 0, false)
)"""

# One latest row per (user, valid day), ties broken by the columns in order.
LATEST_CTE = LEDGER_CTE + """, latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_id, report_date
      ORDER BY loaded_at DESC, """ + ", ".join(f"{c} DESC NULLS LAST" for c in AMOUNT_FIELDS) + """) AS rn
    FROM valid WHERE user_id IS NOT NULL) WHERE rn = 1
)"""
