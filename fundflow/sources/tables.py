"""Readers for the columnar input tables.

Each reader binds the canonical schema, so a column that changed type or
went missing fails at planning time rather than deep in a job, and the
Parquet scan reads only the columns a query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundflow.sources.schema import (
    LEDGER_SCHEMA, LINES_SCHEMA, PROFILE_SCHEMA, RATES_SCHEMA, YIELD_SCHEMA,
)


def _table(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """``balance_ledger``: one row per user, report day and delivery."""
    return _table(spark, data_dir, "balance_ledger", LEDGER_SCHEMA)


def read_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_profile``: sex, city code and star sign per user (rows may repeat)."""
    return _table(spark, data_dir, "user_profile", PROFILE_SCHEMA)


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ledger_lines``: the ledger as raw CSV text, one row per physical line."""
    return _table(spark, data_dir, "ledger_lines", LINES_SCHEMA)


def read_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """``fund_yield``: the fund's daily and seven-day yield per calendar day."""
    return _table(spark, data_dir, "fund_yield", YIELD_SCHEMA)


def read_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """``bank_rates``: interbank offered rates on business days."""
    return _table(spark, data_dir, "bank_rates", RATES_SCHEMA)
