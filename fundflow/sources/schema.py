"""Canonical schemas of the input tables.

Every reader ends in one of these, whatever the physical format, so the
operators can rely on column names and types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 ledger columns in file order: key, balances, inflow by channel,
# outflow by channel, credited yield and consumption categories.
LEDGER_FIELDS = [
    "user_id", "report_date", "tbalance", "ybalance",
    "total_purchase_amt", "direct_purchase_amt", "purchase_bal_amt", "purchase_bank_amt",
    "total_redeem_amt", "consume_amt", "transfer_amt", "tftobal_amt", "tftocard_amt",
    "share_amt", "category1", "category2", "category3", "category4",
]

# Every ledger column that holds money (all but the two key columns).
AMOUNT_FIELDS = LEDGER_FIELDS[2:]

LEDGER_SCHEMA = T.StructType(
    [T.StructField("user_id", T.LongType()), T.StructField("report_date", T.StringType())]
    + [T.StructField(name, T.LongType()) for name in AMOUNT_FIELDS]
    + [T.StructField("loaded_at", T.TimestampNTZType())]
)

# The typed ledger: report_date parsed to a date.
TYPED_LEDGER_SCHEMA = T.StructType(
    [T.StructField("user_id", T.LongType()), T.StructField("report_date", T.DateType())]
    + [T.StructField(name, T.LongType()) for name in AMOUNT_FIELDS]
)

PROFILE_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("sex", T.LongType()),
    T.StructField("city", T.LongType()),
    T.StructField("constellation", T.StringType()),
])

LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Ingested raw lines, one table partitioned by ``status``: accepted lines
# carry the typed ledger columns, quarantined ones the stored line and why.
INGESTED_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("source_file", T.StringType()),
     T.StructField("line_no", T.LongType()), T.StructField("status", T.StringType())]
    + list(TYPED_LEDGER_SCHEMA.fields)
    + [T.StructField("line", T.StringType()), T.StructField("reason", T.StringType())]
)

YIELD_SCHEMA = T.StructType([
    T.StructField("mfd_date", T.StringType()),
    T.StructField("mfd_daily_yield", T.DoubleType()),
    T.StructField("mfd_7daily_yield", T.DoubleType()),
])

# Interbank tenors, shortest first.
RATE_TENORS = [
    "interest_o_n", "interest_1_w", "interest_2_w", "interest_1_m",
    "interest_3_m", "interest_6_m", "interest_9_m", "interest_1_y",
]

RATES_SCHEMA = T.StructType(
    [T.StructField("mfd_date", T.StringType())]
    + [T.StructField(name, T.DoubleType()) for name in RATE_TENORS]
)
