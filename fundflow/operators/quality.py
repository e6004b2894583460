"""Data-quality reports on the ledger before it is loaded or analysed, and the repair of missing amounts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.functions.dates import day_start, parse_date_key
from fundflow.sources.schema import AMOUNT_FIELDS, LEDGER_SCHEMA

# Columns whose nulls and negatives the validation rules look at.
CORE_AMOUNTS = ["tbalance", "ybalance", "total_purchase_amt", "direct_purchase_amt", "total_redeem_amt"]

# Validation rules in report order.
VALIDATION_RULES = ["bad_date", "null_amount", "negative_amount", "exact_repeat", "late"]

# Accounting identities: name, left column, right-hand terms as (sign, column).
IDENTITIES = [
    ("balance", "tbalance", [(1, "ybalance"), (1, "total_purchase_amt"), (-1, "total_redeem_amt")]),
    ("purchase", "total_purchase_amt", [(1, "direct_purchase_amt"), (1, "share_amt")]),
    ("direct", "direct_purchase_amt", [(1, "purchase_bal_amt"), (1, "purchase_bank_amt")]),
    ("redeem", "total_redeem_amt", [(1, "consume_amt"), (1, "transfer_amt")]),
    ("transfer", "transfer_amt", [(1, "tftobal_amt"), (1, "tftocard_amt")]),
]


def validation_summary(ledger: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Rows breaking each validity rule; every rule is reported, zero or not.

    Exact repeats need a group-by over every column (each group of k
    identical rows adds k-1).  Rows are grouped by two 64-bit hashes of all
    their columns and by the rules they break, which identical rows have in
    common: one scan and one shuffle give all five counts, and tasks hold a few
    numbers for each distinct row, not the row.
    """
    day = parse_date_key("report_date")
    any_null = F.lit(False)
    any_negative = F.lit(False)
    for c in CORE_AMOUNTS:
        any_null = any_null | F.col(c).isNull()
        any_negative = any_negative | F.coalesce(F.col(c) < 0, F.lit(False))
    late = day.isNotNull() & (F.col("loaded_at") > day_start(F.date_add(day, late_after_days)))
    columns = LEDGER_SCHEMA.fieldNames()
    # The hashes pass over nulls, so where these are is hashed too.
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    grouped = ledger.select(
        F.xxhash64(nulls, *columns).alias("_a"), F.xxhash64(F.lit(7), *columns, nulls).alias("_b"),
        day.isNull().alias("bad_date"), any_null.alias("null_amount"), any_negative.alias("negative_amount"),
        F.coalesce(late, F.lit(False)).alias("late"))
    grouped = grouped.groupBy(*grouped.columns).agg(F.count(F.lit(1)).alias("_k"))

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("_k"))), F.lit(0)).cast("bigint")

    counts = grouped.agg(
        rows_where(F.lit(True)).alias("total_rows"),
        *[rows_where(F.col(rule)).alias(rule) for rule in ("bad_date", "null_amount", "negative_amount", "late")],
        F.coalesce(F.sum(F.col("_k") - 1), F.lit(0)).cast("bigint").alias("exact_repeat"))
    pairs = ", ".join(f"'{r}', {r}" for r in VALIDATION_RULES)
    return counts.selectExpr(f"stack({len(VALIDATION_RULES)}, {pairs}) AS (rule, violations)", "total_rows")


LEDGER_VALIDATION_SUMMARY_SQL = """
WITH l AS (
  SELECT *, CASE WHEN regexp_full_match(report_date, '[0-9]{8}')
                 THEN CAST(try_strptime(report_date, '%Y%m%d') AS DATE) END AS d
  FROM balance_ledger),
c AS (
  SELECT count(*) AS total_rows,
    count(*) FILTER (WHERE d IS NULL) AS bad_date,
    count(*) FILTER (WHERE tbalance IS NULL OR ybalance IS NULL OR total_purchase_amt IS NULL
                       OR direct_purchase_amt IS NULL OR total_redeem_amt IS NULL) AS null_amount,
    count(*) FILTER (WHERE tbalance < 0 OR ybalance < 0 OR total_purchase_amt < 0
                       OR direct_purchase_amt < 0 OR total_redeem_amt < 0) AS negative_amount,
    count(*) FILTER (WHERE d IS NOT NULL AND loaded_at > CAST(d + 2 AS TIMESTAMP)) AS late
  FROM l),
r AS (SELECT coalesce(sum(k - 1), 0) AS exact_repeat FROM (SELECT count(*) AS k FROM balance_ledger GROUP BY ALL_COLS))
SELECT 'bad_date' AS rule, bad_date AS violations, total_rows FROM c
UNION ALL SELECT 'null_amount', null_amount, total_rows FROM c
UNION ALL SELECT 'negative_amount', negative_amount, total_rows FROM c
UNION ALL SELECT 'exact_repeat', CAST(exact_repeat AS BIGINT), total_rows FROM c, r
UNION ALL SELECT 'late', late, total_rows FROM c""".replace("ALL_COLS", ", ".join(LEDGER_SCHEMA.fieldNames()))


def identity_breaks(ledger: DataFrame) -> DataFrame:
    """One row per (ledger row, broken identity) with left minus right as ``diff``.

    An identity is checked only when all of its columns are non-null; rows
    with bad dates are checked too and keep their raw date key.
    """
    checks = []
    for name, left, terms in IDENTITIES:
        right = None
        cols = [left] + [c for _, c in terms]
        for sign, c in terms:
            term = F.col(c) if sign > 0 else -F.col(c)
            right = term if right is None else right + term
        complete = F.lit(True)
        for c in cols:
            complete = complete & F.col(c).isNotNull()
        diff = F.when(complete, F.col(left) - right)
        checks.append(F.struct(F.lit(name).alias("identity"), diff.alias("diff")))
    exploded = ledger.select("user_id", "report_date", "loaded_at", F.inline(F.array(*checks)))
    return exploded.filter(F.col("diff").isNotNull() & (F.col("diff") != 0))


LEDGER_IDENTITY_BREAKS_SQL = """
WITH x AS (
  SELECT user_id, report_date, loaded_at, 'balance' AS identity,
         tbalance - (ybalance + total_purchase_amt - total_redeem_amt) AS diff FROM balance_ledger
  UNION ALL SELECT user_id, report_date, loaded_at, 'purchase',
         total_purchase_amt - (direct_purchase_amt + share_amt) FROM balance_ledger
  UNION ALL SELECT user_id, report_date, loaded_at, 'direct',
         direct_purchase_amt - (purchase_bal_amt + purchase_bank_amt) FROM balance_ledger
  UNION ALL SELECT user_id, report_date, loaded_at, 'redeem',
         total_redeem_amt - (consume_amt + transfer_amt) FROM balance_ledger
  UNION ALL SELECT user_id, report_date, loaded_at, 'transfer',
         transfer_amt - (tftobal_amt + tftocard_amt) FROM balance_ledger)
SELECT * FROM x WHERE diff IS NOT NULL AND diff <> 0"""


def repair_amounts(ledger: DataFrame) -> DataFrame:
    """Missing amounts filled in where an identity leaves only one value; ``filled`` counts them.

    The identities form a tree: each amount is the total of at most one and a part
    of at most one.  So totals filled in from the smallest parts up to the balance, and
    then parts from the balance down, are all that can be filled in.  A row that breaks a complete identity, before or after, stays as delivered.
    """
    def broken() -> Column:
        checks = [F.coalesce(F.col(left) != sum((sign * F.col(c) for sign, c in terms), F.lit(0)), F.lit(False))
                  for _, left, terms in IDENTITIES]
        return reduce(lambda a, b: a | b, checks)

    names = ledger.columns
    delivered = ledger.withColumns({"_before": F.struct(*AMOUNT_FIELDS), "_contradictory": broken()})
    filled = delivered
    for _, left, terms in reversed(IDENTITIES):
        filled = filled.withColumn(left, F.coalesce(left, sum((s * F.col(c) for s, c in terms), F.lit(0))))
    for _, left, terms in IDENTITIES:
        # As signed amounts an identity adds up to 0; a missing one balances the others.
        signed = [(-1, left), *terms]
        filled = filled.withColumns({name: F.coalesce(F.col(name), -sign * sum(
            (s * F.col(c) for s, c in signed if c != name), F.lit(0))) for sign, name in terms})
    # A one-row explode has Spark compute each amount once, rather than anew wherever it is named below.
    filled = filled.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in filled.columns]))))
    stays = F.col("_contradictory") | broken()
    was_missing = [(F.col(f"_before.{c}").isNull() & F.col(c).isNotNull()).cast("int") for c in AMOUNT_FIELDS]
    judged = filled.withColumns({"_stays": stays, "filled": F.when(stays, 0).otherwise(sum(was_missing, F.lit(0)))})
    return judged.select(*[F.when(F.col("_stays"), F.col(f"_before.{c}")).otherwise(F.col(c)).alias(c) if c in AMOUNT_FIELDS
                           else F.col(c) for c in names], "filled")
