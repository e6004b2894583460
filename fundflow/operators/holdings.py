"""What users hold between their ledger rows: how long money stays, average balances, unexplained gaps.

The ledger has rows only for days on which something happened.  These analyses
reason about the days in between without making a row for each of them: money is
matched by intervals of running totals, balances hold as intervals of days, and the
yield of a gap is folded over a small array of daily yields.  Each starts with a
partial aggregate per (user, day), so the pooled account's many rows are combined
before the first shuffle and its later windows see one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundflow.functions.dates import month_start
from fundflow.operators.balances import latest_with_clarity
from fundflow.operators.ledger import LEDGER_CTE, valid_rows
from fundflow.operators.rates import MAX_DAILY_TABLE_ROWS, daily_yield

# Yields are stated per 10,000 shares with four decimal places.
YIELD_UNITS = 10_000 * 10_000


def _positive(name: str) -> Column:
    return F.sum(F.greatest(F.coalesce(name, F.lit(0)), F.lit(0)))


def holding_segments(ledger: DataFrame) -> DataFrame:
    """Money matched first in, first out: ``amount``, the day it came (``in_day``) and the day it left (``out_day``).

    Per user, money counts from 0 upwards in the order in which it came in, and
    again in the order in which it left.  Outflow beyond what is there is
    unmatched and must not use up later inflow; it has no ``in_day``.  The matched
    total after a day is therefore the total outflow plus the lowest value that
    (inflow - outflow) reached so far, if below zero.  Both counts cut the money
    into pieces; the piece below a cut belongs to the next inflow cut and the next
    outflow cut at or above it.  Money never taken has no ``out_day``.
    """
    days = valid_rows(ledger).groupBy("user_id", "report_date").agg(
        _positive("total_purchase_amt").alias("inflow"), _positive("total_redeem_amt").alias("outflow"))
    so_far = Window.partitionBy("user_id").orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)
    totals = days.filter("inflow > 0 OR outflow > 0").select(
        "user_id", "report_date", "inflow", "outflow", F.sum("inflow").over(so_far).alias("came"),
        F.sum("outflow").over(so_far).alias("left"))
    short = totals.withColumn("unmatched", F.greatest(F.lit(0), F.max(F.col("left") - F.col("came")).over(so_far)))
    new_short = F.col("unmatched") - F.lag("unmatched", 1, 0).over(Window.partitionBy("user_id").orderBy("report_date"))
    short = short.withColumn("new_unmatched", new_short)
    day, none = F.col("report_date"), F.lit(None).cast("date")

    def cut(at: Column, in_day: Column, out_day: Column, unmatched: Column) -> Column:
        return F.struct(at.alias("at"), in_day.alias("in_day"), out_day.alias("out_day"), unmatched.alias("unmatched"))

    cuts = short.select("user_id", F.inline(F.array(
        F.when(F.col("inflow") > 0, cut(F.col("came"), day, none, F.lit(0).cast("long"))),
        F.when(F.col("outflow") > 0, cut(F.col("left") - F.col("unmatched"), none, day, F.col("new_unmatched"))))))
    # Outflow that finds nothing leaves its cut where an earlier day's is; that earlier one comes last and counts.
    downwards = Window.partitionBy("user_id").orderBy(F.col("at").desc(), F.col("out_day").desc())
    above = downwards.rowsBetween(Window.unboundedPreceding, 0)
    pieces = cuts.filter("at IS NOT NULL").select(
        (F.col("at") - F.lead("at", 1, 0).over(downwards)).alias("amount"),
        F.last("in_day", ignorenulls=True).over(above).alias("came_on"),
        F.last("out_day", ignorenulls=True).over(above).alias("left_on"), "out_day", "unmatched")
    return pieces.select(F.inline(F.array(
        F.struct("amount", F.col("came_on").alias("in_day"), F.col("left_on").alias("out_day")),
        F.struct(F.col("unmatched").alias("amount"), none.alias("in_day"), "out_day")))).filter("amount > 0")


def money_holding_time(ledger: DataFrame) -> DataFrame:
    """Amounts by month of purchase and month of redemption, with the days in between.

    A user's oldest money leaves first.  ``redeem_month`` is null for money still
    there, ``purchase_month`` for outflow that no inflow covers; ``avg_days`` is
    weighted by amount.
    """
    days = F.datediff("out_day", "in_day")
    return (holding_segments(ledger)
            .groupBy(month_start("in_day").alias("purchase_month"), month_start("out_day").alias("redeem_month"))
            .agg(F.sum("amount").alias("amount"),
                 (F.sum(F.col("amount").cast("decimal(38,0)") * days).cast("double") / F.sum("amount")).alias("avg_days")))


# An outflow interval of running totals meets the inflow intervals it overlaps.
MONEY_HOLDING_TIME_SQL = LEDGER_CTE + """, d AS (
  SELECT user_id, report_date, sum(greatest(coalesce(total_purchase_amt, 0), 0)) AS i,
         sum(greatest(coalesce(total_redeem_amt, 0), 0)) AS o
  FROM valid GROUP BY 1, 2),
t AS (SELECT *, sum(i) OVER w AS ci, sum(o) OVER w AS co FROM d
      WINDOW w AS (PARTITION BY user_id ORDER BY report_date)),
u AS (SELECT *, greatest(0, max(co - ci) OVER (PARTITION BY user_id ORDER BY report_date)) AS un FROM t),
m AS (SELECT *, co - un AS hi, un - coalesce(lag(un) OVER w, 0) AS new_un,
             coalesce(lag(co - un) OVER w, 0) AS lo
      FROM u WINDOW w AS (PARTITION BY user_id ORDER BY report_date)),
pairs AS (
  SELECT a.report_date AS ind, b.report_date AS outd,
         least(a.ci, b.hi) - greatest(a.ci - a.i, b.lo) AS amount
  FROM m a JOIN m b ON a.user_id = b.user_id AND a.ci > b.lo AND a.ci - a.i < b.hi
  UNION ALL
  SELECT a.report_date, NULL, least(a.i, a.ci - x.taken)
  FROM m a JOIN (SELECT user_id, max(hi) AS taken FROM m GROUP BY 1) x ON a.user_id = x.user_id
  UNION ALL SELECT NULL, report_date, new_un FROM m)
SELECT CAST(date_trunc('month', ind) AS DATE) AS purchase_month, CAST(date_trunc('month', outd) AS DATE) AS redeem_month,
       CAST(sum(amount) AS BIGINT) AS amount, CAST(sum(amount * (outd - ind)) AS DOUBLE) / sum(amount) AS avg_days
FROM pairs WHERE amount > 0 GROUP BY 1, 2"""


def average_daily_balance(ledger: DataFrame) -> DataFrame:
    """Each user's mean balance per month over all calendar days, also those without rows.

    A balance holds from its day until the user's next day with one, and the last
    one until the ledger's latest day.  If a day's latest delivery states different
    balances, the day counts as one without rows.  Each such interval is cut at month
    borders, so a user costs a row per ledger day and month, not per calendar day.
    """
    rows = valid_rows(ledger).filter(F.col("user_id").isNotNull())
    stated = (rows.filter(F.col("tbalance").isNotNull()).groupBy("user_id", "report_date")
              .agg(F.max(F.struct("loaded_at", "tbalance")).alias("most"),
                   F.max(F.struct("loaded_at", F.bitwise_not("tbalance").alias("t"))).alias("least"))
              .filter(F.col("most.tbalance") == F.bitwise_not("least.t")))
    # One row: the day after the ledger's last.
    end = F.broadcast(valid_rows(ledger).agg(F.date_add(F.max("report_date"), 1).alias("end")))
    following = F.lead("report_date").over(Window.partitionBy("user_id").orderBy("report_date"))
    spans = (stated.select("user_id", "report_date", F.col("most.tbalance").alias("balance"), following.alias("next"))
             .crossJoin(end).withColumn("until", F.coalesce("next", "end")))
    months = F.sequence(month_start("report_date"), month_start(F.date_sub("until", 1)), F.expr("INTERVAL 1 MONTH"))
    pieces = spans.select("user_id", "report_date", "until", "balance", F.explode(months).alias("month"))
    days = F.datediff(F.least("until", F.add_months("month", 1)), F.greatest("report_date", "month"))
    return (pieces.withColumn("days", days).groupBy("user_id", "month")
            .agg(F.sum("days").cast("int").alias("days"),
                 (F.sum(F.col("balance").cast("decimal(38,0)") * F.col("days")).cast("double") / F.sum("days")).alias("avg_balance")))


AVERAGE_DAILY_BALANCE_SQL = LEDGER_CTE + """, b AS (
  SELECT user_id, report_date, tbalance, loaded_at FROM valid WHERE tbalance IS NOT NULL AND user_id IS NOT NULL),
l AS (
  SELECT user_id, report_date, min(tbalance) AS balance FROM b
  WHERE loaded_at = (SELECT max(loaded_at) FROM b x WHERE x.user_id = b.user_id AND x.report_date = b.report_date)
  GROUP BY 1, 2 HAVING min(tbalance) = max(tbalance)),
cal AS (SELECT CAST(unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY)) AS DATE) AS day FROM valid),
f AS (SELECT user_id, min(report_date) AS first FROM l GROUP BY 1),
g AS (SELECT user_id, day FROM f JOIN cal ON day >= first)
SELECT g.user_id, CAST(date_trunc('month', day) AS DATE) AS month, CAST(count(*) AS INTEGER) AS days,
       CAST(sum(balance) AS DOUBLE) / count(*) AS avg_balance
FROM g ASOF JOIN l ON g.user_id = l.user_id AND g.day >= l.report_date
GROUP BY 1, 2"""


def _yield_array(fund_yield: DataFrame) -> DataFrame:
    """One row: ``first``, the first day with a yield, and ``yields`` from it on, a null for each day without.

    Yields are whole numbers of 1/10,000.  The array has an element per calendar
    day; more than a bounded number of days is an error, as the row is broadcast.
    """
    known = (daily_yield(fund_yield).filter(F.col("mfd_daily_yield").isNotNull()).groupBy("yield_date")
             .agg((F.first("mfd_daily_yield").cast("decimal(20,4)") * 10_000).cast("long").alias("units")))
    span = known.agg(F.min("yield_date").alias("first"), F.max("yield_date").alias("last"))
    fits = F.datediff("last", "first") < MAX_DAILY_TABLE_ROWS
    last = F.when(fits, F.col("last")).otherwise(F.raise_error(F.lit("too many days of yields")).cast("date"))
    days = span.filter("first IS NOT NULL").select("first", F.explode(F.sequence("first", last)).alias("day"))
    return (days.join(known, F.col("day") == F.col("yield_date"), "left").groupBy("first")
            .agg(F.array_sort(F.collect_list(F.struct("day", "units"))).alias("found")).select("first", F.col("found.units").alias("yields")))


def _with_yield(balance: Column, units: Column) -> Column:
    """A balance after a day's yield, rounded down; exact without leaving 64 bits."""
    unit = F.lit(YIELD_UNITS).cast("long")

    def whole(amount: Column) -> Column:
        return F.call_function("div", amount - F.pmod(amount, unit), unit)

    return balance + whole(balance) * units + whole(F.pmod(balance, unit) * units)


def balance_gap_breaks(ledger: DataFrame, fund_yield: DataFrame) -> DataFrame:
    """Opening balances that the previous ledger day and the yield since then don't explain.

    Looks at each two successive ledger days of a user with ``gap_days`` days between
    them, and rolls the first one's balance forward with each day's yield, rounded down.
    A difference of more than a cent per day is a break.  Pairs with an unclear day
    (see :func:`latest_with_clarity`), an unknown balance or a day without a yield are skipped.
    """
    by_user = Window.partitionBy("user_id").orderBy("report_date")
    before = F.lag(F.struct("report_date", "tbalance", "clear")).over(by_user)
    pairs = (latest_with_clarity(ledger).withColumn("before", before)
             .withColumn("gap_days", F.datediff("report_date", "before.report_date") - 1)
             .filter("gap_days >= 1 AND clear AND before.clear AND before.tbalance IS NOT NULL AND ybalance IS NOT NULL"))
    start = F.datediff("before.report_date", "first") + 2
    known = (start >= 1) & (start + F.col("gap_days") - 1 <= F.size("yields"))
    between = F.slice("yields", F.greatest(start, F.lit(1)), F.col("gap_days"))
    expected = F.aggregate(between, F.col("before.tbalance"), _with_yield)
    rolled = (pairs.crossJoin(F.broadcast(_yield_array(fund_yield))).filter(known)
              .select("user_id", F.col("before.report_date").alias("from_date"), "report_date", "gap_days",
                      expected.alias("expected"), "ybalance"))
    return rolled.filter(F.abs(F.col("ybalance") - F.col("expected")) > F.col("gap_days"))


BALANCE_GAP_BREAKS_SQL = LEDGER_CTE + """, d AS (SELECT DISTINCT * FROM valid WHERE user_id IS NOT NULL),
k AS (
  SELECT user_id, report_date, any_value(tbalance) AS tb, any_value(ybalance) AS yb, count(*) = 1 AS clear
  FROM d WHERE loaded_at = (SELECT max(loaded_at) FROM d x WHERE x.user_id = d.user_id AND x.report_date = d.report_date)
  GROUP BY 1, 2),
p AS (
  SELECT *, lag(report_date) OVER w AS d1, lag(tb) OVER w AS tb1, lag(clear) OVER w AS clear1
  FROM k WINDOW w AS (PARTITION BY user_id ORDER BY report_date)),
y AS (
  SELECT DISTINCT CAST(try_strptime(mfd_date, '%Y%m%d') AS DATE) AS day,
         CAST(CAST(mfd_daily_yield AS DECIMAL(20, 4)) * 10000 AS HUGEINT) AS units
  FROM fund_yield WHERE mfd_daily_yield IS NOT NULL),
g AS (
  SELECT user_id, d1, report_date, any_value(tb1) AS tb1, any_value(yb) AS yb,
         list(units ORDER BY day) AS units
  FROM p JOIN y ON day > d1 AND day < report_date
  WHERE report_date - d1 > 1 AND clear AND clear1 AND tb1 IS NOT NULL AND yb IS NOT NULL
  GROUP BY 1, 2, 3),
e AS (
  SELECT *, list_reduce([CAST(tb1 AS HUGEINT)] || units,
    lambda b, u: b + (b * u - (b * u % 100000000 + 100000000) % 100000000) // 100000000) AS expected
  FROM g WHERE len(units) = report_date - d1 - 1)
SELECT user_id, d1 AS from_date, report_date, CAST(report_date - d1 - 1 AS INTEGER) AS gap_days,
       CAST(expected AS BIGINT) AS expected, yb AS ybalance
FROM e WHERE abs(yb - expected) > report_date - d1 - 1"""
