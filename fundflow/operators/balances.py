"""Balances: latest rows, balances as of a date, concentration and breaks.

The ledger carries re-sent corrections (a later ``loaded_at`` replaces an
earlier row for the same user and day) and identical repeats.  "Latest" is
always a ``max`` over a struct led by ``loaded_at``: a partial aggregate that
keeps one row per key in each task before the shuffle, and a total order, so
rows tied on ``loaded_at`` resolve the same way on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundflow.functions.dates import month_start
from fundflow.functions.numbers import safe_ratio, zero_if_null
from fundflow.operators.ledger import (
    LATEST_CTE, LEDGER_CTE, DateLike, is_active, latest_per_user_day, valid_rows,
)
from fundflow.operators.ranking import positions_within_groups
from fundflow.sources.schema import AMOUNT_FIELDS

LATEST_SNAPSHOT_SQL = LATEST_CTE + """
SELECT user_id, report_date, """ + ", ".join(AMOUNT_FIELDS) + """, loaded_at FROM latest"""


def balance_as_of(ledger: DataFrame, as_of: DateLike) -> DataFrame:
    """Each user's latest known balance on or before ``as_of`` and how stale it is."""
    rows = valid_rows(ledger, None, as_of).filter(F.col("tbalance").isNotNull())
    latest = rows.groupBy("user_id").agg(F.max(F.struct("report_date", "loaded_at", "tbalance")).alias("l"))
    as_of_col = F.lit(as_of).cast("date")
    return latest.select("user_id", F.col("l.report_date").alias("balance_date"),
                         F.col("l.tbalance").alias("balance"),
                         F.datediff(as_of_col, F.col("l.report_date")).cast("int").alias("days_stale"))


USER_BALANCE_AS_OF_SQL = LEDGER_CTE + """
SELECT user_id, report_date AS balance_date, tbalance AS balance,
       CAST(DATE '2014-06-30' - report_date AS INTEGER) AS days_stale
FROM (SELECT *, row_number() OVER (PARTITION BY user_id
        ORDER BY report_date DESC, loaded_at DESC, tbalance DESC) AS rn
      FROM valid WHERE report_date <= DATE '2014-06-30' AND tbalance IS NOT NULL)
WHERE rn = 1"""


def city_balance_as_of(ledger: DataFrame, profile: DataFrame, as_of: DateLike) -> DataFrame:
    """Mean carried-forward balance per city, one value per user and distinct city."""
    cities = profile.select("user_id", "city").distinct()
    return (balance_as_of(ledger, as_of).join(cities, "user_id")
            .groupBy("city").agg(F.count(F.lit(1)).alias("users"), F.avg("balance").alias("avg_balance")))


CITY_BALANCE_AS_OF_SQL = LEDGER_CTE + """, b AS (
  SELECT user_id, tbalance AS balance FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY report_date DESC, loaded_at DESC, tbalance DESC) AS rn
    FROM valid WHERE report_date <= DATE '2014-03-01' AND tbalance IS NOT NULL) WHERE rn = 1)
SELECT city, count(*) AS users, avg(balance) AS avg_balance
FROM b JOIN (SELECT DISTINCT user_id, city FROM user_profile) p USING (user_id)
GROUP BY city"""


def daily_fund_balance(ledger: DataFrame) -> DataFrame:
    """The fund's size per day and how it moved.

    From the latest row per (user, valid day): users with a row, the sum of
    closing balances (``fund_balance``) and of opening balances, purchases,
    redemptions and credited yield, all with nulls as 0.  ``residual`` is
    closing minus opening minus purchases plus redemptions, 0 when every
    kept row obeys the balance identity; ``change`` is the move from the
    previous day with data (null on the first).  The per-(user, day) latest
    row and the per-day sums are both partial aggregates; the change is a
    window over the daily series (one row per day).
    """
    z = zero_if_null
    per_day = latest_per_user_day(ledger, "share_amt").groupBy("report_date").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum(z("tbalance")).alias("fund_balance"), F.sum(z("ybalance")).alias("opening_balance"),
        F.sum(z("total_purchase_amt")).alias("purchase"), F.sum(z("total_redeem_amt")).alias("redeem"),
        F.sum(z("share_amt")).alias("yield_credited"))
    residual = F.col("fund_balance") - F.col("opening_balance") - F.col("purchase") + F.col("redeem")
    change = F.col("fund_balance") - F.lag("fund_balance").over(Window.orderBy("report_date"))
    return per_day.select("*", residual.alias("residual"), change.alias("change"))


DAILY_FUND_BALANCE_SQL = LATEST_CTE + """, d AS (
  SELECT report_date, count(*) AS users,
    CAST(sum(coalesce(tbalance, 0)) AS BIGINT) AS fund_balance,
    CAST(sum(coalesce(ybalance, 0)) AS BIGINT) AS opening_balance,
    CAST(sum(coalesce(total_purchase_amt, 0)) AS BIGINT) AS purchase,
    CAST(sum(coalesce(total_redeem_amt, 0)) AS BIGINT) AS redeem,
    CAST(sum(coalesce(share_amt, 0)) AS BIGINT) AS yield_credited
  FROM latest GROUP BY report_date)
SELECT *, fund_balance - opening_balance - purchase + redeem AS residual,
       fund_balance - lag(fund_balance) OVER (ORDER BY report_date) AS change
FROM d"""


def balance_concentration(ledger: DataFrame, top_fraction: float = 0.01, accuracy: int = 10000) -> DataFrame:
    """Per day, the share of all balances held by the top ``top_fraction`` of users.

    Sorting every user of a day to find the k largest balances would put a
    whole day in one task.  Instead one aggregate pass gives each day's user
    count, total and a quantile floor just below the top fraction: Spark's
    quantile summary has a rank error of at most users / ``accuracy``, and the
    floor sits three such errors lower, so at least k rows of every day are at
    or above it while only about ``top_fraction`` of the day's rows are.  The
    candidates then get exact positions from a range-partitioned sort
    (:func:`positions_within_groups`), so even a day holding a third of all
    rows is spread over many tasks.  Every day with a balance has a candidate
    (its largest balance is at or above the floor), so the report is built
    from the candidates alone and the ledger is read once.  The plan checks
    the candidate count per day and fails rather than return a wrong sum.
    """
    daily = latest_per_user_day(ledger, "tbalance").filter(F.col("tbalance").isNotNull()).select(
        "report_date", "user_id", "tbalance")
    q = max(0.0, 1.0 - top_fraction - 3.0 / accuracy)
    stats = daily.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("users"), F.sum("tbalance").alias("total_balance"),
        F.percentile_approx("tbalance", q, accuracy).alias("_floor"))
    stats = stats.withColumn("top_users", F.ceil(F.col("users") * F.lit(top_fraction)).cast("bigint"))
    # One row per valid calendar day (at most 10,000 years of days, a few
    # hundred in practice): a bounded table, broadcast inside the same plan so
    # the per-(user, day) shuffle below it is shared with the candidates.
    cut = F.broadcast(stats.select(F.col("report_date").alias("_d"), "users", "total_balance",
                                   "_floor", "top_users"))
    candidates = (daily.join(cut, daily["report_date"] == cut["_d"])
                  .filter(F.col("tbalance") >= F.col("_floor"))
                  .select("report_date", "user_id", "tbalance", "users", "total_balance", "top_users"))
    positioned = positions_within_groups(
        candidates, ["report_date"], [F.col("tbalance").desc(), F.col("user_id").asc()])
    top = positioned.groupBy("report_date").agg(
        F.first("users").alias("users"), F.first("total_balance").alias("total_balance"),
        F.first("top_users").alias("top_users"),
        F.sum(F.when(F.col("position") <= F.col("top_users"), F.col("tbalance"))).alias("top_balance"),
        F.count(F.lit(1)).alias("_candidates"))
    enough = F.col("_candidates") >= F.col("top_users")
    top_balance = F.when(enough, F.coalesce("top_balance", F.lit(0).cast("bigint"))).otherwise(
        F.raise_error(F.lit("balance_concentration: fewer candidates than top users")).cast("bigint"))
    return (top.select("report_date", "users", "total_balance", "top_users", top_balance.alias("top_balance"))
            .withColumn("top_share", safe_ratio("top_balance", "total_balance")))


def balance_concentration_sql(top_fraction: float = 0.01) -> str:
    return LATEST_CTE + f""", d AS (
  SELECT report_date, tbalance,
         row_number() OVER (PARTITION BY report_date ORDER BY tbalance DESC, user_id) AS pos,
         count(*) OVER (PARTITION BY report_date) AS users
  FROM latest WHERE tbalance IS NOT NULL)
SELECT report_date, max(users) AS users, CAST(sum(tbalance) AS BIGINT) AS total_balance,
       CAST(ceil(max(users) * {top_fraction!r}) AS BIGINT) AS top_users,
       CAST(sum(tbalance) FILTER (WHERE pos <= ceil(users * {top_fraction!r})) AS BIGINT) AS top_balance,
       CASE WHEN sum(tbalance) <> 0 THEN
         CAST(sum(tbalance) FILTER (WHERE pos <= ceil(users * {top_fraction!r})) AS DOUBLE) / sum(tbalance) END
         AS top_share
FROM d GROUP BY report_date"""


BALANCE_CONCENTRATION_SQL = balance_concentration_sql(0.01)


def balance_histogram(ledger: DataFrame, on: DateLike) -> DataFrame:
    """Rows and summed balance per power-of-ten bucket of tbalance on one day."""
    tb = F.col("tbalance")
    bucket = (F.when(tb < 0, -1).when(tb == 0, 0).otherwise(F.length(tb.cast("string")))).cast("int")
    return (valid_rows(ledger, on, on).filter(tb.isNotNull())
            .groupBy(bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("tbalance").alias("balance")))


BALANCE_HISTOGRAM_SQL = LEDGER_CTE + """
SELECT CAST(CASE WHEN tbalance < 0 THEN -1 WHEN tbalance = 0 THEN 0 ELSE length(CAST(tbalance AS VARCHAR)) END
            AS INTEGER) AS bucket,
       count(*) AS rows, CAST(sum(tbalance) AS BIGINT) AS balance
FROM valid WHERE report_date = DATE '2014-08-31' AND tbalance IS NOT NULL GROUP BY 1"""


def latest_with_clarity(ledger: DataFrame) -> DataFrame:
    """Latest row per (user, valid day): user_id, report_date, tbalance, ybalance and ``clear``.

    ``clear`` is false where rows that differ share the latest ``loaded_at``, so
    that none of them is known to be the current one.

    One partial aggregate per (user, day) keeps two rows at the latest ``loaded_at``:
    the greatest and the smallest in column order.  They are equal exactly when every
    row at the latest ``loaded_at`` is the same.  For the smallest, time counts
    backwards, with an unknown time last.  Both rows hold plain values, mostly the
    same ones, so they compress well in the shuffle.
    """
    amounts = F.struct(*AMOUNT_FIELDS).alias("amounts")
    backwards = F.lit("1970-01-01").cast("timestamp_ntz") - F.col("loaded_at")
    latest = (valid_rows(ledger).filter(F.col("user_id").isNotNull())
              .groupBy("user_id", "report_date")
              .agg(F.max(F.struct("loaded_at", amounts)).alias("greatest"),
                   F.min(F.struct(F.col("loaded_at").isNull(), backwards, amounts)).alias("smallest")))
    clear = F.col("greatest.amounts").eqNullSafe(F.col("smallest.amounts"))
    return latest.select("user_id", "report_date", F.col("greatest.amounts.tbalance").alias("tbalance"),
                         F.col("greatest.amounts.ybalance").alias("ybalance"), clear.alias("clear"))


def unambiguous_latest(ledger: DataFrame) -> DataFrame:
    """Latest row per (user, valid day), leaving out days of which it is not clear which row is current."""
    return latest_with_clarity(ledger).filter("clear").drop("clear")


def continuity_breaks(ledger: DataFrame) -> DataFrame:
    """(user, day) whose opening balance differs from the previous calendar day's close.

    The kept rows hold one row per user and day, so a per-user window (bounded
    by the calendar, even for the pooled account) finds the previous day's row
    without a self-join.
    """
    kept = unambiguous_latest(ledger)
    w = Window.partitionBy("user_id").orderBy("report_date")
    prev_date, prev_tb = F.lag("report_date").over(w), F.lag("tbalance").over(w)
    with_prev = kept.select("user_id", "report_date", "ybalance", prev_date.alias("_prev_date"),
                            prev_tb.alias("prev_tbalance"))
    adjacent = F.col("_prev_date") == F.date_sub("report_date", 1)
    broken = ~F.coalesce(F.col("ybalance") == F.col("prev_tbalance"), F.lit(False))
    return with_prev.filter(adjacent & broken).select("user_id", "report_date", "prev_tbalance", "ybalance")


BALANCE_CONTINUITY_BREAKS_SQL = LEDGER_CTE + """, d AS (
  SELECT DISTINCT * FROM valid WHERE user_id IS NOT NULL),
mx AS (SELECT user_id, report_date, max(loaded_at) AS ml FROM d GROUP BY 1, 2),
top AS (
  SELECT d.user_id, d.report_date, any_value(d.tbalance) AS tbalance, any_value(d.ybalance) AS ybalance,
         count(*) AS n
  FROM d JOIN mx ON d.user_id = mx.user_id AND d.report_date = mx.report_date AND d.loaded_at = mx.ml
  GROUP BY 1, 2),
k AS (SELECT * FROM top WHERE n = 1)
SELECT cur.user_id, cur.report_date, prv.tbalance AS prev_tbalance, cur.ybalance
FROM k cur JOIN k prv ON cur.user_id = prv.user_id AND prv.report_date = cur.report_date - 1
WHERE NOT coalesce(cur.ybalance = prv.tbalance, false)"""


def full_redemption_events(ledger: DataFrame, share: float = 0.9, min_amount: int = 100000) -> DataFrame:
    """Rows where a user redeemed at least ``share`` of opening balance plus purchases."""
    available = F.col("ybalance") + F.col("total_purchase_amt")
    redeem = F.col("total_redeem_amt")
    cond = ((available > 0) & (redeem >= min_amount) & (redeem >= F.lit(share) * available))
    return (valid_rows(ledger).filter(F.coalesce(cond, F.lit(False)))
            .select("user_id", "report_date", "loaded_at", available.alias("available"),
                    "total_redeem_amt", "tbalance"))


FULL_REDEMPTION_EVENTS_SQL = LEDGER_CTE + """
SELECT user_id, report_date, loaded_at, ybalance + total_purchase_amt AS available, total_redeem_amt, tbalance
FROM valid WHERE ybalance + total_purchase_amt > 0 AND total_redeem_amt >= 100000
  AND total_redeem_amt >= 0.9 * (ybalance + total_purchase_amt)"""


def user_monthly_summary(ledger: DataFrame) -> DataFrame:
    """One row per (user, month): flows, credited yield, active days, closing balance."""
    per_day = (valid_rows(ledger).groupBy("user_id", "report_date")
               .agg(F.sum(zero_if_null("total_purchase_amt")).alias("purchase"),
                    F.sum(zero_if_null("total_redeem_amt")).alias("redeem"),
                    F.sum(zero_if_null("share_amt")).alias("share"),
                    F.max(is_active()).alias("active"),
                    F.max(F.struct("loaded_at", "tbalance")).alias("last")))
    per_month = per_day.groupBy("user_id", month_start("report_date").alias("month")).agg(
        F.sum("purchase").alias("purchase"), F.sum("redeem").alias("redeem"), F.sum("share").alias("share"),
        F.count(F.when(F.col("active"), 1)).alias("active_days"),
        F.max(F.struct("report_date", F.col("last.tbalance").alias("tbalance"))).alias("close"))
    return per_month.select("user_id", "month", "purchase", "redeem", "share", "active_days",
                            F.col("close.report_date").alias("closing_date"),
                            F.col("close.tbalance").alias("closing_balance"))


USER_MONTHLY_SUMMARY_SQL = LEDGER_CTE + """, um AS (
  SELECT user_id, CAST(date_trunc('month', report_date) AS DATE) AS month,
    CAST(sum(coalesce(total_purchase_amt, 0)) AS BIGINT) AS purchase,
    CAST(sum(coalesce(total_redeem_amt, 0)) AS BIGINT) AS redeem,
    CAST(sum(coalesce(share_amt, 0)) AS BIGINT) AS share,
    count(DISTINCT report_date) FILTER (WHERE coalesce(direct_purchase_amt > 0 OR total_redeem_amt > 0, false))
      AS active_days,
    max(report_date) AS closing_date
  FROM valid GROUP BY 1, 2),
cl AS (
  SELECT user_id, report_date, tbalance FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, report_date ORDER BY loaded_at DESC, tbalance DESC NULLS LAST) rn
    FROM valid) WHERE rn = 1)
SELECT um.*, cl.tbalance AS closing_balance
FROM um JOIN cl ON um.user_id = cl.user_id AND um.closing_date = cl.report_date"""
