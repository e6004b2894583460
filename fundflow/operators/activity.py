"""User activity: active days, active-user counts, sessions and cohorts.

A row is active when the user bought directly or redeemed.  Every analysis
first reduces the ledger to distinct active (user, day) pairs with a partial
aggregate, so repeated rows and the pooled account's many rows per day are
combined before the shuffle; per-user windows then see at most one row per
calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundflow.functions.dates import month_start
from fundflow.functions.numbers import row_flow_zero_nulls
from fundflow.operators.ledger import LEDGER_CTE, DateLike, active_rows, active_user_days, is_active, valid_rows


def active_days_per_user(ledger: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Distinct active days per user within [start, end]."""
    return (active_user_days(ledger, start, end).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("active_days")))


ACTIVE_DAYS_PER_USER_SQL = LEDGER_CTE + """
SELECT user_id, count(DISTINCT report_date) AS active_days FROM active
WHERE report_date BETWEEN DATE '2014-08-01' AND DATE '2014-08-31' GROUP BY user_id"""


def active_user_count(ledger: DataFrame, start: DateLike, end: DateLike, min_days: int = 5) -> DataFrame:
    """One row: users with at least ``min_days`` distinct active days in range (0 if none)."""
    return (active_days_per_user(ledger, start, end)
            .filter(F.col("active_days") >= min_days)
            .agg(F.count(F.lit(1)).alias("active_users")))


ACTIVE_USER_COUNT_SQL = LEDGER_CTE + """
SELECT count(*) AS active_users FROM (
  SELECT user_id FROM active WHERE report_date BETWEEN DATE '2014-08-01' AND DATE '2014-08-31'
  GROUP BY user_id HAVING count(DISTINCT report_date) >= 5)"""


def city_active_user_count(ledger: DataFrame, profile: DataFrame, start: DateLike, end: DateLike,
                           min_days: int = 5) -> DataFrame:
    """Active users (at least ``min_days`` active days in range) per profile city.

    Activity is counted per user first, so the profile join carries one row
    per active user; a user with profile rows in two cities counts in both,
    and a null city is a group of its own.
    """
    active = (active_days_per_user(ledger, start, end).filter(F.col("active_days") >= min_days)
              .select("user_id"))
    cities = profile.select("user_id", "city").distinct()
    return active.join(cities, "user_id").groupBy("city").agg(F.count(F.lit(1)).alias("active_users"))


CITY_ACTIVE_USER_COUNT_SQL = LEDGER_CTE + """, au AS (
  SELECT user_id FROM active WHERE report_date BETWEEN DATE '2014-08-01' AND DATE '2014-08-31'
  GROUP BY user_id HAVING count(DISTINCT report_date) >= 5)
SELECT city, count(*) AS active_users
FROM au JOIN (SELECT DISTINCT user_id, city FROM user_profile) p USING (user_id) GROUP BY city"""


def daily_active_users(ledger: DataFrame) -> DataFrame:
    """Distinct active users per report day."""
    return (active_user_days(ledger).groupBy("report_date")
            .agg(F.count(F.lit(1)).alias("active_users")))


DAILY_ACTIVE_USERS_SQL = LEDGER_CTE + """
SELECT report_date, count(DISTINCT user_id) AS active_users FROM active GROUP BY report_date"""


def monthly_active_users(ledger: DataFrame, min_days: int = 5) -> DataFrame:
    """Per month: users with at least ``min_days`` active days, and with any."""
    per_user_month = (active_user_days(ledger)
                      .groupBy("user_id", month_start("report_date").alias("month"))
                      .agg(F.count(F.lit(1)).alias("days")))
    return per_user_month.groupBy("month").agg(
        F.count(F.when(F.col("days") >= min_days, 1)).alias("active_users"),
        F.count(F.lit(1)).alias("any_active_users"))


MONTHLY_ACTIVE_USERS_SQL = LEDGER_CTE + """, um AS (
  SELECT user_id, CAST(date_trunc('month', report_date) AS DATE) AS month, count(DISTINCT report_date) AS days
  FROM active GROUP BY 1, 2)
SELECT month, count(*) FILTER (WHERE days >= 5) AS active_users, count(*) AS any_active_users
FROM um GROUP BY month"""


def monthly_user_movement(ledger: DataFrame) -> DataFrame:
    """Active users of every month: new, stayed from the month before, returned after a break; and who left.

    Months run from the first to the last with an active row, those without any
    included.  Each user's active months are looked at once: a month tells how the
    user came into it, and the month after it that they left unless they stayed.
    """
    months = (active_rows(ledger).select("user_id", month_start("report_date").alias("month")).distinct())
    by_user = Window.partitionBy("user_id").orderBy("month")
    before, after = F.lag("month").over(by_user), F.lead("month").over(by_user)
    came = F.when(before.isNull(), "new").when(before == F.add_months("month", -1), "stayed").otherwise("returned")
    stays = F.coalesce(after == F.add_months("month", 1), F.lit(False))
    steps = months.select("user_id", "month", came.alias("came"), stays.alias("stays")).select(F.inline(F.array(
        F.struct("month", F.col("came").alias("step")),
        F.when(~F.col("stays"), F.struct(F.add_months("month", 1).alias("month"), F.lit("left").alias("step"))))))
    # One row per month, numbered over an unbroken calendar.
    counts = steps.filter("step IS NOT NULL").groupBy("month").agg(
        *[F.count(F.when(F.col("step") == s, 1)).alias(f"{s}_users") for s in ("new", "stayed", "returned", "left")])
    active = F.col("new_users") + F.col("stayed_users") + F.col("returned_users")
    following = F.lead("month").over(Window.orderBy("month"))
    filled = counts.withColumns({"active_users": active, "next": following}).withColumn("empty_months", F.when(
        F.add_months("month", 1) < F.col("next"),
        F.sequence(F.add_months("month", 1), F.add_months("next", -1), F.expr("INTERVAL 1 MONTH"))))
    columns = ["active_users", "new_users", "stayed_users", "returned_users", "left_users"]
    quiet = F.transform("empty_months", lambda m: F.struct(m.alias("month"), *[F.lit(0).cast("long").alias(c) for c in columns]))
    # The month after the last only says that users left it.
    return (filled.filter("next IS NOT NULL OR active_users > 0")
            .select(F.inline(F.concat(F.array(F.struct("month", *columns)), F.coalesce(quiet, F.array())))))


MONTHLY_USER_MOVEMENT_SQL = LEDGER_CTE + """, um AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', report_date) AS DATE) AS month FROM active),
f AS (SELECT user_id, min(month) AS first FROM um GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM um),
j AS (
  SELECT um.month, um.user_id, first, p.user_id IS NOT NULL AS before
  FROM um JOIN f ON um.user_id IS NOT DISTINCT FROM f.user_id
  LEFT JOIN um p ON p.user_id IS NOT DISTINCT FROM um.user_id AND p.month = um.month - INTERVAL 1 MONTH),
l AS (
  SELECT CAST(a.month + INTERVAL 1 MONTH AS DATE) AS month, count(*) AS n
  FROM um a WHERE NOT EXISTS (SELECT 1 FROM um b WHERE b.user_id IS NOT DISTINCT FROM a.user_id
                              AND b.month = a.month + INTERVAL 1 MONTH) GROUP BY 1)
SELECT cal.month, count(j.month) AS active_users, count(*) FILTER (WHERE j.month = first) AS new_users,
       count(*) FILTER (WHERE before) AS stayed_users,
       count(*) FILTER (WHERE j.month > first AND NOT before) AS returned_users,
       coalesce(any_value(l.n), 0) AS left_users
FROM cal LEFT JOIN j ON j.month = cal.month LEFT JOIN l ON l.month = cal.month GROUP BY cal.month"""


def activity_sessions(ledger: DataFrame, gap: int = 2) -> DataFrame:
    """Runs of active days per user separated by gaps of at most ``gap`` days.

    flow sums purchase + redemption (nulls as 0) over all of the user's rows
    dated within the session, active or not.  One shuffle on user_id after
    the per-(user, day) reduction; the windows see one row per user and day.
    """
    per_day = (valid_rows(ledger)
               .groupBy("user_id", "report_date")
               .agg(F.sum(row_flow_zero_nulls()).alias("flow"),
                    F.max(is_active()).alias("active")))
    return sessions_from_days(per_day, gap)


def sessions_from_days(per_day: DataFrame, gap: int) -> DataFrame:
    """Sessions from one row per (user_id, report_date) with ``flow`` and ``active``."""
    by_user = Window.partitionBy("user_id").orderBy("report_date")
    prev_active = F.last(F.when(F.col("active"), F.col("report_date")), ignorenulls=True).over(
        by_user.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.col("active") & (prev_active.isNull() | (F.datediff("report_date", prev_active) > gap))
    numbered = per_day.withColumn("_starts", starts).withColumn(
        "_sid", F.sum(F.col("_starts").cast("int")).over(by_user.rowsBetween(Window.unboundedPreceding, 0)))
    in_session = Window.partitionBy("user_id", "_sid")
    numbered = numbered.filter(F.col("_sid") > 0).withColumn(
        "_end", F.max(F.when(F.col("active"), F.col("report_date"))).over(in_session))
    return (numbered.filter(F.col("report_date") <= F.col("_end"))
            .groupBy("user_id", "_sid")
            .agg(F.min(F.when(F.col("active"), F.col("report_date"))).alias("session_start"),
                 F.max("_end").alias("session_end"),
                 F.count(F.when(F.col("active"), 1)).alias("active_days"),
                 F.sum("flow").alias("flow"))
            .select("user_id", "session_start", "session_end", "active_days", "flow"))


USER_ACTIVITY_SESSIONS_SQL = LEDGER_CTE + """, days AS (
  SELECT DISTINCT user_id, report_date FROM active),
marked AS (
  SELECT *, CASE WHEN lag(report_date) OVER (PARTITION BY user_id ORDER BY report_date) IS NULL
                   OR report_date - lag(report_date) OVER (PARTITION BY user_id ORDER BY report_date) > 2
                 THEN 1 ELSE 0 END AS s FROM days),
numbered AS (
  SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY report_date ROWS UNBOUNDED PRECEDING) AS sid FROM marked),
sessions AS (
  SELECT user_id, sid, min(report_date) AS session_start, max(report_date) AS session_end, count(*) AS active_days
  FROM numbered GROUP BY user_id, sid)
SELECT s.user_id, s.session_start, s.session_end, s.active_days,
  CAST((SELECT coalesce(sum(coalesce(v.total_purchase_amt, 0) + coalesce(v.total_redeem_amt, 0)), 0)
        FROM valid v WHERE v.user_id = s.user_id
          AND v.report_date BETWEEN s.session_start AND s.session_end) AS BIGINT) AS flow
FROM sessions s"""


def first_last_activity(ledger: DataFrame) -> DataFrame:
    """Per user: first and last valid day, first direct purchase day, rows and days."""
    per_day = (valid_rows(ledger).groupBy("user_id", "report_date")
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.max(F.coalesce(F.col("direct_purchase_amt") > 0, F.lit(False))).alias("bought")))
    return per_day.groupBy("user_id").agg(
        F.min("report_date").alias("first_seen"), F.max("report_date").alias("last_seen"),
        F.min(F.when(F.col("bought"), F.col("report_date"))).alias("first_purchase"),
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("days"))


USER_FIRST_LAST_ACTIVITY_SQL = LEDGER_CTE + """
SELECT user_id, min(report_date) AS first_seen, max(report_date) AS last_seen,
       min(report_date) FILTER (WHERE direct_purchase_amt > 0) AS first_purchase,
       count(*) AS rows, count(DISTINCT report_date) AS days
FROM valid GROUP BY user_id"""


def daily_new_users(ledger: DataFrame) -> DataFrame:
    """User growth: per valid ledger day, users seen and buying for the first time.

    ``new_users`` counts users whose first valid ledger day it is,
    ``first_purchasers`` users whose first direct purchase falls on it, and
    ``total_users`` is the running count of users seen so far; every ledger
    day appears, with 0 on days that brought nobody new.  One aggregate with
    two grouping sets reads the ledger once and yields both each user's
    first days and the list of ledger days (partial aggregates, so the
    pooled account's rows collapse in each task).  Each of its rows becomes
    events on days, summed per day; the running total is a window over the
    daily series (one row per day).
    """
    valid = valid_rows(ledger)
    firsts = valid.groupingSets([["user_id"], ["report_date"]], "user_id", "report_date").agg(
        F.grouping_id().alias("_set"),
        F.min("report_date").alias("_first_seen"),
        F.min(F.when(F.col("direct_purchase_amt") > 0, F.col("report_date"))).alias("_first_purchase"))
    # _set 1: one row per user (report_date aggregated away); 2: one row per day.
    per_user = F.col("_set") == 1
    events = firsts.select(F.inline(F.array(
        F.struct(F.when(per_user, F.col("_first_seen")).alias("day"),
                 F.lit(1).alias("_new"), F.lit(0).alias("_buy")),
        F.struct(F.when(per_user, F.col("_first_purchase")).alias("day"),
                 F.lit(0).alias("_new"), F.lit(1).alias("_buy")),
        F.struct(F.when(~per_user, F.col("report_date")).alias("day"),
                 F.lit(0).alias("_new"), F.lit(0).alias("_buy")))))
    per_day = (events.filter(F.col("day").isNotNull()).groupBy(F.col("day").alias("report_date"))
               .agg(F.sum("_new").cast("bigint").alias("new_users"),
                    F.sum("_buy").cast("bigint").alias("first_purchasers")))
    running = Window.orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("total_users", F.sum("new_users").over(running))


DAILY_NEW_USERS_SQL = LEDGER_CTE + """, f AS (
  SELECT user_id, min(report_date) AS first_seen,
         min(report_date) FILTER (WHERE direct_purchase_amt > 0) AS first_purchase
  FROM valid GROUP BY user_id),
d AS (
  SELECT v.report_date,
    (SELECT count(*) FROM f WHERE f.first_seen = v.report_date) AS new_users,
    (SELECT count(*) FROM f WHERE f.first_purchase = v.report_date) AS first_purchasers
  FROM (SELECT DISTINCT report_date FROM valid) v)
SELECT report_date, new_users, first_purchasers,
       CAST(sum(new_users) OVER (ORDER BY report_date) AS BIGINT) AS total_users
FROM d"""


def cohort_retention(ledger: DataFrame) -> DataFrame:
    """Users by month of first direct purchase, and how many are active each later month.

    Every month from the cohort to the last ledger month appears, with 0
    when nobody was active.  The ledger is read once: a partial aggregate
    per (user, month), a per-user window (at most one row per calendar
    month, even for the pooled account) that gives each row its user's
    cohort, then one aggregate per (cohort, month).  What remains is small
    (months squared): each cohort keeps its months' counts in a map with at
    most one entry per calendar month, and its row for every month up to
    the last ledger month is filled from that map.
    """
    per_month = (valid_rows(ledger)
                 .groupBy("user_id", month_start("report_date").alias("month"))
                 .agg(F.max(is_active()).alias("active"),
                      F.max(F.coalesce(F.col("direct_purchase_amt") > 0, F.lit(False))).alias("bought")))
    cohort = F.min(F.when(F.col("bought"), F.col("month"))).over(Window.partitionBy("user_id"))
    counts = (per_month.withColumn("cohort", cohort)
              .groupBy("cohort", "month")
              .agg(F.count(F.when(F.col("active") & (F.col("month") >= F.col("cohort")), 1)).alias("active_users"),
                   F.count(F.when(F.col("month") == F.col("cohort"), 1)).alias("joined")))
    # Users without a purchase keep a null cohort until here, so the last
    # month is taken over every user's months.
    counts = counts.withColumn("last_month", F.max("month").over(Window.partitionBy()))
    per_cohort = (counts.filter(F.col("cohort").isNotNull()).groupBy("cohort")
                  .agg(F.sum("joined").alias("cohort_users"), F.max("last_month").alias("last_month"),
                       F.map_from_entries(F.collect_list(F.struct("month", "active_users"))).alias("_by_month")))
    grid = per_cohort.select(
        "cohort", "cohort_users", "_by_month",
        F.explode(F.sequence("cohort", "last_month", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return grid.select(
        "cohort", "month", F.months_between("month", "cohort").cast("int").alias("months_since"),
        "cohort_users",
        F.coalesce(F.element_at("_by_month", F.col("month")), F.lit(0).cast("bigint")).alias("active_users"))


MONTHLY_COHORT_RETENTION_SQL = LEDGER_CTE + """, c AS (
  SELECT user_id, CAST(date_trunc('month', min(report_date)) AS DATE) AS cohort
  FROM valid WHERE direct_purchase_amt > 0 GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS cohort_users FROM c GROUP BY cohort),
lastm AS (SELECT CAST(date_trunc('month', max(report_date)) AS DATE) AS lm FROM valid),
grid AS (
  SELECT cohort, cohort_users, CAST(unnest(generate_series(cohort, lm, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM sizes, lastm),
am AS (SELECT DISTINCT user_id, CAST(date_trunc('month', report_date) AS DATE) AS month FROM active),
cnt AS (SELECT cohort, month, count(*) AS n FROM c JOIN am USING (user_id) WHERE month >= cohort GROUP BY 1, 2)
SELECT g.cohort, g.month, CAST(date_diff('month', g.cohort, g.month) AS INTEGER) AS months_since,
       g.cohort_users, coalesce(cnt.n, 0) AS active_users
FROM grid g LEFT JOIN cnt USING (cohort, month)"""


def dormant_profiles(ledger: DataFrame, profile: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Profiled users with no active row in range, and their last active day before it."""
    users = profile.select("user_id").distinct()
    active_in_range = active_user_days(ledger, start, end).select("user_id").distinct()
    before = (valid_rows(ledger, None, start).filter(is_active())
              .filter(F.col("report_date") < F.lit(start).cast("date"))
              .groupBy("user_id").agg(F.max("report_date").alias("last_active")))
    return (users.join(active_in_range, "user_id", "left_anti")
            .join(before, "user_id", "left").select("user_id", "last_active"))


DORMANT_PROFILES_SQL = LEDGER_CTE + """
SELECT u.user_id, (SELECT max(report_date) FROM active a
                   WHERE a.user_id = u.user_id AND a.report_date < DATE '2014-06-01') AS last_active
FROM (SELECT DISTINCT user_id FROM user_profile) u
WHERE u.user_id NOT IN (SELECT user_id FROM active
                        WHERE report_date BETWEEN DATE '2014-06-01' AND DATE '2014-08-31'
                          AND user_id IS NOT NULL)"""


def orphan_ledger_users(ledger: DataFrame, profile: DataFrame) -> DataFrame:
    """Ledger users without any profile row, with their row count and flow."""
    per_user = ledger.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(row_flow_zero_nulls()).alias("total_flow"))
    return per_user.join(profile.select("user_id"), "user_id", "left_anti")


ORPHAN_LEDGER_USERS_SQL = """
SELECT user_id, count(*) AS rows,
       CAST(sum(coalesce(total_purchase_amt, 0) + coalesce(total_redeem_amt, 0)) AS BIGINT) AS total_flow
FROM balance_ledger WHERE user_id NOT IN (SELECT user_id FROM user_profile)
GROUP BY user_id"""
