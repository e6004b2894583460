"""Breakdowns by the user profile: city, sex and star sign.

The ledger is first reduced per user (or per user and day/month) with a
partial aggregate, then joined to the profile on ``user_id``.  Pairing a
per-user sum with each of the user's profile rows gives exactly the sum over
(ledger row, profile row) pairs, so a user with two profile rows still counts
twice, while the join carries one row per user instead of every ledger row.
No broadcast is forced: the profile grows with the user base, and AQE picks a
broadcast at run time only when the actual size allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundflow.functions.dates import month_start, to_date
from fundflow.functions.numbers import row_flow, row_flow_zero_nulls, safe_ratio, zero_if_null
from fundflow.functions.text import normalize_sign
from fundflow.operators.ledger import LEDGER_CTE, DateLike, valid_rows
from fundflow.operators.ranking import competition_rank, positions_within_groups
from fundflow.sources.lines import bounded_broadcast

# A per-city table, or the table of distinct raw star signs, is broadcast
# only below this many rows.
MAX_BROADCAST_GROUPS = 200_000
MAX_BROADCAST_SIGNS = 200_000

# DuckDB fragment: profile pairs of valid ledger rows.
PAIRS_CTE = LEDGER_CTE + """, pairs AS (
  SELECT v.*, p.city, p.sex, p.constellation FROM valid v JOIN user_profile p USING (user_id)
)"""


def with_profile(per_user: DataFrame, profile: DataFrame, *cols: str) -> DataFrame:
    """Inner-join per-user rows to every profile row of the user."""
    return per_user.join(profile.select("user_id", *cols), "user_id", "inner")


def city_avg_balance_daily(ledger: DataFrame, profile: DataFrame,
                           start: DateLike, end: DateLike) -> DataFrame:
    """Mean end-of-day balance per (report_date, city) over (row, profile row) pairs."""
    per_user_day = (valid_rows(ledger, start, end)
                    .groupBy("user_id", "report_date")
                    .agg(F.sum("tbalance").alias("tb_sum"), F.count("tbalance").alias("tb_n"),
                         F.count(F.lit(1)).alias("rows")))
    return (with_profile(per_user_day, profile, "city")
            .groupBy("report_date", "city")
            .agg(safe_ratio(F.sum("tb_sum"), F.sum("tb_n")).alias("avg_balance"),
                 F.sum("rows").alias("pairs")))


def city_avg_balance(ledger: DataFrame, profile: DataFrame, on: DateLike) -> DataFrame:
    """Mean end-of-day balance per city on one day, highest first (null city last on ties)."""
    daily = city_avg_balance_daily(ledger, profile, on, on)
    return (daily.select("city", "avg_balance")
            .orderBy(F.col("avg_balance").desc_nulls_last(), F.col("city").asc_nulls_last()))


# The same average as Spark SQL text: the ledger and profile are bound as
# views for the statement and the day is a named parameter.  Balances are
# summed per user before the join, so the pooled account's many rows reach
# the join as one row; the average over (row, profile row) pairs is the sum
# of those per-user sums over the sum of their counts.
CITY_AVG_BALANCE_STATEMENT = """
WITH per_user AS (
  SELECT user_id, SUM(tbalance) AS tb_sum, COUNT(tbalance) AS tb_n
  FROM {balance}
  WHERE report_date = :on
  GROUP BY user_id)
SELECT p.city, TRY_DIVIDE(CAST(SUM(b.tb_sum) AS DOUBLE), SUM(b.tb_n)) AS avg_balance
FROM per_user b JOIN {profile} p ON b.user_id = p.user_id
GROUP BY p.city
ORDER BY avg_balance DESC NULLS LAST, p.city ASC NULLS LAST"""


def city_avg_balance_sql(ledger: DataFrame, profile: DataFrame, on: DateLike) -> DataFrame:
    """:func:`city_avg_balance` written as a SQL statement over the two tables."""
    spark = ledger.sparkSession
    return spark.sql(CITY_AVG_BALANCE_STATEMENT, args={"on": to_date(on)},
                     balance=valid_rows(ledger, on, on), profile=profile)


CITY_AVG_BALANCE_SQL = PAIRS_CTE + """
SELECT city, avg(tbalance) AS avg_balance FROM pairs
WHERE report_date = DATE '2014-03-01'
GROUP BY city ORDER BY avg_balance DESC NULLS LAST, city ASC NULLS LAST"""

CITY_BALANCE_DAILY_SQL = PAIRS_CTE + """
SELECT report_date, city, avg(tbalance) AS avg_balance, count(*) AS pairs FROM pairs
WHERE report_date BETWEEN DATE '2014-03-01' AND DATE '2014-03-31'
GROUP BY report_date, city"""


def user_flow_totals(ledger: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Per user, the sum of row flows (purchase + redemption, null if either is null)."""
    return (valid_rows(ledger, start, end).groupBy("user_id")
            .agg(F.sum(row_flow()).alias("total_flow")))


def top_users_overall(ledger: DataFrame, start: DateLike, end: DateLike, n: int = 100) -> DataFrame:
    """The ``n`` users with the largest flow total across all cities, with their rank.

    A global ordered limit: each task keeps only its own top ``n`` rows and
    only those reach the final merge; the rank is then numbered over ``n`` rows.
    """
    order = [F.col("total_flow").desc_nulls_last(), F.col("user_id").asc()]
    top = user_flow_totals(ledger, start, end).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "user_id", "total_flow")


TOP_USERS_OVERALL_SQL = LEDGER_CTE + """
SELECT CAST(row_number() OVER (ORDER BY total_flow DESC NULLS LAST, user_id) AS INTEGER) AS rank, user_id, total_flow
FROM (SELECT user_id, CAST(sum(total_purchase_amt + total_redeem_amt) AS BIGINT) AS total_flow FROM valid
      WHERE report_date BETWEEN DATE '2014-08-01' AND DATE '2014-08-31' GROUP BY user_id)
ORDER BY total_flow DESC NULLS LAST, user_id LIMIT 100"""


def city_user_flow_totals(ledger: DataFrame, profile: DataFrame,
                          start: DateLike, end: DateLike) -> DataFrame:
    """Every (city, user) with its flow total over pairs; null if all flows are null."""
    return (with_profile(user_flow_totals(ledger, start, end), profile, "city")
            .groupBy("city", "user_id").agg(F.sum("total_flow").alias("total_flow")))


CITY_USER_FLOW_TOTALS_SQL = PAIRS_CTE + """
SELECT city, user_id, CAST(sum(total_purchase_amt + total_redeem_amt) AS BIGINT) AS total_flow
FROM pairs WHERE report_date BETWEEN DATE '2014-08-01' AND DATE '2014-08-31'
GROUP BY city, user_id"""


def top_users_per_city(ledger: DataFrame, profile: DataFrame, start: DateLike,
                       end: DateLike, n: int = 3) -> DataFrame:
    """The ``n`` users per city with the largest flow total; ties by lower user_id.

    ``row_number() <= n`` directly over the window lets Spark insert a
    per-task group limit before the shuffle, so only ``n`` rows per city and
    task move, even for the city that holds a third of the users.
    """
    w = Window.partitionBy("city").orderBy(F.col("total_flow").desc_nulls_last(), F.col("user_id").asc())
    return (city_user_flow_totals(ledger, profile, start, end)
            .withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") <= n)
            .select("city", "user_id", "total_flow"))


TOP_USERS_PER_CITY_SQL = PAIRS_CTE + """, t AS (
  SELECT city, user_id, CAST(sum(total_purchase_amt + total_redeem_amt) AS BIGINT) AS total_flow
  FROM pairs WHERE report_date BETWEEN DATE '2014-08-01' AND DATE '2014-08-31'
  GROUP BY city, user_id)
SELECT city, user_id, total_flow FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY total_flow DESC NULLS LAST, user_id) AS rn FROM t)
WHERE rn <= 3"""


def city_flow_rank(ledger: DataFrame, profile: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """All users ranked within their city: unique position, tied rank and city size.

    Positions come from a range-partitioned sort, so the largest city is
    spread over many tasks instead of one window partition.
    """
    totals = city_user_flow_totals(ledger, profile, start, end)
    positioned = positions_within_groups(
        totals, ["city"], [F.col("total_flow").desc_nulls_last(), F.col("user_id").asc()])
    ranked = competition_rank(positioned, ["city"], "total_flow")
    # The largest position in a city is its size; one row per city, broadcast
    # after a row-count check so the ranked rows are not shuffled by city.
    sizes = (positioned.groupBy("city").agg(F.max("position").cast("bigint").alias("city_users"))
             .select(F.col("city").alias("_c"), "city_users"))
    sizes = bounded_broadcast(sizes, MAX_BROADCAST_GROUPS)
    return (ranked.join(sizes, ranked["city"].eqNullSafe(sizes["_c"]), "inner")
            .select("city", "user_id", "total_flow", "position", "rank", "city_users"))


CITY_FLOW_RANK_SQL = PAIRS_CTE + """, t AS (
  SELECT city, user_id, CAST(sum(total_purchase_amt + total_redeem_amt) AS BIGINT) AS total_flow
  FROM pairs WHERE report_date BETWEEN DATE '2014-08-01' AND DATE '2014-08-31'
  GROUP BY city, user_id)
SELECT city, user_id, total_flow,
  CAST(row_number() OVER (PARTITION BY city ORDER BY total_flow DESC NULLS LAST, user_id) AS INTEGER) AS position,
  CAST(rank() OVER (PARTITION BY city ORDER BY total_flow DESC NULLS LAST) AS INTEGER) AS rank,
  count(*) OVER (PARTITION BY city) AS city_users
FROM t"""


def city_flow_share(ledger: DataFrame, profile: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Each city's flow (nulls as 0) over pairs, its distinct users and share of all."""
    per_user = (valid_rows(ledger, start, end).groupBy("user_id")
                .agg(F.sum(row_flow_zero_nulls()).alias("flow")))
    per_city_user = (with_profile(per_user, profile, "city")
                     .groupBy("city", "user_id").agg(F.sum("flow").alias("flow")))
    per_city = per_city_user.groupBy("city").agg(
        F.count(F.lit(1)).alias("users"), F.sum("flow").alias("total_flow"))
    # One row per city: the grand total is a window over a dozen rows.
    grand = F.sum("total_flow").over(Window.partitionBy())
    return per_city.select("city", "users", "total_flow", safe_ratio("total_flow", grand).alias("share"))


CITY_FLOW_SHARE_SQL = PAIRS_CTE + """, c AS (
  SELECT city, count(DISTINCT user_id) AS users,
         CAST(sum(coalesce(total_purchase_amt, 0) + coalesce(total_redeem_amt, 0)) AS BIGINT) AS total_flow
  FROM pairs WHERE report_date BETWEEN DATE '2014-08-01' AND DATE '2014-08-31' GROUP BY city)
SELECT city, users, total_flow,
  CASE WHEN sum(total_flow) OVER () <> 0 THEN total_flow::DOUBLE / sum(total_flow) OVER () END AS share
FROM c"""


def daily_flow_by_city(ledger: DataFrame, profile: DataFrame) -> DataFrame:
    """Daily purchase and redemption per city over pairs, nulls as 0."""
    per_user_day = (valid_rows(ledger).groupBy("user_id", "report_date")
                    .agg(F.sum(zero_if_null("total_purchase_amt")).alias("purchase"),
                         F.sum(zero_if_null("total_redeem_amt")).alias("redeem")))
    return (with_profile(per_user_day, profile, "city")
            .groupBy("report_date", "city")
            .agg(F.sum("purchase").alias("purchase"), F.sum("redeem").alias("redeem")))


DAILY_FUND_FLOW_BY_CITY_SQL = PAIRS_CTE + """
SELECT report_date, city, CAST(sum(coalesce(total_purchase_amt, 0)) AS BIGINT) AS purchase,
       CAST(sum(coalesce(total_redeem_amt, 0)) AS BIGINT) AS redeem
FROM pairs GROUP BY report_date, city"""


def city_month_rollup(ledger: DataFrame, profile: DataFrame) -> DataFrame:
    """Flows per (city, month), per city and in total, told apart by ``level``."""
    per_user_month = (valid_rows(ledger)
                      .groupBy("user_id", month_start("report_date").alias("month"))
                      .agg(F.sum(zero_if_null("total_purchase_amt")).alias("purchase"),
                           F.sum(zero_if_null("total_redeem_amt")).alias("redeem")))
    rolled = (with_profile(per_user_month, profile, "city")
              .rollup("city", "month")
              .agg(F.sum("purchase").alias("purchase"), F.sum("redeem").alias("redeem"),
                   F.grouping_id().alias("_gid")))
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0).cast("int")
    return rolled.select(level.alias("level"), "city", "month", "purchase", "redeem")


CITY_MONTH_FLOW_ROLLUP_SQL = PAIRS_CTE + """
SELECT CAST(CASE grouping_id(city, month) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS level,
       city, month, CAST(sum(coalesce(total_purchase_amt, 0)) AS BIGINT) AS purchase,
       CAST(sum(coalesce(total_redeem_amt, 0)) AS BIGINT) AS redeem
FROM (SELECT *, CAST(date_trunc('month', report_date) AS DATE) AS month FROM pairs)
GROUP BY ROLLUP (city, month)"""


def sex_city_cube(ledger: DataFrame, profile: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Flow and distinct users for every grouping of (sex, city), subtotals included."""
    per_user = (valid_rows(ledger, start, end).groupBy("user_id")
                .agg(F.sum(row_flow_zero_nulls()).alias("flow")))
    cube = (with_profile(per_user, profile, "sex", "city")
            .cube("sex", "city")
            .agg(F.sum("flow").alias("total_flow"), F.count_distinct("user_id").alias("users"),
                 F.grouping("sex").alias("_gs"), F.grouping("city").alias("_gc")))
    return cube.select((F.col("_gs") == 0).alias("by_sex"), (F.col("_gc") == 0).alias("by_city"),
                       "sex", "city", "total_flow", "users")


SEX_CITY_FLOW_CUBE_SQL = PAIRS_CTE + """
SELECT grouping(sex) = 0 AS by_sex, grouping(city) = 0 AS by_city, sex, city,
       CAST(sum(coalesce(total_purchase_amt, 0) + coalesce(total_redeem_amt, 0)) AS BIGINT) AS total_flow,
       count(DISTINCT user_id) AS users
FROM pairs WHERE report_date BETWEEN DATE '2014-08-01' AND DATE '2014-08-31'
GROUP BY CUBE (sex, city)"""


CATEGORIES = ["category1", "category2", "category3", "category4"]


def consumption_category_mix(ledger: DataFrame, profile: DataFrame) -> DataFrame:
    """Consumption per (city, month, category 1-4) and its share of the four."""
    per_user_month = (valid_rows(ledger)
                      .groupBy("user_id", month_start("report_date").alias("month"))
                      .agg(*[F.sum(zero_if_null(c)).alias(c) for c in CATEGORIES]))
    per_city = (with_profile(per_user_month, profile, "city")
                .groupBy("city", "month").agg(*[F.sum(c).alias(c) for c in CATEGORIES]))
    total = sum((F.col(c) for c in CATEGORIES[1:]), F.col(CATEGORIES[0]))
    long = per_city.select(
        "city", "month", total.alias("_total"),
        F.explode(F.array(*[F.struct(F.lit(i + 1).alias("category"), F.col(c).alias("amount"))
                            for i, c in enumerate(CATEGORIES)])).alias("_c"))
    return long.select("city", "month", F.col("_c.category").cast("int").alias("category"),
                       F.col("_c.amount").alias("amount"),
                       safe_ratio(F.col("_c.amount"), F.col("_total")).alias("share"))


CONSUMPTION_CATEGORY_MIX_SQL = PAIRS_CTE + """, m AS (
  SELECT city, CAST(date_trunc('month', report_date) AS DATE) AS month,
    CAST(sum(coalesce(category1, 0)) AS BIGINT) AS c1, CAST(sum(coalesce(category2, 0)) AS BIGINT) AS c2,
    CAST(sum(coalesce(category3, 0)) AS BIGINT) AS c3, CAST(sum(coalesce(category4, 0)) AS BIGINT) AS c4
  FROM pairs GROUP BY 1, 2),
l AS (
  SELECT city, month, 1 AS category, c1 AS amount, c1 + c2 + c3 + c4 AS t FROM m
  UNION ALL SELECT city, month, 2, c2, c1 + c2 + c3 + c4 FROM m
  UNION ALL SELECT city, month, 3, c3, c1 + c2 + c3 + c4 FROM m
  UNION ALL SELECT city, month, 4, c4, c1 + c2 + c3 + c4 FROM m)
SELECT city, month, CAST(category AS INTEGER) AS category, amount,
       CASE WHEN t <> 0 THEN amount::DOUBLE / t END AS share FROM l"""


def city_user_counts(ledger: DataFrame, profile: DataFrame) -> DataFrame:
    """Distinct profiled users per city and how many of them have any ledger row."""
    in_ledger = ledger.select("user_id").distinct().withColumn("_seen", F.lit(1))
    members = profile.select("city", "user_id").distinct()
    return (members.join(in_ledger, "user_id", "left")
            .groupBy("city").agg(F.count(F.lit(1)).alias("users"), F.count("_seen").alias("ledger_users")))


CITY_USER_COUNTS_SQL = """
WITH m AS (SELECT DISTINCT city, user_id FROM user_profile),
l AS (SELECT DISTINCT user_id FROM balance_ledger)
SELECT city, count(*) AS users, count(l.user_id) AS ledger_users
FROM m LEFT JOIN l USING (user_id) GROUP BY city"""


def with_sign(profile: DataFrame) -> DataFrame:
    """The profile with ``constellation`` in canonical form.

    Star signs are free text with few distinct spellings, so the Python
    normalisation runs once per distinct raw value rather than once per
    profile row: the distinct values are normalised and joined back on a
    null-safe match, the mapping broadcast after a row-count check.
    """
    raw = profile.select(F.col("constellation").alias("_raw")).distinct()
    mapping = bounded_broadcast(raw.select("_raw", normalize_sign("_raw").alias("_sign")), MAX_BROADCAST_SIGNS)
    joined = profile.join(mapping, profile["constellation"].eqNullSafe(mapping["_raw"]), "left")
    return joined.select(*[F.col("_sign").alias(c) if c == "constellation" else profile[c] for c in profile.columns])


def constellation_user_counts(profile: DataFrame) -> DataFrame:
    """Distinct users per normalised star sign (null is a group)."""
    return (with_sign(profile).select("constellation", "user_id").distinct()
            .groupBy("constellation").agg(F.count(F.lit(1)).alias("users")))


# DuckDB has no NFKC; for the reference SQL the full-width forms of ASCII
# (U+FF01..U+FF5E, and the ideographic space U+3000) are mapped by rule, which
# is what NFKC does to them.
_FULL_WIDTH = "".join(chr(0xFF01 + i) for i in range(94)) + "\u3000"
_ASCII = "".join(chr(0x21 + i) for i in range(94)) + " "
SIGN_SQL = (f"nullif(lower(trim(translate(constellation, '{_FULL_WIDTH}', '{_ASCII.replace(chr(39), chr(39) * 2)}'),"
            " ' \t\n\r')), '')")

CONSTELLATION_USER_COUNTS_SQL = f"""
SELECT sign AS constellation, count(DISTINCT user_id) AS users
FROM (SELECT user_id, {SIGN_SQL} AS sign FROM user_profile) GROUP BY sign"""


def constellation_flow_stats(ledger: DataFrame, profile: DataFrame,
                             start: DateLike, end: DateLike) -> DataFrame:
    """Distinct users and flow (nulls as 0) per normalised star sign over pairs."""
    per_user = (valid_rows(ledger, start, end).groupBy("user_id")
                .agg(F.sum(row_flow_zero_nulls()).alias("flow")))
    per_sign_user = (with_profile(per_user, with_sign(profile), "constellation")
                     .groupBy("constellation", "user_id").agg(F.sum("flow").alias("flow")))
    return per_sign_user.groupBy("constellation").agg(
        F.count(F.lit(1)).alias("users"), F.sum("flow").alias("total_flow"))


CONSTELLATION_FLOW_STATS_SQL = LEDGER_CTE + f""", pairs AS (
  SELECT v.*, p.sign FROM valid v
  JOIN (SELECT user_id, {SIGN_SQL} AS sign FROM user_profile) p USING (user_id))
SELECT sign AS constellation, count(DISTINCT user_id) AS users,
       CAST(sum(coalesce(total_purchase_amt, 0) + coalesce(total_redeem_amt, 0)) AS BIGINT) AS total_flow
FROM pairs WHERE report_date BETWEEN DATE '2014-08-01' AND DATE '2014-08-31' GROUP BY sign"""


def profile_conflicts(profile: DataFrame) -> DataFrame:
    """Users whose profile rows disagree on (city, sex); nulls compare as values."""
    per_value = profile.groupBy("user_id", "city", "sex").agg(F.count(F.lit(1)).alias("n"))
    per_user = per_value.groupBy("user_id").agg(
        F.sum("n").alias("profile_rows"), F.count(F.lit(1)).alias("_pairs"),
        F.count_distinct(F.struct("city")).alias("cities"))
    return per_user.filter(F.col("_pairs") > 1).select("user_id", "profile_rows", "cities")


PROFILE_CONFLICTS_SQL = """
SELECT user_id, count(*) AS profile_rows, count(DISTINCT coalesce(CAST(city AS VARCHAR), '<null>')) AS cities
FROM user_profile GROUP BY user_id
HAVING count(DISTINCT (coalesce(CAST(city AS VARCHAR), '<null>'), coalesce(CAST(sex AS VARCHAR), '<null>'))) > 1"""


def clean_profiles(profile: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per user whose profile rows agree, the rows of all other users as delivered).

    Rows agree if sex, city and normalised star sign are the same, nulls included.
    Nothing is chosen or merged for users whose rows contradict each other.
    """
    details = F.struct("sex", "city", "constellation")
    users = with_sign(profile).groupBy("user_id").agg(F.min(details).alias("least"), F.max(details).alias("most"))
    same = F.col("least").eqNullSafe(F.col("most"))
    contradictory = users.filter(~same).select(F.col("user_id").alias("_user"))
    return (users.filter(same).select("user_id", "least.*"),
            profile.join(contradictory, F.col("user_id").eqNullSafe(F.col("_user")), "left_semi"))


CLEAN_USER_PROFILES_SQL = f"""
WITH p AS (SELECT DISTINCT user_id, sex, city, {SIGN_SQL} AS constellation FROM user_profile)
SELECT * FROM p WHERE (SELECT count(*) FROM p q WHERE q.user_id IS NOT DISTINCT FROM p.user_id) = 1"""
