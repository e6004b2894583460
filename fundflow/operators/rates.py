"""The fund's yield and interbank rates next to the flows.

``fund_yield`` and ``bank_rates`` hold one row per calendar or business day,
so their size is bounded by the calendar, not by the ledger.  They are
de-duplicated, checked against a row bound and broadcast to the ledger side;
series operations over them run on a few hundred rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundflow.functions.dates import month_start, parse_date_key
from fundflow.operators.flows import DAILY_CTE, daily_totals
from fundflow.operators.ledger import LEDGER_CTE, DateLike, valid_rows
from fundflow.sources.lines import bounded_broadcast as checked_broadcast
from fundflow.sources.schema import RATE_TENORS

# A per-day reference table (yield, rates) stays below this many rows: more
# than two centuries of days.  Beyond it, the join is left to AQE.
MAX_DAILY_TABLE_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_DAILY_TABLE_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``max_rows`` rows."""
    return checked_broadcast(df, max_rows)


def daily_yield(fund_yield: DataFrame) -> DataFrame:
    """One row per valid yield date (identical repeats collapse)."""
    return (fund_yield.select(parse_date_key("mfd_date").alias("yield_date"),
                              "mfd_daily_yield", "mfd_7daily_yield")
            .filter(F.col("yield_date").isNotNull()).distinct())


def rate_days(bank_rates: DataFrame) -> DataFrame:
    return (bank_rates.withColumn("rate_date", parse_date_key("mfd_date"))
            .filter(F.col("rate_date").isNotNull()).drop("mfd_date"))


def with_latest_rate(series: DataFrame, bank_rates: DataFrame, tenor: str = "interest_o_n") -> DataFrame:
    """As-of join: each ``report_date`` gets the tenor's latest non-null value on or before it.

    Both sides have one row per day, so the as-of match is a single ordered
    pass over their union, carrying the last published (date, value)
    forward.  The series rows themselves go through that pass, so the
    series is computed once (joining the matches back to it would compute
    it, and the ledger scan behind it, a second time).
    """
    published = (rate_days(bank_rates).filter(F.col(tenor).isNotNull())
                 .select(F.col("rate_date").alias("report_date"),
                         F.struct(F.col("rate_date"), F.col(tenor).alias("v")).alias("_rate"),
                         F.lit(0).alias("_side")))
    rows = series.select("*", F.lit(None).cast(published.schema["_rate"].dataType).alias("_rate"),
                         F.lit(1).alias("_side"))
    w = Window.orderBy("report_date", "_side").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.unionByName(published, allowMissingColumns=True)
            .withColumn("_asof", F.last("_rate", ignorenulls=True).over(w))
            .filter(F.col("_side") == 1)
            .select(*series.columns, F.col("_asof.v").alias("overnight_rate"),
                    F.col("_asof.rate_date").alias("rate_date")))


def daily_flow_with_yield(ledger: DataFrame, fund_yield: DataFrame, bank_rates: DataFrame,
                          start: DateLike | None = None, end: DateLike | None = None) -> DataFrame:
    """Daily totals with that day's fund yield and the overnight rate in force, optionally within a range."""
    y = bounded_broadcast(daily_yield(fund_yield)).withColumnRenamed("yield_date", "report_date")
    with_yield = (daily_totals(ledger, start, end).join(y, "report_date", "left")
                  .select("report_date", "purchase", "redeem",
                          F.col("mfd_daily_yield").alias("daily_yield"),
                          F.col("mfd_7daily_yield").alias("seven_day_yield")))
    return with_latest_rate(with_yield, bank_rates).select(
        "report_date", "purchase", "redeem", "daily_yield", "seven_day_yield", "overnight_rate", "rate_date")


YIELD_CTE = """, fy AS (
  SELECT DISTINCT CAST(strptime(mfd_date, '%Y%m%d') AS DATE) AS yd, mfd_daily_yield, mfd_7daily_yield
  FROM fund_yield),
br AS (SELECT CAST(strptime(mfd_date, '%Y%m%d') AS DATE) AS rd, * EXCLUDE (mfd_date) FROM bank_rates),
dwy AS (
  SELECT d.report_date, d.purchase, d.redeem, fy.mfd_daily_yield AS daily_yield,
         fy.mfd_7daily_yield AS seven_day_yield,
         (SELECT interest_o_n FROM br WHERE rd <= d.report_date AND interest_o_n IS NOT NULL
          ORDER BY rd DESC LIMIT 1) AS overnight_rate,
         (SELECT rd FROM br WHERE rd <= d.report_date AND interest_o_n IS NOT NULL
          ORDER BY rd DESC LIMIT 1) AS rate_date
  FROM daily d LEFT JOIN fy ON fy.yd = d.report_date)"""

DAILY_FLOW_WITH_YIELD_SQL = DAILY_CTE + YIELD_CTE + """
SELECT * FROM dwy"""


def rates_calendar_filled(bank_rates: DataFrame) -> DataFrame:
    """Every calendar day between the first and last rate date, each tenor carried forward."""
    rates = rate_days(bank_rates)
    bounds = rates.agg(F.min("rate_date").alias("lo"), F.max("rate_date").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("rate_date"))
    joined = calendar.join(rates.withColumn("published", F.lit(True)), "rate_date", "left")
    w = Window.orderBy("rate_date").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        "rate_date", F.coalesce("published", F.lit(False)).alias("published"),
        *[F.last(t, ignorenulls=True).over(w).alias(t) for t in RATE_TENORS])


RATES_CALENDAR_FILLED_SQL = """
WITH br AS (SELECT CAST(strptime(mfd_date, '%Y%m%d') AS DATE) AS rate_date, * EXCLUDE (mfd_date) FROM bank_rates),
cal AS (SELECT CAST(unnest(generate_series(min(rate_date), max(rate_date), INTERVAL 1 DAY)) AS DATE) AS rate_date
        FROM br)
SELECT cal.rate_date, br.rate_date IS NOT NULL AS published, """ + ", ".join(
    f"last_value(br.{t} IGNORE NULLS) OVER w AS {t}" for t in RATE_TENORS) + """
FROM cal LEFT JOIN br USING (rate_date)
WINDOW w AS (ORDER BY cal.rate_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


def rate_curve_monthly(bank_rates: DataFrame) -> DataFrame:
    """Monthly mean of the main tenors and of the one-year minus overnight spread."""
    rates = rate_days(bank_rates)
    return rates.groupBy(month_start("rate_date").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("interest_o_n").alias("avg_o_n"), F.avg("interest_1_w").alias("avg_1_w"),
        F.avg("interest_1_m").alias("avg_1_m"), F.avg("interest_3_m").alias("avg_3_m"),
        F.avg("interest_1_y").alias("avg_1_y"),
        F.avg(F.col("interest_1_y") - F.col("interest_o_n")).alias("avg_spread"))


RATE_CURVE_MONTHLY_SQL = """
SELECT CAST(date_trunc('month', strptime(mfd_date, '%Y%m%d')) AS DATE) AS month, count(*) AS days,
       avg(interest_o_n) AS avg_o_n, avg(interest_1_w) AS avg_1_w, avg(interest_1_m) AS avg_1_m,
       avg(interest_3_m) AS avg_3_m, avg(interest_1_y) AS avg_1_y, avg(interest_1_y - interest_o_n) AS avg_spread
FROM bank_rates GROUP BY 1"""


def yield_credit_check(ledger: DataFrame, fund_yield: DataFrame) -> DataFrame:
    """Ledger rows whose credited yield is off by more than 1 from opening balance x yield."""
    y = bounded_broadcast(daily_yield(fund_yield)).select(
        F.col("yield_date").alias("report_date"), "mfd_daily_yield")
    rows = (valid_rows(ledger).filter(F.col("ybalance").isNotNull() & F.col("share_amt").isNotNull())
            .join(y, "report_date"))
    expected = F.floor(F.col("ybalance") * F.col("mfd_daily_yield") / 10000).cast("bigint")
    return (rows.withColumn("expected", expected)
            .filter(F.abs(F.col("share_amt") - F.col("expected")) > 1)
            .select("user_id", "report_date", "ybalance", "share_amt", "expected"))


YIELD_CREDIT_CHECK_SQL = LEDGER_CTE + """, fy AS (
  SELECT DISTINCT CAST(strptime(mfd_date, '%Y%m%d') AS DATE) AS yd, mfd_daily_yield FROM fund_yield)
SELECT user_id, report_date, ybalance, share_amt, expected FROM (
  SELECT v.*, CAST(floor(v.ybalance * fy.mfd_daily_yield / 10000) AS BIGINT) AS expected
  FROM valid v JOIN fy ON fy.yd = v.report_date
  WHERE v.ybalance IS NOT NULL AND v.share_amt IS NOT NULL)
WHERE abs(share_amt - expected) > 1"""


def user_yield_income(ledger: DataFrame, fund_yield: DataFrame) -> DataFrame:
    """Yield credited per (user, month), with the month's mean seven-day fund yield."""
    per_day = (valid_rows(ledger).groupBy("user_id", "report_date")
               .agg(F.sum(F.coalesce("share_amt", F.lit(0))).alias("income"),
                    F.max(F.coalesce(F.col("share_amt") > 0, F.lit(False))).alias("credited")))
    per_month = per_day.groupBy("user_id", month_start("report_date").alias("month")).agg(
        F.sum("income").alias("income"), F.count(F.when(F.col("credited"), 1)).alias("days_credited"))
    monthly_yield = (daily_yield(fund_yield).groupBy(month_start("yield_date").alias("month"))
                     .agg(F.avg("mfd_7daily_yield").alias("avg_7day_yield")))
    return (per_month.join(bounded_broadcast(monthly_yield), "month", "left")
            .select("user_id", "month", "income", "days_credited", "avg_7day_yield"))


USER_YIELD_INCOME_SQL = LEDGER_CTE + """, fy AS (
  SELECT DISTINCT CAST(strptime(mfd_date, '%Y%m%d') AS DATE) AS yd, mfd_daily_yield, mfd_7daily_yield
  FROM fund_yield),
my AS (SELECT CAST(date_trunc('month', yd) AS DATE) AS month, avg(mfd_7daily_yield) AS a FROM fy GROUP BY 1),
um AS (
  SELECT user_id, CAST(date_trunc('month', report_date) AS DATE) AS month,
         CAST(sum(coalesce(share_amt, 0)) AS BIGINT) AS income,
         count(DISTINCT report_date) FILTER (WHERE share_amt > 0) AS days_credited
  FROM valid GROUP BY 1, 2)
SELECT um.user_id, um.month, um.income, um.days_credited, my.a AS avg_7day_yield
FROM um LEFT JOIN my USING (month)"""


def flow_rate_correlation(ledger: DataFrame, fund_yield: DataFrame, bank_rates: DataFrame,
                          start: DateLike, end: DateLike) -> DataFrame:
    """Pearson correlation of daily purchase/redeem with seven-day yield and overnight rate."""
    days = daily_flow_with_yield(ledger, fund_yield, bank_rates, start, end)
    pairs = [(f, d) for f in ("purchase", "redeem") for d in ("seven_day_yield", "overnight_rate")]
    long = days.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("flow"), F.lit(d).alias("driver"),
                 F.col(f).cast("double").alias("x"), F.col(d).alias("y")) for f, d in pairs])))
    both = long.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = both.groupBy("flow", "driver").agg(
        F.count(F.lit(1)).alias("n"), F.corr("x", "y").alias("_r"),
        F.var_pop("x").alias("_vx"), F.var_pop("y").alias("_vy"))
    # Every (flow, driver) pair is reported, even when no day is in range.
    grid = days.sparkSession.createDataFrame(pairs, "flow string, driver string")
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return (grid.join(F.broadcast(stats), ["flow", "driver"], "left")
            .select("flow", "driver", F.coalesce("n", F.lit(0).cast("bigint")).alias("n"),
                    F.when(ok, F.col("_r")).alias("correlation")))


FLOW_RATE_CORRELATION_SQL = DAILY_CTE + YIELD_CTE + """, r AS (
  SELECT * FROM dwy WHERE report_date BETWEEN DATE '2013-09-01' AND DATE '2014-08-31'),
l AS (
  SELECT 'purchase' AS flow, 'seven_day_yield' AS driver, purchase::DOUBLE AS x, seven_day_yield AS y FROM r
  UNION ALL SELECT 'purchase', 'overnight_rate', purchase::DOUBLE, overnight_rate FROM r
  UNION ALL SELECT 'redeem', 'seven_day_yield', redeem::DOUBLE, seven_day_yield FROM r
  UNION ALL SELECT 'redeem', 'overnight_rate', redeem::DOUBLE, overnight_rate FROM r)
SELECT flow, driver, count(x + y) AS n,
  CASE WHEN count(x + y) >= 2 AND var_pop(CASE WHEN y IS NOT NULL THEN x END) > 0
            AND var_pop(CASE WHEN x IS NOT NULL THEN y END) > 0 THEN corr(y, x) END AS correlation
FROM l GROUP BY flow, driver"""
