"""Daily and monthly fund flows.

All flows start from the daily totals: a partial-plus-final aggregate on the
report day whose shuffle carries one row per day per task, whatever the
ledger size.  Series operations (moving averages, changes, running totals)
then run over one row per calendar day, a few hundred rows per year, which
is the only place a window without a partition key is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundflow.functions.dates import iso_weekday, month_start
from fundflow.functions.numbers import safe_ratio, zero_if_null
from fundflow.operators.ledger import LEDGER_CTE, DateLike, valid_rows

# Ledger columns summed by the daily breakdown, inflow then outflow channels.
BREAKDOWN_FIELDS = [
    "total_purchase_amt", "direct_purchase_amt", "purchase_bal_amt", "purchase_bank_amt", "share_amt",
    "total_redeem_amt", "consume_amt", "transfer_amt", "tftobal_amt", "tftocard_amt",
    "category1", "category2", "category3", "category4",
]


def daily_totals(ledger: DataFrame, start: DateLike | None = None, end: DateLike | None = None) -> DataFrame:
    """Total inflow (purchase) and outflow (redeem) per valid report day, optionally within a range.

    Every delivered row counts as it is; null amounts count as 0; days
    without rows are absent.
    """
    return sum_by_day(valid_rows(ledger, start, end))


def sum_by_day(typed: DataFrame) -> DataFrame:
    """Daily purchase and redeem totals of rows whose report_date is already a date."""
    return (typed.groupBy("report_date")
            .agg(F.sum(zero_if_null("total_purchase_amt")).alias("purchase"),
                 F.sum(zero_if_null("total_redeem_amt")).alias("redeem")))


DAILY_FUND_FLOW_SQL = LEDGER_CTE + """
SELECT report_date,
       CAST(sum(coalesce(total_purchase_amt, 0)) AS BIGINT) AS purchase,
       CAST(sum(coalesce(total_redeem_amt, 0)) AS BIGINT) AS redeem
FROM valid GROUP BY report_date"""

def totals_as_known(ledger: DataFrame) -> DataFrame:
    """Each report day's totals as they stood after every day on which rows of it arrived.

    ``known_on`` is the date of ``loaded_at``.  The changes are what arrived that day,
    ``latest`` marks a report day's last state, and later arrivals add states without
    altering earlier ones.  The ledger is reduced to one row per (report day, arrival
    day) before the running totals, so a day's window holds a row per arrival day.
    """
    arrived = (valid_rows(ledger).groupBy("report_date", F.to_date("loaded_at").alias("known_on"))
               .agg(F.sum(zero_if_null("total_purchase_amt")).alias("purchase_change"),
                    F.sum(zero_if_null("total_redeem_amt")).alias("redeem_change")))
    by_arrival = Window.partitionBy("report_date").orderBy("known_on")
    so_far = by_arrival.rowsBetween(Window.unboundedPreceding, 0)
    return arrived.select(
        "report_date", "known_on", F.sum("purchase_change").over(so_far).alias("purchase"),
        F.sum("redeem_change").over(so_far).alias("redeem"), "purchase_change", "redeem_change",
        F.lead("known_on").over(by_arrival).isNull().alias("latest"))


DAILY_FLOW_AS_KNOWN_SQL = LEDGER_CTE + """, a AS (
  SELECT DISTINCT report_date, CAST(loaded_at AS DATE) AS known_on FROM valid)
SELECT a.report_date, a.known_on,
       CAST(sum(coalesce(total_purchase_amt, 0)) AS BIGINT) AS purchase,
       CAST(sum(coalesce(total_redeem_amt, 0)) AS BIGINT) AS redeem,
       CAST(sum(CASE WHEN CAST(loaded_at AS DATE) = known_on THEN coalesce(total_purchase_amt, 0) ELSE 0 END) AS BIGINT)
         AS purchase_change,
       CAST(sum(CASE WHEN CAST(loaded_at AS DATE) = known_on THEN coalesce(total_redeem_amt, 0) ELSE 0 END) AS BIGINT)
         AS redeem_change,
       known_on = (SELECT max(b.known_on) FROM a b WHERE b.report_date = a.report_date) AS latest
FROM a JOIN valid v ON v.report_date = a.report_date AND CAST(v.loaded_at AS DATE) <= a.known_on
GROUP BY 1, 2"""

# Daily totals as a reusable CTE for the series queries.
DAILY_CTE = LEDGER_CTE + """, daily AS (
  SELECT report_date,
         CAST(sum(coalesce(total_purchase_amt, 0)) AS BIGINT) AS purchase,
         CAST(sum(coalesce(total_redeem_amt, 0)) AS BIGINT) AS redeem
  FROM valid GROUP BY report_date
)"""


def daily_breakdown(ledger: DataFrame) -> DataFrame:
    """Per valid report day, the row count and the sum of every amount column."""
    sums = [F.sum(zero_if_null(c)).alias(c) for c in BREAKDOWN_FIELDS]
    return valid_rows(ledger).groupBy("report_date").agg(F.count(F.lit(1)).alias("rows"), *sums)


DAILY_FLOW_BREAKDOWN_SQL = LEDGER_CTE + """
SELECT report_date, count(*) AS rows, """ + ", ".join(
    f"CAST(sum(coalesce({c}, 0)) AS BIGINT) AS {c}" for c in BREAKDOWN_FIELDS) + """
FROM valid GROUP BY report_date"""


def monthly_totals(daily: DataFrame) -> DataFrame:
    """Monthly inflow, outflow, net flow and number of days with rows.

    Built from the daily totals, so the distinct day count is a plain count.
    """
    return (daily.groupBy(month_start("report_date").alias("month"))
            .agg(F.sum("purchase").alias("purchase"), F.sum("redeem").alias("redeem"),
                 F.count(F.lit(1)).alias("days"))
            .select("month", "purchase", "redeem", (F.col("purchase") - F.col("redeem")).alias("net"), "days"))


MONTHLY_FUND_FLOW_SQL = DAILY_CTE + """
SELECT CAST(date_trunc('month', report_date) AS DATE) AS month,
       CAST(sum(purchase) AS BIGINT) AS purchase, CAST(sum(redeem) AS BIGINT) AS redeem,
       CAST(sum(purchase) - sum(redeem) AS BIGINT) AS net, count(*) AS days
FROM daily GROUP BY 1"""


def weekday_profile(daily: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Mean daily purchase and redemption per ISO weekday over days present in range."""
    in_range = daily.filter(F.col("report_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return (in_range.groupBy(iso_weekday("report_date").alias("weekday"))
            .agg(F.count(F.lit(1)).alias("days"),
                 F.avg("purchase").alias("avg_purchase"), F.avg("redeem").alias("avg_redeem")))


WEEKDAY_FLOW_PROFILE_SQL = DAILY_CTE + """
SELECT CAST(isodow(report_date) AS INTEGER) AS weekday, count(*) AS days,
       avg(purchase) AS avg_purchase, avg(redeem) AS avg_redeem
FROM daily WHERE report_date BETWEEN DATE '2014-03-01' AND DATE '2014-08-31'
GROUP BY 1"""


def _series_window() -> Window:
    # The daily series has one row per calendar day with data, so a single
    # ordered partition holds a few hundred rows per year of ledger.
    return Window.orderBy("report_date")


def moving_average(daily: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day average of the daily totals over calendar days.

    Missing calendar days count as 0; days before the first ledger day are
    not part of the data, so early windows divide by fewer days.
    """
    day_no = F.datediff(F.col("report_date"), F.lit("1970-01-01").cast("date"))
    trailing = Window.orderBy("day_no").rangeBetween(-(days - 1), 0)
    first_day = F.min("day_no").over(Window.partitionBy())
    span = F.least(F.lit(days), F.col("day_no") - first_day + 1)
    return (daily.withColumn("day_no", day_no)
            .select("report_date", "purchase", "redeem",
                    (F.sum("purchase").over(trailing) / span).alias(f"avg{days}_purchase"),
                    (F.sum("redeem").over(trailing) / span).alias(f"avg{days}_redeem")))


DAILY_FLOW_MOVING_AVERAGE_SQL = DAILY_CTE + """, first AS (SELECT min(report_date) AS d0 FROM daily)
SELECT report_date, purchase, redeem,
  CAST(sum(purchase) OVER w AS DOUBLE) / least(7, (report_date - d0) + 1) AS avg7_purchase,
  CAST(sum(redeem) OVER w AS DOUBLE) / least(7, (report_date - d0) + 1) AS avg7_redeem
FROM daily, first
WINDOW w AS (ORDER BY report_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""


def day_over_day(daily: DataFrame) -> DataFrame:
    """Change against the previous day present, and the calendar gap to it."""
    w = _series_window()
    prev_date = F.lag("report_date").over(w)
    return daily.select(
        "report_date", prev_date.alias("prev_date"),
        F.datediff("report_date", prev_date).cast("int").alias("gap_days"),
        (F.col("purchase") - F.lag("purchase").over(w)).alias("purchase_change"),
        (F.col("redeem") - F.lag("redeem").over(w)).alias("redeem_change"))


DAILY_FLOW_CHANGE_SQL = DAILY_CTE + """
SELECT report_date, lag(report_date) OVER w AS prev_date,
       CAST(report_date - lag(report_date) OVER w AS INTEGER) AS gap_days,
       purchase - lag(purchase) OVER w AS purchase_change,
       redeem - lag(redeem) OVER w AS redeem_change
FROM daily WINDOW w AS (ORDER BY report_date)"""


def cumulative_net(daily: DataFrame) -> DataFrame:
    """Net inflow per day and its running total in date order."""
    w = _series_window().rowsBetween(Window.unboundedPreceding, 0)
    net = F.col("purchase") - F.col("redeem")
    return daily.select("report_date", net.alias("net"), F.sum(net).over(w).alias("cumulative_net"))


CUMULATIVE_NET_FLOW_SQL = DAILY_CTE + """
SELECT report_date, purchase - redeem AS net,
       CAST(sum(purchase - redeem) OVER (ORDER BY report_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS cumulative_net
FROM daily"""


def indexed_series(daily: DataFrame) -> DataFrame:
    """The daily series numbered 1, 2, ... by date; calendar gaps do not count.

    ``gap_before`` is the number of missing calendar days before each day.
    """
    w = _series_window()
    prev = F.lag("report_date").over(w)
    return daily.select(
        "report_date", F.row_number().over(w).alias("day_index"),
        F.coalesce(F.datediff("report_date", prev) - 1, F.lit(0)).cast("int").alias("gap_before"),
        "purchase", "redeem")


DAILY_FLOW_INDEXED_SQL = DAILY_CTE + """
SELECT report_date, CAST(row_number() OVER w AS INTEGER) AS day_index,
       CAST(coalesce(report_date - lag(report_date) OVER w - 1, 0) AS INTEGER) AS gap_before,
       purchase, redeem
FROM daily WINDOW w AS (ORDER BY report_date)"""


def monthly_channel_mix(ledger: DataFrame) -> DataFrame:
    """Monthly purchase split wallet/bank card and redemption split by channel."""
    cols = ["purchase_bal_amt", "purchase_bank_amt", "consume_amt", "tftobal_amt", "tftocard_amt"]
    sums = (valid_rows(ledger).groupBy(month_start("report_date").alias("month"))
            .agg(*[F.sum(zero_if_null(c)).alias(c) for c in cols]))
    return sums.select(
        "month", *cols,
        safe_ratio("purchase_bank_amt", F.col("purchase_bal_amt") + F.col("purchase_bank_amt")).alias("bank_share"),
        safe_ratio("consume_amt", F.col("consume_amt") + F.col("tftobal_amt") + F.col("tftocard_amt"))
        .alias("consume_share"))


MONTHLY_CHANNEL_MIX_SQL = LEDGER_CTE + """, m AS (
  SELECT CAST(date_trunc('month', report_date) AS DATE) AS month,
    CAST(sum(coalesce(purchase_bal_amt, 0)) AS BIGINT) AS purchase_bal_amt,
    CAST(sum(coalesce(purchase_bank_amt, 0)) AS BIGINT) AS purchase_bank_amt,
    CAST(sum(coalesce(consume_amt, 0)) AS BIGINT) AS consume_amt,
    CAST(sum(coalesce(tftobal_amt, 0)) AS BIGINT) AS tftobal_amt,
    CAST(sum(coalesce(tftocard_amt, 0)) AS BIGINT) AS tftocard_amt
  FROM valid GROUP BY 1)
SELECT *,
  CASE WHEN purchase_bal_amt + purchase_bank_amt <> 0
       THEN purchase_bank_amt::DOUBLE / (purchase_bal_amt + purchase_bank_amt) END AS bank_share,
  CASE WHEN consume_amt + tftobal_amt + tftocard_amt <> 0
       THEN consume_amt::DOUBLE / (consume_amt + tftobal_amt + tftocard_amt) END AS consume_share
FROM m"""
