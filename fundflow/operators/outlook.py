"""What may leave the fund next: each user's chance of redeeming, and the reserve that covers net outflow."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.functions.dates import month_start, to_date
from fundflow.operators.ledger import DateLike, valid_rows

# Months looked back on one by one, newest first.
RECENT_MONTHS = 4
FEATURES = [*[f"redeemed_{k}" for k in range(1, RECENT_MONTHS + 1)], "redeem_days", "purchase_days", "redeem_share", "age", "idle", "balance"]


def _months_before(month: dt.date, k: int) -> dt.date:
    year, index = divmod(month.year * 12 + month.month - 1 - k, 12)
    return dt.date(year, index + 1, 1)


def _user_months(ledger: DataFrame) -> DataFrame:
    """One row per user and month: days with a redemption and with a purchase, and the closing balance."""
    redeemed, bought = (F.coalesce(F.col(c) > 0, F.lit(False)) for c in ("total_redeem_amt", "direct_purchase_amt"))
    days = valid_rows(ledger).groupBy("user_id", "report_date").agg(
        F.max(redeemed).cast("int").alias("redeemed"), F.max(bought).cast("int").alias("bought"),
        F.max(F.struct("loaded_at", "tbalance")).alias("last"))
    return days.groupBy("user_id", month_start("report_date").alias("month")).agg(
        F.sum("redeemed").alias("redeemed"), F.sum("bought").alias("bought"),
        F.max(F.struct("report_date", F.col("last.tbalance").alias("tbalance"))).alias("close"))


def _features(months: DataFrame, month: dt.date) -> DataFrame:
    """What is known about each user before ``month``, from rows of earlier months only."""
    past = months.filter(F.col("month") < F.lit(month))
    any_redeemed = F.col("redeemed") > 0

    def in_month(k: int) -> Column:
        return F.max((any_redeemed & (F.col("month") == F.lit(_months_before(month, k)))).cast("double"))

    last = F.col("month") == F.lit(_months_before(month, 1))
    age = F.months_between(F.lit(month), F.min("month"))

    def days_last_month(name: str) -> Column:
        return F.log1p(F.coalesce(F.sum(F.when(last, F.col(name))), F.lit(0)))

    return past.groupBy("user_id").agg(
        *[in_month(k).alias(f"redeemed_{k}") for k in range(1, RECENT_MONTHS + 1)],
        days_last_month("redeemed").alias("redeem_days"), days_last_month("bought").alias("purchase_days"),
        (F.count(F.when(any_redeemed, 1)) / age).alias("redeem_share"), F.log1p(age).alias("age"),
        F.log1p(F.months_between(F.lit(month), F.max("month"))).alias("idle"),
        F.log1p(F.greatest(F.coalesce(F.max_by("close.tbalance", "month"), F.lit(0)), F.lit(0))).alias("balance"))


def redemption_scores(ledger: DataFrame, month: DateLike, learn_months: int = 3) -> DataFrame:
    """Each user's chance of redeeming in ``month``, and whether they did.

    Has every user with a row before the month.  A logistic regression learns from
    the ``learn_months`` months before: which users redeemed in each of them, told
    by what was known before it.  Rows of the month and later only set ``redeemed``.
    Without any month to learn from, the score is one half.

    The ledger is read once, into a stored table with a row per user and month;
    each fitting step sums over that table.
    """
    month = to_date(month).replace(day=1)
    months = _user_months(ledger).checkpoint()
    redeemed = months.filter((F.col("month") == F.lit(month)) & (F.col("redeemed") > 0)).select("user_id", F.lit(True).alias("redeemed"))
    now = _features(months, month)
    examples = None
    for k in range(1, learn_months + 1):
        then = _months_before(month, k)
        did = months.filter((F.col("month") == F.lit(then)) & (F.col("redeemed") > 0)).select("user_id", F.lit(1.0).alias("label"))
        known = _features(months, then).join(did, "user_id", "left").fillna(0.0, ["label"])
        examples = known if examples is None else examples.unionByName(known)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    examples = assembler.transform(examples).select("features", "label").checkpoint()
    outcomes = examples.agg(F.count(F.lit(1)), F.avg("label")).first()
    if outcomes[1] in (None, 0.0, 1.0):
        # Nobody to learn from, or all did the same: that share with one of each outcome added.
        scored = now.withColumn("score", F.lit((outcomes[0] * (outcomes[1] or 0.0) + 1) / (outcomes[0] + 2)))
    else:
        model = LogisticRegression(regParam=1 / outcomes[0], maxIter=50).fit(examples)
        scored = model.transform(assembler.transform(now)).withColumn("score", vector_to_array("probability")[1])
    return (scored.select("user_id", "score").join(redeemed, "user_id", "left")
            .select("user_id", "score", F.coalesce("redeemed", F.lit(False)).alias("redeemed")))


# Paths simulated for the reserve.  The share of paths below any amount is then within
# 0.0025 of its true probability, except with a chance of less than one in a million.
PATHS = 1_250_000


def cash_reserve(daily: DataFrame, start: DateLike, end: DateLike, days: int = 30, levels: tuple[int, ...] = (95, 99),
                 paths: int = PATHS) -> DataFrame:
    """Cash that covers the net outflow of the next ``days`` days with a probability of each level, in percent.

    A path draws its days independently from those of ``daily`` (the fund's daily
    totals) between ``start`` and ``end``; what it needs is the highest running total of
    redemptions minus purchases, at least 0.  Draws come from a hash of path and step,
    so reruns agree, and paths are spread over tasks.  No days to draw from give no rows.
    """
    spark = daily.sparkSession
    # One row with an element per calendar day of the range.
    history = (daily.filter(F.col("report_date").between(F.lit(to_date(start)), F.lit(to_date(end))))
               .agg(F.array_sort(F.collect_list(F.struct("report_date", (F.col("redeem") - F.col("purchase")).alias("net")))).alias("days"))
               .select(F.col("days.net").alias("net"), F.size("days").cast("long").alias("history_days")).filter("history_days > 0"))
    draws = F.transform(F.sequence(F.lit(1), F.lit(days)), lambda step: F.get(
        "net", F.pmod(F.xxhash64("id", step), F.col("history_days")).cast("int")))
    zero = F.lit(0).cast("long")
    need = F.aggregate(draws, F.struct(zero.alias("total"), zero.alias("most")), lambda path, net: F.struct(
        (path.total + net).alias("total"), F.greatest(path.most, path.total + net).alias("most")), lambda path: path.most)
    needs = (spark.range(0, paths, numPartitions=spark.sparkContext.defaultParallelism).crossJoin(F.broadcast(history))
             .select("history_days", need.alias("need")))
    reserves = needs.groupBy("history_days").agg(
        F.percentile_approx("need", [level / 100 for level in levels], 10_000).alias("reserves"))
    rows = F.array(*[F.struct(F.lit(level).alias("level_percent"), F.get("reserves", i).alias("reserve"))
                     for i, level in enumerate(levels)])
    return reserves.select(F.inline(rows), "history_days").select("level_percent", "reserve", "history_days")
