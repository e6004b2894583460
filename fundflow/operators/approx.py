"""Approximate answers with bounded memory for very large ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundflow.operators.cities import city_user_flow_totals
from fundflow.operators.ledger import DateLike, active_rows
from fundflow.session import checkpoint_root


def approx_daily_active_users(ledger: DataFrame, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Distinct active users per day, estimated with HyperLogLog++.

    Each task ships one fixed-size sketch per day instead of its distinct
    (user, day) pairs.  Days whose estimate is below ``exact_below`` are then
    recounted exactly; that reads the ledger again, but only between the first
    and the last such day, and not at all if there is none.
    """
    checkpoint_root(ledger.sparkSession)
    estimates = active_rows(ledger).groupBy("report_date").agg(
        F.approx_count_distinct("user_id", rsd).alias("estimate")).checkpoint()
    # At most one value per calendar day.
    small_days = [row.report_date for row in estimates.filter(F.col("estimate") < exact_below).collect()]
    if not small_days:
        return estimates.select("report_date", F.col("estimate").cast("bigint").alias("active_users_approx"))
    exact = (active_rows(ledger, min(small_days), max(small_days)).filter(F.col("report_date").isin(small_days))
             .groupBy("report_date").agg(F.count_distinct("user_id").alias("exact")))
    return (estimates.join(exact, "report_date", "left")
            .select("report_date", F.coalesce("exact", "estimate").cast("bigint").alias("active_users_approx")))


def approx_city_flow_quantiles(ledger: DataFrame, profile: DataFrame, start: DateLike, end: DateLike,
                               accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of per-user flow per city.

    ``percentile_approx`` merges fixed-size quantile summaries, so the city
    holding a third of all users is summarised in bounded memory, with a
    rank error of at most users / ``accuracy``.
    """
    totals = city_user_flow_totals(ledger, profile, start, end).filter(F.col("total_flow").isNotNull())
    q = F.percentile_approx("total_flow", [0.5, 0.9, 0.99], accuracy)
    return (totals.groupBy("city").agg(F.count(F.lit(1)).alias("users"), q.alias("_q"))
            .select("city", "users", *[F.col("_q")[i].cast("bigint").alias(n)
                                       for i, n in enumerate(["p50", "p90", "p99"])]))


def frequent_users(ledger: DataFrame, support: float = 0.01) -> DataFrame:
    """Users holding more than ``support`` of all rows, with their row count.

    Spark's frequent-items aggregate keeps a counter summary of at most
    1 / ``support`` entries per task and merges the summaries, so its
    memory is bounded whatever the ledger size; every user with more than
    ``support`` of the rows is among its candidates (it may add some that
    are not).  The candidate list is therefore at most 1 / ``support`` ids,
    a proven size to broadcast.  One more pass tags each row with its user
    if that user is a candidate and counts rows per tag: the candidates'
    exact counts and, in the untagged group, everyone else, so the total
    comes from the same pass.  False candidates then drop out at the
    threshold and each reported count is exact.  Every step runs in the JVM.
    """
    ids = ledger.select("user_id")
    candidates = (ids.stat.freqItems(["user_id"], support)
                  .select(F.explode("user_id_freqItems").alias("_cand")))
    tagged = ids.join(F.broadcast(candidates), F.col("user_id") == F.col("_cand"), "left")
    per_tag = tagged.groupBy(F.col("_cand").alias("user_id")).agg(F.count(F.lit(1)).alias("rows_estimate"))
    # At most 1 / support + 1 rows: the total is a window over all of them.
    total = F.sum("rows_estimate").over(Window.partitionBy())
    return (per_tag.withColumn("_total", total)
            .filter(F.col("user_id").isNotNull() & (F.col("rows_estimate") > F.lit(support) * F.col("_total")))
            .select("user_id", "rows_estimate"))


# The exact answer the approximation returns: every user above 1% of rows.
FREQUENT_USERS_SQL = """
SELECT user_id, count(*) AS rows_estimate FROM balance_ledger GROUP BY user_id
HAVING count(*) > CAST(0.01 AS DOUBLE) * (SELECT count(*) FROM balance_ledger)"""
