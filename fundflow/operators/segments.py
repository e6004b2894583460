"""Behaviour segments of users by k-means over balance and flow features."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.functions.numbers import zero_if_null
from fundflow.operators.ledger import is_active, valid_rows

SEGMENT_FEATURES = ["avg_balance", "total_purchase", "total_redeem", "active_days"]


def signed_log(c: F.Column) -> F.Column:
    """log(1 + |x|) with the sign of x: amounts span many orders of magnitude."""
    return F.signum(c) * F.log1p(F.abs(c))


def user_features(ledger: DataFrame) -> DataFrame:
    """Per user: mean end-of-day balance, total purchase, total redemption, active days."""
    per_day = (valid_rows(ledger).groupBy("user_id", "report_date")
               .agg(F.avg("tbalance").alias("balance"),
                    F.sum(zero_if_null("total_purchase_amt")).alias("purchase"),
                    F.sum(zero_if_null("total_redeem_amt")).alias("redeem"),
                    F.max(is_active()).alias("active")))
    return per_day.groupBy("user_id").agg(
        F.coalesce(F.avg("balance"), F.lit(0.0)).alias("avg_balance"),
        F.sum("purchase").alias("total_purchase"), F.sum("redeem").alias("total_redeem"),
        F.count(F.when(F.col("active"), 1)).alias("active_days"))


def segment_users(ledger: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Cluster users into ``k`` segments with k-means on standardised signed-log features.

    The per-user feature table is checkpointed to the shared folder before
    anything is fitted, so the scaler's statistics, the scaling and every
    k-means iteration read it instead of re-running the ledger aggregation
    (the ledger is read once), and a lost executor recovers from the
    checkpoint.
    """
    feats = user_features(ledger)
    logged = feats.select("user_id", *SEGMENT_FEATURES,
                          *[signed_log(F.col(c).cast("double")).alias(f"_l_{c}") for c in SEGMENT_FEATURES]
                          ).checkpoint()
    assembled = VectorAssembler(inputCols=[f"_l_{c}" for c in SEGMENT_FEATURES], outputCol="_raw").transform(logged)
    scaled = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True) \
        .fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="segment").fit(scaled)
    return model.transform(scaled).select("user_id", F.col("segment").cast("int").alias("segment"),
                                          *SEGMENT_FEATURES)
