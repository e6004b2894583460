"""Exact positions within groups without sorting a whole group in one task.

A window ``partitionBy(group).orderBy(...)`` sorts every row of a group in a
single task.  When one group holds a large share of all rows (a city with a
third of the users, a day with every user's balance) that task becomes the
bottleneck.  Here rows are range-partitioned on (group, order) instead, so a
large group is spread over many tasks, each sorting its own slice; a small
table of per-(task, group) counts then turns each row's local index into its
exact position in the group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The per-(partition, group) count table is broadcast only below this many rows.
MAX_BROADCAST_STATS = 200_000


def positions_within_groups(df: DataFrame, group: list[str], order: list[Column],
                            partitions: int | None = None) -> DataFrame:
    """Add ``position``: the 1-based place of each row within its group under ``order``.

    The result also carries ``_part``, the range partition each row was
    sorted in, for :func:`competition_rank`; drop it when not needed.

    ``order`` must make the order total (end it with a unique key) for the
    positions to be deterministic.  The sorted, indexed rows are checkpointed
    to the shared checkpoint folder so that both uses below read the same
    partitioning, and lineage is cut for recovery.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(g).asc_nulls_last() for g in group] + list(order)
    tagged = (df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_idx", F.monotonically_increasing_id())
              .checkpoint())
    stats = (tagged.groupBy("_part", *group)
             .agg(F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first")))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    stats = stats.select(*[F.col(c).alias(f"_s_{c}") for c in ["_part", *group]], "_before", "_first")
    if stats.count() <= MAX_BROADCAST_STATS:
        stats = F.broadcast(stats)
    cond = (tagged["_part"] == stats["_s__part"]) & reduce(
        lambda a, b: a & b, [tagged[g].eqNullSafe(stats[f"_s_{g}"]) for g in group], F.lit(True))
    joined = tagged.join(stats, cond, "inner")
    position = (F.col("_before") + (F.col("_idx") - F.col("_first")) + 1).cast("int")
    return joined.select(*df.columns, position.alias("position"), "_part")


def competition_rank(positioned: DataFrame, group: list[str], value: str) -> DataFrame:
    """Add ``rank``: 1 + rows of the group with a strictly better value (ties share it).

    The rank of a row is the first position holding its value in its group.
    Each range partition reports the first position of every (group, value)
    it holds; a tie group can span partitions, so the minimum is taken over
    the partitions' reports (at most one per partition and tie group).  The
    result is joined back on (partition, group, value), so no shuffle key
    covers more rows than one range partition, however large a tie is.
    Keys compare null-safely, so a null value forms one tie group.
    """
    keys = [*group, value]
    per_part = positioned.groupBy("_part", *keys).agg(F.min("position").alias("_pmin"))
    firsts = (per_part.withColumn("_rank", F.min("_pmin").over(Window.partitionBy(*keys)))
              .select(*[F.col(c).alias(f"_r_{c}") for c in ["_part", *keys]], "_rank"))
    cond = (positioned["_part"] == firsts["_r__part"]) & reduce(
        lambda a, b: a & b, [positioned[c].eqNullSafe(firsts[f"_r_{c}"]) for c in keys])
    return (positioned.join(firsts, cond, "inner")
            .select(*positioned.columns, F.col("_rank").cast("int").alias("rank")))
