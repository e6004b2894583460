"""Streams over arriving ledger rows and raw ledger files."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from fundflow.functions.dates import day_start
from fundflow.functions.numbers import row_flow_zero_nulls, zero_if_null
from fundflow.operators import snapshot
from fundflow.operators.activity import sessions_from_days
from fundflow.operators.ledger import is_active, valid_rows
from fundflow.sources.files import number_lines
from fundflow.sources.lines import classify_ledger_lines, split_classified
from fundflow.sources.schema import LEDGER_SCHEMA


def read_ledger_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Ledger rows arriving as Parquet files under ``source`` (a folder or glob)."""
    return (spark.readStream.schema(LEDGER_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(source))


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                        checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop.

    ``checkpoint`` records committed batches: running again later picks up
    only files that arrived since.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    query = writer.foreachBatch(handler).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id`` of ``path``, replacing any earlier attempt."""
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def read_sink(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """What batches have written to ``path``; no rows if none has run yet."""
    sink = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not sink.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(sink):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def on_time(lateness_days: int, deadline_from: str = "report_date") -> F.Column:
    """A row is on time when it arrived before the start of its day + 1 + lateness days."""
    return F.col("loaded_at") < day_start(F.date_add(F.col(deadline_from), 1 + lateness_days))


# ---------------------------------------------------------------- daily flow

DAY_CHANGES = "report_date date, purchase bigint, redeem bigint, on_time_rows bigint, rows bigint, seen_until timestamp_ntz, batch_id int"
FINAL_DAYS = "report_date date, purchase bigint, redeem bigint, on_time_rows bigint, batch_id int"


def stream_daily_fund_flow(spark: SparkSession, source: str, sink: str, checkpoint: str,
                           lateness_days: int = 3, files_per_batch: int = 1) -> DataFrame:
    """Daily inflow and outflow kept current as ledger rows arrive in ``loaded_at`` order.

    Each micro-batch writes what it adds to each day (``changes``, a few rows).
    Once the stream has seen a row loaded at or after a day's lateness bound, the
    day is final: its totals are written once (``final``) and never change.
    Rows past the bound, or arriving when their day is final, are not summed but
    counted in ``dropped_late``.  A replayed batch replaces its own rows.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = valid_rows(batch).withColumn("_on_time", on_time(lateness_days))
        added = rows.groupBy("report_date").agg(
            F.sum(F.when(F.col("_on_time"), zero_if_null("total_purchase_amt")).otherwise(0)).alias("purchase"),
            F.sum(F.when(F.col("_on_time"), zero_if_null("total_redeem_amt")).otherwise(0)).alias("redeem"),
            F.count(F.when(F.col("_on_time"), 1)).alias("on_time_rows"), F.count("loaded_at").alias("rows"),
            F.max("loaded_at").alias("seen_until"))
        write_batch(added.coalesce(1), f"{sink}/changes", batch_id)
        changes = spark.read.schema(DAY_CHANGES).parquet(f"{sink}/changes").filter(F.col("batch_id") <= batch_id)
        before, now = changes.agg(F.max(F.when(F.col("batch_id") < batch_id, F.col("seen_until"))),
                                  F.max("seen_until")).first()
        if now is not None:
            closed = open_days(changes, before, lateness_days).filter(~still_open(now, lateness_days))
            write_batch(day_totals(closed).drop("rows").coalesce(1), f"{sink}/final", batch_id)

    run_until_caught_up(read_ledger_stream(spark, source, files_per_batch), handle, checkpoint)
    return daily_flow_result(spark, sink, lateness_days)


def still_open(seen_until: dt.datetime, lateness_days: int) -> F.Column:
    """Whether rows of a day may still be on time when rows up to ``seen_until`` have arrived."""
    return F.lit(str(seen_until)).cast("timestamp_ntz") < day_start(F.date_add("report_date", 1 + lateness_days))


def open_days(changes: DataFrame, seen_until: dt.datetime | None, lateness_days: int) -> DataFrame:
    return changes if seen_until is None else changes.filter(still_open(seen_until, lateness_days))


def day_totals(changes: DataFrame) -> DataFrame:
    return changes.groupBy("report_date").agg(
        *[F.sum(c).alias(c) for c in ("purchase", "redeem", "on_time_rows", "rows")])


def daily_flow_result(spark: SparkSession, sink: str, lateness_days: int = 3) -> DataFrame:
    """Totals per day with at least one on-time row: final ones as written, open ones summed so far."""
    changes = read_sink(spark, f"{sink}/changes", DAY_CHANGES)
    seen_until = changes.agg(F.max("seen_until")).first()[0]
    flows = day_totals(open_days(changes, seen_until, lateness_days)).drop("rows")
    if seen_until is not None:
        flows = flows.unionByName(spark.read.schema(FINAL_DAYS).parquet(f"{sink}/final").drop("batch_id"))
    arrived = changes.groupBy("report_date").agg(F.sum("rows").alias("rows"))
    return (flows.filter("on_time_rows > 0").join(arrived, "report_date")
            .select("report_date", "purchase", "redeem", (F.col("rows") - F.col("on_time_rows")).alias("dropped_late")))


# ---------------------------------------------------------------- weekly active users

ACTIVE_PAIRS = "window_start date, window_end date, user_id bigint"


def week_start(day: F.Column, origin: str) -> F.Column:
    """Start of the 7-day window holding ``day``; windows start at ``origin``."""
    offset = F.datediff(day, F.lit(origin).cast("date"))
    return F.date_sub(day, F.pmod(offset, F.lit(7)).cast("int"))


def stream_weekly_active_users(spark: SparkSession, source: str, sink: str, checkpoint: str,
                               origin: str = "2013-07-01", lateness_days: int = 3,
                               files_per_batch: int = 1) -> DataFrame:
    """Distinct active users per 7-day window, from arriving ledger rows.

    A row counts when it is active and arrived before the window's last day
    + 1 + lateness.  Each micro-batch writes its distinct (window, user)
    pairs; the result de-duplicates across batches and counts per window.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = valid_rows(batch).filter(is_active()).withColumn("window_start", week_start(F.col("report_date"), origin))
        rows = rows.withColumn("window_end", F.date_add("window_start", 6))
        counting = rows.filter(on_time(lateness_days, "window_end"))
        write_batch(counting.select("window_start", "window_end", "user_id").distinct(), sink, batch_id)

    run_until_caught_up(read_ledger_stream(spark, source, files_per_batch), handle, checkpoint)
    pairs = read_sink(spark, sink, ACTIVE_PAIRS).select("window_start", "window_end", "user_id").distinct()
    return pairs.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("active_users"))


# ---------------------------------------------------------------- sessions

ACTIVE_DAYS = "user_id bigint, report_date date, flow bigint"


def stream_user_sessions(spark: SparkSession, source: str, sink: str, checkpoint: str,
                         gap: int = 2, lateness_days: int = 3, files_per_batch: int = 1) -> DataFrame:
    """Users' activity sessions from arriving active, on-time rows.

    Each micro-batch writes per (user, day) flow of its counting rows; the
    result merges the batches and splits each user's days into sessions
    wherever the gap between active days exceeds ``gap``.

    Rows and columns are selected on the stream: Spark hands a micro-batch over as
    finished rows, so a selection made there would still read every column.
    """
    arrivals = read_ledger_stream(spark, source, files_per_batch)
    counting = (valid_rows(arrivals.filter(is_active())).filter(on_time(lateness_days))
                .select("user_id", "report_date", row_flow_zero_nulls().alias("flow")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy("user_id", "report_date").agg(F.sum("flow").alias("flow")), sink, batch_id)

    run_until_caught_up(counting, handle, checkpoint)
    days = (read_sink(spark, sink, ACTIVE_DAYS).groupBy("user_id", "report_date").agg(F.sum("flow").alias("flow"))
            .withColumn("active", F.lit(True)))
    return sessions_from_days(days, gap)


# ---------------------------------------------------------------- incremental merge

def ledger_incremental_merge(spark: SparkSession, source: str, table: str, checkpoint: str,
                             files_per_batch: int = 1) -> DataFrame:
    """Merge arriving ledger rows into the latest-row-per-user-and-day table.

    Each micro-batch is upserted (greater ``loaded_at`` wins), so a replayed
    batch changes nothing and a restart resumes after the last merged batch.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        snapshot.upsert_latest(spark, batch, table)

    run_until_caught_up(read_ledger_stream(spark, source, files_per_batch), handle, checkpoint)
    return snapshot.read_latest(spark, table)


# ---------------------------------------------------------------- raw files

def stream_ingest_ledger_files(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                               bytes_per_batch: int = 256 << 20) -> tuple[DataFrame, DataFrame]:
    """Ingest raw ledger text files as they land, each file exactly once.

    A micro-batch takes the waiting files in order of arrival, up to ``bytes_per_batch``
    in all but at least one, so a backlog of many files costs few batches.  It numbers the lines of its files, drops every line equal
    to its file's first line and empty lines, and classifies the rest in one
    pass; the batch is written once to ``sink``, partitioned by batch id and
    status (accepted typed rows, quarantined lines keyed by file name and
    line number).  The file source's checkpoint remembers which files are
    done, so a restart skips them, and a replayed batch overwrites its own
    partitions.  Returns (accepted rows, quarantined lines).
    """
    stream = (spark.readStream.format("text").option("lineSep", "\n").option("maxBytesPerTrigger", bytes_per_batch).load(landing)
              .select("value", "_metadata"))
    keys = ("source_file", "line_no")

    def handle(batch: DataFrame, batch_id: int) -> None:
        numbered = number_lines(batch)
        numbered = numbered.withColumn("source_file", F.element_at(F.split("file_path", "/"), -1))
        (classify_ledger_lines(numbered, keys=keys).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id", "status").parquet(sink))

    run_until_caught_up(stream, handle, checkpoint)
    nothing = spark.createDataFrame([], "source_file string, line_no long, line string, file_path string")
    classified = classify_ledger_lines(nothing, keys=keys).schema.add("batch_id", IntegerType())
    return split_classified(read_sink(spark, sink, classified), keys)
