"""Jobs that write their results: exports, ingestion and persistent tables.

Each job takes the data folder and an output folder.  When the output folder
is omitted, a fresh one is made under the session's shared checkpoint folder
(``spark.checkpoint.dir``; a local session without one makes itself a
temporary folder).  Each job returns its result as a DataFrame read back from what it wrote.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.functions.dates import format_date_key, month_start, parse_date_key
from fundflow.operators import activity, balances, cities, flows, forecast, history, quality, release, snapshot
from fundflow.plans import forecasts, reports
from fundflow.session import work_path
from fundflow.sources import files
from fundflow.operators.flows import DAILY_CTE
from fundflow.operators.forecast import FLOW_FORECAST_SQL
from fundflow.operators.ledger import LEDGER_CTE
from fundflow.sources.lines import INGEST_SQL_CTE, classify_ledger_lines, split_classified
from fundflow.sources.schema import INGESTED_SCHEMA
from fundflow.sources.tables import read_ledger, read_lines, read_profile


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else work_path(spark, name)


def write_daily_fund_flow(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Daily fund flow saved as headerless ``yyyyMMdd purchase redeem`` text lines.

    Fails if ``out_dir`` exists.  Returns the daily totals.
    """
    daily = flows.daily_totals(read_ledger(spark, data_dir))
    files.write_text(files.flow_lines(daily), out_dir)
    return daily


def read_flow_lines(spark: SparkSession, path: str) -> DataFrame:
    """Parse ``yyyyMMdd purchase redeem`` text lines back into daily totals."""
    parts = F.split(F.col("value"), " ", -1)
    return spark.read.text(path).select(
        parse_date_key(F.get(parts, 0)).alias("report_date"),
        F.get(parts, 1).cast("bigint").alias("purchase"), F.get(parts, 2).cast("bigint").alias("redeem"))


def daily_fund_flow(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily fund flow saved as text lines; returns the saved lines parsed back."""
    path = _out(spark, out_dir, "daily-fund-flow")
    write_daily_fund_flow(spark, data_dir, path)
    return read_flow_lines(spark, path)


def export_daily_flow_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The daily flow lines as one single text file; returns the file's lines."""
    path = _out(spark, out_dir, "daily-flow-text")
    daily = flows.daily_totals(read_ledger(spark, data_dir))
    files.write_text(files.flow_lines(daily), path, single_file=True)
    return spark.read.text(path).select(F.col("value").alias("line"))


def compact_daily_flow_text(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            parts: int = 4) -> DataFrame:
    """Daily flow lines written as several parts, then merged into one file.

    Returns the lines of the merged file; both folders must not exist yet.
    """
    root = _out(spark, out_dir, "daily-flow-compacted")
    daily = flows.daily_totals(read_ledger(spark, data_dir))
    files.write_text(files.flow_lines(daily).repartition(parts), f"{root}/parts")
    files.compact_text(spark, f"{root}/parts", f"{root}/merged")
    return spark.read.text(f"{root}/merged").select(F.col("value").alias("line"))


def write_flow_forecast(spark: SparkSession, data_dir: str, out_dir: str, parts: int | None = None,
                        **params) -> DataFrame:
    """The straight-line forecast saved as CSV with header ``report_date,purchase,redeem``."""
    forecast = forecasts.flow_forecast(spark, data_dir, **params)
    keyed = forecast.select(format_date_key("report_date").alias("report_date"), "purchase", "redeem")
    files.write_csv(keyed.repartition(parts) if parts else keyed, out_dir, header=True)
    return forecast


def read_forecast_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read forecast CSV parts with header back into typed rows."""
    parts = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return parts.select(parse_date_key("report_date").alias("report_date"),
                        *[F.col(c).cast("decimal(38,0)").cast("bigint").alias(c) for c in ("purchase", "redeem")])


def flow_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Straight-line forecast saved as CSV with header; returns the saved rows read back."""
    path = _out(spark, out_dir, "flow-forecast")
    write_flow_forecast(spark, data_dir, path)
    return read_forecast_csv(spark, path)


def export_forecast_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast parts written with headers, then merged into one headerless, date-ordered file.

    Returns the merged file's lines numbered from 1.
    """
    root = _out(spark, out_dir, "forecast-csv")
    write_flow_forecast(spark, data_dir, f"{root}/parts", parts=4)
    files.compact_forecast_csv(spark, f"{root}/parts", f"{root}/merged")
    lines = files.read_numbered_lines(spark, f"{root}/merged")
    return lines.select(F.col("line_no").cast("bigint").alias("line_no"), "line")


def ingest_ledger_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Parse ``ledger_lines`` into one table partitioned by ``status``; returns its path.

    Each line is split and checked once: ``status=accepted`` holds the typed
    ledger rows, ``status=quarantined`` the rejected lines with their
    reason.  A run replaces only the status partitions it writes, so a
    rerun over the same lines replaces rather than duplicates.
    """
    path = f"{_out(spark, out_dir, 'ingest')}/lines"
    (classify_ledger_lines(read_lines(spark, data_dir))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("status").parquet(path))
    return path


def read_ingested(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, quarantined lines) of an ingested table; each read prunes to its partition."""
    return split_classified(spark.read.schema(INGESTED_SCHEMA).parquet(path))


def ingested_ledger(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    accepted, _ = read_ingested(spark, ingest_ledger_lines(spark, data_dir, out_dir))
    return accepted


def quarantined_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    _, quarantined = read_ingested(spark, ingest_ledger_lines(spark, data_dir, out_dir))
    return quarantined


def daily_fund_flow_from_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily flow straight from the raw lines; rejected lines go to quarantine.

    The lines are parsed once into the ingested table (``lines``, accepted
    and quarantined partitions) under the output folder; the daily totals
    read two amount columns of its accepted partition and are also written
    as text lines under ``daily``.  Returns the daily totals.
    """
    root = _out(spark, out_dir, "flow-from-lines")
    accepted, _ = read_ingested(spark, ingest_ledger_lines(spark, data_dir, root))
    daily = flows.sum_by_day(accepted)
    files.write_text(files.flow_lines(daily), f"{root}/daily")
    return daily


def ledger_partitioned_table(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             months: list[str] | None = None) -> DataFrame:
    """Load the ledger into a table partitioned by report month.

    Valid rows (repeats and corrections kept) replace only the months this run
    loads: all months present, or the given ``months``.  The same write sets
    bad-date rows aside in the partition without a month, which
    :func:`fundflow.operators.snapshot.read_rejected` reads.
    """
    root = _out(spark, out_dir, "ledger-by-month")
    rows = snapshot.dated_ledger(read_ledger(spark, data_dir))
    if months:
        month = F.col("report_month")
        rows = rows.filter(month.isNull() | month.isin([F.lit(m).cast("date") for m in months]))
    snapshot.write_month_partitions(rows, f"{root}/table")
    return snapshot.read_table(spark, f"{root}/table", [*snapshot.TABLE_COLUMNS, "report_month"])


def ledger_latest_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the ledger into the latest-row-per-user-and-day table; returns the table."""
    path = _out(spark, out_dir, "latest-snapshot")
    snapshot.upsert_latest(spark, snapshot.typed_ledger(read_ledger(spark, data_dir)), path)
    return snapshot.read_latest(spark, path)


def ledger_version_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the ledger into the table of all versions of each user's day; returns the versions.

    Rows whose order is unknown are set aside in the table's ``unclear=true`` partitions,
    which :func:`fundflow.operators.history.read_unclear` reads.
    """
    path = _out(spark, out_dir, "version-history")
    history.merge_history(spark, snapshot.typed_ledger(read_ledger(spark, data_dir)), path)
    return history.read_history(spark, path)


def shareable_ledger(spark: SparkSession, data_dir: str, secret: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write the ledger for outside analysts, without its user ids; returns what was written.

    The new user numbers follow from ``secret``: the same secret gives the same
    numbers in later releases.  Without one, a secret is drawn and forgotten.
    """
    path = _out(spark, out_dir, "shareable-ledger")
    released = release.shareable_ledger(read_ledger(spark, data_dir), read_profile(spark, data_dir), secret or secrets.token_hex(32))
    released.write.mode("errorifexists").parquet(path)
    return spark.read.schema(released.schema).parquet(path)


def user_monthly_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per (user, month) summary written as a table partitioned by month; returns the table."""
    path = _out(spark, out_dir, "user-monthly-summary")
    summary = balances.user_monthly_summary(read_ledger(spark, data_dir))
    snapshot.write_month_partitions(summary, path, month_col="month")
    cols = ["user_id", "month", "purchase", "redeem", "share", "active_days", "closing_date", "closing_balance"]
    return spark.read.schema(summary.schema).parquet(path).select(*cols)


def ledger_amount_repair(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ledger with missing amounts filled in from its identities, written as a table; returns the table."""
    path = _out(spark, out_dir, "repaired-ledger")
    repaired = quality.repair_amounts(read_ledger(spark, data_dir))
    repaired.write.mode("errorifexists").parquet(path)
    return spark.read.schema(repaired.schema).parquet(path)


def clean_user_profiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profiles as a table of one row per user (``clean``); contradictory users' rows go to ``quarantine``.

    Returns the clean table.
    """
    root = _out(spark, out_dir, "user-profiles")
    clean, contradictory = cities.clean_profiles(read_profile(spark, data_dir))
    clean.write.mode("errorifexists").parquet(f"{root}/clean")
    contradictory.write.mode("errorifexists").parquet(f"{root}/quarantine")
    return spark.read.schema(clean.schema).parquet(f"{root}/clean")


def _measures(name: str, result: DataFrame, *measures: str) -> DataFrame:
    """A report's value columns as rows of (report, report_date, city, user_id, measure, value)."""
    keys = [F.col(k) if k in result.columns else F.lit(None).cast(kind).alias(k)
            for k, kind in (("report_date", "date"), ("city", "bigint"), ("user_id", "bigint"))]
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    return result.select(F.lit(name).alias("report"), *keys, F.inline(values))


def csv_ledger_reports(spark: SparkSession, csv_dir: str, profile: DataFrame, out_dir: str | None = None,
                       balance_on: str = "2014-03-01", start: str = reports.MONTH_START,
                       end: str = reports.MONTH_END) -> DataFrame:
    """The core reports from the ledger's CSV files in ``csv_dir``, by way of a stored table.

    The files are read by their headers and stored once, typed and partitioned by
    report month, under ``table``; rows without a valid day are set aside in the
    partition without a month.  Every report then reads the columns and months it
    needs from that table.  Rows without a user count in the daily totals and the
    forecast only.  Returns one row per result row and value column.
    """
    path = f"{_out(spark, out_dir, 'csv-reports')}/table"
    loaded = files.load_csv_by_header(spark, csv_dir).withColumn("report_month", month_start("report_date"))
    snapshot.write_month_partitions(loaded, path)
    stored = spark.read.schema(loaded.schema).parquet(path).filter(F.col("report_month").isNotNull())
    users = stored.filter(F.col("user_id").isNotNull())
    daily = flows.daily_totals(stored).checkpoint()
    line = forecast.line_forecast(flows.indexed_series(daily), forecasts.TRAIN_END, forecasts.HORIZON_START, forecasts.HORIZON_DAYS)
    return (_measures("daily_fund_flow", daily, "purchase", "redeem")
            .unionByName(_measures("active_user_count", activity.active_user_count(users, start, end), "active_users"))
            .unionByName(_measures("city_avg_balance", cities.city_avg_balance(users, profile, balance_on), "avg_balance"))
            .unionByName(_measures("top_users_per_city", cities.top_users_per_city(users, profile, start, end), "total_flow"))
            .unionByName(_measures("flow_forecast", line, "purchase", "redeem")))


# DuckDB reference SQL for the jobs' results.
EXPORT_DAILY_FLOW_TEXT_SQL = DAILY_CTE + """
SELECT strftime(report_date, '%Y%m%d') || ' ' || purchase || ' ' || redeem AS line FROM daily"""

EXPORT_FORECAST_CSV_SQL = """
WITH fc AS (""" + FLOW_FORECAST_SQL + """)
SELECT row_number() OVER (ORDER BY report_date) AS line_no,
       strftime(report_date, '%Y%m%d') || ',' || purchase || ',' || redeem AS line
FROM fc"""

DAILY_FUND_FLOW_FROM_LINES_SQL = INGEST_SQL_CTE + """
SELECT CAST(strptime(f[2], '%Y%m%d') AS DATE) AS report_date,
       CAST(sum(coalesce(CASE WHEN f[5] = '' THEN NULL ELSE CAST(f[5] AS BIGINT) END, 0)) AS BIGINT) AS purchase,
       CAST(sum(coalesce(CASE WHEN f[9] = '' THEN NULL ELSE CAST(f[9] AS BIGINT) END, 0)) AS BIGINT) AS redeem
FROM c WHERE reason IS NULL GROUP BY 1"""

LEDGER_PARTITIONED_TABLE_SQL = LEDGER_CTE + """
SELECT *, CAST(date_trunc('month', report_date) AS DATE) AS report_month FROM valid"""
