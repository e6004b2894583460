"""Raw ledger text: header removal, positional parsing and quarantine.

A ledger file is comma-separated text whose first line is a header.  Lines
are split without quoting; a line is accepted when it has at least nine
fields, field 1 is a valid ``yyyyMMdd`` date, field 0 is an integer and
fields 2-17 are empty or integers.  Everything else goes to quarantine with
the first reason it fails.  All checks are column expressions, so parsing
runs inside whole-stage codegen with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.functions.dates import parse_date_key
from fundflow.functions.numbers import strict_long
from fundflow.sources.schema import LEDGER_FIELDS


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``max_rows`` rows."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


MIN_FIELDS = 9
# Header tables up to this many files are broadcast (a few hundred bytes each).
MAX_BROADCAST_FILES = 200_000
QUARANTINE_REASONS = ["short", "bad_date", "bad_number"]


def strip_one_cr(c: Column) -> Column:
    """Remove a single trailing carriage return."""
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def _classified(lines: DataFrame, file_col: str, line_col: str, line_no_col: str) -> DataFrame:
    """Every non-header, non-empty line with its fields, status and reason."""
    text = strip_one_cr(F.col(line_col))
    with_text = lines.withColumn("_text", text)
    # One header per file.  Joining it by file name with a shuffle would send
    # every line of a file to one task, so the header table (one row per
    # file) is broadcast after a size check; past the bound AQE's skew-join
    # handling splits large files' partitions instead.
    headers = (with_text.filter(F.col(line_no_col) == 1)
               .select(F.col(file_col).alias("_hfile"), F.col("_text").alias("_header")))
    headers = bounded_broadcast(headers, MAX_BROADCAST_FILES)
    body = (with_text.join(headers, with_text[file_col] == headers["_hfile"], "left")
            .filter((F.col("_text") != "") & ~F.coalesce(F.col("_text") == F.col("_header"), F.lit(False)))
            .drop("_hfile", "_header"))
    # Fields and their typed values each come out of a one-row explode: what
    # uses them then stays above the Generate instead of having ``split`` or the
    # casts inlined, so each line is split and each field parsed exactly once.
    fields = F.explode(F.array(F.split(F.col("_text"), ",", -1))).alias("_f")
    typed = F.struct(*[(parse_date_key if name == "report_date" else strict_long)(F.get("_f", F.lit(i))).alias(name)
                       for i, name in enumerate(LEDGER_FIELDS)])
    parts = body.select("*", fields).select("*", F.explode(F.array(typed)).alias("_typed"))
    bad_number = F.col("_typed.user_id").isNull()
    for i, name in enumerate(LEDGER_FIELDS[2:], start=2):
        bad_number = bad_number | (F.col(f"_typed.{name}").isNull() & (F.get("_f", F.lit(i)) != ""))
    reason = (F.when(F.size("_f") < MIN_FIELDS, "short")
              .when(F.col("_typed.report_date").isNull(), "bad_date")
              .when(bad_number, "bad_number"))
    return parts.withColumn("reason", reason)


ACCEPTED, QUARANTINED = "accepted", "quarantined"


def classify_ledger_lines(lines: DataFrame, keys: tuple[str, ...] = ("line_id",),
                          file_col: str = "source_file", line_col: str = "line",
                          line_no_col: str = "line_no") -> DataFrame:
    """Every body line once, with its ``status``: accepted or quarantined.

    ``lines`` has one row per physical line with the file name, the 1-based
    line number and the text; ``keys`` are carried along.  An accepted line
    carries the 18 typed ledger columns (report_date as a date); a
    quarantined one carries the line exactly as stored and the reason.  The
    text is split and checked in a single pass, so a job writes both
    outcomes with one write partitioned by ``status`` instead of parsing the
    lines once per outcome.
    """
    classified = _classified(lines, file_col, line_col, line_no_col)
    ok = F.col("reason").isNull()
    extra = [F.col(k) for k in keys if k not in (file_col, line_no_col)]
    return classified.select(
        *extra, F.col(file_col).alias("source_file"), F.col(line_no_col).alias("line_no"),
        F.when(ok, F.lit(ACCEPTED)).otherwise(F.lit(QUARANTINED)).alias("status"),
        *[F.when(ok, F.col(f"_typed.{name}")).alias(name) for name in LEDGER_FIELDS],
        F.when(~ok, F.col(line_col)).alias("line"), "reason")


def split_classified(classified: DataFrame, keys: tuple[str, ...] = ("line_id",)) -> tuple[DataFrame, DataFrame]:
    """(accepted typed rows, quarantined lines) of classified lines.

    ``keys`` name columns of the classified lines (``source_file`` and
    ``line_no`` included when wanted).  Accepted rows hold the keys and the
    ledger columns; quarantined ones the keys, file, line number, stored
    line and reason.
    """
    accepted = classified.filter(F.col("status") == ACCEPTED).select(*keys, *LEDGER_FIELDS)
    quarantined = classified.filter(F.col("status") == QUARANTINED).select(
        *[k for k in keys if k not in ("source_file", "line_no")], "source_file", "line_no", "line", "reason")
    return accepted, quarantined


def parse_ledger_lines(lines: DataFrame, keys: tuple[str, ...] = ("line_id",),
                       file_col: str = "source_file", line_col: str = "line",
                       line_no_col: str = "line_no") -> tuple[DataFrame, DataFrame]:
    """Split raw lines into (accepted typed rows, quarantined lines).

    The accepted rows hold ``keys`` and the 18 ledger columns with
    report_date as a date; the quarantine holds the keys, file, line
    number, the line exactly as stored and the reason.  Both come from
    :func:`classify_ledger_lines`; a job that needs both should write that
    once instead.
    """
    renamed = tuple({file_col: "source_file", line_no_col: "line_no"}.get(k, k) for k in keys)
    return split_classified(classify_ledger_lines(lines, keys, file_col, line_col, line_no_col), renamed)


INGEST_SQL_CTE = """
WITH t AS (
  SELECT *, CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS txt FROM ledger_lines),
h AS (SELECT source_file, txt AS header FROM t WHERE line_no = 1),
b AS (SELECT t.*, string_split(txt, ',') AS f FROM t LEFT JOIN h USING (source_file)
      WHERE txt <> '' AND NOT coalesce(txt = header, false)),
c AS (
  SELECT *, CASE
    WHEN len(f) < 9 THEN 'short'
    WHEN NOT regexp_full_match(f[2], '[0-9]{8}') OR try_strptime(f[2], '%Y%m%d') IS NULL THEN 'bad_date'
    WHEN NOT (regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL) THEN 'bad_number'
    WHEN """ + " OR ".join(
    f"NOT (coalesce(f[{i + 1}], '') = '' OR (regexp_full_match(f[{i + 1}], '-?[0-9]+') "
    f"AND TRY_CAST(f[{i + 1}] AS BIGINT) IS NOT NULL))" for i in range(2, 18)) + """ THEN 'bad_number'
  END AS reason FROM b)"""

INGEST_LEDGER_LINES_SQL = INGEST_SQL_CTE + """
SELECT line_id, CAST(f[1] AS BIGINT) AS user_id, CAST(strptime(f[2], '%Y%m%d') AS DATE) AS report_date, """ + ", ".join(
    f"CASE WHEN coalesce(f[{i + 1}], '') = '' THEN NULL ELSE CAST(f[{i + 1}] AS BIGINT) END AS {name}"
    for i, name in enumerate(LEDGER_FIELDS) if i >= 2) + """
FROM c WHERE reason IS NULL"""

QUARANTINE_LEDGER_LINES_SQL = INGEST_SQL_CTE + """
SELECT line_id, source_file, line_no, line, reason FROM c WHERE reason IS NOT NULL"""
