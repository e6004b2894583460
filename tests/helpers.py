"""Small ledgers built inside tests."""

from __future__ import annotations

import datetime as dt

from fundflow.sources.schema import AMOUNT_FIELDS, LEDGER_SCHEMA, PROFILE_SCHEMA


def ledger_rows(spark, rows):
    """Build a ledger from dicts; omitted amounts are 0 and loaded_at is the next morning."""
    out = []
    for r in rows:
        key = r.get("report_date")
        loaded = r.get("loaded_at")
        if loaded is None:
            try:
                loaded = dt.datetime.strptime(key, "%Y%m%d") + dt.timedelta(days=1, hours=6)
            except (TypeError, ValueError):
                loaded = dt.datetime(2014, 9, 1)
        out.append((r.get("user_id"), key, *[r.get(c, 0) for c in AMOUNT_FIELDS], loaded))
    return spark.createDataFrame(out, LEDGER_SCHEMA)


def profile_rows(spark, rows):
    return spark.createDataFrame([(u, s, c, k) for u, s, c, k in rows], PROFILE_SCHEMA)
