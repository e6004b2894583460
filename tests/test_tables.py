"""Persistent tables: latest-row upserts and month partitions."""

import datetime as dt
import os

from fundflow.functions.numbers import strict_long
from fundflow.operators import activity, cities, flows, snapshot
from fundflow.operators.ledger import latest_per_user_day, valid_rows
from fundflow.plans import jobs
from fundflow.sources.files import load_csv_by_header
from fundflow.sources.tables import read_ledger, read_profile
from tests.helpers import ledger_rows

T = dt.datetime


def _rows(spark):
    return ledger_rows(spark, [
        {"user_id": 1, "report_date": "20140801", "tbalance": 5, "loaded_at": T(2014, 8, 2, 6)},
        {"user_id": 1, "report_date": "20140801", "tbalance": 7, "loaded_at": T(2014, 8, 9, 6)},   # correction
        {"user_id": 1, "report_date": "20140801", "tbalance": 6, "loaded_at": T(2014, 8, 5, 6)},
        {"user_id": 2, "report_date": "20140901", "tbalance": 1, "loaded_at": T(2014, 9, 2, 6)},
        {"user_id": 2, "report_date": "20140901", "tbalance": 1, "loaded_at": T(2014, 9, 2, 6)},   # repeat
        {"user_id": 3, "report_date": "20140931", "tbalance": 9, "loaded_at": T(2014, 10, 2, 6)},  # bad date
    ])


def _table(spark, path):
    return sorted(tuple(r) for r in snapshot.read_latest(spark, path).collect())


def test_upsert_in_any_order_and_batches(spark, scratch):
    typed = snapshot.typed_ledger(_rows(spark))
    one = os.path.join(scratch, "one")
    snapshot.upsert_latest(spark, typed, one)
    expected = sorted(tuple(r) for r in latest_per_user_day(_rows(spark)).collect())
    assert _table(spark, one) == expected
    assert [r[2] for r in expected] == [7, 1]

    split = os.path.join(scratch, "split")
    later = typed.filter("loaded_at > timestamp'2014-08-06 00:00:00'")
    earlier = typed.filter("loaded_at <= timestamp'2014-08-06 00:00:00'")
    snapshot.upsert_latest(spark, later, split)
    snapshot.upsert_latest(spark, earlier, split)
    snapshot.upsert_latest(spark, later, split)        # replayed batch
    assert _table(spark, split) == expected


def test_rerun_changes_nothing(spark, scratch):
    path = os.path.join(scratch, "t")
    typed = snapshot.typed_ledger(_rows(spark))
    snapshot.upsert_latest(spark, typed, path)
    first = _table(spark, path)
    snapshot.upsert_latest(spark, typed, path)
    assert _table(spark, path) == first


def test_a_merge_stopped_half_way_loses_nothing(spark, scratch):
    path = os.path.join(scratch, "t")
    typed = snapshot.typed_ledger(_rows(spark))
    earlier = typed.filter("loaded_at <= timestamp'2014-08-06 00:00:00'")
    snapshot.upsert_latest(spark, earlier, path)
    before = _table(spark, path)
    # The stop leaves unfinished files and only the first of two days in place.
    os.makedirs(os.path.join(path, "version=2", ".spark-staging-0", "report_date=2014-09-01"))
    assert _table(spark, path) == before
    snapshot.upsert_latest(spark, typed.filter("report_date = date'2014-08-01'"), path)
    assert [r[2] for r in _table(spark, path)] == [7]
    snapshot.upsert_latest(spark, typed, path)
    assert _table(spark, path) == sorted(tuple(r) for r in latest_per_user_day(_rows(spark)).collect())


def test_a_merge_reads_only_the_days_it_touches(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "t")
    typed = snapshot.typed_ledger(_rows(spark))
    snapshot.upsert_latest(spark, typed, path)
    read, folders = snapshot._read_days, []
    monkeypatch.setattr(snapshot, "_read_days", lambda s, t, days, schema: folders.extend(days) or read(s, t, days, schema))
    snapshot.upsert_latest(spark, typed.filter("report_date = date'2014-09-01'"), path)
    assert [os.path.basename(f) for f in folders] == ["report_date=2014-09-01"]


def test_raw_and_typed_updates_merge_alike(spark, scratch, monkeypatch):
    updates = ledger_rows(spark, [
        {"user_id": 1, "report_date": "20140801", "tbalance": 8, "loaded_at": T(2014, 8, 10, 6)},
        {"user_id": 1, "report_date": "20140801", "tbalance": 8, "loaded_at": T(2014, 8, 10, 6)},
        {"user_id": 4, "report_date": "20141001"},
        {"user_id": None, "report_date": "20140901", "tbalance": 3},
        {"user_id": 2, "report_date": "2014-09-01", "tbalance": 3}, {"user_id": 2, "report_date": None, "tbalance": 3},
    ])
    read, folders, tables = snapshot._read_days, [], []
    for name, rows in (("typed", snapshot.typed_ledger(updates)), ("raw", updates)):
        path = os.path.join(scratch, name)
        snapshot.upsert_latest(spark, snapshot.typed_ledger(_rows(spark)), path)
        with monkeypatch.context() as m:
            m.setattr(snapshot, "_read_days", lambda s, t, days, schema: folders.extend(days) or read(s, t, days, schema))
            snapshot.upsert_latest(spark, rows, path)
        tables.append(_table(spark, path))
    assert tables[0] == tables[1] and [r[:3] for r in tables[0]] == [
        (1, dt.date(2014, 8, 1), 8), (2, dt.date(2014, 9, 1), 1), (4, dt.date(2014, 10, 1), 0)]
    assert [os.path.basename(f) for f in folders] == ["report_date=2014-08-01"] * 2


def test_a_user_with_most_of_a_month_is_spread_over_files(spark, scratch):
    rows = spark.range(200_000).selectExpr(
        "1L AS user_id", "date'2014-08-01' AS report_date", "xxhash64(id) AS tbalance", "date'2014-08-01' AS report_month")
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k", "spark.sql.shuffle.partitions": "8"}
    old = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        snapshot.write_month_partitions(rows, scratch)
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
    sizes = [r["count"] for r in spark.read.parquet(scratch).groupBy("_metadata.file_path").count().collect()]
    assert len(sizes) >= 4 and max(sizes) < 100_000


def test_month_partitions_replace_only_touched_months(spark, scratch):
    path = os.path.join(scratch, "months")
    typed = snapshot.typed_ledger(_rows(spark))
    snapshot.write_month_partitions(typed, path)
    assert {"report_month=2014-08-01", "report_month=2014-09-01"} <= set(os.listdir(path))
    snapshot.write_month_partitions(typed.filter("report_month = date'2014-09-01'"), path)
    months = snapshot.read_table(spark, path, ["report_month"]).groupBy("report_month").count().collect()
    assert {(r.report_month, r["count"]) for r in months} == {(dt.date(2014, 8, 1), 3), (dt.date(2014, 9, 1), 2)}


def test_analyses_agree_on_raw_typed_and_csv_ledgers(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    raw, profile = read_ledger(spark, data_dir), read_profile(spark, data_dir)
    table = jobs.ledger_partitioned_table(spark, data_dir)
    raw.write.option("header", True).csv(f"{scratch}/csv")
    text = load_csv_by_header(spark, f"{scratch}/csv")
    for analysis in (
        flows.daily_totals,
        lambda ledger: activity.active_user_count(ledger, "2014-08-01", "2014-08-31", 5),
        lambda ledger: cities.city_avg_balance(ledger, profile, on="2014-03-01"),
    ):
        expected = sorted(analysis(raw).collect(), key=str)
        assert expected and sorted(analysis(table).collect(), key=str) == expected
        assert sorted(analysis(text).collect(), key=str) == expected


def test_date_ranges_pick_month_partitions(spark, data_root):
    table = jobs.ledger_partitioned_table(spark, f"{data_root}/sf0.001")
    plan = valid_rows(table, "2014-08-01", "2014-08-31")._jdf.queryExecution().executedPlan().toString()
    assert "report_month" in plan.split("PartitionFilters:")[1].split("PushedFilters")[0]


def test_tables_from_an_empty_ledger_have_no_rows(spark, data_root, scratch):
    read_ledger(spark, f"{data_root}/sf0.001").limit(0).write.parquet(f"{scratch}/balance_ledger.parquet")
    for job in (jobs.ledger_partitioned_table, jobs.ledger_latest_snapshot, jobs.user_monthly_summary):
        assert job(spark, scratch).count() == 0


def test_integers_end_with_their_digits(spark):
    # Made-up fields with line ends inside.
    row = spark.createDataFrame([("12", "12\r", "12\n", "-7")], "a string, b string, c string, d string")
    assert tuple(row.select(*[strict_long(c) for c in row.columns]).first()) == (12, None, None, -7)
