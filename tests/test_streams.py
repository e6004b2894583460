"""Streams over small made-up arrivals: results, lateness, restarts and replays."""

import datetime as dt
import os

from pyspark.sql import functions as F

from fundflow.operators import activity, snapshot
from fundflow.operators.ledger import latest_per_user_day
from fundflow.streaming import ledger_streams
from tests.helpers import ledger_rows

T = dt.datetime
D = dt.date


def _arrive(spark, folder, name, rows):
    ledger_rows(spark, rows).coalesce(1).write.parquet(os.path.join(folder, name))


def _r(user, day, loaded, p=0, d=0, r=0, tb=0):
    return {"user_id": user, "report_date": day, "loaded_at": loaded, "total_purchase_amt": p,
            "direct_purchase_amt": d, "total_redeem_amt": r, "tbalance": tb}


FIRST = [_r(1, "20140801", T(2014, 8, 2, 6), p=10, d=10, tb=10),
         _r(2, "20140801", T(2014, 8, 2, 7), r=5, tb=3),
         _r(2, "20140802", T(2014, 8, 3, 7), p=4, d=4, tb=7),
         _r(9, "2014-08-02", T(2014, 8, 3, 7), p=100)]                       # bad date: ignored
SECOND = [_r(1, "20140801", T(2014, 8, 4, 23), p=1, d=1, tb=11),             # last on-time moment day
          _r(1, "20140801", T(2014, 8, 5, 0), p=50, d=50, tb=61),            # late: counted as dropped
          _r(3, "20140805", T(2014, 8, 6, 1), p=2, d=2, tb=2)]
THIRD = [_r(3, "20140806", T(2014, 8, 7, 1), r=1, tb=1),
         _r(3, "20140809", T(2014, 8, 10, 1), p=3, d=3, tb=4)]


def test_daily_flow_stream_with_restart(spark, scratch):
    src, sink, cp = (os.path.join(scratch, x) for x in ("src", "sink", "cp"))
    _arrive(spark, src, "a", FIRST)
    _arrive(spark, src, "b", SECOND)
    glob = os.path.join(src, "*", "*.parquet")
    ledger_streams.stream_daily_fund_flow(spark, glob, sink, cp)
    _arrive(spark, src, "c", THIRD)
    out = ledger_streams.stream_daily_fund_flow(spark, glob, sink, cp)       # restart: only c is new
    got = {r.report_date: (r.purchase, r.redeem, r.dropped_late) for r in out.collect()}
    assert got == {D(2014, 8, 1): (11, 5, 1), D(2014, 8, 2): (4, 0, 0), D(2014, 8, 5): (2, 0, 0),
                   D(2014, 8, 6): (0, 1, 0), D(2014, 8, 9): (3, 0, 0)}


def test_passed_days_are_final_and_still_count_late_rows(spark, scratch):
    src, sink, cp = (os.path.join(scratch, x) for x in ("src", "sink", "cp"))
    _arrive(spark, src, "a", FIRST)
    _arrive(spark, src, "b", SECOND)
    glob = os.path.join(src, "*", "*.parquet")
    ledger_streams.stream_daily_fund_flow(spark, glob, sink, cp)
    final = spark.read.parquet(f"{sink}/final")
    assert [(r.report_date, r.purchase, r.redeem) for r in final.collect()] == [
        (D(2014, 8, 1), 11, 5), (D(2014, 8, 2), 4, 0)]
    _arrive(spark, src, "c", [_r(1, "20140801", T(2014, 8, 7), p=9, d=9)])
    out = ledger_streams.stream_daily_fund_flow(spark, glob, sink, cp)
    first = out.filter("report_date = date'2014-08-01'").first()
    assert (first.purchase, first.redeem, first.dropped_late) == (11, 5, 2)
    assert spark.read.parquet(f"{sink}/final").filter("report_date = date'2014-08-01'").count() == 1


def test_streams_resume_after_a_stop(spark, scratch):
    batches = (("a", FIRST), ("b", SECOND), ("c", THIRD))
    for job in (ledger_streams.stream_weekly_active_users, ledger_streams.stream_user_sessions,
                ledger_streams.ledger_incremental_merge):
        results = []
        for stops in (True, False):
            src, sink, cp = (os.path.join(scratch, job.__name__, str(stops), x) for x in ("src", "sink", "cp"))
            for name, rows in batches:
                _arrive(spark, src, name, rows)
                if stops or name == "c":
                    out = job(spark, os.path.join(src, "*", "*.parquet"), sink, cp)
            results.append(sorted(tuple(r) for r in out.collect()))
        assert results[0] == results[1] and results[0]


def test_streams_of_an_empty_ledger_have_no_rows(spark, scratch):
    _arrive(spark, scratch, "src", [])
    for job in (ledger_streams.stream_daily_fund_flow, ledger_streams.stream_weekly_active_users,
                ledger_streams.stream_user_sessions, ledger_streams.ledger_incremental_merge):
        root = os.path.join(scratch, job.__name__)
        assert job(spark, f"{scratch}/src", f"{root}/sink", f"{root}/cp").count() == 0


def test_incremental_merge_equals_snapshot(spark, scratch):
    src, table, cp = (os.path.join(scratch, x) for x in ("src", "table", "cp"))
    for name, rows in (("a", FIRST), ("b", SECOND), ("c", THIRD)):
        _arrive(spark, src, name, rows)
    glob = os.path.join(src, "*", "*.parquet")
    out = ledger_streams.ledger_incremental_merge(spark, glob, table, cp)
    expected = sorted(tuple(r) for r in latest_per_user_day(ledger_rows(spark, FIRST + SECOND + THIRD)).collect())
    assert sorted(tuple(r) for r in out.collect()) == expected
    # Replaying every batch into the same table changes nothing.
    snapshot.upsert_latest(spark, snapshot.typed_ledger(ledger_rows(spark, FIRST)), table)
    again = snapshot.read_latest(spark, table)
    assert sorted(tuple(r) for r in again.collect()) == expected


def test_weekly_active_users_stream(spark, scratch):
    src, sink, cp = (os.path.join(scratch, x) for x in ("src", "sink", "cp"))
    rows = FIRST + SECOND + THIRD + [_r(4, "20140804", T(2014, 8, 14, 0), d=1)]   # window ends 08-10: too late
    _arrive(spark, src, "a", rows)
    out = ledger_streams.stream_weekly_active_users(spark, os.path.join(src, "*", "*.parquet"), sink, cp)
    got = {r.window_start: (r.window_end, r.active_users) for r in out.collect()}
    # Windows run Monday to Sunday from 2013-07-01; 2014-08-04 starts one.
    assert got == {D(2014, 7, 28): (D(2014, 8, 3), 2), D(2014, 8, 4): (D(2014, 8, 10), 1)}


def test_sessions_stream_matches_batch_sessions(spark, scratch):
    src, sink, cp = (os.path.join(scratch, x) for x in ("src", "sink", "cp"))
    _arrive(spark, src, "a", FIRST + SECOND)
    _arrive(spark, src, "b", THIRD)
    out = ledger_streams.stream_user_sessions(spark, os.path.join(src, "*", "*.parquet"), sink, cp)
    got = sorted(tuple(r) for r in out.collect())
    on_time = [r for r in FIRST + SECOND + THIRD if r["loaded_at"] != T(2014, 8, 5, 0)]
    batch = sorted(tuple(r) for r in activity.activity_sessions(ledger_rows(spark, on_time), 2).collect())
    assert got == batch
    assert (3, D(2014, 8, 5), D(2014, 8, 6), 2, 3) in got


def test_sessions_stream_reads_only_the_columns_it_needs(spark, scratch):
    src, sink, cp = (os.path.join(scratch, x) for x in ("src", "sink", "cp"))
    day = T(2014, 8, 4)
    rows = [_r(1, "20140801", day, p=5, d=5), _r(1, "20140801", day, p=5, d=5),      # repeated: counts twice
            _r(1, "20140803", day, p=None, d=None, r=2), _r(1, "20140802", day, p=7, d=None, r=None),
            _r(None, "20140801", day, p=1, d=1), _r(1, None, day, p=9, d=9), _r(1, "20140230", day, p=9, d=9)]
    # Made up for the test: a column whose text can't be read as the number that it should be.
    ledger_rows(spark, rows).withColumn("category1", F.lit("none")).write.parquet(src)
    out = ledger_streams.stream_user_sessions(spark, src, sink, cp)
    assert {tuple(r) for r in out.collect()} == {
        (1, D(2014, 8, 1), D(2014, 8, 3), 2, 12), (None, D(2014, 8, 1), D(2014, 8, 1), 1, 1)}


def test_file_ingest_stream_processes_each_file_once(spark, scratch):
    landing, sink, cp = (os.path.join(scratch, x) for x in ("landing", "sink", "cp"))
    os.makedirs(landing)
    header = "user_id,report_date,tBalance,yBalance,total_purchase_amt,direct_purchase_amt,x,y,total_redeem_amt"

    def land(name, body):
        with open(os.path.join(landing, name), "w") as fh:
            fh.write("\n".join([header, *body]) + "\n")

    land("f1.csv", ["1,20140801,1,1,1,1,0,0,0", header, "2,20140801,1"])
    ledger_streams.stream_ingest_ledger_files(spark, landing, sink, cp)
    land("f2.csv", ["3,20140802,1,1,1,1,0,0,0", "", "4,20140231,1,1,1,1,0,0,0"])
    accepted, quarantined = ledger_streams.stream_ingest_ledger_files(spark, landing, sink, cp)
    assert sorted((r.source_file, r.line_no, r.user_id) for r in accepted.collect()) == [
        ("f1.csv", 2, 1), ("f2.csv", 2, 3)]
    assert sorted((r.source_file, r.line_no, r.reason) for r in quarantined.collect()) == [
        ("f1.csv", 4, "short"), ("f2.csv", 4, "bad_date")]


def test_file_ingest_takes_a_backlog_in_few_batches(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    # Made-up files; each has a header of its own, which is a line too short in any other file.
    for i in range(4):
        with open(os.path.join(landing, f"f{i:02d}.csv"), "w") as fh:
            fh.write(f"user_id,{i}\n{i},20140801,1,1,1,1,0,0,0\nuser_id,{i}\nuser_id,{i + 1}\n")
        os.utime(os.path.join(landing, f"f{i:02d}.csv"), (1_000_000_000 + i,) * 2)
    for name, sizes, batches in (("all", {}, 1), ("each", {"bytes_per_batch": 1}, 4)):
        sink = os.path.join(scratch, name)
        accepted, quarantined = ledger_streams.stream_ingest_ledger_files(spark, landing, sink, f"{sink}-checkpoint", **sizes)
        assert sorted((r.source_file, r.line_no, r.user_id) for r in accepted.collect()) == [(f"f{i:02d}.csv", 2, i) for i in range(4)]
        assert sorted((r.source_file, r.line_no, r.line) for r in quarantined.collect()) == [
            (f"f{i:02d}.csv", 4, f"user_id,{i + 1}") for i in range(4)]
        assert len([f for f in os.listdir(sink) if f.startswith("batch_id=")]) == batches


def test_file_ingest_keeps_carriage_returns(spark, scratch):
    landing, sink, cp = (os.path.join(scratch, x) for x in ("landing", "sink", "cp"))
    os.makedirs(landing)
    # Made-up lines with doubled and single carriage returns.
    with open(os.path.join(landing, "f.csv"), "w", newline="") as fh:
        fh.write("user_id,report_date\r\n1,20140801,1,1,1,1,0,0,0\r\r\n2,2014\r\n3,20140802,1,1,1,1,0,0,0\r\n")
    accepted, quarantined = ledger_streams.stream_ingest_ledger_files(spark, landing, sink, cp)
    assert [(r.line_no, r.user_id) for r in accepted.collect()] == [(4, 3)]
    assert sorted((r.line_no, r.line, r.reason) for r in quarantined.collect()) == [
        (2, "1,20140801,1,1,1,1,0,0,0\r\r", "bad_number"), (3, "2,2014\r", "short")]


def test_streams_without_any_arrival_are_empty(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.mkdir(landing)
    for name, job in [("lines", ledger_streams.stream_ingest_ledger_files), ("flow", ledger_streams.stream_daily_fund_flow),
                      ("weeks", ledger_streams.stream_weekly_active_users), ("sessions", ledger_streams.stream_user_sessions)]:
        result = job(spark, landing, os.path.join(scratch, name), os.path.join(scratch, f"{name}-checkpoint"))
        assert [df.count() for df in (result if isinstance(result, tuple) else (result,))] in ([0], [0, 0])
