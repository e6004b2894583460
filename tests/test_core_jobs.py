"""The five core analyses on a small hand-built ledger with the 2014 parameters.

The ledger covers range ends, duplicate days, purchases that are only
credited yield, ties, a user without a profile and a null city.
"""

import datetime as dt

import pytest

from fundflow.operators import activity, cities, flows
from tests.helpers import ledger_rows, profile_rows

D = dt.date


def _r(user, day, tb=0, p=0, d=0, r=0):
    return {"user_id": user, "report_date": day, "tbalance": tb, "total_purchase_amt": p,
            "direct_purchase_amt": d, "total_redeem_amt": r}


EDGE_LEDGER = [
    _r(1, "20140301", tb=100), _r(2, "20140301", tb=201), _r(5, "20140301", tb=400),
    _r(6, "20140301", tb=50), _r(9, "20140301", tb=999),
    _r(1, "20140801", p=10, d=10), _r(1, "20140802", p=10, d=10), _r(1, "20140803", r=10),
    _r(1, "20140804", p=10, d=10), _r(1, "20140831", r=10),
    _r(2, "20140731", p=500, d=500), _r(2, "20140801", p=10, d=10), _r(2, "20140801", p=10, d=10),
    _r(2, "20140802", p=10, d=10), _r(2, "20140803", p=10, d=10), _r(2, "20140804", p=10, d=10),
    _r(2, "20140901", p=500, d=500),
    _r(3, "20140801", p=10), _r(3, "20140802", p=10), _r(3, "20140803", p=10), _r(3, "20140804", p=10),
    _r(3, "20140805", p=10),
    _r(4, "20140810", p=30, d=30, r=30), _r(5, "20140810"), _r(6, "20140810", p=7, d=7),
    _r(9, "20140810", p=1000, d=1000),
]
EDGE_PROFILE = [(1, 0, 10, "Leo"), (2, 0, 10, "Leo"), (3, 1, 10, "Leo"), (4, 1, 10, "Leo"),
                (5, 0, 20, "Leo"), (6, 0, None, "Leo"), (7, 1, 30, "Leo")]


@pytest.fixture(scope="module")
def ledger(spark):
    return ledger_rows(spark, EDGE_LEDGER)


@pytest.fixture(scope="module")
def profile(spark):
    return profile_rows(spark, EDGE_PROFILE)


def test_daily_fund_flow(ledger):
    rows = {r.report_date: (r.purchase, r.redeem) for r in flows.daily_totals(ledger).collect()}
    assert len(rows) == 10
    assert rows[D(2014, 8, 1)] == (40, 0)
    assert rows[D(2014, 8, 10)] == (1037, 30)


def test_active_user_count(ledger):
    assert activity.active_user_count(ledger, "2014-08-01", "2014-08-31", 5).first().active_users == 1


def test_active_user_count_never_rises_with_min_days(ledger):
    counts = [activity.active_user_count(ledger, "2014-08-01", "2014-08-31", m).first().active_users
              for m in range(1, 7)]
    assert counts == sorted(counts, reverse=True)


def test_active_user_count_empty_ledger_is_zero(spark):
    empty = ledger_rows(spark, [])
    assert activity.active_user_count(empty, "2014-08-01", "2014-08-31").first().active_users == 0


def test_city_avg_balance_order(ledger, profile):
    got = [tuple(r) for r in cities.city_avg_balance(ledger, profile, "2014-03-01").collect()]
    assert got == [(20, 400.0), (10, 150.5), (None, 50.0)]


def test_top_users_per_city(ledger, profile):
    got = {tuple(r) for r in cities.top_users_per_city(ledger, profile, "2014-08-01", "2014-08-31", 3).collect()}
    assert got == {(10, 4, 60), (10, 1, 50), (10, 2, 50), (20, 5, 0), (None, 6, 7)}


def test_city_flow_rank_agrees_with_top_users(ledger, profile):
    ranked = cities.city_flow_rank(ledger, profile, "2014-08-01", "2014-08-31").collect()
    top = {(r.city, r.user_id, r.total_flow) for r in ranked if r.position <= 3}
    assert top == {(10, 4, 60), (10, 1, 50), (10, 2, 50), (20, 5, 0), (None, 6, 7)}
    by_user = {r.user_id: r for r in ranked}
    # Users 1, 2 and 3 tie on 50 in city 10: one shared rank, distinct positions.
    assert {by_user[u].rank for u in (1, 2, 3)} == {2}
    assert sorted(by_user[u].position for u in (1, 2, 3)) == [2, 3, 4]
    assert by_user[4].city_users == 4


def test_duplicate_profile_counts_twice(spark, ledger):
    doubled = profile_rows(spark, EDGE_PROFILE + [(4, 1, 10, "Leo"), (4, 1, 99, "Leo")])
    got = {(r.city, r.user_id): r.total_flow
           for r in cities.city_user_flow_totals(ledger, doubled, "2014-08-01", "2014-08-31").collect()}
    assert got[(10, 4)] == 120
    assert got[(99, 4)] == 60


def test_invalid_dates_are_ignored(spark):
    # Made-up rows with malformed report dates.
    bad = ledger_rows(spark, [_r(1, "20140931", p=5), _r(1, "2014-03-01", p=5), _r(1, "2014083", p=5),
                              _r(1, None, p=5), _r(1, "", p=5), _r(1, "20140230", p=5),
                              _r(1, "２０１４０３０１", p=5), _r(1, "20140301", p=7)])
    rows = flows.daily_totals(bad).collect()
    assert [(r.report_date, r.purchase) for r in rows] == [(D(2014, 3, 1), 7)]


def test_null_amount_in_flow(spark, profile):
    rows = ledger_rows(spark, [{"user_id": 1, "report_date": "20140805", "total_purchase_amt": None,
                                "total_redeem_amt": 5},
                               _r(1, "20140806", p=3, r=4)])
    got = {tuple(r) for r in cities.top_users_per_city(rows, profile, "2014-08-01", "2014-08-31").collect()}
    assert got == {(10, 1, 7)}
    daily = {r.report_date: (r.purchase, r.redeem) for r in flows.daily_totals(rows).collect()}
    assert daily[D(2014, 8, 5)] == (0, 5)


def test_daily_totals_add_up_and_ignore_partitioning(spark, data_root):
    from fundflow.sources.tables import read_ledger
    ledger = read_ledger(spark, f"{data_root}/sf0.01")
    a = sorted(tuple(r) for r in flows.daily_totals(ledger).collect())
    b = sorted(tuple(r) for r in flows.daily_totals(ledger.repartition(3, "user_id")).collect())
    assert a == b
    from fundflow.operators.ledger import valid_rows
    from pyspark.sql import functions as F
    total = valid_rows(ledger).agg(F.sum(F.coalesce("total_purchase_amt", F.lit(0)))).first()[0]
    assert sum(r[1] for r in a) == total


def test_correlation_reports_four_rows_even_without_days(spark, data_root):
    from fundflow.operators import rates
    from fundflow.sources.tables import read_ledger, read_rates, read_yield
    d = f"{data_root}/sf0.01"
    out = rates.flow_rate_correlation(read_ledger(spark, d), read_yield(spark, d), read_rates(spark, d),
                                      "2030-01-01", "2030-12-31").collect()
    assert sorted((r.flow, r.driver, r.n, r.correlation) for r in out) == [
        ("purchase", "overnight_rate", 0, None), ("purchase", "seven_day_yield", 0, None),
        ("redeem", "overnight_rate", 0, None), ("redeem", "seven_day_yield", 0, None)]


def test_daily_new_users_counts_first_days(spark):
    # Made-up rows, one with an impossible date.
    rows = [
        _r(1, "20140230", p=5, d=5),            # invalid day: never a first day
        _r(1, "20140301", tb=10), _r(1, "20140301", tb=10), _r(1, "20140303", p=5, d=5),
        _r(2, "20140301", p=3), _r(2, "20140302", p=3),   # credited yield only: never buys
        _r(3, "20140303", p=9, d=9), _r(3, "20140303", p=9, d=9),
        _r(4, "20140302"),
    ]
    got = {r.report_date: (r.new_users, r.first_purchasers, r.total_users)
           for r in activity.daily_new_users(ledger_rows(spark, rows)).collect()}
    assert got == {D(2014, 3, 1): (2, 0, 2), D(2014, 3, 2): (1, 0, 3), D(2014, 3, 3): (1, 2, 4)}


def test_daily_fund_balance_uses_latest_rows(spark):
    from fundflow.operators import balances
    # Made-up deliveries: a correction, nulls, an identity break and a malformed date.
    rows = [
        {"user_id": 1, "report_date": "20140301", "tbalance": 100, "ybalance": 90, "total_purchase_amt": 12,
         "share_amt": 2, "total_redeem_amt": 2, "loaded_at": dt.datetime(2014, 3, 2, 6)},
        # a re-sent correction replaces the row above
        {"user_id": 1, "report_date": "20140301", "tbalance": 110, "ybalance": 90, "total_purchase_amt": 22,
         "share_amt": 2, "total_redeem_amt": 2, "loaded_at": dt.datetime(2014, 3, 3, 6)},
        {"user_id": 2, "report_date": "20140301", "tbalance": None, "ybalance": 5, "total_purchase_amt": None},
        # breaks the balance identity by 7
        {"user_id": 1, "report_date": "20140303", "tbalance": 117, "ybalance": 110},
        {"user_id": 3, "report_date": "2014-03-03", "tbalance": 1000},
    ]
    got = {r.report_date: r.asDict() for r in balances.daily_fund_balance(ledger_rows(spark, rows)).collect()}
    assert set(got) == {D(2014, 3, 1), D(2014, 3, 3)}
    first, second = got[D(2014, 3, 1)], got[D(2014, 3, 3)]
    assert (first["users"], first["fund_balance"], first["opening_balance"], first["purchase"],
            first["redeem"], first["yield_credited"], first["residual"], first["change"]) == (
        2, 110, 95, 22, 2, 2, -5, None)
    assert (second["users"], second["fund_balance"], second["residual"], second["change"]) == (1, 117, 7, 7)


def test_star_signs_normalise_case_space_and_full_width(spark):
    # Made-up profile rows spelling one sign several ways.
    profile = profile_rows(spark, [
        (1, 0, 10, "Leo"), (2, 0, 10, " leo "), (3, 1, 10, "ＬＥＯ"), (4, 1, 10, "leo　"),
        (5, 0, 10, None), (6, 0, 10, ""), (8, 1, 10, "   "), (7, 0, 10, "Virgo"), (7, 0, 20, "LEO"),
        (1, 0, 10, "leo"),
    ])
    got = {r.constellation: r.users for r in cities.constellation_user_counts(profile).collect()}
    assert got == {"leo": 5, "virgo": 1, None: 3}


def test_month_table_sets_bad_date_rows_aside(spark, scratch):
    from fundflow.operators import snapshot
    # Made-up rows: a null key, malformed and impossible dates, repeats.
    rows = [_r(1, "20140301"), _r(2, None), _r(3, "2014-03-01"), _r(3, "2014-03-01"),
            _r(4, "20140230"), _r(5, "2014030"), _r(6, "20140302"), _r(7, "")]
    snapshot.write_month_partitions(snapshot.dated_ledger(ledger_rows(spark, rows)), scratch)
    want = sorted([(2, None), (3, "2014-03-01"), (3, "2014-03-01"), (4, "20140230"), (5, "2014030"), (7, "")],
                  key=repr)
    assert sorted(((r.user_id, r.rejected_date) for r in snapshot.read_rejected(spark, scratch).collect()), key=repr) == want
    assert sorted(r.user_id for r in snapshot.read_table(spark, scratch, ["user_id"]).collect()) == [1, 6]


def test_rejected_rows_match_sql_on_odd_tables(spark, data_root, scratch):
    from fundflow.operators import snapshot
    from fundflow.plans import jobs
    from tests.oracle import compare, duck
    data = f"{data_root}/odd"
    sql = """SELECT * EXCLUDE (report_date), report_date AS rejected_date FROM balance_ledger
             WHERE NOT coalesce(regexp_full_match(report_date, '[0-9]{8}')
             AND try_strptime(report_date, '%Y%m%d') IS NOT NULL, false)"""
    jobs.ledger_partitioned_table(spark, data, scratch)
    assert not compare(snapshot.read_rejected(spark, f"{scratch}/table"), duck(data), sql)
