"""Approximate answers against exact brute force, and distributed positions against windows."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fundflow.operators import activity, approx, balances, cities, segments
from fundflow.operators.ranking import competition_rank, positions_within_groups
from fundflow.sources.tables import read_ledger, read_profile
from tests.helpers import ledger_rows


@pytest.fixture(scope="module")
def ledger(spark, data_root):
    return read_ledger(spark, f"{data_root}/sf0.1")


def test_approx_daily_active_users_within_bounds(ledger):
    exact = {r.report_date: r.active_users for r in activity.daily_active_users(ledger).collect()}
    est = {r.report_date: r.active_users_approx for r in approx.approx_daily_active_users(ledger).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        if n < 100:
            assert est[day] == n
        else:
            assert abs(est[day] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_tolerance(spark, data_root, ledger):
    profile = read_profile(spark, f"{data_root}/sf0.1")
    totals = cities.city_user_flow_totals(ledger, profile, "2014-08-01", "2014-08-31") \
        .filter(F.col("total_flow").isNotNull())
    values = {}
    for r in totals.collect():
        values.setdefault(r.city, []).append(r.total_flow)
    for r in approx.approx_city_flow_quantiles(ledger, profile, "2014-08-01", "2014-08-31").collect():
        vals = sorted(values[r.city])
        assert r.users == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(vals))
            slack = max(1, 0.01 * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert any(abs(k - target) <= slack for k in ranks)


def test_frequent_users_bounds(ledger):
    n = ledger.count()
    exact = {r.user_id: r["count"] for r in ledger.groupBy("user_id").count().collect()}
    got = {r.user_id: r.rows_estimate for r in approx.frequent_users(ledger.repartition(7), 0.01).collect()}
    for user, c in exact.items():
        if c > 0.01 * n:
            assert user in got
        if c < 0.009 * n:
            assert user not in got
    for user, est in got.items():
        assert exact[user] <= est <= exact[user] + 0.001 * n
    # The candidates are counted exactly.
    assert got == {u: c for u, c in exact.items() if c > 0.01 * n}


def test_frequent_users_with_a_dominant_user(spark):
    # Made-up ids: user 1 holds a third of the rows, users 2 and 3 sit just
    # above and just below 1%, the rest are spread thin.
    ids = [1] * 3000 + [2] * 91 + [3] * 89 + [u for u in range(10, 5830)]
    random.Random(2).shuffle(ids)
    df = spark.createDataFrame([(u,) for u in ids], "user_id bigint").repartition(9)
    got = {r.user_id: r.rows_estimate for r in approx.frequent_users(df, 0.01).collect()}
    assert len(ids) == 9000
    assert got == {1: 3000, 2: 91}


def test_positions_match_window_numbering(spark):
    rng = random.Random(5)
    rows = [(rng.choice([1, 2, 3, None]), rng.choice([None, *range(20)]), i) for i in range(3000)]
    rows += [(2, 7, 10_000 + i) for i in range(2000)]        # one hot group with a long tie
    df = spark.createDataFrame(rows, "g int, v long, id long")
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = competition_rank(positions_within_groups(df, ["g"], order, partitions=6), ["g"], "v").drop("_part")
    w = Window.partitionBy("g").orderBy(*order)
    want = df.select("g", "v", "id", F.row_number().over(w).alias("position"),
                     F.rank().over(Window.partitionBy("g").orderBy(order[0])).alias("rank"))
    assert {r.id: tuple(r) for r in got.collect()} == {r.id: tuple(r) for r in want.collect()}


def test_segments_are_stable_and_complete(spark, data_root):
    small = read_ledger(spark, f"{data_root}/sf0.01")
    a = segments.segment_users(small, k=4).collect()
    b = segments.segment_users(small, k=4).collect()
    users = small.select("user_id").distinct().count()
    assert len(a) == users and len({r.user_id for r in a}) == users
    assert sorted(tuple(r) for r in a) == sorted(tuple(r) for r in b)
    assert {r.segment for r in a} <= set(range(4))
    # Held-out check: each user sits nearest the centroid of its own segment.
    x = np.array([[math.copysign(math.log1p(abs(float(getattr(r, c)))), float(getattr(r, c)))
                   for c in segments.SEGMENT_FEATURES] for r in a])
    x = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    seg = np.array([r.segment for r in a])
    centres = np.array([x[seg == s].mean(axis=0) for s in range(4)])
    nearest = np.argmin(((x[:, None, :] - centres[None]) ** 2).sum(axis=2), axis=1)
    assert (nearest == seg).mean() >= 0.97


def test_concentration_on_a_dominant_day_with_boundary_ties(spark):
    rng = np.random.default_rng(11)
    rows = []
    # 2014-03-01 holds almost every row; balances repeat so the top 1% ends inside a tie.
    for u in range(1, 2401):
        rows.append({"user_id": u, "report_date": "20140301", "tbalance": int(rng.integers(0, 60)) * 1000})
    for u in range(1, 6):
        rows.append({"user_id": u, "report_date": "20140302", "tbalance": u * 10})
    rows.append({"user_id": 9, "report_date": "20140303", "tbalance": None})
    got = {r.report_date: r for r in balances.balance_concentration(
        ledger_rows(spark, rows).repartition(5)).collect()}
    for day in ("20140301", "20140302"):
        values = sorted((r["tbalance"] for r in rows if r["report_date"] == day), reverse=True)
        k = -(-len(values) // 100)
        r = got[dt.date(int(day[:4]), int(day[4:6]), int(day[6:]))]
        assert (r.users, r.total_balance, r.top_users, r.top_balance) == (
            len(values), sum(values), k, sum(values[:k]))
    assert set(got) == {dt.date(2014, 3, 1), dt.date(2014, 3, 2)}
