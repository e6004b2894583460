"""Holding times, average balances and gap breaks on small made-up ledgers, against plain loops."""

import datetime as dt
import random
import re
from collections import Counter, defaultdict, deque
from decimal import ROUND_FLOOR, Decimal

from pyspark.sql import functions as F

from fundflow.operators import flows, holdings
from fundflow.operators.balances import latest_with_clarity
from fundflow.sources.schema import YIELD_SCHEMA
from fundflow.sources.tables import read_ledger
from tests.helpers import ledger_rows

DAY = dt.timedelta(days=1)
UNKNOWN = dt.datetime(1900, 1, 1)


def _key(day):
    return day.strftime("%Y%m%d")


def test_money_leaves_in_the_order_it_came(spark):
    rng = random.Random(2)
    rows = [{"user_id": u, "report_date": _key(dt.date(2014, 1, 1) + rng.randrange(200) * DAY),
             "total_purchase_amt": rng.choice([0, 0, 5, 70, None, -3]), "total_redeem_amt": rng.choice([0, 0, 9, 40, None, -8])}
            for u in range(60) for _ in range(rng.randrange(1, 25))]
    days = defaultdict(lambda: [0, 0])
    for r in rows:
        for i, name in enumerate(["total_purchase_amt", "total_redeem_amt"]):
            days[r["user_id"], dt.datetime.strptime(r["report_date"], "%Y%m%d").date()][i] += max(r[name] or 0, 0)
    expected, held = Counter(), defaultdict(deque)
    for (user, day), (came, left) in sorted(days.items()):
        queue = held[user]
        if came:
            queue.append([day, came])
        while left and queue:
            taken = min(left, queue[0][1])
            expected[queue[0][0], day] += taken
            left, queue[0][1] = left - taken, queue[0][1] - taken
            if not queue[0][1]:
                queue.popleft()
        expected[None, day] += left
    for queue in held.values():
        for day, amount in queue:
            expected[day, None] += amount
    found = Counter()
    for r in holdings.holding_segments(ledger_rows(spark, rows)).collect():
        found[r.in_day, r.out_day] += r.amount
    assert found == +expected


def test_every_purchase_is_accounted_for(spark, data_root):
    ledger = read_ledger(spark, f"{data_root}/sf0.01").filter("coalesce(total_purchase_amt, 0) >= 0")
    months = {r.month: r.purchase for r in flows.monthly_totals(flows.daily_totals(ledger)).collect()}
    found = Counter()
    for r in holdings.money_holding_time(ledger).filter("purchase_month IS NOT NULL").collect():
        found[r.purchase_month] += r.amount
    assert found == +Counter(months)


def test_balances_hold_until_the_next_one(spark):
    at = dt.datetime(2014, 3, 1)
    ledger = ledger_rows(spark, [
        {"user_id": 1, "report_date": "20140130", "tbalance": 100},
        {"user_id": 1, "report_date": "20140302", "tbalance": 40},
        {"user_id": 1, "report_date": "20140201", "tbalance": None},                    # says nothing
        {"user_id": 2, "report_date": "20140301", "tbalance": 7, "loaded_at": at},
        {"user_id": 2, "report_date": "20140301", "tbalance": 8, "loaded_at": at},      # unclear which holds
        {"user_id": 3, "report_date": "20140303", "tbalance": None},
        {"user_id": 4, "report_date": "20140304", "tbalance": -5},
        {"user_id": 4, "report_date": "bad", "tbalance": 5},
    ])
    found = {(r.user_id, r.month.month): (r.days, r.avg_balance) for r in holdings.average_daily_balance(ledger).collect()}
    assert found == {(1, 1): (2, 100.0), (1, 2): (28, 100.0), (1, 3): (4, (100 + 3 * 40) / 4), (4, 3): (1, -5.0)}
    assert holdings.average_daily_balance(ledger.limit(0)).count() == 0


def test_gaps_are_rolled_forward_with_exact_yields(spark):
    first = dt.date(2014, 1, 1)
    rates = {first + i * DAY: r for i, r in enumerate([1.2345, 1.30004, 0.0, -0.5, 1.1, 1.0001, None, 1.2, 1.3, 1.4])}
    yields = spark.createDataFrame([(_key(d), r, r) for d, r in rates.items()] * 2, YIELD_SCHEMA)
    expected, rows = {}, []
    for user, balance in enumerate([0, 12_345, -77_777, 9_000_000_000_000_123, 10**17 + 3]):
        for start, gap, off in ((0, 4, 5), (1, 3, 0), (2, 3, -4), (4, 2, 9), (5, 2, 9), (7, 9, 99)):
            key, rolled = 100 * user + 10 * start, Decimal(balance)
            between = [rates.get(first + (start + k) * DAY) for k in range(1, gap + 1)]
            for rate in between:
                rolled += (rolled * Decimal(str(round(rate or 0, 4))) / 10_000).to_integral_value(ROUND_FLOOR)
            opening = int(rolled) + off
            rows += [{"user_id": key, "report_date": _key(first + start * DAY), "tbalance": balance},
                     {"user_id": key, "report_date": _key(first + (start + gap + 1) * DAY), "ybalance": opening}]
            if None not in between and abs(off) > gap:
                expected[key] = (gap, int(rolled), opening)
    ledger = ledger_rows(spark, rows)
    found = {r.user_id: (r.gap_days, r.expected, r.ybalance) for r in holdings.balance_gap_breaks(ledger.union(ledger), yields).collect()}
    assert expected and found == expected
    assert holdings.balance_gap_breaks(ledger, yields.limit(0)).count() == 0


def test_a_day_is_clear_if_all_rows_of_its_latest_delivery_agree(spark):
    early, late = dt.datetime(1969, 5, 1), dt.datetime(2014, 3, 2, 6)
    same = {"report_date": "20140301", "loaded_at": late, "tbalance": 7, "ybalance": None}
    ledger = ledger_rows(spark, [
        {"user_id": 1, **same}, {"user_id": 1, **same}, {"user_id": 1, **same, "loaded_at": early, "tbalance": 9},
        {"user_id": 2, **same}, {"user_id": 2, **same, "category4": None},
        {"user_id": 3, **same}, {"user_id": 3, **same, "tbalance": -8}, {"user_id": 3, **same, "tbalance": 3},
        {"user_id": 4, **same, "loaded_at": early}, {"user_id": 4, **same, "loaded_at": UNKNOWN, "tbalance": 50},
        {"user_id": 5, **same, "loaded_at": UNKNOWN}, {"user_id": 5, **same, "loaded_at": UNKNOWN, "share_amt": 1},
        {"user_id": 6, **same, "loaded_at": UNKNOWN}, {"user_id": 6, **same, "loaded_at": UNKNOWN},
        {"user_id": None, **same}, {"user_id": 7, **same, "report_date": "20140230"},
    ]).withColumn("loaded_at", F.nullif("loaded_at", F.lit(str(UNKNOWN)).cast("timestamp_ntz")))
    found = {r.user_id: (r.tbalance, r.ybalance, r.clear) for r in latest_with_clarity(ledger).collect()}
    assert found == {1: (7, None, True), 2: (7, None, False), 3: (7, None, False), 4: (7, None, True),
                     5: (7, None, False), 6: (7, None, True)}


def test_finding_clear_days_shuffles_little_more_than_two_rows_each(spark):
    ledger = ledger_rows(spark, [{"user_id": user, "report_date": "20140301", "tbalance": user} for user in range(1000)])
    latest = latest_with_clarity(ledger)
    latest.collect()
    plan = spark._jvm.PythonSQLUtils.explainString(latest._jdf.queryExecution(), "formatted")
    size, rows = re.search(r"ShuffleQueryStage.*sizeInBytes=([\d.]+) KiB, rowCount=([\d.E+]+)", plan).groups()
    assert float(rows) == 1000
    assert float(size) * 1024 / 1000 < 2.5 * 8 * len(ledger.columns)
