"""Version history, released ledgers and trend phases on small made-up tables, against plain loops."""

import datetime as dt
import itertools
import math
import random
from collections import Counter

import numpy as np

from fundflow.operators import history, phases
from fundflow.operators.snapshot import typed_ledger
from tests.helpers import ledger_rows


def _deliveries(rng):
    return [{"user_id": rng.randrange(8), "report_date": f"2014010{rng.randrange(1, 4)}", "tbalance": rng.choice([1, 2, None]),
             "loaded_at": dt.datetime(2014, 2, rng.randrange(1, 20))} for _ in range(90)]


def test_history_is_the_same_whatever_the_batches(spark, scratch):
    rows = _deliveries(random.Random(4))
    days = {}
    for r in rows:
        days.setdefault((r["user_id"], r["report_date"]), set()).add((r["loaded_at"], r["tbalance"]))
    expected, unclear = [], Counter()
    for (user, day), told in days.items():
        if len({at for at, _ in told}) < len(told):
            unclear[user, day] = len(told)
            continue
        versions = []
        for at, amount in sorted(told):
            if not versions or versions[-1][1] != amount:
                versions.append((at, amount))
        ends = [at for at, _ in versions[1:]] + [None]
        expected += [(user, day, i + 1, at, end, amount) for i, ((at, amount), end) in enumerate(zip(versions, ends))]
    assert unclear and any(e[2] > 1 for e in expected)
    for name, batches in (("one", [rows]), ("many", [rows[60:], rows[:30], rows[30:60], rows[:30]])):
        path = f"{scratch}/{name}"
        for batch in batches:
            history.merge_history(spark, typed_ledger(ledger_rows(spark, batch)), path)
        found = history.read_history(spark, path)
        assert sorted(((r.user_id, f"{r.report_date:%Y%m%d}", r.version, r.valid_from, r.valid_to, r.tbalance) for r in found.collect()),
                      key=lambda r: r[:3]) == sorted(expected, key=lambda r: r[:3])
        assert Counter((r.user_id, f"{r.report_date:%Y%m%d}") for r in history.read_unclear(spark, path).collect()) == unclear
        at = dt.datetime(2014, 2, 10)
        assert history.as_known_at(found, str(at)).count() == sum(e[3] <= at and (e[4] is None or at < e[4]) for e in expected)


def test_history_of_no_rows_is_empty(spark, scratch):
    history.merge_history(spark, typed_ledger(ledger_rows(spark, [])), scratch + "/table")
    assert history.read_history(spark, scratch + "/table").count() == 0


def _settled(details, least):
    final, left = {}, dict(details)
    for kept in (3, 2, 1, 0):
        left = {u: d[:kept] + (None,) * (3 - kept) for u, d in left.items()}
        n = Counter(left.values())
        final.update({u: d for u, d in left.items() if n[d] >= least or kept == 0})
        left = {u: d for u, d in left.items() if u not in final}
    n = Counter(final.values())
    return {u: d for u, d in final.items() if n[d] >= least}


def _criterion(days, totals, borders):
    error = 0.0
    for a, b in zip(borders, borders[1:]):
        line = np.polyfit(days[a:b], totals[a:b], 1)
        error += float(((np.polyval(line, days[a:b]) - totals[a:b]) ** 2).sum())
    n = len(totals)
    return n * math.log(error / n) + 3 * (len(borders) - 1) * math.log(n)


def test_phases_have_the_smallest_criterion():
    rng = random.Random(1)
    for n in (3, 7, 12, 16):
        days = np.arange(1, n + 1)
        totals = np.array([rng.randrange(10) + (40 * i if i < n // 2 else 900 - 7 * i) for i in range(n)])
        splits = [[0, *inner, n] for k in range(n // 3) for inner in itertools.combinations(range(1, n), k)]
        splits = [s for s in splits if all(b - a >= 3 for a, b in zip(s, s[1:]))]
        found = phases.best_borders(phases._moments(days, totals), 3)
        assert found in splits
        assert _criterion(days, totals, found) <= min(_criterion(days, totals, s) for s in splits) + 1e-6


def test_phases_of_exact_lines(spark):
    start = dt.date(2014, 1, 1)
    rows = [(start + dt.timedelta(i), i + 1, 5 * i if i < 30 else 10**15 - 3 * i, 7) for i in range(70)]
    series = spark.createDataFrame(rows, "report_date date, day_index int, purchase long, redeem long")
    found = sorted(tuple(r) for r in phases.flow_phases(series).collect())
    end = rows[-1][0]
    assert found == [("purchase", 1, start, rows[29][0], 30, 5.0), ("purchase", 2, rows[30][0], end, 40, -3.0),
                     ("redeem", 1, start, end, 70, 0.0)]
    assert [(r.days, r.slope) for r in phases.flow_phases(series.limit(1)).collect()] == [(1, None)] * 2
    assert phases.flow_phases(series.limit(0)).count() == 0
