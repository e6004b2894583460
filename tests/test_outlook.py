"""Redemption scores, the cash reserve and the search for a training window."""

import random

import pytest

from fundflow.operators import outlook
from fundflow.sources.tables import read_ledger
from tests.helpers import ledger_rows


def _brier(rows, score):
    return sum((score(r) - r.redeemed) ** 2 for r in rows) / len(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_scores_beat_the_habit_of_the_month_before(spark, data_root, folder):
    ledger = read_ledger(spark, f"{data_root}/{folder}")
    rows = outlook.redemption_scores(ledger, "2014-08-01").collect()
    months = outlook._user_months(ledger).filter("redeemed > 0")
    june, july = ({r.user_id for r in months.filter(f"month = date'2014-0{m}-01'").collect()} for m in (6, 7))
    earlier = {r.user_id for r in outlook._user_months(ledger).filter("month < date'2014-07-01'").select("user_id").distinct().collect()}
    again, fresh = len(earlier & june & july) / len(earlier & june), len((earlier - june) & july) / len(earlier - june)
    assert all(0 <= r.score <= 1 for r in rows)
    assert _brier(rows, lambda r: r.score) < _brier(rows, lambda r: again if r.user_id in july else fresh)


def test_later_rows_change_no_score(spark, data_root):
    ledger = read_ledger(spark, f"{data_root}/sf0.01")
    cut = outlook.redemption_scores(ledger.filter("report_date < '20140801'"), "2014-08-01").collect()
    full = {r.user_id: r.score for r in outlook.redemption_scores(ledger, "2014-08-01").collect()}
    assert {r.user_id for r in cut} == set(full) and not any(r.redeemed for r in cut)
    assert all(abs(r.score - full[r.user_id]) < 1e-6 for r in cut)


def test_scores_without_anything_to_learn_from(spark):
    ledger = ledger_rows(spark, [{"user_id": 1, "report_date": "20140731"}, {"user_id": 2, "report_date": "20140801", "total_redeem_amt": 5}])
    assert [tuple(r) for r in outlook.redemption_scores(ledger, "2014-08-01").collect()] == [(1, 0.5, False)]
    assert outlook.redemption_scores(ledger.limit(0), "2014-08-01").count() == 0


def test_reserve_covers_the_stated_share_of_paths(spark):
    # Up to three days from four: every path can be listed.
    nets = [5, -2, 0, 9]
    daily = spark.createDataFrame([(f"2014-01-0{i + 1}", 10, 10 + n) for i, n in enumerate(nets)] + [("2015-01-01", 0, 10**9)],
                                  "report_date string, purchase long, redeem long").selectExpr("date(report_date) report_date", "purchase", "redeem")
    needs = [max(0, a, a + b, a + b + c) for a in nets for b in nets for c in nets]
    found = outlook.cash_reserve(daily, "2014-01-01", "2014-12-31", days=3, levels=(50, 80, 95), paths=1_250_000).collect()
    for r in found:
        level = r.level_percent / 100
        assert sum(n <= r.reserve for n in needs) / 64 >= level - 0.003
        assert sum(n < r.reserve for n in needs) / 64 <= level + 0.003
        assert r.history_days == 4
    assert len(found) == 3 and found == outlook.cash_reserve(daily, "2014-01-01", "2014-12-31", days=3, levels=(50, 80, 95)).collect()
    assert outlook.cash_reserve(daily, "2013-01-01", "2013-12-31").count() == 0
