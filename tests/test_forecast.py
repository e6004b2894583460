"""Forecast parity with the original job's fitted lines, gaps, and multi-feature fits."""

import datetime as dt

import numpy as np
import pytest

from fundflow.operators import flows
from tests.helpers import ledger_rows

D = dt.date


def _series(spark, values):
    rows = [{"user_id": 1, "report_date": d.strftime("%Y%m%d"), "total_purchase_amt": p, "total_redeem_amt": r}
            for d, p, r in values]
    return flows.indexed_series(flows.daily_totals(ledger_rows(spark, rows)))


@pytest.fixture(scope="module")
def parity_series(spark):
    """427 days with the same least-squares sums (sum of y and of x*y) as the original training data."""
    days = [D(2013, 7, 1) + dt.timedelta(days=i) for i in range(427)]
    special = {D(2014, 3, 18): (50346517757, 0), D(2014, 3, 19): (42244565699, 0),
               D(2014, 4, 12): (0, 4895527838), D(2014, 4, 13): (0, 67822769732)}
    return _series(spark, [(d, *special.get(d, (0, 0))) for d in days])


def _forecast_map(df):
    return {r.report_date: (r.purchase, r.redeem) for r in df.collect()}


def test_rates_forecast_matches_numpy(spark, data_root):
    from fundflow.plans import forecasts, reports
    data = f"{data_root}/sf0.01"
    days = reports.daily_flow_with_yield(spark, data).orderBy("report_date").toPandas()
    days["day_index"] = np.arange(1, len(days) + 1)
    train = days[(days.report_date <= D(2014, 8, 31))].dropna(subset=["seven_day_yield", "overnight_rate"])
    x = np.column_stack([np.ones(len(train)), train.day_index, train.seven_day_yield, train.overnight_rate])
    got = _forecast_map(forecasts.flow_forecast_with_rates(spark, data))
    assert len(got) == 30
    last = days[days.report_date <= D(2014, 8, 31)].iloc[-1]
    rates = {r.rate_date: r for r in reports.rates_calendar_filled(spark, data).collect()}
    from fundflow.operators.rates import daily_yield
    from fundflow.sources.tables import read_yield
    yields = {r.yield_date: r.mfd_7daily_yield for r in daily_yield(read_yield(spark, data)).collect()}
    for k, t in enumerate(("purchase", "redeem")):
        beta, *_ = np.linalg.lstsq(x, train[t].astype(float).values, rcond=None)
        for h, values in got.items():
            idx = last.day_index + (h - last.report_date).days
            feats = [1.0, idx, yields.get(h), rates[h].interest_o_n if h in rates else None]
            if None in feats:
                assert values[k] is None
            else:
                assert abs(values[k] - np.dot(feats, beta)) <= 0.5 + 1e-6


def _round_half_away(x):
    return int(np.sign(x) * np.floor(abs(x) + 0.5))


def test_variant_scores_match_brute_force(spark, data_root):
    from fundflow.operators.flows import DAILY_FUND_FLOW_SQL
    from fundflow.plans import forecasts
    from tests.oracle import duck
    data = f"{data_root}/sf0.01"
    got = {(r.variant, r.target): r for r in forecasts.forecast_variant_scores(spark, data).collect()}
    days = duck(data).sql(DAILY_FUND_FLOW_SQL + " ORDER BY report_date").df()
    days["report_date"] = [d.date() if hasattr(d, "date") else d for d in days.report_date]
    days["day_index"] = np.arange(1, len(days) + 1)
    cutoff = D(2014, 7, 31)
    train = days[days.report_date <= cutoff]
    held = days[(days.report_date > cutoff) & (days.report_date <= D(2014, 8, 31))]
    last = train.iloc[-1]

    def design(frame, weekday):
        cols = [np.ones(len(frame)), frame.day_index.astype(float)]
        if weekday:
            cols += [np.array([1.0 * (d.isoweekday() == w) for d in frame.report_date]) for w in range(2, 8)]
        return np.column_stack(cols)

    fits = {"line": (train, False), "recent": (train[train.report_date >= D(2014, 2, 1)], False),
            "weekday": (train, True)}
    h = held.copy()
    h["day_index"] = [last.day_index + (d - last.report_date).days for d in h.report_date]
    for variant, (frame, weekday) in fits.items():
        for t in ("purchase", "redeem"):
            beta, *_ = np.linalg.lstsq(design(frame, weekday), frame[t].astype(float).values, rcond=None)
            fc = [_round_half_away(v) for v in design(h, weekday) @ beta]
            err = np.array(fc, dtype=float) - h[t].astype(float).values
            row = got[(variant, t)]
            assert row.days == len(h)
            assert row.mae == pytest.approx(np.abs(err).mean(), rel=1e-6)
            assert row.bias == pytest.approx(err.mean(), rel=1e-6, abs=1e-6)
    rates_fc = _forecast_map(forecasts.flow_forecast_with_rates(spark, data, "2014-07-31", "2014-08-01", 31))
    for k, t in enumerate(("purchase", "redeem")):
        errs = [abs(rates_fc[d][k] - a) for d, a in zip(held.report_date, held[t]) if rates_fc[d][k] is not None]
        assert got[("rates", t)].days == len(errs)
        assert got[("rates", t)].mae == pytest.approx(sum(errs) / len(errs), rel=1e-9)
