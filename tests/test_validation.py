"""The validity report on made-up ledger rows."""

from fundflow.operators import quality
from tests.helpers import ledger_rows


def test_repeats_are_rows_equal_in_every_column(spark):
    rows = [{"user_id": 1, "report_date": "20140301", "tbalance": 5, "ybalance": None},
            {"user_id": 1, "report_date": "20140301", "tbalance": None, "ybalance": 5},
            {"user_id": 1, "report_date": "20140301", "tbalance": 5, "ybalance": None},
            {"user_id": 2, "report_date": "2014031", "share_amt": -1}, {"user_id": 2, "report_date": None, "tbalance": -1}]
    summary = quality.validation_summary(ledger_rows(spark, rows))
    assert {r.rule: (r.violations, r.total_rows) for r in summary.collect()} == {
        "bad_date": (2, 5), "null_amount": (3, 5), "negative_amount": (1, 5), "exact_repeat": (1, 5), "late": (0, 5)}
    # Tasks hold hashes of the rows, not the rows.
    plan = summary._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate [" in line and "category4" in line]
