"""Missing amounts are filled in exactly where the identities settle them; rows are made up for the test."""

import random
from collections import Counter

from fundflow.operators import quality
from fundflow.sources.schema import AMOUNT_FIELDS
from tests.helpers import ledger_rows


def _holds(row, left, terms):
    values = [row[left], *[row[c] for _, c in terms]]
    return None if None in values else values[0] == sum(s * row[c] for s, c in terms)


def _repaired(row):
    """Fill one amount at a time, in any order, until nothing changes."""
    row, filled = dict(row), 0
    delivered = dict(row)
    while True:
        if any(_holds(row, left, terms) is False for _, left, terms in quality.IDENTITIES):
            return delivered, 0
        for _, left, terms in random.sample(quality.IDENTITIES, 5):
            signed = [(-1, left), *terms]
            missing = [(s, c) for s, c in signed if row[c] is None]
            if len(missing) == 1:
                (sign, name), filled = missing[0], filled + 1
                row[name] = -sign * sum(s * row[c] for s, c in signed if c != name)
                break
        else:
            return row, filled


def test_repair_equals_filling_one_amount_at_a_time(spark):
    rng = random.Random(8)
    rows = []
    for i in range(400):
        r = {c: rng.randrange(100) for c in AMOUNT_FIELDS}
        r["transfer_amt"] = r["tftobal_amt"] + r["tftocard_amt"]
        r["total_redeem_amt"] = r["consume_amt"] + r["transfer_amt"]
        r["direct_purchase_amt"] = r["purchase_bal_amt"] + r["purchase_bank_amt"]
        r["total_purchase_amt"] = r["direct_purchase_amt"] + r["share_amt"]
        r["tbalance"] = r["ybalance"] + r["total_purchase_amt"] - r["total_redeem_amt"]
        if i % 5 == 0:
            r[rng.choice(AMOUNT_FIELDS[:12])] += 1
        for name in rng.sample(AMOUNT_FIELDS, rng.randrange(6)):
            r[name] = None
        rows.append({"user_id": i, "report_date": "bad" if i % 7 == 0 else "20140801", **r})
    once = quality.repair_amounts(ledger_rows(spark, rows + rows[:3]))
    found = Counter(tuple(r[c] for c in ["user_id", *AMOUNT_FIELDS, "filled"]) for r in once.collect())
    expected = Counter()
    for r in rows + rows[:3]:
        fixed, filled = _repaired({c: r[c] for c in AMOUNT_FIELDS})
        expected[(r["user_id"], *[fixed[c] for c in AMOUNT_FIELDS], filled)] += 1
    assert found == expected and sum(r.filled for r in once.collect()) > 100
    assert quality.repair_amounts(once.drop("filled")).filter("filled > 0").count() == 0
