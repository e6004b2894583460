"""The Spark line parser against a plain-Python reading of the same rules, on random lines."""

import datetime as dt
import random
import re

from fundflow.sources.lines import parse_ledger_lines
from fundflow.sources.schema import LEDGER_FIELDS, LINES_SCHEMA

HEADER = ",".join(LEDGER_FIELDS)
INT = re.compile(r"-?[0-9]+")

# Made-up field values, including the junk forms raw files carry.
NUMBERS = ["0", "7", "-4", "120", "007", "", "abc", "12.5", " 120 ", "1e3", "NaN", "+5", "-",
           "99999999999999999999", "9223372036854775807", "-9223372036854775808", "٣٤"]
DATES = ["20140801", "20140229", "20160229", "20140931", "20140230", "2014-08-01", "2014083", "", "abcdefgh",
         "00000000", "20141301"]


def _int(text):
    if text is None or not INT.fullmatch(text):
        return None
    value = int(text)
    return value if -2**63 <= value < 2**63 else None


def _date(text):
    if text is None or not re.fullmatch(r"[0-9]{8}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y%m%d").date()
    except ValueError:
        return None


def expected(line):
    """(reason, values) for one non-header, non-empty line, by the documented rules."""
    text = line[:-1] if line.endswith("\r") else line
    fields = text.split(",")
    if len(fields) < 9:
        return "short", None
    if _date(fields[1]) is None:
        return "bad_date", None
    rest = [fields[i] if i < len(fields) else None for i in range(2, 18)]
    if _int(fields[0]) is None or any(f not in (None, "") and _int(f) is None for f in rest):
        return "bad_number", None
    return None, (_int(fields[0]), _date(fields[1]), *[None if f in (None, "") else _int(f) for f in rest])


def test_parser_matches_rules(spark):
    rng = random.Random(11)
    lines = [HEADER]
    for _ in range(3000):
        n = rng.choice([2, 5, 8, 9, 9, 12, 18, 18, 18, 20])
        fields = [rng.choice(NUMBERS[:4] * 4 + NUMBERS), rng.choice(DATES[:1] * 6 + DATES)]
        fields += [rng.choice(NUMBERS[:6] * 6 + NUMBERS) for _ in range(n - 2)]
        line = ",".join(fields[:n])
        if rng.random() < 0.1:
            line += "\r"
        lines.append(line)
    rows = [(i + 1, "r.csv", i + 1, text) for i, text in enumerate(lines)]
    accepted, quarantined = parse_ledger_lines(spark.createDataFrame(rows, LINES_SCHEMA))
    got_acc = {r.line_id: tuple(r)[1:] for r in accepted.collect()}
    got_q = {r.line_id: r.reason for r in quarantined.collect()}
    for line_id, _, _, text in rows[1:]:
        stripped = text[:-1] if text.endswith("\r") else text
        if stripped in ("", HEADER):
            assert line_id not in got_acc and line_id not in got_q
            continue
        reason, values = expected(text)
        if reason is None:
            assert got_acc.get(line_id) == values, text
        else:
            assert got_q.get(line_id) == reason, text
