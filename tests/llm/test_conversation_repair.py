"""Conversation repair against a search over all edits; all turns are made up for the test."""

import hashlib
import random
from collections import defaultdict
from functools import lru_cache

import pytest

from fundflow.llm import conversation_repair

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        visible = text.strip(" \t\n\x0b\x0c\r")
        out.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def cheapest(rows):
    """Cost, letters and repaired lines, by trying every edit."""
    kinds = faults(rows)

    @lru_cache(None)
    def best(i, last, inserted):
        options = [(0, "", ())] if i == len(rows) and last in ("", "a") else []

        def add(cost, letter, line, i, last, inserted=0):
            rest = best(i, last, inserted)
            if rest:
                options.append((cost + rest[0], letter + rest[1], line + rest[2]))

        if inserted < 3:
            for role in ("user", "assistant"):
                if (last, role[0]) in NEXT:
                    add(5, "I", (f"{role}:",), i, role[0], inserted + 1)
        if i < len(rows):
            _, role, text = rows[i]
            add(2, "D", (), i + 1, last)
            if kinds[i] in ("", "truncated"):
                extra = 5 if kinds[i] else 0
                if (last, role[:1]) in NEXT:
                    add(extra, "K", (f"{role}:{text}",), i + 1, role[:1])
                for new in ("user", "assistant"):
                    if (last, new[0]) in NEXT:
                        add(1 + extra, "R", (f"{new}:{text}",), i + 1, new[0])
        return min(options, default=None)

    return best(0, "", 0)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    roles = ["user", "assistant", "user", "assistant", "system", None, "", "tool"]
    texts = ["Yes.", "No!", "Why?", "cut o", "", " \n", None, "So it is. ", "a", "b.", "c.", "d."]
    rows = [(c, rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts), "x") for c in range(150) for _ in range(rng.randrange(1, 9))]
    rows += [(900, t, "user" if t < 40 else "assistant", f"{t}.", "x") for t in range(60)]     # long runs of one role
    return rows + [(None, 1, "user", "Hm.", "x"), (None, 2, "assistant", "Hm.", "x")]


@pytest.fixture(scope="module")
def turns(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")


@pytest.fixture(scope="module")
def expected(rows):
    by_id = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        by_id[conv_id].append((turn, " " if role is None else role, " " if text is None else text))
    return {c: sorted(t, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2])) for c, t in by_id.items()}


def test_report_matches_search_over_all_edits(spark, turns, expected):
    ids = spark.createDataFrame([(c,) for c in [*expected, 7777]], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in conversation_repair.repair_report(turns, ids).collect()}
    assert found.pop(7777) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found.keys() == expected.keys()
    for conv_id, rows in expected.items():
        kinds, numbers = faults(rows), {t for t, _, _ in rows if t is not None}
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        cost, letters, lines = cheapest(rows)
        assert found[conv_id] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(kinds.count, ("blank", "duplicate", "truncated")),
                                  illegal, cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_repaired_turns_are_numbered_in_order(turns, expected):
    found = defaultdict(list)
    for r in conversation_repair.repair(turns).collect():
        found[None if r.conv_id is None else int(r.conv_id)].append((r.turn, f"{r.role}:{r.text}"))
    for conv_id, rows in expected.items():
        assert sorted(found[conv_id]) == list(enumerate(cheapest(rows)[2]))


@pytest.mark.parametrize("length", [1, 2, 3, 7, 64, 65])
def test_runs_cost_what_their_turns_cost(length):
    rows = [(t, "user", f"{t}.") for t in range(length)]
    assert conversation_repair.cheapest_edits([[("u", ""), length]]) == cheapest(rows)[:2]


def test_no_turns_give_no_rows(turns):
    assert conversation_repair.repair(turns.limit(0)).count() == 0
