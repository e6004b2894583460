"""Find damaged turns in conversations and repair the turn order with the cheapest edits.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn.  Edits are written as letters: K keeps a turn, R gives it the role due
there (user or assistant), D deletes it, I inserts an empty one of the role due.

A turn matters to the repair only by its role's first letter and its fault, so a
conversation is a string over few symbols.  Runs of an equal symbol are collapsed.  The
cheapest costs from each state to each other one over a symbol form a small matrix;
its powers over 1, 2, 4, ... turns (sums and minima in place of products and sums) are
kept, so a run takes as many steps as its length has binary digits.  Going forward
again, the choices are written out letter by letter.

Conversations stream through tasks in turn order: of a long one, a task holds a
letter for each turn, as the result does, and never its texts.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundflow.llm.text import saved

# The repair runs on executors; ship it by value so they need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WHITE = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# What a repaired conversation can end with so far: nothing, or a system, user or assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
# State after a user or assistant turn put where it is due.
DUE = (USER, USER, ASSISTANT, USER)
FOLLOWS = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
# Cost of the turns still to be inserted when no more come.
AT_END = (0, 2 * INSERT, INSERT, 0)
LEGAL_PAIRS = {"su", "ua", "au"}

ROLES = {"u": "user", "a": "assistant"}
NEW_LINE = "\n"
# Rows that Python hands back to Spark at a time.
BATCH = 2000

PLAN = "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _edits(symbol: tuple[str, str], state: int) -> list[tuple[str, int, int]]:
    """Letter, cost and next state of what can be done with a turn, by letter."""
    role, fault = symbol
    edits = [("D", DELETE, state)]
    if fault in ("", "truncated"):
        extra = TRUNCATED if fault else 0
        if state in FOLLOWS.get(role, {}):
            edits.append(("K", extra, FOLLOWS[role][state]))
        edits.append(("R", REROLE + extra, DUE[state]))
    return edits


@cache
def _costs(symbol: tuple[str, str], doublings: int) -> list[list[float]]:
    """Cheapest cost from state to state over ``2 ** doublings`` turns of a symbol, insertions before them included."""
    if doublings:
        half = _costs(symbol, doublings - 1)
        return [[min(half[a][m] + half[m][b] for m in STATES) for b in STATES] for a in STATES]
    table = [[float("inf")] * 4 for _ in STATES]
    for start in STATES:
        state, inserted = start, 0
        for _ in STATES:
            for _, cost, after in _edits(symbol, state):
                table[start][after] = min(table[start][after], inserted + cost)
            state, inserted = DUE[state], inserted + INSERT
    return table


@cache
def _before(symbol: tuple[str, str], doublings: int, ahead: tuple) -> tuple:
    costs = _costs(symbol, doublings)
    return tuple(min(costs[a][b] + ahead[b] for b in STATES) for a in STATES)


def _back(symbol: tuple[str, str], doublings: int, ahead: tuple) -> tuple:
    """Costs to the end from before ``2 ** doublings`` turns, given those from after them."""
    least = min(ahead)
    return tuple(least + c for c in _before(symbol, doublings, tuple(c - least for c in ahead)))


def cheapest_edits(runs: list[list]) -> tuple[int, str]:
    """Cost and letters of the cheapest repair, of equals the first in ASCII order.

    ``runs`` lists [symbol, length], a symbol being a role's first letter and a fault.
    """
    after = [AT_END]
    for symbol, length in reversed(runs):
        ahead = after[-1]
        for doublings in range(length.bit_length()):
            if length >> doublings & 1:
                ahead = _back(symbol, doublings, ahead)
        after.append(ahead)
    total = after.pop()[NOTHING]
    state, letters = NOTHING, []
    for symbol, length in runs:
        ahead = [after.pop()]
        for _ in range(length):
            ahead.append(_back(symbol, 0, ahead[-1]))
        while len(ahead) > 1:
            now, then = ahead[-1], ahead[-2]
            options = [(letter, to, True) for letter, cost, to in _edits(symbol, state) if cost + then[to] == now[state]]
            if INSERT + now[DUE[state]] == now[state]:
                options.append(("I", DUE[state], False))
            letter, state, consumed = min(options)
            letters.append(letter)
            if consumed:
                ahead.pop()
    letters.append("I" * (AT_END[state] // INSERT))
    return int(total), "".join(letters)


class _Conversation:
    """Counts of one conversation, turn by turn."""

    def __init__(self, conv_id: str | None):
        self.conv_id, self.runs, self.faults = conv_id, [], {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.turns = 0
        self.first = self.last = self.role = None

    def add(self, turn: str | None, role: str, fault: str) -> None:
        if turn is not None and turn != self.last:
            self.first = self.first or turn
            self.last, self.turns = turn, self.turns + 1
        if fault:
            self.faults[fault] += 1
        if self.role is not None and self.role + role not in LEGAL_PAIRS:
            self.illegal += 1
        self.role = role
        symbol = (role if role in FOLLOWS else "", "" if not fault else "truncated" if fault == "truncated" else "delete")
        if self.runs and self.runs[-1][0] == symbol:
            self.runs[-1][1] += 1
        else:
            self.runs.append([symbol, 1])

    def row(self) -> tuple:
        gaps = int(self.last) - int(self.first) + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, *cheapest_edits(self.runs))


def _plans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [c.split()[0] for c in PLAN.split(", ")]
    current = None
    for batch in batches:
        done = []
        for conv_id, turn, role, fault in batch.itertuples(index=False, name=None):
            if current is None or current.conv_id != conv_id:
                if current is not None:
                    done.append(current.row())
                current = _Conversation(conv_id)
            current.add(turn, role, fault)
        yield pd.DataFrame(done, columns=columns)
    if current is not None:
        yield pd.DataFrame([current.row()], columns=columns)


def _in_turn_order(turns: DataFrame) -> tuple[DataFrame, list[Column]]:
    """The used columns of ``turns``, nulls in role and text read as a space, and the order within a conversation."""
    rows = turns.select(F.col("conv_id").cast("string").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    return rows, [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not
    read.  Turns come in the order of ``turn``, nulls first, then role and text.  A
    turn's first fault counts: ``blank`` (no visible character), ``duplicate`` (role and
    text as in an earlier turn) or ``truncated`` (its last visible character ends no
    sentence).  The first two kinds must go; keeping a truncated turn has a price.
    ``gaps`` counts missing turn numbers and ``illegal`` neighbouring roles out of order.
    Null ids form one conversation.  No turns give no rows.
    """
    rows, order = _in_turn_order(turns)
    visible = F.rtrim(F.col("text"), F.lit(WHITE))
    repeated = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    ended = F.substring(visible, -1, 1).isin(".", "!", "?")
    ordered = (rows.repartition("conv_id").withColumn("repeated", repeated)
               .withColumn("fault", F.when(visible == "", "blank").when(F.col("repeated"), "duplicate").when(~ended, "truncated").otherwise(""))
               .sortWithinPartitions("conv_id", *order, "repeated")
               .select("conv_id", F.col("turn").cast("string").alias("turn"), F.substring("role", 1, 1).alias("role"), "fault"))
    return saved(ordered.mapInPandas(_plans, PLAN), "repair-plans")


def _repaired(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str | None, str | None, str]]:
    """(conversation, role, text) of each repaired turn, and a row without a role where a conversation begins."""
    conv_id, letters, before = None, iter(""), ""

    def inserted() -> Iterator[tuple]:
        # Insertions up to the next other letter, which goes to ``pending``.
        nonlocal before, pending
        for letter in letters:
            if letter != "I":
                pending = letter
                return
            before = "a" if before == "u" else "u"
            yield conv_id, ROLES[before], ""

    pending = ""
    for batch in batches:
        for key, audit, role, text in batch.itertuples(index=False, name=None):
            if audit is not None:
                yield from inserted()
                conv_id, letters, before = key, iter(audit), ""
                yield conv_id, None, ""
                continue
            yield from inserted()
            if pending == "R":
                role = ROLES["a" if before == "u" else "u"]
            if pending != "D":
                before = role[:1]
                yield conv_id, role, text
    yield from inserted()


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    done, conv_id, digest, first = [], None, None, True
    for key, role, text in _repaired(batches):
        if role is None:
            if digest is not None:
                done.append((conv_id, digest.hexdigest()))
            conv_id, digest, first = key, hashlib.sha256(), True
        else:
            digest.update(f"{'' if first else NEW_LINE}{role}:{text}".encode())
            first = False
        if len(done) == BATCH:
            yield pd.DataFrame(done, columns=["conv_id", "sha256"])
            done = []
    if digest is not None:
        yield pd.DataFrame([*done, (conv_id, digest.hexdigest())], columns=["conv_id", "sha256"])


def _turns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    done, turn = [], 0
    for conv_id, role, text in _repaired(batches):
        turn = 0 if role is None else turn + 1
        if role is not None:
            done.append((conv_id, turn - 1, role, text))
        if len(done) == BATCH:
            yield pd.DataFrame(done, columns=["conv_id", "turn", "role", "text"])
            done = []
    yield pd.DataFrame(done, columns=["conv_id", "turn", "role", "text"])


def _with_plans(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Each conversation's edits, followed by its turns in order."""
    rows, order = _in_turn_order(turns)
    edits = plans.select("conv_id", "audit")
    return (edits.unionByName(rows, allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), *order).select("conv_id", "audit", "role", "text"))


def repair(turns: DataFrame, plans: DataFrame | None = None) -> DataFrame:
    """The repaired conversations: ``conv_id`` (as text), ``turn`` from 0, ``role`` and ``text``.

    ``plans`` is the result of :func:`plan_repairs` for the same ``turns``, made here if left out.
    """
    plans = plans or plan_repairs(turns)
    return _with_plans(turns, plans).mapInPandas(_turns, "conv_id string, turn long, role string, text string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The plan of each conversation and the SHA-256 of its repaired ``role:text`` lines.

    ``conversations`` names in ``conv_id`` all that are to be reported; those without a
    turn in ``turns`` have no faults, no edits and no lines.
    """
    plans = plan_repairs(turns)
    digests = _with_plans(turns, plans).mapInPandas(_digests, "conv_id string, sha256 string")
    found = plans.join(digests.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id"))).drop("_id")
    every = conversations.select(F.col("conv_id").alias("id")).distinct()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (every.join(found, F.col("id").cast("string").eqNullSafe(F.col("conv_id")), "left")
            .select(F.col("id").alias("conv_id"), *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
                    F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256")))
