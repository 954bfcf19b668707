"""Repairs the turn structure of conversations with the cheapest edits.

A sound conversation has user and assistant turns in alternation, starting
with the user and ending with the assistant; one system turn may come first.
Blank turns, turns that were said before and texts that break off are faults.

The cheapest edits are found by iterative-deepening A*: a depth-first search
tries the edits in ASCII order of their letters and gives up a path once its cost
and a lower bound of what is left exceed the limit.  The limit rises by one until a
path is accepted, which so is the cheapest and the first in ASCII order.  A table of
failed states keeps the search from trying one again with no more to spend.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.chat import gather_messages

ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: Initials of the roles that may follow an initial; the empty one stands for the start.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: Edits and what they cost; deleting, inserting, keeping, changing the role.
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
#: What a text that breaks off costs more, unless it is deleted.
TRUNCATED_COST = 1


class Row(NamedTuple):
    """What the search has to know of a turn."""

    initial: str
    fault: str | None

    @property
    def must_go(self) -> bool:
        return self.fault in ("blank", "duplicate")

    @property
    def least_cost(self) -> int:
        return COSTS[DELETE] if self.must_go else TRUNCATED_COST if self.fault else 0


def examine(turns: list[tuple[str, str]]) -> list[Row]:
    """The first fault of each (role, text): blank, duplicate, truncated or none."""
    seen, rows = set(), []
    for role, text in turns:
        last = text.rstrip(" \t\n\v\f\r")[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None
        seen.add((role, text))
        rows.append(Row(role[:1], fault))
    return rows


def is_legal(before: str, after: str) -> bool:
    return before + after in ("su", "ua", "au")


def least_costs(rows: list[Row]) -> list[int]:
    """For every place, a lower bound of what the rows from there on cost.

    Faults cost what they must.  Each pair of neighbours in a wrong order needs one
    more edit, of 2 at least, and one edit can mend two such pairs.
    """
    bounds, faults, wrong, after = [0], 0, 0, None
    for row in reversed(rows):
        faults += row.least_cost
        if not row.must_go:
            wrong += after is not None and not is_legal(row.initial, after)
            after = row.initial
        bounds.append(faults + 2 * ((wrong + 1) // 2))
    return bounds[::-1]


def cheapest_edits(rows: list[Row]) -> tuple[int, str]:
    """The cost of the cheapest edits and their letters, the first in ASCII order among equals."""
    bounds = least_costs(rows)
    limit, failed = bounds[0], {}
    while (path := _search(rows, bounds, limit, failed)) is None:
        limit += 1
    return limit, path


def _moves(rows: list[Row], at: int, last: str, inserted: int) -> Iterator[tuple[str, int, int, str, int]]:
    """(letter, cost, place, last initial, insertions in a row) after each edit, in ASCII order."""
    wanted = FOLLOWERS[last][-1]
    row = rows[at] if at < len(rows) else None
    extra = TRUNCATED_COST if row and row.fault == "truncated" else 0
    if row:
        yield DELETE, COSTS[DELETE], at + 1, last, 0
    if inserted < 2:  # a third would lead back to an earlier state
        yield INSERT, COSTS[INSERT], at, wanted, inserted + 1
    if row and not row.must_go:
        if row.initial and row.initial in FOLLOWERS[last]:
            yield KEEP, COSTS[KEEP] + extra, at + 1, row.initial, 0
        yield REROLE, COSTS[REROLE] + extra, at + 1, wanted, 0


def _search(rows: list[Row], bounds: list[int], limit: int, failed: dict[tuple[int, str], int]) -> str | None:
    """The letters of the first path that is accepted within the limit.

    ``failed`` has the most that was left to spend when a state led nowhere.
    """
    letters, stack = [], [(0, "", limit, _moves(rows, 0, "", 0))]
    if not rows:
        return ""
    while stack:
        at, last, left, moves = stack[-1]
        for letter, cost, place, initial, inserted in moves:
            rest = left - cost
            if rest < bounds[place] or failed.get((place, initial), -1) >= rest:
                continue
            letters.append(letter)
            if place == len(rows) and initial in ("", "a"):
                return "".join(letters)
            stack.append((place, initial, rest, _moves(rows, place, initial, inserted)))
            break
        else:
            failed[at, last] = max(left, failed.get((at, last), -1))
            stack.pop()
            if letters:
                letters.pop()
    return None


def apply_edits(turns: list[tuple[str, str]], letters: str) -> list[tuple[str, str]]:
    """The (role, text) turns that the edits leave."""
    repaired, last, rest = [], "", iter(turns)
    for letter in letters:
        role, text = ("", "") if letter == INSERT else next(rest)
        if letter == DELETE:
            continue
        if letter != KEEP:
            role = ROLES[FOLLOWERS[last][-1]]
        repaired.append((role, text))
        last = role[:1]
    return repaired


def repair(turns: list[tuple[int | None, str, str]]) -> dict:
    """Fault counts, cost, edits and repaired turns of one conversation, given (turn, role, text) in order."""
    said = [(role, text) for _, role, text in turns]
    rows = examine(said)
    numbers = {int(turn) for turn, _, _ in turns if turn is not None and turn == turn}
    cost, audit = cheapest_edits(rows)
    faults = [row.fault for row in rows]
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "blank": faults.count("blank"),
        "duplicate": faults.count("duplicate"),
        "truncated": faults.count("truncated"),
        "illegal": sum(not is_legal(a.initial, b.initial) for a, b in zip(rows, rows[1:])),
        "cost": cost,
        "audit": audit,
        "repaired": [{"role": role, "text": text} for role, text in apply_edits(said, audit)],
    }


def repair_conversations(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: its faults, the cheapest edits, their cost and the repaired turns.

    A conversation's rows are taken by ``turn``, nulls first, ties by role and text.
    A null role or text counts as empty, so the row is deleted or gets a role.
    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may not
    follow each other.  ``audit`` has one letter for each edit: Delete, Insert, Keep, Rerole.
    A null key is one conversation.  Other columns are ignored.
    """
    kind = rows.schema[key].dataType.simpleString()
    columns = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired array<struct<role:string,text:string>>"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = pd.DataFrame([repair([(m["turn"], m["role"], m["content"]) for m in turns]) for turns in batch["messages"]])
            made.insert(0, "key", batch["key"].to_numpy())
            yield made

    gathered = gather_messages(rows, key, turn, role, text).select(F.col(key).alias("key"), "messages")
    return gathered.mapInPandas(run, f"key {kind}, {columns}").withColumnRenamed("key", key)
