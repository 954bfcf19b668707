"""Repairs are the cheapest ones, by a plain search over all edits."""

import heapq
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from mercato.llm.conversation_repair import Row, apply_edits, cheapest_edits, least_costs, repair, repair_conversations

SOUND = re.compile(r"(s?(ua)+)?")


def plain_search(rows):
    """All edits in order of cost, then of letters, until the initials are sound."""
    queue = [(0, "", 0, "")]
    while True:
        cost, letters, at, initials = heapq.heappop(queue)
        if at == len(rows) and SOUND.fullmatch(initials):
            return cost, letters
        if len(initials) <= 2 * len(rows) + 2:
            for initial in "ua":
                heapq.heappush(queue, (cost + 2, letters + "I", at, initials + initial))
        if at < len(rows):
            role, fault = rows[at]
            heapq.heappush(queue, (cost + 3, letters + "D", at + 1, initials))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                heapq.heappush(queue, (cost + extra, letters + "K", at + 1, initials + (role or " ")))
                for initial in "ua":
                    heapq.heappush(queue, (cost + 2 + extra, letters + "R", at + 1, initials + initial))


ROWS = st.lists(st.builds(Row, st.sampled_from(["u", "a", "s", " ", ""]), st.sampled_from([None, None, "truncated", "blank", "duplicate"])), max_size=5)


@settings(max_examples=150, deadline=None)
@given(ROWS)
def test_edits_are_the_cheapest_and_first(rows):
    cost, letters = cheapest_edits(rows)
    assert (cost, letters) == plain_search(rows)
    assert least_costs(rows)[0] <= cost
    turns = apply_edits([(row.initial, "x") for row in rows], letters)
    assert SOUND.fullmatch("".join(role[:1] for role, _ in turns))


def test_long_conversation():
    """A thousand made-up turns in which every tenth is missing and every seventeenth has the wrong role."""
    initials = ["ua"[k % 2] if k % 17 else "u" for k in range(1000) if k % 10]
    cost, letters = cheapest_edits([Row(x, None) for x in initials])
    assert SOUND.fullmatch("".join(role[:1] for role, _ in apply_edits([(x, "") for x in initials], letters)))
    assert cost == sum({"D": 3, "K": 0}.get(x, 2) for x in letters)


def test_repair_reports_faults():
    """Made-up chat turns with every fault once."""
    turns = [(None, "user", "Hi."), (2, "user", "Hi."), (3, "assistant", " \n"), (5, "user", "and then"), (6, "assistant", "Yes! ")]
    found = repair(turns)
    assert [found[k] for k in ("gaps", "blank", "duplicate", "truncated", "illegal")] == [1, 1, 1, 1, 1]
    assert (found["cost"], found["audit"]) == (9, "KDDDK")
    assert found["repaired"] == [{"role": "user", "text": "Hi."}, {"role": "assistant", "text": "Yes! "}]


def test_table_with_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string, audit string, key int"
    rows = [(1, 1, "assistant", "Ok."), (1, None, "user", "So?"), (2, 1, "user", None), (None, 5, None, "Hm."), (3, 1, "user", "A."), (3, 1, "user", "A."), (3, 2, "assistant", "B. " * 50_000)]
    table = spark.createDataFrame([(*r, None, 1) for r in rows], schema)
    found = {r.conv_id: (r.audit, r.cost, r.duplicate) for r in repair_conversations(table).collect()}
    assert found == {1: ("KK", 0, 0), 2: ("D", 3, 0), None: ("D", 3, 0), 3: ("KDK", 3, 1)}
    assert repair_conversations(table.limit(0)).count() == 0
