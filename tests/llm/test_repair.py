"""Conversation repair against trying all edits, on small made-up chat turns."""

from __future__ import annotations

import random
from functools import cache

from skyfare.llm.repair import Grammar, cheapest_edits, repair_conversations

AFTER = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def by_trial(symbols: str) -> tuple[int, str]:
    """The cheapest edits, found by trying every edit of every turn."""

    @cache
    def best(at: int, last: str, inserted: int) -> tuple[int, str]:
        found, extra = [(10**9, "")], 0
        other = "a" if last == "u" else "u"
        if at == len(symbols) and last in ("", "a"):
            found.append((0, ""))
        if inserted < 4:
            cost, edits = best(at, other, inserted + 1)
            found.append((cost + 3, "I" + edits))
        if at < len(symbols):
            cost, edits = best(at + 1, last, 0)
            found.append((cost + 4, "D" + edits))
            if symbols[at] != "x":
                extra = 3 * symbols[at].isupper()
                cost, edits = best(at + 1, other, 0)
                found.append((cost + 3 + extra, "R" + edits))
                if role := AFTER[last].get(symbols[at].lower()):
                    cost, edits = best(at + 1, role, 0)
                    found.append((cost + extra, "K" + edits))
        return min(found)

    return best(0, "", 0)


def test_edits_equal_trying_all_of_them():
    rng = random.Random(4)
    grammar = Grammar(("ua", "", "su", "xu", "Ua", "a", "uu"))
    matrices = grammar.matrices()
    for _ in range(600):
        symbols = "".join(rng.choices("suaoSUAOx", [2, 9, 9, 1, 1, 2, 2, 1, 3], k=rng.randrange(14)))
        assert cheapest_edits(grammar.compress(symbols), matrices) == by_trial(symbols), symbols


def test_long_conversations_use_the_rules(spark):
    turns = [(c, i, "user" if i % 2 == 0 else "assistant", f"turn {i}.") for c in (1, 2) for i in range(3000) if i != 777 * c]
    found = repair_conversations(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")).collect()
    for r in found:
        assert (r.gaps, r.illegal, r.cost, len(r.repaired)) == (1, 1, 3, 3000)
        assert [t.role[0] for t in r.repaired] == ["u", "a"] * 1500


def test_faults_and_repaired_turns(spark):
    # Made-up turns: a blank one, a repeated one, a cut one, nulls, and a turn without a conversation.
    turns = [(1, 0, "system", "Be kind.", 1), (1, 1, "user", "Hi!", 1), (1, 1, "user", "Hi!", 1), (1, 2, "assistant", "Hello, I", 1),
             (1, 5, "assistant", " ", 1), (2, None, None, "who?", 1), (2, None, "assistant", None, 1), (None, 1, "user", "alone.", 1), (None, 1, "user", "alone.", 1)]
    rows = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string, cost int")
    found = sorted((tuple(r)[:-1], [tuple(t) for t in r.repaired]) for r in repair_conversations(rows.filter("conv_id is not null")).collect())
    assert found == [
        ((1, 2, 1, 1, 1, 2, 11, "KKDKD"), [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello, I")]),
        ((2, 0, 1, 0, 0, 1, 8, "DD"), [])]
    assert [r.audit for r in repair_conversations(rows.filter("conv_id is null")).collect()] == ["KI", "KI"]
    assert repair_conversations(rows.limit(0)).count() == 0
