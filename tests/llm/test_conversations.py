"""Repair of conversations. All turns here are made up for the tests."""

import hashlib
import re
from itertools import count, product

from hypothesis import given, settings
from hypothesis import strategies as st

from hitparade.llm import conversations
from hitparade.llm.conversations import BLANK

TURNS = "conv_id long, turn long, role string, text string, extra string"


def plain_repair(rows):
    """Cheapest edits by trying all edit strings in order of cost, then of letters."""
    todo = {0: {("", 0, "")}}
    for cost in count():
        best = None
        level, seen = sorted(todo.pop(cost, ())), set()
        while level:
            letters, at, roles = level.pop()
            if (letters, at, roles) in seen:
                continue
            seen.add((letters, at, roles))
            if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
                best = min(best or "Z", letters)
            due = "a" if roles[-1:] == "u" else "u"
            moves = [("I", 2, at, due)] if len(roles) <= len(rows) + 2 else []
            if at < len(rows):
                fault, role = divmod(rows[at], 4)
                moves.append(("D", 3, at + 1, ""))
                if fault < BLANK:
                    moves.append(("R", 2 + fault, at + 1, due))
                    own = "sua-"[role]
                    if own == due or (own == "s" and not roles):
                        moves.append(("K", fault, at + 1, own))
            for letter, more, to, added in moves:
                new = (letters + letter, to, roles + added)
                level.append(new) if more == 0 else todo.setdefault(cost + more, set()).add(new)
        if best is not None:
            return cost, best


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from([0, 1, 2, 3, 5, 6, 9, 14]), max_size=6))
def test_edits_equal_a_search_of_all_edit_strings(rows):
    assert conversations.cheapest_edits(bytes(rows)) == plain_repair(rows)


def test_blocks_equal_single_rows():
    for rows in product([0, 1, 2, 3, 5, 9], repeat=5):
        vector = conversations.AT_END
        for row in reversed(rows):
            vector = conversations.costs_before(min(row, conversations.MUST_GO), vector)
        assert conversations.cheapest_edits(bytes(rows))[0] == vector[0]


def repaired(spark, rows):
    turns = spark.createDataFrame(rows, TURNS).repartition(3)
    audits = conversations.audit_conversations(turns).checkpoint()
    texts = {}
    for r in conversations.repair_conversations(turns, audits).orderBy("conv_id", "turn").collect():
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    digests = {r.conv_id: r.repaired_sha256 for r in conversations.digest_repaired(turns, audits).collect()}
    assert digests == {r.conv_id: hashlib.sha256("\n".join(texts.get(r.conv_id, [])).encode()).hexdigest() for r in audits.collect()}
    return {r.conv_id: tuple(r)[1:] for r in audits.collect()}, texts


def test_faults_and_repairs(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello there."), (1, 2, "assistant", "Hi!"),
        (2, 0, "user", "One?"), (2, 1, "user", "Two?"), (2, 4, "assistant", "no end"),
        (3, 0, "user", "Same."), (3, 0, "user", "Same."), (3, 1, "assistant", "  \n"),
        (4, None, None, None), (4, 2, "tool", ""),
        (5, None, "user", "A."), (5, None, "assistant", "B. \x0b"), (5, 7, "user", "C　"),
    ]
    audits, texts = repaired(spark, [(*r, "x") for r in rows])
    assert audits[1] == (0, 0, 0, 0, 0, 0, "KKK")
    assert audits[2] == (2, 0, 0, 1, 1, 3, "KIKK")
    assert audits[3] == (0, 1, 1, 0, 1, 8, "KDDI")
    assert audits[4] == (0, 2, 0, 0, 1, 6, "DD")
    assert texts[3] == ["user:Same.", "assistant:"]
    assert 4 not in texts
    assert audits[5] == (0, 0, 0, 1, 1, 5, "IKKR")


def test_a_very_long_conversation(spark):
    rows = [(1, k, ("user", "assistant")[k % 2], f"Turn {k}.", None) for k in range(30_000)]
    del rows[15_000]
    audits, texts = repaired(spark, rows)
    assert audits[1][:6] == (1, 0, 0, 0, 1, 2)
    assert len(texts[1]) == 30_000 and sorted(audits[1][6]) == ["I"] + ["K"] * 29_999


def test_no_conversations(spark):
    assert repaired(spark, []) == ({}, {})
