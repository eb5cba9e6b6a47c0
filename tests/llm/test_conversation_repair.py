"""Conversation repair: the cheapest edits against all possible ones. All conversations are made up."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np

from venuelens.llm import turn_grammar
from venuelens.llm.conversation_repair import repair

REGULAR = re.compile("(s?(ua)+)?")


def cheapest(codes: list[int]) -> tuple[int, str]:
    """Tries every way to keep, rerole, delete and insert turns."""
    choices = []
    for code in codes:
        initial, fault = turn_grammar.INITIALS[code // 4] or "x", turn_grammar.FAULTS[code % 4]
        ways = [(3, "D", "")]
        if fault not in ("blank", "duplicate"):
            more = int(fault == "truncated")
            ways += [(more, "K", initial), (2 + more, "R", "u"), (2 + more, "R", "a")]
        choices.append([(2 * len(i) + cost, "I" * len(i) + edit, i + role) for i in ("", "u", "a", "ua", "au") for cost, edit, role in ways])
    choices.append([(2 * len(i), "I" * len(i), i) for i in ("", "u", "a", "ua")])
    found = []
    for way in itertools.product(*choices):
        if REGULAR.fullmatch("".join(roles for _, _, roles in way)):
            found.append((sum(cost for cost, _, _ in way), "".join(edits for _, edits, _ in way)))
    return min(found)


def test_edits_are_the_cheapest(monkeypatch):
    monkeypatch.setattr(turn_grammar, "LEAST_USES", 2)
    rnd = random.Random(6)
    conversations = [[rnd.choice([4, 8, 4, 8, *range(16)]) for _ in range(rnd.randint(0, 3))] for _ in range(150)]
    found = list(turn_grammar.repairs([np.array(codes, np.int64) for codes in conversations]))
    assert [(r.cost, r.audit) for r in found] == [cheapest(codes) for codes in conversations]


def test_rules_change_nothing(monkeypatch):
    rnd = random.Random(7)
    conversations = [np.array(rnd.choices([0, 4, 8, 5, 11, 15], k=rnd.randint(1, 300))) for _ in range(30)]
    shared = list(turn_grammar.repairs(conversations))
    monkeypatch.setattr(turn_grammar, "LEAST_USES", 10**9)
    assert list(turn_grammar.repairs(conversations)) == shared


def test_faults_and_repaired_text(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Yes."),
        (2, 0, "user", "Hi?"), (2, 0, "user", "Hi?"), (2, 3, "assistant", "cut off"), (2, 4, "assistant", " \n"),
        (3, None, "user", "Who?"), (3, None, None, None),
        (None, 5, "tool", "é!"),
    ]
    turns = spark.createDataFrame([(*row, 0) for row in rows], "conv_id long, turn long, role string, text string, cost int")
    ids = spark.createDataFrame([(1,), (4,), (4,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in repair(turns.repartition(4), ids).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi?", "assistant:Yes.")),
        2: (2, 1, 1, 1, 2, 7, "KDKD", digest("user:Hi?", "assistant:cut off")),
        3: (0, 1, 0, 0, 1, 5, "DKI", digest("user:Who?", "assistant:")),
        None: (0, 0, 0, 0, 0, 3, "D", digest()),
        4: (0, 0, 0, 0, 0, 0, "", digest()),
    }


def test_a_long_conversation_is_split(spark):
    # One conversation has nearly all turns; with ranges they are dealt out over all tasks.
    rows = [(7, i, ("user", "assistant")[i % 2], f"turn {i}.") for i in range(5000)] + [(8, 1, "user", "Hm?")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    found = {r.conv_id: r for r in repair(turns).collect()}
    text = "\n".join(f"{role}:{text}" for _, _, role, text in rows[:-1])
    assert (found[7].gaps, found[7].cost, found[7].audit) == (0, 0, "K" * 5000)
    assert found[7].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_an_empty_table(spark):
    assert repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
