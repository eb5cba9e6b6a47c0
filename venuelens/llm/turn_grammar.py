"""The cheapest edits that give a conversation a regular order of roles, for many conversations at once.

A conversation is a string of symbols, one for each turn: its role's initial and its
fault. Conversations share most of their patterns, so Re-Pair replaces the pair of
symbols that is most frequent in a batch by a new symbol, again and again. Every
symbol, old or new, has a min-plus matrix: the least cost and the edits that lead from
one state of the role order to another. The matrix of a new symbol is the product of
its two parts' and is computed once for all conversations that use it.

The edits are letters: D deletes a turn, I inserts an empty one, K keeps one and R
gives one another role. Of equally cheap edits, the least string counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

INITIALS = ("s", "u", "a", "")  # the last one stands for every other role
FAULTS = ("", "blank", "duplicate", "truncated")
LEGAL_PAIRS = {("s", "u"), ("u", "a"), ("a", "u")}

#: States: nothing yet, after the system's turn, after a user's, after an assistant's.
#: A conversation may end in the first and in the last.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
AFTER_TURN = {"s": {EMPTY: SYSTEM}, "u": {EMPTY: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
INSERTED = {(state, state): 0 for state in range(4)} | {
    (EMPTY, USER): 1,
    (SYSTEM, USER): 1,
    (ASSISTANT, USER): 1,
    (USER, ASSISTANT): 1,
    (EMPTY, ASSISTANT): 2,
    (SYSTEM, ASSISTANT): 2,
}
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1

#: A pair that a batch has less often is not worth a matrix of its own.
LEAST_USES = 8

Way = tuple[int, str]


def symbol(initial: str, fault: str) -> int:
    return 4 * (INITIALS.index(initial) if initial in INITIALS else 3) + FAULTS.index(fault)


@dataclass(frozen=True)
class Summary:
    """What a run of turns does: its matrix, its faults, and how often neighbouring roles don't fit."""

    ways: dict[tuple[int, int], Way]
    faults: tuple[int, int, int]
    illegal: int
    first: str
    last: str

    def __add__(self, after: Summary) -> Summary:
        ways: dict[tuple[int, int], Way] = {}
        for (start, middle), (cost, edits) in self.ways.items():
            for end in range(4):
                if follow := after.ways.get((middle, end)):
                    way = (cost + follow[0], edits + follow[1])
                    if (start, end) not in ways or way < ways[start, end]:
                        ways[start, end] = way
        illegal = self.illegal + after.illegal + ((self.last, after.first) not in LEGAL_PAIRS)
        faults = tuple(map(sum, zip(self.faults, after.faults)))
        return Summary(ways, faults, illegal, self.first, after.last)


def turn_summary(code: int) -> Summary:
    """The summary of one turn; turns that are inserted before it belong to it."""
    initial, fault = INITIALS[code // 4], FAULTS[code % 4]
    edits = [(DELETE, "D", {state: state for state in range(4)})]
    if fault not in ("blank", "duplicate"):
        more = TRUNCATED if fault == "truncated" else 0
        edits.append((KEEP + more, "K", AFTER_TURN.get(initial, {})))
        edits += [(REROLE + more, "R", AFTER_TURN[role]) for role in "ua"]
    ways: dict[tuple[int, int], Way] = {}
    for (start, middle), inserted in INSERTED.items():
        for cost, letter, moves in edits:
            if middle in moves:
                way = (cost + INSERT * inserted, "I" * inserted + letter)
                ends = (start, moves[middle])
                ways[ends] = min(way, ways.get(ends, way))
    return Summary(ways, tuple(int(fault == f) for f in FAULTS[1:]), 0, initial, initial)


TURNS = [turn_summary(code) for code in range(16)]


@dataclass(frozen=True)
class Repair:
    """A conversation's faults, the cost of its cheapest edits, and these edits."""

    blank: int
    duplicate: int
    truncated: int
    illegal: int
    cost: int
    audit: str


def repairs(conversations: list[np.ndarray]) -> Iterator[Repair]:
    """The cheapest repair of each conversation, an array of symbols."""
    if conversations:
        summaries, shortened = _with_shared_rules(conversations)
        for codes in shortened:
            yield _repair([summaries[code] for code in codes])


def _with_shared_rules(conversations: list[np.ndarray]) -> tuple[list[Summary], list[list[int]]]:
    """The summaries of all symbols, and the conversations with frequent pairs replaced."""
    summaries = list(TURNS)
    gap = np.array([-1], np.int64)
    text = np.concatenate([part for codes in conversations for part in (codes.astype(np.int64), gap)])
    while len(text) > 1:
        left, right = text[:-1], text[1:]
        inside = (left >= 0) & (right >= 0)
        pairs, counts = np.unique(left[inside] << 32 | right[inside], return_counts=True)
        if not len(counts) or counts.max() < LEAST_USES:
            break
        first, second = divmod(int(pairs[counts.argmax()]), 1 << 32)
        at = np.flatnonzero((left == first) & (right == second))
        # In a run such as xxxx every second match overlaps the one before.
        starts = np.r_[True, np.diff(at) != 1] if len(at) else np.zeros(0, bool)
        run_start = np.maximum.accumulate(np.where(starts, np.arange(len(at)), 0))
        at = at[(np.arange(len(at)) - run_start) % 2 == 0]
        text = text.copy()
        text[at] = len(summaries)
        text = np.delete(text, at + 1)
        summaries.append(summaries[first] + summaries[second])
    shortened, codes = [], []
    for code in text.tolist():
        if code >= 0:
            codes.append(code)
        else:
            shortened.append(codes)
            codes = []
    return summaries, shortened


def _repair(parts: list[Summary]) -> Repair:
    """Follows the cheapest way into each state through ``parts``.

    A way is its cost and a rope of edits: the rope before it and the letters of the
    last part. Ways share their ropes, so a long conversation takes little memory.
    """
    ways = {EMPTY: (0, None)}
    for part in parts:
        after = {}
        for (start, end), (cost, edits) in part.ways.items():
            if start in ways:
                way = (ways[start][0] + cost, (ways[start][1], edits))
                if end not in after or _is_better(way, after[end]):
                    after[end] = way
        ways = after
    best = None
    for state, (cost, rope) in ways.items():
        for end in (EMPTY, ASSISTANT):
            if (state, end) in INSERTED:
                inserted = INSERTED[state, end]
                way = (cost + INSERT * inserted, (rope, "I" * inserted))
                if best is None or _is_better(way, best):
                    best = way
    letters, rope = [], best[1]
    while rope:
        rope, edits = rope
        letters.append(edits)
    faults = [sum(part.faults[i] for part in parts) for i in range(3)]
    joints = sum((a.last, b.first) not in LEGAL_PAIRS for a, b in zip(parts, parts[1:]))
    return Repair(*faults, joints + sum(part.illegal for part in parts), best[0], "".join(reversed(letters)))


def _is_better(way: tuple, other: tuple) -> bool:
    """Whether ``way`` is cheaper or, at equal cost, its letters come first. Both ropes have as many parts."""
    if way[0] != other[0]:
        return way[0] < other[0]
    a, b, letters, others = way[1], other[1], [], []
    while a is not b:
        a, x = a
        b, y = b
        letters.append(x)
        others.append(y)
    return "".join(reversed(letters)) < "".join(reversed(others))
