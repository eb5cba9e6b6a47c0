"""Recovers the turns of chat transcripts and writes them in one form.

Transcripts mark speakers in many ways, and some lines lack a mark. A hidden
Markov model has two states for every role: the first line of a turn and a later
one. It sees each line's speaker marker, length and punctuation; its chances are
counted from labelled transcripts. The Viterbi path gives each line its role.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.llm.tables import small_batches

ROLES = ("system", "user", "assistant")
STATES = [(role, first) for role in ROLES for first in (True, False)]
NAMES = "system|instructions?|user|human|customer|question|assistant|ai|bot|agent|answer"
#: A speaker's name at the start of a line: in a pair of brackets, or before a colon, where one letter is enough.
MARKER = re.compile(
    rf"\s*(?:\[({NAMES})\]:?|<\|({NAMES})\|>:?|<({NAMES})>:?|(?:\#+\s*|\*+)?({NAMES}|q|a)\s*\**:\**)\s*",
    re.IGNORECASE,
)
#: What begins a tag, with the backslashes that texts may already have there.
TAG_START = re.compile(r"<(\\*)\|")
FEATURES = ("marker", "length", "ending")


def line_features(line: str) -> tuple[str, ...]:
    """The values of ``FEATURES`` for a line."""
    marker = MARKER.match(line)
    rest = line[marker.end() :].rstrip() if marker else line.rstrip()
    length = str(min(6, len(rest).bit_length() // 2))
    return (marker[marker.lastindex].lower() if marker else "", length, rest[-1:] if rest[-1:] in ("?", ".", ":") else "")


@dataclass(frozen=True)
class RoleModel:
    """Logarithms of the chances of starts, moves between states, and each feature's values in each state."""

    start: np.ndarray
    move: np.ndarray
    sees: tuple[dict[str, np.ndarray], ...]
    unseen: tuple[np.ndarray, ...]

    def states(self, lines: list[str]) -> list[int]:
        """The most likely state of each line; of equal paths, the one whose later states come first."""
        if not lines:
            return []
        seen = [
            sum(values.get(value, unseen) for values, unseen, value in zip(self.sees, self.unseen, line_features(line)))
            for line in lines
        ]
        best, back = self.start + seen[0], []
        for chances in seen[1:]:
            paths = best[:, None] + self.move
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + chances
        path = [int(best.argmax())]
        for came_from in reversed(back):
            path.append(int(came_from[path[-1]]))
        return path[::-1]


def fit_role_model(labelled: DataFrame) -> RoleModel:
    """Counts a model from transcripts: ``text`` and ``turns``, an array of (role, lines) that covers its lines.

    Turns of roles other than ``ROLES``, or null, are passed over. Every count
    starts at a half, so a model of no rows treats all roles alike. Tasks return
    counts only, whose number doesn't depend on the input's size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[str, int, str]] = Counter()
        for batch in small_batches(batches):
            for text, turns in zip(*(c.to_pylist() for c in batch.columns)):
                lines, at, before = (text or "").split("\n"), 0, None
                for turn in turns or ():
                    for i, line in enumerate(lines[at : at + turn["lines"]]):
                        if turn["role"] not in ROLES:
                            before = None
                            continue
                        state = STATES.index((turn["role"], i == 0))
                        if before is not None or at + i == 0:
                            counts["move" if at + i else "start", state, str(before)] += 1
                        for feature, value in zip(FEATURES, line_features(line)):
                            counts[feature, state, value] += 1
                        before = state
                    at += turn["lines"]
        rows = [(*key, n) for key, n in counts.items()]
        yield pa.RecordBatch.from_pylist([dict(zip(("what", "state", "value", "n"), r)) for r in rows], schema)

    schema = pa.schema([("what", pa.string()), ("state", pa.int32()), ("value", pa.string()), ("n", pa.int64())])
    counted = labelled.select("text", "turns").mapInArrow(count, "what string, state int, value string, n long")
    rows = counted.groupBy("what", "state", "value").agg(F.sum("n").alias("n")).collect()

    half = np.full(len(STATES), 0.5)
    start, move = half.copy(), np.full((len(STATES), len(STATES)), 0.5)
    sees: tuple[dict[str, np.ndarray], ...] = tuple({} for _ in FEATURES)
    for what, state, value, n in rows:
        if what == "start":
            start[state] += n
        elif what == "move":
            move[int(value), state] += n
        else:
            sees[FEATURES.index(what)].setdefault(value, half.copy())[state] += n
    totals = [sum(values.values(), half) for values in sees]
    return RoleModel(
        np.log(start / start.sum()),
        np.log(move / move.sum(axis=1, keepdims=True)),
        tuple({v: np.log(n / total) for v, n in values.items()} for values, total in zip(sees, totals)),
        tuple(np.log(half / total) for total in totals),
    )


def transcript_turns(text: str | None, model: RoleModel) -> list[tuple[str, str]]:
    """(role, text) of each turn, without speaker markers; a null or blank text has none."""
    if not text or not text.strip():
        return []
    turns: list[tuple[str, list[str]]] = []
    lines = text.split("\n")
    for line, state in zip(lines, model.states(lines)):
        role, first = STATES[state]
        if first or not turns or turns[-1][0] != role:
            turns.append((role, [MARKER.sub("", line, count=1) if MARKER.match(line) else line]))
        else:
            turns[-1][1].append(line)
    return [(role, "\n".join(lines).strip()) for role, lines in turns]


def written_turns(turns: list[tuple[str, str]]) -> str:
    """``<|role|>``, the text and ``<|end|>`` of each turn, on lines of their own.

    Where a text has ``<|`` itself, it gets a backslash between, and one more than it
    has already; so a text can't begin or end a turn, and reading it back is exact.
    """
    return "".join(f"<|{role}|>\n{TAG_START.sub(r'<\\\1|', text)}\n<|end|>\n" for role, text in turns)


def format_transcripts(transcripts: DataFrame, model: RoleModel, key: str = "conv_id") -> DataFrame:
    """Each transcript's turns, an array of (role, text), and the whole chat as ``formatted``.

    ``written_turns`` tells how turns are written. Every row gives a row; a null or blank text has no turns. Columns
    other than ``key`` and text are ignored.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [transcript_turns(text, model) for text in batch.column(1).to_pylist()]
            chats = [written_turns(turns) for turns in found]
            turns = [[{"role": role, "text": text} for role, text in turns] for turns in found]
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            columns = [batch.column(0), pa.array(turns, kind), pa.array(chats, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [key, "turns", "formatted"])

    rows = transcripts.select(F.col(key).cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(parse, f"`{key}` long, turns array<struct<role:string,text:string>>, formatted string")
