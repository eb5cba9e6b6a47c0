"""Finds damaged turns in conversations and repairs them with the cheapest edits.

Turns are blank, repeated, cut off, missing, or given to the wrong role. A repaired
conversation may begin with a system turn and then alternates between user and
assistant, ending with the assistant.

The edits are decided on one byte a turn (see :mod:`venuelens.llm.turn_grammar`).
Sorting by ranges spreads a very long conversation over many tasks for that. Only the
digest of its repaired text has to be computed in order, by one task, which reads the
turns as a stream and never holds more than a few of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from venuelens.llm.tables import small_batches, stored
from venuelens.llm.turn_grammar import AFTER_TURN, EMPTY, repairs, symbol

WHITE_SPACE = " \t\n\v\f\r"
#: Turns whose conversations share one grammar.
TURNS_AT_A_TIME = 1 << 16
#: Turns are sorted by these. Of turns with the same number, equal ones stay together.
ORDER = ("turn", "role", "beginning", "digest")
RUN = "place long, symbols string, first_turn long, last_turn long, turns long"
FOUND = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _with_id(turns: DataFrame, columns: str) -> StructType:
    """A schema of the conversations' ids and ``columns``."""
    return StructType([StructField("conv_id", turns.schema["conv_id"].dataType), *StructType.fromDDL(columns)])


def _turns(conversations: DataFrame) -> DataFrame:
    """The columns in use and what turns are sorted by."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    digest = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    return turns.withColumns({"beginning": F.substring("text", 1, 32), "digest": digest})


def _fault() -> Column:
    """The first fault that a turn has."""
    content = F.rtrim("text", F.lit(WHITE_SPACE))
    repeated = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy("turn")) > 1
    return (
        F.when(F.col("blank"), "blank")
        .when(repeated, "duplicate")
        .when(~F.col("ended"), "truncated")
        .otherwise("")
    )


def _runs(turns: DataFrame) -> DataFrame:
    """Conversations as strings of symbols. One that is spread over tasks has a run from each."""
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    faults = turns.withColumns({"blank": last == "", "ended": last.isin(".", "!", "?")}).drop("text")
    faults = faults.withColumn("fault", _fault())
    ordered = faults.repartitionByRange("conv_id", *ORDER).sortWithinPartitions("conv_id", *ORDER)
    schema = _with_id(turns, RUN)
    arrow = to_arrow_schema(schema)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, symbols, place = None, [], TaskContext.get().partitionId() << 40
        for batch in batches:
            done = []
            for conv_id, turn, role, fault in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if run is None or run["conv_id"] != conv_id:
                    if run:
                        done.append(run | {"symbols": "".join(symbols)})
                    run, symbols, place = {"conv_id": conv_id, "place": place, "turns": 0}, [], place + 1
                if turn is not None and turn != run.get("last_turn"):
                    run = {"first_turn": turn} | run | {"last_turn": turn, "turns": run["turns"] + 1}
                symbols.append(chr(65 + symbol(role[:1], fault)))
            yield pa.RecordBatch.from_pylist(done, arrow)
        if run:
            yield pa.RecordBatch.from_pylist([run | {"symbols": "".join(symbols)}], arrow)

    return ordered.select("conv_id", "turn", "role", "fault").mapInArrow(gather, schema)


def _missing_turns(runs: list[dict]) -> int:
    """How many turn numbers lie between the first and the last without a turn."""
    numbered = [run for run in runs if run["turns"]]
    if not numbered:
        return 0
    shared = sum(a["last_turn"] == b["first_turn"] for a, b in zip(numbered, numbered[1:]))
    distinct = sum(run["turns"] for run in numbered) - shared
    return numbered[-1]["last_turn"] - numbered[0]["first_turn"] + 1 - distinct


def find_repairs(conversations: DataFrame, conversation_ids: DataFrame | None = None) -> DataFrame:
    """Each conversation's faults and its cheapest edits, without touching the texts. See ``repair``."""
    turns = _turns(conversations)
    runs = _runs(turns)
    if conversation_ids is not None:
        runs = runs.unionByName(conversation_ids.select("conv_id").distinct(), allowMissingColumns=True)
    run = F.struct("place", "symbols", "first_turn", "last_turn", "turns")
    runs = runs.groupBy("conv_id").agg(F.sort_array(F.collect_list(run)).alias("runs"))

    schema = _with_id(turns, FOUND)
    arrow = to_arrow_schema(schema)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in batches:
            for conv_id, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = [run for run in found if run["symbols"]]
                codes = np.frombuffer("".join(run["symbols"] for run in found).encode(), np.uint8) - 65
                waiting.append((conv_id, _missing_turns(found), codes))
                held += len(codes)
                if held >= TURNS_AT_A_TIME:
                    yield solved(waiting)
                    waiting, held = [], 0
        yield solved(waiting)

    def solved(waiting: list[tuple]) -> pa.RecordBatch:
        found = zip(waiting, repairs([codes for _, _, codes in waiting]))
        rows = [{"conv_id": conv_id, "gaps": gaps} | vars(repair) for (conv_id, gaps, _), repair in found]
        return pa.RecordBatch.from_pylist(rows, arrow)

    return runs.mapInArrow(solve, schema)


class _Rewriter:
    """Applies the edits of one conversation to its turns and digests the result as it goes."""

    def __init__(self, edits: str):
        self.edits, self.at, self.state = edits, 0, EMPTY
        self.digest, self.lines = hashlib.sha256(), 0

    def turn(self, role: str, text: str) -> None:
        self.insert()
        edit = self.edits[self.at]
        self.at += 1
        if edit == "K":
            self.state = AFTER_TURN[role[:1]][self.state]
            self._write(role, text)
        elif edit == "R":
            self._write(self._next_role(), text)

    def insert(self) -> None:
        """Writes the turns that the edits insert here."""
        while self.edits[self.at : self.at + 1] == "I":
            self.at += 1
            self._write(self._next_role(), "")

    def finish(self) -> str:
        """The digest, after all turns."""
        self.insert()
        return self.digest.hexdigest()

    def _next_role(self) -> str:
        role = "assistant" if self.state in AFTER_TURN["a"] else "user"
        self.state = AFTER_TURN[role[:1]][self.state]
        return role

    def _write(self, role: str, text: str) -> None:
        self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
        self.lines += 1


def repair(conversations: DataFrame, conversation_ids: DataFrame | None = None) -> DataFrame:
    """Each conversation's faults, its cheapest edits and the digest of the repaired conversation.

    ``conversations`` has conv_id, turn, role and text; further columns are ignored.
    Turns are taken by number, those without one first. Null roles and texts count as
    empty. Repeated rows are duplicates of the first. A null conv_id is a conversation
    of its own. Conversations of which only ``conversation_ids`` tells get a row of
    zeros. An empty table gives no rows.

    The columns are ``gaps`` (turn numbers left out), ``blank``, ``duplicate``,
    ``truncated`` (each turn by its first fault), ``illegal`` (neighbours whose roles
    don't follow each other), ``cost`` and ``audit`` (the edits, one letter each), and
    ``repaired_sha256`` of the lines ``role:text``.
    """
    found = stored(find_repairs(conversations, conversation_ids))
    # The edits come first, then the turns that they apply to.
    rows = found.withColumn("is_turn", F.lit(0)).unionByName(
        _turns(conversations).withColumn("is_turn", F.lit(1)), allowMissingColumns=True
    )
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", *ORDER)
    schema = _with_id(conversations, f"{FOUND}, repaired_sha256 string")
    arrow = to_arrow_schema(schema)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, rewriter = None, None
        for batch in small_batches(batches):
            done = []
            for next_row in batch.to_pylist():
                if next_row["is_turn"]:
                    rewriter.turn(next_row["role"], next_row["text"])
                else:
                    if row:
                        done.append(row | {"repaired_sha256": rewriter.finish()})
                    row, rewriter = next_row, _Rewriter(next_row["audit"])
            yield pa.RecordBatch.from_pylist(done, arrow)
        if row:
            yield pa.RecordBatch.from_pylist([row | {"repaired_sha256": rewriter.finish()}], arrow)

    return rows.select(*schema.fieldNames()[:-1], "is_turn", "role", "text").mapInArrow(rewrite, schema)
