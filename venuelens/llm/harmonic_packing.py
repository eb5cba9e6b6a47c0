"""Packs tokenized documents into training sequences without any padding, each worker on its own.

Harmonic packing sorts pieces into classes by the largest k for which k of them fit
into a sequence, and fills each sequence with k pieces of one class. Documents may
be cut here, so every piece gets the length capacity / k for a power of two k:
then k pieces fill a sequence exactly. What is left at a worker's end goes into
shorter sequences whose lengths are powers of two as well, which need no padding.

No class ever looks at another worker's pieces, so the job is a single pass over the
documents without a shuffle, however large the corpus is.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.llm.tables import small_batches
from venuelens.llm.word_encoder import encoder_from_file

PLACED = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
#: Sequences that one task can number before its ids would meet those of the next.
SEQUENCES_A_TASK = 1 << 40


def piece_lengths(tokens: int, capacity: int) -> list[int]:
    """Cuts ``tokens`` into full sequences and then the powers of two that make up the rest, longest first."""
    full, rest = divmod(tokens, capacity)
    powers = [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    return [capacity] * full + powers


class HarmonicSequences:
    """Places pieces whose lengths divide ``capacity``; ``first_id`` is the first sequence's number."""

    def __init__(self, capacity: int, first_id: int = 0):
        self.capacity, self.next_id = capacity, first_id
        self.waiting: dict[int, list[tuple]] = {}

    def add(self, piece: tuple, length: int) -> list[tuple]:
        """Takes a piece and returns the sequence that it completes, if it does."""
        waiting = self.waiting.setdefault(length, [])
        waiting.append(piece)
        return self._placed(length, self.capacity // length) if len(waiting) * length == self.capacity else []

    def rest(self) -> list[tuple]:
        """The pieces still waiting, in sequences whose lengths are powers of two."""
        placed = []
        for length, waiting in self.waiting.items():
            while waiting:
                placed += self._placed(length, 1 << (len(waiting).bit_length() - 1))
        return placed

    def _placed(self, length: int, count: int) -> list[tuple]:
        waiting, sequence = self.waiting[length], self.next_id
        self.next_id += 1
        chosen, waiting[:count] = waiting[:count], []
        return [(*piece, sequence, i * length) for i, piece in enumerate(chosen)]


def pack_harmonically(docs: DataFrame, tokenizer_file: str, end_id: int = 2, capacity: int = 4096) -> DataFrame:
    """Where each piece of each document lies in sequences of ``capacity`` tokens, a power of two.

    ``tokenizer_file`` holds a tokenizer that lower-cases and drops white space;
    ``end_id`` ends each document. A null text is an empty one and gives one piece
    with the end id. Rows that share a doc_id are separate documents, a null doc_id
    is kept, further columns are ignored, and an empty table gives no rows.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError(f"capacity must be a power of two, not {capacity}")
    end = end_id.to_bytes(4, "little")
    names = [part.split()[0] for part in PLACED.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)], names)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_from_file(tokenizer_file, lower_case=True)
        sequences = HarmonicSequences(capacity, TaskContext.get().partitionId() * SEQUENCES_A_TASK)
        for batch in small_batches(batches):
            rows = []
            for doc_id, text in zip(*(batch.column(i).to_pylist() for i in range(2))):
                ids = encoder.encode(text or "") + end
                tokens, start = len(ids) // 4, 0
                for length in piece_lengths(tokens, capacity):
                    crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                    rows += sequences.add((doc_id, start, length, crc, tokens), length)
                    start += length
            if rows:
                yield batch_of(rows)
        if rows := sequences.rest():
            yield batch_of(rows)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(place, PLACED)
