"""Packs tokenized documents into training sequences of a fixed length with the least unused room.

Documents become pieces of at most ``capacity`` tokens. The packing is decided
on the number of pieces of each length, of which there are at most ``capacity``,
so its cost doesn't grow with the corpus: for each kind of sequence a bitset
subset-sum over the lengths still available finds the fullest combination (the
minimum bin slack), which is then used as often as the counts allow. Spark
numbers the pieces of each length and looks their place up in that plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuelens.llm.tables import small_batches, stored
from venuelens.llm.word_encoder import encoder_from_file

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLAN = "length long, first_index long, last_index long, copies long, first_sequence long, first_offset long"


@dataclass(frozen=True)
class Filling:
    """``times`` sequences that each hold ``copies`` pieces of each ``length``."""

    times: int
    parts: tuple[tuple[int, int], ...]


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Each document's pieces: its ids and the end id, cut only where longer than ``capacity``.

    All pieces but a document's first are full. A null text is an empty one and
    gives a piece with the end id alone. Rows that share a doc_id are separate
    documents, a null doc_id is kept, and further columns are ignored.
    """
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_from_file(tokenizer_file)
        for batch in small_batches(batches):
            rows = []
            for doc_id, text in zip(*(batch.column(i).to_pylist() for i in range(2))):
                ids = encoder.encode(text or "") + end
                n = len(ids) // 4
                ends = range(n % capacity or capacity, n + 1, capacity)
                start = 0
                for piece, stop in enumerate(ends):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    start = stop
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def fullest_fillings(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Splits pieces, given as counts by length, into sequences of at most ``capacity`` tokens.

    Every sequence takes the longest piece left and the fullest combination that
    fits beside it; longer pieces are tried first, so short ones stay for later.
    """
    left = {length: n for length, n in counts.items() if n}
    fillings = []
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = {longest: 1}
        for length in _fullest_subset(left, capacity - longest):
            chosen[length] = chosen.get(length, 0) + 1
        left[longest] += 1
        times = min(left[length] // copies for length, copies in chosen.items())
        for length, copies in chosen.items():
            left[length] -= times * copies
            if not left[length]:
                del left[length]
        fillings.append(Filling(times, tuple(chosen.items())))
    return fillings


def _fullest_subset(counts: dict[int, int], room: int) -> list[int]:
    """The lengths with the largest sum up to ``room``; bit s of ``sums`` says that s can be reached."""
    mask = (1 << (room + 1)) - 1
    sums, steps = 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            more = (sums | sums << length) & mask
            if more == sums:
                break
            steps.append((length, sums))
            sums = more
        if sums >> room:
            break
    total, chosen = sums.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` with the sequence_id and the offset of each; sequences have no gaps.

    ``pieces`` must be a written table with doc_id, piece and length, as it is
    read more than once. An empty table stays empty.
    """
    spark = pieces.sparkSession
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int"))
    sizes = stored(pieces.groupBy("length", "salt").count())
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}

    # A few rows for each of at most `capacity` lengths, however many pieces there are.
    plan, used, sequence = [], dict.fromkeys(counts, 0), 0
    for filling in fullest_fillings(counts, capacity):
        offset = 0
        for length, copies in filling.parts:
            last = used[length] + filling.times * copies
            plan.append((length, used[length], last, copies, sequence, offset))
            used[length] = last
            offset += copies * length
        sequence += filling.times

    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("length", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "piece")) - 1
    numbered = pieces.withColumn("rank", rank).join(first, ["length", "salt"])
    numbered = numbered.withColumn("index", F.col("before") + F.col("rank")).drop("salt", "before", "rank")
    places = F.broadcast(spark.createDataFrame(plan, PLAN))
    within = (numbered["index"] >= places["first_index"]) & (numbered["index"] < places["last_index"])
    nth = F.col("index") - F.col("first_index")
    return (
        numbered.join(places, (numbered["length"] == places["length"]) & within)
        .withColumn("sequence_id", F.col("first_sequence") + F.floor(nth / F.col("copies")))
        .withColumn("offset", F.col("first_offset") + nth % F.col("copies") * numbered["length"])
        .select(*[pieces[c] for c in pieces.columns if c != "salt"], "sequence_id", "offset")
    )


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Where each piece of each document lies in training sequences of ``capacity`` tokens."""
    return pack(stored(token_pieces(docs, tokenizer_file, end_id, capacity)), capacity)
