"""Writes a corpus as compressed token ids and reads it back in parallel.

The file format is a folder of Parquet files in ascending doc_id order. Each row
is a segment of whole documents, with

- ``part`` and ``first_token``: the file's number, and the segment's place in it;
- ``doc_id`` and ``n_tokens``: the segment's documents and their lengths;
- ``symbols`` and ``frequencies``: the frequency table that its blocks share
  (unsigned 32-bit, little-endian);
- ``block_tokens``, ``block_start``, ``block_crc32``: for every block of ids its
  size, its first byte in ``payload`` and the checksum of its ids. A block can be
  decoded from there on its own;
- ``payload``: the blocks, coded by :mod:`venuelens.llm.entropy_coder`.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelens.llm.entropy_coder import BlockDecoder, BlockEncoder, FrequencyTable
from venuelens.llm.tables import small_batches
from venuelens.llm.word_encoder import encoder_from_file

SEGMENT_TOKENS = 1 << 22
BLOCK_TOKENS = 1 << 19
SEGMENT = pa.schema(
    [
        ("part", pa.int32()),
        ("first_token", pa.int64()),
        ("doc_id", pa.list_(pa.int64())),
        ("n_tokens", pa.list_(pa.int64())),
        ("symbols", pa.binary()),
        ("frequencies", pa.binary()),
        ("block_tokens", pa.list_(pa.int32())),
        ("block_start", pa.list_(pa.int64())),
        ("block_crc32", pa.list_(pa.int64())),
        ("payload", pa.binary()),
    ]
)
SEGMENT_DDL = (
    "part int, first_token long, doc_id array<long>, n_tokens array<long>, symbols binary, frequencies binary, "
    "block_tokens array<int>, block_start array<long>, block_crc32 array<long>, payload binary"
)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 2) -> None:
    """Encodes every text, ends it with ``end_id`` and writes all ids to ``folder``, a new path.

    A null text is an empty one. A null doc_id comes first; rows that share a
    doc_id are separate documents, ordered by text. Further columns are ignored.
    An empty table gives files without rows.
    """
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = encoder_from_file(tokenizer_file), TaskContext.get().partitionId()
        doc_ids, texts, held, first = [], [], 0, 0
        for batch in small_batches(batches):
            for doc_id, text in zip(*(batch.column(i).to_pylist() for i in range(2))):
                ids = encoder.encode(text or "") + end
                doc_ids.append(doc_id)
                texts.append(ids)
                held += len(ids) // 4
                if held >= SEGMENT_TOKENS:
                    yield _segment(part, first, doc_ids, texts)
                    doc_ids, texts, held, first = [], [], 0, first + held
        if doc_ids:
            yield _segment(part, first, doc_ids, texts)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows.mapInArrow(encode, SEGMENT_DDL).write.mode("errorifexists").parquet(folder)


def _segment(part: int, first: int, doc_ids: list, texts: list[bytes]) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(texts), "<u4")
    table = FrequencyTable.of(ids)
    encoder = BlockEncoder(table)
    blocks = [ids[at : at + BLOCK_TOKENS] for at in range(0, len(ids), BLOCK_TOKENS)]
    coded = [encoder.encode(b) for b in blocks]
    row = {
        "part": part,
        "first_token": first,
        "doc_id": doc_ids,
        "n_tokens": [len(x) // 4 for x in texts],
        "symbols": table.symbols.tobytes(),
        "frequencies": table.frequencies.tobytes(),
        "block_tokens": [len(b) for b in blocks],
        "block_start": np.cumsum([0, *map(len, coded)])[:-1].tolist(),
        "block_crc32": [zlib.crc32(b) for b in blocks],
        "payload": b"".join(coded),
    }
    return pa.RecordBatch.from_pylist([row], SEGMENT)


def segment_ids(segment: dict) -> np.ndarray:
    """All ids of a segment; raises if a block's checksum doesn't match."""
    table = FrequencyTable(np.frombuffer(segment["symbols"], "<u4"), np.frombuffer(segment["frequencies"], "<u4"))
    decoder, payload, found = BlockDecoder(table), memoryview(segment["payload"]), []
    starts = segment["block_start"]
    for n, start, stop, crc in zip(segment["block_tokens"], starts, [*starts[1:], None], segment["block_crc32"]):
        ids = decoder.decode(payload[start:stop], n)
        if zlib.crc32(ids) != crc:
            raise ValueError(f"damaged block at byte {start} of part {segment['part']}, token {segment['first_token']}")
        found.append(ids)
    return np.concatenate(found)


def read_documents(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """The documents of token files: doc_id, start (ids before it in all files), n_tokens, ids_crc32, ids (binary).

    Every block is decoded and checked either way; without ``with_ids`` the ids stay out of the table.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            segment = batch.to_pylist()[0]
            ids = memoryview(segment_ids(segment)).cast("B")
            n = np.array(segment["n_tokens"], np.int64)
            starts = np.cumsum(n) - n
            texts = [ids[4 * s : 4 * (s + k)] for s, k in zip(starts.tolist(), n.tolist())]
            for at in range(0, len(n), 1024):
                some = slice(at, at + 1024)
                columns = {
                    "part": pa.array([segment["part"]] * len(texts[some]), pa.int32()),
                    "doc_id": pa.array(segment["doc_id"][some], pa.int64()),
                    "start_in_part": pa.array(segment["first_token"] + starts[some]),
                    "n_tokens": pa.array(n[some]),
                    "ids_crc32": pa.array([zlib.crc32(x) for x in texts[some]], pa.int64()),
                }
                if with_ids:
                    columns["ids"] = pa.array([bytes(x) for x in texts[some]], pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    files = spark.read.parquet(folder)
    # One row for each file, so the window and the broadcast stay small.
    size = F.expr("aggregate(n_tokens, 0L, (a, b) -> a + b)")
    sizes = files.groupBy("part").agg(F.sum(size).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    columns = "part int, doc_id long, start_in_part long, n_tokens long, ids_crc32 long"
    found = files.mapInArrow(decode, columns + ", ids binary" * with_ids)
    start = (F.col("before") + F.col("start_in_part")).alias("start")
    found = found.join(F.broadcast(parts), "part").withColumn("start", start)
    return found.select("doc_id", "start", "n_tokens", "ids_crc32", *["ids"] * with_ids)
