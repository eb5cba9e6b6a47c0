"""Byte-level BPE from a file of token ranks: ids with their characters, and back to bytes.

The ranks file has a base64 token and its rank on every line. The tokenizers
library does the merging; as it works on characters, every byte is written as a
printable character, and decoding reverses that table.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from venuelens.llm.tables import small_batches
from venuelens.llm.word_encoder import WordEncoder, byte_characters

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def tokenizer_from_ranks(ranks: dict[bytes, int]) -> Tokenizer:
    """A tokenizer that joins the neighbours whose union has the lowest rank, as the ranks ask for.

    The library wants pairs in order instead of ranks, so each token gives one
    pair for every way of cutting it into two tokens.
    """
    characters = byte_characters()
    written = {token: "".join(characters[b] for b in token) for token in ranks}
    pairs = [
        (written[token[:cut]], written[token[cut:]])
        for token in sorted(ranks, key=ranks.get)
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    vocabulary = {written[token]: rank for token, rank in ranks.items()}
    tokenizer = Tokenizer(models.BPE(vocab=vocabulary, merges=pairs, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer


@functools.lru_cache(maxsize=2)
def _encoder(path: str) -> tuple[WordEncoder, np.ndarray]:
    ranks = read_ranks(path)
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    lengths[list(ranks.values())] = [len(token) for token in ranks]
    return WordEncoder(tokenizer_from_ranks(ranks)), lengths


@functools.lru_cache(maxsize=2)
def _token_bytes(path: str) -> list[bytes]:
    """The bytes of each id, by way of the characters that the tokenizer knows it by."""
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    vocabulary = _encoder(path)[0].tokenizer.get_vocab()
    table = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        table[i] = bytes(map(byte_of.__getitem__, token))
    return table


def character_starts(text: str, lengths: np.ndarray) -> np.ndarray:
    """The character in which each token begins, from the tokens' lengths in bytes.

    Tokens that begin inside a character of several bytes get that character.
    """
    raw = np.frombuffer(text.encode("utf-8"), np.uint8)
    character = np.cumsum(raw & 0xC0 != 0x80) - 1
    return character[np.cumsum(lengths) - lengths]


def encode_documents(docs: DataFrame, ranks_file: str, offsets: bool = True) -> DataFrame:
    """doc_id with ``ids`` and, for each id, the character it begins in (``starts``, if ``offsets``).

    A null text is an empty one and has no ids. Every row gives a row, repeated
    and null doc_ids too; further columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, lengths = _encoder(ranks_file)
        for batch in small_batches(batches):
            texts = [text or "" for text in batch.column(1).to_pylist()]
            ids = [np.frombuffer(encoder.encode(text), "<i4") for text in texts]
            columns = {"doc_id": batch.column(0), "ids": pa.array(ids, pa.list_(pa.int32()))}
            if offsets:
                starts = [character_starts(text, lengths[x]) for text, x in zip(texts, ids)]
                columns["starts"] = pa.array(starts, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, ids array<int>" + ", starts array<int>" * offsets
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes of its ``ids``; other columns stay.

    Bytes, not text: ids may begin or end inside a character. Null ids decode to
    no bytes.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _token_bytes(ranks_file)
        for batch in small_batches(batches):
            decoded = [b"".join(map(table.__getitem__, ids or ())) for ids in batch.column("ids").to_pylist()]
            columns = [*batch.columns, pa.array(decoded, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "decoded"])

    encoded = encoded.select(*[c for c in encoded.columns if c != "decoded"])
    return encoded.mapInArrow(decode, StructType([*encoded.schema, StructField("decoded", BinaryType())]))
