"""Packing without padding: every token in one place, and all sequences full or a power of two long."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from venuelens.llm.harmonic_packing import pack_harmonically, piece_lengths

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_sequences_have_no_padding(spark):
    rnd = random.Random(2)
    words = ["The", "naïve", "中文", "it's", "42", "Straße,", "İx", "\n\n", "\t", "end."]
    texts = [None, "", "  ", "word " * 900, *[" ".join(rnd.choices(words, k=rnd.randint(1, 200))) for _ in range(60)]]
    rows = [*enumerate(texts), (None, "no id")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, start int").repartition(3)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in pack_harmonically(docs, TOKENIZER, capacity=256).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for doc_id, text in rows:
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"), 0
        for piece in sorted(pieces[doc_id], key=lambda p: p.start):
            assert (piece.start, piece.doc_tokens) == (at, len(ids))
            assert piece.ids_crc32 == zlib.crc32(ids[at : at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for piece in sorted(parts, key=lambda p: p.offset):
            assert piece.offset == at
            at += piece.length
        assert at <= 256 and at & (at - 1) == 0


def test_cuts_are_powers_of_two():
    assert piece_lengths(1000, 256) == [256, 256, 256, 128, 64, 32, 8]
    assert piece_lengths(1, 256) == [1]


def test_empty_tables_and_other_capacities(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack_harmonically(empty, TOKENIZER).count() == 0
    with pytest.raises(ValueError):
        pack_harmonically(empty, TOKENIZER, capacity=1000)
