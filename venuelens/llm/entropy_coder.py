"""Range asymmetric numeral system (rANS) for token ids, vectorised over interleaved lanes.

A block's ids are dealt out to lanes in turn; each lane has its own 64-bit state
and all lanes share one frequency table and one stream of 32-bit words. A block
starts with its lanes' states, so it can be decoded without any other block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SCALE_BITS = 20  # frequencies of a table sum to 2**20, so it can hold a million symbols
LOWEST_STATE = np.uint64(1 << 31)
WORD = np.uint64(32)
LANES = 4096


@dataclass(frozen=True)
class FrequencyTable:
    """Symbols in ascending order with their frequencies, which sum to 2**SCALE_BITS."""

    symbols: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> FrequencyTable:
        """A table in which every symbol of ``ids`` has a share near its own, and 1 at least."""
        counts = np.bincount(ids)
        symbols = np.flatnonzero(counts)
        counts, total = counts[symbols], 1 << SCALE_BITS
        if len(symbols) > total:
            raise ValueError(f"a table holds at most {total} different ids")
        frequencies = 1 + counts * (total - len(symbols)) // max(1, len(ids))
        if len(symbols):
            frequencies[np.argmax(frequencies)] += total - frequencies.sum()
        return cls(symbols.astype("<u4"), frequencies.astype("<u4"))

    def starts(self) -> np.ndarray:
        return np.cumsum(self.frequencies, dtype=np.uint64) - self.frequencies


class BlockEncoder:
    """Encodes blocks of ids that all occur in ``table``."""

    def __init__(self, table: FrequencyTable):
        size = int(table.symbols[-1]) + 1 if len(table.symbols) else 0
        self.frequency, self.start = np.zeros(size, np.uint64), np.zeros(size, np.uint64)
        self.frequency[table.symbols], self.start[table.symbols] = table.frequencies, table.starts()

    def encode(self, ids: np.ndarray) -> bytes:
        lanes = min(LANES, len(ids))
        state, words = np.full(lanes, LOWEST_STATE), []
        for at in reversed(range(0, len(ids), lanes or 1)):
            step = ids[at : at + lanes]
            x, f = state[: len(step)], self.frequency[step]
            full = x >> np.uint64(63 - SCALE_BITS) >= f
            words.append(x[full].astype("<u4"))
            x[full] >>= WORD
            times, rest = np.divmod(x, f)
            x[:] = (times << np.uint64(SCALE_BITS)) + rest + self.start[step]
        return state.astype("<u8").tobytes() + b"".join(w.tobytes() for w in reversed(words))


class BlockDecoder:
    """Decodes blocks that were encoded with ``table``."""

    def __init__(self, table: FrequencyTable):
        self.symbols, self.start = table.symbols, table.starts()
        self.frequency = table.frequencies.astype(np.uint64)
        self.slots = np.repeat(np.arange(len(table.symbols), dtype=np.uint32), table.frequencies)

    def decode(self, block: bytes, n: int) -> np.ndarray:
        """The ``n`` ids of ``block``."""
        lanes = min(LANES, n)
        state = np.frombuffer(block, "<u8", lanes).copy()
        words, read = np.frombuffer(block, "<u4", offset=8 * lanes), 0
        ids, mask = np.empty(n, "<u4"), np.uint64((1 << SCALE_BITS) - 1)
        for at in range(0, n, lanes or 1):
            x = state[: n - at]
            rest = x & mask
            slot = self.slots[rest]
            ids[at : at + lanes] = self.symbols[slot]
            x[:] = self.frequency[slot] * (x >> np.uint64(SCALE_BITS)) + rest - self.start[slot]
            empty = np.flatnonzero(x < LOWEST_STATE)
            x[empty] = x[empty] << WORD | words[read : read + len(empty)]
            read += len(empty)
        return ids
