"""Words of document batches as numpy arrays, with 64-bit hashes of words, word windows and lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time; bounds the memory of every step below.
CHUNK_BYTES = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15 | 5)


def byte_class(characters: bytes) -> np.ndarray:
    """A 256-entry table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[np.frombuffer(characters, np.uint8)] = True
    return table


#: Word bytes of the pattern ``[^\x20\x09-\x0D]+``.
NOT_SPACE = ~byte_class(b" \t\n\v\f\r")


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]


class _Powers:
    """Powers of the hash multiplier and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            inverse = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
            for name, base in (("up", _MULTIPLIER), ("down", inverse)):
                powers = np.full(size, base, np.uint64)
                powers[0] = 1
                setattr(self, name, np.multiply.accumulate(powers))
        return self.up, self.down


_POWERS = _Powers()


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each range; starts and ends must both ascend.

    Prefix sums of a polynomial give every range in constant time, however much
    the ranges overlap.
    """
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = int(starts[at])
        to = max(at + 1, int(np.searchsorted(ends, base + CHUNK_BYTES, "right")))
        part = values[base:int(ends[to - 1])]
        up, down = _POWERS.upto(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[:len(part)], out=sums[1:])
        low, high = starts[at:to] - base, ends[at:to] - base
        out[at:to] = (sums[high] - sums[low]) * down[low] + (high - low).astype(np.uint64)
        at = to
    return mix(out)


class Words:
    """The words of several texts.

    Word ``w`` takes the bytes ``starts[w]:ends[w]`` of ``buffer``; text ``i`` has
    the words ``first[i]:first[i + 1]`` and the bytes from ``text_starts[i]`` to
    one byte before ``text_starts[i + 1]``.
    """

    def __init__(self, texts: list[bytes], word_bytes: np.ndarray = NOT_SPACE) -> None:
        self.buffer = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.text_starts = np.concatenate([[0], np.cumsum(sizes + 1)])
        inside = np.zeros(len(self.buffer) + 1, bool)
        inside[1:] = word_bytes[self.buffer]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A hash of each word, with A-Z taken as a-z if ``lower``."""
        return range_hashes((_LOWER_VALUES if lower else _BYTE_VALUES)[self.buffer], self.starts, self.ends)

    def byte_range_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return range_hashes(_BYTE_VALUES[self.buffer], starts, ends)

    def text_of_words(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, size: int) -> np.ndarray:
        """The first word of each window of ``size`` consecutive words of one text."""
        left = np.repeat(self.first[1:], self.counts) - np.arange(len(self.starts))
        return np.flatnonzero(left >= size)


def as_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """UTF-8 bytes of each text; null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def chunks(texts: list, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slices of consecutive texts of about ``limit`` bytes, or of one longer text."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield slice(start, i)
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield slice(start, len(texts))


def with_columns(batch: pa.RecordBatch, added: dict[str, pa.Array]) -> pa.RecordBatch:
    """The batch with further columns at its end."""
    return pa.RecordBatch.from_arrays([*batch.columns, *added.values()], [*batch.schema.names, *added])
