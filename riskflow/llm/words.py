"""Words of many texts at once, as positions in one byte array.

Texts arrive as Arrow columns; all work here is on whole numpy arrays, so a
batch of documents costs a few dozen array operations, not one call per word.
"""

from __future__ import annotations

import ctypes
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: The bytes that separate words: tab, line feed, vertical tab, form feed, carriage return, space.
SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD2 = np.uint64(0xC2B2AE3D27D4EB4F)
_PADDING = 64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(32))
    x *= _ODD
    x ^= x >> np.uint64(29)
    x *= _ODD2
    x ^= x >> np.uint64(32)
    return x


def column_bytes(column: pa.Array | pa.ChunkedArray, after: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text or binary column, each value followed by ``after``, and where each value starts.

    The array has 64 more zero bytes than the last offset says, so eight
    bytes can be read from any position.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_binary())
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None and raw.size else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if not after:
        return np.concatenate([data, np.zeros(_PADDING, np.uint8)]), offsets
    moved = offsets + len(after) * np.arange(len(offsets))
    out = np.zeros(moved[-1] + _PADDING, np.uint8)
    inside = np.ones(moved[-1], bool)
    for k, byte in enumerate(after):
        ends = moved[1:] - len(after) + k
        inside[ends] = False
        out[ends] = byte
    out[:moved[-1]][inside] = data
    return out, moved


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """A view whose element i is the eight bytes from position i on, as one little-endian number."""
    return np.ndarray((max(0, len(data) - 7),), np.dtype("<u8"), data, 0, (1,))


def release_memory() -> None:
    """Give freed memory back to the system, since a Python worker stays alive after its task."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


@dataclass
class Words:
    """``data[start[i]:end[i]]`` is word i; words of text t are ``first[t]`` to ``first[t + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return hash_slices(self.data, self.start, self.end)


def split_words(column: pa.Array | pa.ChunkedArray, lower: bool = False, separators: np.ndarray = SPACES) -> Words:
    data, offsets = column_bytes(column, b" ")
    if lower:
        data = LOWER[data]
    gap = separators[data[:offsets[-1]]]
    edges = np.flatnonzero(gap != np.concatenate([[True], gap[:-1]]))
    start, end = edges[0::2], edges[1::2]
    return Words(data, start, end, np.searchsorted(start, offsets))


def hash_slices(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``data[start:end]`` for each pair, eight bytes a step."""
    eights = eight_bytes(data)
    length = end - start
    out = length.astype(np.uint64) * _ODD2
    at, live = start, np.arange(len(start))
    left = length
    while len(live):
        short = np.minimum(left, 8).astype(np.uint64)
        mask = np.uint64(0xFFFFFFFFFFFFFFFF) >> ((np.uint64(8) - short) * np.uint64(8))
        out[live] = mix(out[live] ^ (eights[at] & mask))
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    return out


def ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers start[i], start[i] + 1, ... (count[i] of them) for every i, one after the other."""
    total = int(count.sum())
    before = np.cumsum(count) - count
    return np.repeat(start - before, count) + np.arange(total)


def slices(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """``data[start:end]`` for each pair, as an Arrow column."""
    count = end - start
    offsets = np.concatenate([[0], np.cumsum(count)]).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(data[ranges(start, count)])])
