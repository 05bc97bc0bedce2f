"""Remove byte strings that an earlier document has too, with suffix arrays.

Strings that several documents may share are brought together by
:mod:`riskflow.llm.blocks`.  Each owner sorts the suffixes of its strings in
two stages: only suffixes smaller than their successor (one byte further) are
sorted directly, the others follow from them in one scan over the buckets of
first bytes.  Neighbours in that order which have a whole window in common are
the repeats.

Defined results for odd rows: a missing text counts as empty and keeps its row;
a missing ``doc_id`` counts as later than every other and comes back missing;
rows with the same ``doc_id`` never remove each other's bytes; texts shorter
than a window stay whole; an empty table gives an empty result.  Columns other
than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.llm.blocks import NO_ID, Runs, covered, cut_runs, earlier_windows, sliding_min
from riskflow.llm.words import column_bytes, eight_bytes, mix, ranges

WINDOW = 50
#: Bytes of the grams whose smallest hash names a window.
GRAM = 24
_STEP = 1 << 17
_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


def gram_hashes(eights: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Hashes of the 24-byte grams from ``start`` to ``stop``."""
    x = eights[start:stop] * _A
    x ^= x >> np.uint64(32)
    for k, odd in ((8, _B), (16, _C)):
        x += eights[start + k:stop + k]
        x *= odd
        x ^= x >> np.uint64(31)
    return x


def byte_runs(table: pa.Table, window: int) -> Runs:
    data, offsets = column_bytes(table["text"])
    eights, n = eight_bytes(data), max(0, int(offsets[-1]) - window + 1)
    width = window - GRAM + 1
    minimum = np.empty(n, np.uint64)
    for a in range(0, n, _STEP):
        b = min(n, a + _STEP)
        minimum[a:b] = sliding_min(gram_hashes(eights, a, b + width - 1), width)
    text, first, count = cut_runs(minimum, offsets, window)
    return Runs(data, minimum[first], text, first, count, first, first + count + window - 1, functools.partial(window_digests, eights, window))


def window_digests(eights: np.ndarray, window: int, at: np.ndarray) -> np.ndarray:
    """Two hashes of the ``window`` bytes from each position in ``at`` on."""
    out = np.zeros((len(at), 2), np.uint64)
    for k in [*range(0, window - 8, 8), window - 8]:
        here = eights[at + k]
        out[:, 0] = mix(out[:, 0] * _A + here)
        out[:, 1] = mix(out[:, 1] * _B + here * _C)
    return out


def sort_by_prefix(data: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """``at``, ordered by the ``depth`` bytes (in steps of eight) from each position on."""
    eights = eight_bytes(data)
    key = eights[at].byteswap()
    order = np.argsort(key)
    key = key[order]
    change = np.concatenate([[True], key[1:] != key[:-1]]) if len(at) else np.zeros(0, bool)
    tied = np.arange(len(at))
    for step in range(8, depth, 8):
        alone = change & np.concatenate([change[1:], [True]]) if len(change) else change
        tied, group = tied[~alone], (np.cumsum(change) - 1)[~alone]
        if not len(tied):
            break
        now = order[tied]
        key = eights[at[now] + step].byteswap()
        by_key = np.argsort(key)
        sorted_key = key[by_key]
        rank = np.empty(len(key), np.int64)
        rank[by_key] = np.cumsum(np.concatenate([[0], sorted_key[1:] != sorted_key[:-1]]))
        both = (group << 32) | rank
        again = np.argsort(both)
        order[tied] = now[again]
        both = both[again]
        change = np.concatenate([[True], both[1:] != both[:-1]])
    return at[order]


def two_stage_suffixes(data: np.ndarray, n: int, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The positions below ``n`` marked in ``wanted``, in the order of their suffixes' first ``depth`` bytes."""
    data = data.copy()
    data[n:n + 2] = 0, 255  # the text ends with a suffix that is smaller than its successor
    text = data[:n + 2]
    change = np.flatnonzero(text[1:] != text[:-1])
    rising = np.repeat(text[change + 1] > text[change], np.diff(change, prepend=-1))[:n + 1]
    needed = np.concatenate([wanted[:n], [False]])
    # A falling suffix gets its place from its successor, so that one is needed up to the next rising one.
    last = np.flatnonzero(needed[:-1] & ~needed[1:] & ~rising[:-1])
    rises = np.flatnonzero(rising)
    needed[ranges(last + 1, rises[np.searchsorted(rises, last + 1)] - last)] = True
    direct = sort_by_prefix(data, np.flatnonzero(rising & needed), depth)
    limits = np.searchsorted(text[direct], np.arange(257))
    falling = needed & ~rising
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []
    for byte in range(256):
        level = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        bucket = []
        while len(level):
            bucket.append(level)
            before = level - 1
            level = before[falling[before] & (text[before] == byte)]
        bucket.append(direct[limits[byte]:limits[byte + 1]])
        bucket = np.concatenate(bucket)
        out.append(bucket)
        before = bucket - 1
        before = before[falling[before] & (text[before] > byte)]
        if len(before):
            first = text[before]
            order = np.argsort(first, kind="stable")
            before, first = before[order], first[order]
            edges = np.flatnonzero(np.diff(first, prepend=first[0])).tolist()
            for a, b in zip([0, *edges], [*edges, len(before)], strict=True):
                waiting[first[a]].append(before[a:b])
    found = np.concatenate(out)
    return found[needed[found] & np.concatenate([wanted[:n], [False]])[found]]


def common_prefix_reaches(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix of ``order`` but the first has ``length`` (at least eight) bytes in common with the one before it."""
    eights = eight_bytes(data)
    out = np.ones(max(0, len(order) - 1), bool)
    for k in [*range(0, length - 8, 8), length - 8]:
        here = eights[order + k]
        out &= here[1:] == here[:-1]
    return out


def compare_strings(strings: pa.Array, doc: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = column_bytes(strings)
    count = np.diff(offsets) - window + 1
    at = ranges(offsets[:-1], count)
    wanted = np.zeros(int(offsets[-1]), bool)
    wanted[at] = True
    order = two_stage_suffixes(data, int(offsets[-1]), wanted, window)
    group = np.flatnonzero(np.concatenate([[True], ~common_prefix_reaches(data, order, window)])) if len(order) else np.zeros(0, np.int64)
    owner = np.zeros(int(offsets[-1]), np.int64)
    owner[at] = np.repeat(doc, count)
    held = owner[order]
    earlier = np.zeros(int(offsets[-1]), bool)
    if len(order):
        earlier[order] = np.repeat(np.minimum.reduceat(held, group), np.diff(group, append=len(order))) < held
    return count, earlier[at]


def whole_characters(gone: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``gone`` and the other bytes of the UTF-8 characters that it touches."""
    inner = data & 0xC0 == 0x80
    inner[offsets[:-1][offsets[:-1] < len(data)]] = False
    for _ in range(3):  # a character has at most three bytes after its first
        gone[:-1] |= gone[1:] & inner[1:]
    for _ in range(3):
        gone[1:] |= gone[:-1] & inner[1:]
    return gone


def remove_bytes(table: pa.Table, windows: np.ndarray, window: int, characters: bool = False) -> pa.Table:
    data, offsets = column_bytes(table["text"])
    n = int(offsets[-1])
    gone = covered(windows, n, window)
    if characters:
        gone = whole_characters(gone, data[:n], offsets)
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before, after = np.concatenate([[False], gone]), np.concatenate([gone, [False]])
    start = np.flatnonzero(after & (~before | edge))
    end = np.flatnonzero(before & (~after | edge))
    kept = np.concatenate([[0], np.cumsum(~gone)])[offsets]
    text = np.searchsorted(offsets, start, side="right") - 1
    spans = pa.StructArray.from_arrays([pa.array(start - offsets[text]), pa.array(end - offsets[text])], names=["start", "end"])
    return pa.table({
        "doc_id": table["doc_id"],
        "text_hash": table["text_hash"],
        "kept": pa.Array.from_buffers(pa.binary(), table.num_rows, [None, pa.py_buffer(kept.astype(np.int32)), pa.py_buffer(data[:n][~gone])]),
        "removed": pa.ListArray.from_arrays(pa.array(np.searchsorted(start, offsets), pa.int32()), spans),
    })


def remove_repeated_bytes(documents: DataFrame, window: int = WINDOW, carried: tuple[str, ...] = (), characters: bool = False) -> DataFrame:
    """(doc_id, text_hash, kept, removed) per row of ``documents``: the bytes left, and the byte ranges taken out.

    A byte goes if a string of ``window`` bytes around it also starts in a
    document with a smaller ``doc_id``.  Strings are judged on the input, not
    on what is left.  ``window`` is at least 32.  Columns named in ``carried``
    come back too, in a struct of that name.  With ``characters``, a character
    of which a byte goes does so whole, and what is left is valid UTF-8.
    """
    if window < 32:
        raise ValueError("window must be at least 32 bytes")
    out = earlier_windows(documents, functools.partial(byte_runs, window=window), functools.partial(compare_strings, window=window),
                          functools.partial(remove_bytes, window=window, characters=characters), "doc_id long, text_hash long, kept binary, removed array<struct<start: long, end: long>>", carried)
    return out.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
