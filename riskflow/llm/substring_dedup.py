"""Remove word sequences that an earlier document has too, by super-k-mers.

Consecutive windows of words that share a minimiser (the smallest hash of the
six-word grams inside) travel as one packed string to the minimiser's owner
(:mod:`riskflow.llm.blocks`).  There, equal windows get equal numbers by
sorting: first numbers for words, then for ever longer sequences of them.

Defined results for odd rows: a missing text counts as empty and keeps its row;
a missing ``doc_id`` counts as later than every other and comes back missing;
rows with the same ``doc_id`` never remove each other's words; documents of
fewer words than a window stay whole; an empty table gives an empty result.
Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.llm.blocks import NO_ID, Runs, covered, cut_runs, earlier_windows, sliding_min
from riskflow.llm.words import mix, ranges, slices, split_words

WINDOW = 50
#: Words of the grams whose smallest hash names a window.
GRAM = 6


def word_runs(table: pa.Table, window: int) -> Runs:
    words = split_words(table["text"])
    word = words.hashes()
    n = max(0, len(word) - GRAM + 1)
    gram = word[:n].copy()
    for k in range(1, GRAM):
        gram = mix(gram) + word[k:k + n]
    width = window - GRAM + 1
    minimum = sliding_min(mix(gram), width) if len(word) >= window else np.zeros(0, np.uint64)
    text, first, count = cut_runs(minimum, words.first, window)
    return Runs(words.data, minimum[first], text, first, count, words.start[first], words.end[first + count + window - 2],
                functools.partial(window_digests, word, window))


def window_digests(word: np.ndarray, window: int, at: np.ndarray) -> np.ndarray:
    """Two hashes of the ``window`` words from each position in ``at`` on, put together from ever longer sequences."""
    out = np.empty((len(at), 2), np.uint64)
    for k, odd in enumerate((np.uint64(3), np.uint64(5)) if len(at) else ()):
        part, span = mix(word * odd), 1
        while span * 2 <= window:
            part = mix(part[:-span] * odd + part[span:])
            span *= 2
        out[:, k] = mix(part[at] * odd + part[at + window - span])
    return out


def number_windows(word: np.ndarray, window: int) -> np.ndarray:
    """Equal numbers for equal windows of ``window`` numbers; one for each position where a window fits."""
    span = 1
    while span < window:
        bits = max(1, int(word.max()).bit_length())
        shifts = [min(k * span, window - span) for k in range(min(63 // bits, -(-window // span)))]
        n = len(word) - shifts[-1]
        packed = np.zeros(n, np.int64)
        for shift in shifts:
            packed = (packed << bits) | word[shift:shift + n]
        order = np.argsort(packed)
        packed = packed[order]
        word = np.empty(n, np.int64)
        word[order] = np.cumsum(np.concatenate([[0], packed[1:] != packed[:-1]]))
        span += shifts[-1]
    return word


def compare_strings(strings: pa.Array, doc: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(strings)
    count = words.counts() - window + 1
    if not len(count):
        return count, np.zeros(0, bool)
    code = slices(words.data, words.start, words.end).dictionary_encode().indices.to_numpy().astype(np.int64)
    number = number_windows(code, window)[ranges(words.first[:-1], count)]
    held = np.repeat(doc, count)
    first = np.full(int(number.max()) + 1, NO_ID)
    np.minimum.at(first, number, held)
    return count, first[number] < held


def remove_words(table: pa.Table, windows: np.ndarray, window: int) -> pa.Table:
    words = split_words(table["text"])
    kept = np.flatnonzero(~covered(windows, len(words.start), window))
    of = words.text_of()[kept]
    size = words.end[kept] - words.start[kept]
    last = np.concatenate([of[1:] != of[:-1], [True]]) if len(of) else np.zeros(0, bool)
    size += ~last  # one space after each kept word but the last of a text
    data = words.data[ranges(words.start[kept], size)]
    ends = np.cumsum(size)
    data[ends[~last] - 1] = 32
    offsets = np.concatenate([[0], ends])[np.searchsorted(of, np.arange(table.num_rows + 1))]
    return pa.table({
        "doc_id": table["doc_id"],
        "text_hash": table["text_hash"],
        "kept": pa.Array.from_buffers(pa.string(), table.num_rows, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]),
        "n_words": pa.array(words.counts(), pa.int64()),
        "n_removed": pa.array(words.counts() - np.bincount(of, minlength=table.num_rows), pa.int64()),
    })


def remove_repeated_words(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, text_hash, kept, n_words, n_removed) per row of ``documents``; ``kept`` joins the words left by one space.

    Words are runs of bytes other than space and ``\\t\\n\\v\\f\\r``.  A word goes
    if a window of ``window`` words around it also starts in a document with a
    smaller ``doc_id``.  Windows are judged on the input, not on what is left.
    ``window`` is at least 6.
    """
    if window < GRAM:
        raise ValueError(f"window must be at least {GRAM} words")
    out = earlier_windows(documents, functools.partial(word_runs, window=window), functools.partial(compare_strings, window=window),
                          functools.partial(remove_words, window=window), "doc_id long, text_hash long, kept string, n_words long, n_removed long")
    return out.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
