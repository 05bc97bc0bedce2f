"""Find benchmark items in documents by SimHash fingerprints of item-sized windows.

Windows of a document with as many words as an item are compared with the
items of that size.  Their fingerprints are looked up in an index over eight
blocks of eight bits: fingerprints within ``bits`` of each other differ by at
most ``bits`` // 8 in at least one block, so looking up all block values that
near misses none.  A candidate counts once its shingles confirm it: the
similarity of two windows is the weight of their common shingles over that of
all, each weighted by how often it occurs.

A window can only reach the least similarity if it holds enough of the item's
shingles, so only those windows get a fingerprint; this leaves out no match.

Words are compared lower-cased and without ASCII punctuation.  Items go to the
tasks in groups of bounded size, each group in a pass of its own over the documents.

Defined results for odd rows: documents and items without words (or text)
match nothing; a missing ``doc_id`` or ``item_id`` comes back missing; repeated
documents and repeated items match as often as they occur; an empty table gives an empty
result.  Columns other than the ids and ``text`` are ignored.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.llm.words import mix, ranges, split_words

SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: Over ten bits are rare at a similarity of 0.8; 20 is more than three standard deviations above.
MAX_BITS = 20
#: Bytes of item texts that one pass holds in every task.
PASS_BYTES = 2 << 20
SLICE_ROWS = 512
PUNCTUATION = np.ones(256, dtype=bool)
PUNCTUATION[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def shingles(word: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` consecutive words."""
    n = max(0, len(word) - length + 1)
    out = word[:n]
    for k in range(1, length):
        out = mix(out) + word[k:k + n]
    return mix(out)


def window_fingerprints(shingle: np.ndarray, start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The SimHash of ``count[i]`` shingles from ``start[i]`` on: bits that most of them have."""
    used = np.unique(ranges(start, count))
    bits = np.unpackbits(shingle[used].view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    low = np.searchsorted(used, start)
    return np.packbits(2 * (sums[low + count] - sums[low]) > count[:, None], axis=1).view(np.uint64)[:, 0]


@dataclass
class Items:
    """Benchmark items of one pass: their sizes, shingles with weights, and the block index of their fingerprints."""

    ids: list
    words: np.ndarray
    count: np.ndarray
    known: np.ndarray
    pair: np.ndarray
    weight: np.ndarray
    fingerprint: np.ndarray
    block: np.ndarray
    block_item: np.ndarray

    @classmethod
    def build(cls, ids: list, texts: list[str], bits: int) -> Items:
        split = split_words(pa.array(texts, pa.string()), lower=True, separators=PUNCTUATION)
        hashes, size = split.hashes(), split.counts()
        ids, first, size = [ids[i] for i in np.flatnonzero(size)], split.first[:-1][size > 0], size[size > 0]
        length = np.minimum(size, SHINGLE_WORDS)
        each = [shingles(hashes[a:a + n], int(k)) for a, n, k in zip(first, size, length, strict=True)]
        count = size - length + 1
        flat = np.concatenate([np.zeros(0, np.uint64), *each])
        known = np.unique(flat)
        item = np.repeat(np.arange(len(ids)), count)
        pair, weight = np.unique(np.searchsorted(known, flat) * len(ids) + item, return_counts=True)
        fingerprint = window_fingerprints(flat, np.cumsum(count) - count, count) if len(ids) else np.zeros(0, np.uint64)
        # Every block value within reach of an item's own: (words, block, value) as one number.
        near = np.array([mask for mask in range(256) if mask.bit_count() <= bits // 8])
        parts = fingerprint.view(np.uint8).reshape(-1, 8).astype(np.int64)
        block = (((size[:, None] * 8 + np.arange(8)) * 256)[:, :, None] + (parts[:, :, None] ^ near)).reshape(-1)
        order = np.argsort(block, kind="stable")
        return cls(ids, size, count, known, pair, weight, fingerprint, block[order], np.repeat(np.arange(len(ids)), 8 * len(near))[order])

    def candidates(self, fingerprint: np.ndarray, words: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """(fingerprint, item) of all pairs within ``bits``, for windows of ``words`` words."""
        parts = fingerprint.view(np.uint8).reshape(-1, 8).astype(np.int64)
        value = ((words * 8 + np.arange(8)) * 256 + parts).reshape(-1)
        low, high = np.searchsorted(self.block, value), np.searchsorted(self.block, value, side="right")
        at = np.repeat(np.repeat(np.arange(len(fingerprint)), 8), high - low)
        both = np.unique(at * len(self.ids) + self.block_item[ranges(low, high - low)])
        at, item = both // len(self.ids), both % len(self.ids)
        close = np.bitwise_count(fingerprint[at] ^ self.fingerprint[item]) <= bits
        return at[close], item[close]


def similarity(items: Items, known: np.ndarray, start: np.ndarray, item: np.ndarray) -> np.ndarray:
    """Of the window from shingle ``start[i]`` on and ``item[i]``; ``known`` numbers the text's shingles, -1 for others."""
    count = items.count[item]
    window = np.repeat(np.arange(len(start)), count)
    shingle = known[ranges(start, count)]
    window, shingle = window[shingle >= 0], shingle[shingle >= 0]
    both, times = np.unique(window * len(items.known) + shingle, return_counts=True)
    window, pair = both // len(items.known), both % len(items.known) * len(items.ids) + item[both // len(items.known)]
    at = np.minimum(np.searchsorted(items.pair, pair), len(items.pair) - 1)
    common = np.bincount(window, weights=np.where(items.pair[at] == pair, np.minimum(times, items.weight[at]), 0), minlength=len(start))
    return common / (2 * count - common)


def find_items(texts: pa.Array, items: Items, least: float, bits: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, item, similarity, first word, words) of each item's best window in each text."""
    words = split_words(texts, lower=True, separators=PUNCTUATION)
    hashes = words.hashes()
    marks = np.zeros(1 << 20, bool)
    marks[(items.known & np.uint64((1 << 20) - 1)).astype(np.int64)] = True
    for length in np.unique(np.minimum(items.words, SHINGLE_WORDS)).tolist():
        shingle = shingles(hashes, length)
        maybe = np.flatnonzero(marks[(shingle & np.uint64((1 << 20) - 1)).astype(np.int64)])
        number = np.minimum(np.searchsorted(items.known, shingle[maybe]), len(items.known) - 1)
        hit = items.known[number] == shingle[maybe]
        text = np.searchsorted(words.first, maybe, side="right") - 1
        hit &= maybe + length <= words.first[text + 1]
        maybe, number = maybe[hit], number[hit]
        if not len(maybe):
            continue
        known = np.full(len(shingle), -1, np.int64)
        known[maybe] = number
        before = np.concatenate([[0], np.cumsum(known >= 0)])
        sizes = np.unique(items.words[np.minimum(items.words, SHINGLE_WORDS) == length])
        for size in sizes.tolist():
            count = size - length + 1
            # Windows start at most one window before a shingle that they hold.
            start = np.unique(np.maximum(maybe[:, None] - np.arange(count), 0)) if len(maybe) * count < 1 << 20 else np.arange(len(shingle))
            text = np.searchsorted(words.first, start, side="right") - 1
            start = start[start + size <= words.first[text + 1]]
            start = start[before[start + count] - before[start] >= least * count - 1e-9]
            if not len(start):
                continue
            at, item = items.candidates(window_fingerprints(shingle, start, np.full(len(start), count)), size, bits)
            found = similarity(items, known, start[at], item)
            keep = found >= least - 1e-9
            start, item, found = start[at[keep]], item[keep], found[keep]
            text = np.searchsorted(words.first, start, side="right") - 1
            order = np.lexsort((start, -found, item, text))
            start, item, found, text = start[order], item[order], found[order], text[order]
            best = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (item[1:] != item[:-1])])) if len(text) else order
            yield text[best], item[best], found[best], start[best] - words.first[text[best]], np.full(len(best), size)


def _search(batches: Iterator[pa.RecordBatch], items: Items, least: float, bits: int) -> Iterator[pa.RecordBatch]:
    ids = pa.array(items.ids, pa.int64())
    for batch in batches:
        for low in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(low, SLICE_ROWS)
            for text, item, found, start, size in find_items(part.column("text"), items, least, bits):
                yield pa.record_batch({"doc_id": part.column("doc_id").take(pa.array(text)), "text_hash": part.column("text_hash").take(pa.array(text)), "item_id": ids.take(pa.array(item)), "similarity": found,
                                       "first_word": start, "n_words": size})


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, text_hash, item_id, similarity, first_word, n_words): the most similar window of each item in each document that has it."""
    texts = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")).where("text is not null")
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    passes = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES)
    found = []
    for k in range(max(1, passes)):
        rows = items.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(max(1, passes))) == k).collect()
        index = Items.build([row["item_id"] for row in rows], [row["text"] for row in rows], bits)
        found.append(texts.mapInArrow(functools.partial(_search, items=index, least=similarity, bits=bits),
                                      "doc_id long, text_hash long, item_id long, similarity double, first_word long, n_words long"))
    return functools.reduce(DataFrame.unionAll, found)
