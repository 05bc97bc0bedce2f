"""Groups of documents whose SimHash fingerprints differ in few bits, with vantage-point trees.

Each distinct fingerprint is one point.  A tree node splits points by their
Hamming distance to a vantage point: up to its radius inside, above it
outside.  By the triangle inequality, two points within ``bits`` of each other
are either both outside, or both within radius + ``bits``; so points in that
boundary go to both sides, and every close pair meets in at least one leaf.
The top of the tree, built on a bounded sample, deals points to shards; each
shard grows its own tree below.

Defined results for odd rows: a missing text counts as empty; texts without
words have fingerprint zero and link like any other; a missing ``doc_id`` takes
part and comes back missing, and never names a group unless nothing else can;
repeated rows stay; an empty table gives an empty result.  Columns other than
``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.llm.components import checkpointed, components, merge

SHINGLE_WORDS = 3
MAX_BITS = 2
SEPARATORS = r"[\x20\x09-\x0D]+"
#: Fingerprints that choose vantage points, and points per shard that the tree aims at.
SAMPLE, SHARD, LEAF = 4096, 32768, 1024
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_EACH_BYTE = np.uint64(0x0101010101010101)


def shingle_hashes(words: str, length: int) -> Column:
    """XXH64 of every ``length`` consecutive words, or of all words if there are fewer."""
    word = F.col(words)
    each = F.transform(F.sequence(F.lit(1), F.size(word) - (length - 1)),
                       lambda i: F.xxhash64(F.concat_ws(" ", *(F.get(word, i + (k - 1)) for k in range(length)))))
    return F.when(F.size(word) >= length, each).when(F.size(word) > 0, F.array(F.xxhash64(F.concat_ws(" ", word)))).otherwise(F.array().cast("array<long>"))


def majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each part of ``hashes``, the bits that are set in over half of it."""
    out = np.zeros(len(offsets) - 1, np.uint64)
    size = np.diff(offsets)
    full = np.flatnonzero(size)
    if not len(full):
        return out
    # Eight counters of a byte each add up in one number, over at most 255 hashes.
    pieces = -(-size[full] // 255)
    of = np.repeat(np.arange(len(full)), pieces)
    first = np.cumsum(pieces) - pieces
    start = offsets[full][of] + 255 * (np.arange(len(of)) - first[of])
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & _EACH_BYTE, start)
        counts = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
        chosen = (2 * counts > size[full, None]).astype(np.uint8)
        out[full] |= np.ascontiguousarray(chosen).view(np.uint64)[:, 0] << np.uint64(bit)
    return out


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("hashes")
        offsets = lists.offsets.to_numpy().astype(np.int64)
        hashes = lists.values.to_numpy()[offsets[0]:offsets[-1]].view(np.uint64)
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "text_hash": batch.column("text_hash"), "fingerprint": majority_bits(hashes, offsets - offsets[0]).view(np.int64)})


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_hash, fingerprint) of every row."""
    text = F.translate(F.coalesce("text", F.lit("")), _UPPER, _LOWER)
    words = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.filter(F.split(text, SEPARATORS), lambda word: word != "").alias("words"))
    return words.select("doc_id", "text_hash", shingle_hashes("words", shingle_words).alias("hashes")).mapInArrow(_fingerprint_batches, "doc_id long, text_hash long, fingerprint long")


def distance(points: np.ndarray, vantage: np.int64) -> np.ndarray:
    return np.bitwise_count((points ^ vantage).view(np.uint64))


def plant(sample: np.ndarray, depth: int) -> list[tuple[np.int64, int] | None]:
    """The tree's top as a heap of (vantage point, radius); None where the sample ran out."""
    nodes: list[tuple[np.int64, int] | None] = [None] * (2 ** depth)
    held = {1: sample}
    for node in range(1, 2 ** depth):
        points = held.pop(node, sample[:0])
        if len(points) < 8:
            continue
        vantage = points[len(points) // 2]
        away = distance(points, vantage)
        radius = int(np.partition(away, 2 * len(away) // 5)[2 * len(away) // 5])
        nodes[node] = vantage, radius
        held[2 * node], held[2 * node + 1] = points[away <= radius], points[away > radius]
    return nodes


def deal_to_shards(batches: Iterator[pa.RecordBatch], tree: list[tuple[np.int64, int] | None], bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        waiting = [(1, batch.column("fingerprint").to_numpy(zero_copy_only=False))]
        while waiting:
            node, points = waiting.pop()
            if node < len(tree) and tree[node]:
                vantage, radius = tree[node]
                away = distance(points, vantage)
                waiting += [(2 * node, points[away <= radius + bits]), (2 * node + 1, points[away > radius])]
            elif len(points):
                yield pa.record_batch({"shard": np.full(len(points), node), "fingerprint": points})


def link_shard(table: pa.Table, bits: int) -> pa.Table:
    """Link each fingerprint to the smallest one that it is connected with inside this shard."""
    points = np.unique(table["fingerprint"].to_numpy())
    parent = np.arange(len(points))
    waiting = [parent.copy()]
    while waiting:
        at = waiting.pop()
        if len(at) > LEAF:
            away = distance(points[at], points[at[len(at) // 2]])
            radius = np.partition(away, 2 * len(at) // 5)[2 * len(at) // 5]
            inside, outside = at[away <= radius + bits], at[away > radius]
            if len(inside) < 0.9 * len(at):
                waiting += [inside, outside]
                continue
            # Too dense to split: compare only points whose distances to the vantage point differ by no more than ``bits``.
            order = np.argsort(away, kind="stable")
            at, away = at[order], away[order].astype(np.int64)
        else:
            away = np.zeros(len(at), np.int64)
        for low in range(0, len(at), 256):
            rows = at[low:low + 256]
            near = at[low:np.searchsorted(away, away[low + len(rows) - 1] + bits, side="right")]
            a, b = np.nonzero(np.bitwise_count((points[rows][:, None] ^ points[near][None, :]).view(np.uint64)) <= bits)
            merge(parent, rows[a], near[b])
    linked = np.flatnonzero(parent != np.arange(len(points)))
    while not np.array_equal(parent[parent], parent):
        parent = parent[parent]
    return pa.table({"a": points[linked], "b": points[parent[linked]]})


def close_fingerprints(points: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all ``fingerprint`` values of ``points`` within ``bits`` of each other, directly or over others.

    ``points`` has distinct fingerprints.  Links number at most one for each fingerprint and shard.
    """
    depth = max(0, math.ceil(math.log(max(1, points.count()) / SHARD, 5 / 3)))
    sample = [row[0] for row in points.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(SAMPLE * 2 ** max(0, depth - 8)).collect()] if depth else []
    tree = plant(np.array(sample, np.int64), depth)
    shards = points.mapInArrow(functools.partial(deal_to_shards, tree=tree, bits=bits), "shard long, fingerprint long")
    return shards.groupBy("shard").applyInArrow(lambda shard: link_shard(shard, bits), "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id, text_hash, group) of every row.

    Documents link if their fingerprints differ in ``bits`` bits or fewer;
    ``component_id`` is the smallest ``doc_id`` reachable over links, itself included, and ``group``
    the smallest fingerprint, which tells groups apart also without a ``doc_id``.
    """
    marked = checkpointed(fingerprints(documents, shingle_words))
    points = checkpointed(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = components(close_fingerprints(points.select("fingerprint"), bits)).withColumnRenamed("node", "fingerprint")
    groups = points.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    first = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(groups.join(first, "root").select("fingerprint", "component_id", "root"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id", "text_hash", F.col("root").alias("group"))
