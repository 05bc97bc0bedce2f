"""Find windows that an earlier document has too, without moving every window.

A window is a run of consecutive units (bytes or words) of one document.
Documents are dealt into blocks of a few MB of text.  In each block,
consecutive windows that share a minimiser (the smallest hash of the short
grams inside a window) form one packed string.  Then:

1. Every block sends the distinct minimisers that it has to their owners,
   which answer with two bits each: does any other block have it, and is it hot?
2. Only strings whose minimiser several documents have travel to its owner,
   each distinct string once per block with the smallest ``doc_id`` it has there.
3. The owner compares the windows inside its strings exactly and answers, one
   bit per window, whether a smaller ``doc_id`` has that window.
4. The block marks the windows of its documents.

A passage that a third of all documents share thus reaches its owner once per
block, not once per document.

A phrase shorter than a window that many documents have, each with other words
around it, gives one minimiser to as many distinct strings.  Such a minimiser is
hot.  Its windows travel one by one as 128-bit digests, dealt by the digest, so
equal windows still meet and the rest spread over all owners.  One string in
``SPLIT``, chosen by its hash, makes its minimiser hot in every block: a
minimiser of n times ``SPLIT`` distinct strings stays whole with a chance of
exp(-n).  Two different windows have equal digests with a chance below 1e-12
among 1e13 windows.

Blocks and owners' shares have a fixed size; their number grows with the input.
All exchanges are Spark shuffles of one lazy plan, so a lost executor's share is
computed again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskflow.llm.words import column_bytes, mix, ranges, slices

BLOCK_BYTES = 4 << 20
OWNER_BYTES = 8 << 20
#: Distinct strings of one minimiser from about which on its windows are dealt singly.
SPLIT = 256
#: Stands for a missing doc_id inside the exchanges: later than every other.
NO_ID = (1 << 63) - 1
_BASE = np.uint64(0x5851F42D4C957F2D)


@dataclass
class Runs:
    """Strings of windows: run i has ``count[i]`` windows from unit ``first[i]`` on and spans ``data[low[i]:high[i]]``.

    ``digests`` gives two 64-bit hashes for each window, from the units where they start.
    """

    data: np.ndarray
    key: np.ndarray
    text: np.ndarray
    first: np.ndarray
    count: np.ndarray
    low: np.ndarray
    high: np.ndarray
    digests: Callable[[np.ndarray], np.ndarray]


def deal(documents: DataFrame, block_bytes: int = BLOCK_BYTES, owner_bytes: int = OWNER_BYTES, carried: tuple[str, ...] = ()) -> tuple[DataFrame, int]:
    """(block, doc_id, text, text_hash) of every row, and the columns ``carried`` in one struct if there are any; in blocks of about ``block_bytes``; and the number of owners."""
    size = documents.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(64))).first()[0] or 0
    n_blocks, owners = max(1, -(-size // block_bytes)), max(1, -(-size // owner_bytes))
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks))
    return documents.select(block.alias("block"), F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                            F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("text_hash"),
                            *([F.struct(*carried).alias("carried")] if carried else [])), owners


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:span - width], values[width - span:]) if width > span else values


def cut_runs(minimum: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first window and number of windows of each run of equal minima; no window crosses a text's end.

    ``minimum[i]`` belongs to the window that starts at unit i; text t has the units ``offsets[t]`` to ``offsets[t + 1]``.
    """
    n = int(offsets[-1])
    mark = np.zeros(n + 1, bool)
    mark[n] = True
    mark[1:len(minimum)] = minimum[1:] != minimum[:-1]
    mark[offsets] = True
    last = offsets[1:] - window + 1
    mark[last[last > offsets[:-1]]] = True
    first = np.flatnonzero(mark)
    count, first = np.diff(first), first[:-1]
    text = np.searchsorted(offsets, first, side="right") - 1
    whole = first + window <= offsets[text + 1]
    return text[whole], first[whole], count[whole]


def _in_order(table: pa.Table) -> pa.Table:
    """The same order in every step, whatever order the shuffle brought."""
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def by_owner(owner: np.ndarray) -> list[tuple[int, slice]]:
    """Each owner and its part of an array sorted by owner."""
    edges = np.flatnonzero(np.diff(owner, prepend=-1, append=-1)) if len(owner) else np.zeros(0, np.int64)
    return [(int(owner[a]), slice(int(a), int(b))) for a, b in zip(edges[:-1], edges[1:], strict=True)]


def slice_hashes(data: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """A hash of ``data[low:high]`` for each pair, however long and overlapping, from one pass over ``data``."""
    power = np.full(len(data) + 1, _BASE)
    power[0] = 1
    np.cumprod(power, out=power)
    total = np.zeros(len(data) + 1, np.uint64)
    total[1:] = data
    total[1:] += np.uint64(1)
    total[1:] *= power[:-1]
    np.cumsum(total, out=total)
    return mix((total[high] - total[low]) * power[len(data) - low])


def pack(flags: np.ndarray, edges: np.ndarray) -> list[bytes]:
    """The flags between each two neighbouring ``edges``, eight to a byte."""
    return [np.packbits(flags[a:b]).tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]


def unpack(bits: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bits, np.uint8), count=count).astype(bool)


def distinct_windows(digests: np.ndarray, doc: np.ndarray, owners: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of each window among the distinct ones, these in order of their owners, and the smallest doc_id of each."""
    order = np.lexsort((digests[:, 1], digests[:, 0], digests[:, 0] % np.uint64(owners)))
    digests = digests[order]
    new = np.ones(len(order), bool)
    new[1:] = (digests[1:] != digests[:-1]).any(axis=1)
    code = np.empty(len(order), np.int64)
    code[order] = np.cumsum(new) - 1
    first = np.full(int(new.sum()), NO_ID)
    np.minimum.at(first, code, doc)
    return code, digests[new], first


class _Block:
    """The runs of one block's documents and its distinct minimisers, by owner."""

    def __init__(self, table: pa.Table, runs_of: Callable[[pa.Table], Runs], owners: int):
        self.doc_id = table["doc_id"].to_numpy()
        self.owners = owners
        self.runs = runs = runs_of(table)
        keys, self.place = np.unique(runs.key, return_inverse=True)
        owner = (keys % np.uint64(owners)).astype(np.int64)
        order = np.argsort(owner, kind="stable")
        self.place = np.argsort(order)[self.place]
        self.keys, self.owner = keys[order], owner[order]
        low, high = np.full(len(keys), NO_ID), np.full(len(keys), -NO_ID)
        doc = self.doc_id[runs.text]
        np.minimum.at(low, self.place, doc)
        np.maximum.at(high, self.place, doc)
        self.several = low < high

    def hot(self) -> np.ndarray:
        """Which minimisers have one of the strings that make them hot."""
        chosen = slice_hashes(self.runs.data, self.runs.low, self.runs.high) % np.uint64(SPLIT) == 0
        out = np.zeros(len(self.keys), bool)
        out[self.place[chosen]] = True
        return out

    def travelling(self, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """The runs whose minimiser several documents have: those that travel whole, and those that travel window by window."""
        several, hot = self.several.copy(), np.zeros(len(self.keys), bool)
        parts = dict(by_owner(self.owner))
        for owner, shared, split in zip(*(answers[name].to_pylist() for name in ("owner", "shared", "hot")), strict=True):
            if shared:
                part = parts[owner]
                several[part] |= unpack(shared, part.stop - part.start)
                hot[part] = unpack(split, part.stop - part.start)
        used = several[self.place]
        return np.flatnonzero(used & ~hot[self.place]), np.flatnonzero(used & hot[self.place])

    def strings(self, used: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray, np.ndarray]:
        """The runs ``used`` in order of their owners, the string of each, the distinct strings, their owners and smallest doc_ids."""
        runs = self.runs
        used = used[np.argsort(self.owner[self.place[used]], kind="stable")]
        coded = slices(runs.data, runs.low[used], runs.high[used]).dictionary_encode()
        code = coded.indices.to_numpy()
        owner, first = np.zeros(len(coded.dictionary), np.int64), np.full(len(coded.dictionary), NO_ID)
        owner[code] = self.owner[self.place[used]]
        np.minimum.at(first, code, self.doc_id[runs.text[used]])
        return used, code, coded.dictionary, owner, first

    def windows(self, used: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Where the windows of the runs ``used`` start, their doc_ids, the digest of each, the distinct digests, their owners and smallest doc_ids."""
        at = ranges(self.runs.first[used], self.runs.count[used])
        doc = np.repeat(self.doc_id[self.runs.text[used]], self.runs.count[used])
        code, digests, first = distinct_windows(self.runs.digests(at), doc, self.owners)
        return at, doc, code, digests, (digests[:, 0] % np.uint64(self.owners)).astype(np.int64), first


def earlier_windows(documents: DataFrame, runs_of: Callable[[pa.Table], Runs], compare: Callable[[pa.Array, np.ndarray], tuple[np.ndarray, np.ndarray]],
                    finish: Callable[[pa.Table, np.ndarray], pa.Table], schema: str, carried: tuple[str, ...] = ()) -> DataFrame:
    """``finish(texts, windows)`` of each block: ``windows`` are the units at which a window starts that a smaller doc_id has too.

    ``runs_of`` cuts texts into strings of windows.  ``compare`` takes distinct
    strings and the smallest doc_id of each, and returns the number of windows
    of each string and, for all windows in order, whether a smaller doc_id has it.
    Columns named in ``carried`` come back beside the result in a struct of that name.
    """
    docs, owners = deal(documents, carried=carried)
    output = StructType.fromDDL(schema)
    if carried:
        output = output.add("carried", docs.schema["carried"].dataType)

    def ask(table: pa.Table) -> pa.Table:
        block = _Block(_in_order(table), runs_of, owners)
        parts, hot = by_owner(block.owner), block.hot()
        return pa.table({"block": pa.array([table["block"][0].as_py()] * len(parts), pa.int64()), "owner": pa.array([o for o, _ in parts], pa.int64()),
                         "keys": pa.array([block.keys[part].tobytes() for _, part in parts], pa.binary()),
                         "hot": pa.array([np.packbits(hot[part]).tobytes() for _, part in parts], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        data, offsets = column_bytes(table["keys"])
        keys = data[:offsets[-1]].view(np.uint64)
        edges = offsets // 8
        hot = np.concatenate([unpack(bits, n) for bits, n in zip(table["hot"].to_pylist(), np.diff(edges).tolist(), strict=True)])
        _, code, count = np.unique(keys, return_inverse=True, return_counts=True)
        hot = np.bincount(code, weights=hot) > 0
        return pa.table({"block": table["block"], "owner": table["owner"], "shared": pa.array(pack((count > 1)[code], edges), pa.binary()),
                         "hot": pa.array(pack(hot[code], edges), pa.binary())})

    def send(table: pa.Table, answers: pa.Table) -> pa.Table:
        rows = []
        if table.num_rows:
            block = _Block(_in_order(table), runs_of, owners)
            whole, split = block.travelling(answers)
            _, _, strings, owner, first = block.strings(whole)
            data, offsets = column_bytes(strings)
            _, _, _, digests, window_owner, window_first = block.windows(split)
            known = {o: bits for o, *bits in zip(*(answers[name].to_pylist() for name in ("owner", "shared", "hot")), strict=True)}
            asked = set(block.owner[block.place[np.concatenate([whole, split])]].tolist())
            by_string, by_window, none = dict(by_owner(owner)), dict(by_owner(window_owner)), slice(0, 0)
            for o in sorted(asked | by_window.keys()):
                part, windows = by_string.get(o, none), by_window.get(o, none)
                rows.append((table["block"][0].as_py(), o, *(known[o] if o in asked else (b"", b"")), data[offsets[part.start]:offsets[part.stop]].tobytes(),
                             np.diff(offsets[part.start:part.stop + 1]).astype(np.int32).tobytes(), first[part].tobytes(),
                             digests[windows].tobytes(), window_first[windows].tobytes()))
        names = ("block", "owner", "shared", "hot", "strings", "lengths", "docs", "windows", "window_docs")
        return pa.table({name: pa.array([row[k] for row in rows], pa.int64() if k < 2 else pa.binary()) for k, name in enumerate(names)})

    def judge(table: pa.Table) -> pa.Table:
        raw, ends = column_bytes(table["window_docs"])
        doc = raw[:ends[-1]].view(np.int64)
        code, _, first = distinct_windows(column_bytes(table["windows"])[0][:2 * ends[-1]].view(np.uint64).reshape(-1, 2), doc)
        return pa.table({"block": table["block"], "owner": table["owner"], "shared": table["shared"], "hot": table["hot"],
                         "earlier": pa.array(judge_strings(table), pa.binary()), "earlier_windows": pa.array(pack(doc > first[code], ends // 8), pa.binary())})

    def judge_strings(table: pa.Table) -> list[bytes]:
        data, _ = column_bytes(table["strings"])
        raw, per_row = column_bytes(table["lengths"])
        lengths = raw[:per_row[-1]].view(np.int32).astype(np.int64)
        if not len(lengths):
            return [b""] * table.num_rows
        raw, ends = column_bytes(table["docs"])
        doc = raw[:ends[-1]].view(np.int64)
        high = np.cumsum(lengths)
        coded = slices(data, high - lengths, high).dictionary_encode()
        code = coded.indices.to_numpy()
        first = np.full(len(coded.dictionary), NO_ID)
        np.minimum.at(first, code, doc)
        count, earlier = compare(coded.dictionary, first)
        begin = np.cumsum(count) - count
        all_earlier = earlier[ranges(begin[code], count[code])] | np.repeat(doc > first[code], count[code])
        return pack(all_earlier, np.concatenate([[0], np.cumsum(count[code])])[per_row // 4])

    def mark(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = _in_order(table)
        out = finish(table, repeated(table, answers))
        return out.append_column("carried", table["carried"]) if carried else out

    def repeated(table: pa.Table, answers: pa.Table) -> np.ndarray:
        if not answers.num_rows or not table.num_rows:
            return np.zeros(0, np.int64)
        block = _Block(table, runs_of, owners)
        # Owners that got nothing have not answered: nothing of theirs is shared.
        whole, split = block.travelling(answers)
        used, code, _, owner, first = block.strings(whole)
        count = np.zeros(len(first), np.int64)
        count[code] = block.runs.count[used]
        begin = np.concatenate([[0], np.cumsum(count)])
        at, doc, window, _, window_owner, window_first = block.windows(split)
        earlier, earlier_window = np.zeros(begin[-1], bool), np.zeros(len(window_first), bool)
        parts, window_parts = dict(by_owner(owner)), dict(by_owner(window_owner))
        for o, bits, window_bits in zip(*(answers[name].to_pylist() for name in ("owner", "earlier", "earlier_windows")), strict=True):
            if bits:
                low, high = begin[parts[o].start], begin[parts[o].stop]
                earlier[low:high] = unpack(bits, high - low)
            if window_bits:
                part = window_parts[o]
                earlier_window[part] = unpack(window_bits, part.stop - part.start)
        windows = block.runs.count[used]
        later = np.repeat(block.doc_id[block.runs.text[used]] > first[code], windows)
        return np.concatenate([ranges(block.runs.first[used], windows)[later | earlier[ranges(begin[code], windows)]],
                               at[(doc > window_first[window]) | earlier_window[window]]])

    by_block = docs.groupBy("block")
    asked = by_block.applyInArrow(ask, "block long, owner long, keys binary, hot binary")
    known = asked.groupBy("owner").applyInArrow(answer, "block long, owner long, shared binary, hot binary")
    sent = by_block.cogroup(known.groupBy("block")).applyInArrow(
        send, "block long, owner long, shared binary, hot binary, strings binary, lengths binary, docs binary, windows binary, window_docs binary")
    judged = sent.groupBy("owner").applyInArrow(judge, "block long, owner long, shared binary, hot binary, earlier binary, earlier_windows binary")
    return by_block.cogroup(judged.groupBy("block")).applyInArrow(mark, output)


def covered(windows: np.ndarray, units: int, window: int) -> np.ndarray:
    """Which units lie in a window that starts at one of ``windows``."""
    change = np.zeros(units + window + 1, np.int32)
    change[windows] = 1
    change = np.cumsum(change)
    out = change[:units].copy()
    out[window:] -= change[:max(0, units - window)]
    return out > 0
