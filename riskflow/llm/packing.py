"""Tokenize documents and pack them into training sequences, in their order.

Documents of a task follow each other as one run of token ids, each closed by
an end id.  Dynamic programming chooses where sequences end: it minimises
padding plus a penalty for each cut that is not at a document's end, small at
the end of a sentence and larger inside one.  The best earlier cut within reach comes from
a monotone queue, so the work grows with the number of possible cuts.  A
sequence whose length is a power of two needs no padding.

Defined results for odd rows: a missing text counts as empty and gives the end
id alone; a missing ``doc_id`` comes back missing; repeated rows are packed as
often as they occur; an empty table gives an empty result.  Columns other than
``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import functools
import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskflow.llm.words import column_bytes, hash_slices, ranges, release_memory, slices, split_words

LENGTH = 2048
END_ID = 1
#: Cost, in padded tokens, of a further sequence, of a cut after a sentence and of one inside a sentence.
SEQUENCE_COST, SENTENCE_COST, INNER_COST = 1, 1, 16
#: Inside longer sentences, a cut is possible every so many tokens.
INNER_STEP = 128
SLICE_BYTES = 4 << 20
KNOWN_WORDS, ENCODED_AT_ONCE = 3_000_000, 8192
_PLAIN = np.zeros(256, dtype=bool)
_PLAIN[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True


class WordTokens:
    """Token ids by word.  White space always separates tokens, so each distinct word is tokenized once.

    At most ``KNOWN_WORDS`` words are remembered; then it starts afresh.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.marks = {mark: self.tokenizer.encode(mark, add_special_tokens=False).ids for mark in ".,"}
        ends = [id for token, id in self.tokenizer.get_vocab().items() if token.removesuffix("</w>")[-1:] in (".", "!", "?")]
        self.ends_sentence = np.zeros(max(self.tokenizer.get_vocab_size(), END_ID + 1), bool)
        self.ends_sentence[ends] = True
        self.forget()

    def forget(self) -> None:
        self.hash, self.number = np.zeros(0, np.uint64), np.zeros(0, np.int32)  # sorted by hash
        self.ids, self.start = np.zeros(1 << 16, np.uint32), np.zeros(1, np.int64)

    def look_up(self, words: pa.Array) -> np.ndarray:
        """The number of each of these distinct words; its ids are ``ids[start[number]:start[number + 1]]``."""
        if len(self.hash) + len(words) > KNOWN_WORDS:
            self.forget()
        data, offsets = column_bytes(words)
        hashed = hash_slices(data, offsets[:-1], offsets[1:])
        order = np.argsort(hashed)
        wanted = hashed[order]
        at = np.searchsorted(self.hash, wanted)
        new = np.flatnonzero(np.append(self.hash, wanted[-1:] ^ np.uint64(1))[at] != wanted) if len(wanted) else order
        for low in range(0, len(new), ENCODED_AT_ONCE):
            part = words.take(pa.array(order[new[low:low + ENCODED_AT_ONCE]])).to_pylist()
            found = [x.ids for x in self.tokenizer.encode_batch_fast([word.decode(errors="replace") for word in part], add_special_tokens=False)]
            flat = np.fromiter((id for ids in found for id in ids), self.ids.dtype)
            used = self.start[-1]
            if used + len(flat) > len(self.ids):
                self.ids = np.concatenate([self.ids[:used], np.zeros(used + 2 * len(flat), self.ids.dtype)])
            self.ids[used:used + len(flat)] = flat
            self.start = np.concatenate([self.start, used + np.cumsum(np.fromiter(map(len, found), np.int64))])
        if len(new):
            self.number = np.insert(self.number, at[new], np.arange(len(self.hash), len(self.hash) + len(new)))
            self.hash = np.insert(self.hash, at[new], wanted[new])
        out = np.empty(len(words), np.int64)
        out[order] = self.number[np.searchsorted(self.hash, wanted)]
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids, each text closed by the end id; where texts start; and where sentences end."""
        words = split_words(texts, lower=True)
        if (words.data[:-1] == 60).any() and b"<|" in words.data.tobytes():
            words = split_words(texts)  # special tokens are told from text by their case
        data, start, end = words.data, words.start, words.end
        mark = ((data[end - 1] == 44) | (data[end - 1] == 46)) & (end - start > 1) & _PLAIN[data[end - 2]]
        coded = slices(data, start, end - mark).dictionary_encode()
        number = self.look_up(coded.dictionary)[coded.indices.to_numpy()]
        size = self.start[number + 1] - self.start[number]
        before = np.concatenate([[0], np.cumsum(size + mark)])
        starts = before[words.first] + np.arange(len(words.first))
        place = before[:-1] + words.text_of()
        out = np.full(int(starts[-1]), END_ID, np.uint32)
        out[ranges(place, size)] = self.ids[ranges(self.start[number], size)]
        for byte, text in ((44, ","), (46, ".")):
            out[(place + size)[mark & (data[end - 1] == byte)]] = self.marks[text][0]
        after = (place + size + mark)[size + mark > 0]
        return out, starts, after[self.ends_sentence[out[after - 1]]]


def choose_cuts(position: np.ndarray, penalty: np.ndarray, length: int) -> np.ndarray:
    """The positions (all but the first) where sequences end, at the least total cost.

    ``position`` rises from 0 in steps of at most ``length``; the last one is always a cut.
    """
    exact: dict[int, list[int]] = {}
    for power in range(6, length.bit_length()):
        if 2 ** power >= length:
            break
        at = np.searchsorted(position, position - 2 ** power)
        for i in np.flatnonzero(position[at] == position - 2 ** power).tolist():
            exact.setdefault(i, []).append(int(at[i]))
    places, penalties = position.tolist(), penalty.tolist()
    cost, key, back = [0] * len(places), [0] * len(places), [0] * len(places)
    queue = deque([0])
    for i in range(1, len(places)):
        place = places[i]
        while places[queue[0]] < place - length:
            queue.popleft()
        chosen = queue[0]
        best = key[chosen] + length - place
        if i in exact:
            for j in exact[i]:
                if cost[j] < best:
                    chosen, best = j, cost[j]
        cost[i] = best = best + penalties[i]
        back[i], key[i] = chosen, best + place
        while queue and key[queue[-1]] >= best + place:
            queue.pop()
        queue.append(i)
    cuts, i = [], len(places) - 1
    while i:
        cuts.append(places[i])
        i = back[i]
    return np.array(cuts[::-1], np.int64)


def possible_cuts(starts: np.ndarray, sentences: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a sequence may end and what a cut there costs."""
    total = int(starts[-1])
    natural = np.unique(np.concatenate([starts, sentences]))
    gap = np.diff(natural)
    step = min(INNER_STEP, length)
    # The last tokens of a run may need lengths that are powers of two, to end without padding.
    tail = total - np.cumsum([2 ** k for k in range(6, length.bit_length()) if total & (length - 1) & 2 ** k] or [0])
    inner = np.concatenate([np.repeat(natural[:-1], (gap - 1) // step) + step * (ranges(np.ones(len(gap), np.int64), (gap - 1) // step)), tail])
    position = np.unique(np.concatenate([natural, inner]))
    penalty = np.full(len(position), SEQUENCE_COST + INNER_COST)
    penalty[np.searchsorted(position, sentences)] = SEQUENCE_COST + SENTENCE_COST
    penalty[np.searchsorted(position, starts)] = SEQUENCE_COST
    return position, penalty


def pack(ids: np.ndarray, starts: np.ndarray, sentences: np.ndarray, length: int) -> dict[str, np.ndarray | pa.Array]:
    cuts = np.concatenate([[0], choose_cuts(*possible_cuts(starts, sentences, length), length)])
    edge = np.unique(np.concatenate([cuts, starts]))
    start, end = edge[:-1], edge[1:]
    text = np.searchsorted(starts, start, side="right") - 1
    sequence = np.searchsorted(cuts, start, side="right") - 1
    return {"text": text, "start": start - starts[text], "length": end - start, "ids": slices(ids.view(np.uint8), 4 * start, 4 * end),
            "doc_tokens": np.diff(starts)[text], "sequence": sequence, "offset": start - cuts[sequence]}


_loaded: dict[str, WordTokens] = {}


def pack_batches(batches: Iterator[pa.RecordBatch], tokenizer: str, length: int) -> Iterator[pa.RecordBatch]:
    if tokenizer not in _loaded:
        _loaded.clear()
        _loaded[tokenizer] = WordTokens(tokenizer)
    words, used = _loaded[tokenizer], TaskContext.get().partitionId() << 32
    for batch in batches:
        size = np.cumsum(batch.column("size").to_numpy())
        limits = np.unique(np.concatenate([[0], np.flatnonzero(np.diff(size // SLICE_BYTES)) + 1, [batch.num_rows]]))
        for low, high in zip(limits[:-1].tolist(), limits[1:].tolist(), strict=True):
            part = batch.slice(low, high - low)
            out = pack(*words.encode(part.column("text")), length)
            sequence = out.pop("sequence") + used
            used = int(sequence[-1]) + 1
            doc_id = part.column("doc_id").take(pa.array(out.pop("text")))
            yield pa.record_batch({"doc_id": doc_id, "start": out["start"], "length": out["length"], "ids": out["ids"].cast(pa.binary()),
                                   "doc_tokens": out["doc_tokens"], "sequence_id": sequence, "offset": out["offset"]})
            del part, out, sequence, doc_id
    release_memory()


def pack_documents(documents: DataFrame, tokenizer_file: str | None = None, length: int = LENGTH) -> DataFrame:
    """(doc_id, start, length, ids, doc_tokens, sequence_id, offset): one row for each piece of a document in a sequence.

    ``ids`` are little-endian unsigned 32-bit token ids.  ``start`` counts the
    document's ids before the piece, ``offset`` the sequence's.  ``length``, a
    power of two, is the most that a sequence holds.  ``tokenizer_file`` is a
    JSON file of the ``tokenizers`` library whose tokens never span white
    space; by default ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR``
    names.  Only the Spark driver reads it.  Nothing is shuffled.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    text = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return text.withColumn("size", F.octet_length("text").cast("long")).mapInArrow(
        functools.partial(pack_batches, tokenizer=tokenizer, length=length),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
