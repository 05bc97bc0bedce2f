"""Score texts with a hashed maximum-entropy language model learned from the same documents.

The probability of a token is that of its class given the tokens before it,
times that of the token within its class.  Classes are groups of word endings.
The class factor is a softmax over hashed features of the words before: the last one, the last two
together, and those two and three back on their own, each by its last three
bytes without a full stop or comma, so short words count whole.  Tasks
train it side by side with gradient steps on their documents, and the weights
are averaged by how often each feature was seen.  The factor within the class comes
from counts over all training documents, smoothed by one.

Counts travel as packed arrays between blocks of documents and the owners of
words (see :mod:`riskflow.llm.blocks`), each distinct word once per block.

Defined results for odd rows: a missing text counts as empty and has the end
token alone; a missing ``doc_id`` is never held out and comes back missing;
repeated rows count and are scored as often as they occur; an empty table gives
an empty result.  Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.llm.blocks import NO_ID, by_owner, deal
from riskflow.llm.words import column_bytes, eight_bytes, mix, split_words

CLASSES = 64
END_CLASS = CLASSES - 1
#: Weight rows of each kind of feature; a power of two.
FEATURES, KINDS = 4096, 4
RATE, STEP_TOKENS = 0.2, 4096
#: Parts in which tasks send their weights.
PARTS = 64
SLICE_ROWS = 1024
_END = np.uint64(0x5851F42D4C957F2D)
_LOW = np.uint64(CLASSES - 1)


class Tokens:
    """The tokens of many texts: lower-cased words and one end for each text."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        words = split_words(texts, lower=True)
        self.first = words.first + np.arange(len(words.first))
        place = np.arange(len(words.start)) + words.text_of()
        end = words.end - ((words.data[words.end - 1] == 44) | (words.data[words.end - 1] == 46)) * (words.end - words.start > 1)
        begin = np.maximum(words.start, end - 3)
        ending = eight_bytes(words.data)[begin] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - np.uint64(8) * (end - begin).astype(np.uint64)))
        self.kind = np.full(int(self.first[-1]), END_CLASS, np.int64)
        ending = mix(ending)
        self.kind[place] = (ending % np.uint64(END_CLASS)).astype(np.int64)
        self.ending = np.full(len(self.kind), _END)
        self.ending[place] = ending
        self.hash = np.full(len(self.kind), _END)
        self.hash[place] = words.hashes()

    def keys(self) -> np.ndarray:
        """A number for each token that also tells its class."""
        return (self.hash & ~_LOW) | self.kind.astype(np.uint64)

    def features(self) -> np.ndarray:
        """The weight rows of each token's context."""
        back = []
        for distance in (1, 2, 3):
            word = np.concatenate([np.full(distance, _END), self.ending])[:len(self.ending)]
            for k in range(distance):
                at = self.first[:-1] + k
                word[at[at < self.first[1:]]] = _END
            back.append(word)
        seen = (back[0], mix(back[0] + np.uint64(3) * back[1]), back[1], back[2])
        shift = np.uint64(64 - (FEATURES.bit_length() - 1))
        return np.stack([(mix(x) >> shift).astype(np.int64) + k * FEATURES for k, x in enumerate(seen)])


class Model:
    def __init__(self) -> None:
        self.weights = np.zeros((KINDS * FEATURES + 1, CLASSES), np.float32)  # the last row holds for every context
        self.seen = np.zeros(len(self.weights), np.float32)
        self.squares = np.full(len(self.weights), 1e-6, np.float32)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Of each class, for contexts with these features."""
        out = self.weights[features[0]]
        for rows in features[1:]:
            out += self.weights[rows]
        out += self.weights[-1]
        out -= out.max(axis=1, keepdims=True)
        np.exp(out, out=out)
        out /= out.sum(axis=1, keepdims=True)
        return out

    def learn(self, features: np.ndarray, kind: np.ndarray) -> None:
        """One gradient step on these tokens."""
        if not self.seen[-1]:
            self.weights[-1] = np.log(np.bincount(kind, minlength=CLASSES) + 0.5)
        slope = self.probabilities(features)
        slope[np.arange(len(kind)), kind] -= 1
        for rows in [*features, None]:
            if rows is None:
                row, total, count = np.array([len(self.weights) - 1]), slope.sum(axis=0, keepdims=True), len(kind)
            else:
                order = np.argsort(rows.astype(np.uint16), kind="stable")
                rows = rows[order]
                start = np.flatnonzero(np.diff(rows, prepend=-1))
                row, total, count = rows[start], np.add.reduceat(slope[order], start, axis=0), np.diff(start, append=len(rows))
            self.squares[row] += np.square(total).mean(axis=1)
            self.weights[row] -= RATE * total / np.sqrt(self.squares[row])[:, None]
            self.seen[row] += count


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    model = Model()
    for batch in batches:
        for low in range(0, batch.num_rows, SLICE_ROWS):
            tokens = Tokens(batch.column("text").slice(low, SLICE_ROWS))
            features = tokens.features()
            for a in range(0, len(tokens.kind), STEP_TOKENS):
                model.learn(features[:, a:a + STEP_TOKENS], tokens.kind[a:a + STEP_TOKENS])
    if model.seen[-1]:
        rows = np.array_split(np.arange(len(model.weights)), PARTS)
        yield pa.record_batch({"part": pa.array(range(PARTS), pa.int64()), "seen": pa.array([model.seen[x].astype(np.float64).tobytes() for x in rows], pa.binary()),
                               "weights": pa.array([(model.weights[x] * model.seen[x, None]).tobytes() for x in rows], pa.binary())})


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, seen, weights = None, 0, 0
    for batch in batches:
        part = batch.column("part")[0].as_py()
        for s, w in zip(batch.column("seen"), batch.column("weights"), strict=True):
            seen = seen + np.frombuffer(s.as_py(), np.float64)
            weights = weights + np.frombuffer(w.as_py(), np.float32).astype(np.float64)
    mean = weights.reshape(len(seen), -1) / np.maximum(seen, 1)[:, None]
    yield pa.record_batch({"part": pa.array([part], pa.int64()), "weights": pa.array([mean.astype(np.float32).tobytes()], pa.binary())})


def train(texts: DataFrame) -> np.ndarray:
    """Class weights learned from every row of ``texts``; their size does not depend on the input."""
    sent = texts.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(_train, "part long, seen binary, weights binary")
    rows = sent.groupBy("part").applyInArrow(_add_up, "part long, weights binary").collect()
    if not rows:
        return Model().weights
    return np.concatenate([np.frombuffer(row["weights"], np.float32) for row in sorted(rows, key=lambda row: row["part"])]).reshape(-1, CLASSES)


def _ask(owners: int) -> Callable[[pa.Table], pa.Table]:
    def ask(table: pa.Table) -> pa.Table:
        tokens = Tokens(table["text"])
        learned = np.repeat(~table["held_out"].to_numpy(zero_copy_only=False), np.diff(tokens.first))
        keys, place = np.unique(tokens.keys(), return_inverse=True)
        count = np.bincount(place[learned], minlength=len(keys)).astype(np.uint32)
        owner = (keys // np.uint64(CLASSES) % np.uint64(owners)).astype(np.int64)
        order = np.argsort(owner, kind="stable")
        keys, count, parts = keys[order], count[order], by_owner(owner[order])
        return pa.table({"block": pa.array([table["block"][0].as_py()] * len(parts), pa.int64()), "owner": pa.array([o for o, _ in parts], pa.int64()),
                         "keys": pa.array([keys[part].tobytes() for _, part in parts], pa.binary()),
                         "counts": pa.array([count[part].tobytes() for _, part in parts], pa.binary())})
    return ask


def _count(table: pa.Table) -> pa.Table:
    """Each block's words with their counts over all blocks, and on the first row what each class has here in all."""
    raw, ends = column_bytes(table["keys"])
    keys = raw[:ends[-1]].view(np.uint64)
    raw, _ = column_bytes(table["counts"])
    own = raw[:ends[-1] // 2].view(np.uint32)
    order = np.argsort(keys)
    start = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0]))
    total = np.add.reduceat(own[order].astype(np.int64), start)
    count = np.empty(len(keys), np.int64)
    count[order] = np.repeat(total, np.diff(start, append=len(keys)))
    kind = (keys[order[start]] & _LOW).astype(np.int64)
    tokens = np.bincount(kind, weights=total, minlength=CLASSES).astype(np.int64).tolist()
    types = np.bincount(kind[total > 0], minlength=CLASSES).tolist()
    rest = [None] * (table.num_rows - 1)
    return pa.table({"block": table["block"], "owner": table["owner"], "counts": pa.array([x.tobytes() for x in np.split(count, ends[1:-1] // 8)], pa.binary()),
                     "tokens": pa.array([tokens, *rest], pa.list_(pa.int64())), "types": pa.array([types, *rest], pa.list_(pa.int64()))})


def _score(weights: np.ndarray, owners: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, model = Tokens(table["text"]), Model()
        model.weights = weights
        keys, place = np.unique(tokens.keys(), return_inverse=True)
        owner = (keys // np.uint64(CLASSES) % np.uint64(owners)).astype(np.int64)
        order = np.argsort(owner, kind="stable")
        count, parts = np.empty(len(keys), np.int64), dict(by_owner(owner[order]))
        for o, counts in zip(answers["owner"].to_pylist(), answers["counts"].to_pylist(), strict=True):
            count[order[parts[o]]] = np.frombuffer(counts, np.int64)
        count = count[place]
        within = np.log10(count + 1.0)
        features, chosen = tokens.features(), np.empty(len(count))
        for a in range(0, len(count), STEP_TOKENS):
            kind = tokens.kind[a:a + STEP_TOKENS]
            chosen[a:a + STEP_TOKENS] = model.probabilities(features[:, a:a + STEP_TOKENS])[np.arange(len(kind)), kind]
        start, n = tokens.first[:-1], table.num_rows
        text = np.repeat(np.arange(n), np.diff(tokens.first))
        kinds = np.bincount(text * CLASSES + tokens.kind, minlength=n * CLASSES)
        return pa.table({"doc_id": table["doc_id"], "held_out": table["held_out"], "n_tokens": np.diff(tokens.first), "n_known": np.add.reduceat((count > 0).astype(np.int64), start),
                         "within": np.add.reduceat(within, start), "class_score": np.add.reduceat(np.log10(np.maximum(chosen, 1e-30)), start),
                         "kinds": pa.ListArray.from_arrays(pa.array(CLASSES * np.arange(n + 1), pa.int32()), pa.array(kinds, pa.int64()))})
    return score


def score_texts(documents: DataFrame, held_out: Callable[[Column], Column]) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every row.

    ``held_out`` tells from the ``doc_id`` column which rows are only scored,
    not learned from.  ``score`` is the model's log10 probability of the text,
    ``base_score`` that of smoothed word frequencies alone, ``n_known`` how many
    tokens the training rows have, ``train_tokens`` how many tokens those are.
    """
    apart = F.coalesce(held_out(F.nullif(F.col("doc_id").cast("long"), F.lit(NO_ID))), F.lit(False))
    weights = train(documents.where(~apart))
    docs, owners = deal(documents)
    by_block = docs.withColumn("held_out", apart).groupBy("block")
    asked = by_block.applyInArrow(_ask(owners), "block long, owner long, keys binary, counts binary")
    counted = asked.groupBy("owner").applyInArrow(_count, "block long, owner long, counts binary, tokens array<long>, types array<long>")
    scored = by_block.cogroup(counted.select("block", "owner", "counts").groupBy("block")).applyInArrow(
        _score(weights, owners), "doc_id long, held_out boolean, n_tokens long, n_known long, within double, class_score double, kinds array<long>")
    one_row = counted.where("tokens is not null").agg(F.struct(*(
        F.array(*(F.sum(F.get(name, F.lit(k))) for k in range(CLASSES))).alias(name) for name in ("tokens", "types"))).alias("all"))
    whole = scored.withColumn("all", one_row.scalar())
    total = lambda column: F.aggregate(column, F.lit(0).cast("long"), lambda a, b: a + b)
    size = whole.withColumn("train_tokens", total("all.tokens")).withColumn("types", total("all.types"))
    spread = F.zip_with(F.col("kinds"), F.zip_with("all.tokens", "all.types", lambda a, b: F.log10(a + b + 1)), lambda n, norm: n * norm)
    return size.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens",
                       (F.col("within") - F.col("n_tokens") * F.log10(F.col("train_tokens") + F.col("types") + 1)).alias("base_score"),
                       (F.col("class_score") + F.col("within") - F.aggregate(spread, F.lit(0.0), lambda a, b: a + b)).alias("score")
                       ).withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
