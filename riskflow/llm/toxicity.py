"""Tell toxic documents and what makes them toxic, with a chain of linear classifiers.

Each category has a logistic regression over the words that tell it best.
Later ones also see the probabilities of the categories before them.  While
learning, those come from models that did not see the document (three folds), as they
will for new documents.  The last category is the label ``toxic`` itself; those
before it are toxic documents with words of one kind.

The classifiers learn from a bounded sample of labelled documents.

Defined results for odd rows: a missing text has no words and gets the
probability that goes with that; a missing ``doc_id`` comes back missing; repeated rows
are scored alike; without labelled documents nothing is toxic; an empty table
gives an empty result.  Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.llm.words import hash_slices, split_words

#: Words that tell what kind of toxic a document is.
CATEGORIES = {
    "insult": ("idiot", "moron", "loser", "clown", "scum", "fool", "imbecile"),
    "contempt": ("stupid", "pathetic", "worthless", "disgusting", "trash", "useless", "garbage"),
}
#: Labelled documents to learn from.
LABELLED_DOCUMENTS = 8192
#: Words that each classifier looks at, and standard errors by which their share must differ among its documents.
WORDS, TELLING = 256, 5.0
#: Bytes that words of one stem have in common.
BEGINNING = 6
FOLDS, STEPS, DECAY = 3, 300, 1e-4
SLICE_ROWS = 1024
NOT_LETTERS = np.ones(256, dtype=bool)
NOT_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every distinct lower-cased word of every text, and of every beginning of a longer one."""
    words = split_words(texts, lower=True, separators=NOT_LETTERS)
    text, word = words.text_of(), words.hashes()
    longer = words.end - words.start > BEGINNING
    start = words.start[longer]
    text, word = np.append(text, text[longer]), np.append(word, ~hash_slices(words.data, start, start + BEGINNING))
    order = np.lexsort((word, text))
    text, word = text[order], word[order]
    new = np.concatenate([[True], (text[1:] != text[:-1]) | (word[1:] != word[:-1])]) if len(text) else np.zeros(0, bool)
    return text[new], word[new]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Linear:
    """Weights of some words, of the probabilities before, and a constant."""

    words: np.ndarray
    weights: np.ndarray
    rest: np.ndarray

    def probability(self, text: np.ndarray, word: np.ndarray, before: np.ndarray) -> np.ndarray:
        total = before @ self.rest[:-1] + self.rest[-1]
        if len(self.words) and len(word):
            at = np.minimum(np.searchsorted(self.words, word), len(self.words) - 1)
            total = total + np.bincount(text, weights=np.where(self.words[at] == word, self.weights[at], 0), minlength=len(before))
        return sigmoid(total)

    @classmethod
    def fit(cls, text: np.ndarray, word: np.ndarray, before: np.ndarray, label: np.ndarray) -> Linear:
        n, positive = len(label), label.sum()
        if not 0 < positive < n:
            return cls(np.zeros(0, np.uint64), np.zeros(0), np.append(np.zeros(before.shape[1]), 20.0 if positive else -20.0))
        words, place = np.unique(word, return_inverse=True)
        have, have_positive = np.bincount(place), np.bincount(place, weights=label[text])
        share = (have + 5) / n  # rare words need more than a few documents to tell anything
        telling = np.abs(have_positive / positive - (have - have_positive) / (n - positive)) / np.sqrt(share * (1 / positive + 1 / (n - positive)))
        chosen = np.sort(np.argsort(-telling, kind="stable")[:WORDS])
        chosen = chosen[telling[chosen] >= TELLING]
        table = np.zeros((n, len(chosen) + before.shape[1] + 1))
        at = np.full(len(words), -1)
        at[chosen] = np.arange(len(chosen))
        used = at[place] >= 0
        table[text[used], at[place[used]]] = 1
        table[:, len(chosen):-1], table[:, -1] = before, 1
        weights, squares = np.zeros(table.shape[1]), np.full(table.shape[1], 1e-8)
        for _ in range(STEPS):
            slope = table.T @ (sigmoid(table @ weights) - label) / n + DECAY * weights
            squares += slope * slope
            weights -= 0.5 * slope / np.sqrt(squares)
        return cls(words[chosen], weights[:len(chosen)], weights[len(chosen):])


@dataclass
class Chain:
    models: list[Linear]
    threshold: float

    def probabilities(self, text: np.ndarray, word: np.ndarray, n: int) -> np.ndarray:
        out = np.zeros((n, 0))
        for model in self.models:
            out = np.column_stack([out, model.probability(text, word, out)])
        return out

    @classmethod
    def fit(cls, text: np.ndarray, word: np.ndarray, labels: np.ndarray) -> Chain:
        n = len(labels)
        fold, before, models = np.arange(n) % FOLDS, np.zeros((n, 0)), []
        for label in labels.T:
            unseen = np.zeros(n)
            for k in range(FOLDS):
                new = np.cumsum(fold != k) - 1
                learn, rest = (fold != k)[text], (fold == k)[text]
                model = Linear.fit(new[text[learn]], word[learn], before[fold != k], label[fold != k])
                unseen[fold == k] = model.probability((text // FOLDS)[rest], word[rest], before[fold == k])
            models.append(Linear.fit(text, word, before, label))
            before = np.column_stack([before, unseen])
        return cls(models, best_threshold(before[:, -1], labels[:, -1]) if n else 0.5)


def best_threshold(probability: np.ndarray, label: np.ndarray) -> float:
    """Halfway below the lowest probability that gives the best F1, on documents the models did not see."""
    order = np.argsort(-probability, kind="stable")
    probability, right = probability[order], np.cumsum(label[order])
    score = 2 * right / (np.arange(1, len(label) + 1) + max(1, label.sum()))
    last = np.append(probability[1:] != probability[:-1], True)
    at = int(np.argmax(np.where(last, score, -1)))
    return float(probability[at] + (probability[at + 1] if at + 1 < len(probability) else 0)) / 2


def _words_of_labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text, word = distinct_words(batch.column("text"))
        parts = np.split(word, np.searchsorted(text, np.arange(1, batch.num_rows))) if batch.num_rows else []
        yield pa.record_batch({"toxic": batch.column("toxic"), "words": pa.array([part.tobytes() for part in parts], pa.binary())})


def _score(batches: Iterator[pa.RecordBatch], chain: Chain) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(low, SLICE_ROWS)
            each = chain.probabilities(*distinct_words(part.column("text")), part.num_rows)
            columns = {f"{name}_probability": each[:, k] for k, name in enumerate([*CATEGORIES, "toxic"])}
            yield pa.record_batch({"doc_id": part.column("doc_id"), **columns, "toxic": each[:, -1] > chain.threshold})


def train(documents: DataFrame, labels: DataFrame) -> Chain:
    """Learn from at most ``LABELLED_DOCUMENTS`` rows of ``labels`` (doc_id, toxic) and their texts."""
    sample = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_DOCUMENTS)
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = texts.select("toxic", "text").mapInArrow(_words_of_labelled, "toxic int, words binary").collect()
    words = [np.frombuffer(row["words"], np.uint64) for row in rows]
    text, word = np.repeat(np.arange(len(words)), [len(x) for x in words]), np.concatenate([np.zeros(0, np.uint64), *words])
    toxic, kinds = np.array([row["toxic"] for row in rows], float), []
    for terms in CATEGORIES.values():
        terms_split = split_words(pa.array(terms))
        has = np.bincount(text[np.isin(word, hash_slices(terms_split.data, terms_split.start, terms_split.end))], minlength=len(words)) > 0
        kinds.append(toxic * has)
    return Chain.fit(text, word, np.column_stack([*kinds, toxic]))


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, insult_probability, contempt_probability, toxic_probability, toxic) of every document."""
    chain = train(documents, labels)
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    kinds = ", ".join(f"{name}_probability double" for name in [*CATEGORIES, "toxic"])
    return texts.mapInArrow(functools.partial(_score, chain=chain), f"doc_id long, {kinds}, toxic boolean")
