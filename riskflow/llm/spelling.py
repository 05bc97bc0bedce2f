"""Group spelling variants: for every word, the far more frequent words that differ from it by one letter.

Two words are neighbours if one inserted, deleted or replaced code point turns
one into the other.  They then have a beginning and an ending in common, with
one letter at most between the two.  So all words are entered into a trie, and
their reversals into another, and the nodes of both are numbered.  Each word
gives pairs of numbers:

* for each place in it, the nodes before and behind that place;
* for each letter, the nodes before and behind it, skipping the letter.

Two pairs are equal exactly where two words are neighbours, so grouping pairs
of integers finds all of them without comparing any text.  A group holds one
word for each letter of the alphabet at most, and sums and maxima over it
are enough: no list of neighbouring words is ever built.

The tries are never held as a whole.  Words are sorted in ranges of about
``LETTERS`` letters; within a range, a node is the place where a sorted word
first leaves the word before it, and the beginnings that reach over the edge of
a range are numbered from the words beside the edges.  Only nodes with two
words or more can take part in a pair, so all others are left out.

Odd rows: missing and empty words are ignored, repeated words count as
occurrences, a word may be of any length, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.session import checkpoint_dir

LETTERS = 1 << 20
ROOT = -1
#: Kinds of pairs: a place in a word, a skipped letter, and one that repeats the letter before it.
PLACE, SKIPPED, REPEATED = 0, 1, 2
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(documents: DataFrame) -> DataFrame:
    """(doc_id, word) for every longest run of Latin letters in every text; only A to Z are lower-cased."""
    text = F.translate("text", UPPER, LOWER)
    return documents.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit("[A-Za-zÀ-ÿ]+"), F.lit(0))).alias("word"))


def count_words(words: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """(word, n) of the words that are long and frequent enough."""
    return words.where(F.char_length("word") >= max(1, min_length)).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _common(a: str, b: str) -> int:
    return len(commonprefix([a, b]))


def edge_nodes(edges: list[tuple[int, str, str]]) -> dict[int, tuple[list[int], list[int]]]:
    """For each range, the numbers of the beginnings that its first and its last word share with the range beside it.

    ``edges`` has (range, first word, last word) of all ranges in order.  A
    beginning that runs through several ranges has one number in all of them.
    """
    found = {part: ([], []) for part, _, _ in edges}
    last_number, known, before = ROOT, [], ""
    for (left, _, end), (right, start, _) in zip(edges, edges[1:], strict=False):
        shared = start[:_common(end, start)]
        numbers = known[:_common(before, shared)]
        for _ in range(len(shared) - len(numbers)):
            last_number -= 1
            numbers.append(last_number)
        found[left] = found[left][0], numbers
        found[right] = numbers, []
        known, before = numbers, shared
    return found


def number_nodes(letters: np.ndarray, starts: np.ndarray, first: int, head: list[int], tail: list[int]) -> np.ndarray:
    """The trie node of every letter of sorted words: the same number where words begin alike; 0 where only one word does.

    Word i has the code points ``letters[starts[i]:starts[i + 1]]``.  New nodes are
    numbered from ``first`` on; ``head`` and ``tail`` are the numbers already given to
    the beginnings of the first and the last word.
    """
    lengths = np.diff(starts)
    depth = np.arange(len(letters)) - np.repeat(starts[:-1], lengths)
    new = np.ones(len(letters), bool)
    pair, at = np.arange(1, len(lengths)), 0
    while len(pair):  # letters at the same place that agree with the word before, up to the first difference
        pair = pair[(lengths[pair] > at) & (lengths[pair - 1] > at)]
        pair = pair[letters[starts[pair] + at] == letters[starts[pair - 1] + at]]
        new[starts[pair] + at] = False
        at += 1
    order = np.argsort(depth, kind="stable")
    origin = np.empty(len(letters), np.int64)
    origin[order] = order[np.maximum.accumulate(np.where(new[order], np.arange(len(order)), 0))]
    number = np.where(np.bincount(origin, minlength=len(letters)) > 1, first + np.arange(len(letters)), 0)
    number[origin[:len(head)]] = head
    last = starts[-2]
    number[origin[last:last + len(tail)]] = tail
    return number[origin]


def _code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    text = "".join(words.to_pylist())
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
    return np.frombuffer(text.encode("utf-32-le"), np.uint32), np.concatenate([[0], np.cumsum(lengths)])


def trie_nodes(words: DataFrame, spelled: str) -> DataFrame:
    """``words`` with ``nodes``, the trie nodes along column ``spelled``, and ``place``, which grows in its order."""
    letters = words.agg(F.sum(F.char_length(spelled))).first()[0] or 0
    ranges = words.repartitionByRange(max(1, -(-letters // LETTERS)), spelled).sortWithinPartitions(spelled)
    ranges = ranges.withColumn("_range", F.spark_partition_id()).checkpoint()
    edges = edge_nodes([tuple(r) for r in ranges.groupBy("_range").agg(F.min(spelled), F.max(spelled)).orderBy("_range").collect()])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if whole is None or not len(whole):
            return
        whole = whole.combine_chunks().to_batches()[0]
        part = whole["_range"][0].as_py()
        code_points, starts = _code_points(whole[spelled])
        first = (part << 40) + 1
        nodes = number_nodes(code_points, starts, first, *edges[part])
        offsets = pa.array(starts, pa.int32())
        yield (whole.drop_columns(["_range"]).append_column("nodes", pa.ListArray.from_arrays(offsets, pa.array(nodes)))
               .append_column("place", pa.array(first + starts[:-1])))

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in words.schema)
    return ranges.mapInArrow(number, f"{kinds}, nodes array<bigint>, place bigint")


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All pairs of nodes of each word whose nodes both belong to other words too."""
    for batch in batches:
        letters, starts = _code_points(batch["word"])
        if not len(letters):
            continue
        count = len(starts) - 1
        lengths = np.diff(starts)
        # With the root in front, word i has the nodes edge[i] to edge[i] + length, for beginnings and endings alike.
        edge = starts[:-1] + np.arange(count)
        inner = np.ones(len(letters) + count, bool)
        inner[edge] = False
        before, behind = np.full(len(inner), ROOT), np.full(len(inner), ROOT)
        before[inner] = batch["beginnings"].flatten().to_numpy()
        behind[inner] = batch["endings"].flatten().to_numpy()
        word = np.repeat(np.arange(count), lengths + 1)
        at = np.arange(len(inner)) - edge[word]
        place = before, behind[edge[word] + lengths[word] - at], word, np.full(len(word), PLACE)
        skip = np.flatnonzero(at < lengths[word])
        word, at = word[skip], at[skip]
        repeated = (at > 0) & (letters == np.concatenate([letters[:1], letters[:-1]]))
        skipped = before[skip], behind[edge[word] + lengths[word] - at - 1], word, np.where(repeated, REPEATED, SKIPPED)
        beginning, ending, word, kind = (np.concatenate(both) for both in zip(place, skipped, strict=True))
        useful = (beginning != 0) & (ending != 0)
        word = word[useful]
        yield pa.RecordBatch.from_arrays(
            [pa.array(beginning[useful]), pa.array(ending[useful]), pa.array(kind[useful].astype(np.int32)),
             batch["id"].take(pa.array(word)), batch["n"].take(pa.array(word))], ["beginning", "ending", "kind", "id", "n"])


def _best(n: np.ndarray, word: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(occurrences, word) of each group's most frequent word, the smaller number first; occurrences of 0 do not count."""
    most = np.maximum.reduceat(n, edges)
    rivals = np.where(n == np.repeat(most, np.diff(edges, append=len(n))), word, np.iinfo(np.int64).max)
    return most, np.minimum.reduceat(rivals, edges)


def _near_in_groups(table: pa.Table) -> pa.RecordBatch:
    """For each pair of nodes that several words have: how many neighbours it gives each of them, and the best one."""
    beginning, ending, kind, word, n = (table[c].to_numpy() for c in ("beginning", "ending", "kind", "id", "n"))
    edges = np.flatnonzero((np.diff(beginning, prepend=0) != 0) | (np.diff(ending, prepend=0) != 0)) if len(word) else np.zeros(0, np.int64)
    size = np.diff(edges, append=len(word))
    several = np.repeat(size > 1, size)
    kind, word, n = kind[several], word[several], n[several]
    size = size[size > 1]
    edges = np.cumsum(size) - size
    place, first = kind == PLACE, kind == SKIPPED
    near, best_n, best_word = np.zeros(len(word), np.int64), np.zeros(len(word), np.int64), np.zeros(len(word), np.int64)
    # Who is a neighbour of whom: words that skip a letter of each other; the word at a place of those that skip one there, and the reverse.
    for to, of in ((~place, ~place), (first, place), (place, first)) if len(word) else ():
        count = np.repeat(np.add.reduceat(of.astype(np.int64), edges), size) - (to & of)
        most, winner = (np.repeat(x, size) for x in _best(np.where(of, n, 0), word, edges))
        near += np.where(to, count, 0)
        better = to & (count > 0) & ((most > best_n) | (most == best_n) & (winner < best_word))
        best_n, best_word = np.where(better, most, best_n), np.where(better, winner, best_word)
    some = near > 0
    return pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (word, near, best_n, -best_word)], ["id", "n_near", "best_n", "minus_id"])


def _near_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Applies ``_near_in_groups`` to sorted rows; a group that a batch cuts waits for the next one."""
    waiting = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if waiting is None else [*waiting.to_batches(), batch])
        last = pc.and_(pc.equal(table["beginning"], table["beginning"][-1]), pc.equal(table["ending"], table["ending"][-1])) if len(table) else None
        whole = len(table) - (pc.sum(last).as_py() if len(table) else 0)
        waiting = table.slice(whole)
        yield _near_in_groups(table.slice(0, whole))
    if waiting is not None:
        yield _near_in_groups(waiting)


def neighbours(words: DataFrame) -> DataFrame:
    """For each word of ``words`` (id, word, beginnings, endings, n) with a neighbour: how many, and the best one.

    ``best`` is (n, minus the id) of the most frequent neighbour, the smaller id first; a word that is more frequent than all its
    neighbours may find itself there.
    """
    pairs = words.mapInArrow(_pairs, "beginning bigint, ending bigint, kind int, id bigint, n bigint")
    ordered = pairs.repartition("beginning", "ending").sortWithinPartitions("beginning", "ending")
    found = ordered.mapInArrow(_near_in_order, "id bigint, n_near bigint, best_n bigint, minus_id bigint")
    return found.groupBy("id").agg(F.sum("n_near").alias("n_near"), F.max(F.struct(F.col("best_n").alias("n"), "minus_id")).alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(id, root) for links (id, form): the end of each chain.  Every round doubles how far a link reaches."""
    links = forms.select("id", F.col("form").alias("root")).checkpoint()
    while True:
        further = links.select(F.col("id").alias("root"), F.col("root").alias("_next"))
        moved = links.join(further, "root", "left").select("id", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")).checkpoint()
        links = moved.drop("_moved")
        if not moved.where("_moved").limit(1).count():
            return links


def group_variants(words: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Every word of ``words`` (one row for each occurrence) with its variants' numbers and their common form.

    Returns ``word``, its occurrences ``n``, its neighbours ``n_near``, and ``form`` with ``form_n``: its most frequent
    neighbour, if that has at least ``ratio`` (over 1) times as many occurrences.  ``root`` is the last of the forms that follow each other.
    """
    if ratio <= 1:
        raise ValueError("a form has to be more frequent than its variants: ratio must be over 1")
    checkpoint_dir(words.sparkSession)
    counted = count_words(words, min_length, min_count).checkpoint()
    forward = trie_nodes(counted, "word").withColumnsRenamed({"nodes": "beginnings", "place": "id"}).checkpoint()
    backward = trie_nodes(forward.select("id", F.reverse("word").alias("backwards")), "backwards").select("id", F.col("nodes").alias("endings"))
    near = neighbours(forward.join(backward, "id")).withColumnRenamed("id", "_id")
    known = forward.select("id", "word", "n")
    found = known.join(near, F.col("id") == F.col("_id"), "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("best.n") >= ratio * F.col("n"), -F.col("best.minus_id")).alias("form")).checkpoint()
    roots = last_forms(found.where("form IS NOT NULL"))
    names = known.select(F.col("id").alias("form"), F.col("word").alias("form_word"), F.col("n").alias("form_n"))
    root_names = known.select(F.col("id").alias("root"), F.col("word").alias("root_word"))
    linked = found.where("form IS NOT NULL").join(names, "form").join(roots, "id").join(root_names, "root")
    columns = ["word", "form", "root", "n", "n_near", "form_n"]
    with_form = linked.select("word", F.col("form_word").alias("form"), F.col("root_word").alias("root"), "n", "n_near", "form_n")
    alone = found.where("form IS NULL").select("word", F.lit(None).cast("string").alias("form"), F.col("word").alias("root"), "n", "n_near", F.lit(None).cast("long").alias("form_n"))
    return with_form.select(columns).unionByName(alone.select(columns))
