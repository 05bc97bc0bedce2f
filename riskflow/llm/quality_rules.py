"""Judge documents by rules, and whole sources by how often their documents fail them.

Every document is measured with column functions alone.  A source's rate of
failing documents is shrunk towards the rate of all sources: the sources' rates
give a beta distribution (by their mean and spread), and each source's own documents update it,
so a source with few documents is hardly judged by them.  Documents of a source
whose shrunk rate is too high go, like those that fail on their own.

Defined results for odd rows: a missing text has no words and fails; documents
without a source are judged on their own; a missing ``doc_id`` comes back
missing; repeated rows are judged alike, each as a row of its own; an empty
table gives an empty result.  Columns other than ``doc_id``, ``text`` and
``source`` are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.llm.components import checkpointed

MIN_WORDS = 10
#: Percent of a text's words that may lie in word windows found twice or more.
MAX_REPEATED_PERCENT = 20
WINDOW = 5
#: A source goes when this share of its documents is expected to fail.
MAX_FAILING_SHARE = 0.8
#: The prior weighs at least and at most as much as so many documents.
PRIOR_DOCUMENTS = (2.0, 1000.0)
SPACE_CHARACTERS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"


def count_characters(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def measured(documents: DataFrame) -> DataFrame:
    """(doc_id, text_hash, source, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of every row."""
    text = F.col("text")
    lines = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "source", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text_hash", "source", (F.length(text) - count_characters(text, SPACE_CHARACTERS)).alias("word_chars"), count_characters(text, SYMBOLS).alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "").alias("words"))
    word = F.col("words")
    windows = F.when(F.size(word) >= WINDOW, F.transform(F.sequence(F.lit(0), F.size(word) - WINDOW), lambda i: F.xxhash64(*(F.get(word, i + k) for k in range(WINDOW)))))
    hashed = lines.select("doc_id", "text_hash", "source", "word_chars", "n_symbols", F.size(word).cast("long").alias("n_words"),
                          (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), windows.alias("windows"))
    # Sorted by hash, windows found twice or more stand side by side.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = hashed.withColumn("windows", F.when(repeats, F.array_sort(F.transform("windows", lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))))
    order = F.col("windows")
    same = lambda x, other: F.coalesce(other["hash"] == x["hash"], F.lit(False))
    found = F.filter(F.transform(order, lambda x, i: F.when(same(x, F.get(order, i - 1)) | same(x, F.get(order, i + 1)), x["at"])), lambda at: at.isNotNull())
    placed = ordered.withColumn("windows", F.array_sort(found))
    place = F.col("windows")
    covered = F.aggregate(F.transform(place, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(place, i + 1) - at, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b)
    return placed.select("doc_id", "text_hash", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def source_rates(judged: DataFrame) -> DataFrame:
    """(source, failing_share): each source's shrunk share of failing documents."""
    sources = judged.where("source is not null").groupBy("source").agg(F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
    rate = F.col("failed") / F.col("n")
    overall = sources.agg(F.struct(F.avg(rate).alias("mean"), F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("spread")).alias("rates")).scalar()
    shrunk = sources.withColumn("rates", overall).withColumn("mean", F.col("rates.mean"))
    weight = F.coalesce(F.try_divide(F.col("mean") * (1 - F.col("mean")), F.col("rates.spread")) - 1, F.lit(PRIOR_DOCUMENTS[1]))
    shrunk = shrunk.withColumn("weight", F.least(F.greatest(weight, F.lit(PRIOR_DOCUMENTS[0])), F.lit(PRIOR_DOCUMENTS[1])))
    return shrunk.select("source", ((F.col("failed") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))).alias("failing_share"))


def judge_documents(documents: DataFrame) -> DataFrame:
    """A row per document: its measures, ``base_failed`` by its own text, ``failing_share`` of its source, and ``kept``."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = checkpointed(measured(documents).withColumn("base_failed", failed))
    return judged.join(source_rates(judged), "source", "left").withColumn(
        "kept", ~F.col("base_failed") & (F.coalesce("failing_share", F.lit(0.0)) <= MAX_FAILING_SHARE))
