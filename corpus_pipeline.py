"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it kept of
``docs``; its result is written as Parquet and read again as the next stage's
input.  All stages but the last return the columns of ``documents``.

Rows are matched by ``doc_id`` and a hash of their text, so rows with a missing
or repeated ``doc_id`` keep their own verdicts.

Defined results for odd rows: documents with a missing, empty or blank text fail
the quality rules; of equal rows one stays; an empty table gives no sequences;
further columns of ``documents`` are carried along, whatever their names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.llm.decontamination import find_benchmark_items
from riskflow.llm.packing import pack_documents
from riskflow.llm.quality_rules import judge_documents
from riskflow.llm.simhash_dedup import near_duplicates
from riskflow.llm.suffix_dedup import remove_repeated_bytes
from riskflow.session import checkpoint_dir


def _matching(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """Join ``docs`` with ``rows`` (doc_id, text_hash, ...) of the same document."""
    rows = rows.withColumnRenamed("doc_id", "row_id")
    same = (F.xxhash64(docs["text"]) == rows["text_hash"]) & docs["doc_id"].eqNullSafe(rows["row_id"])
    return docs.join(rows, same, how)


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that fail the quality rules."""
    return _matching(docs, judge_documents(docs).where(~F.col("kept")).select("doc_id", "text_hash"), "left_anti")


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest doc_id, and of equal rows one."""
    first = near_duplicates(docs).groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first"))
    kept = _matching(docs, first.select("first.doc_id", "first.text_hash"), "left_semi")
    return kept.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash")).dropDuplicates(["doc_id", "text_hash"]).select("row.*")


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut byte strings out of documents that an earlier document has too; documents with nothing left by that go.

    A character of which a byte goes does so whole.  A missing text becomes an empty one.
    """
    others = tuple(name for name in docs.columns if name != "text")
    cut = remove_repeated_bytes(docs, carried=others, characters=True).select("carried", (F.size("removed") == 0).alias("whole"), F.col("kept").cast("string").alias("text"))
    cut = cut.where(F.col("whole") | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("whole"), F.col("carried.n_chars")).otherwise(F.length("text").cast("long"))}
    return cut.select(*(changed[name] if name in changed else F.col("carried").getField(name) for name in docs.columns)).toDF(*docs.columns)


def benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    found = find_benchmark_items(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return _matching(docs, found.select("doc_id", "text_hash"), "left_anti")


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of the documents, packed into sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicate_groups),
    ("repeated passages", repeated_passages),
    ("benchmark items", benchmark_items),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's table lies in the session's shared folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
