"""The text operators applied to whole tables, each ``(spark, tables_dir) -> DataFrame``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic), ``pages`` (page_id, url, html) and ``benchmark``
(item_id, text), each as ``<name>.parquet`` in the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.llm.decontamination import find_benchmark_items
from riskflow.llm.language_model import score_texts
from riskflow.llm.licenses import find_licenses
from riskflow.llm.packing import pack_documents
from riskflow.llm.quality_rules import judge_documents
from riskflow.llm.sharding import shard_documents
from riskflow.llm.simhash_dedup import near_duplicates
from riskflow.llm.substring_dedup import remove_repeated_words
from riskflow.llm.suffix_dedup import remove_repeated_bytes
from riskflow.llm.toxicity import score_toxicity
from riskflow.llm.url_templates import judge_urls


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many are in 50-word windows of an earlier document, and a digest of the rest."""
    out = remove_repeated_words(_table(spark, tables_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def suffix_array_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its bytes, how many are in 50-byte strings of an earlier document, in how many spans, and a digest of the rest."""
    out = remove_repeated_bytes(_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return out.select("doc_id", (F.octet_length("kept") + removed).cast("long").alias("n_bytes"), removed.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def simhash_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest doc_id that it is linked with."""
    out = near_duplicates(_table(spark, tables_dir, "documents"))
    return out.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per piece of a document: where it lies in which training sequence, and a checksum of its token ids."""
    out = pack_documents(_table(spark, tables_dir, "documents"))
    return out.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its probability under word frequencies and under the language model; a seventh is held out."""
    return score_texts(_table(spark, tables_dir, "documents"), lambda doc_id: F.crc32(doc_id.cast("string")) % 7 == 2)


def benchmark_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document and benchmark item that it holds: how similar the closest window is and where it lies."""
    return find_benchmark_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: measures of its text, whether it fails on its own, and whether it is kept after judging its source."""
    return judge_documents(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "source", "failing_share")


URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def url_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: the host and path of its URL, the rule that fits it, and whether to allow or block it."""
    return judge_urls(_table(spark, tables_dir, "pages"), _table(spark, tables_dir, "labels"), URL_RULES)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per licence notice in a document: the licence family that it names."""
    return find_licenses(_table(spark, tables_dir, "documents"))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how probably it is toxic, and in what way."""
    return score_toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def sharding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its place in one of 40 equal shards, and its shard if there were 41."""
    out = shard_documents(_table(spark, tables_dir, "documents"), weights=[1.0] * 40)
    return out.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
