"""The chained stages on small documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, text_hash int, row_id string, `group` string"


def words(n: int) -> str:
    return " ".join("".join(random.choices("abcdefghijklmnop", k=6)) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", f"site{k % 3}", len(t or ""), "x", 1, "y", "z") for k, (i, t) in enumerate(rows)], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Clean documents 1 to 9, and others of which each stage has some to take."""
    random.seed(21)
    clean = [(k, words(80)) for k in range(1, 10)]
    item = words(60)
    rows = [*clean, (20, "too short"), (21, None), (22, " \n "), (23, ""), (24, "again and " * 50),
            (30, clean[0][1]), (30, clean[0][1]), (None, clean[1][1]),
            (40, f"{words(40)} {item} {words(40)}"), (None, words(70)), (50, words(30000))]
    path = tmp_path_factory.mktemp("tables")
    table(spark, rows).write.parquet(f"{path}/documents.parquet")
    table(spark, []).write.parquet(f"{path}/none/documents.parquet")
    for place in (path, path / "none"):
        spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{place}/benchmark.parquet")
    return str(path)


def test_clean_documents_become_sequences_and_the_others_go(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {p.doc_id for p in pieces} == {None, *range(1, 10), 50}
    assert sum(p.start == 0 for p in pieces if p.doc_id is None) == 1


def test_no_documents_give_no_sequences(spark, folder):
    assert corpus_pipeline.run(spark, f"{folder}/none").count() == 0


def test_stages_keep_the_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).dtypes == docs.dtypes


def test_passages_are_cut_between_characters(spark, folder):
    random.seed(22)
    shared = words(20)
    # Both letters begin with the same byte, so the repeated bytes end within a character.
    texts = [(1, f"one {shared}é"), (2, f"� two {shared}è �"), (3, "ü� whole")]
    cut = corpus_pipeline.repeated_passages(spark, table(spark, texts), folder).collect()
    assert {r.doc_id: (r.text, r.n_chars) for r in cut} == {1: (texts[0][1], len(texts[0][1])), 2: ("� two �", 7), 3: (texts[2][1], 8)}
