"""Shards by rendezvous hashing: shares, moves and slots, on rows made up for the test."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from riskflow.llm import sharding


def test_an_added_shard_only_takes(spark):
    keys = spark.range(40_000).withColumnRenamed("id", "key")
    placed = sharding.assign_shards(keys, "key", [1.0] * 8)
    assert placed.where("grown_shard != shard AND grown_shard != 8").count() == 0
    assert abs(placed.where("grown_shard = 8").count() - 40_000 / 9) < 400
    grown = sharding.assign_shards(keys, "key", [1.0] * 9).select("key", F.col("shard").alias("again"))
    assert placed.join(grown, "key").where("again != grown_shard").count() == 0


def test_shares_follow_the_weights(spark):
    placed = sharding.assign_shards(spark.range(40_000), "id", [1.0, 2.0, 0.0, 5.0])
    sizes = {r.shard: r["count"] for r in placed.groupBy("shard").count().collect()}
    assert set(sizes) == {0, 1, 3}
    assert all(abs(sizes[k] - 5_000 * w) < 500 for k, w in ((0, 1), (1, 2), (3, 5)))
    with pytest.raises(ValueError):
        sharding.assign_shards(spark.range(1), "id", [0.0])


def test_slots_have_no_gaps(spark):
    """A third of the rows has one key; some rows are copies or lack key or text."""
    rows = [(7, "same", 1)] * 300 + [(k, f"text {k}", 2) for k in range(500)] + [(None, None, 3)] * 20 + [(3, "é" * 5, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(6)
    got = sharding.shard_documents(docs, [1.0] * 5).collect()
    slots, shards = defaultdict(list), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        shards[r.doc_id].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())
    sizes = Counter((r.doc_id, r["size"]) for r in got)
    assert sizes[7, 20] == 300 and sizes[None, 16] == 20 and sizes[3, 26] == 1
    assert sharding.shard_documents(docs.limit(0), [1.0]).collect() == []


def test_written_shards_hold_every_row(spark, scratch_dir):
    sharding.write_shards(spark.range(1000), f"{scratch_dir}/shards", "id", [1.0, 1.0, 2.0], files=2)
    written = spark.read.parquet(f"{scratch_dir}/shards")
    want = sharding.assign_shards(spark.range(1000), "id", [1.0, 1.0, 2.0]).select("id", "shard")
    assert written.count() == 1000 and written.select("id", "shard").exceptAll(want).count() == 0
