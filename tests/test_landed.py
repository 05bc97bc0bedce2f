"""Landed-table reports match their SQL statement, on regular and irregular tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskflow.operators import velocity


def test_fanout_of_a_busy_user_is_made_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(velocity, "PIECE_ROWS", 5_000)
    rows = spark.range(1_000).select(F.when(F.col("id") < 990, "busy").otherwise("quiet").alias("user_id"), "id")
    counts = spark.range(110).select(F.when(F.col("id") < 100, "busy").otherwise("quiet").alias("user_id"), F.col("id").alias("window_start"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = velocity.attach_user_windows(rows, counts).withColumn("task", F.spark_partition_id())
        found = {r["user_id"]: r for r in out.groupBy("user_id").agg(
            F.count("*").alias("n"), F.count_distinct("id", "window_start").alias("pairs"), F.count_distinct("task").alias("tasks")).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert (found["busy"]["n"], found["busy"]["pairs"]) == (99_000, 99_000)
    assert (found["quiet"]["n"], found["quiet"]["pairs"]) == (100, 100)
    assert found["busy"]["tasks"] > 3


def test_sliding_windows_are_dealt_by_the_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(velocity, "WINDOW_ROWS", 100)
    rows = spark.range(1000).select((F.col("id") % 7).alias("user_id"), F.timestamp_seconds(F.col("id") * 3).alias("at"))
    counts = velocity.sliding_counts(rows, "user_id", "at")
    assert counts.rdd.getNumPartitions() == 10
    assert counts.agg(F.sum("tx_count")).first()[0] == 5000
