"""Splits, folds, medians and class weights: exact sizes, balance and repeatability."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from riskflow.config import MODEL_LABEL
from riskflow.operators import prepare, sampling
from riskflow.plans import features


def test_stratified_split_exact_and_repeatable(spark, odd_dir):
    rows = features.labelled_features(spark, odd_dir)
    split = sampling.stratified_split(rows, MODEL_LABEL, 0.2, 42)
    sizes = {(r[MODEL_LABEL], r["split"]): r["count"] for r in split.groupBy(MODEL_LABEL, "split").count().collect()}
    totals = {r[MODEL_LABEL]: r["count"] for r in rows.groupBy(MODEL_LABEL).count().collect()}
    for label, n in totals.items():
        assert sizes.get((label, "test"), 0) == math.ceil(0.2 * n)
        assert sizes.get((label, "train"), 0) == n - math.ceil(0.2 * n)
    again = sampling.stratified_split(rows.repartition(7).orderBy(F.rand(3)), MODEL_LABEL, 0.2, 42)
    assert split.exceptAll(again).count() == 0 and again.exceptAll(split).count() == 0


def test_folds_balanced(spark, odd_dir):
    folds = features.stratified_fold_assignment(spark, odd_dir)
    counts = folds.groupBy(MODEL_LABEL, "fold").count().collect()
    by_label = {}
    for r in counts:
        by_label.setdefault(r[MODEL_LABEL], []).append(r["count"])
    for sizes in by_label.values():
        assert len(sizes) == 3 and max(sizes) - min(sizes) <= 1


def test_stratified_ranks_spread_a_large_group_of_copies(spark):
    # Made-up rows: one row repeated 250,001 times beside ten distinct rows.
    df = spark.range(0, 250_001).select(F.lit("same").alias("k"), F.lit(1).alias("y"))
    df = df.unionByName(spark.range(0, 10).select(F.col("id").cast("string").alias("k"), F.lit(0).alias("y")))
    split = sampling.stratified_split(df, "y", 0.2, 42)
    got = {(r["y"], r["split"]): r["count"] for r in split.groupBy("y", "split").count().collect()}
    assert got[(1, "test")] == math.ceil(0.2 * 250_001)
    assert got[(0, "test")] == 2


def test_random_split_within_bounds(spark, small_dir):
    split = features.random_holdout_split(spark, small_dir)
    n = split.count()
    test = split.where("split = 'test'").count()
    assert abs(test - 0.2 * n) <= 4 * math.sqrt(0.16 * n) + 1
    again = features.random_holdout_split(spark, small_dir)
    assert split.exceptAll(again).count() == 0


def test_random_split_divides_copies(spark):
    rows = spark.range(0, 250_000).select(F.lit("same").alias("k"), F.array(F.lit(1.0)).alias("v"))
    rows = rows.unionByName(spark.range(0, 10).select(F.col("id").cast("string").alias("k"), F.array(F.lit(2.0)).alias("v")))
    sides = {r["split"]: r["count"] for r in sampling.random_split(rows).groupBy("split").count().collect()}
    assert sum(sides.values()) == 250_010
    assert abs(sides["test"] - 0.2 * 250_010) <= 4 * math.sqrt(0.16 * 250_010) + 1


def test_class_weight_and_missing_class(spark, odd_dir):
    row = features.positive_class_weight(spark, odd_dir).first()
    assert row["positives"] > 0 and row["positive_weight"] == pytest.approx(row["negatives"] / row["positives"])
    only_negatives = spark.createDataFrame([(0,), (0,)], "is_fraudulent int")
    with pytest.raises(ValueError):
        sampling.class_weights(only_negatives, MODEL_LABEL)


def test_exact_lower_median(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,), (float("nan"),)], "a double")
    assert prepare.exact_lower_median(df, "a") == 2.0
    out = {r["a"]: r["a_imputed"] for r in prepare.impute_median(df, ["a"]).collect() if r["a"] is not None
           and not math.isnan(r["a"])}
    assert out == {1.0: 1.0, 2.0: 2.0, 3.0: 3.0, 4.0: 4.0}
    filled = [r["a_imputed"] for r in prepare.impute_median(df, ["a"]).collect()
              if r["a"] is None or math.isnan(r["a"])]
    assert filled == [2.0, 2.0]
    empty = spark.createDataFrame([(None,)], "a double")
    assert [r["a_imputed"] for r in prepare.impute_median(empty, ["a"]).collect()] == [0.0]


def test_exact_median_large_with_hot_value(spark):
    # A third of the values are one repeated amount.
    df = spark.range(0, 30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(50.0)).otherwise(F.col("id").cast("double")).alias("a"))
    values = sorted(r["a"] for r in df.collect())
    want = values[(len(values) + 1) // 2 - 1]
    assert prepare.exact_lower_median(df, "a") == want
    # Many small value ranges: the rank still lands on the same value.
    assert prepare.exact_lower_median(df, "a", rows_per_range=500) == want


def test_running_totals_across_ranges_match_brute_force(spark):
    from riskflow.operators.ranking import running_totals

    df = spark.range(0, 5000).select((F.col("id") * 7 % 1999).cast("double").alias("s"),
                                     (F.col("id") % 3).alias("w"))
    per = df.groupBy("s").agg(F.sum("w").alias("w"))
    rows = {r["s"]: r["w"] for r in per.collect()}
    for desc, incl in [(True, True), (False, False)]:
        got = {r["s"]: r["cum_w"] for r in running_totals(per, "s", ["w"], desc, incl, buckets=16).collect()}
        keys = sorted(rows, reverse=desc)
        total = 0
        for k in keys:
            if incl:
                total += rows[k]
            assert got[k] == total, (desc, incl, k)
            if not incl:
                total += rows[k]


def test_scale_factors_match_sample_std(spark, small_dir):
    from tests.oracle import duckdb_result

    got = {r["feature"]: r for r in features.feature_scale_factors(spark, small_dir).collect()}
    want = duckdb_result(
        "SELECT stddev_samp(amount) AS s, avg(amount) AS m FROM raw_transactions WHERE transaction_id IS NOT NULL "
        "AND user_id IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount) AND timestamp_ts IS NOT NULL",
        small_dir)
    assert got["amount_imputed"]["std"] == pytest.approx(want["s"][0], rel=1e-9)
    assert list(got) == ["amount_imputed", "user_tx_count_imputed", "hour_of_day", "day_of_week",
                         "type_index", "rapid_transaction"]
