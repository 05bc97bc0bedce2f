"""Model fitting mechanics: search, threshold, save/load, scoring and failure modes."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskflow.config import MODEL_FEATURES, MODEL_LABEL
from riskflow.operators import prepare, sampling, scoring, train
from riskflow.plans import training
from tests.oracle import duckdb_result


@pytest.fixture(scope="module")
def labelled(spark, odd_dir):
    scored = spark.read.parquet(f"{odd_dir}/scored_transactions.parquet")
    rows = prepare.model_ready_label_rows(scored, carry=("transaction_id",))
    folds = sampling.stratified_folds(rows, MODEL_LABEL, 3, 42)
    neg, pos = sampling.class_counts(rows, MODEL_LABEL)
    return train.with_label(sampling.with_weight(folds, MODEL_LABEL, neg / pos), MODEL_LABEL).cache()


def test_candidates_are_distinct_and_repeatable():
    a, b = train.sample_candidates(20, 42), train.sample_candidates(20, 42)
    assert a == b and len({tuple(vars(c).values())[1:] for c in a}) == 20
    assert {c.trees for c in a} <= {100, 200, 300} and {c.depth for c in a} <= {3, 4, 5}


def test_save_load_gives_identical_probabilities(spark, labelled, scratch_dir):
    model = train.fit_boosted(labelled, MODEL_FEATURES, train.Candidate(0, 5, 3, 0.1, 1.0, "all", 0.0, 1))
    path = os.path.join(scratch_dir, "model")
    train.save_model(spark, model, path, MODEL_FEATURES, 0.37)
    loaded, meta = train.load_model(spark, path)
    assert meta["threshold"] == 0.37 and meta["features"] == list(MODEL_FEATURES)
    a = scoring.score(labelled, model, prob_out="a")
    both = scoring.score(a.drop("prediction"), loaded, prob_out="b")
    assert both.where(F.col("a") != F.col("b")).count() == 0


def test_daily_scoring_replaces_only_its_date(spark, odd_dir, labelled, scratch_dir):
    model = train.fit_boosted(labelled, MODEL_FEATURES, train.Candidate(0, 5, 3, 0.1, 1.0, "all", 0.0, 1))
    model_dir = os.path.join(scratch_dir, "m")
    train.save_model(spark, model, model_dir, MODEL_FEATURES, 0.5)
    scored = spark.read.parquet(f"{odd_dir}/scored_transactions.parquet")
    out = os.path.join(scratch_dir, "preds")
    d1, d2 = dt.date(2025, 6, 26), dt.date(2025, 6, 27)
    training.score_daily(spark, scored, model_dir, out, d1, 1750896000)
    training.score_daily(spark, scored, model_dir, out, d2, 1750982400)
    first, summary = training.score_daily(spark, scored, model_dir, out, d1, 1750896100)
    stored = spark.read.parquet(out)
    n = scored.count()
    assert stored.count() == 2 * n
    assert stored.where(F.col("date") == d1).select("inference_timestamp").distinct().collect()[0][0] == 1750896100
    row = summary.first()
    assert row["rows"] == n and row["alert"] == (row["fraud_ratio"] > 0.05)
    assert first.where(~F.col("fraud_probability").between(0.0, 1.0)).count() == 0


def test_scoring_fails_clearly(spark, odd_dir, scratch_dir):
    scored = spark.read.parquet(f"{odd_dir}/scored_transactions.parquet")
    with pytest.raises(ValueError, match="is_rapid_tx"):
        training.score_daily(spark, scored.drop("is_rapid_tx"), scratch_dir, scratch_dir + "/o",
                             dt.date(2025, 6, 1), 0)
    with pytest.raises(ValueError, match="empty"):
        training.score_daily(spark, scored.limit(0), scratch_dir, scratch_dir + "/o", dt.date(2025, 6, 1), 0)


def test_boosted_job_needs_both_classes(spark, odd_dir, scratch_dir):
    scored = spark.read.parquet(f"{odd_dir}/scored_transactions.parquet").withColumn(
        "is_fraudulent", F.lit(0))
    with pytest.raises(ValueError, match="both classes"):
        training.fit_boosted(spark, scored, os.path.join(scratch_dir, "m"))


def test_logistic_job(spark, tiny_dir):
    metrics = training.train_logistic_job(spark, tiny_dir).first()
    assert metrics["train_rows"] > 0 and metrics["test_rows"] > 0
    assert 0.0 <= metrics["weighted_f1"] <= 1.0
    preds = training.infer_basic_predictions(spark, tiny_dir)
    rows = training.prepare.prepare_scaled_features(
        spark.read.parquet(f"{tiny_dir}/raw_transactions.parquet"), scale=False)
    assert preds.count() == rows.count()
    assert {r[0] for r in preds.select("prediction").distinct().collect()} <= {0.0, 1.0}


def test_weekly_replay_learns_from_earlier_weeks_only(spark, small_dir, scratch_dir):
    scored = spark.read.parquet(f"{small_dir}/scored_transactions.parquet")
    got = training.replay_weeks(scored, scratch_dir).orderBy("week_start").collect()
    want = duckdb_result("""
        WITH r AS (SELECT is_fraudulent AS y, (event_date - min(event_date) OVER ()) // 7 AS w, min(event_date) OVER () AS d
                   FROM scored_transactions WHERE is_fraudulent IS NOT NULL AND event_date IS NOT NULL),
        g AS (SELECT d + (w * 7)::INTEGER AS week_start, count(*) AS n, sum(y) AS p FROM r GROUP BY d, w)
        SELECT week_start, (sum(n) OVER b)::BIGINT, (sum(p) OVER b)::BIGINT, n, p::BIGINT FROM g
        WINDOW b AS (ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) ORDER BY 1""", small_dir)
    assert [(str(r[0]), *r[1:5]) for r in got] == [(str(r[0])[:10], *map(int, r[1:])) for r in want.values.tolist()[1:]]
    assert all(r["roc_auc"] >= 0.95 for r in got if r["train_positives"] >= 100 and r["test_positives"])
    predictions = spark.read.parquet(f"{scratch_dir}/predictions")
    assert {r[0]: r[1] for r in predictions.groupBy("week_start").count().collect()} == {r["week_start"]: r["test_rows"] for r in got}


def test_weekly_replay_without_fraud_or_rows(spark, tiny_dir, scratch_dir):
    scored = spark.read.parquet(f"{tiny_dir}/scored_transactions.parquet").withColumn("is_fraudulent", F.lit(0))
    got = training.replay_weeks(scored, f"{scratch_dir}/a").collect()
    assert got and all(r["test_rows"] > 0 and r["flagged"] is None and r["f1"] is None for r in got)
    assert training.replay_weeks(scored.where(F.lit(False)), f"{scratch_dir}/b").count() == 0


def test_full_cycle_goes_on_after_its_last_step(spark, small_dir, scratch_dir, monkeypatch):
    """A stop between training and scoring: the rerun scores with the model already there; a third run starts anew."""
    topic = spark.read.parquet(f"{small_dir}/tx_topic.parquet").where(F.dayofmonth("timestamp") <= 6)
    topic.write.parquet(f"{scratch_dir}/tx_topic.parquet")
    fits, fit, score = [], training.fit_boosted, training.score_daily
    monkeypatch.setattr(training, "fit_boosted", lambda *args: (fits.append(args), fit(*args)))

    def stopped(*args):
        raise RuntimeError("stopped before scoring")

    monkeypatch.setattr(training, "score_daily", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        training.run_full_cycle(spark, scratch_dir, n_candidates=2, run_ts=1750896000)
    monkeypatch.setattr(training, "score_daily", score)
    summary = training.run_full_cycle(spark, scratch_dir, n_candidates=2, run_ts=1750982400).collect()
    assert len(fits) == 1 and [(r["rows"], r["date"]) for r in summary] == [(topic.count(), dt.date(2025, 6, 26))]
    again = training.run_full_cycle(spark, scratch_dir, n_candidates=2, run_ts=1750982400).first()
    assert len(fits) == 2 and again["date"] == dt.date(2025, 6, 27)
