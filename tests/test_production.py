"""Calibrated scores, the choice of the production model, and cases for analysts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskflow.plans import production as P
from riskflow.plans.predictions import PAIRS_SQL
from riskflow.session import source_workspace
from riskflow.sources.published import read_note
from tests.oracle import assert_same, duckdb_result


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_calibration_is_the_least_squares_map(spark, request, which):
    """Against the largest smallest share of fraud over all ranges of scores around each score."""
    tables = request.getfixturevalue(which)
    pairs = PAIRS_SQL.replace("fraud_probability IS NOT NULL)", "NOT isnan(fraud_probability))")
    want = duckdb_result(f"SELECT score, count(*) AS n, count(*) FILTER (label = 1) AS p FROM ({pairs}) GROUP BY 1 ORDER BY 1", tables).values.tolist()
    best = [0.0] * len(want)
    for a in range(len(want)):
        n = p = 0
        shares = []
        for _, more, positives in want[a:]:
            n, p = n + more, p + positives
            shares.append(p / n)
        least = 1.0
        for k in reversed(range(len(shares))):
            least = min(least, shares[k])
            best[a + k] = max(best[a + k], least)
    got = P.calibrate_fraud_scores(spark, tables).orderBy("score").collect()
    assert [(r.score, r.pairs, r.positives) for r in got] == [tuple(w) for w in want]
    assert [r.calibrated for r in got] == pytest.approx(best, abs=1e-9)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_review_queue(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same(P.fraud_review_queue(spark, tables), P.FRAUD_REVIEW_QUEUE_SQL, tables)


def test_cases_end_after_more_than_a_day(spark, scratch_dir):
    """Payments made up for the test: exactly 24 hours apart is one case, a microsecond more is two."""
    start = dt.datetime(2025, 6, 1)
    times = [start, start + dt.timedelta(days=1), start + dt.timedelta(days=2, microseconds=1)]
    rows = [(f"t{k}", "u", at, 5.0, 1, 0, 0, None, 0, None) for k, at in enumerate(times)]
    spark.createDataFrame(rows, "transaction_id string, user_id string, timestamp_utc timestamp, amount_usd double, is_high_value int, is_foreign_tx int, "
                                "is_rapid_tx int, is_new_merchant int, is_amount_anomaly int, is_fraudulent int").write.parquet(f"{scratch_dir}/scored_transactions.parquet")
    spark.createDataFrame([(f"t{k}", 1, 0.99, start.date()) for k in range(4)], "transaction_id string, predicted_fraud int, fraud_probability double, date date") \
        .write.parquet(f"{scratch_dir}/fraud_predictions.parquet")
    assert sorted(r.payments for r in P.fraud_review_queue(spark, scratch_dir).collect()) == [1, 2]


def test_choice_of_the_production_model(spark, small_dir, scratch_dir):
    got = {r.model: r for r in P.choose_production_model(spark, small_dir).collect()}
    boosted, logistic = got["boosted"], got["logistic"]
    assert boosted.production != logistic.production and boosted.production == (boosted.f1 >= logistic.f1)
    assert boosted.train_rows == logistic.train_rows > 0 and 0 <= logistic.roc_auc <= 1
    folder = source_workspace(spark, "models", "production", f"{small_dir}/scored_transactions.parquet")
    assert read_note(spark, f"{folder}/production")["model"] == ("boosted" if boosted.production else "logistic")
    clean = spark.read.parquet(f"{small_dir}/scored_transactions.parquet").withColumn("is_fraudulent", F.lit(0))
    clean.write.parquet(f"{scratch_dir}/scored_transactions.parquet")
    assert [(r.f1, r.production) for r in P.choose_production_model(spark, scratch_dir).collect()] == [(None, False)] * 2
