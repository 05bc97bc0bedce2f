"""Five-rule scorer on hand-built edge rows at the production constants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from riskflow.operators.scorer import score_behavioural

UTC = dt.timezone.utc


def _t(h, m, s, us=0):
    return dt.datetime(2024, 1, 1, h, m, s, us, tzinfo=UTC)


# Made-up payments for the test: (id, user, amount, currency, country, merchant, time) -> flags, score
EDGE = [
    ("t1", "u1", 100.0, "USD", "USA", "m1", _t(0, 0, 0, 500000), (0, 0, 1, 0, 0), 1),
    ("t2", "u1", 100.0, "USD", "SG", "m1", _t(0, 0, 1), (0, 0, 1, 0, 0), 1),
    ("t3", "u1", 6400.0, "EUR", "SG", "m2", _t(0, 0, 4, 999999), (1, 1, 1, 1, 0), 4),
    ("t4", "u1", 7000.0, "USD", "USA", "m1", _t(0, 0, 5), (0, 0, 0, 0, 0), 0),
    ("t5", "u2", 8000.0, "CHF", "UK", "m1", _t(16, 0, 0), (1, 0, 0, 1, 0), 2),
    ("t6", "u3", 1000000.0, "JPY", "JP", None, _t(1, 0, 0), (0, 1, 0, 0, 0), 1),
    ("t7", "u4", None, None, "SG", "m1", _t(2, 0, 0), (0, 0, 0, 1, 0), 1),
    ("t8", None, 50.0, "EUR", "MY", "m1", _t(3, 0, 0), (0, 1, None, 0, 0), None),
    ("t9", "u5", 50.0, "USD", "USA", "m1", None, (0, 0, None, 1, 0), None),
]
FLAGS = ["is_high_value", "is_foreign_tx", "is_rapid_tx", "is_new_merchant", "is_amount_anomaly"]


def _messages(spark):
    rows = [(i, u, a, c, k, "purchase", m, t) for i, u, a, c, k, m, t, _, _ in EDGE]
    return spark.createDataFrame(
        rows, "transaction_id string, user_id string, amount double, currency string, country string, "
              "type string, merchant string, timestamp_utc timestamp")


def test_edge_rows(spark):
    out = {r["transaction_id"]: r for r in score_behavioural(_messages(spark)).collect()}
    assert len(out) == len(EDGE)
    for tid, *_rest, flags, score in EDGE:
        row = out[tid]
        assert tuple(row[f] for f in FLAGS) == flags, tid
        assert row["risk_score"] == score, tid
        assert row["is_fraudulent"] == (None if score is None else int(score >= 4)), tid
    assert out["t5"]["event_date"] == dt.date(2024, 1, 2)
    assert out["t5"]["std_amount_user"] is None
    assert abs(out["t6"]["amount_usd"] - 6700.0) < 1e-6


def test_boundary_row_matches_two_windows_when_inclusive(spark):
    both = score_behavioural(_messages(spark), velocity_closed="both")
    assert both.where(F.col("transaction_id") == "t4").count() == 2
    assert both.where(F.col("transaction_id") != "t4").count() == len(EDGE) - 1


def test_one_row_per_message_and_score_is_flag_sum(spark, odd_dir):
    from riskflow.plans.topic_reports import score_topic_transactions

    scored = score_topic_transactions(spark, odd_dir)
    topic = spark.read.parquet(f"{odd_dir}/tx_topic.parquet")
    assert scored.count() == topic.count()
    total = F.col(FLAGS[0])
    for f in FLAGS[1:]:
        total = total + F.col(f)
    bad = scored.where(F.col("risk_score").isNotNull() & (F.col("risk_score") != total))
    assert bad.count() == 0
    assert scored.where(F.col("is_fraudulent").isNull() != F.col("risk_score").isNull()).count() == 0


def test_anomaly_needs_enough_rows(spark):
    # Made-up payments: one large amount among nine small ones cannot exceed mean + 3 std;
    # among ten it can.
    def flagged(n_small):
        rows = [(f"s{i}", "u", 10.0, "USD", "USA", "purchase", "m", _t(5, i, 0)) for i in range(n_small)]
        rows.append(("big", "u", 1000.0, "USD", "USA", "purchase", "m", _t(6, 0, 0)))
        df = spark.createDataFrame(rows, _messages(spark).schema)
        return score_behavioural(df).where("transaction_id = 'big'").first()["is_amount_anomaly"]

    assert flagged(9) == 0
    assert flagged(10) == 1
