"""Payment jobs and per-user reports match their SQL, on regular and irregular tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskflow.operators.drift import drift_by_period
from riskflow.operators.history import attach_history
from riskflow.operators.quality import column_profile
from riskflow.plans import payments, scored_reports


def test_history_across_hours_and_at_one_instant(spark):
    made = [("a", 0.1, "m", "2025-06-01 09:59:55.000000"), ("b", 0.1, "m", "2025-06-01 09:59:56.000000"), ("c", 0.1, None, "2025-06-01 10:00:00.000000"),
            ("d", 0.1, "m", "2025-06-01 10:00:00.000000"), ("e", 5.0, "m", "2025-06-01 10:00:01.000001"), ("f", 0.1, "n", "2025-06-03 00:00:00.000000")]
    rows = spark.createDataFrame([(i, "u", *rest) for i, *rest in made], "transaction_id string, user_id string, amount double, merchant string, t string")
    rows = rows.select("*", F.to_timestamp("t").alias("timestamp_utc")).drop("t")
    got = {r["transaction_id"]: tuple(r[name] for name in (
        "prior_count", "prior_count_5s", "seconds_since_last", "prior_std_amount", "prior_merchant_count")) for r in attach_history(rows).collect()}
    assert got["a"] == (0, 0, None, None, 0)
    assert got["b"] == (1, 1, 1.0, None, 1)
    assert got["c"] == (2, 2, 4.0, 0.0, None)
    assert got["d"] == (2, 2, 4.0, 0.0, 2)
    assert got["e"] == (4, 2, 1.000001, 0.0, 3)
    assert got["f"][:2] == (5, 0) and got["f"][4] == 0 and got["f"][3] == pytest.approx(2.191346617949794)
    assert attach_history(rows.where(F.lit(False))).count() == 0


def test_history_spreads_the_payments_of_one_user(spark):
    """No join brings all payments of a user into one task: each also goes by the hour."""
    rows = spark.sql("SELECT 'u' AS user_id, 1.0D AS amount, 'm' AS merchant, timestamp_micros(id * 600000000) AS timestamp_utc FROM range(60)")
    joins = [line for line in attach_history(rows)._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in line]
    assert joins and all("_hour" in line for line in joins)


def test_drift_of_equal_moved_and_missing_weeks(spark):
    rows = spark.createDataFrame([(0, 1.0, 1), (0, 2.0, 1), (2, 2.0, 9), (2, 1.0, 9), (5, 1.0, 1)], "week int, same double, moved int")
    got = {(r["week"], r["feature"]): (r["rows"], r["earlier_rows"], r["distance"]) for r in drift_by_period(rows, "week", ["same", "moved"]).collect()}
    assert got == {(2, "same"): (2, 2, 0.0), (2, "moved"): (2, 2, 1.0), (5, "same"): (1, 4, 0.5), (5, "moved"): (1, 4, 0.5)}
    for few in (rows.where("week = 0"), rows.where(F.lit(False))):
        assert drift_by_period(few, "week", ["same"]).count() == 0


def test_column_profile_counts_values_exactly(spark):
    rows = spark.createDataFrame([(0.0, "a", b"x"), (-0.0, "A", b"x"), (float("nan"), None, None), (float("nan"), "a ", b"y")],
                                 "n double, t string, b binary")
    got = {r["column_name"]: (r["rows"], r["nulls"], r["distinct_values"], r["top_rows"]) for r in column_profile(rows).collect()}
    assert got == {"n": (4, 0, 2, 2), "t": (4, 1, 3, 1), "b": (4, 1, 2, 2)}
    empty = column_profile(rows.where(F.lit(False))).collect()
    assert len(empty) == 3 and all(r["rows"] == r["top_rows"] == 0 for r in empty)


def test_profile_has_every_column_of_every_table(spark, odd_dir):
    got = scored_reports.profile_tables(spark, odd_dir).collect()
    for name in ("tx_topic", "raw_transactions", "scored_transactions", "fraud_predictions"):
        table = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        own = sorted((r for r in got if r["table_name"] == name), key=lambda r: r["position"])
        assert [r["column_name"] for r in own] == table.columns and {r["rows"] for r in own} == {table.count()}
        assert [r["distinct_values"] for r in own if r["data_type"] == "string"] == [
            table.select(c).where(F.col(c).isNotNull()).distinct().count() for c, kind in table.dtypes if kind == "string"]
