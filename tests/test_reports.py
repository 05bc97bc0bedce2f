"""Scored-table and prediction reports match their SQL statement."""

from __future__ import annotations

import pytest

from riskflow.plans import predictions as P
from riskflow.plans import scored_reports as S
from tests.oracle import assert_same

CASES = [
    (S.daily_rule_hit_rates, S.DAILY_RULE_HIT_RATES_SQL),
    (S.fraud_rate_by_country, S.FRAUD_RATE_BY_COUNTRY_SQL),
    (S.risky_user_ranking, S.RISKY_USER_RANKING_SQL),
    (S.merchant_fraud_ranking, S.MERCHANT_FRAUD_RANKING_SQL),
    (S.hourly_fraud_profile, S.HOURLY_FRAUD_PROFILE_SQL),
    (S.scored_copy_report, S.SCORED_COPY_REPORT_SQL),
    (P.monitor_prediction_ratio, P.MONITOR_PREDICTION_RATIO_SQL),
    (P.prediction_summary_by_date, P.PREDICTION_SUMMARY_BY_DATE_SQL),
    (P.latest_prediction_per_transaction, P.LATEST_PREDICTION_PER_TRANSACTION_SQL),
    (P.prediction_flip_report, P.PREDICTION_FLIP_REPORT_SQL),
    (P.prediction_ratio_by_country, P.PREDICTION_RATIO_BY_COUNTRY_SQL),
    (P.prediction_context_join, P.PREDICTION_CONTEXT_JOIN_SQL),
    (P.precision_recall_curve, P.PRECISION_RECALL_CURVE_SQL),
    (P.best_f1_threshold, P.BEST_F1_THRESHOLD_SQL),
    (P.roc_auc, P.ROC_AUC_SQL),
    (P.per_label_metrics, P.PER_LABEL_METRICS_SQL),
    (P.binary_classification_metrics, P.BINARY_CLASSIFICATION_METRICS_SQL),
    (P.confusion_matrix, P.CONFUSION_MATRIX_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_same(query(spark, tables), sql, tables)


def test_null_profile_counts(spark, odd_dir):
    from tests.oracle import duckdb_result

    got = {r["column_name"]: r for r in S.check_feature_nulls(spark, odd_dir).collect()}
    cols = duckdb_result("DESCRIBE scored_transactions", odd_dir)["column_name"].tolist()
    assert list(got) == cols
    total = int(duckdb_result("SELECT count(*) AS n FROM scored_transactions", odd_dir)["n"][0])
    for i, c in enumerate(cols):
        n = int(duckdb_result(f'SELECT count(*) - count("{c}") AS n FROM scored_transactions', odd_dir)["n"][0])
        assert got[c]["null_count"] == n and got[c]["row_count"] == total
        assert got[c]["position"] == i + 1 and got[c]["has_nulls"] == (n > 0)
    assert got["event_date"]["data_type"] == "date"
    assert got["tx_count_5s"]["data_type"] == "bigint"
