"""Feature tables and the external-model scorer match their SQL statement."""

from __future__ import annotations

import pytest

from riskflow.plans import features as FP
from tests.oracle import assert_same

CASES = [
    (FP.prepare_model_features_job, FP.PREPARE_MODEL_FEATURES_SQL),
    (FP.prepare_scaled_features_job, FP.PREPARE_SCALED_FEATURES_SQL),
    (FP.feature_scale_factors, FP.FEATURE_SCALE_FACTORS_SQL),
    (FP.external_model_scoring, FP.EXTERNAL_MODEL_SCORING_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_same(query(spark, tables), sql, tables, close=1e-9)
