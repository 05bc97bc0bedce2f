"""Physical plans: columns pruned at the scan, filters pushed down, no per-row Python."""

from __future__ import annotations

import pytest

from riskflow.plans import features


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_external_model_runs_in_arrow_batches(spark, tiny_dir):
    plan = _plan(features.external_model_scoring(spark, tiny_dir))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan
