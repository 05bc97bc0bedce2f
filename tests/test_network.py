"""Exposure to fraud equals the solution of its linear equations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskflow.operators.network import fraud_exposure
from riskflow.plans import payments
from riskflow.sources.tables import SCORED_TRANSACTIONS, read_named


def solved(links: dict[tuple[str, str], int], seeds: set[str]) -> dict[tuple[str, str], tuple[bool, int, float, float]]:
    nodes = sorted({("user", u) for u, _ in links} | {("merchant", m) for _, m in links})
    at = {node: k for k, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for (u, m), n in links.items():
        a, b = at["user", u], at["merchant", m]
        weights[a, b] = weights[b, a] = n
    start = np.array([kind == "user" and name in seeds for kind, name in nodes], float) / max(1, len(seeds))
    total = weights.sum(axis=0)
    exposure = np.linalg.solve(np.eye(len(nodes)) - 0.85 * weights / total, 0.15 * start)
    return {node: (bool(start[k]), int(total[k]), exposure[k], exposure[k] * total.sum() / total[k]) for node, k in at.items()}


def check(result, links, seeds):
    rows = result.collect()
    got = {(r["kind"], r["name"]): (r["seed"], r["weight"], r["exposure"], r["lift"]) for r in rows}
    want = solved(links, seeds)
    assert len(rows) == len(got) and got.keys() == want.keys()
    for node, (seed, weight, exposure, lift) in want.items():
        assert got[node][:2] == (seed, weight)
        assert got[node][2:] == pytest.approx((exposure, lift), rel=0.01, abs=1e-300), node


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_stored_payments(spark, request, which):
    tables = request.getfixturevalue(which)
    links: dict[tuple[str, str], set[str]] = {}
    seeds = set()
    for r in read_named(spark, tables, SCORED_TRANSACTIONS).collect():
        if None not in (r["transaction_id"], r["user_id"], r["merchant"]):
            links.setdefault((r["user_id"], r["merchant"]), set()).add(r["transaction_id"])
            seeds |= {r["user_id"]} if r["is_fraudulent"] == 1 else set()
    check(payments.network_fraud_exposure(spark, tables), {pair: len(ids) for pair, ids in links.items()}, seeds)


def test_chains_islands_and_equal_names(spark):
    """A chain away from the seed, an island with a seed of its own, one without, and a merchant named like a user."""
    links = {(f"u{k + d}", f"m{k}"): 1 + k % 3 for k in range(8) for d in (0, 1)}
    links |= {("a", "a"): 5, ("b", "a"): 1, ("x", "y"): 2}
    rows = [(u, m, n, u in ("u0", "a")) for (u, m), n in links.items()]
    table = spark.createDataFrame(rows, "user string, merchant string, n long, fraud boolean")
    check(fraud_exposure(table), links, {"u0", "a"})
    check(fraud_exposure(table.withColumn("fraud", F.lit(False))), links, set())
    assert fraud_exposure(table.where(F.lit(False))).count() == 0
