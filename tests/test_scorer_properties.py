"""The five-rule scorer against a brute-force Python scorer on generated irregular rows."""

from __future__ import annotations

import datetime as dt
import math
import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from riskflow.config import USD_RATES
from riskflow.operators.scorer import score_behavioural

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = ("transaction_id string, user_id string, amount double, currency string, country string, "
          "type string, merchant string, timestamp_utc timestamp")

# Generated, made-up payment rows: user, amount, currency, country, merchant, microseconds.
row = st.tuples(
    st.sampled_from(["u1", "u2", "u3", None]),
    st.one_of(st.none(), st.sampled_from([5.0, 10.0, 100.0, 6400.0, 7000.0, 8000.0, 1_000_000.0])),
    st.sampled_from(["USD", "EUR", "JPY", "CHF", "usd", None]),
    st.sampled_from(["USA", "UK", "SG", "JP", " UK", None]),
    st.sampled_from(["m1", "m2", "Café", None]),
    st.one_of(st.none(), st.integers(min_value=0, max_value=40).map(lambda k: k * 500_000)),
)


def brute_force(rows):
    """Rule flags of each row, computed row by row from their definitions."""
    out = {}
    for i, (user, amount, cur, country, merchant, us) in enumerate(rows):
        usd = None if amount is None else amount * USD_RATES.get(cur, 1.0)
        high = int(usd is not None and usd > 7000)
        foreign = int(cur is not None and country is not None and cur != "USD" and country not in ("USA", "UK"))
        if user is None or us is None:
            rapid = None
        else:
            n = sum(1 for r in rows if r[0] == user and r[5] is not None and r[5] // 5_000_000 == us // 5_000_000)
            rapid = int(n > 2)
        if user is None or merchant is None:
            new = 0
        else:
            new = int(sum(1 for r in rows if r[0] == user and r[4] == merchant) <= 1)
        amounts = [r[1] for r in rows if r[0] == user and r[1] is not None] if user is not None else []
        anomaly = 0
        if amount is not None and len(amounts) >= 2:
            mean, std = statistics.fmean(amounts), statistics.stdev(amounts)
            anomaly = int(amount > mean + 3 * std and not math.isclose(amount, mean + 3 * std))
        flags = (high, foreign, rapid, new, anomaly)
        score = None if rapid is None else sum(flags)
        out[f"t{i}"] = (flags, score, None if score is None else int(score >= 4))
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25))
def test_scorer_matches_brute_force(spark, rows):
    data = [(f"t{i}", u, a, c, k, "purchase", m, None if us is None else BASE + dt.timedelta(microseconds=us))
            for i, (u, a, c, k, m, us) in enumerate(rows)]
    df = spark.createDataFrame(data, SCHEMA).repartition(3)
    got = {r["transaction_id"]: r for r in score_behavioural(df).collect()}
    want = brute_force(rows)
    assert len(got) == len(rows)
    for tid, (flags, score, label) in want.items():
        r = got[tid]
        assert (r["is_high_value"], r["is_foreign_tx"], r["is_rapid_tx"], r["is_new_merchant"],
                r["is_amount_anomaly"]) == flags, (tid, rows)
        assert r["risk_score"] == score and r["is_fraudulent"] == label, (tid, rows)
