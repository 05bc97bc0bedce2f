"""Rule constants for transaction scoring, feature preparation and monitoring.

Every job takes a :class:`RuleConfig`; the defaults are the production
constants.  Tests and experiments override single fields with
``dataclasses.replace`` instead of editing the defaults.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# USD conversion rates for the currencies the scorer knows; any other code
# (or NULL) passes its amount through unchanged.
USD_RATES: dict[str, float] = {
    "USD": 1.0,
    "EUR": 1.1,
    "GBP": 1.25,
    "JPY": 0.0067,
    "SGD": 0.73,
    "MYR": 0.21,
}

# The nine model features of the boosted classifier, in vector order, and its label.
MODEL_FEATURES: tuple[str, ...] = (
    "is_high_value",
    "is_foreign_tx",
    "is_rapid_tx",
    "is_new_merchant",
    "is_amount_anomaly",
    "hour_of_day",
    "day_of_week",
    "avg_amount_user",
    "std_amount_user",
)
MODEL_LABEL = "is_fraudulent"

# The six packed features of the linear model, in vector order.
SCALED_FEATURES: tuple[str, ...] = (
    "amount_imputed",
    "user_tx_count_imputed",
    "hour_of_day",
    "day_of_week",
    "type_index",
    "rapid_transaction",
)


@dataclass(frozen=True)
class RuleConfig:
    """Constants of the five-rule scorer and the jobs around it."""

    rates: dict[str, float] = field(default_factory=lambda: dict(USD_RATES))
    home_currency: str = "USD"
    domestic_countries: tuple[str, ...] = ("USA", "UK")
    # Five-rule scorer: strict limit on the USD amount.
    high_value_usd: float = 7000.0
    # Three-rule scorer: strict limit on the raw amount.
    high_value_raw: float = 400.0
    velocity_window: str = "5 seconds"
    rapid_count: int = 2
    # Linear-model preparation: rapid label over five-minute windows.
    prep_window: str = "5 minutes"
    prep_rapid_count: int = 5
    # Sliding windows of the three-rule stream.
    sliding_window: str = "5 seconds"
    sliding_slide: str = "1 second"
    stream_lateness: str = "10 minutes"
    anomaly_k: float = 3.0
    fraud_min_score: int = 4
    basic_fraud_min_score: int = 2
    local_zone: str = "Asia/Singapore"
    decision_threshold: float = 0.98
    alert_ratio: float = 0.05
    test_fraction: float = 0.2
    folds: int = 3
    seed: int = 42


DEFAULT_RULES = RuleConfig()
