"""The five-rule behavioural scorer and the three-rule basic scorer.

Scope: every statistic (window counts, user mean and deviation, merchant
counts) is computed over the DataFrame passed in -- the whole table in a
batch job, one micro-batch under ``foreachBatch``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.config import DEFAULT_RULES, RuleConfig
from riskflow.functions.rules import (
    fraud_label,
    is_amount_anomaly,
    is_foreign,
    is_high_value,
    is_new_merchant,
    is_rapid,
    risk_score,
    to_usd,
)
from riskflow.functions.timefns import local_wall_clock, parse_v1_event_time, utc_date
from riskflow.operators.behaviour import user_amount_stats
from riskflow.operators.velocity import attach_peak, attach_velocity, tumbling_counts

SCORED_COLUMNS = [
    "transaction_id", "user_id", "amount", "currency", "country", "type", "merchant",
    "timestamp_utc", "event_time", "is_foreign_tx", "amount_usd", "is_high_value",
    "tx_count_5s", "is_rapid_tx", "avg_amount_user", "std_amount_user",
    "merchant_count_user", "is_new_merchant", "is_amount_anomaly", "risk_score",
    "is_fraudulent", "event_date",
]


def static_flags(df: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Row-local features: local event time and date, USD amount, foreign and high-value flags."""
    event_time = local_wall_clock(F.col("timestamp_utc"), rules.local_zone)
    amount_usd = to_usd(F.col("amount"), F.col("currency"), rules.rates)
    return df.withColumns({
        "event_time": event_time,
        "is_foreign_tx": is_foreign(F.col("currency"), F.col("country"),
                                    rules.home_currency, rules.domestic_countries),
        "amount_usd": amount_usd,
        "is_high_value": is_high_value(amount_usd, rules.high_value_usd),
        "event_date": utc_date(event_time),
    })


def user_merchant_profile(df: DataFrame, join: str | None = None) -> DataFrame:
    """Per (user, merchant) of known users: the pair's row count and the user's amount statistics.

    Both aggregates are narrow (a few columns, one row per user or pair) and
    meet in a narrow join, so the wide rows later join this one table on
    ``(user, merchant)`` instead of shuffling once per aggregate.  The NULL
    merchant is a row of its own carrying the user's statistics and no count.
    ``join`` is a join hint for the narrow join.
    """
    known = df.where(F.col("user_id").isNotNull())
    stats = (user_amount_stats(known.select("user_id", "amount"), "amount", "user_id")
             .select("user_id", "avg_amount_user", "std_amount_user"))
    stats = stats.hint(join) if join else stats
    pairs = known.groupBy("user_id", "merchant").agg(F.count(F.lit(1)).alias("_pair_rows"))
    profile = pairs.join(stats, "user_id", "inner")
    return profile.select(
        F.col("user_id").alias("_pu"), F.col("merchant").alias("_pm"),
        F.when(F.col("merchant").isNotNull(), F.col("_pair_rows")).alias("merchant_count_user"),
        "avg_amount_user", "std_amount_user")


def behavioural_rules(df: DataFrame, rules: RuleConfig = DEFAULT_RULES,
                      velocity_closed: str = "left", join: str | None = None) -> DataFrame:
    """Velocity, spending-anomaly and merchant rules, the risk score and the label.

    All aggregates are computed from ``df`` itself, each reading only its own
    columns.  The wide rows meet two tables: the 5-second counts on
    ``(user, window start)`` and the user-merchant profile on
    ``(user, merchant)``; small tables are broadcast by adaptive execution at
    run time, large ones are joined with skewed keys split.  A join hint in
    ``join``, such as ``"merge"``, overrides that choice.  A NULL user or
    time misses the velocity count, so its rapid flag, score and label stay
    NULL; a NULL merchant gives ``is_new_merchant`` 0.
    """
    counts = tumbling_counts(df.select("user_id", "timestamp_utc"), "user_id", "timestamp_utc",
                             rules.velocity_window, "tx_count_5s")
    counts = counts.hint(join) if join else counts
    out = attach_velocity(df, "user_id", "timestamp_utc", rules.velocity_window, "tx_count_5s",
                          closed=velocity_closed, counts=counts).drop("window_start", "window_end")
    profile = user_merchant_profile(df, join)
    profile = profile.hint(join) if join else profile
    cond = (F.col("user_id") == F.col("_pu")) & F.col("merchant").eqNullSafe(F.col("_pm"))
    out = out.join(profile, cond, "left").drop("_pu", "_pm")
    flags = ["is_high_value", "is_foreign_tx", "is_rapid_tx", "is_new_merchant", "is_amount_anomaly"]
    scored = out.withColumns({
        "is_rapid_tx": is_rapid(F.col("tx_count_5s"), rules.rapid_count),
        "is_new_merchant": is_new_merchant(F.col("merchant_count_user")),
        "is_amount_anomaly": is_amount_anomaly(F.col("amount"), F.col("avg_amount_user"),
                                               F.col("std_amount_user"), rules.anomaly_k),
    })
    scored = scored.withColumn("risk_score", risk_score(flags))
    return scored.withColumn("is_fraudulent", fraud_label(F.col("risk_score"),
                                                           rules.fraud_min_score))


def score_behavioural(messages: DataFrame, rules: RuleConfig = DEFAULT_RULES,
                      velocity_closed: str = "left", join: str | None = None) -> DataFrame:
    """Five-rule scoring of decoded messages, in the stored scored-table layout.

    ``messages`` needs the message fields with ``timestamp_utc`` as an
    instant; extra columns (topic partition and offset) are carried along.
    ``join`` is a hint for the joins with the statistics.
    """
    scored = behavioural_rules(static_flags(messages, rules), rules, velocity_closed, join)
    extra = [c for c in messages.columns if c not in SCORED_COLUMNS and c != "timestamp"]
    return scored.select(*extra, *SCORED_COLUMNS)


def score_basic(messages: DataFrame, rules: RuleConfig = DEFAULT_RULES,
                row_key: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Three-rule scoring: high raw amount, foreign, and peak sliding-window velocity.

    Event time is the strictly parsed text ``timestamp``.  A message takes the
    peak count of its user among the sliding windows that hold it; a message
    without a user or time gets count 1.  The label needs two rules.
    """
    timed = messages.withColumn("event_time", parse_v1_event_time(F.col("timestamp")))
    return basic_rules(attach_peak(timed, "user_id", "event_time", rules.sliding_window, rules.sliding_slide,
                                   "tx_count_5s"), rules, row_key)


def basic_rules(df: DataFrame, rules: RuleConfig = DEFAULT_RULES,
                row_key: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Three-rule flags, score and label from each message's peak window count.

    ``df`` holds the message fields and ``tx_count_5s``, the peak count over
    the sliding windows covering the message (NULL without user or time,
    which counts as 1).
    """
    out = df.withColumns({
        "event_time": parse_v1_event_time(F.col("timestamp")),
        "is_high_value": is_high_value(F.col("amount"), rules.high_value_raw),
        "is_foreign_tx": is_foreign(F.col("currency"), F.col("country"),
                                    rules.home_currency, rules.domestic_countries),
        "tx_count_5s": F.coalesce(F.col("tx_count_5s"), F.lit(1).cast("long")),
    })
    out = out.withColumn("is_rapid_tx", is_rapid(F.col("tx_count_5s"), rules.rapid_count))
    out = out.withColumn("risk_score",
                         risk_score(["is_high_value", "is_foreign_tx", "is_rapid_tx"]))
    out = out.withColumn("is_fraudulent",
                         F.col("risk_score") >= F.lit(rules.basic_fraud_min_score))
    return out.select(*row_key, "transaction_id", "user_id", "amount", "currency", "country", "type",
                      "event_time", "is_high_value", "is_foreign_tx", "tx_count_5s", "is_rapid_tx",
                      "risk_score", "is_fraudulent")
