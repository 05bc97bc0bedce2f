"""Jobs that turn stored rows into payments: one row each, however often a payment was landed or scored.

The ``*_SQL`` constants state the same results in plain SQL over views named
after the tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.config import DEFAULT_RULES, RuleConfig
from riskflow.functions.rules import to_usd
from riskflow.operators.history import attach_history
from riskflow.operators.network import fraud_exposure
from riskflow.operators.scorer import score_behavioural
from riskflow.session import checkpoint_dir, workspace
from riskflow.sources.tables import RAW_TRANSACTIONS, SCORED_TRANSACTIONS, read_named, write_version

MESSAGE_COLUMNS = ("transaction_id", "user_id", "amount", "currency", "country", "type", "merchant", "timestamp_utc")
REQUIRED_COLUMNS = ("transaction_id", "user_id", "amount", "timestamp_utc")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_missing(raw: DataFrame) -> DataFrame:
    """Add ``missing``: the names of the required columns that a row has no value for (a NaN amount is none)."""
    absent = {name: F.col(name).isNull() for name in REQUIRED_COLUMNS}
    absent["amount"] = absent["amount"] | F.isnan("amount")
    return raw.withColumn("missing", F.filter(F.array(*(F.when(gone, F.lit(name)) for name, gone in absent.items())),
                                              lambda name: name.isNotNull()))


def distinct_payments(complete: DataFrame) -> DataFrame:
    """One row per distinct payment, with unified codes and how many rows were landed for it."""
    unified = complete.withColumns({
        "currency": F.translate(F.trim("currency"), _LOWER, _UPPER),
        "country": F.translate(F.trim("country"), _LOWER, _UPPER),
        "type": F.translate(F.trim("type"), _UPPER, _LOWER),
    })
    return unified.groupBy(*MESSAGE_COLUMNS).agg(F.count(F.lit(1)).alias("landed_rows"))


def merge_payments(complete: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """One row per distinct payment, with unified codes, its USD amount, its landed rows and its id's versions."""
    merged = distinct_payments(complete)
    versions = merged.groupBy(F.col("transaction_id").alias("_id")).agg(F.count(F.lit(1)).alias("versions"))
    usd = to_usd(F.col("amount"), F.col("currency"), rules.rates)
    return merged.join(versions, F.col("transaction_id") == F.col("_id")).select(
        *MESSAGE_COLUMNS, usd.alias("amount_usd"), "landed_rows", "versions")


def clean_landed_transactions(spark: SparkSession, tables_dir: str, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Landed payments with unified codes and repeats merged; incomplete rows go to a quarantine table as they are."""
    rows = with_missing(read_named(spark, tables_dir, RAW_TRANSACTIONS))
    write_version(rows.where(F.size("missing") > 0), workspace(spark, "tables", "incomplete_transactions"))
    return merge_payments(rows.where(F.size("missing") == 0), rules)


CLEAN_LANDED_TRANSACTIONS_SQL = """
WITH rates(code, rate) AS (
  VALUES ('USD', 1.0), ('EUR', 1.1), ('GBP', 1.25), ('JPY', 0.0067), ('SGD', 0.73), ('MYR', 0.21)
), merged AS (
  SELECT transaction_id, user_id, amount,
         translate(trim(currency, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS currency,
         translate(trim(country, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS country,
         translate(trim("type", ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS "type",
         merchant, timestamp_utc, count(*) AS landed_rows
  FROM raw_transactions
  WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
    AND timestamp_utc IS NOT NULL
  GROUP BY ALL
)
SELECT m.transaction_id, user_id, amount, currency, country, "type", merchant, timestamp_utc,
       amount * coalesce(r.rate::DOUBLE, 1.0) AS amount_usd, landed_rows,
       count(*) OVER (PARTITION BY m.transaction_id) AS versions
FROM merged m LEFT JOIN rates r ON m.currency = r.code
"""


def point_in_time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payment with its user's behaviour up to just before it, so that a model never trains on the future."""
    rows = with_missing(read_named(spark, tables_dir, RAW_TRANSACTIONS))
    checkpoint_dir(spark)
    payments = distinct_payments(rows.where(F.size("missing") == 0)).select("transaction_id", "user_id", "amount", "merchant", "timestamp_utc")
    return attach_history(payments.checkpoint())


POINT_IN_TIME_FEATURES_SQL = """
WITH payments AS (
  SELECT DISTINCT transaction_id, user_id, amount, merchant, timestamp_utc,
         upper(trim(currency, ' ')), upper(trim(country, ' ')), lower(trim("type", ' '))
  FROM raw_transactions
  WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
    AND timestamp_utc IS NOT NULL
)
SELECT transaction_id, user_id, amount, merchant, timestamp_utc,
       count(*) OVER earlier AS prior_count,
       count(*) OVER (PARTITION BY user_id ORDER BY timestamp_utc
                      RANGE BETWEEN INTERVAL 5 SECOND PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS prior_count_5s,
       (epoch_us(timestamp_utc) - epoch_us(max(timestamp_utc) OVER earlier)) / 1e6 AS seconds_since_last,
       avg(amount) OVER earlier AS prior_avg_amount,
       stddev_samp(amount) OVER earlier AS prior_std_amount,
       CASE WHEN merchant IS NOT NULL THEN count(*) OVER (
         PARTITION BY user_id, merchant ORDER BY timestamp_utc
         RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) END AS prior_merchant_count
FROM payments
WINDOW earlier AS (PARTITION BY user_id ORDER BY timestamp_utc
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""


def compromised_merchant_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants that defrauded users had paid before their first fraud, where card data may have leaked."""
    rows = read_named(spark, tables_dir, SCORED_TRANSACTIONS).where(
        F.col("user_id").isNotNull() & F.col("timestamp_utc").isNotNull()).select("user_id", "merchant", "timestamp_utc", "is_fraudulent")
    users = rows.groupBy(F.col("user_id").alias("_u")).agg(
        F.min(F.when(F.col("is_fraudulent") == 1, F.col("timestamp_utc"))).alias("first_fraud"))
    overall = users.agg((F.count("first_fraud") / F.count(F.lit(1))).alias("rate")).scalar()
    before = F.when(F.col("timestamp_utc") < F.col("first_fraud"), F.col("timestamp_utc"))
    visits = (rows.where(F.col("merchant").isNotNull()).join(users, F.col("user_id") == F.col("_u"))
              .groupBy("merchant", "user_id").agg(F.min(before).alias("first"), F.max(before).alias("last")))
    return (visits.groupBy("merchant")
            .agg(F.count(F.lit(1)).alias("users"), F.count("first").alias("later_victims"),
                 F.min("first").alias("first_exposure"), F.max("last").alias("last_exposure"))
            .where(F.col("later_victims") > 0)
            .select("merchant", "users", "later_victims", (F.col("later_victims") / F.col("users")).alias("victim_rate"),
                    overall.alias("overall_rate"), "first_exposure", "last_exposure"))


COMPROMISED_MERCHANT_REPORT_SQL = """
WITH r AS (SELECT * FROM scored_transactions WHERE user_id IS NOT NULL AND timestamp_utc IS NOT NULL),
u AS (SELECT user_id, min(timestamp_utc) FILTER (WHERE is_fraudulent = 1) AS first_fraud FROM r GROUP BY user_id)
SELECT merchant, count(DISTINCT r.user_id) AS users,
       count(DISTINCT r.user_id) FILTER (WHERE timestamp_utc < first_fraud) AS later_victims,
       count(DISTINCT r.user_id) FILTER (WHERE timestamp_utc < first_fraud) / count(DISTINCT r.user_id) AS victim_rate,
       (SELECT count(first_fraud) / count(*) FROM u) AS overall_rate,
       min(timestamp_utc) FILTER (WHERE timestamp_utc < first_fraud) AS first_exposure,
       max(timestamp_utc) FILTER (WHERE timestamp_utc < first_fraud) AS last_exposure
FROM r JOIN u ON r.user_id = u.user_id
WHERE merchant IS NOT NULL GROUP BY merchant HAVING later_victims > 0
"""


def rebuild_scored_history(spark: SparkSession, tables_dir: str, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Every stored payment once, scored anew over the whole history, beside the label that it had.

    The result is a new table, partitioned by event date; the stored one stays as it is.
    """
    stored = read_named(spark, tables_dir, SCORED_TRANSACTIONS).where(F.col("transaction_id").isNotNull())
    payments = stored.groupBy(*MESSAGE_COLUMNS).agg(
        F.count(F.lit(1)).alias("stored_rows"), F.max("is_fraudulent").alias("stored_label"))
    # A NaN amount would spoil its user's statistics; it comes back after scoring.
    known = payments.withColumn("stored_amount", F.col("amount")).withColumn("amount", F.when(~F.isnan("amount"), F.col("amount")))
    scored = score_behavioural(known, rules).select(
        "transaction_id", "user_id", F.col("stored_amount").alias("amount"), "currency", "country", "type", "merchant",
        "timestamp_utc", "event_date", "is_high_value", "is_foreign_tx", "is_rapid_tx", "is_new_merchant",
        "is_amount_anomaly", "risk_score", "is_fraudulent", "stored_rows", F.col("stored_label").cast("int").alias("stored_label"),
        (~F.col("is_fraudulent").eqNullSafe(F.col("stored_label"))).alias("label_changed"))
    path = f"{workspace(spark, 'tables', 'rebuilt_history')}/{uuid.uuid4().hex}"
    scored.write.partitionBy("event_date").parquet(path)
    return spark.read.schema(scored.schema).parquet(path).select(*scored.columns)


REBUILD_SCORED_HISTORY_SQL = """
WITH rates(code, rate) AS (
  VALUES ('USD', 1.0), ('EUR', 1.1), ('GBP', 1.25), ('JPY', 0.0067), ('SGD', 0.73), ('MYR', 0.21)
), p AS (
  SELECT transaction_id, user_id, amount, currency, country, "type", merchant, timestamp_utc,
         count(*) AS stored_rows, max(is_fraudulent)::INTEGER AS stored_label,
         CASE WHEN NOT isnan(amount) THEN amount END AS a, epoch_us(timestamp_utc) // 5000000 AS w
  FROM scored_transactions WHERE transaction_id IS NOT NULL GROUP BY ALL
), v AS (SELECT user_id, w, count(*) AS n FROM p WHERE w IS NOT NULL GROUP BY 1, 2),
u AS (SELECT user_id, avg(a) AS mean, stddev_samp(a) AS std FROM p GROUP BY 1),
m AS (SELECT user_id, merchant, count(*) AS n FROM p GROUP BY 1, 2),
f AS (
  SELECT p.*, coalesce(a * coalesce(rate::DOUBLE, 1.0) > 7000, false)::INTEGER AS is_high_value,
         coalesce(currency <> 'USD' AND country NOT IN ('USA', 'UK'), false)::INTEGER AS is_foreign_tx,
         (v.n > 2)::INTEGER AS is_rapid_tx, coalesce(m.n = 1, false)::INTEGER AS is_new_merchant,
         coalesce(std > 0 AND a > mean + 3 * std, false)::INTEGER AS is_amount_anomaly
  FROM p LEFT JOIN rates r ON p.currency = r.code
  LEFT JOIN v ON p.user_id = v.user_id AND p.w = v.w
  LEFT JOIN u ON p.user_id = u.user_id
  LEFT JOIN m ON p.user_id = m.user_id AND p.merchant = m.merchant
), s AS (
  SELECT *, (is_high_value + is_foreign_tx + is_rapid_tx + is_new_merchant + is_amount_anomaly)::INTEGER AS risk_score FROM f
)
SELECT transaction_id, user_id, amount, currency, country, "type", merchant, timestamp_utc,
       ((timestamp_utc + INTERVAL 8 HOUR) AT TIME ZONE 'UTC')::DATE AS event_date, is_high_value, is_foreign_tx,
       is_rapid_tx, is_new_merchant, is_amount_anomaly, risk_score, (risk_score >= 4)::INTEGER AS is_fraudulent,
       stored_rows, stored_label, (risk_score >= 4)::INTEGER IS DISTINCT FROM stored_label AS label_changed
FROM s
"""


def network_fraud_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How close each user and merchant is to known fraud in the network of who paid whom, to find suspects without a label."""
    stored = read_named(spark, tables_dir, SCORED_TRANSACTIONS).where(
        F.col("transaction_id").isNotNull() & F.col("user_id").isNotNull() & F.col("merchant").isNotNull())
    paid = stored.groupBy(F.col("user_id").alias("user"), "merchant", "transaction_id").agg(
        F.coalesce(F.bool_or(F.col("is_fraudulent") == 1), F.lit(False)).alias("fraud"))
    return fraud_exposure(paid.groupBy("user", "merchant").agg(F.count("*").alias("n"), F.bool_or("fraud").alias("fraud")))
