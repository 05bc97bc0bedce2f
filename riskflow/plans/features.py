"""Model-ready tables, splits, folds and class weights built from the stored tables.

The preparation jobs replace a snapshot table under the shared working
folder and return it read back, so later steps (splits, fits) start from
written data instead of re-running the preparation lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.config import DEFAULT_RULES, MODEL_FEATURES, MODEL_LABEL, RuleConfig
from riskflow.operators import prepare, sampling, scoring
from riskflow.session import checkpoint_dir, source_workspace
from riskflow.sources.published import replace_table
from riskflow.sources.tables import (
    RAW_TRANSACTIONS,
    SCORED_TRANSACTIONS,
    read_named,
    read_table,
    table_path,
)


def _snapshot(spark: SparkSession, df: DataFrame, name: str, source: str) -> DataFrame:
    return replace_table(df, source_workspace(spark, "tables", name, source))


def prepare_model_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine zero-filled features and the label per scored row; replaces the model-ready table."""
    source = table_path(tables_dir, SCORED_TRANSACTIONS)
    return _snapshot(spark, prepare.prepare_model_features(read_table(spark, source)), "model_ready", source)


PREPARE_MODEL_FEATURES_SQL = """
SELECT coalesce(is_high_value, 0) AS is_high_value, coalesce(is_foreign_tx, 0) AS is_foreign_tx,
       coalesce(is_rapid_tx, 0) AS is_rapid_tx, coalesce(is_new_merchant, 0) AS is_new_merchant,
       coalesce(is_amount_anomaly, 0) AS is_amount_anomaly,
       coalesce(hour(event_time AT TIME ZONE 'UTC'), 0)::INTEGER AS hour_of_day,
       coalesce(dayofweek(event_time AT TIME ZONE 'UTC') + 1, 0)::INTEGER AS day_of_week,
       CASE WHEN avg_amount_user IS NULL OR isnan(avg_amount_user) THEN 0.0 ELSE avg_amount_user END
         AS avg_amount_user,
       CASE WHEN std_amount_user IS NULL OR isnan(std_amount_user) THEN 0.0 ELSE std_amount_user END
         AS std_amount_user,
       is_fraudulent
FROM scored_transactions
"""


def prepare_scaled_features_job(spark: SparkSession, tables_dir: str,
                                rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Scaled six-feature rows from landed transactions; replaces the scaled snapshot table."""
    source = table_path(tables_dir, RAW_TRANSACTIONS)
    return _snapshot(spark, prepare.prepare_scaled_features(read_table(spark, source), rules),
                     "model_ready_scaled", source)


_SCALED_ROWS_SQL = """
WITH rows AS (
  SELECT transaction_id, user_id, amount, "type", timestamp_ts FROM raw_transactions
  WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL AND amount IS NOT NULL
    AND NOT isnan(amount) AND timestamp_ts IS NOT NULL
), c AS (
  SELECT user_id, epoch_us(timestamp_ts) // 300000000 AS w, count(*) AS user_tx_count
  FROM rows GROUP BY 1, 2
)
SELECT r.*, hour(r.timestamp_ts AT TIME ZONE 'UTC')::INTEGER AS hour_of_day,
       (dayofweek(r.timestamp_ts AT TIME ZONE 'UTC') + 1)::INTEGER AS day_of_week,
       CASE WHEN r."type" = 'purchase' THEN 1 ELSE 0 END AS type_index,
       c.user_tx_count, CASE WHEN c.user_tx_count > 5 THEN 1 ELSE 0 END AS rapid_transaction
FROM rows r JOIN c ON r.user_id = c.user_id AND epoch_us(r.timestamp_ts) // 300000000 = c.w
"""

PREPARE_SCALED_FEATURES_SQL = f"""
WITH f AS ({_SCALED_ROWS_SQL}), s AS (
  SELECT coalesce(stddev_samp(amount), 0) AS s0, coalesce(stddev_samp(user_tx_count), 0) AS s1,
         coalesce(stddev_samp(hour_of_day), 0) AS s2, coalesce(stddev_samp(day_of_week), 0) AS s3,
         coalesce(stddev_samp(type_index), 0) AS s4, coalesce(stddev_samp(rapid_transaction), 0) AS s5
  FROM f
)
SELECT transaction_id, user_id, amount, "type", timestamp_ts, hour_of_day, day_of_week, type_index,
       user_tx_count, rapid_transaction, amount AS amount_imputed,
       user_tx_count::DOUBLE AS user_tx_count_imputed,
       [amount, user_tx_count::DOUBLE, hour_of_day::DOUBLE, day_of_week::DOUBLE, type_index::DOUBLE,
        rapid_transaction::DOUBLE] AS features,
       [CASE WHEN s0 = 0 THEN 0.0 ELSE amount / s0 END,
        CASE WHEN s1 = 0 THEN 0.0 ELSE user_tx_count / s1 END,
        CASE WHEN s2 = 0 THEN 0.0 ELSE hour_of_day / s2 END,
        CASE WHEN s3 = 0 THEN 0.0 ELSE day_of_week / s3 END,
        CASE WHEN s4 = 0 THEN 0.0 ELSE type_index / s4 END,
        CASE WHEN s5 = 0 THEN 0.0 ELSE rapid_transaction / s5 END] AS scaled_features
FROM f, s
"""

FEATURE_SCALE_FACTORS_SQL = f"""
WITH f AS ({_SCALED_ROWS_SQL})
SELECT 0 AS position, 'amount_imputed' AS feature, avg(amount) AS mean,
       coalesce(stddev_samp(amount), 0) AS std FROM f
UNION ALL SELECT 1, 'user_tx_count_imputed', avg(user_tx_count), coalesce(stddev_samp(user_tx_count), 0) FROM f
UNION ALL SELECT 2, 'hour_of_day', avg(hour_of_day), coalesce(stddev_samp(hour_of_day), 0) FROM f
UNION ALL SELECT 3, 'day_of_week', avg(day_of_week), coalesce(stddev_samp(day_of_week), 0) FROM f
UNION ALL SELECT 4, 'type_index', avg(type_index), coalesce(stddev_samp(type_index), 0) FROM f
UNION ALL SELECT 5, 'rapid_transaction', avg(rapid_transaction), coalesce(stddev_samp(rapid_transaction), 0)
FROM f
"""


def feature_scale_factors(spark: SparkSession, tables_dir: str,
                          rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Mean and sample deviation of each packed linear-model feature."""
    raw = read_named(spark, tables_dir, RAW_TRANSACTIONS)
    return prepare.scale_factors(prepare.prepare_scaled_features(raw, rules, scale=False))


def random_holdout_split(spark: SparkSession, tables_dir: str,
                         rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """About 80/20 train/test assignment of the linear-model rows, repeatable for the seed."""
    raw = read_named(spark, tables_dir, RAW_TRANSACTIONS)
    rows = prepare.prepare_scaled_features(raw, rules, scale=False)
    split = sampling.random_split(rows, rules.test_fraction, rules.seed,
                                  cols=["transaction_id", "user_id", "amount", "type", "timestamp_ts"])
    return split.select("transaction_id", "user_id", "timestamp_ts", "rapid_transaction", "split")


def labelled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted-model rows with a label, carrying the transaction id."""
    scored = read_named(spark, tables_dir, SCORED_TRANSACTIONS)
    return prepare.model_ready_label_rows(scored, carry=("transaction_id",))


def stratified_holdout_split(spark: SparkSession, tables_dir: str,
                             rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Exactly ceil(20%) of each label's rows to 'test', repeatable for the seed."""
    return sampling.stratified_split(labelled_features(spark, tables_dir), MODEL_LABEL,
                                     rules.test_fraction, rules.seed)


def training_rows(spark: SparkSession, tables_dir: str, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """The 'train' side of the stratified split, checkpointed once to the shared folder.

    Folds and class weights pass over these rows several times (size, hash
    ranges, ranks); the checkpoint keeps the split from being recomputed.
    """
    split = stratified_holdout_split(spark, tables_dir, rules)
    checkpoint_dir(spark)
    return split.where(F.col("split") == "train").drop("split").checkpoint(eager=True)


def positive_class_weight(spark: SparkSession, tables_dir: str,
                          rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Negatives, positives and their ratio on the training side of the stratified split."""
    return sampling.class_weights(training_rows(spark, tables_dir, rules), MODEL_LABEL)


def stratified_fold_assignment(spark: SparkSession, tables_dir: str,
                               rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Three class-balanced cross-validation folds over the training rows."""
    folds = sampling.stratified_folds(training_rows(spark, tables_dir, rules), MODEL_LABEL,
                                      rules.folds, rules.seed)
    return folds.select("transaction_id", MODEL_LABEL, "fold")


def external_model_scoring(spark: SparkSession, tables_dir: str,
                           rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Score every prepared row with an externally built model (the flag-share baseline)."""
    scored = read_named(spark, tables_dir, SCORED_TRANSACTIONS)
    rows = prepare.prepare_model_features(scored, carry=("transaction_id",))
    out = scoring.score_external(rows, scoring.flag_share_predictor, list(MODEL_FEATURES))
    out = scoring.decide(out, rules.decision_threshold)
    return out.select("transaction_id", "fraud_probability", "predicted_fraud")


EXTERNAL_MODEL_SCORING_SQL = """
WITH f AS (
  SELECT transaction_id,
         (coalesce(is_high_value, 0) + coalesce(is_foreign_tx, 0) + coalesce(is_rapid_tx, 0)
          + coalesce(is_new_merchant, 0) + coalesce(is_amount_anomaly, 0)) / 5.0 AS p
  FROM scored_transactions
)
SELECT transaction_id, p::DOUBLE AS fraud_probability, (p >= 0.98)::INTEGER AS predicted_fraud FROM f
"""
