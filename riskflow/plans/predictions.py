"""Monitoring and evaluation over the stored ``fraud_predictions`` history.

Each daily run rescored all history, so one transaction appears under
several dates.  Monitoring counts rows as stored unless a report says it
reduces to one row per transaction; evaluation pairs each transaction's
latest score with its label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskflow.config import DEFAULT_RULES, RuleConfig
from riskflow.operators import evaluate
from riskflow.session import checkpoint_dir
from riskflow.sources.tables import FRAUD_PREDICTIONS, SCORED_TRANSACTIONS, read_named


def _predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, FRAUD_PREDICTIONS)


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, SCORED_TRANSACTIONS)


def ratio_alert(df: DataFrame, by: list[str] | tuple[str, ...] = (), threshold: float = 0.05,
                pred: str = "predicted_fraud") -> DataFrame:
    """Rows, flagged rows and the mean decision, per group, with the alert decision.

    The ratio is the mean over non-NULL decisions, 0 when there are none; the
    alert is raised when it is strictly above ``threshold``.  An alert is a
    row, so a scheduler or notifier downstream decides how to deliver it.
    """
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(pred) == 1).alias("flagged"),
        F.coalesce(F.avg(F.col(pred).cast("double")), F.lit(0.0)).alias("fraud_ratio"))
    return agg.withColumns({"threshold": F.lit(float(threshold)),
                            "alert": F.col("fraud_ratio") > F.lit(float(threshold))})


def monitor_prediction_ratio(spark: SparkSession, tables_dir: str,
                             rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Predicted fraud ratio over every stored prediction row, and the alert decision."""
    df = _predictions(spark, tables_dir).select("predicted_fraud")
    return ratio_alert(df, (), rules.alert_ratio).select("rows", "flagged", "fraud_ratio", "threshold", "alert")


MONITOR_PREDICTION_RATIO_SQL = """
SELECT count(*) AS rows, count(*) FILTER (WHERE predicted_fraud = 1) AS flagged,
       coalesce(avg(predicted_fraud::DOUBLE), 0.0) AS fraud_ratio, 0.05::DOUBLE AS threshold,
       coalesce(avg(predicted_fraud::DOUBLE), 0.0) > 0.05 AS alert
FROM fraud_predictions
"""


def prediction_summary_by_date(spark: SparkSession, tables_dir: str,
                               rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """One row per scoring run date: rows, flagged, ratio, alert and run time."""
    df = _predictions(spark, tables_dir).select("date", "predicted_fraud", "inference_timestamp")
    agg = df.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("predicted_fraud") == 1).alias("flagged"),
        F.coalesce(F.avg(F.col("predicted_fraud").cast("double")), F.lit(0.0)).alias("fraud_ratio"),
        F.max("inference_timestamp").alias("run_timestamp"))
    return agg.select("date", "rows", "flagged", "fraud_ratio",
                      (F.col("fraud_ratio") > F.lit(rules.alert_ratio)).alias("alert"), "run_timestamp")


PREDICTION_SUMMARY_BY_DATE_SQL = """
SELECT date, count(*) AS rows, count(*) FILTER (WHERE predicted_fraud = 1) AS flagged,
       coalesce(avg(predicted_fraud::DOUBLE), 0.0) AS fraud_ratio,
       coalesce(avg(predicted_fraud::DOUBLE), 0.0) > 0.05 AS alert,
       max(inference_timestamp) AS run_timestamp
FROM fraud_predictions GROUP BY date
"""


def latest_prediction_per_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest prediction of each transaction, and on how many run dates it appears."""
    df = _predictions(spark, tables_dir).where(F.col("transaction_id").isNotNull())
    best = F.max(F.struct(F.col("date"), F.col("fraud_probability").isNotNull().alias("has_p"),
                          F.col("fraud_probability"), F.col("inference_timestamp"),
                          F.col("predicted_fraud")))
    agg = df.groupBy("transaction_id").agg(best.alias("b"), F.count_distinct("date").alias("runs"))
    return agg.select("transaction_id", F.col("b.date").alias("date"),
                      F.col("b.inference_timestamp").alias("inference_timestamp"),
                      F.col("b.fraud_probability").alias("fraud_probability"),
                      F.col("b.predicted_fraud").alias("predicted_fraud"),
                      F.col("runs").cast("long").alias("runs"))


LATEST_PREDICTION_PER_TRANSACTION_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id
           ORDER BY date DESC, fraud_probability DESC NULLS LAST, inference_timestamp DESC,
                    predicted_fraud DESC NULLS LAST) AS rn,
         count(DISTINCT date) OVER (PARTITION BY transaction_id) AS runs
  FROM fraud_predictions WHERE transaction_id IS NOT NULL
)
SELECT transaction_id, date, inference_timestamp, fraud_probability, predicted_fraud, runs
FROM ranked WHERE rn = 1
"""


def prediction_flip_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date: transactions decided, carried from an earlier run, and flips."""
    df = _predictions(spark, tables_dir)
    decisions = (df.where(F.col("transaction_id").isNotNull())
                 .groupBy("transaction_id", "date")
                 .agg(F.max("predicted_fraud").alias("d"))
                 .where(F.col("d").isNotNull()))
    # Partitioned by transaction: each partition holds one id's few run dates.
    prev = F.lag("d").over(Window.partitionBy("transaction_id").orderBy("date"))
    with_prev = decisions.withColumn("p", prev)
    per_date = with_prev.groupBy("date").agg(
        F.count(F.lit(1)).alias("scored"),
        F.count(F.col("p")).alias("carried"),
        F.count_if((F.col("p") == 0) & (F.col("d") == 1)).alias("flipped_up"),
        F.count_if((F.col("p") == 1) & (F.col("d") == 0)).alias("flipped_down"))
    dates = df.select("date").distinct()
    out = dates.join(per_date, "date", "left")
    return out.select("date", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                for c in ("scored", "carried", "flipped_up", "flipped_down")])


PREDICTION_FLIP_REPORT_SQL = """
WITH d AS (
  SELECT transaction_id, date, max(predicted_fraud) AS d FROM fraud_predictions
  WHERE transaction_id IS NOT NULL GROUP BY 1, 2 HAVING max(predicted_fraud) IS NOT NULL
), p AS (
  SELECT *, lag(d) OVER (PARTITION BY transaction_id ORDER BY date) AS p FROM d
), agg AS (
  SELECT date, count(*) AS scored, count(p) AS carried,
         count(*) FILTER (WHERE p = 0 AND d = 1) AS flipped_up,
         count(*) FILTER (WHERE p = 1 AND d = 0) AS flipped_down
  FROM p GROUP BY date
)
SELECT x.date, coalesce(scored, 0) AS scored, coalesce(carried, 0) AS carried,
       coalesce(flipped_up, 0) AS flipped_up, coalesce(flipped_down, 0) AS flipped_down
FROM (SELECT DISTINCT date FROM fraud_predictions) x LEFT JOIN agg USING (date)
"""


def _per_id(scored: DataFrame, *aggs) -> DataFrame:
    return scored.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(*aggs)


def prediction_ratio_by_country(spark: SparkSession, tables_dir: str,
                                rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Predicted fraud ratio and alert per transaction country, over all stored rows."""
    preds = _predictions(spark, tables_dir).select("transaction_id", "predicted_fraud")
    country = _per_id(_scored(spark, tables_dir), F.min("country").alias("country"))
    joined = preds.join(country, "transaction_id", "left")
    return ratio_alert(joined, ["country"], rules.alert_ratio).select(
        "country", "rows", "flagged", "fraud_ratio", "alert")


PREDICTION_RATIO_BY_COUNTRY_SQL = """
WITH c AS (
  SELECT transaction_id, min(country) AS country FROM scored_transactions
  WHERE transaction_id IS NOT NULL GROUP BY 1
)
SELECT c.country, count(*) AS rows, count(*) FILTER (WHERE p.predicted_fraud = 1) AS flagged,
       coalesce(avg(p.predicted_fraud::DOUBLE), 0.0) AS fraud_ratio,
       coalesce(avg(p.predicted_fraud::DOUBLE), 0.0) > 0.05 AS alert
FROM fraud_predictions p LEFT JOIN c ON p.transaction_id = c.transaction_id
GROUP BY c.country
"""


def prediction_context_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored prediction with its transaction's user and amount, by key."""
    preds = _predictions(spark, tables_dir)
    ctx = _per_id(_scored(spark, tables_dir), F.min("user_id").alias("user_id"),
                  F.max("amount").alias("amount"))
    return preds.join(ctx, "transaction_id", "left").select(
        "transaction_id", "predicted_fraud", "fraud_probability", "inference_timestamp", "date",
        "user_id", "amount")


PREDICTION_CONTEXT_JOIN_SQL = """
WITH c AS (
  SELECT transaction_id, min(user_id) AS user_id, max(amount) AS amount FROM scored_transactions
  WHERE transaction_id IS NOT NULL GROUP BY 1
)
SELECT p.transaction_id, p.predicted_fraud, p.fraud_probability, p.inference_timestamp, p.date,
       c.user_id, c.amount
FROM fraud_predictions p LEFT JOIN c ON p.transaction_id = c.transaction_id
"""


# ---------------------------------------------------------------------------
# Evaluation of stored scores against labels.

PAIRS_SQL = """
WITH s AS (
  SELECT transaction_id, max(fraud_probability) AS score FROM (
    SELECT transaction_id, fraud_probability,
           max(date) OVER (PARTITION BY transaction_id) AS last_date, date
    FROM fraud_predictions WHERE transaction_id IS NOT NULL AND fraud_probability IS NOT NULL)
  WHERE date = last_date GROUP BY 1
), l AS (
  SELECT transaction_id, max(is_fraudulent) AS label FROM scored_transactions
  WHERE transaction_id IS NOT NULL AND is_fraudulent IS NOT NULL GROUP BY 1
)
SELECT s.transaction_id, s.score, l.label FROM s JOIN l USING (transaction_id)
"""


def stored_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One (score, label) pair per transaction found in both tables.

    Curves and AUC pass over the pairs several times (size, range boundaries,
    totals), so the pairs are checkpointed once to the shared folder.
    """
    checkpoint_dir(spark)
    pairs = evaluate.score_label_pairs(_predictions(spark, tables_dir), _scored(spark, tables_dir))
    return pairs.checkpoint(eager=True)


def precision_recall_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of stored scores at every distinct score threshold."""
    return evaluate.pr_curve(stored_pairs(spark, tables_dir))


PRECISION_RECALL_CURVE_SQL = f"""
WITH pairs AS ({PAIRS_SQL}), per AS (
  SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM pairs GROUP BY score
), cum AS (
  SELECT score, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp
  FROM per
)
SELECT score AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
       CASE WHEN (SELECT count(*) FROM pairs WHERE label = 1) = 0 THEN 0.0
            ELSE tp::DOUBLE / (SELECT count(*) FROM pairs WHERE label = 1) END AS recall
FROM cum
"""


def best_f1_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored-score threshold with the best F1 (ties to the lowest threshold)."""
    return evaluate.best_threshold(precision_recall_curve(spark, tables_dir))


BEST_F1_THRESHOLD_SQL = f"""
WITH curve AS ({PRECISION_RECALL_CURVE_SQL})
SELECT threshold, precision, recall,
       2 * precision * recall / (precision + recall + 1e-6) AS f1
FROM curve ORDER BY f1 DESC, threshold ASC LIMIT 1
"""


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under the ROC curve of stored scores, ties counting one half."""
    return evaluate.roc_auc(stored_pairs(spark, tables_dir))


ROC_AUC_SQL = f"""
WITH pairs AS ({PAIRS_SQL}), per AS (
  SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM pairs GROUP BY score
), below AS (
  SELECT *, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
         AS neg_below FROM per
)
SELECT coalesce(sum(pos), 0)::BIGINT AS positives, coalesce(sum(neg), 0)::BIGINT AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos::DOUBLE * (neg_below::DOUBLE + 0.5 * neg)) / (sum(pos)::DOUBLE * sum(neg)::DOUBLE)
       END AS roc_auc
FROM below
"""


def stored_decisions(spark: SparkSession, tables_dir: str, threshold: float) -> DataFrame:
    return evaluate.with_decision(stored_pairs(spark, tables_dir), threshold)


def per_label_metrics(spark: SparkSession, tables_dir: str,
                      rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Precision, recall and F1 of stored decisions for each label, and weighted F1."""
    return evaluate.label_metrics(stored_decisions(spark, tables_dir, rules.decision_threshold))


_CELLS_SQL = f"""
WITH pairs AS ({PAIRS_SQL}), d AS (
  SELECT label, CASE WHEN score >= 0.98 THEN 1 ELSE 0 END AS predicted FROM pairs
)
SELECT count(*) AS pairs,
       count(*) FILTER (WHERE label = 0 AND predicted = 0) AS tn,
       count(*) FILTER (WHERE label = 0 AND predicted = 1) AS fp,
       count(*) FILTER (WHERE label = 1 AND predicted = 0) AS fn,
       count(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp
FROM d
"""

PER_LABEL_METRICS_SQL = f"""
WITH c AS ({_CELLS_SQL}), m AS (
  SELECT 0 AS label, tn + fp AS support,
         CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn::DOUBLE / (tn + fn) END AS precision,
         CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn::DOUBLE / (tn + fp) END AS recall, pairs FROM c
  UNION ALL
  SELECT 1, tp + fn,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END, pairs FROM c
), f AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m
)
SELECT label, support, precision, recall, f1,
       CASE WHEN pairs = 0 THEN 0.0 ELSE sum(support * f1) OVER () / pairs END AS weighted_f1
FROM f
"""


def binary_classification_metrics(spark: SparkSession, tables_dir: str,
                                  rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Positive-class precision, recall, F1 and accuracy of stored decisions."""
    return evaluate.binary_metrics(stored_decisions(spark, tables_dir, rules.decision_threshold)).select(
        "pairs", "precision", "recall", "f1", "accuracy")


BINARY_CLASSIFICATION_METRICS_SQL = f"""
WITH c AS ({_CELLS_SQL}), m AS (
  SELECT pairs, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall,
         CASE WHEN pairs = 0 THEN 0.0 ELSE (tp + tn)::DOUBLE / pairs END AS accuracy FROM c
)
SELECT pairs, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
       accuracy
FROM m
"""


def confusion_matrix(spark: SparkSession, tables_dir: str,
                     rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Stored decisions against labels in the four actual-by-predicted cells."""
    return evaluate.confusion_matrix(stored_decisions(spark, tables_dir, rules.decision_threshold))


CONFUSION_MATRIX_SQL = f"""
WITH c AS ({_CELLS_SQL})
SELECT 0 AS actual, 0 AS predicted, 'tn' AS cell, tn AS pairs FROM c
UNION ALL SELECT 0, 1, 'fp', fp FROM c
UNION ALL SELECT 1, 0, 'fn', fn FROM c
UNION ALL SELECT 1, 1, 'tp', tp FROM c
"""
