"""From scores to decisions: calibrated risks, the model in production, and cases for analysts."""

from __future__ import annotations

import uuid

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.config import DEFAULT_RULES, MODEL_FEATURES, MODEL_LABEL, RuleConfig
from riskflow.operators import boosting, evaluate, prepare, sampling, scoring, train
from riskflow.session import checkpoint_dir, source_workspace
from riskflow.sources.published import replace_table, write_note
from riskflow.sources.tables import FRAUD_PREDICTIONS, SCORED_TRANSACTIONS, read_named, table_path


# ---------------------------------------------------------------------------
# Calibration.

def calibrate_fraud_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fraud rate at every stored score, never falling as the score rises; the map is saved for later scoring runs."""
    predictions = read_named(spark, tables_dir, FRAUD_PREDICTIONS).where(~F.isnan(F.coalesce("fraud_probability", F.lit(0.0))))
    pairs = evaluate.score_label_pairs(predictions, read_named(spark, tables_dir, SCORED_TRANSACTIONS))
    checkpoint_dir(spark)
    rates = pairs.groupBy("score").agg(F.count("*").alias("pairs"), F.count_if(F.col("label") == 1).alias("positives")).checkpoint()
    rates = rates.withColumns({"rate": F.col("positives") / F.col("pairs"), "weight": F.col("pairs").cast("double")})
    model = IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="weight", predictionCol="calibrated").fit(rates)
    model.write().overwrite().save(source_workspace(spark, "models", "calibration", table_path(tables_dir, FRAUD_PREDICTIONS)))
    return model.transform(rates).select("score", "pairs", "positives", "calibrated")


# ---------------------------------------------------------------------------
# The model in production.

#: Fixed settings of the boosted model that is compared with the linear one.
CHALLENGER = train.Candidate(index=0, trees=100, depth=4, step_size=0.2, row_subsample=1.0, feature_subsample="all", min_gain=0.0, min_rows_per_node=1)
CHOICE_SCHEMA = ("model string, train_rows bigint, train_positives bigint, tuning_rows bigint, test_rows bigint, test_positives bigint, "
                 "threshold double, roc_auc double, precision double, recall double, f1 double, production boolean")


def best_cut(pairs: DataFrame) -> float:
    """The score with the highest class-1 F1 when used as a threshold; the lowest of several."""
    curve, positives = evaluate.pr_curve(pairs), pairs.where("label = 1").count()
    f1 = 2 * F.col("tp") / (F.col("tp") + F.col("fp") + F.lit(positives))
    return curve.orderBy(f1.desc(), "threshold").first()["threshold"]


def choose_production_model(spark: SparkSession, tables_dir: str, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Both fraud models fitted on the past, tuned on the week before last and compared on the last one; the better one goes live.

    The chosen model is saved with its features and threshold, and a note beside the models names it.
    The note stays as it is when there is too little fraud to choose.
    """
    source = table_path(tables_dir, SCORED_TRANSACTIONS)
    folder = source_workspace(spark, "models", "production", source)
    rows = prepare.model_ready_label_rows(spark.read.parquet(source), carry=("event_date",)).where("event_date IS NOT NULL")
    last = rows.agg(F.max("event_date")).first()[0]
    age = F.date_diff(F.lit(last).cast("date"), F.col("event_date"))
    rows = replace_table(rows.withColumn("side", F.when(age < 7, "test").when(age < 14, "tuning").otherwise("train")), f"{folder}/rows")
    sizes = {r["side"]: (r["n"], r["p"]) for r in rows.groupBy("side").agg(F.count("*").alias("n"), F.count_if(F.col(MODEL_LABEL) == 1).alias("p")).collect()}
    (n_train, p_train), (n_tuning, p_tuning), (n_test, p_test) = (sizes.get(side, (0, 0)) for side in ("train", "tuning", "test"))
    known = (n_train, p_train, n_tuning, n_test, p_test)
    if not (0 < p_train < n_train and 0 < p_tuning < n_tuning):
        return spark.createDataFrame([(kind, *known, None, None, None, None, None, False) for kind in ("logistic", "boosted")], CHOICE_SCHEMA)
    past, weight, path = rows.where("side = 'train'"), (n_train - p_train) / p_train, f"{folder}/{uuid.uuid4().hex}"
    pipeline = train.logistic_pipeline(MODEL_FEATURES, "label", 50)
    pipeline.getStages()[-1].setWeightCol("weight")
    linear = pipeline.fit(train.with_label(sampling.with_weight(past, MODEL_LABEL, weight), MODEL_LABEL))
    cells, cuts = boosting.merge_rows(past, MODEL_FEATURES, MODEL_LABEL)
    trees = boosting.fit_trees(spark, cells, MODEL_FEATURES, cuts, weight, CHALLENGER, rules.seed)
    later, found = rows.where("side != 'train'"), {}
    for kind, scored in (("logistic", scoring.score(later, linear, prob_out="score")), ("boosted", boosting.score(later, trees, "score"))):
        scores = scored.select("side", "score", F.col(MODEL_LABEL).alias("label")).checkpoint()
        cut, test = best_cut(scores.where("side = 'tuning'")), scores.where("side = 'test'")
        m = evaluate.binary_metrics(evaluate.with_decision(test, cut)).first()
        found[kind] = (cut, evaluate.roc_auc(test).first()["roc_auc"], m["precision"], m["recall"], m["f1"])
    chosen = "logistic" if found["logistic"][4] > found["boosted"][4] else "boosted"
    threshold = found[chosen][0]
    if chosen == "boosted":
        boosting.save(spark, trees, path, threshold)
    else:
        train.save_model(spark, linear, path, MODEL_FEATURES, threshold)
    write_note(spark, f"{folder}/production", {"model": chosen, "path": path})
    return spark.createDataFrame([(kind, *known, *found[kind], kind == chosen) for kind in ("logistic", "boosted")], CHOICE_SCHEMA)


# ---------------------------------------------------------------------------
# Cases for analysts.

CASE_GAP = "24 hours"  # payments exactly that far apart still belong together
CASE_FLAGS = {"high_value": "is_high_value", "foreign": "is_foreign_tx", "rapid": "is_rapid_tx", "new_merchant": "is_new_merchant",
              "anomaly": "is_amount_anomaly"}


def _number(name: str) -> Column:
    return F.when(~F.isnan(name), F.col(name))


def fraud_review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged payments of the latest scoring run, gathered into one case for each user and run of payments.

    A case ends where its user makes no flagged payment for more than 24 hours.  Flagged ids without a
    complete payment are written to a table of their own.
    """
    predictions = read_named(spark, tables_dir, FRAUD_PREDICTIONS)
    last = predictions.agg(F.max("date")).first()[0]
    flagged = (predictions.where((F.col("date") == F.lit(last)) & F.col("transaction_id").isNotNull()).groupBy("transaction_id")
               .agg(F.max("predicted_fraud").alias("_flag"), F.max(_number("fraud_probability")).alias("probability"))
               .where("_flag = 1").drop("_flag"))
    source = read_named(spark, tables_dir, SCORED_TRANSACTIONS).where("user_id IS NOT NULL AND timestamp_utc IS NOT NULL")
    payments = (source.join(flagged, "transaction_id")
                .groupBy("transaction_id", "user_id", "timestamp_utc", _number("amount_usd").alias("usd"))
                .agg(F.max("probability").alias("probability"), F.max("is_fraudulent").alias("fraud"),
                     *[F.max(column).alias(name) for name, column in CASE_FLAGS.items()]))
    replace_table(flagged.join(source, "transaction_id", "left_anti"),
                  source_workspace(spark, "tables", "flagged_without_case", table_path(tables_dir, FRAUD_PREDICTIONS)))
    cases = payments.groupBy("user_id", F.session_window("timestamp_utc", CASE_GAP)).agg(
        F.min("timestamp_utc").alias("case_start"), F.max("timestamp_utc").alias("case_end"), F.count("*").alias("payments"),
        F.coalesce(F.sum("usd"), F.lit(0.0)).alias("usd_at_stake"), F.max("probability").alias("max_probability"),
        *[(F.coalesce(F.max(name), F.lit(0)) == 1).alias(name) for name in CASE_FLAGS],
        F.count_if(F.col("fraud") == 1).alias("rule_confirmed"))
    return cases.drop("session_window")


FRAUD_REVIEW_QUEUE_SQL = """
WITH f AS (SELECT transaction_id, max(fraud_probability) FILTER (NOT isnan(fraud_probability)) AS probability FROM fraud_predictions
           WHERE date = (SELECT max(date) FROM fraud_predictions) AND transaction_id IS NOT NULL
           GROUP BY 1 HAVING bool_or(predicted_fraud = 1)),
p AS (SELECT transaction_id, user_id, timestamp_utc, CASE WHEN NOT isnan(amount_usd) THEN amount_usd END AS usd, max(probability) AS probability,
             max(is_fraudulent) AS fraud, max(is_high_value) AS h, max(is_foreign_tx) AS f, max(is_rapid_tx) AS r, max(is_new_merchant) AS n,
             max(is_amount_anomaly) AS a
      FROM scored_transactions JOIN f USING (transaction_id) WHERE user_id IS NOT NULL AND timestamp_utc IS NOT NULL GROUP BY 1, 2, 3, 4),
g AS (SELECT *, coalesce(timestamp_utc - lag(timestamp_utc) OVER w > INTERVAL 24 HOUR, false)::INTEGER AS starts
      FROM p WINDOW w AS (PARTITION BY user_id ORDER BY timestamp_utc)),
c AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY timestamp_utc) AS case_no FROM g)
SELECT user_id, min(timestamp_utc) AS case_start, max(timestamp_utc) AS case_end, count(*) AS payments, coalesce(sum(usd), 0) AS usd_at_stake,
       max(probability) AS max_probability, coalesce(max(h), 0) = 1 AS high_value, coalesce(max(f), 0) = 1 AS "foreign", coalesce(max(r), 0) = 1 AS rapid,
       coalesce(max(n), 0) = 1 AS new_merchant, coalesce(max(a), 0) = 1 AS anomaly, count(*) FILTER (fraud = 1) AS rule_confirmed
FROM c GROUP BY user_id, case_no
"""
