"""Training, scoring and the scheduled full cycle.

Fitted models live under the shared working folder, keyed by a fingerprint
of the input files: the training job writes them, and the importance,
round-trip and inference jobs load the model built from the same files
(training it first when it is missing).  A fit never leaves Spark.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.config import DEFAULT_RULES, MODEL_FEATURES, MODEL_LABEL, RuleConfig
from riskflow.functions.timefns import calendar_features
from riskflow.operators import boosting, evaluate, prepare, sampling, scoring, train
from riskflow.operators.quality import fill_defaults, validate_input
from riskflow.plans.predictions import ratio_alert
from riskflow.session import checkpoint_dir, file_list, input_fingerprint, path_exists, source_workspace, workspace
from riskflow.sources.published import read_note, read_table_now, replace_table, write_note
from riskflow.sources.tables import (
    RAW_TRANSACTIONS,
    SCORED_TRANSACTIONS,
    read_named,
    read_table,
    table_path,
    write_daily,
    write_snapshot,
    write_version,
)
from riskflow.streaming.daily_topic import score_topic_days

LOGISTIC_FEATURES = ("amount_imputed", "user_tx_count_imputed", "hour_of_day", "day_of_week", "type_index")

METRICS_SCHEMA = ("train_rows bigint, test_rows bigint, roc_auc double, precision double, recall double, "
                  "f1 double, accuracy double, best_threshold double, tn bigint, fp bigint, fn bigint, "
                  "tp bigint")


# ---------------------------------------------------------------------------
# Linear model on landed transactions.

def _logistic_dir(spark: SparkSession, raw_path: str, rules: RuleConfig) -> str:
    return workspace(spark, "models", f"logistic-{input_fingerprint(spark, raw_path)}-{rules.seed}")


def fit_logistic(spark: SparkSession, raw: DataFrame, model_dir: str,
                 rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Prepare, split 80/20, fit on training rows, evaluate on test rows and save.

    The scaler is fitted on training rows only, and the label's own element
    is left out of the vector.
    """
    rows = prepare.prepare_scaled_features(raw, rules, scale=False)
    split = sampling.random_split(rows, rules.test_fraction, rules.seed,
                                  cols=["transaction_id", "user_id", "amount", "type", "timestamp_ts"])
    path = f"{model_dir}/split"
    write_snapshot(train.with_label(split, "rapid_transaction"), path)
    split = spark.read.parquet(path)
    train_rows = split.where(F.col("split") == "train")
    test_rows = split.where(F.col("split") == "test")
    model = train.logistic_pipeline(LOGISTIC_FEATURES, "label", 10).fit(train_rows)
    train.save_model(spark, model, model_dir, LOGISTIC_FEATURES, 0.5, {"label": "rapid_transaction"})
    scored = scoring.score(test_rows, model, prob_out="score")
    # Metrics pass over the test scores several times; score the test rows once.
    checkpoint_dir(spark)
    decisions = scored.select(F.col("score"), F.col("rapid_transaction").alias("label"),
                              F.col("prediction").cast("int").alias("predicted")).checkpoint(eager=True)
    auc = evaluate.roc_auc(decisions).first()["roc_auc"]
    per_label = {r["label"]: r for r in evaluate.label_metrics(decisions).collect()}
    counts = split.groupBy("split").count().collect()
    n = {r["split"]: r["count"] for r in counts}
    row = (n.get("train", 0), n.get("test", 0), auc,
           per_label[0]["precision"], per_label[0]["recall"],
           per_label[1]["precision"], per_label[1]["recall"], per_label[0]["weighted_f1"])
    metrics = spark.createDataFrame([row], "train_rows bigint, test_rows bigint, roc_auc double, "
                                           "precision_0 double, recall_0 double, precision_1 double, "
                                           "recall_1 double, weighted_f1 double")
    metrics.coalesce(1).write.mode("overwrite").parquet(f"{model_dir}/metrics")
    return spark.read.parquet(f"{model_dir}/metrics")


def train_logistic_job(spark: SparkSession, tables_dir: str, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Fit and evaluate the rapid-activity logistic model; the model is saved to a path."""
    raw_path = table_path(tables_dir, RAW_TRANSACTIONS)
    return fit_logistic(spark, read_table(spark, raw_path), _logistic_dir(spark, raw_path, rules), rules)


def _ensure_logistic(spark: SparkSession, tables_dir: str, rules: RuleConfig) -> str:
    raw_path = table_path(tables_dir, RAW_TRANSACTIONS)
    model_dir = _logistic_dir(spark, raw_path, rules)
    if not path_exists(spark, f"{model_dir}/metrics"):
        fit_logistic(spark, read_table(spark, raw_path), model_dir, rules)
    return model_dir


def infer_basic_predictions(spark: SparkSession, tables_dir: str,
                            rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Score model-ready landed rows with the saved logistic model; replaces the snapshot."""
    model_dir = _ensure_logistic(spark, tables_dir, rules)
    model, _meta = train.load_model(spark, model_dir)
    rows = prepare.prepare_scaled_features(read_named(spark, tables_dir, RAW_TRANSACTIONS), rules, scale=False)
    validate_input(rows, ["transaction_id", *LOGISTIC_FEATURES])
    scored = scoring.score(rows, model)
    out = scored.select("transaction_id", "user_id", "amount", "rapid_transaction",
                        F.col("prediction").cast("double").alias("prediction"))
    return replace_table(out, source_workspace(spark, "tables", "basic_predictions", table_path(tables_dir, RAW_TRANSACTIONS)))


# ---------------------------------------------------------------------------
# Boosted trees on scored transactions.

def _boosted_dir(spark: SparkSession, scored_path: str, rules: RuleConfig) -> str:
    return workspace(spark, "models", f"boosted-{input_fingerprint(spark, scored_path)}-{rules.seed}")


def fit_boosted(spark: SparkSession, scored: DataFrame, model_dir: str,
                rules: RuleConfig = DEFAULT_RULES, n_candidates: int = 20) -> DataFrame:
    """Prepare, split, weigh, search, refit, tune the threshold, evaluate and save.

    Raises ``ValueError`` when the label has only one class.  Writes the
    model with its features and threshold, the search table, feature
    importances and the test metrics under ``model_dir``.
    """
    replace_table(prepare.prepare_model_features(scored), f"{model_dir}/model_ready")
    rows = prepare.model_ready_label_rows(scored, carry=("transaction_id",))
    split = sampling.stratified_split(rows, MODEL_LABEL, rules.test_fraction, rules.seed)
    split_path = f"{model_dir}/split"
    write_snapshot(split, split_path)
    split = spark.read.parquet(split_path)
    train_rows = split.where(F.col("split") == "train").drop("split")
    neg, pos = sampling.class_counts(train_rows, MODEL_LABEL)
    if pos == 0 or neg == 0:
        raise ValueError(f"training rows need both classes of {MODEL_LABEL!r}: "
                         f"{neg} negatives, {pos} positives")
    weight = neg / pos
    folds = sampling.stratified_folds(train_rows, MODEL_LABEL, rules.folds, rules.seed)
    cells, cuts = boosting.merge_rows(folds, MODEL_FEATURES, MODEL_LABEL, by=("fold",))
    candidates = train.sample_candidates(n_candidates, rules.seed)
    best, metrics = boosting.random_search(spark, cells, MODEL_FEATURES, cuts, weight, candidates, "fold", rules.folds, rules.seed)
    chosen = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
    search_rows = [(c.index, c.trees, c.depth, c.step_size, c.row_subsample, c.feature_subsample,
                    c.min_gain, c.min_rows_per_node, float(metrics[c.index]), c.index == chosen)
                   for c in candidates]
    (spark.createDataFrame(search_rows, "candidate int, trees int, depth int, step_size double, "
                                        "row_subsample double, feature_subsample string, min_gain double, "
                                        "min_rows_per_node int, mean_f1 double, chosen boolean")
          .coalesce(1).write.mode("overwrite").parquet(f"{model_dir}/search"))
    # Threshold and metrics on the rows held out of fitting.
    test_rows = split.where(F.col("split") == "test")
    scored_test = boosting.score(test_rows, best, "score").select(
        F.col("score"), F.col(MODEL_LABEL).alias("label")).checkpoint(eager=True)
    curve = evaluate.pr_curve(scored_test)
    best_row = evaluate.best_threshold(curve).first()
    threshold = float(best_row["threshold"]) if best_row else rules.decision_threshold
    decisions = evaluate.with_decision(scored_test, threshold)
    m = evaluate.binary_metrics(decisions).first()
    auc = evaluate.roc_auc(scored_test).first()["roc_auc"]
    n_test = m["pairs"]
    metrics_row = (neg + pos, n_test, auc, m["precision"], m["recall"], m["f1"], m["accuracy"],
                   threshold, m["tn"], m["fp"], m["fn"], m["tp"])
    importances = [(i, name, share) for i, (name, share) in enumerate(zip(MODEL_FEATURES, best.importances(), strict=True))]
    spark.createDataFrame(importances, "index int, feature string, importance double").coalesce(1).write.mode("overwrite").parquet(
        f"{model_dir}/importances")
    spark.createDataFrame([metrics_row], METRICS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{model_dir}/metrics")
    # The model and its metadata go last: their presence marks a finished fit.
    boosting.save(spark, best, model_dir, threshold, {"positive_weight": weight, "candidate": chosen})
    return spark.read.parquet(f"{model_dir}/metrics")


def _ensure_boosted(spark: SparkSession, scored_path: str, rules: RuleConfig) -> str:
    model_dir = _boosted_dir(spark, scored_path, rules)
    if not path_exists(spark, f"{model_dir}/meta"):
        fit_boosted(spark, read_table(spark, scored_path), model_dir, rules)
    return model_dir


def train_boosted_job(spark: SparkSession, tables_dir: str, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Tune, fit, evaluate and save the class-weighted boosted-tree fraud model."""
    scored_path = table_path(tables_dir, SCORED_TRANSACTIONS)
    return fit_boosted(spark, read_table(spark, scored_path), _boosted_dir(spark, scored_path, rules), rules)


#: One setting that needs no search: few trees that learn fast.
PLAIN_SETTING = train.Candidate(index=0, trees=40, depth=4, step_size=0.2, row_subsample=1.0,
                                feature_subsample="all", min_gain=0.0, min_rows_per_node=1)


def _fit_plain(scored: DataFrame, rules: RuleConfig) -> tuple[PipelineModel, DataFrame]:
    """The class-weighted boosted model with ``PLAIN_SETTING``, and the rows held out of it."""
    rows = prepare.model_ready_label_rows(scored, carry=("transaction_id",))
    path = workspace(scored.sparkSession, "tables", "plain_split")
    split = scored.sparkSession.read.parquet(
        write_version(sampling.stratified_split(rows, MODEL_LABEL, rules.test_fraction, rules.seed), path))
    train_rows = split.where(F.col("split") == "train").drop("split")
    neg, pos = sampling.class_counts(train_rows, MODEL_LABEL)
    if pos == 0 or neg == 0:
        raise ValueError(f"training rows need both classes of {MODEL_LABEL!r}: {neg} negatives, {pos} positives")
    weighted = train.with_label(sampling.with_weight(train_rows, MODEL_LABEL, neg / pos), MODEL_LABEL)
    return train.fit_boosted(weighted, MODEL_FEATURES, PLAIN_SETTING), split.where(F.col("split") == "test")


def plain_fraud_model_scores(spark: SparkSession, tables_dir: str, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Fraud probability of every held-out scored transaction, from a boosted model fitted with one setting."""
    model, test_rows = _fit_plain(read_named(spark, tables_dir, SCORED_TRANSACTIONS), rules)
    return scoring.score(test_rows, model, prob_out="score").select("transaction_id", MODEL_LABEL, "score")


def plain_fraud_model_importances(spark: SparkSession, tables_dir: str, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Contribution of each feature to the boosted model fitted with one setting."""
    model, _ = _fit_plain(read_named(spark, tables_dir, SCORED_TRANSACTIONS), rules)
    return train.feature_importance(model, MODEL_FEATURES)


def plain_fraud_model_roundtrip(spark: SparkSession, tables_dir: str, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Fraud probability of every scored transaction from the model as fitted, and from its saved copy."""
    scored = read_named(spark, tables_dir, SCORED_TRANSACTIONS)
    model, _ = _fit_plain(scored, rules)
    path = workspace(spark, "models", f"plain-{uuid.uuid4().hex}")
    train.save_model(spark, model, path, MODEL_FEATURES, rules.decision_threshold)
    loaded, meta = train.load_model(spark, path)
    rows = prepare.prepare_model_features(scored, carry=("transaction_id",))
    before = scoring.score(rows, model, prob_out="probability_saved")
    after = scoring.score(before.drop("prediction"), loaded, prob_out="probability_loaded")
    return after.select("transaction_id", "probability_saved", "probability_loaded", F.lit(meta["threshold"]).alias("threshold"))


def plain_daily_predictions(spark: SparkSession, tables_dir: str, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Fit the model with one setting, save it, and write today's partition of predictions for every scored transaction."""
    scored = read_named(spark, tables_dir, SCORED_TRANSACTIONS)
    check_scoring_input(scored)
    model, _ = _fit_plain(scored, rules)
    path = workspace(spark, "models", f"plain-{uuid.uuid4().hex}")
    train.save_model(spark, model, path, MODEL_FEATURES, rules.decision_threshold)
    now = dt.datetime.now(dt.timezone.utc)
    out = source_workspace(spark, "tables", "plain_predictions", table_path(tables_dir, SCORED_TRANSACTIONS))
    return score_daily(spark, scored, path, out, now.date(), int(now.timestamp()), rules)[0]


#: Fits fast enough to be repeated for every week of a history.
WEEKLY_SETTING = train.Candidate(index=0, trees=15, depth=4, step_size=0.4, row_subsample=1.0,
                                 feature_subsample="all", min_gain=0.0, min_rows_per_node=1)
REPLAY_SCHEMA = ("week_start date, train_rows bigint, train_positives bigint, test_rows bigint, test_positives bigint, flagged bigint, "
                 "fraud_ratio double, alert boolean, roc_auc double, precision double, recall double, f1 double")


def replay_weeks(scored: DataFrame, folder: str, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Per week but the first: a model fitted on all earlier weeks, tried on this one.

    Weeks are seven dates each, from the earliest event date of the labelled
    rows.  ``folder`` gets each week's model with its feature list, and the
    predictions, one partition a week.  Where the earlier weeks lack a class,
    nothing is fitted and what depends on the model is NULL.
    """
    spark = scored.sparkSession
    rows = prepare.model_ready_label_rows(scored, carry=("transaction_id", "event_date")).where(F.col("event_date").isNotNull())
    start = rows.agg(F.min("event_date")).first()[0]
    first_date = F.lit(start).cast("date")
    week_start = F.date_add(first_date, (F.floor(F.date_diff("event_date", first_date) / 7) * 7).cast("int"))
    write_snapshot(rows.withColumn("week_start", week_start), f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    sizes = rows.groupBy("week_start").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(MODEL_LABEL) == 1).alias("positives")).orderBy("week_start").collect()
    out, n, positives = [], 0, 0
    for week, here, here_positives in sizes:
        if n:
            known = (week, n, positives, here, here_positives)
            if 0 < positives < n:
                past = rows.where(F.col("week_start") < F.lit(week))
                weighted = train.with_label(sampling.with_weight(past, MODEL_LABEL, (n - positives) / positives), MODEL_LABEL)
                model = train.fit_boosted(train.fit_partitions(weighted, n), MODEL_FEATURES, WEEKLY_SETTING)
                train.save_model(spark, model, f"{folder}/models/{week}", MODEL_FEATURES, rules.decision_threshold)
                this = rows.where(F.col("week_start") == F.lit(week))
                scores = scoring.score(this, model, prob_out="score").select("transaction_id", "score", F.col(MODEL_LABEL).alias("label"), "week_start")
                write_daily(evaluate.with_decision(scores, rules.decision_threshold), f"{folder}/predictions", "week_start")
                written = spark.read.parquet(f"{folder}/predictions").where(F.col("week_start") == F.lit(week))
                m, auc = evaluate.binary_metrics(written).first(), evaluate.roc_auc(written).first()["roc_auc"]
                flagged = m["tp"] + m["fp"]
                out.append((*known, flagged, flagged / here, flagged / here > rules.alert_ratio, auc, m["precision"], m["recall"], m["f1"]))
            else:
                out.append((*known, *[None] * 7))
        n, positives = n + here, positives + here_positives
    return spark.createDataFrame(out, REPLAY_SCHEMA)


def weekly_retrain_replay(spark: SparkSession, tables_dir: str, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """How weekly retraining would have done: each week scored by a model that knows only the weeks before."""
    folder = workspace(spark, "replays", uuid.uuid4().hex)
    return replay_weeks(read_named(spark, tables_dir, SCORED_TRANSACTIONS), folder, rules)


def hyperparameter_search(spark: SparkSession, tables_dir: str, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Settings and cross-validated class-1 F1 of the twenty sampled candidates."""
    model_dir = _ensure_boosted(spark, table_path(tables_dir, SCORED_TRANSACTIONS), rules)
    return spark.read.parquet(f"{model_dir}/search")


def feature_importances(spark: SparkSession, tables_dir: str, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Contribution of each of the nine features to the fitted boosted model."""
    model_dir = _ensure_boosted(spark, table_path(tables_dir, SCORED_TRANSACTIONS), rules)
    return spark.read.parquet(f"{model_dir}/importances")


def model_roundtrip(spark: SparkSession, tables_dir: str, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Fraud probability of every scored transaction from the tuned model as loaded, and from a copy saved and loaded again."""
    scored_path = table_path(tables_dir, SCORED_TRANSACTIONS)
    model, meta = boosting.load(spark, _ensure_boosted(spark, scored_path, rules))
    copy_path = workspace(spark, "models", f"copy-{uuid.uuid4().hex}")
    boosting.save(spark, model, copy_path, meta["threshold"])
    loaded, stored = boosting.load(spark, copy_path)
    rows = prepare.prepare_model_features(read_table(spark, scored_path), carry=("transaction_id",))
    both = boosting.score(boosting.score(rows, model, "probability_saved"), loaded, "probability_loaded")
    return both.select("transaction_id", "probability_saved", "probability_loaded", F.lit(stored["threshold"]).alias("threshold"))


def check_scoring_input(scored: DataFrame) -> None:
    """Raise ``ValueError`` when a feature or the id is missing (named in the message) or there are no rows."""
    derived = scored.withColumns(calendar_features(F.col("event_time"))) if "event_time" in scored.columns else scored
    validate_input(derived, ["transaction_id", *MODEL_FEATURES])


def score_daily(spark: SparkSession, scored: DataFrame, model_dir: str, out_path: str,
                run_date: dt.date, run_ts: int, rules: RuleConfig = DEFAULT_RULES) -> tuple[DataFrame, DataFrame]:
    """Score every scored row, replace the run date's partition, summarise and alert.

    Fails naming the missing columns when a feature or the id is absent, or
    when the table is empty.  Returns the written predictions of the run and
    the one-row summary with the alert decision.
    """
    check_scoring_input(scored)
    rows = prepare.prepare_model_features(scored, carry=("transaction_id",))
    rows = fill_defaults(rows, {c: 0 for c in MODEL_FEATURES})
    if path_exists(spark, f"{model_dir}/trees"):
        model, meta = boosting.load(spark, model_dir)
        preds = boosting.score(rows, model)
    else:
        model, meta = train.load_model(spark, model_dir)
        preds = scoring.score(rows, model)
    threshold = float(meta.get("threshold", rules.decision_threshold))
    preds = scoring.decide(preds, threshold)
    preds = scoring.stamp_run(preds, run_ts).withColumn("date", F.lit(run_date).cast("date"))
    out = preds.select("transaction_id", "predicted_fraud", "fraud_probability", "inference_timestamp", "date")
    write_daily(out, out_path, "date")
    written = spark.read.parquet(out_path).where(F.col("date") == F.lit(run_date).cast("date"))
    summary = ratio_alert(written, (), rules.alert_ratio).withColumn("date", F.lit(run_date).cast("date"))
    write_daily(summary.coalesce(1), f"{out_path}_runs", "date")
    return written.select("transaction_id", "predicted_fraud", "fraud_probability",
                          "inference_timestamp", "date"), summary


def infer_daily_predictions(spark: SparkSession, tables_dir: str, rules: RuleConfig = DEFAULT_RULES,
                            run_date: dt.date | None = None, run_ts: int | None = None) -> DataFrame:
    """Score the scored table with the saved boosted model into today's partition."""
    scored_path = table_path(tables_dir, SCORED_TRANSACTIONS)
    check_scoring_input(read_table(spark, scored_path))
    model_dir = _ensure_boosted(spark, scored_path, rules)
    now = time.time()
    run_ts = int(now) if run_ts is None else run_ts
    run_date = run_date or dt.datetime.fromtimestamp(run_ts, dt.timezone.utc).date()
    out_path = source_workspace(spark, "tables", "fraud_predictions", scored_path)
    written, _summary = score_daily(spark, read_table(spark, scored_path), model_dir, out_path,
                                    run_date, run_ts, rules)
    return written


def run_full_cycle(spark: SparkSession, tables_dir: str, rules: RuleConfig = DEFAULT_RULES, n_candidates: int = 20,
                   run_ts: int | None = None) -> DataFrame:
    """Bring the scored table up to date with the topic, train the boosted model, score and alert.

    Finished steps of a run are noted, so a run that was stopped goes on after the last of them; a topic
    that has grown since then starts a new run.  Returns the run's summary: rows, flagged, ratio, alert and date.
    """
    topic = table_path(tables_dir, "tx_topic")
    base = source_workspace(spark, "cycles", "payments", topic)
    note_path, files = f"{base}/run", file_list(spark, topic)
    run = read_note(spark, note_path)
    if run.get("files") != files or run.get("finished"):
        now = int(time.time()) if run_ts is None else run_ts
        run = {"files": files, "run_ts": now, "done": [], "model": f"{base}/models/{uuid.uuid4().hex}"}
    scored_path, out_path = f"{base}/scored_transactions", f"{base}/fraud_predictions"
    run_date = dt.datetime.fromtimestamp(run["run_ts"], dt.timezone.utc).date()
    steps = {
        "land": lambda: replace_table(spark.read.parquet(f"{score_topic_days(spark, tables_dir, rules)}/scored"), scored_path),
        "train": lambda: fit_boosted(spark, read_table_now(spark, scored_path), run["model"], rules, n_candidates),
        "score": lambda: score_daily(spark, read_table_now(spark, scored_path), run["model"], out_path, run_date, run["run_ts"], rules),
    }
    for name, step in steps.items():
        if name not in run["done"]:
            step()
            run["done"].append(name)
            write_note(spark, note_path, run | {"finished": name == "score"})
    return spark.read.parquet(f"{out_path}_runs").where(F.col("date") == F.lit(run_date))
