"""Evaluation of fraud scores and decisions against labels.

Curves and AUC aggregate to one row per distinct score first, then take
running totals by score range (see :mod:`riskflow.operators.ranking`), so
no step gathers the scored rows in one task.  Metrics are single aggregates
with conditional counts, so an empty cell or class gives 0, not an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskflow.operators.ranking import running_totals


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, 0 on a zero denominator."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def latest_scores(predictions: DataFrame, key: str = "transaction_id",
                  prob: str = "fraud_probability", date: str = "date") -> DataFrame:
    """Per key: the highest non-NULL probability on the latest date that has one."""
    best = (predictions.where(F.col(key).isNotNull() & F.col(prob).isNotNull())
            .groupBy(key).agg(F.max(F.struct(F.col(date), F.col(prob))).alias("_best")))
    return best.select(key, F.col("_best").getField(prob).alias("score"))


def best_labels(scored: DataFrame, key: str = "transaction_id", label: str = "is_fraudulent") -> DataFrame:
    """Per key: the highest non-NULL label."""
    return (scored.where(F.col(key).isNotNull() & F.col(label).isNotNull())
            .groupBy(key).agg(F.max(F.col(label)).cast("int").alias("label")))


def score_label_pairs(predictions: DataFrame, scored: DataFrame,
                      key: str = "transaction_id") -> DataFrame:
    """One (score, label) pair per key present in both tables."""
    return latest_scores(predictions, key).join(best_labels(scored, key), key, "inner")


def with_decision(pairs: DataFrame, threshold: float, out: str = "predicted") -> DataFrame:
    return pairs.withColumn(out, (F.col("score") >= F.lit(threshold)).cast("int"))


def pr_curve(pairs: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Precision and recall at each distinct score used as a threshold."""
    per_score = (pairs.groupBy(score)
                 .agg(F.count_if(F.col(label) == 1).alias("pos"),
                      F.count_if(F.col(label) == 0).alias("neg")))
    cum = running_totals(per_score, score, ["pos", "neg"], descending=True, inclusive=True)
    # One scalar from a one-row aggregate: the number of label-1 pairs.
    total_pos = pairs.agg(F.count_if(F.col(label) == 1).alias("p")).first()["p"] or 0
    out = cum.withColumn("total_pos", F.lit(int(total_pos)))
    return out.select(
        F.col(score).cast("double").alias("threshold"),
        F.col("cum_pos").cast("long").alias("tp"),
        F.col("cum_neg").cast("long").alias("fp"),
        safe_ratio(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg")).alias("precision"),
        safe_ratio(F.col("cum_pos"), F.col("total_pos")).alias("recall"))


def best_threshold(curve: DataFrame, eps: float = 1e-6) -> DataFrame:
    """The curve row maximising 2PR / (P + R + eps); ties go to the lowest threshold."""
    f1 = (F.lit(2.0) * F.col("precision") * F.col("recall")) / (F.col("precision") + F.col("recall") + F.lit(eps))
    return (curve.withColumn("f1", f1)
            .orderBy(F.col("f1").desc(), F.col("threshold").asc())
            .limit(1)
            .select("threshold", "precision", "recall", "f1"))


def roc_auc(pairs: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Share of (positive, negative) pairs ranked correctly, ties counting one half.

    NULL when either class is absent.
    """
    per_score = (pairs.groupBy(score)
                 .agg(F.count_if(F.col(label) == 1).alias("pos"),
                      F.count_if(F.col(label) == 0).alias("neg")))
    below = running_totals(per_score, score, ["neg"], descending=False, inclusive=False)
    wins = below.agg(
        F.sum(F.col("pos").cast("double") * (F.col("cum_neg").cast("double") + F.lit(0.5) * F.col("neg"))).alias("w"),
        F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    return wins.select(
        F.coalesce(F.col("p"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("negatives"),
        F.when((F.col("p") > 0) & (F.col("n") > 0),
               F.col("w") / (F.col("p").cast("double") * F.col("n").cast("double"))).alias("roc_auc"))


def confusion_counts(decisions: DataFrame, label: str = "label", predicted: str = "predicted") -> DataFrame:
    """One row with the four cells tn, fp, fn, tp and the pair count."""
    y, p = F.col(label), F.col(predicted)
    return decisions.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"))


def confusion_matrix(decisions: DataFrame, label: str = "label", predicted: str = "predicted") -> DataFrame:
    """Exactly four rows (actual, predicted, cell, pairs); empty cells show 0."""
    cells = confusion_counts(decisions, label, predicted)
    entries = [F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                        F.lit(name).alias("cell"), F.col(name).alias("pairs"))
               for a, p, name in [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]]
    return cells.select(F.inline(F.array(*entries))).select(
        F.col("actual").cast("int"), F.col("predicted").cast("int"), "cell",
        F.col("pairs").cast("long"))


def binary_metrics(decisions: DataFrame, label: str = "label", predicted: str = "predicted") -> DataFrame:
    """Positive-class precision, recall and F1, and accuracy; 0 on zero denominators."""
    c = confusion_counts(decisions, label, predicted)
    precision = safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return (c.withColumns({"precision": precision, "recall": recall})
            .select(F.col("pairs").cast("long"), "precision", "recall",
                    safe_ratio(F.lit(2.0) * F.col("precision") * F.col("recall"),
                           F.col("precision") + F.col("recall")).alias("f1"),
                    safe_ratio(F.col("tp") + F.col("tn"), F.col("pairs")).alias("accuracy"),
                    "tn", "fp", "fn", "tp"))


def label_metrics(decisions: DataFrame, label: str = "label", predicted: str = "predicted") -> DataFrame:
    """Per label 0 and 1: support, precision, recall, F1; and the support-weighted F1."""
    c = confusion_counts(decisions, label, predicted)

    def one(lbl: int, hit: str, miss_pred: str, miss_true: str) -> Column:
        support = F.col(hit) + F.col(miss_true)
        precision = safe_ratio(F.col(hit), F.col(hit) + F.col(miss_pred))
        recall = safe_ratio(F.col(hit), support)
        f1 = safe_ratio(F.lit(2.0) * precision * recall, precision + recall)
        return F.struct(F.lit(lbl).alias("label"), support.alias("support"),
                        precision.alias("precision"), recall.alias("recall"), f1.alias("f1"))

    rows = c.select(F.col("pairs"), F.inline(F.array(one(0, "tn", "fn", "fp"), one(1, "tp", "fp", "fn"))))
    weighted = F.sum(F.col("support") * F.col("f1")).over(Window.partitionBy())
    return rows.select(
        F.col("label").cast("int"), F.col("support").cast("long"), "precision", "recall", "f1",
        safe_ratio(weighted, F.col("pairs")).alias("weighted_f1"))
