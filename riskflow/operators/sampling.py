"""Repeatable splits, folds and class weights.

Every assignment is a function of the row's values and the seed, never of
partitioning or arrival order, so a rerun after a lost executor or on a
repartitioned table gives the same split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.operators.ranking import expand_copies, seeded_unit, stratified_ranks


def random_split(df: DataFrame, test: float = 0.2, seed: int = 42,
                 cols: Sequence[str] | None = None, out: str = "split") -> DataFrame:
    """About ``test`` of the rows go to 'test', the rest to 'train', by seeded hash of ``cols``.

    Identical rows are numbered and each goes its own way, so a large group
    of copies is divided like other rows.
    """
    key = [F.col(f"`{c}`") for c in (cols or df.columns)]
    collapsed = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    numbered = expand_copies(collapsed.withColumn("_u", seeded_unit(seed, key)), "_copies", "_u", "_j")
    u = seeded_unit(seed, ["_u", "_j"])
    return numbered.select(*[F.col(f"`{c}`") for c in df.columns],
                           F.when(u < F.lit(test), F.lit("test")).otherwise(F.lit("train")).alias(out))


def stratified_split(df: DataFrame, label: str, test: float = 0.2, seed: int = 42,
                     out: str = "split") -> DataFrame:
    """Exactly ceil(test * n) rows of each label value go to 'test'."""
    ranked = stratified_ranks(df, [label], seed)
    cut = F.ceil(F.lit(test) * F.col("_n"))
    return (ranked.withColumn(out, F.when(F.col("_rank") < cut, F.lit("test")).otherwise(F.lit("train")))
                  .drop("_rank", "_n"))


def stratified_folds(df: DataFrame, label: str, k: int = 3, seed: int = 42,
                     out: str = "fold") -> DataFrame:
    """Fold 0..k-1 by rank within each label, so fold sizes differ by at most one."""
    ranked = stratified_ranks(df, [label], seed)
    return ranked.withColumn(out, F.pmod(F.col("_rank"), F.lit(k)).cast("int")).drop("_rank", "_n")


def class_counts(df: DataFrame, label: str) -> tuple[int, int]:
    """(negatives, positives) from one aggregate."""
    row = df.agg(F.count_if(F.col(label) == 0).alias("neg"),
                 F.count_if(F.col(label) == 1).alias("pos")).first()
    return int(row["neg"]), int(row["pos"])


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """One row: negatives, positives and the positive-class weight negatives / positives.

    Raises ``ValueError`` when the positive class is absent.
    """
    neg, pos = class_counts(df, label)
    if pos == 0:
        raise ValueError(f"no positive rows of {label!r}: the class weight is undefined")
    spark = df.sparkSession
    return spark.createDataFrame([(neg, pos, neg / pos)],
                                 "negatives bigint, positives bigint, positive_weight double")


def with_weight(df: DataFrame, label: str, positive_weight: float, out: str = "weight") -> DataFrame:
    return df.withColumn(out, F.when(F.col(label) == 1, F.lit(float(positive_weight))).otherwise(F.lit(1.0)))
