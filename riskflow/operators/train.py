"""Model fitting with MLlib: logistic regression and class-weighted boosted trees.

Fits stay in Spark: the training table is never collected.  The search over
boosted-tree settings is in :mod:`riskflow.operators.boosting`.
"""

from __future__ import annotations

import itertools
import json
import random
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Boosted-tree search space: trees, depth, step size, row subsampling, feature
# subsampling per node, minimum split gain and minimum rows per node.
SEARCH_SPACE: dict[str, list] = {
    "trees": [100, 200, 300],
    "depth": [3, 4, 5],
    "step_size": [0.05, 0.1, 0.2],
    "row_subsample": [0.6, 0.8, 1.0],
    "feature_subsample": ["0.6", "0.8", "all"],
    "min_gain": [0.0, 0.01, 0.05, 0.1],
    "min_rows_per_node": [1, 3, 5],
}


@dataclass(frozen=True)
class Candidate:
    index: int
    trees: int
    depth: int
    step_size: float
    row_subsample: float
    feature_subsample: str
    min_gain: float
    min_rows_per_node: int


def sample_candidates(n: int = 20, seed: int = 42,
                      space: dict[str, list] = SEARCH_SPACE) -> list[Candidate]:
    """``n`` distinct settings drawn without replacement from the grid, repeatably."""
    names = list(space)
    grid = list(itertools.product(*(space[k] for k in names)))
    picks = random.Random(seed).sample(grid, min(n, len(grid)))
    return [Candidate(i, *values) for i, values in enumerate(picks)]


def fit_partitions(df: DataFrame, rows: int, rows_per_partition: int = 50_000) -> DataFrame:
    """Deal ``rows`` training rows into partitions of about ``rows_per_partition``.

    Tree fits run several small jobs per tree, so partitions should hold
    enough work; their number grows with the rows.
    """
    return df.repartition(max(1, -(-rows // rows_per_partition)))


def boosted_pipeline(features: Sequence[str], label: str = "label", weight: str | None = "weight",
                     seed: int = 42) -> tuple[Pipeline, GBTClassifier]:
    assembler = VectorAssembler(inputCols=list(features), outputCol="features_vec", handleInvalid="keep")
    gbt = GBTClassifier(featuresCol="features_vec", labelCol=label, lossType="logistic", seed=seed,
                        maxBins=32, cacheNodeIds=False)
    if weight:
        gbt.setWeightCol(weight)
    return Pipeline(stages=[assembler, gbt]), gbt


def candidate_params(gbt: GBTClassifier, c: Candidate) -> dict:
    return {gbt.maxIter: c.trees, gbt.maxDepth: c.depth, gbt.stepSize: c.step_size,
            gbt.subsamplingRate: c.row_subsample, gbt.featureSubsetStrategy: c.feature_subsample,
            gbt.minInfoGain: c.min_gain, gbt.minInstancesPerNode: c.min_rows_per_node}


def fit_boosted(train: DataFrame, features: Sequence[str], c: Candidate, label: str = "label",
                weight: str = "weight", seed: int = 42) -> PipelineModel:
    pipeline, gbt = boosted_pipeline(features, label, weight, seed)
    return pipeline.copy(candidate_params(gbt, c)).fit(train)


def logistic_pipeline(features: Sequence[str], label: str = "label", max_iter: int = 10) -> Pipeline:
    """Assemble, divide by the sample deviation (no centring), unregularised logistic regression."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(features), outputCol="features_vec"),
        StandardScaler(inputCol="features_vec", outputCol="scaled_vec", withMean=False, withStd=True),
        LogisticRegression(featuresCol="scaled_vec", labelCol=label, maxIter=max_iter, regParam=0.0),
    ])


def feature_importance(model: PipelineModel, names: Sequence[str]) -> DataFrame:
    """Index, name and importance of each feature of the model's tree ensemble."""
    trees = model.stages[-1]
    imp = trees.featureImportances.toArray().tolist()
    spark = SparkSession.getActiveSession()
    rows = [(i, n, float(imp[i]) if i < len(imp) else 0.0) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "index int, feature string, importance double")


def save_model(spark: SparkSession, model: PipelineModel, path: str, features: Sequence[str],
               threshold: float, extra: dict | None = None) -> None:
    """Write the fitted pipeline with its feature list and decision threshold beside it."""
    model.write().overwrite().save(f"{path}/model")
    meta = {"features": list(features), "threshold": float(threshold), **(extra or {})}
    (spark.createDataFrame([(json.dumps(meta),)], "meta string")
          .coalesce(1).write.mode("overwrite").text(f"{path}/meta"))


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, dict]:
    """The fitted pipeline and its stored metadata (features, threshold)."""
    meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
    return PipelineModel.load(f"{path}/model"), meta


def with_label(df: DataFrame, label: str, out: str = "label") -> DataFrame:
    return df.withColumn(out, F.col(label).cast("double"))
