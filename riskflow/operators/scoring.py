"""Scoring with fitted models: MLlib pipelines in the JVM, external models in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.functions import predict_batch_udf, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskflow.functions.rules import apply_threshold


def score(df: DataFrame, model, prob_out: str = "fraud_probability",
          class_out: str = "prediction") -> DataFrame:
    """Class and class-1 probability on every row, with all input columns carried.

    Context columns (id, user, amount) travel with their row through
    ``transform``, so no positional pairing is ever needed.
    """
    scored = model.transform(df)
    out = scored.withColumn(prob_out, vector_to_array(F.col("probability"))[1])
    if class_out != "prediction":
        out = out.withColumnRenamed("prediction", class_out)
    drop = [c for c in ("rawPrediction", "probability", "features_vec", "scaled_vec") if c in out.columns]
    return out.drop(*drop)


def score_external(df: DataFrame, make_predictor: Callable[[], Callable[[np.ndarray], np.ndarray]],
                   features: Sequence[str], out: str = "fraud_probability",
                   batch_size: int = 4096) -> DataFrame:
    """Apply a model trained outside Spark to feature columns, one double per row.

    ``make_predictor`` runs once per Python worker and returns a function from
    a 2-D float array (rows x features) to a 1-D array of probabilities;
    rows travel to it in Arrow batches, never one at a time.
    """
    udf = predict_batch_udf(make_predictor, return_type=T.DoubleType(), batch_size=batch_size,
                            input_tensor_shapes=[[len(features)]])
    packed = F.array(*[F.col(c).cast("double") for c in features])
    return df.withColumn(out, udf(packed))


class FlagShareModel:
    """A fixed-formula fraud model: the share of the five rule flags that fired.

    Serves as a baseline and as a stand-in wherever an externally trained
    model is expected; it reads the first five of the nine model features.
    """

    n_flags = 5

    def predict_proba(self, x: np.ndarray) -> np.ndarray:
        return x[:, : self.n_flags].sum(axis=1) / float(self.n_flags)


def flag_share_predictor() -> Callable[[np.ndarray], np.ndarray]:
    model = FlagShareModel()
    return model.predict_proba


def stamp_run(df: DataFrame, run_ts: int, out: str = "inference_timestamp") -> DataFrame:
    """One epoch-second run stamp for every row; the clock is passed in."""
    return df.withColumn(out, F.lit(int(run_ts)).cast("long"))


def decide(df: DataFrame, threshold: float, prob: str = "fraud_probability",
           out: str = "predicted_fraud") -> DataFrame:
    return df.withColumn(out, apply_threshold(F.col(prob), threshold))
