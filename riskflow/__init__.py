"""riskflow: transaction fraud-risk analytics on Spark.

Decodes payment messages, derives velocity, merchant and spending-anomaly
rules, scores and labels transactions, prepares model features, trains and
evaluates classifiers with MLlib, scores in batch, and monitors data quality
and the predicted fraud rate -- all as DataFrame and Structured Streaming
jobs that keep the data distributed.
"""

from riskflow.config import DEFAULT_RULES, MODEL_FEATURES, MODEL_LABEL, RuleConfig

__version__ = "0.1.0"

__all__ = ["DEFAULT_RULES", "MODEL_FEATURES", "MODEL_LABEL", "RuleConfig", "__version__"]
