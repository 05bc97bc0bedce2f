"""Connected components: of a few million links in one task, and of any number as a Spark job."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.session import checkpoint_dir


def roots(parent: np.ndarray, at: np.ndarray) -> np.ndarray:
    while True:
        up = parent[at]
        if np.array_equal(up, at):
            return at
        at = up


def merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of a[i] and b[i] for every i; a root is always the smallest number of its tree."""
    while len(a):
        a, b = roots(parent, a), roots(parent, b)
        differ = a != b
        a, b = a[differ], b[differ]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))


def checkpointed(frame: DataFrame) -> DataFrame:
    """Compute once into the session's shared checkpoint folder, so a lost executor costs no earlier step again."""
    checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): the smallest number that it is connected with.

    Alternates two steps until nothing changes: every node's larger neighbours
    link to the smallest one, then its smaller neighbours do.  Both shuffle
    the links once and keep their number, also at a node with very many.
    """
    larger = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node != root").distinct()
    links, before = checkpointed(larger), None
    while True:
        both = links.union(links.select("root", "node")).toDF("at", "other")
        least = both.groupBy("at").agg(F.least(F.min("other"), F.col("at")).alias("least"))
        links = both.join(least, "at").where("other > at").select(F.col("other").alias("node"), F.col("least").alias("root")).distinct()
        least = links.groupBy("node").agg(F.min("root").alias("least"))
        moved = links.join(least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        links = checkpointed(moved.union(least).distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return links
        before = state
