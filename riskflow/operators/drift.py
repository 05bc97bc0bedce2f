"""How far columns have moved from their past distribution, period by period."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.operators.ranking import running_totals
from riskflow.session import checkpoint_dir


def drift_by_period(rows: DataFrame, period: str, features: Sequence[str]) -> DataFrame:
    """(period, feature, rows, earlier_rows, mean, earlier_mean, distance) for every period but the first.

    ``distance`` is the largest difference, over all values, between the share
    of a period's rows up to that value and the share of all earlier rows.
    ``period`` holds integers and ``features`` numbers, none of them NULL.
    Equal values are counted first; only the periods' row counts reach the
    Spark driver.
    """
    sizes = {r[0]: r[1] for r in rows.groupBy(period).count().orderBy(period).collect()}
    periods = list(sizes)
    schema = f"{period} int, feature string, rows long, earlier_rows long, mean double, earlier_mean double, distance double"
    if len(periods) < 2:
        return rows.sparkSession.createDataFrame([], schema)
    values = rows.select(period, F.inline(F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features))))
    checkpoint_dir(rows.sparkSession)
    counted = values.groupBy("feature", "value").agg(*(F.count_if(F.col(period) == p).alias(f"n{k}") for k, p in enumerate(periods))).checkpoint()
    names = [f"n{k}" for k in range(len(periods))]
    total = lambda columns: functools.reduce(lambda a, b: a + b, columns)
    cum = running_totals(counted, "value", names, strata=["feature"])
    entries = []
    for k in range(1, len(periods)):
        here, before = sizes[periods[k]], sum(sizes[p] for p in periods[:k])
        gap = F.abs(F.col(f"cum_n{k}") / F.lit(here) - total([F.col(f"cum_{c}") for c in names[:k]]) / F.lit(before))
        entries.append(F.struct(
            F.lit(periods[k]).cast("int").alias(period), F.lit(here).cast("long").alias("rows"), F.lit(before).cast("long").alias("earlier_rows"),
            (F.sum(F.col("value") * F.col(f"n{k}")) / here).alias("mean"),
            (F.sum(F.col("value") * total([F.col(c) for c in names[:k]])) / before).alias("earlier_mean"), F.max(gap).alias("distance")))
    each = cum.groupBy("feature").agg(F.array(*entries).alias("each")).select("feature", F.inline("each"))
    return each.select(period, "feature", "rows", "earlier_rows", "mean", "earlier_mean", "distance")
