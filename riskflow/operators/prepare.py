"""Feature preparation: medians, imputation, packing, scaling and model-ready tables."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskflow.config import DEFAULT_RULES, MODEL_FEATURES, MODEL_LABEL, SCALED_FEATURES, RuleConfig
from riskflow.functions.rules import indicator
from riskflow.functions.timefns import calendar_features
from riskflow.operators.quality import drop_incomplete, fill_defaults
from riskflow.operators.ranking import range_buckets, range_count
from riskflow.operators.velocity import attach_velocity
from riskflow.session import checkpoint_dir

REQUIRED_RAW = ("transaction_id", "user_id", "amount", "timestamp_ts")


def _present(col: str) -> Column:
    c = F.col(col)
    return c.isNotNull() & ~F.isnan(c)


def approx_median(df: DataFrame, col: str, max_rank_error: float = 0.001) -> DataFrame:
    """Median of the present (non-NULL, non-NaN) values within a rank error.

    ``percentile_approx`` keeps a mergeable quantile sketch per task, so the
    cost is one pass with partial aggregation.  Its accuracy is set so that
    the returned value's rank lies within ``max_rank_error * n`` of ceil(n/2).
    """
    accuracy = int(math.ceil(10.0 / max_rank_error))
    return (df.where(_present(col))
              .agg(F.count(F.lit(1)).alias("present"),
                   F.percentile_approx(F.col(col).cast("double"), 0.5, accuracy).alias("median"))
              .select(F.lit(col).alias("column_name"),
                      F.col("present").cast("long").alias("present"),
                      F.when(F.col("present") > 0, F.col("median")).cast("double").alias("median")))


def exact_lower_median(df: DataFrame, col: str, rows_per_range: int = 250_000) -> float | None:
    """The smallest present value m with at least half of all present values <= m.

    Exact and distributed: repeated values collapse to (value, count) first,
    so a hot value costs one row; the distinct values are cut into value
    ranges (a sketch gives the boundaries, the JVM bucketizer assigns them),
    per-range totals give cumulative offsets, and only the range holding rank
    ceil(n/2) is ranked.
    """
    values = df.where(_present(col)).select(F.col(col).cast("double").alias("v"))
    # Several passes read the (value, count) table; checkpoint it once to the shared folder.
    checkpoint_dir(df.sparkSession)
    counts = values.groupBy("v").agg(F.count(F.lit(1)).alias("c")).checkpoint(eager=True)
    head = counts.agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("d")).first()
    n = int(head["n"] or 0)
    if n == 0:
        return None
    target = (n + 1) // 2
    bucketed = range_buckets(counts, "v", range_count(int(head["d"]), rows_per_range), ()).withColumnRenamed("_b", "b")
    per_bucket = bucketed.groupBy("b").agg(F.sum("c").alias("total"))
    # One row per range: a running total over them is tiny.
    offsets = per_bucket.withColumn(
        "before", F.coalesce(F.sum("total").over(
            Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    chosen = offsets.where((F.col("before") < target) & (F.col("before") + F.col("total") >= target))
    inside = bucketed.join(F.broadcast(chosen.select("b", "before")), "b")
    ranked = inside.withColumn(
        "cum", F.col("before") + F.sum("c").over(
            Window.partitionBy("b").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)))
    row = ranked.where(F.col("cum") >= target).agg(F.min("v").alias("m")).first()
    return None if row is None else row["m"]


def impute_median(df: DataFrame, cols: Sequence[str], suffix: str = "_imputed") -> DataFrame:
    """Add ``<col>_imputed``: the value when present, else the column's lower median.

    Falls back to 0 when a column has no present value at all.
    """
    out = {}
    for col in cols:
        median = exact_lower_median(df, col)
        fill = 0.0 if median is None else float(median)
        c = F.col(col).cast("double")
        out[col + suffix] = F.when(_present(col), c).otherwise(F.lit(fill))
    return df.withColumns(out)


def prepare_model_features(scored: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The nine zero-filled features of the boosted classifier and its label.

    Hour and weekday are read in UTC from ``event_time``, which already holds
    local wall-clock time.  The label is passed through unchanged, NULL included.
    """
    with_calendar = scored.withColumns(calendar_features(F.col("event_time")))
    projected = with_calendar.select(
        *carry,
        *[F.col(c).cast("double" if c in ("avg_amount_user", "std_amount_user") else "int").alias(c)
          for c in MODEL_FEATURES],
        F.col(MODEL_LABEL).cast("int").alias(MODEL_LABEL))
    return fill_defaults(projected, {c: 0 for c in MODEL_FEATURES})


def prepare_scaled_features(raw: DataFrame, rules: RuleConfig = DEFAULT_RULES,
                            scale: bool = True) -> DataFrame:
    """Model-ready rows for the linear model, from landed transactions.

    Drops incomplete rows; adds calendar features of ``timestamp_ts`` (UTC),
    the purchase indicator and the user's five-minute count; packs six
    features and, with ``scale``, divides each by its sample deviation.
    """
    complete = drop_incomplete(raw, REQUIRED_RAW)
    base = complete.select("transaction_id", "user_id", "amount", "type", "timestamp_ts")
    with_counts = attach_velocity(base, "user_id", "timestamp_ts", rules.prep_window, "user_tx_count")
    df = with_counts.drop("window_start", "window_end").withColumns({
        **calendar_features(F.col("timestamp_ts")),
        "type_index": indicator(F.col("type"), "purchase"),
        "rapid_transaction": (F.col("user_tx_count") > F.lit(rules.prep_rapid_count)).cast("int"),
    })
    df = df.withColumns({
        "amount_imputed": F.col("amount").cast("double"),
        "user_tx_count_imputed": F.col("user_tx_count").cast("double"),
    })
    df = df.withColumn("features", F.array(*[F.col(c).cast("double") for c in SCALED_FEATURES]))
    df = df.select("transaction_id", "user_id", "amount", "type", "timestamp_ts", "hour_of_day",
                   "day_of_week", "type_index", "user_tx_count", "rapid_transaction",
                   "amount_imputed", "user_tx_count_imputed", "features")
    if not scale:
        return df
    stds = [row["std"] for row in scale_factors(df).orderBy("position").collect()]
    return apply_scale(df, stds)


def scale_factors(df: DataFrame, features_col: str = "features",
                  names: Sequence[str] = SCALED_FEATURES) -> DataFrame:
    """Mean and sample standard deviation of each element of a packed array column.

    One aggregate over the table; the deviation is 0 for a single row.
    """
    aggs = []
    for i in range(len(names)):
        x = F.col(features_col)[i]
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}")]
    totals = df.agg(*aggs)
    entries = [F.struct(F.lit(i).alias("position"), F.lit(name).alias("feature"),
                        F.col(f"m{i}").alias("mean"),
                        F.coalesce(F.col(f"s{i}"), F.lit(0.0)).alias("std"))
               for i, name in enumerate(names)]
    return totals.select(F.inline(F.array(*entries))).select(
        F.col("position").cast("int"), "feature", F.col("mean").cast("double"),
        F.col("std").cast("double"))


def apply_scale(df: DataFrame, stds: Sequence[float | None], features_col: str = "features",
                out: str = "scaled_features") -> DataFrame:
    """Divide each element by its deviation without centring; a zero deviation gives 0."""
    elems = []
    for i, s in enumerate(stds):
        x = F.col(features_col)[i]
        elems.append(F.lit(0.0) if not s else x / F.lit(float(s)))
    return df.withColumn(out, F.array(*elems))


def model_ready_label_rows(scored: DataFrame, carry: Sequence[str] = ("transaction_id",)) -> DataFrame:
    """Prepared boosted-model rows that carry a label (NULL labels are dropped)."""
    return prepare_model_features(scored, carry).where(F.col(MODEL_LABEL).isNotNull())
