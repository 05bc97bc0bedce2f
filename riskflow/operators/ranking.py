"""Global ranks and running totals without funnelling a table through one task.

A plain ``Window.orderBy`` (no partition) moves every row to a single task.
These helpers cut the order into ranges instead: a sketch gives range
boundaries, per-range totals (a few hundred rows) give each range its
offset, and rows are ranked only within their range.  Identical rows are
collapsed to one row with a count before anything is ranked, so a group of
copies holding a third of the table costs one row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskflow.session import checkpoint_dir

_UNIT = 1 << 52


def seeded_unit(seed: int, cols: Sequence[Column | str]) -> Column:
    """A uniform number in [0, 1) from a seeded hash of the given columns.

    Depends only on the values, never on partitioning or row order.
    """
    cs = [F.col(c) if isinstance(c, str) else c for c in cols]
    h = F.xxhash64(F.lit(int(seed)), *cs)
    return (F.pmod(h, F.lit(_UNIT)).cast("double") / F.lit(float(_UNIT)))


ROWS_PER_RANGE = 250_000


def range_count(n: int, rows_per_range: int = ROWS_PER_RANGE) -> int:
    """How many value ranges to cut ``n`` rows into: about ``rows_per_range`` each."""
    return max(1, -(-n // rows_per_range))


def range_buckets(df: DataFrame, order_col: str, buckets: int, strata: Sequence[str]) -> DataFrame:
    """Add ``_b``: the index of the value range holding ``order_col``.

    With one range no sketch is needed; otherwise one pass computes the range
    boundaries and the JVM bucketizer assigns each row by binary search.
    """
    if buckets <= 1:
        return df.withColumn("_b", F.lit(0.0))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.agg(F.percentile_approx(F.col(order_col).cast("double"), probs,
                                        10 * buckets).alias("b")).first()["b"] or []
    splits = [-math.inf, *sorted(set(float(b) for b in bounds)), math.inf]
    return Bucketizer(splits=splits, inputCol="_ov", outputCol="_b", handleInvalid="keep").transform(
        df.withColumn("_ov", F.col(order_col).cast("double"))).drop("_ov")


def running_totals(df: DataFrame, order_col: str, value_cols: Sequence[str],
                   descending: bool = False, inclusive: bool = True,
                   buckets: int | None = None, strata: Sequence[str] = ()) -> DataFrame:
    """Running sums of ``value_cols`` in ``order_col`` order, one row per input row.

    Each combination of ``strata`` has sums of its own.  Within it, rows must
    have distinct ``order_col`` values (aggregate first).  Adds
    ``cum_<col>`` for each value column: the sum over all rows at or before
    this one (``inclusive``) or strictly before it.  ``buckets`` defaults to
    one range per ``ROWS_PER_RANGE`` rows.
    """
    if buckets is None:
        buckets = range_count(df.count())
    sign = -1.0 if descending else 1.0
    keyed = df.withColumn("_o", F.col(order_col).cast("double") * F.lit(sign))
    bucketed = range_buckets(keyed, "_o", buckets, ())
    totals = bucketed.groupBy(*strata, "_b").agg(*[F.sum(c).alias(f"_t_{c}") for c in value_cols])
    prior = Window.partitionBy(*strata).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*strata, "_b", *[F.coalesce(F.sum(f"_t_{c}").over(prior), F.lit(0)).alias(f"_off_{c}")
                                    for c in value_cols])
    joined = bucketed.join(offsets, [*strata, "_b"])
    frame = (Window.partitionBy(*strata, "_b").orderBy("_o")
             .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    out = joined.withColumns({
        f"cum_{c}": F.col(f"_off_{c}") + F.coalesce(F.sum(c).over(frame), F.lit(0))
        for c in value_cols
    })
    return out.drop("_o", "_b", *[f"_off_{c}" for c in value_cols])


def expand_copies(collapsed: DataFrame, copies: str, spread: str, number: str) -> DataFrame:
    """Repeat each row ``copies`` times and number the repeats from 0 in ``number``.

    Copies come back in chunks dealt out by ``spread`` and chunk, so a huge
    group of them is spread over tasks.
    """
    chunk = 100_000
    chunks = collapsed.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col(copies) - 1) / F.lit(chunk)).cast("int")))
    ).repartition(spread, "_chunk")
    return chunks.withColumn(
        number, F.explode(F.sequence(F.col("_chunk") * F.lit(chunk),
                                     F.least(F.col(copies), (F.col("_chunk") + 1) * F.lit(chunk)) - 1))).drop("_chunk")


def stratified_ranks(df: DataFrame, strata: Sequence[str], seed: int,
                     rank_col: str = "_rank", size_col: str = "_n",
                     buckets: int | None = None) -> DataFrame:
    """Give every row a 0-based rank within its stratum, in seeded-hash order.

    Identical rows get consecutive ranks.  The result depends only on the
    rows and the seed, not on partitioning or order, and only the
    ``strata x buckets`` totals table is ever gathered in one place.
    ``buckets`` defaults to one hash range per ``ROWS_PER_RANGE`` distinct rows.
    ``df`` is read once: its distinct rows are written to the checkpoint folder,
    and totals and ranks both start from there.
    """
    cols = df.columns
    checkpoint_dir(df.sparkSession)
    collapsed = (df.groupBy(*[F.col(f"`{c}`") for c in cols])
                   .agg(F.count(F.lit(1)).alias("_copies"))
                   .withColumn("_u", seeded_unit(seed, [F.col(f"`{c}`") for c in cols])).checkpoint())
    if buckets is None:
        buckets = range_count(collapsed.count())
    # Hash buckets: _u is uniform, so equal-width ranges are balanced.
    collapsed = collapsed.withColumn("_b", F.floor(F.col("_u") * F.lit(buckets)).cast("int"))
    totals = collapsed.groupBy(*strata, "_b").agg(F.sum("_copies").alias("_t"))
    prior = (Window.partitionBy(*strata).orderBy("_b")
             .rowsBetween(Window.unboundedPreceding, -1))
    whole = Window.partitionBy(*strata)
    offsets = totals.select(*strata, "_b",
                            F.coalesce(F.sum("_t").over(prior), F.lit(0)).alias("_off"),
                            F.sum("_t").over(whole).alias(size_col))
    joined = collapsed.join(offsets, [*strata, "_b"], "inner")
    within = (Window.partitionBy(*strata, "_b")
              .orderBy("_u", *[F.col(f"`{c}`") for c in cols])
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = joined.withColumn("_start", F.col("_off") + F.coalesce(F.sum("_copies").over(within),
                                                                     F.lit(0)))
    expanded = expand_copies(starts, "_copies", "_u", "_j")
    return expanded.select(*[F.col(f"`{c}`") for c in cols],
                           (F.col("_start") + F.col("_j")).cast("long").alias(rank_col),
                           F.col(size_col).cast("long").alias(size_col))

