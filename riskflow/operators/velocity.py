"""Velocity: per-user transaction counts in tumbling and sliding time windows.

Counts are aggregated first (partial aggregation runs map-side, so a user
with a third of all rows still combines locally) and then joined back on
``(user, window start)``.  The window start is part of the join key, so a
hot user is spread over as many join keys as they have active windows; the
adaptive skew-join split covers what remains.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.functions.rules import is_rapid
from riskflow.operators.ranking import range_count

#: Joined rows of one key that one task should make.
PIECE_ROWS = 1 << 22
#: Rows whose sliding windows one task should hold.
WINDOW_ROWS = 1 << 17


def _interval_micros(duration: str) -> int:
    """Microseconds of a simple duration such as ``"5 seconds"`` or ``"1 day"``."""
    amount, unit = duration.strip().split()
    unit = unit.lower().rstrip("s")
    scale = {
        "microsecond": 1,
        "millisecond": 1_000,
        "second": 1_000_000,
        "minute": 60_000_000,
        "hour": 3_600_000_000,
        "day": 86_400_000_000,
        "week": 7 * 86_400_000_000,
    }[unit]
    return int(float(amount) * scale)


def window_start(ts: Column | str, size: str) -> Column:
    """Start of the epoch-aligned half-open tumbling window holding ``ts``."""
    t = F.col(ts) if isinstance(ts, str) else ts
    micros = F.lit(_interval_micros(size)).cast("long")
    us = F.unix_micros(t)
    # Integer arithmetic: pmod is non-negative, so this floors before the epoch too.
    return F.timestamp_micros(us - F.pmod(us, micros))


def tumbling_counts(df: DataFrame, key: str, ts: str, size: str,
                    count_col: str = "tx_count") -> DataFrame:
    """Rows per key per epoch-aligned ``[start, end)`` window; NULL times drop out.

    A NULL key is a group of its own.  Grouping on the computed window start
    (the same expression :func:`attach_velocity` joins on) lets that join
    reuse this aggregate's partitioning instead of shuffling the counts again.
    """
    step = F.lit(_interval_micros(size)).cast("long")
    counts = (df.where(F.col(ts).isNotNull())
                .groupBy(F.col(key), window_start(F.col(ts), size).alias("window_start"))
                .agg(F.count(F.lit(1)).alias(count_col)))
    return counts.select(key, "window_start",
                         F.timestamp_micros(F.unix_micros("window_start") + step).alias("window_end"),
                         count_col)


def _counts_per_step(df: DataFrame, key: str, ts: str, size: str, slide: str) -> DataFrame:
    """Rows per key and step; a window starts and ends at whole steps, so it holds all of a step or nothing."""
    step = math.gcd(_interval_micros(size), _interval_micros(slide))
    us = F.unix_micros(F.col(ts))
    return (df.where(F.col(ts).isNotNull())
            .groupBy(F.col(key), F.timestamp_micros(us - F.pmod(us, F.lit(step).cast("long"))).alias("_step"))
            .agg(F.count(F.lit(1)).alias("_rows")))


def sliding_counts(df: DataFrame, key: str, ts: str, size: str = "5 seconds",
                   slide: str = "1 second", count_col: str = "tx_count") -> DataFrame:
    """Rows per key per overlapping window; each row counts in ``size / slide`` windows.

    Rows are counted per step first, so only those counts are copied into the
    windows that hold them.  The copies are dealt to as many tasks as the rows
    call for before they are summed, so a task holds no more windows in a large table.
    """
    w = F.window(F.col("_step"), size, slide)
    copies = _counts_per_step(df, key, ts, size, slide).select(
        key, w.start.alias("window_start"), w.end.alias("window_end"), "_rows")
    return (copies.repartition(range_count(df.count(), WINDOW_ROWS), key, "window_start")
              .groupBy(key, "window_start", "window_end").agg(F.sum("_rows").alias(count_col)))


def attach_peak(df: DataFrame, key: str, ts: str, size: str, slide: str, count_col: str) -> DataFrame:
    """Put the highest count among the sliding windows that hold a row on the row; NULL without key or time.

    All rows of a key in one step lie in the same windows, so the peak is
    taken once per key and step and the rows are joined to it once.
    """
    counts = sliding_counts(df.select(key, ts), key, ts, size, slide, count_col)
    step = math.gcd(_interval_micros(size), _interval_micros(slide))
    steps = F.sequence(F.unix_micros("window_start"), F.unix_micros("window_end") - F.lit(step), F.lit(step).cast("long"))
    peaks = (counts.where(F.col(key).isNotNull()).select(F.col(key).alias("_k"), F.explode(steps).alias("_s"), count_col)
                   .groupBy("_k", "_s").agg(F.max(count_col).alias(count_col)))
    us = F.unix_micros(F.col(ts))
    own = us - F.pmod(us, F.lit(step).cast("long"))
    return df.join(peaks, (F.col(key) == F.col("_k")) & (own == F.col("_s")), "left").drop("_k", "_s")


def with_rapid_flag(counts: DataFrame, count_col: str, limit: int,
                    out: str = "is_rapid_tx") -> DataFrame:
    return counts.withColumn(out, is_rapid(F.col(count_col), limit))


def attach_velocity(df: DataFrame, key: str, ts: str, size: str,
                    count_col: str = "tx_count_5s", closed: str = "left",
                    counts: DataFrame | None = None) -> DataFrame:
    """Put the count of each row's own window back on the row.

    ``closed="left"`` (default) matches the half-open window that holds the
    row: exactly one match, and a NULL count for a NULL key or time.
    ``closed="both"`` treats the window end as inclusive too, so a row exactly
    on a boundary also matches the user's previous window when that window
    exists, giving two output rows.  ``counts`` defaults to the tumbling
    counts of ``df`` itself.
    """
    if counts is None:
        counts = tumbling_counts(df, key, ts, size, count_col)
    counts = counts.select(F.col(key).alias("_k"), F.col("window_start").alias("_cws"),
                           "window_start", "window_end", count_col)
    step = _interval_micros(size)
    start = window_start(F.col(ts), size)
    if closed == "left":
        probe = df.withColumn("_ws", start)
        joined = probe.join(counts, (F.col(key) == F.col("_k")) & (F.col("_ws") == F.col("_cws")), "left")
        return joined.drop("_k", "_ws", "_cws")
    if closed != "both":
        raise ValueError(f"closed must be 'left' or 'both', got {closed!r}")
    # Candidate windows: the row's own, plus the previous one when the row sits
    # exactly on its start (the previous window's inclusive end).
    previous = F.timestamp_micros((F.unix_micros(start) - F.lit(step)).cast("long"))
    candidates = F.when(F.col(ts) == start,
                        F.array(F.struct(start.alias("s"), F.lit(True).alias("own")),
                                F.struct(previous.alias("s"), F.lit(False).alias("own"))))\
                  .otherwise(F.array(F.struct(start.alias("s"), F.lit(True).alias("own"))))
    probe = (df.withColumn("_cand", F.explode(candidates))
               .withColumn("_ws", F.col("_cand.s"))
               .withColumn("_own", F.col("_cand.own"))
               .drop("_cand"))
    joined = probe.join(counts, (F.col(key) == F.col("_k")) & (F.col("_ws") == F.col("_cws")), "left")
    # The own window always exists for a row with key and time, so only the
    # extra candidate can miss; drop it when it does.
    kept = joined.where(F.col("_own") | F.col("_k").isNotNull())
    return kept.drop("_k", "_ws", "_cws", "_own")


def attach_user_windows(df: DataFrame, counts: DataFrame, key: str = "user_id") -> DataFrame:
    """Join window counts on the key alone, with no time condition.

    Every row comes back once per active window of its key: a key with W
    windows multiplies each of its rows W times.  This is the fan-out grain a
    time-free join gives; :func:`attach_velocity` is the per-row alternative.

    A key with many joined rows is dealt into pieces of about
    ``PIECE_ROWS`` of them, each with a part of the key's rows and all of its
    windows, so that no task has to make all rows of one key.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    made = F.col("_rows") * F.col("_windows")
    rows = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_rows"))
    windows = counts.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_windows"))
    large = F.broadcast(rows.join(windows, "_k").where(made > PIECE_ROWS).select("_k", F.ceil(made / PIECE_ROWS).alias("_pieces")))
    pieces = F.coalesce("_pieces", F.lit(1))
    left = (df.withColumn("_row", F.monotonically_increasing_id()).join(large, F.col(key) == F.col("_k"), "left")
              .withColumn("_piece", F.col("_row") % pieces).drop("_k", "_row", "_pieces"))
    right = (counts.join(large, F.col(key) == F.col("_k"), "left")
                   .withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)))
                   .drop("_k", "_pieces").withColumnRenamed(key, "_k"))
    # The join multiplies rows, so its work follows the pieces, not the bytes that it reads.
    return (left.repartition(tasks, key, "_piece")
                .join(right, (F.col(key) == F.col("_k")) & (F.col("_piece") == F.col("_part")), "inner")
                .drop("_k", "_piece", "_part"))


def attach_active_windows(df: DataFrame, counts: DataFrame, key: str = "user_id") -> DataFrame:
    """Put the number of the key's windows and the count of its fullest one on each row: one row per input row."""
    windows = counts.groupBy(F.col(key).alias("_k")).agg(
        F.count(F.lit(1)).alias("active_windows"), F.max("user_tx_count").alias("peak_tx_count"))
    return df.join(windows, F.col(key) == F.col("_k"), "inner").drop("_k")
