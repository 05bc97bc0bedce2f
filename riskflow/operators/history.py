"""What was known about a user just before each of their payments.

A user's payments are cut into hours.  Totals of the hours before, one row an
hour, are added to what happened earlier within the hour, so a user who makes
a third of all payments is spread over as many tasks as there are hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SECOND = 1_000_000
HOUR = 3600 * SECOND


def attach_history(payments: DataFrame, recent: int = 5) -> DataFrame:
    """Add counts, amounts and the last time of the same user's strictly earlier payments.

    ``payments`` has ``user_id``, ``amount``, ``merchant`` and
    ``timestamp_utc``, of which only ``merchant`` may be NULL; it is read
    several times.  Payments at the same instant do not see each other.
    ``recent`` is the reach in seconds of ``prior_count_<recent>s``.
    """
    columns, reach = payments.columns, recent * SECOND
    timed = payments.withColumn("_at", F.unix_micros("timestamp_utc")).withColumn("_hour", F.floor(F.col("_at") / F.lit(HOUR)))
    # Amounts are summed as differences from the user's first one: equal amounts deviate by exactly 0, and later payments change nothing.
    # It is looked up by user and hour, since a join by user would bring all payments of a user into one task.
    first = timed.groupBy("user_id", "_hour").agg(F.min(F.struct("timestamp_utc", "amount")).alias("_start")).select(
        "user_id", "_hour", F.min("_start").over(Window.partitionBy("user_id"))["amount"].alias("_first"))
    rows = timed.join(first, ["user_id", "_hour"]).withColumn("_off", F.col("amount") - F.col("_first"))

    before = Window.partitionBy("user_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("user_id", "_hour").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_off").alias("off"), F.sum(F.col("_off") * F.col("_off")).alias("squares"), F.max("_at").alias("last"))
    hours = hours.select("user_id", "_hour", *(F.sum(c).over(before).alias(f"_{c}_before") for c in ("n", "off", "squares")),
                         F.max("last").over(before).alias("_last_before"))
    at_merchant = Window.partitionBy("user_id", "merchant").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    visits = (rows.where(F.col("merchant").isNotNull()).groupBy("user_id", "_hour", "merchant").agg(F.count(F.lit(1)).alias("n"))
              .select("user_id", "_hour", "merchant", F.sum("n").over(at_merchant).alias("_visits_before")))

    # Payments at the end of an hour also show up in the next one, for its recent counts only.
    late = F.col("_at") >= (F.col("_hour") + 1) * HOUR - reach
    shown = rows.withColumn("_later", F.explode(F.when(late, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
    shown = shown.withColumn("_hour", F.col("_hour") + F.col("_later"))
    own = F.col("_later") == 0
    in_hour = Window.partitionBy("user_id", "_hour").orderBy("_at")
    earlier = in_hour.rangeBetween(Window.unboundedPreceding, -1)
    same_merchant = Window.partitionBy("user_id", "_hour", "merchant").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    within = shown.withColumns({
        "_n": F.count_if(own).over(earlier),
        "_sum": F.sum(F.when(own, F.col("_off"))).over(earlier),
        "_squares": F.sum(F.when(own, F.col("_off") * F.col("_off"))).over(earlier),
        "_last": F.max("_at").over(earlier),
        # The difference of two running counts costs the same however many payments are recent.
        "_recent": F.count(F.lit(1)).over(earlier) - F.count(F.lit(1)).over(in_hour.rangeBetween(Window.unboundedPreceding, -reach - 1)),
        "_visits": F.count_if(own).over(same_merchant),
    }).where(own)

    whole = within.join(hours, ["user_id", "_hour"], "left").join(visits, ["user_id", "_hour", "merchant"], "left")
    both = lambda a, b: F.coalesce(F.col(a), F.lit(0)) + F.coalesce(F.col(b), F.lit(0))
    n, off, squares = both("_n", "_n_before"), both("_sum", "_off_before"), both("_squares", "_squares_before")
    return whole.select(
        *columns, n.cast("long").alias("prior_count"), F.col("_recent").alias(f"prior_count_{recent}s"),
        ((F.col("_at") - F.greatest("_last", "_last_before")) / F.lit(SECOND)).alias("seconds_since_last"),
        F.when(n > 0, F.col("_first") + off / n).alias("prior_avg_amount"),
        F.when(n > 1, F.sqrt(F.greatest(squares - off * off / n, F.lit(0.0)) / (n - 1))).alias("prior_std_amount"),
        F.when(F.col("merchant").isNotNull(), both("_visits", "_visits_before").cast("long")).alias("prior_merchant_count"))
