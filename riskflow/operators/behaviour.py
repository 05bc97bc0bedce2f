"""Per-user spending statistics and user-merchant familiarity.

Both aggregate first and join back, so partial aggregation shrinks even a
user who holds a third of all rows before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.functions.rules import is_new_merchant


def user_amount_stats(df: DataFrame, amount: str = "amount", key: str = "user_id") -> DataFrame:
    """Rows, non-NULL amounts, mean and sample standard deviation per user.

    The standard deviation is NULL below two values; a NaN amount makes both
    statistics NaN.  A NULL user is one group.
    """
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("tx_rows"),
        F.count(F.col(amount)).alias("amount_rows"),
        F.avg(F.col(amount)).alias("avg_amount_user"),
        F.stddev_samp(F.col(amount)).alias("std_amount_user"),
    )


def merchant_counts(df: DataFrame, key: str = "user_id", merchant: str = "merchant") -> DataFrame:
    """Rows per exact (user, merchant) pair; NULLs are values of their own."""
    counts = df.groupBy(key, merchant).agg(F.count(F.lit(1)).alias("merchant_count_user"))
    known = F.col(key).isNotNull() & F.col(merchant).isNotNull()
    return counts.withColumn(
        "is_new_merchant",
        F.when(known, is_new_merchant(F.col("merchant_count_user"))).otherwise(F.lit(0)))
