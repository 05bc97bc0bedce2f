"""Data-quality operators: completeness, NULL profiles, duplicates and coverage."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskflow.functions.rules import usd_rate

_NUMERIC = (T.DoubleType, T.FloatType)


def drop_incomplete(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Keep rows whose required columns are all non-NULL; NaN counts as missing."""
    cond = F.lit(True)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    for name in required:
        c = F.col(name)
        present = c.isNotNull()
        if isinstance(types.get(name), _NUMERIC):
            present = present & ~F.isnan(c)
        cond = cond & present
    return df.where(cond)


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL (and NaN for floating columns) by a default, column by column."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    out = {}
    for name, value in defaults.items():
        c = F.col(name)
        if isinstance(types.get(name), _NUMERIC):
            out[name] = F.when(c.isNull() | F.isnan(c), F.lit(value)).otherwise(c)
        else:
            out[name] = F.coalesce(c, F.lit(value))
    return df.withColumns(out)


def validate_input(df: DataFrame, required: Iterable[str], check_empty: bool = True) -> None:
    """Raise ``ValueError`` naming missing required columns, or on an empty table."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"input is missing required columns: {', '.join(missing)}")
    if check_empty and df.isEmpty():
        raise ValueError("input table is empty")


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column in table order: type, position, NULL count, row count.

    All counts come from a single aggregate over the table; NaN is not NULL.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_n{i}") for i, f in enumerate(fields)]
    totals = df.agg(*aggs)
    entries = [
        F.struct(F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.lit(i + 1).alias("position"),
                 F.col(f"_n{i}").alias("null_count"))
        for i, f in enumerate(fields)
    ]
    exploded = totals.select(F.col("_rows").alias("row_count"),
                             F.inline(F.array(*entries)))
    return exploded.select(
        "column_name", "data_type", F.col("position").cast("int").alias("position"),
        F.col("null_count").cast("long").alias("null_count"),
        F.col("row_count").cast("long").alias("row_count"),
        (F.col("null_count") > 0).alias("has_nulls"),
    )


def _comparable(field: T.StructField) -> Column:
    """The column's value as text that is equal exactly where the values are."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        # Adding zero turns -0.0 into 0.0.
        return (value + F.lit(0.0)).cast("string")
    if isinstance(field.dataType, T.BinaryType):
        return F.hex(value)
    if isinstance(field.dataType, T.TimestampType):
        return F.unix_micros(value).cast("string")
    return value.cast("string")


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: rows, NULLs, different values and the rows holding the most frequent one.

    Values are counted per column before anything is shuffled, so a value that
    fills most of a column costs one row per task.
    """
    fields = df.schema.fields
    cells = df.select(F.posexplode(F.array(*(_comparable(f) for f in fields))).alias("_at", "_value"))
    counted = cells.groupBy("_at", "_value").agg(F.count(F.lit(1)).alias("_n"))
    known = F.when(F.col("_value").isNotNull(), F.col("_n"))
    stats = counted.groupBy("_at").agg(F.sum("_n").alias("rows"), F.sum(F.when(F.col("_value").isNull(), F.col("_n"))).alias("nulls"),
                                       F.count("_value").alias("distinct_values"), F.max(known).alias("top_rows"))
    names = df.sparkSession.createDataFrame([(i, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)],
                                            "position int, column_name string, data_type string")
    return names.join(stats, F.col("position") == F.col("_at"), "left").select(
        (F.col("position") + 1).alias("position"), "column_name", "data_type",
        *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("rows", "nulls", "distinct_values", "top_rows")))


def duplicate_report(df: DataFrame, key: str = "transaction_id", amount: str = "amount") -> DataFrame:
    """Keys landed more than once: rows, distinct full rows and distinct amounts.

    Full rows compare NULL equal to NULL and NaN equal to NaN.  The work is two
    aggregations: identical rows collapse first, then one row per key.
    """
    cols = df.columns
    per_row = df.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.count(F.lit(1)).alias("_copies"))
    return (per_row.groupBy(key)
            .agg(F.sum("_copies").alias("rows"),
                 F.count(F.lit(1)).alias("distinct_rows"),
                 F.count_distinct(F.col(amount)).alias("distinct_amounts"))
            .where(F.col("rows") > 1)
            .select(key, F.col("rows").cast("long").alias("rows"),
                    F.col("distinct_rows").cast("long").alias("distinct_rows"),
                    (F.col("distinct_rows") > 1).alias("conflicting"),
                    F.col("distinct_amounts").cast("long").alias("distinct_amounts")))


def currency_coverage(df: DataFrame, rates: Mapping[str, float],
                      currency: str = "currency", amount: str = "amount") -> DataFrame:
    """Per exact currency text: rows, whether a rate is known, and the USD total."""
    rate = usd_rate(F.col(currency), rates)
    converted = F.col(amount) * F.coalesce(rate, F.lit(1.0))
    return (df.groupBy(currency)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col(amount).isNull()).alias("null_amounts"),
                 F.sum(converted).alias("usd_total"))
            .select(currency, F.col("rows").cast("long").alias("rows"),
                    usd_rate(F.col(currency), rates).isNotNull().alias("known_rate"),
                    usd_rate(F.col(currency), rates).alias("rate"),
                    F.col("null_amounts").cast("long").alias("null_amounts"),
                    "usd_total"))
