"""Parquet tables: scans with partition discovery and the three write modes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TRANSACTIONS = "raw_transactions"
SCORED_TRANSACTIONS = "scored_transactions"
FRAUD_PREDICTIONS = "fraud_predictions"
TX_TOPIC = "tx_topic"


def table_path(base_dir: str, name: str) -> str:
    """Location of a named table inside a folder of tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Parquet scan with partition discovery; filters and projections reach the scan."""
    return spark.read.parquet(path)


def read_named(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(base_dir, name))


def write_snapshot(df: DataFrame, path: str, max_records_per_file: int = 5_000_000) -> None:
    """Replace a whole table, written in parallel by every task."""
    (df.write.mode("overwrite")
       .option("maxRecordsPerFile", max_records_per_file)
       .parquet(path))


def write_version(df: DataFrame, path: str) -> str:
    """Write a new version of a table into a folder of its own under ``path`` and return that folder.

    Whoever still reads an earlier version keeps its files.
    """
    folder = f"{path.rstrip('/')}/{uuid.uuid4().hex}"
    write_snapshot(df, folder)
    return folder


def write_daily(df: DataFrame, path: str, date_col: str = "date") -> None:
    """Replace only the partitions present in ``df`` (normally one run date).

    Dynamic partition overwrite makes a same-day rerun idempotent and leaves
    every other date untouched.
    """
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(date_col)
       .parquet(path))


def append_by_date(df: DataFrame, path: str, batch_id: int,
                   date_col: str = "event_date") -> None:
    """Add one micro-batch to a table partitioned by date and batch id.

    The batch id is a partition column and the write overwrites dynamically,
    so replaying a batch after a failure replaces it instead of appending a
    second copy.
    """
    (df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(date_col, "batch_id")
       .parquet(path))
