"""The payment topic day by day: landed once in spite of retries, scored and watched in daily batches.

``land_once`` keeps the first of all messages with the same bytes, however far apart
they arrive.  A run reads only what is new in the topic, compares it with the digests of the
messages landed before, and rewrites only the days whose rows change.

``score_days`` cuts the stream into one batch for each UTC date of the broker's time and judges
every batch by its own rows.  Scores and the monitor's counts are both written for a whole day at a
time, so a batch that comes again, or messages that arrive late for a day, replace that day in both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskflow.config import DEFAULT_RULES, RuleConfig
from riskflow.operators.evaluate import safe_ratio
from riskflow.operators.scorer import score_behavioural
from riskflow.schemas import MESSAGE_FIELDS
from riskflow.sources.published import read_parts, replace_parts
from riskflow.sources.tables import table_path, write_daily
from riskflow.sources.topic import decode_transactions, decoded_struct, read_topic_files
from riskflow.streaming.topic_streams import job_dirs, run_stream

LANDED_ONCE = ["run_date", "topic", "partition", "offset", "broker_time", *MESSAGE_FIELDS]
FLAGS = ["is_high_value", "is_foreign_tx", "is_rapid_tx", "is_new_merchant", "is_amount_anomaly"]
DAILY_SCORES = ["batch_date", "topic", "partition", "offset", "transaction_id", "user_id", "amount", "currency", "country", "type", "merchant",
                "timestamp_utc", "event_date", *FLAGS, "risk_score", "is_fraudulent"]


# ---------------------------------------------------------------------------
# Landing each message once.

def land_messages(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Add the new messages of one batch of topic records to ``folder``, and what is no JSON object to its quarantine.

    Of several records with equal topic and value, the one with the earliest broker time stays, then the
    lowest partition and offset.  Doing a batch again changes nothing.
    """
    spark = batch.sparkSession
    keep = ("topic", "partition", "offset", "broker_time", "message", "whole", "value")
    known = batch.withColumnRenamed("timestamp", "broker_time").withColumns(
        {"message": F.sha2("value", 256), "whole": decoded_struct("value").isNotNull()})
    rows = decode_transactions(known, keep=keep).persist()
    try:
        (rows.where(~F.col("whole")).select("topic", "partition", "offset", "broker_time", "value", F.lit(batch_id).alias("batch_id"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{folder}/quarantine"))
        order = F.struct("broker_time", "partition", "offset")
        new = (rows.where("whole").drop("whole", "value").withColumns({"run_date": F.to_date("broker_time"), "_order": order})
               .groupBy("topic", "message").agg(F.min_by(F.struct("*"), "_order").alias("first")).select("first.*"))
        stored = read_parts(spark, f"{folder}/messages", "run_date")
        if stored is None:
            gained = new.withColumn("_old_date", F.lit(None).cast("date"))
        else:
            before = stored.select("topic", "message", F.col("run_date").alias("_old_date"), order.alias("_old_order"))
            gained = (new.join(before.join(new, ["topic", "message"], "left_semi"), ["topic", "message"], "left")
                      .where("_old_order IS NULL OR _order < _old_order").drop("_old_order"))
        gained = gained.drop("_order").persist()
        changed = {day for r in gained.select("run_date", "_old_date").distinct().collect() for day in r if day}
        if changed:
            content = gained.drop("_old_date")
            if stored is not None:
                others = stored.where(F.col("run_date").isin(sorted(changed))).join(gained, ["topic", "message"], "left_anti")
                content = content.unionByName(others)
            replace_parts(content, f"{folder}/messages", "run_date", changed)
        gained.unpersist()
    finally:
        rows.unpersist()


def land_once(records: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None):
    """Start a stream that lands each message of ``records`` once; a later run goes on where this one stops."""
    return (records.writeStream.foreachBatch(lambda batch, batch_id: land_messages(batch, batch_id, folder))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def land_new_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One run over what the topic has gained since the last one; returns everything landed so far."""
    source = table_path(tables_dir, "tx_topic")
    out, checkpoint = job_dirs(spark, "landed_once", source)
    run_stream(land_once(read_topic_files(spark, source), out, checkpoint))
    landed = read_parts(spark, f"{out}/messages", "run_date")
    if landed is None:
        raise ValueError(f"no message has landed from {source}: it holds no complete JSON object")
    return landed.select(LANDED_ONCE)


# ---------------------------------------------------------------------------
# Daily scoring with a monitor.

def watch(scored: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """One row for each batch date: messages, labelled and fraudulent ones, their ratio and value, and whether to alert."""
    fraud = F.col("is_fraudulent") == 1
    counts = scored.groupBy("batch_date").agg(
        F.count("*").alias("messages"), F.count("is_fraudulent").alias("labelled"), F.count_if(fraud).alias("fraudulent"),
        F.coalesce(F.sum(F.when(fraud, F.col("amount_usd"))), F.lit(0.0)).alias("fraud_usd"))
    ratio = safe_ratio(F.col("fraudulent"), F.col("labelled"))
    return counts.select("batch_date", "messages", "labelled", "fraudulent", ratio.alias("fraud_ratio"),
                         (ratio > rules.alert_ratio).alias("alert"), "fraud_usd")


def score_new_days(batch: DataFrame, batch_id: int, folder: str, rules: RuleConfig = DEFAULT_RULES) -> None:
    """Score every day that a batch of topic records belongs to, earliest first, into the scored table and the monitor."""
    spark = batch.sparkSession
    dated = batch.withColumns({"batch_date": F.to_date("timestamp"), "batch_id": F.lit(batch_id)})
    (dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_date", "batch_id")
     .parquet(f"{folder}/records"))
    records = spark.read.schema(dated.schema).parquet(f"{folder}/records")
    days = sorted(r[0] for r in records.where(F.col("batch_id") == batch_id).select("batch_date").distinct().collect())
    for day in days:
        rows = decode_transactions(records.where(F.col("batch_date") == F.lit(day)), keep=("batch_date", "topic", "partition", "offset")).persist()
        try:
            # Broadcasts would send the statistics of every day through the driver.
            scored = score_behavioural(rows, rules, join="merge")
            (scored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date", "batch_date")
             .parquet(f"{folder}/scored"))
        finally:
            rows.unpersist()
        # The monitor counts what was written, so that both tables always agree.
        written = spark.read.schema(scored.schema).option("basePath", f"{folder}/scored").parquet(f"{folder}/scored/event_date=*/batch_date={day}")
        write_daily(watch(written, rules).coalesce(1), f"{folder}/monitor", "batch_date")


def score_days(records: DataFrame, folder: str, checkpoint: str, rules: RuleConfig = DEFAULT_RULES, trigger: dict | None = None):
    """Start a stream that scores ``records`` in daily batches into the tables ``scored`` and ``monitor`` of ``folder``."""
    return (records.writeStream.foreachBatch(lambda batch, batch_id: score_new_days(batch, batch_id, folder, rules))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def score_topic_days(spark: SparkSession, tables_dir: str, rules: RuleConfig = DEFAULT_RULES) -> str:
    """Score what the topic has gained since the last run; returns the folder with the tables ``scored`` and ``monitor``."""
    source = table_path(tables_dir, "tx_topic")
    out, checkpoint = job_dirs(spark, "daily_scores", source)
    run_stream(score_days(read_topic_files(spark, source), out, checkpoint, rules))
    return out


def stream_score_topic_by_batch(spark: SparkSession, tables_dir: str, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Every topic message with its five rule flags, judged among the messages of its own day."""
    out = score_topic_days(spark, tables_dir, rules)
    return spark.read.parquet(f"{out}/scored").select(DAILY_SCORES)


def stream_fraud_monitor(spark: SparkSession, tables_dir: str, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """The monitor beside the daily scores: messages, fraud and its value for each day, and fraud up to that day."""
    out = score_topic_days(spark, tables_dir, rules)
    so_far = Window.orderBy("batch_date").rowsBetween(Window.unboundedPreceding, 0)  # one row a day
    return spark.read.parquet(f"{out}/monitor").select(
        "batch_date", "messages", "labelled", "fraudulent", "fraud_ratio", "alert", "fraud_usd",
        F.sum("fraudulent").over(so_far).alias("fraudulent_to_date"))
