"""Structured Streaming jobs over the payment topic.

Sources: a broker subscription (:func:`riskflow.sources.topic.read_topic`)
in production, or Parquet files with the same record columns offline.
Every job writes through a checkpoint, so a stop and restart resumes from
the committed offsets and state with nothing lost or repeated.

Each job has one checkpoint per source path: a later run over a topic that has
grown reads the new files only, and one over a topic that was rewritten starts afresh.

Windows of an append-mode aggregation are emitted once the watermark passes
them.  The windows still open after a bounded run stay in the stream's state,
and readers count them from the landed messages, so no run has to push the
watermark ahead and later messages are never late because of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.config import DEFAULT_RULES, RuleConfig
from riskflow.functions.timefns import parse_v1_event_time
from riskflow.operators.scorer import basic_rules, score_behavioural
from riskflow.operators.velocity import sliding_counts
from riskflow.session import file_list, source_workspace
from riskflow.sources.published import read_note, write_note
from riskflow.sources.tables import append_by_date, table_path
from riskflow.sources.topic import decode_transactions, read_topic_files


def run_stream(query) -> None:
    """Wait for a bounded stream to end; raise what went wrong in it."""
    query.awaitTermination()
    if query.exception():
        raise RuntimeError(str(query.exception()))


def job_dirs(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    """Output and checkpoint folder of a job over one source path.

    They stay the same while the source only gains files.  Where a file that an
    earlier run knew has changed or gone, the source is another one, and the job starts afresh in new folders.
    """
    base = source_workspace(spark, "streams", job, source)
    note, files = read_note(spark, f"{base}/source"), file_list(spark, source)
    start = note.get("start", 0)
    if any(files.get(name) != state for name, state in note.get("files", {}).items()):
        start += 1
    write_note(spark, f"{base}/source", {"start": start, "files": files})
    return f"{base}/{start}/out", f"{base}/{start}/checkpoint"


# ---------------------------------------------------------------------------

LANDED_COLUMNS = ["partition", "offset", "broker_time", "transaction_id", "user_id", "amount", "currency",
                  "country", "type", "merchant", "timestamp", "timestamp_utc"]


def land_stream(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Checkpointed Parquet append of decoded records with their broker time."""
    decoded = decode_transactions(records.withColumnRenamed("timestamp", "broker_time"),
                                  keep=("partition", "offset", "broker_time")).select(*LANDED_COLUMNS)
    writer = (decoded.writeStream.format("parquet").outputMode("append")
              .option("path", out).option("checkpointLocation", checkpoint))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def land_topic_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the topic into a Parquet folder through a checkpoint and return its content."""
    source = table_path(tables_dir, "tx_topic")
    out, checkpoint = job_dirs(spark, "landed", source)
    run_stream(land_stream(read_topic_files(spark, source, max_files_per_trigger), out, checkpoint))
    return spark.read.parquet(out).select(*LANDED_COLUMNS)


# ---------------------------------------------------------------------------

def _timed_messages(records: DataFrame, lateness: str) -> DataFrame:
    """Decoded messages with the v1 event time, watermarked before any branch."""
    decoded = decode_transactions(records, keep=("partition", "offset"))
    timed = decoded.withColumn("event_time", parse_v1_event_time(F.col("timestamp")))
    return timed.withWatermark("event_time", lateness)


def sliding_counts_stream(messages: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Messages per user per sliding window; emitted once, when the watermark passes."""
    w = F.window(F.col("event_time"), rules.sliding_window, rules.sliding_slide)
    return (messages.groupBy(F.col("user_id"), w.alias("window"))
            .agg(F.count(F.lit(1)).alias("tx_count"))
            .select("user_id", F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "tx_count"))


def _drain_velocity(spark: SparkSession, tables_dir: str, rules: RuleConfig) -> tuple[DataFrame, DataFrame]:
    """Bring the streamed messages and window counts up to date; return (messages, counts).

    Two checkpointed streams read the topic: one counts windows and writes them
    as they close, the other lands the timed messages.  A closed window ends at
    or before the latest closed end; later windows are counted from the landed
    messages that can lie in them.
    """
    source = table_path(tables_dir, "tx_topic")
    out, checkpoint = job_dirs(spark, "velocity", source)
    messages = _timed_messages(read_topic_files(spark, source), rules.stream_lateness).select(
        "partition", "offset", "transaction_id", "user_id", "event_time")
    # Counts first: whatever they have seen is then among the landed messages.
    for name, rows in (("counts", sliding_counts_stream(messages, rules)), ("messages", messages)):
        run_stream(rows.writeStream.format("parquet").outputMode("append").option("path", f"{out}/{name}")
             .option("checkpointLocation", f"{checkpoint}/{name}").trigger(availableNow=True).start())
    landed, closed = spark.read.parquet(f"{out}/messages"), spark.read.parquet(f"{out}/counts")
    last_end = closed.agg(F.max("window_end")).first()[0]
    recent, still_open = landed, F.lit(True)
    if last_end is not None:
        last = F.lit(last_end)
        recent = landed.where(F.col("event_time") >= last - F.expr(f"INTERVAL {rules.sliding_window}"))
        still_open = F.col("window_end") > last
    pending = sliding_counts(recent, "user_id", "event_time", rules.sliding_window, rules.sliding_slide, "tx_count")
    return landed, closed.unionByName(pending.where(still_open))


def sliding_velocity_stream(spark: SparkSession, tables_dir: str,
                            rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Per-user sliding five-second counts computed as a stream with 10-minute lateness."""
    _, counts = _drain_velocity(spark, tables_dir, rules)
    return counts.select("user_id", "window_start", "window_end", "tx_count")


def velocity_stream_join(spark: SparkSession, tables_dir: str,
                         rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Each streamed message joined to its user's count in every sliding window holding it.

    The join runs on read: a message's windows close in different
    micro-batches, so a join per batch could not see them all.  Messages
    without a time come back as one row without a window.
    """
    messages, counts = _drain_velocity(spark, tables_dir, rules)
    w = F.window(F.col("event_time"), rules.sliding_window, rules.sliding_slide)
    timed = messages.where(F.col("event_time").isNotNull()).select(
        "*", w.start.alias("window_start"), w.end.alias("window_end"))
    joined = timed.join(counts.where(F.col("user_id").isNotNull()), ["user_id", "window_start", "window_end"], "left")
    return joined.unionByName(messages.where(F.col("event_time").isNull()), allowMissingColumns=True).select(
        "partition", "offset", "transaction_id", "user_id", "event_time", "window_start", "window_end", "tx_count")


def join_counts_stream(messages: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Each streamed message joined to its own user's count in every sliding window that holds it, once the window closes.

    Messages wait in the state of the join until the watermark passes their windows, so the state
    holds no more than the messages of the allowed lateness.  A message without a user has no count.
    """
    w = F.window(F.col("event_time"), rules.sliding_window, rules.sliding_slide).alias("window")
    # The window carries the watermark through the join; a second column with one is not allowed beside it.
    waiting = messages.where(F.col("event_time").isNotNull()).select(
        "partition", "offset", "transaction_id", "user_id", F.unix_micros("event_time").alias("_at"), w)
    counts = messages.where(F.col("user_id").isNotNull()).groupBy("user_id", w).agg(F.count(F.lit(1)).alias("tx_count"))
    return waiting.join(counts, ["user_id", "window"], "left").select(
        "partition", "offset", "transaction_id", "user_id", F.timestamp_micros("_at").alias("event_time"),
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "tx_count")


def velocity_join_as_windows_close(spark: SparkSession, tables_dir: str, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Messages joined to their window counts as a stream; what still waits for its window to close is counted on read."""
    landed = land_topic_stream(spark, tables_dir).select(
        "partition", "offset", "transaction_id", "user_id", parse_v1_event_time(F.col("timestamp")).alias("event_time"))
    source = table_path(tables_dir, "tx_topic")
    out, checkpoint = job_dirs(spark, "velocity_join", source)
    messages = _timed_messages(read_topic_files(spark, source), rules.stream_lateness)
    run_stream(join_counts_stream(messages, rules).writeStream.format("parquet").outputMode("append").option("path", out)
               .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    joined = spark.read.parquet(out)
    w = F.window(F.col("event_time"), rules.sliding_window, rules.sliding_slide)
    expected = landed.where(F.col("event_time").isNotNull()).select("*", w.start.alias("window_start"), w.end.alias("window_end"))
    waiting = expected.join(joined.select("partition", "offset", "window_start"), ["partition", "offset", "window_start"], "left_anti")
    open_windows = waiting.select("user_id", "window_start").distinct()
    counts = (expected.join(open_windows, ["user_id", "window_start"], "left_semi").groupBy("user_id", "window_start")
              .agg(F.count(F.lit(1)).alias("tx_count")))
    rest = waiting.join(counts, ["user_id", "window_start"], "left").unionByName(
        landed.where(F.col("event_time").isNull()), allowMissingColumns=True)
    return joined.unionByName(rest.select(joined.columns))


# ---------------------------------------------------------------------------

def score_batches(records: DataFrame, out: str, checkpoint: str, rules: RuleConfig = DEFAULT_RULES,
                  trigger: dict | None = None):
    """Score each micro-batch with the five rules and add it to a date-partitioned table.

    Statistics see one micro-batch, with no state between batches.  Each
    batch overwrites its own ``batch_id`` partition, so a replayed batch
    replaces itself; errors propagate and the batch is not committed.
    """
    decoded = decode_transactions(records, keep=())

    def process(batch: DataFrame, batch_id: int) -> None:
        scored = score_behavioural(batch, rules)
        append_by_date(scored, out, batch_id)

    writer = (decoded.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    return writer.start()


def drain_topic_to_scored(spark: SparkSession, source: str, out: str, checkpoint: str,
                          rules: RuleConfig = DEFAULT_RULES, max_files_per_trigger: int | None = None) -> None:
    """Bounded run of the stream scorer over everything the topic holds now."""
    run_stream(score_batches(read_topic_files(spark, source, max_files_per_trigger), out, checkpoint, rules))


def console_monitor(scored: DataFrame, columns: list[str]):
    """Print chosen score columns, untruncated, on every trigger."""
    return (scored.select(*columns).writeStream.format("console")
            .option("truncate", "false").outputMode("append").start())



def fan_out(stream: DataFrame, sinks: list, checkpoint: str, trigger: dict | None = None):
    """Feed one stream to several batch sinks per micro-batch, computing it once.

    Each sink is a function ``(batch_df, batch_id) -> None``; the batch is
    persisted for the duration of the sinks and released afterwards.  Sinks
    should overwrite by batch id (see :func:`riskflow.sources.tables.append_by_date`)
    so a replayed batch replaces itself.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for sink in sinks:
                sink(batch, batch_id)
        finally:
            batch.unpersist()

    writer = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    return writer.start()


def stream_score_topic(spark: SparkSession, tables_dir: str, rules: RuleConfig = DEFAULT_RULES,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Score the topic as a stream, one micro-batch at a time, into a date-partitioned table.

    Statistics see only their micro-batch, so results depend on where batches
    are cut (``max_files_per_trigger`` fixes the cut at file boundaries).
    Returns the scored table with its ``event_date`` and ``batch_id`` partitions.
    """
    source = table_path(tables_dir, "tx_topic")
    out, checkpoint = job_dirs(spark, "stream_scored", source)
    drain_topic_to_scored(spark, source, out, checkpoint, rules, max_files_per_trigger)
    return spark.read.parquet(out)


def score_topic_basic_stream(spark: SparkSession, tables_dir: str,
                             rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Three-rule scoring from the streamed message-by-window grain, reduced on read.

    Each message keeps the peak count of the sliding windows that hold it;
    the windows of one message close in different micro-batches, so the
    reduction runs over the stored grain rather than inside a batch.
    """
    grain = velocity_stream_join(spark, tables_dir, rules)
    peak = grain.groupBy("partition", "offset").agg(F.max("tx_count").alias("tx_count_5s"))
    landed = land_topic_stream(spark, tables_dir).drop("broker_time")
    return basic_rules(landed.join(peak, ["partition", "offset"], "left"), rules)
