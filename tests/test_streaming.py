"""Streaming jobs: landing survives restarts, streamed windows equal batch windows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from riskflow.operators.velocity import sliding_counts
from riskflow.plans import topic_reports as T
from riskflow.streaming import topic_streams as S


def test_land_restart_no_loss_no_repeat(spark, odd_dir, scratch_dir):
    topic = spark.read.parquet(f"{odd_dir}/tx_topic.parquet")
    source = os.path.join(scratch_dir, "source")
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    topic.where("partition < 6").write.parquet(f"{source}/a")
    stream = S.read_topic_files(spark, source + "/*")
    S.run_stream(S.land_stream(stream, out, ckpt))
    first = spark.read.parquet(out).count()
    topic.where("partition >= 6").write.parquet(f"{source}/b")
    S.run_stream(S.land_stream(S.read_topic_files(spark, source + "/*"), out, ckpt))
    S.run_stream(S.land_stream(S.read_topic_files(spark, source + "/*"), out, ckpt))
    landed = spark.read.parquet(out)
    assert 0 < first < landed.count() == topic.count()
    assert landed.select("partition", "offset").distinct().count() == topic.count()
    decoded = T.decode_topic_messages(spark, odd_dir)
    assert landed.drop("broker_time").exceptAll(decoded).count() == 0


def test_land_topic_stream_matches_decode(spark, tiny_dir):
    landed = S.land_topic_stream(spark, tiny_dir)
    again = S.land_topic_stream(spark, tiny_dir)
    decoded = T.decode_topic_messages(spark, tiny_dir)
    assert landed.count() == again.count() == decoded.count()
    assert landed.drop("broker_time").exceptAll(decoded).count() == 0


def _batch_sliding(spark, tables_dir):
    msgs = T.parse_v1_event_time_report(spark, tables_dir).join(
        T.decode_topic_messages(spark, tables_dir).select("partition", "offset", "user_id"),
        ["partition", "offset"])
    return sliding_counts(msgs, "user_id", "event_time", "5 seconds", "1 second", "tx_count")


def test_sliding_stream_equals_batch(spark, odd_dir):
    streamed = S.sliding_velocity_stream(spark, odd_dir)
    batch = _batch_sliding(spark, odd_dir)
    assert streamed.exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed).count() == 0


def test_stream_join_grain(spark, odd_dir):
    joined = S.velocity_stream_join(spark, odd_dir)
    topic_rows = spark.read.parquet(f"{odd_dir}/tx_topic.parquet").count()
    timed = T.parse_v1_event_time_report(spark, odd_dir).where(F.col("event_time").isNotNull()).count()
    assert joined.count() == 5 * timed + (topic_rows - timed)
    batch = _batch_sliding(spark, odd_dir).where(F.col("user_id").isNotNull())
    with_user = joined.where(F.col("user_id").isNotNull() & F.col("window_start").isNotNull())
    check = with_user.join(batch.withColumnRenamed("tx_count", "want"),
                           ["user_id", "window_start", "window_end"], "left")
    assert check.where(~F.col("tx_count").eqNullSafe(F.col("want"))).count() == 0


def test_stream_scorer_replay_does_not_duplicate(spark, tiny_dir, scratch_dir):
    out, ckpt = os.path.join(scratch_dir, "scored"), os.path.join(scratch_dir, "ckpt")
    source = f"{tiny_dir}/tx_topic.parquet"
    S.drain_topic_to_scored(spark, source, out, ckpt)
    S.drain_topic_to_scored(spark, source, out, ckpt)
    scored = spark.read.parquet(out)
    assert scored.count() == spark.read.parquet(source).count()
    assert "event_date" in scored.columns and "batch_id" in scored.columns


def test_fan_out_feeds_every_sink_once(spark, tiny_dir, scratch_dir):
    from riskflow.sources.tables import append_by_date

    source = f"{tiny_dir}/tx_topic.parquet"
    decoded = S.decode_transactions(S.read_topic_files(spark, source), keep=("partition", "offset"))
    scored_out, raw_out = os.path.join(scratch_dir, "scored"), os.path.join(scratch_dir, "raw")

    def scored_sink(batch, batch_id):
        append_by_date(S.score_behavioural(batch), scored_out, batch_id)

    def raw_sink(batch, batch_id):
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(raw_out)

    ckpt = os.path.join(scratch_dir, "ckpt")
    S.run_stream(S.fan_out(decoded, [scored_sink, raw_sink], ckpt))
    S.run_stream(S.fan_out(decoded, [scored_sink, raw_sink], ckpt))
    n = spark.read.parquet(source).count()
    assert spark.read.parquet(scored_out).count() == n
    assert spark.read.parquet(raw_out).count() == n


def test_stream_scorer_equals_batch_per_micro_batch(spark, odd_dir, scratch_dir):
    """With one file per micro-batch, each batch's rows equal the batch scorer on that file."""
    topic = spark.read.parquet(f"{odd_dir}/tx_topic.parquet")
    source = os.path.join(scratch_dir, "source")
    parts = [(0, 4), (4, 8), (8, 12)]
    for i, (lo, hi) in enumerate(parts):
        topic.where(f"partition >= {lo} AND partition < {hi}").coalesce(1).write.parquet(f"{source}/f{i}")
    out, ckpt = os.path.join(scratch_dir, "scored"), os.path.join(scratch_dir, "ckpt")
    S.drain_topic_to_scored(spark, source + "/*", out, ckpt, max_files_per_trigger=1)
    streamed = spark.read.parquet(out)
    batch_ids = [r[0] for r in streamed.select("batch_id").distinct().collect()]
    assert len(batch_ids) == len(parts)
    cols = [c for c in streamed.columns if c not in ("batch_id",)]
    stored = {b: streamed.where(F.col("batch_id") == b).select(*cols) for b in batch_ids}
    for lo, hi in parts:
        batch = S.decode_transactions(topic.where(f"partition >= {lo} AND partition < {hi}"), keep=())
        want = S.score_behavioural(batch).select(*cols)
        matches = [b for b, got in stored.items()
                   if got.count() == want.count() and got.exceptAll(want).count() == 0]
        assert len(matches) == 1, (lo, hi)


def test_replayed_batch_replaces_itself(spark, tiny_dir, scratch_dir):
    from riskflow.sources.tables import append_by_date

    decoded = T.decode_topic_messages(spark, tiny_dir)
    scored = S.score_behavioural(decoded)
    out = os.path.join(scratch_dir, "scored")
    append_by_date(scored, out, 0)
    append_by_date(scored, out, 1)
    append_by_date(scored, out, 0)
    assert spark.read.parquet(out).count() == 2 * decoded.count()


def test_failing_batch_is_not_committed(spark, tiny_dir, scratch_dir):
    source = f"{tiny_dir}/tx_topic.parquet"
    decoded = S.decode_transactions(S.read_topic_files(spark, source), keep=("partition", "offset"))
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")

    def failing(batch, batch_id):
        raise RuntimeError("sink unavailable")

    def working(batch, batch_id):
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    with pytest.raises(Exception):
        S.run_stream(S.fan_out(decoded, [failing], ckpt))
    S.run_stream(S.fan_out(decoded, [working], ckpt))
    assert spark.read.parquet(out).count() == spark.read.parquet(source).count()


def test_stream_score_topic_single_batch_equals_batch_scorer(spark, tiny_dir):
    streamed = S.stream_score_topic(spark, tiny_dir)
    batch = T.score_topic_transactions(spark, tiny_dir).drop("partition", "offset")
    cols = batch.columns
    assert streamed.select("batch_id").distinct().count() == 1
    assert streamed.select(*cols).exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed.select(*cols)).count() == 0


def test_basic_stream_scoring_equals_batch(spark, odd_dir):
    streamed = S.score_topic_basic_stream(spark, odd_dir)
    batch = T.score_topic_basic(spark, odd_dir)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_streams_go_on_when_the_topic_grows(spark, odd_dir, scratch_dir):
    """Messages added after a run, later ones and more of the same hours, are read once and give every window once."""
    topic = spark.read.parquet(f"{odd_dir}/tx_topic.parquet")
    source = os.path.join(scratch_dir, "tx_topic.parquet")
    middle = topic.agg(F.percentile(F.unix_micros("timestamp"), F.lit(0.5)).cast("long")).first()[0]
    early = F.unix_micros("timestamp") < middle
    topic.where(early).coalesce(1).write.parquet(source)
    first = S.land_topic_stream(spark, scratch_dir).count()
    S.sliding_velocity_stream(spark, scratch_dir)
    topic.where(~early).coalesce(1).write.mode("append").parquet(source)
    landed = S.land_topic_stream(spark, scratch_dir)
    assert 0 < first < landed.count() == topic.count()
    # One output file per run: the second run did not read the first file again.
    assert landed.select(F.input_file_name()).distinct().count() == 2
    streamed, batch = S.sliding_velocity_stream(spark, scratch_dir), _batch_sliding(spark, scratch_dir)
    keys = ["user_id", "window_start"]
    assert streamed.count() == streamed.select(*keys).distinct().count()
    late = batch.exceptAll(streamed).count()
    assert late <= batch.count() // 100 and streamed.count() >= batch.count() - late


def test_streamed_join_equals_the_join_on_read(spark, odd_dir, scratch_dir):
    """Over two runs with a restart between them; the first run leaves its last windows open."""
    topic, source = spark.read.parquet(f"{odd_dir}/tx_topic.parquet"), f"{scratch_dir}/tx_topic.parquet"
    early = F.dayofmonth("timestamp") <= 14
    topic.where(early).coalesce(1).write.parquet(source)
    first = S.velocity_join_as_windows_close(spark, scratch_dir)
    once = S.velocity_stream_join(spark, scratch_dir)
    assert first.count() == once.count() and first.exceptAll(once.select(first.columns)).count() == 0
    topic.where(~early).coalesce(1).write.mode("append").parquet(source)
    joined = S.velocity_join_as_windows_close(spark, scratch_dir)
    assert joined.count() == joined.select("partition", "offset", "window_start").distinct().count()
    want = S.velocity_stream_join(spark, odd_dir).select(joined.columns)
    differ = joined.exceptAll(want).count()
    # Messages later than the allowed ten minutes miss the streamed counts of their windows.
    assert joined.count() == want.count() and differ <= want.count() // 100
