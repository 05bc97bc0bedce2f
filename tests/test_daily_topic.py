"""The topic by days: each message landed once, daily scores and monitor, replays and stops."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from riskflow.sources import published
from riskflow.sources.topic import read_topic_files
from riskflow.streaming import daily_topic as D
from riskflow.streaming import daily_topic_sql as Q
from riskflow.streaming.topic_streams import land_topic_stream, run_stream
from tests.oracle import assert_same


def days_of(topic):
    """A folder's worth of days of the topic, split unevenly so that instalments cut through days and come out of order."""
    day = F.dayofmonth("timestamp")
    return [topic.where(day <= 9), topic.where((day > 15) & (F.hour("timestamp") < 12)), topic.where((day > 9) & (day <= 15)),
            topic.where((day > 15) & (F.hour("timestamp") >= 12))]


def test_each_message_lands_once(spark, odd_dir, scratch_dir):
    """Over instalments whose later ones hold earlier copies of messages already landed; a repeated run adds nothing."""
    source = os.path.join(scratch_dir, "tx_topic.parquet")
    for instalment in days_of(spark.read.parquet(f"{odd_dir}/tx_topic.parquet")):
        instalment.write.mode("append").parquet(source)
        D.land_new_messages(spark, scratch_dir)
    assert_same(D.land_new_messages(spark, scratch_dir), Q.LANDED_ONCE_SQL, odd_dir)


def test_a_run_reads_only_what_is_new(spark, odd_dir, scratch_dir, monkeypatch):
    """Every append renews the source's ``_SUCCESS`` mark; that alone does not make it another source."""
    sizes, land = [], D.land_messages
    monkeypatch.setattr(D, "land_messages", lambda batch, *rest: sizes.append(batch.count()) or land(batch, *rest))
    parts = days_of(spark.read.parquet(f"{odd_dir}/tx_topic.parquet"))[:2]
    for instalment in parts:
        instalment.write.mode("append").parquet(f"{scratch_dir}/tx_topic.parquet")
        D.land_new_messages(spark, scratch_dir)
    assert sizes == [instalment.count() for instalment in parts]


def test_a_batch_may_land_again(spark, odd_dir, scratch_dir):
    """Also after a stop between the quarantine and the messages, and with the later copy of a message first."""
    topic = spark.read.parquet(f"{odd_dir}/tx_topic.parquet")
    half = F.unix_micros("timestamp") < topic.agg(F.percentile(F.unix_micros("timestamp"), F.lit(0.5)).cast("long")).first()[0]
    for batch_id, batch in ((0, topic.where(~half)), (1, topic.where(half)), (1, topic.where(half)), (0, topic.where(~half))):
        D.land_messages(batch, batch_id, scratch_dir)
    assert_same(published.read_parts(spark, f"{scratch_dir}/messages", "run_date").select(D.LANDED_ONCE), Q.LANDED_ONCE_SQL, odd_dir)
    quarantine = spark.read.parquet(f"{scratch_dir}/quarantine")
    whole = topic.where(D.decoded_struct("value").isNotNull()).count()
    assert quarantine.count() == topic.count() - whole > 0


def test_daily_scores_and_monitor(spark, odd_dir, scratch_dir, monkeypatch):
    """A stop between the scored table and the monitor, then a restart; then more messages of the same days."""
    topic = spark.read.parquet(f"{odd_dir}/tx_topic.parquet").where(F.dayofmonth("timestamp") <= 4)
    source, out = f"{scratch_dir}/tx_topic.parquet", f"{scratch_dir}/out"
    topic.where("partition < 6").write.parquet(source)
    stream = lambda: D.score_days(read_topic_files(spark, source), out, f"{scratch_dir}/checkpoint")
    watch = D.watch

    def stopped(*args):
        raise RuntimeError("stopped between the two writes")

    monkeypatch.setattr(D, "watch", stopped)
    with pytest.raises(Exception, match="stopped between"):
        run_stream(stream())
    monkeypatch.setattr(D, "watch", watch)
    run_stream(stream())
    topic.where("partition >= 6").write.mode("append").parquet(source)
    run_stream(stream())
    scores = spark.read.parquet(f"{out}/scored").select(D.DAILY_SCORES)
    assert_same(scores, Q.DAILY_SCORES_SQL, scratch_dir)
    monitor = spark.read.parquet(f"{out}/monitor").select("batch_date", "messages", "labelled", "fraudulent", "fraud_ratio", "alert", "fraud_usd")
    assert_same(monitor, f"SELECT * EXCLUDE fraudulent_to_date FROM ({Q.FRAUD_MONITOR_SQL})", scratch_dir)


def test_daily_statistics_stay_off_the_driver(spark, odd_dir, scratch_dir, monkeypatch):
    """However many days there are, none of them broadcasts its statistics."""
    days, score = [], D.score_behavioural
    monkeypatch.setattr(D, "score_behavioural", lambda *args, **options: days.append(score(*args, **options)) or days[-1])
    D.score_new_days(spark.read.parquet(f"{odd_dir}/tx_topic.parquet").where(F.dayofmonth("timestamp") <= 2), 0, scratch_dir)
    assert len(days) == 2
    for day in days:
        day.collect()
        assert "Broadcast" not in day._jdf.queryExecution().executedPlan().toString()


def test_a_rewritten_topic_is_read_afresh(spark, odd_dir, scratch_dir):
    topic, source = spark.read.parquet(f"{odd_dir}/tx_topic.parquet"), f"{scratch_dir}/tx_topic.parquet"
    topic.where("partition < 6").write.parquet(source)
    assert land_topic_stream(spark, scratch_dir).count() == topic.where("partition < 6").count()
    topic.where("partition >= 6").write.mode("overwrite").parquet(source)
    assert land_topic_stream(spark, scratch_dir).select("partition").distinct().where("partition < 6").count() == 0
    assert land_topic_stream(spark, scratch_dir).count() == topic.where("partition >= 6").count()


def test_tables_are_replaced_in_one_step(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    first = published.replace_table(spark.range(5), path)
    second = published.replace_table(spark.range(7), path)
    assert (first.count(), second.count(), published.read_table_now(spark, path).count()) == (5, 7, 7)
    failing = spark.range(3).select(F.raise_error(F.lit("no more")).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="no more"):
        published.replace_table(failing, path)
    assert published.read_table_now(spark, path).count() == 7
    assert published.replace_table(spark.range(0), path).count() == 0


def test_parts_are_replaced_and_removed(spark, scratch_dir):
    path, rows = f"{scratch_dir}/parts", lambda *r: spark.createDataFrame(list(r), "day string, n int")
    now = lambda: sorted(tuple(r) for r in published.read_parts(spark, path, "day").select("day", "n").collect())
    assert published.read_parts(spark, path, "day") is None
    published.replace_parts(rows(("a", 1), ("b", 2)), path, "day", ["a", "b"])
    published.replace_parts(rows(("b", 3)), path, "day", ["b"])
    assert now() == [("a", 1), ("b", 3)]
    kept = published.read_parts(spark, path, "day").where("n = 3").withColumn("n", F.col("n") + 1)
    published.replace_parts(kept, path, "day", ["a", "b"])
    assert now() == [("b", 4)]
    with pytest.raises(ValueError, match="not to be replaced"):
        published.replace_parts(rows(("c", 1)), path, "day", ["b"])
    assert now() == [("b", 4)]
