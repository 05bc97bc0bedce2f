"""Decoding and quality reports over the payment topic, read as a table.

``tx_topic`` holds the records a broker connector delivers (key, value,
topic, partition, offset, broker timestamp).  The same decoding serves the
streaming jobs in :mod:`riskflow.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskflow.config import DEFAULT_RULES, RuleConfig
from riskflow.functions.timefns import parse_v1_event_time
from riskflow.operators.scorer import score_basic, score_behavioural
from riskflow.schemas import MESSAGE_FIELDS
from riskflow.session import input_fingerprint, workspace
from riskflow.sources.tables import TX_TOPIC, read_named, table_path, write_version
from riskflow.sources.topic import decode_transactions

# Offsets per block when a running value is taken along a topic partition:
# each block is ranked by one task, blocks are combined through a small table.
OFFSET_BLOCK = 1 << 20


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, TX_TOPIC)


def decode_topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed message fields per record, undecodable messages kept as empty rows."""
    return decode_transactions(_topic(spark, tables_dir), keep=("partition", "offset"))


DECODE_CTE = r"""
t AS (SELECT topic, "partition", "offset", "timestamp" AS broker_time, key, value,
             decode(value) AS v FROM tx_topic),
j AS (SELECT *, CASE WHEN json_valid(v) AND json_type(v::JSON) = 'OBJECT' THEN v::JSON END AS j FROM t),
d AS (
  SELECT topic, "partition", "offset", broker_time, key, value, j IS NOT NULL AS whole,
         j->>'$.transaction_id' AS transaction_id,
         j->>'$.user_id' AS user_id,
         CASE WHEN json_type(j, '$.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
              THEN (j->>'$.amount')::DOUBLE END AS amount,
         j->>'$.currency' AS currency,
         j->>'$.country' AS country,
         j->>'$.type' AS "type",
         j->>'$.merchant' AS merchant,
         j->>'$.timestamp' AS "timestamp",
         CASE WHEN regexp_full_match(j->>'$.timestamp_utc',
                   '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
              THEN (CASE WHEN regexp_matches(j->>'$.timestamp_utc', '(Z|[+-]\d{2}:\d{2})$')
                         THEN j->>'$.timestamp_utc' ELSE (j->>'$.timestamp_utc') || 'Z' END)::TIMESTAMPTZ
         END AS timestamp_utc
  FROM j
)"""

DECODE_TOPIC_MESSAGES_SQL = f"""
WITH {DECODE_CTE}
SELECT "partition", "offset", transaction_id, user_id, amount, currency, country, "type", merchant,
       "timestamp", timestamp_utc
FROM d
"""


def parse_v1_event_time_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text event time of each record and its strict microsecond-pattern parse."""
    decoded = decode_transactions(_topic(spark, tables_dir), keep=("partition", "offset"))
    return decoded.select("partition", "offset", F.col("timestamp").alias("timestamp_text"),
                          parse_v1_event_time(F.col("timestamp")).alias("event_time"))


PARSE_V1_EVENT_TIME_SQL = rf"""
WITH {DECODE_CTE}
SELECT "partition", "offset", "timestamp" AS timestamp_text,
       CASE WHEN regexp_full_match("timestamp", '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}\.\d{{1,6}}')
            THEN timezone('UTC', try_strptime("timestamp", '%Y-%m-%d %H:%M:%S.%f')) END AS event_time
FROM d
""".replace("{{", "{").replace("}}", "}")


def running_max_along_offsets(df: DataFrame, value: str, group: str = "partition",
                              order: str = "offset", out: str = "running_max") -> DataFrame:
    """Largest non-NULL ``value`` among earlier rows (lower ``order``) of the same group.

    A topic partition can hold a large share of all records, so the scan is
    not one window over the whole partition: rows are cut into offset blocks,
    each block takes its own running maximum, and the maxima of all earlier
    blocks come from a small per-block table.
    """
    blocked = df.withColumn("_blk", F.floor(F.col(order) / F.lit(OFFSET_BLOCK)))
    block_max = blocked.groupBy(group, "_blk").agg(F.max(value).alias("_bm"))
    earlier = (Window.partitionBy(group).orderBy("_blk")
               .rowsBetween(Window.unboundedPreceding, -1))
    prefix = block_max.select(group, "_blk", F.max("_bm").over(earlier).alias("_prior"))
    within = (Window.partitionBy(group, "_blk").orderBy(order)
              .rowsBetween(Window.unboundedPreceding, -1))
    joined = blocked.join(prefix, [group, "_blk"], "left")
    local = F.max(value).over(within)
    return (joined.withColumn(out, F.greatest(local, F.col("_prior")))
                  .drop("_blk", "_prior"))


def late_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late each record is against broker time and against event times seen before it."""
    topic = _topic(spark, tables_dir).withColumnRenamed("timestamp", "broker_time")
    decoded = decode_transactions(topic, keep=("partition", "offset", "broker_time"))
    df = decoded.select("partition", "offset", F.col("timestamp_utc").alias("event_time"), "broker_time")
    df = running_max_along_offsets(df, "event_time")
    lag = (F.unix_micros("broker_time") - F.unix_micros("event_time")).cast("double") / F.lit(1e6)

    def late(seconds: int):
        cond = F.unix_micros("event_time") < F.unix_micros("running_max") - F.lit(seconds * 1_000_000)
        return F.coalesce(cond, F.lit(False))

    return df.select("partition", "offset", "event_time", "broker_time", lag.alias("lag_seconds"),
                     "running_max", late(10).alias("late_10s"), late(600).alias("late_10min"))


LATE_MESSAGE_REPORT_SQL = f"""
WITH {DECODE_CTE}, r AS (
  SELECT "partition", "offset", timestamp_utc AS event_time, broker_time,
         max(timestamp_utc) OVER (PARTITION BY "partition" ORDER BY "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS running_max
  FROM d
)
SELECT "partition", "offset", event_time, broker_time,
       (epoch_us(broker_time) - epoch_us(event_time)) / 1e6 AS lag_seconds, running_max,
       coalesce(epoch_us(event_time) < epoch_us(running_max) - 10000000, false) AS late_10s,
       coalesce(epoch_us(event_time) < epoch_us(running_max) - 600000000, false) AS late_10min
FROM r
"""


def topic_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: undecodable, incomplete, repeated and unparsable messages."""
    topic = _topic(spark, tables_dir).withColumnRenamed("timestamp", "broker_time")
    decoded = decode_transactions(topic, keep=("partition", "offset", "broker_time", "key", "value"))
    all_null = F.lit(True)
    for name in MESSAGE_FIELDS:
        all_null = all_null & F.col(name).isNull()
    v1 = parse_v1_event_time(F.col("timestamp"))
    return decoded.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("value").alias("distinct_values"),
        F.count_if(all_null).alias("undecodable"),
        F.count_if(F.col("user_id").isNull()).alias("null_user"),
        F.count_if(F.col("amount").isNull()).alias("null_amount"),
        F.count_if(F.col("timestamp_utc").isNull()).alias("null_event_time"),
        F.count_if(F.col("timestamp").isNotNull() & v1.isNull()).alias("unparsed_v1_time"),
        F.count_if(F.col("key").isNull()).alias("keyless"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("broker_time").alias("first_broker_time"),
        F.max("broker_time").alias("last_broker_time"),
    )


TOPIC_QUALITY_REPORT_SQL = rf"""
WITH {DECODE_CTE}
SELECT "partition", count(*) AS messages, count(DISTINCT value) AS distinct_values,
       count(*) FILTER (WHERE transaction_id IS NULL AND user_id IS NULL AND amount IS NULL
                          AND currency IS NULL AND country IS NULL AND "type" IS NULL
                          AND merchant IS NULL AND "timestamp" IS NULL AND timestamp_utc IS NULL)
         AS undecodable,
       count(*) FILTER (WHERE user_id IS NULL) AS null_user,
       count(*) FILTER (WHERE amount IS NULL) AS null_amount,
       count(*) FILTER (WHERE timestamp_utc IS NULL) AS null_event_time,
       count(*) FILTER (WHERE "timestamp" IS NOT NULL AND NOT (
           regexp_full_match("timestamp", '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}\.\d{{1,6}}')
           AND timezone('UTC', try_strptime("timestamp", '%Y-%m-%d %H:%M:%S.%f')) IS NOT NULL)) AS unparsed_v1_time,
       count(*) FILTER (WHERE key IS NULL) AS keyless,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min(broker_time) AS first_broker_time, max(broker_time) AS last_broker_time
FROM d GROUP BY "partition"
""".replace("{{", "{").replace("}}", "}")


def score_topic_transactions(spark: SparkSession, tables_dir: str,
                             rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Decode every topic record and score it with the five behavioural rules.

    Scope is the whole topic: velocity windows, user statistics and merchant
    familiarity are computed over all decoded messages.
    """
    return score_behavioural(decoded_copy(spark, tables_dir), rules)


def decoded_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded topic records as a columnar table, written once per topic content.

    The scorers read their input several times (rows and each aggregate);
    parsing the JSON once and reading back only the needed columns is
    cheaper than parsing it on every read.
    """
    path = workspace(spark, "tables",
                     f"decoded_topic-{input_fingerprint(spark, table_path(tables_dir, TX_TOPIC))}")
    return spark.read.parquet(write_version(decode_transactions(_topic(spark, tables_dir), keep=("partition", "offset")), path))


SCORE_TOPIC_TRANSACTIONS_SQL = f"""
WITH {DECODE_CTE},
rates(code, rate) AS (
  VALUES ('USD', 1.0), ('EUR', 1.1), ('GBP', 1.25), ('JPY', 0.0067), ('SGD', 0.73), ('MYR', 0.21)
),
s AS (
  SELECT d.*, d.timestamp_utc + INTERVAL 8 HOUR AS event_time,
         CASE WHEN currency <> 'USD' AND country NOT IN ('USA', 'UK') THEN 1 ELSE 0 END AS is_foreign_tx,
         amount * coalesce(r.rate::DOUBLE, 1.0) AS amount_usd,
         epoch_us(d.timestamp_utc) // 5000000 AS w
  FROM d LEFT JOIN rates r ON d.currency = r.code
),
v AS (SELECT user_id, w, count(*) AS tx_count_5s FROM s WHERE timestamp_utc IS NOT NULL GROUP BY 1, 2),
u AS (SELECT user_id, avg(amount) AS avg_amount_user, stddev_samp(amount) AS std_amount_user
      FROM s GROUP BY 1),
m AS (SELECT user_id, merchant, count(*) AS merchant_count_user FROM s GROUP BY 1, 2),
jn AS (
  SELECT s.*, CASE WHEN amount_usd > 7000 AND NOT isnan(amount_usd) THEN 1 ELSE 0 END AS is_high_value,
         v.tx_count_5s,
         CASE WHEN v.tx_count_5s IS NULL THEN NULL WHEN v.tx_count_5s > 2 THEN 1 ELSE 0 END AS is_rapid_tx,
         u.avg_amount_user, u.std_amount_user, m.merchant_count_user,
         CASE WHEN m.merchant_count_user <= 1 THEN 1 ELSE 0 END AS is_new_merchant,
         CASE WHEN u.std_amount_user > 0 AND s.amount > u.avg_amount_user + 3 * u.std_amount_user THEN 1 ELSE 0 END AS is_amount_anomaly
  FROM s
  LEFT JOIN v ON s.user_id = v.user_id AND s.w = v.w
  LEFT JOIN u ON s.user_id = u.user_id
  LEFT JOIN m ON s.user_id = m.user_id AND s.merchant = m.merchant
)
SELECT "partition", "offset", transaction_id, user_id, amount, currency, country, "type", merchant,
       timestamp_utc, event_time, is_foreign_tx, amount_usd, is_high_value, tx_count_5s, is_rapid_tx,
       avg_amount_user, std_amount_user, merchant_count_user, is_new_merchant, is_amount_anomaly,
       (is_high_value + is_foreign_tx + is_rapid_tx + is_new_merchant + is_amount_anomaly)::INTEGER
         AS risk_score,
       ((is_high_value + is_foreign_tx + is_rapid_tx + is_new_merchant + is_amount_anomaly) >= 4)::INTEGER
         AS is_fraudulent,
       (event_time AT TIME ZONE 'UTC')::DATE AS event_date
FROM jn
"""


def score_topic_basic(spark: SparkSession, tables_dir: str, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Three-rule scoring of every topic record: high raw amount, foreign, peak sliding velocity."""
    return score_basic(decoded_copy(spark, tables_dir), rules)


SCORE_TOPIC_BASIC_SQL = rf"""
WITH {DECODE_CTE},
tm AS (
  SELECT d.*, CASE WHEN regexp_full_match("timestamp", '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}\.\d{{1,6}}')
                   THEN timezone('UTC', try_strptime("timestamp", '%Y-%m-%d %H:%M:%S.%f')) END AS event_time
  FROM d
),
c AS (
  SELECT user_id, (epoch_us(event_time) // 1000000) - k AS s, count(*) AS n
  FROM tm, range(0, 5) AS r(k) WHERE event_time IS NOT NULL GROUP BY 1, 2
),
p AS (
  SELECT tm."partition", tm."offset", max(c.n) AS peak
  FROM tm, range(0, 5) AS r(k)
  JOIN c ON tm.user_id = c.user_id AND (epoch_us(tm.event_time) // 1000000) - r.k = c.s
  WHERE tm.event_time IS NOT NULL GROUP BY 1, 2
),
f AS (
  SELECT tm.*, CASE WHEN amount > 400 AND NOT isnan(amount) THEN 1 ELSE 0 END AS is_high_value,
         CASE WHEN currency <> 'USD' AND country NOT IN ('USA', 'UK') THEN 1 ELSE 0 END AS is_foreign_tx,
         coalesce(p.peak, 1) AS tx_count_5s
  FROM tm LEFT JOIN p ON tm."partition" = p."partition" AND tm."offset" = p."offset"
)
SELECT "partition", "offset", transaction_id, user_id, amount, currency, country, "type", event_time,
       is_high_value, is_foreign_tx, tx_count_5s,
       CASE WHEN tx_count_5s > 2 THEN 1 ELSE 0 END AS is_rapid_tx,
       (is_high_value + is_foreign_tx + CASE WHEN tx_count_5s > 2 THEN 1 ELSE 0 END)::INTEGER AS risk_score,
       (is_high_value + is_foreign_tx + CASE WHEN tx_count_5s > 2 THEN 1 ELSE 0 END) >= 2 AS is_fraudulent
FROM f
"""
