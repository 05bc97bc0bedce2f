"""Reports over the ``scored_transactions`` table the stream scorer appends.

Rows count as stored: repeated micro-batches and boundary duplicates are
part of what the table holds, and the reports say what the table says.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskflow.config import MODEL_FEATURES
from riskflow.functions.timefns import utc_hour
from riskflow.operators.drift import drift_by_period
from riskflow.operators.evaluate import safe_ratio
from riskflow.operators.prepare import prepare_model_features
from riskflow.operators.quality import column_profile, null_profile
from riskflow.sources.tables import FRAUD_PREDICTIONS, RAW_TRANSACTIONS, SCORED_TRANSACTIONS, TX_TOPIC, read_named


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, SCORED_TRANSACTIONS)


def check_feature_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, schema and NULL count of every column, from one pass over the table."""
    return null_profile(_scored(spark, tables_dir))


def daily_rule_hit_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local event date: how often each rule fired and the labelled fraud rate."""
    df = _scored(spark, tables_dir)
    agg = df.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_high_value") == 1).alias("high_value"),
        F.count_if(F.col("is_foreign_tx") == 1).alias("foreign"),
        F.count_if(F.col("is_rapid_tx") == 1).alias("rapid"),
        F.count_if(F.col("is_new_merchant") == 1).alias("new_merchant"),
        F.count_if(F.col("is_amount_anomaly") == 1).alias("anomaly"),
        F.count_if(F.col("is_fraudulent") == 1).alias("fraudulent"),
        F.count_if(F.col("is_fraudulent").isNull()).alias("unlabelled"))
    return agg.withColumn("fraud_rate", safe_ratio(F.col("fraudulent"), F.col("rows") - F.col("unlabelled")))


DAILY_RULE_HIT_RATES_SQL = """
SELECT event_date, count(*) AS rows,
       count(*) FILTER (WHERE is_high_value = 1) AS high_value,
       count(*) FILTER (WHERE is_foreign_tx = 1) AS "foreign",
       count(*) FILTER (WHERE is_rapid_tx = 1) AS rapid,
       count(*) FILTER (WHERE is_new_merchant = 1) AS new_merchant,
       count(*) FILTER (WHERE is_amount_anomaly = 1) AS anomaly,
       count(*) FILTER (WHERE is_fraudulent = 1) AS fraudulent,
       count(*) FILTER (WHERE is_fraudulent IS NULL) AS unlabelled,
       CASE WHEN count(is_fraudulent) = 0 THEN 0.0
            ELSE (count(*) FILTER (WHERE is_fraudulent = 1))::DOUBLE / count(is_fraudulent) END
         AS fraud_rate
FROM scored_transactions GROUP BY event_date
"""


def fraud_rate_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled fraud rate and foreign share per exact country text."""
    df = _scored(spark, tables_dir)
    agg = df.groupBy("country").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.col("is_fraudulent")).alias("labelled"),
        F.count_if(F.col("is_fraudulent") == 1).alias("fraudulent"),
        F.count_if(F.col("is_foreign_tx") == 1).alias("foreign"))
    return agg.select("country", "rows", "labelled", "fraudulent",
                      safe_ratio(F.col("fraudulent"), F.col("labelled")).alias("fraud_rate"), "foreign")


FRAUD_RATE_BY_COUNTRY_SQL = """
SELECT country, count(*) AS rows, count(is_fraudulent) AS labelled,
       count(*) FILTER (WHERE is_fraudulent = 1) AS fraudulent,
       CASE WHEN count(is_fraudulent) = 0 THEN 0.0
            ELSE (count(*) FILTER (WHERE is_fraudulent = 1))::DOUBLE / count(is_fraudulent) END
         AS fraud_rate,
       count(*) FILTER (WHERE is_foreign_tx = 1) AS "foreign"
FROM scored_transactions GROUP BY country
"""


def _top(df: DataFrame, order: list, n: int) -> DataFrame:
    """First ``n`` rows in ``order`` with their 1-based position.

    ``orderBy(...).limit(n)`` plans as a per-task top-n followed by one merge
    of at most ``n`` rows per task, so the ranking never sorts the table.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def risky_user_ranking(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` users with the most fraud-labelled rows."""
    df = _scored(spark, tables_dir).where(F.col("user_id").isNotNull())
    users = (df.groupBy("user_id")
             .agg(F.count_if(F.col("is_fraudulent") == 1).alias("fraudulent"),
                  F.count(F.lit(1)).alias("rows"),
                  F.max("fraud_risk_score").cast("int").alias("max_score"))
             .where(F.col("fraudulent") > 0))
    ranked = _top(users, [F.col("fraudulent").desc(), F.col("user_id").asc()], n)
    return ranked.select("rank", "user_id", "fraudulent", "rows", "max_score")


RISKY_USER_RANKING_SQL = """
WITH u AS (
  SELECT user_id, count(*) FILTER (WHERE is_fraudulent = 1) AS fraudulent, count(*) AS rows,
         max(fraud_risk_score) AS max_score
  FROM scored_transactions WHERE user_id IS NOT NULL GROUP BY user_id
  HAVING count(*) FILTER (WHERE is_fraudulent = 1) > 0
)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY fraudulent DESC, user_id ASC)::INTEGER AS rank,
         user_id, fraudulent, rows, max_score FROM u) WHERE rank <= 100
"""


def merchant_fraud_ranking(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """The ``n`` merchants with the most fraud-labelled rows, with their fraud share."""
    df = _scored(spark, tables_dir).where(F.col("merchant").isNotNull())
    merchants = (df.groupBy("merchant")
                 .agg(F.count_if(F.col("is_fraudulent") == 1).alias("fraudulent"),
                      F.count(F.col("is_fraudulent")).alias("labelled"),
                      F.count_distinct(F.col("user_id")).alias("users"))
                 .where(F.col("fraudulent") > 0))
    ranked = _top(merchants, [F.col("fraudulent").desc(), F.col("merchant").asc()], n)
    return ranked.select("rank", "merchant", "fraudulent", "labelled",
                         safe_ratio(F.col("fraudulent"), F.col("labelled")).alias("fraud_rate"),
                         F.col("users").cast("long").alias("users"))


MERCHANT_FRAUD_RANKING_SQL = """
WITH m AS (
  SELECT merchant, count(*) FILTER (WHERE is_fraudulent = 1) AS fraudulent,
         count(is_fraudulent) AS labelled, count(DISTINCT user_id) AS users
  FROM scored_transactions WHERE merchant IS NOT NULL GROUP BY merchant
  HAVING count(*) FILTER (WHERE is_fraudulent = 1) > 0
)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY fraudulent DESC, merchant ASC)::INTEGER AS rank,
         merchant, fraudulent, labelled, fraudulent::DOUBLE / labelled AS fraud_rate, users
  FROM m) WHERE rank <= 50
"""


def hourly_fraud_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud labels and mean USD spend per local hour of day."""
    df = _scored(spark, tables_dir).where(F.col("event_time").isNotNull())
    agg = df.groupBy(utc_hour(F.col("event_time")).alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_fraudulent") == 1).alias("fraudulent"),
        F.count(F.col("is_fraudulent")).alias("labelled"),
        F.avg("amount_usd").alias("avg_amount_usd"))
    return agg.select("hour_of_day", "rows", "fraudulent",
                      safe_ratio(F.col("fraudulent"), F.col("labelled")).alias("fraud_rate"),
                      "avg_amount_usd")


HOURLY_FRAUD_PROFILE_SQL = """
SELECT hour(event_time AT TIME ZONE 'UTC')::INTEGER AS hour_of_day, count(*) AS rows,
       count(*) FILTER (WHERE is_fraudulent = 1) AS fraudulent,
       CASE WHEN count(is_fraudulent) = 0 THEN 0.0
            ELSE (count(*) FILTER (WHERE is_fraudulent = 1))::DOUBLE / count(is_fraudulent) END
         AS fraud_rate,
       avg(amount_usd) AS avg_amount_usd
FROM scored_transactions WHERE event_time IS NOT NULL GROUP BY 1
"""


def scored_copy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local event date: stored rows, distinct rows, and rows that repeat an identical row.

    A replayed micro-batch appended a second time shows up as exact copies;
    identical rows collapse map-side first, so a large group of copies costs
    one row before the shuffle.  NULL equals NULL and NaN equals NaN.
    """
    df = _scored(spark, tables_dir)
    per_row = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    return (per_row.groupBy("event_date")
            .agg(F.sum("_copies").alias("rows"),
                 F.count(F.lit(1)).alias("distinct_rows"),
                 F.sum(F.col("_copies") - F.lit(1)).alias("repeated_rows"),
                 F.count_if(F.col("_copies") > 1).alias("rows_with_copies"))
            .select("event_date", F.col("rows").cast("long"), F.col("distinct_rows").cast("long"),
                    F.col("repeated_rows").cast("long"), F.col("rows_with_copies").cast("long")))


SCORED_COPY_REPORT_SQL = """
WITH per_row AS (
  SELECT event_date, count(*) AS copies FROM scored_transactions
  GROUP BY transaction_id, user_id, amount, currency, country, "type", merchant, timestamp_utc,
           event_time, is_foreign_tx, amount_usd, is_high_value, tx_count_5s, is_rapid_tx,
           avg_amount_user, std_amount_user, merchant_count_user, is_new_merchant, is_amount_anomaly,
           fraud_risk_score, is_fraudulent, event_date
)
SELECT event_date, sum(copies)::BIGINT AS rows, count(*) AS distinct_rows,
       sum(copies - 1)::BIGINT AS repeated_rows, count(*) FILTER (WHERE copies > 1) AS rows_with_copies
FROM per_row GROUP BY event_date
"""


def user_daily_rule_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and local event date: how often each rule fired, fraud labels, and the user's frauds so far."""
    fired = {"high_value": "is_high_value", "foreign": "is_foreign_tx", "rapid": "is_rapid_tx",
             "new_merchant": "is_new_merchant", "anomaly": "is_amount_anomaly", "fraudulent": "is_fraudulent"}
    days = read_named(spark, tables_dir, SCORED_TRANSACTIONS).groupBy("user_id", "event_date").agg(
        F.count(F.lit(1)).alias("rows"), *(F.count_if(F.col(flag) == 1).alias(name) for name, flag in fired.items()),
        F.count_if(F.col("is_fraudulent").isNull()).alias("unlabelled"))
    # At most one row per date is left of a user here, so one task can hold them.
    so_far = Window.partitionBy("user_id").orderBy("event_date").rowsBetween(Window.unboundedPreceding, 0)
    dated = F.col("event_date").isNotNull()
    return days.withColumn("fraudulent_to_date", F.when(dated, F.sum(F.when(dated, F.col("fraudulent"))).over(so_far)))


USER_DAILY_RULE_PROFILE_SQL = """
WITH d AS (
  SELECT user_id, event_date, count(*) AS rows, count(*) FILTER (WHERE is_high_value = 1) AS high_value,
         count(*) FILTER (WHERE is_foreign_tx = 1) AS "foreign", count(*) FILTER (WHERE is_rapid_tx = 1) AS rapid,
         count(*) FILTER (WHERE is_new_merchant = 1) AS new_merchant,
         count(*) FILTER (WHERE is_amount_anomaly = 1) AS anomaly,
         count(*) FILTER (WHERE is_fraudulent = 1) AS fraudulent,
         count(*) FILTER (WHERE is_fraudulent IS NULL) AS unlabelled
  FROM scored_transactions GROUP BY 1, 2
)
SELECT *, CASE WHEN event_date IS NOT NULL THEN
         (SELECT sum(e.fraudulent)::BIGINT FROM d e
          WHERE e.user_id IS NOT DISTINCT FROM d.user_id AND e.event_date <= d.event_date) END AS fraudulent_to_date
FROM d
"""


def profile_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, types, gaps, different values and hot values of every column of the stored tables; prints five rows of each."""
    profiles = []
    for name in (TX_TOPIC, RAW_TRANSACTIONS, SCORED_TRANSACTIONS, FRAUD_PREDICTIONS):
        table = read_named(spark, tables_dir, name)
        table.show(5)
        profiles.append(column_profile(table).select(F.lit(name).alias("table_name"), "*"))
    return functools.reduce(DataFrame.unionByName, profiles)


def weekly_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week and model feature: how far its values have moved from all earlier weeks, to decide on retraining.

    Weeks are seven dates each, counted from the table's earliest event date.
    """
    rows = prepare_model_features(_scored(spark, tables_dir), carry=["event_date"]).where(F.col("event_date").isNotNull())
    start = rows.agg(F.min("event_date")).first()[0]
    week = F.floor(F.date_diff("event_date", F.lit(start).cast("date")) / 7).cast("int")
    drift = drift_by_period(rows.withColumn("week", week), "week", MODEL_FEATURES)
    return drift.select(F.date_add(F.lit(start).cast("date"), F.col("week") * 7).alias("week_start"), *drift.columns[1:])


WEEKLY_FEATURE_DRIFT_SQL = f"""
WITH prepared AS (
  SELECT coalesce(is_high_value, 0) AS is_high_value, coalesce(is_foreign_tx, 0) AS is_foreign_tx,
         coalesce(is_rapid_tx, 0) AS is_rapid_tx, coalesce(is_new_merchant, 0) AS is_new_merchant,
         coalesce(is_amount_anomaly, 0) AS is_amount_anomaly,
         coalesce(hour(event_time AT TIME ZONE 'UTC'), 0) AS hour_of_day,
         coalesce(dayofweek(event_time AT TIME ZONE 'UTC') + 1, 0) AS day_of_week,
         CASE WHEN isnan(avg_amount_user) THEN 0 ELSE coalesce(avg_amount_user, 0) END AS avg_amount_user,
         CASE WHEN isnan(std_amount_user) THEN 0 ELSE coalesce(std_amount_user, 0) END AS std_amount_user,
         event_date, (event_date - min(event_date) OVER ()) // 7 AS week, min(event_date) OVER () AS start
  FROM scored_transactions WHERE event_date IS NOT NULL
), long AS (
  {" UNION ALL ".join(f"SELECT week, start, '{name}' AS feature, {name}::DOUBLE AS value FROM prepared" for name in MODEL_FEATURES)}
), points AS (
  SELECT w.week, l.start, l.feature, l.value, count(*) FILTER (WHERE l.week = w.week) AS here,
         count(*) FILTER (WHERE l.week < w.week) AS before
  FROM long l JOIN (SELECT DISTINCT week FROM prepared WHERE week > 0) w ON l.week <= w.week GROUP BY ALL
), shares AS (
  SELECT *, abs(sum(here) OVER upto / sum(here) OVER whole - sum(before) OVER upto / sum(before) OVER whole) AS gap
  FROM points WINDOW upto AS (PARTITION BY week, feature ORDER BY value), whole AS (PARTITION BY week, feature)
)
SELECT start + (week * 7)::INTEGER AS week_start, feature, sum(here)::BIGINT AS rows, sum(before)::BIGINT AS earlier_rows,
       sum(value * here) / sum(here) AS mean, sum(value * before) / sum(before) AS earlier_mean, max(gap) AS distance
FROM shares GROUP BY week, start, feature
"""
