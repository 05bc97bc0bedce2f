"""What the daily topic jobs return, stated in SQL over the whole topic."""

from riskflow.plans.topic_reports import DECODE_CTE

LANDED_ONCE_SQL = f"""
WITH {DECODE_CTE}
SELECT (broker_time AT TIME ZONE 'UTC')::DATE AS run_date, topic, "partition", "offset", broker_time, transaction_id, user_id,
       amount, currency, country, "type", merchant, "timestamp", timestamp_utc
FROM d WHERE whole
QUALIFY row_number() OVER (PARTITION BY topic, value ORDER BY broker_time, "partition", "offset") = 1
"""

_DAILY_CTE = f"""
{DECODE_CTE},
rates(code, rate) AS (VALUES ('USD', 1.0), ('EUR', 1.1), ('GBP', 1.25), ('JPY', 0.0067), ('SGD', 0.73), ('MYR', 0.21)),
b AS (SELECT d.*, (broker_time AT TIME ZONE 'UTC')::DATE AS batch_date, amount * coalesce(rate::DOUBLE, 1.0) AS usd,
             epoch_us(timestamp_utc) // 5000000 AS w
      FROM d LEFT JOIN rates ON currency = code),
f AS (
  SELECT *, ((timestamp_utc + INTERVAL 8 HOUR) AT TIME ZONE 'UTC')::DATE AS event_date,
         coalesce(usd > 7000, false)::INTEGER AS is_high_value,
         coalesce(currency <> 'USD' AND country NOT IN ('USA', 'UK'), false)::INTEGER AS is_foreign_tx,
         CASE WHEN user_id IS NOT NULL AND w IS NOT NULL THEN (count(*) OVER (PARTITION BY batch_date, user_id, w) > 2)::INTEGER END AS is_rapid_tx,
         (user_id IS NOT NULL AND merchant IS NOT NULL AND count(*) OVER (PARTITION BY batch_date, user_id, merchant) = 1)::INTEGER AS is_new_merchant,
         coalesce(user_id IS NOT NULL AND min(amount) OVER u < max(amount) OVER u AND amount > avg(amount) OVER u + 3 * stddev_samp(amount) OVER u, false)::INTEGER
           AS is_amount_anomaly
  FROM b WINDOW u AS (PARTITION BY batch_date, user_id)
),
s AS (SELECT *, is_high_value + is_foreign_tx + is_rapid_tx + is_new_merchant + is_amount_anomaly AS risk_score,
             (is_high_value + is_foreign_tx + is_rapid_tx + is_new_merchant + is_amount_anomaly >= 4)::INTEGER AS is_fraudulent FROM f)"""

DAILY_SCORES_SQL = f"""
WITH {_DAILY_CTE}
SELECT batch_date, topic, "partition", "offset", transaction_id, user_id, amount, currency, country, "type", merchant, timestamp_utc,
       event_date, is_high_value, is_foreign_tx, is_rapid_tx, is_new_merchant, is_amount_anomaly, risk_score, is_fraudulent
FROM s
"""

FRAUD_MONITOR_SQL = f"""
WITH {_DAILY_CTE},
m AS (SELECT batch_date, count(*) AS messages, count(is_fraudulent) AS labelled, count(*) FILTER (is_fraudulent = 1) AS fraudulent,
             coalesce(sum(usd) FILTER (is_fraudulent = 1), 0) AS fraud_usd FROM s GROUP BY 1)
SELECT batch_date, messages, labelled, fraudulent, CASE WHEN labelled > 0 THEN fraudulent / labelled ELSE 0 END AS fraud_ratio,
       CASE WHEN labelled > 0 THEN fraudulent / labelled ELSE 0 END > 0.05 AS alert, fraud_usd,
       sum(fraudulent) OVER (ORDER BY batch_date)::BIGINT AS fraudulent_to_date
FROM m
"""
