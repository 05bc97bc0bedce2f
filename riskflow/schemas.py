"""Schemas of the payment message and the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of one payment message as it is decoded from JSON.  Timestamps are
# kept as text here and parsed by dedicated functions, so that the session
# time zone never changes what an instant means.
MESSAGE_TEXT_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("timestamp_utc", T.StringType()),
])

MESSAGE_FIELDS = [f.name for f in MESSAGE_TEXT_SCHEMA.fields]

# Records of the payment topic as a broker connector delivers them.
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

RAW_TRANSACTIONS_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("timestamp_utc", T.TimestampType()),
    T.StructField("timestamp_ts", T.TimestampType()),
])
