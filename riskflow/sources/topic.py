"""The payment topic: subscribing, offline stand-ins and message decoding."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from riskflow.functions.timefns import parse_iso_instant
from riskflow.schemas import MESSAGE_FIELDS, MESSAGE_TEXT_SCHEMA, TOPIC_SCHEMA


def read_topic(spark: SparkSession, servers: str, topic: str,
               extra_options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to a broker topic from the earliest offset, tolerating lost offsets.

    Needs the Kafka connector on the classpath; the offline stand-in is
    :func:`read_topic_files`, which yields the same columns.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest")
              .option("failOnDataLoss", "false"))
    for key, value in (extra_options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_topic_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream topic records stored as Parquet, with the connector's columns.

    ``path`` is a folder (or glob) of record files, or one file inside a
    folder of other tables.  Files are taken oldest first, so a restart from
    the checkpoint continues where the last run stopped.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path[5:] if path.startswith("file:") else path
    if os.path.isfile(local):
        folder, name = os.path.split(local)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


#: What a message may look like: JSON as its standard has it.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decoded_struct(value: Column | str = "value") -> Column:
    """The message fields as a struct; NULL fields for a value that is not one complete JSON object.

    The value is read as the only element of a list: a parser stops at the end
    of an object and would not see what follows it, but it reads a list to its end.
    """
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    listed = F.when(text.rlike(r"^[ \t\r\n]*\{"), F.concat(F.lit("["), text, F.lit("]")))
    found = F.from_json(listed, ArrayType(MESSAGE_TEXT_SCHEMA), STRICT_JSON)
    return F.when(F.size(found) == 1, F.get(found, F.lit(0)))


def number_text(text: Column, field: str, decoded: Column) -> Column:
    """The text of a field as the message has it: JSON decoding writes a number with a fraction or exponent anew (1.50 as 1.5).

    Only such numbers are looked up in the message, by their field and value.
    """
    found = F.regexp_extract_all(text, F.lit(rf'(?<!\\)"{field}"\s*:\s*(-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)'), F.lit(1))
    same = F.filter(found, lambda number: number.try_cast("double") == decoded.try_cast("double"))
    rewritten = decoded.rlike(r"^-?\d+\.\d+(E-?\d+)?$")
    return F.when(rewritten, F.coalesce(F.get(same, F.lit(0)), decoded)).otherwise(decoded)


def decode_transactions(df: DataFrame, keep: list[str] | tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Bytes -> JSON -> flat typed columns, one row per record.

    Text fields keep their exact text (a JSON number gives its own digits);
    ``amount`` is a JSON number or NULL; ``timestamp_utc`` is an instant parsed
    from ISO 8601 text (no zone means UTC).  Malformed messages survive as rows
    with every field NULL, and unknown fields are ignored.
    """
    out = df.select(*keep, decoded_struct("value").alias("m"), F.col("value").cast("string").alias("_text"))
    amount = F.col("m.amount")
    fields = []
    for name in MESSAGE_FIELDS:
        if name == "amount":
            # A JSON number is never NaN or infinite; those only come from quoted text.
            fields.append(F.when(~F.isnan(amount) & (F.abs(amount) != F.lit(float("inf"))), amount)
                          .alias("amount"))
        elif name == "timestamp_utc":
            fields.append(parse_iso_instant(F.col("m.timestamp_utc")).alias("timestamp_utc"))
        else:
            fields.append(number_text(F.col("_text"), name, F.col(f"m.{name}")).alias(name))
    return out.select(*keep, *fields)
