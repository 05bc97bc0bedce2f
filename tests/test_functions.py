"""Column functions: currency conversion, rule flags and strict time parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from riskflow.config import USD_RATES
from riskflow.functions import rules, timefns

UTC = dt.timezone.utc


def test_usd_conversion_and_flags(spark):
    # Made-up amounts and codes for the test.
    df = spark.createDataFrame(
        [(100.0, "EUR", "SG"), (100.0, "CHF", "CH"), (100.0, None, "SG"), (float("nan"), "USD", "USA"),
         (7000.0, "USD", "USA"), (7000.01, "USD", None), (None, "usd", "UK")],
        "amount double, currency string, country string")
    usd = rules.to_usd(F.col("amount"), F.col("currency"), USD_RATES)
    out = df.select(usd.alias("usd"), rules.is_high_value(usd, 7000.0).alias("high"),
                    rules.is_foreign(F.col("currency"), F.col("country")).alias("foreign")).collect()
    assert abs(out[0]["usd"] - 110.0) < 1e-9 and out[1]["usd"] == 100.0 and out[2]["usd"] == 100.0
    assert [r["high"] for r in out] == [0, 0, 0, 0, 0, 1, 0]
    assert [r["foreign"] for r in out] == [1, 1, 0, 0, 0, 0, 0]


def test_score_and_label_null_propagation(spark):
    df = spark.createDataFrame([(1, 1, None), (1, 1, 1), (0, 0, 0)], "a int, b int, c int")
    out = df.select(rules.risk_score(["a", "b", "c"]).alias("s")).select(
        "s", rules.fraud_label(F.col("s"), 2).alias("y")).collect()
    assert [(r["s"], r["y"]) for r in out] == [(None, None), (3, 1), (0, 0)]
    flags = spark.createDataFrame([(None,), (1,), (2,), (3,)], "n bigint").select(
        rules.is_rapid("n", 2).alias("r"), rules.is_new_merchant("n").alias("m")).collect()
    assert [(r["r"], r["m"]) for r in flags] == [(None, 0), (0, 1), (0, 0), (1, 0)]


def test_strict_time_parsing(spark):
    texts = ["2024-01-01 00:00:00.123", "2024-01-01 00:00:00", "2024-01-01T00:00:00.5",
             "2024-13-01 00:00:00.1", "2024-01-01 00:00:00.1234567", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(timefns.parse_v1_event_time("t")).collect()]
    assert got[0] is not None and got[1:] == [None] * 5
    iso = spark.createDataFrame([("2024-01-01T10:00:00",), ("2024-01-01T10:00:00Z",),
                                 ("2024-01-01T18:00:00+08:00",), ("2024-01-01 10:00:00",)], "t string")
    parsed = iso.select(F.unix_seconds(timefns.parse_iso_instant("t")).alias("s")).collect()
    base = int(dt.datetime(2024, 1, 1, 10, tzinfo=UTC).timestamp())
    assert [r["s"] for r in parsed] == [base, base, base, None]


def test_local_time_and_calendar(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 10, tzinfo=UTC),),
                                (dt.datetime(2024, 1, 7, 16, tzinfo=UTC),)], "ts timestamp")
    local = timefns.local_wall_clock("ts", "Asia/Singapore")
    out = df.select(timefns.utc_hour(local).alias("h"), timefns.utc_day_of_week(local).alias("d"),
                    timefns.utc_date(local).alias("day")).collect()
    assert (out[0]["h"], out[0]["d"]) == (18, 2)
    assert (out[1]["h"], out[1]["d"], out[1]["day"]) == (0, 2, dt.date(2024, 1, 8))
