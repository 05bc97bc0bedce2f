"""Topic decoding, time parsing, lateness and quality reports match their SQL."""

from __future__ import annotations

import pytest

from riskflow.plans import topic_reports as T
from riskflow.sources.topic import decode_transactions
from tests.oracle import assert_same

CASES = [
    (T.decode_topic_messages, T.DECODE_TOPIC_MESSAGES_SQL),
    (T.parse_v1_event_time_report, T.PARSE_V1_EVENT_TIME_SQL),
    (T.late_message_report, T.LATE_MESSAGE_REPORT_SQL),
    (T.topic_quality_report, T.TOPIC_QUALITY_REPORT_SQL),
    (T.score_topic_transactions, T.SCORE_TOPIC_TRANSACTIONS_SQL),
    (T.score_topic_basic, T.SCORE_TOPIC_BASIC_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_same(query(spark, tables), sql, tables)


@pytest.mark.parametrize("value,user", [
    ('{"user_id": "u1", "amount": 2}', "u1"),
    (' \t{"user_id": "u1"}\n', "u1"),
    ('{"user_id": "u1", "amount": "2"}', "u1"),
    ('{"user_id": "u1"} {"user_id": "u2"}', None),
    ('{"user_id": "u1"}, {"user_id": "u2"}', None),
    ('{"user_id": "u1"} x}', None),
    ("{'user_id': 'u1'}", None),
    ('{"user_id": "u1", "amount": NaN}', None),
    ('[{"user_id": "u1"}]', None),
    ('{"user_id": "u1"', None),
    ("", None),
    (None, None),
])
def test_only_one_complete_object_decodes(spark, value, user):
    """The values are made up for this test."""
    record = spark.createDataFrame([(0, 0, None if value is None else value.encode())], "partition int, offset long, value binary")
    assert decode_transactions(record).first()["user_id"] == user


def test_numbers_in_text_fields_keep_their_digits(spark):
    """Messages made up for the test; a quoted number and one inside other text are not taken for the field's."""
    cases = {'1.50': "1.50", '1e5': "1e5", '-2.0E-3': "-2.0E-3", '7': "7", '12345678901234567890': "12345678901234567890", '"1.5"': "1.5", 'null': None, '0.10': "0.10"}
    rows = [(k, bytearray(f'{{"merchant": "say \\"user_id\\": 9.90", "user_id" : {value}, "amount": 1.50}}'.encode())) for k, value in enumerate(cases)]
    got = decode_transactions(spark.createDataFrame(rows, "offset int, value binary"), keep=("offset",)).orderBy("offset").collect()
    assert [r.user_id for r in got] == list(cases.values())
    assert {r.amount for r in got} == {1.5} and {r.merchant for r in got} == {'say "user_id": 9.90'}
