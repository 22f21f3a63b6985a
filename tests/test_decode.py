"""Decoding topic payloads: lenient parse, event time and record copies."""

import pytest
from pyspark.sql import functions as F

from crowdpulse.functions.wire import parse_reaction_json
from crowdpulse.operators.decode import topic_reactions

# (payload, expected user_id, timestamp, emoji) under the lenient parse
LENIENT = [
    ('{"user_id":1,"timestamp":1000,"emoji":"😀"}', (1, 1000, "😀")),
    ('{"user_id":1,"timestamp":1000,"emoji":"😀","reaction_id":9}', (1, 1000, "😀")),
    ('{"user_id":-1,"timestamp":-1,"emoji":"<3"}', (-1, -1, "<3")),
    ('{"emoji":"😀"}', (None, None, "😀")),
    ('{"user_id":null,"timestamp":1000,"emoji":null}', (None, 1000, None)),
    ("{}", (None, None, None)),
    ("null", (None, None, None)),
    ('{"USER_ID":1,"Emoji":"😀"}', (None, None, None)),
    ('{"user_id":1} tail', (1, None, None)),
    ('{"user_id":1,"user_id":2}', (2, None, None)),
    ('{"user_id":"1","timestamp":1000,"emoji":"😀"}', (None, 1000, "😀")),
    ('{"user_id":1.0,"timestamp":1000,"emoji":"😀"}', (None, 1000, "😀")),
    ('{"user_id":1,"timestamp":1000.5,"emoji":"😀"}', (1, None, "😀")),
    ('{"user_id":9223372036854775808,"timestamp":1000,"emoji":"😀"}', (None, 1000, "😀")),
    ('{"user_id":1,"timestamp":1000,"emoji":7}', (1, 1000, "7")),
    ("{'user_id':1}", (1, None, None)),
    ('{"user_id":1,"x":NaN}', (1, None, None)),
    ('[{"user_id":1}]', (None, None, None)),
    ('{"user_id":1,', (None, None, None)),
    ("", (None, None, None)),
    ('{"emoji":true}', (None, None, None)),
    ('{"emoji":{"a":1}}', (None, None, None)),
    ('{"emoji":["a"]}', (None, None, None)),
    ('{"emoji":"\\ud83d\\ude1e"}', (None, None, "😞")),
    ('  {\n "user_id": 5\n}\r\n', (5, None, None)),
]


def test_lenient_parse(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(LENIENT)], "i int, v string")
    got = {r.i: (r.p.user_id, r.p.timestamp, r.p.emoji) if r.p else (None, None, None)
           for r in df.select("i", parse_reaction_json(F.col("v")).alias("p")).collect()}
    for i, (payload, want) in enumerate(LENIENT):
        assert got[i] == want, payload


def _topic(spark, rows):
    schema = ("topic string, partition int, offset bigint, key binary, value binary, "
              "timestamp timestamp, timestampType int")
    return spark.createDataFrame(rows, schema)


def test_invalid_utf8_keeps_numbers_and_drops_emoji(spark):
    import datetime as dt
    # made up for the test: a payload whose emoji bytes were cut short
    value = b'{"user_id":7,"timestamp":3000,"emoji":"\xf0\x9f\x98x"}'
    rows = [("t", 0, 1, None, value, dt.datetime(2026, 1, 1), 0)]
    r = topic_reactions(_topic(spark, rows)).collect()[0]
    assert (r.user_id, r.timestamp, r.emoji, r.event_ms) == (7, 3000, None, 3000)
