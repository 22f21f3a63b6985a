"""Inputs shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdpulse.operators.decode import topic_reactions
from crowdpulse.sources.tables import read_table


def reactions(spark: SparkSession, folder: str, columns=None) -> DataFrame:
    """Decoded reactions of the landed submission topic (only ``columns``,
    plus the record key, when given)."""
    return topic_reactions(read_table(spark, folder, "reaction_topic"), columns=columns)


# Reference SQL (DuckDB) for the decoded topic, used by the tests to check the
# Spark decoder.  It reads ``reaction_topic`` and yields the columns of
# ``topic_reactions``: the first JSON object of each distinct record's value
# (trailing text ignored, single quotes tolerated), the last occurrence of each
# exactly named field, integers only for user_id and timestamp, a string's text
# or a number's text for emoji, and no emoji when the value is not UTF-8.
DECODED_TOPIC_CTE = r"""
topic_records AS (
    SELECT topic, "partition", "offset", "timestamp", key, value
    FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS copy_no
          FROM reaction_topic)
    WHERE copy_no = 1
),
topic_text AS (
    SELECT topic, "partition", "offset", epoch_us("timestamp") // 1000 AS arrival_ms,
           try(decode(value)) IS NOT NULL AS is_utf8,
           -- a truncated 4-byte sequence becomes U+FFFD and the byte after it
           -- is kept, as a Java decoder does
           CASE WHEN try(decode(value)) IS NOT NULL THEN try(decode(value))
                ELSE decode(from_hex(regexp_replace(hex(value),
                       '^((?:[0-9A-F]{2})*?)F09F98([0-7][0-9A-F])', '\1EFBFBD\2')), 'replace')
           END AS txt
    FROM topic_records
),
topic_candidates AS (
    SELECT *,
           regexp_extract(txt, '^\s*(\{.*\})', 1, 's') AS greedy,
           regexp_extract(txt, '^\s*(\{.*?\})', 1, 's') AS lazy
    FROM topic_text
),
topic_objects AS (
    SELECT topic, "partition", "offset", arrival_ms, is_utf8,
           CASE
             WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt::JSON
             WHEN greedy <> '' AND json_valid(greedy) THEN greedy::JSON
             WHEN lazy <> '' AND json_valid(lazy) THEN lazy::JSON
             WHEN greedy <> '' AND json_valid(replace(greedy, '''', '"')) THEN replace(greedy, '''', '"')::JSON
             WHEN lazy <> '' AND json_valid(replace(lazy, '''', '"')) THEN replace(lazy, '''', '"')::JSON
           END AS obj
    FROM topic_candidates
),
topic_fields AS (
    SELECT o.topic, o."partition", o."offset", o.arrival_ms, o.is_utf8,
           (SELECT arg_max(struct_pack(t := e.type, a := e.atom, v := e.value), e.id)
              FROM json_each(o.obj) e WHERE e.key = 'user_id') AS u,
           (SELECT arg_max(struct_pack(t := e.type, a := e.atom, v := e.value), e.id)
              FROM json_each(o.obj) e WHERE e.key = 'timestamp') AS ts,
           (SELECT arg_max(struct_pack(t := e.type, a := e.atom, v := e.value), e.id)
              FROM json_each(o.obj) e WHERE e.key = 'emoji') AS em
    FROM topic_objects o
),
topic_reactions AS (
    SELECT topic, "partition", "offset", arrival_ms,
           CASE WHEN u.t IN ('BIGINT', 'UBIGINT') THEN try_cast(u.a::VARCHAR AS BIGINT) END AS user_id,
           CASE WHEN ts.t IN ('BIGINT', 'UBIGINT') THEN try_cast(ts.a::VARCHAR AS BIGINT) END AS "timestamp",
           CASE WHEN NOT is_utf8 THEN NULL
                WHEN em.t = 'VARCHAR' THEN em.v ->> '$'
                WHEN em.t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN em.v::VARCHAR
           END AS emoji,
           CASE WHEN ts.t IN ('BIGINT', 'UBIGINT')
                 AND try_cast(ts.a::VARCHAR AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
                THEN try_cast(ts.a::VARCHAR AS BIGINT) END AS event_ms
    FROM topic_fields
)"""


def with_topic_reactions(sql: str) -> str:
    """Prefix a reference query (a SELECT, or more CTEs then a SELECT) with the
    decoded-topic CTEs."""
    body = sql.strip()
    joiner = "\n" if body.upper().startswith("SELECT") else ",\n"
    return "WITH " + DECODED_TOPIC_CTE.strip() + joiner + body


def sql_floor(expr: str, length: int) -> str:
    """DuckDB text for ``expr`` floored to a multiple of ``length`` (exact)."""
    return f"({expr} - ((({expr}) % {length}) + {length}) % {length})"
