"""Message signing queries and jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdpulse.operators import signing as S
from crowdpulse.sources.tables import read_table


def _keys(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "signing_keys")


def signed_messages(spark: SparkSession, folder: str, key_id: int | None = None) -> DataFrame:
    """Each requested message signed with the key in use (or ``key_id``)."""
    keys = _keys(spark, folder)
    key = (S.current_key(keys) if key_id is None
           else keys.where(F.col("key_id") == F.lit(int(key_id))).select("key_id", "secret"))
    requests = read_table(spark, folder, "sign_requests")
    return S.sign_with_key(requests, key).select(
        "request_id", "user_id", "message", "requested_at", "key_id", "signature")


def key_rotation_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Each request signed with the key in force when it was made."""
    return S.sign_with_rotation(read_table(spark, folder, "sign_requests"), _keys(spark, folder))


def document_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in messages from the shared documents table, signed at scale with
    the key currently in use from the key table."""
    docs = read_table(spark, folder, "documents").select(
        F.col("doc_id").alias("message_id"), F.col("text").alias("message"))
    return S.sign_with_key(docs, S.current_key(_keys(spark, folder))).select(
        "message_id", "signature")


def write_signed(signed: DataFrame, table_path: str) -> None:
    """Store signed messages; rerunning rewrites the same rows (overwrite)."""
    signed.write.mode("overwrite").parquet(table_path)


# Reference SQL (DuckDB) for HMAC-SHA256 under the key table, used by the
# tests: the key block XORed with 0x36 and 0x5c byte by byte, then two sha256.
KEY_PADS_CTE = r"""
key_blocks AS (
    SELECT key_id, created_at, retired_at,
           rpad(hex(CASE WHEN octet_length(secret) > 64 THEN unhex(sha256(secret)) ELSE secret END),
                128, '0') AS h
    FROM signing_keys),
key_pads AS (
    SELECT key_id, created_at, retired_at,
           unhex(list_aggr([lpad(printf('%02x', xor(('0x' || substr(h, 2 * i + 1, 2))::INTEGER, 54)), 2, '0')
                            FOR i IN range(64)], 'string_agg', '')) AS ipad,
           unhex(list_aggr([lpad(printf('%02x', xor(('0x' || substr(h, 2 * i + 1, 2))::INTEGER, 92)), 2, '0')
                            FOR i IN range(64)], 'string_agg', '')) AS opad
    FROM key_blocks),
current_key AS (
    SELECT * FROM key_pads
    WHERE key_id = (SELECT arg_max(key_id, (created_at, key_id)) FROM signing_keys
                    WHERE retired_at IS NULL))"""

_HMAC = "sha256(k.opad || unhex(sha256(k.ipad || encode({msg}))))"

SIGNED_MESSAGES_SQL = "WITH " + KEY_PADS_CTE.strip() + f"""
SELECT r.request_id, r.user_id, r.message, r.requested_at, k.key_id,
       CASE WHEN r.message IS NOT NULL THEN {_HMAC.format(msg='r.message')} END AS signature
FROM sign_requests r, current_key k"""

DOCUMENT_SIGNATURES_SQL = "WITH " + KEY_PADS_CTE.strip() + f"""
SELECT d.doc_id AS message_id,
       CASE WHEN d.text IS NOT NULL THEN {_HMAC.format(msg='d.text')} END AS signature
FROM documents d, current_key k"""

KEY_ROTATION_SIGNATURES_SQL = "WITH " + KEY_PADS_CTE.strip() + f""",
in_force AS (
    SELECT r.request_id, r.message,
           (SELECT arg_max(p.key_id, (p.created_at, p.key_id)) FROM key_pads p
             WHERE p.created_at <= r.requested_at
               AND (p.retired_at IS NULL OR r.requested_at < p.retired_at)) AS key_id
    FROM sign_requests r)
SELECT f.request_id, f.key_id,
       CASE WHEN f.message IS NOT NULL AND f.key_id IS NOT NULL
            THEN {_HMAC.format(msg='f.message')} END AS signature
FROM in_force f LEFT JOIN key_pads k ON f.key_id = k.key_id"""
