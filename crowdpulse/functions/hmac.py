"""HMAC-SHA256 (RFC 2104) as column expressions over ``sha2``.

HMAC(K, m) = H((K0 xor opad) || H((K0 xor ipad) || m)), where K0 is the key
zero-padded to the 64-byte block (a longer key is hashed first), ipad is
0x36 and opad 0x5c repeated.  The padded keys depend only on the key, so they
are derived once per key row (``key_pads``) and joined to messages; the
per-message work is two ``sha2`` calls.  Keys stay data in a table and never
appear as literals in query plans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 64


def _block_key(secret: Column) -> Column:
    hashed = F.unhex(F.sha2(secret, 256))
    key = F.when(F.octet_length(secret) > BLOCK, hashed).otherwise(secret)
    return F.rpad(key, BLOCK, F.lit(b"\x00"))


def _xor_bytes(block: Column, pad: int) -> Column:
    """Each byte of a 64-byte binary XORed with ``pad``, via its hex digits."""
    hexed = F.hex(block)
    byte_values = F.transform(
        F.sequence(F.lit(0), F.lit(BLOCK - 1)),
        lambda i: F.lpad(F.hex(F.conv(hexed.substr(i * 2 + 1, F.lit(2)), 16, 10)
                               .cast("int").bitwiseXOR(F.lit(pad))), 2, "0"))
    return F.unhex(F.array_join(byte_values, ""))


def key_pads(keys: DataFrame, secret_col: str = "secret") -> DataFrame:
    """Add ``ipad_key`` and ``opad_key`` (K0 xor ipad, K0 xor opad) per key row."""
    block = _block_key(F.col(secret_col))
    return (keys.withColumn("_block", block)
            .withColumn("ipad_key", _xor_bytes(F.col("_block"), 0x36))
            .withColumn("opad_key", _xor_bytes(F.col("_block"), 0x5C))
            .drop("_block"))


def hmac_sha256_hex(ipad_key: Column, opad_key: Column, message: Column) -> Column:
    """Lower-case hex HMAC-SHA256 of a string's UTF-8 bytes (null for null)."""
    inner = F.unhex(F.sha2(F.concat(ipad_key, F.encode(message, "UTF-8")), 256))
    return F.when(message.isNotNull(), F.sha2(F.concat(opad_key, inner), 256))
