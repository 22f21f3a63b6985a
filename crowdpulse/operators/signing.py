"""Signing requested messages with the key in force."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdpulse.functions.hmac import hmac_sha256_hex, key_pads
from crowdpulse.functions.time import floor_to


def current_key(signing_keys: DataFrame) -> DataFrame:
    """The key in use: not retired (latest created, then largest id, if several)."""
    live = signing_keys.where(F.col("retired_at").isNull())
    return (live.groupBy().agg(F.max_by(F.struct("key_id", "secret"),
                                        F.struct("created_at", "key_id")).alias("k"))
            .select("k.key_id", "k.secret").where(F.col("key_id").isNotNull()))


def sign_with_key(requests: DataFrame, key: DataFrame, message_col: str = "message") -> DataFrame:
    """Sign every request with the single key row of ``key`` (key_id, secret).

    The padded key blocks are scalar subqueries over the key table: computed
    once, never shuffled, and never spelled out in the plan.
    """
    pads = key_pads(key)
    key_id = pads.select("key_id").scalar()
    ipad, opad = pads.select("ipad_key").scalar(), pads.select("opad_key").scalar()
    return (requests.withColumn("key_id", key_id)
            .withColumn("signature", F.when(key_id.isNotNull(),
                                            hmac_sha256_hex(ipad, opad, F.col(message_col)))))


def sign_with_rotation(requests: DataFrame, signing_keys: DataFrame) -> DataFrame:
    """Sign each request with the key in force when it was made.

    A key is in force from ``created_at`` until ``retired_at`` (open when
    null); among several, the latest created, then the largest id, wins.  Keys
    are listed by the days on which they were in force, so a request meets the
    few keys of its own day in one lookup and is never moved to compare it with
    others.  Returns one row per request.
    """
    day = 24 * 3600 * 1000
    dated = requests.select("request_id", "requested_at", "message", floor_to(
        F.unix_millis("requested_at"), day).alias("day"))
    # Keys without an end are listed up to the last request only.
    span = dated.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    first, last = span.select("first").scalar(), span.select("last").scalar()
    keys = key_pads(signing_keys.where("created_at IS NOT NULL")).withColumns({
        "from_day": F.greatest(floor_to(F.unix_millis("created_at"), day), first),
        "last_day": F.least(floor_to(F.unix_millis("retired_at"), day), last)})
    daily = (keys.where("from_day <= last_day")
             .withColumn("day", F.explode(F.sequence("from_day", "last_day", F.lit(day))))
             .groupBy("day").agg(F.collect_list(F.struct(
                 "created_at", "key_id", "retired_at", "ipad_key", "opad_key")).alias("keys")))
    time = F.col("requested_at")
    in_force = F.array_max(F.filter("keys", lambda k: (k["created_at"] <= time) & (
        k["retired_at"].isNull() | (time < k["retired_at"]))))
    return dated.join(daily, "day", "left").withColumn("k", in_force).select(
        "request_id", F.col("k.key_id").alias("key_id"),
        F.when(F.col("k.key_id").isNotNull(),
               hmac_sha256_hex(F.col("k.ipad_key"), F.col("k.opad_key"), F.col("message")))
        .alias("signature"))
