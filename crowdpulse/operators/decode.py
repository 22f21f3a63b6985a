"""Decoding the submission topic into reactions.

A landed topic can hold the same record twice (same topic, partition and
offset); a producer retry is a *different* record with equal key and value.
Copies are removed on the record key before counting, retries are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdpulse.functions.time import epoch_ms
from crowdpulse.functions.wire import (decode_value, event_time_from_epoch, parse_payload,
                                      reaction_fields)
from crowdpulse.schemas import RECORD_KEY

REACTION_COLUMNS = ["topic", "partition", "offset", "arrival_ms", "user_id",
                    "timestamp", "emoji", "event_ms"]


def decode_records(records: DataFrame, unit: str = "ms", carry=()) -> DataFrame:
    """Decode envelopes into reaction columns (no deduplication).

    ``carry`` names envelope columns (such as ``key`` or ``value``) to keep.
    """
    text = decode_value(F.col("value"))
    # The payload is parsed once into a column, and the fields come out of a
    # one-row generator over it: a filter on them (say event_ms IS NOT NULL)
    # then stays above the parse instead of being pushed below it as a second
    # copy of the JSON parse.
    return (records
            .select("topic", "partition", "offset", "value", *carry,
                    epoch_ms(F.col("timestamp")).alias("arrival_ms"),
                    parse_payload(text).alias("_parsed"))
            .select("topic", "partition", "offset", "arrival_ms", *carry,
                    F.inline(F.array(reaction_fields(F.col("_parsed"), text))))
            .select("topic", "partition", "offset", "arrival_ms", "user_id", "timestamp",
                    "emoji", event_time_from_epoch(F.col("timestamp"), unit).alias("event_ms"),
                    *carry))


def topic_reactions(topic: DataFrame, unit: str = "ms", columns=None) -> DataFrame:
    """Decoded reactions, one per distinct topic record.

    Landed copies of a record are identical rows, so they are removed with a
    hash ``distinct`` over the record key and the decoded columns a query
    asks for (``columns``; all when None).  Decoding runs before that shuffle,
    so only narrow decoded columns cross the network, and a record copied many
    times collapses in the map-side partial aggregate.
    """
    wanted = set(columns) if columns is not None else set(REACTION_COLUMNS)
    keep = [c for c in REACTION_COLUMNS if c in wanted or c in RECORD_KEY]
    return decode_records(topic, unit).select(*keep).distinct()


def with_user(reactions: DataFrame) -> DataFrame:
    """Reactions that name a user: a null or 0 user_id (a missing field
    filled in by the intake) is nobody."""
    return reactions.where(F.col("user_id").isNotNull() & (F.col("user_id") != 0))


def timed(reactions: DataFrame) -> DataFrame:
    """Reactions with an event time."""
    return reactions.where(F.col("event_ms").isNotNull())
