"""The flagship count run on stand-in reactions made from the shared events table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdpulse.functions.time import epoch_ms_of_utc_wall_clock, floor_to
from crowdpulse.operators.counts import windowed_emoji_counts
from crowdpulse.plans.common import sql_floor
from crowdpulse.sources.tables import read_table

# Emoji standing in for each event type: click, purchase, signup and error;
# every other type (or none) waves.
EVENT_EMOJI = {"click": "😂", "purchase": "😀", "signup": "😍", "error": "😡"}
OTHER_EMOJI = "👋"


def standin_reactions(events: DataFrame) -> DataFrame:
    """One reaction per event: epoch-ms time of ``ts`` (read as UTC) and an emoji."""
    emoji = F.lit(OTHER_EMOJI)
    for kind, face in reversed(list(EVENT_EMOJI.items())):
        emoji = F.when(F.col("event_type") == F.lit(kind), F.lit(face)).otherwise(emoji)
    return events.select("event_id", "user_id",
                         epoch_ms_of_utc_wall_clock(F.col("ts")).alias("event_ms"),
                         emoji.alias("emoji"))


def event_reaction_counts(spark: SparkSession, folder: str, length_ms: int = 2000) -> DataFrame:
    """Flagship windowed emoji counts over stand-in reactions."""
    return windowed_emoji_counts(standin_reactions(read_table(spark, folder, "events")), length_ms)


STANDIN_CTE = """standin AS (
  SELECT event_id, user_id, epoch_us(ts) // 1000 - CASE WHEN epoch_us(ts) % 1000 < 0 THEN 1 ELSE 0 END
           AS event_ms,
         CASE event_type WHEN 'click' THEN '😂' WHEN 'purchase' THEN '😀' WHEN 'signup' THEN '😍'
                         WHEN 'error' THEN '😡' ELSE '👋' END AS emoji
  FROM events WHERE ts IS NOT NULL)"""

EVENT_REACTION_COUNTS_SQL = "WITH " + STANDIN_CTE + f"""
SELECT {sql_floor('event_ms', 2000)} AS window_start_ms, {sql_floor('event_ms', 2000)} + 2000 AS window_end_ms,
       emoji, count(*) AS "count"
FROM standin GROUP BY ALL"""


def event_segment_counts(spark: SparkSession, folder: str, length_ms: int = 3600000) -> DataFrame:
    """Stand-in reactions per hour, customer region and emoji."""
    reactions = standin_reactions(read_table(spark, folder, "events")).where(
        F.col("event_ms").isNotNull())
    customer = read_table(spark, folder, "customer").select(
        F.col("c_custkey").alias("user_id"), F.col("c_nationkey").alias("n_nationkey"))
    nation = read_table(spark, folder, "nation").select("n_nationkey", F.col("n_regionkey").alias(
        "r_regionkey"))
    region = read_table(spark, folder, "region").select("r_regionkey", "r_name")
    # The geography chain is resolved on the small dimension side first, then
    # joined to the facts once.
    segments = customer.join(nation, "n_nationkey", "left").join(region, "r_regionkey", "left")
    joined = reactions.join(segments.select("user_id", "r_name"), "user_id", "left")
    return (joined.groupBy(floor_to(F.col("event_ms"), length_ms).alias("window_start_ms"),
                           F.coalesce(F.col("r_name"), F.lit("unknown")).alias("segment"), "emoji")
            .agg(F.count(F.lit(1)).alias("count")))


EVENT_SEGMENT_COUNTS_SQL = "WITH " + STANDIN_CTE + f"""
SELECT {sql_floor('s.event_ms', 3600000)} AS window_start_ms, coalesce(r.r_name, 'unknown') AS segment,
       s.emoji, count(*) AS "count"
FROM standin s LEFT JOIN customer c ON s.user_id = c.c_custkey
     LEFT JOIN nation n ON c.c_nationkey = n.n_nationkey
     LEFT JOIN region r ON n.n_regionkey = r.r_regionkey
GROUP BY ALL"""
