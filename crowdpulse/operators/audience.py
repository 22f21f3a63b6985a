"""What the connected audience felt: a mood's reach and each viewer's messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdpulse.functions.time import floor_to
from crowdpulse.functions.wire import sse_frame
from crowdpulse.operators.decode import timed, with_user
from crowdpulse.operators.moods import UNMAPPED, expressed_moods
from crowdpulse.schemas import WINDOW_MS

STILL_OPEN = 1 << 62
DAY_MS = 86_400_000


def _next_start(ms: Column, length_ms: int) -> Column:
    """The first window start at or after ``ms``."""
    return floor_to(ms + F.lit(int(length_ms) - 1), length_ms)


def connected_viewers(intervals: DataFrame, length_ms: int) -> DataFrame:
    """Per viewer, disjoint spans ``[from_ms, until_ms)`` of window starts at
    which at least one of their connections was open.

    Connections that open in the same window are merged first, so a viewer has
    at most one row per window, however often they connect.
    """
    spans = (with_user(intervals)
             .select("user_id", _next_start(F.col("from_ms"), length_ms).alias("from_ms"),
                     F.coalesce(_next_start(F.col("until_ms"), length_ms), F.lit(STILL_OPEN))
                     .alias("until_ms"))
             .groupBy("user_id", "from_ms").agg(F.max("until_ms").alias("until_ms")))
    earlier = Window.partitionBy("user_id").orderBy("from_ms").rowsBetween(
        Window.unboundedPreceding, -1)
    covered = F.max("until_ms").over(earlier)
    return (spans.withColumn("covered", covered)
            .withColumn("from_ms", F.greatest("from_ms", "covered"))
            .where("from_ms < until_ms").drop("covered"))


def _running_total(changes: DataFrame) -> DataFrame:
    """``at_ms`` and the sum of ``change`` up to it, a day at a time."""
    changes = (changes.groupBy("at_ms").agg(F.sum("change").alias("change"))
               .withColumn("day", floor_to(F.col("at_ms"), DAY_MS)))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (changes.groupBy("day").agg(F.sum("change").alias("change"))
            .select("day", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried")))
    return changes.join(days, "day").select(
        "at_ms", (F.col("carried") + F.sum("change").over(Window.partitionBy("day").orderBy("at_ms")))
        .alias("total"))


def mood_reach(labelled: DataFrame, intervals: DataFrame, length_ms: int = 10000) -> DataFrame:
    """Share of the viewers connected at a window's start who sent each mood in it.

    A viewer counts once per mood, whatever their reactions and connections.
    The audience's size is a running total of viewers who come and go, so no
    connection is expanded into the windows that it spans.
    """
    viewers = connected_viewers(intervals, length_ms)
    sent = (timed(with_user(labelled)).where(F.col("mood") != UNMAPPED)
            .select("user_id", floor_to(F.col("event_ms"), length_ms).alias("window_start_ms"), "mood")
            .distinct())
    reached = (sent.join(viewers, "user_id")
               .where("from_ms <= window_start_ms and window_start_ms < until_ms")
               .groupBy("window_start_ms", "mood").agg(F.count(F.lit(1)).alias("viewers")))
    changes = (viewers.select(F.col("from_ms").alias("at_ms"), F.lit(1).alias("change"))
               .unionByName(viewers.where(F.col("until_ms") < STILL_OPEN)
                            .select(F.col("until_ms").alias("at_ms"), F.lit(-1).alias("change")))
               # windows in which nobody comes or goes need a total, too
               .unionByName(reached.select(F.col("window_start_ms").alias("at_ms"),
                                           F.lit(0).alias("change"))))
    audience = _running_total(changes).select(F.col("at_ms").alias("window_start_ms"),
                                              F.col("total").alias("audience"))
    return reached.join(audience, "window_start_ms").select(
        "window_start_ms", "mood", "viewers", "audience",
        (F.col("viewers") / F.col("audience")).alias("share"))


def personal_mood_feed(labelled: DataFrame, intervals: DataFrame,
                       length_ms: int = WINDOW_MS) -> DataFrame:
    """Messages that tell viewers how much of the crowd shared their mood.

    When a window ends, each viewer who expressed a mapped mood in it gets one
    message per mood on every connection they have open.
    """
    own = (with_user(expressed_moods(labelled, length_ms)).where(F.col("mood") != UNMAPPED)
           .withColumn("emitted_ms", F.col("window_start_ms") + F.lit(int(length_ms))))
    text = F.to_json(F.struct("mood", F.col("crowd_count").alias("count"), "reactions"))
    return (own.join(intervals.select("subscriber_id", "user_id", "from_ms", "until_ms"), "user_id")
            .where("from_ms <= emitted_ms and (until_ms is null or emitted_ms < until_ms)")
            .select("subscriber_id", "user_id", "emitted_ms", "mood", "crowd_count", "reactions",
                    sse_frame(text).alias("frame")))
