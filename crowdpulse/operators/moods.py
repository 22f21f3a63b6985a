"""Crowd mood: the mood taxonomy joined to reactions, and reports over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdpulse.functions.time import floor_to
from crowdpulse.operators.decode import with_user
from crowdpulse.schemas import WINDOW_MS

UNMAPPED = "Unmapped"


def mood_dimension(mood_sets: DataFrame) -> DataFrame:
    """The taxonomy as one (emoji, mood) row per emoji.

    ``mood_sets`` holds a mood and its emoji list.  Should an emoji be listed
    under two moods, the alphabetically first mood keeps it, so the lookup
    never multiplies reactions.
    """
    return (mood_sets.select("mood", F.explode("emoji").alias("emoji"))
            .where(F.col("emoji").isNotNull())
            .groupBy("emoji").agg(F.min("mood").alias("mood")))


def mood_lookup(reactions: DataFrame, moods: DataFrame) -> DataFrame:
    """Label each reaction with its mood (exact emoji match) or ``Unmapped``.

    The taxonomy is a configuration table of a few dozen emoji, so it is
    broadcast: the reaction side is never shuffled for the lookup.
    """
    return (reactions.join(F.broadcast(moods), "emoji", "left")
            .withColumn("mood", F.coalesce(F.col("mood"), F.lit(UNMAPPED))))


def crowd_mood(labelled: DataFrame, length_ms: int = WINDOW_MS) -> DataFrame:
    """Reactions per mood in tumbling event-time windows."""
    start = floor_to(F.col("event_ms"), length_ms)
    return (labelled.where(F.col("event_ms").isNotNull())
            .groupBy(start.alias("window_start_ms"), "mood")
            .agg(F.count(F.lit(1)).alias("count"))
            .select("window_start_ms",
                    (F.col("window_start_ms") + F.lit(int(length_ms))).alias("window_end_ms"),
                    "mood", "count"))


def dominant_mood(mood_counts: DataFrame, keys: tuple[str, ...] = ("window_start_ms",)
                  ) -> DataFrame:
    """Leading mapped mood per group (a window by default; ties to the first
    name) and its share of the group's mapped reactions."""
    mapped = mood_counts.where(F.col("mood") != UNMAPPED)
    return (mapped.groupBy(*keys)
            .agg(F.min_by(F.struct("mood", "count"),
                          F.struct((-F.col("count")).alias("neg"), F.col("mood"))).alias("top"),
                 F.sum("count").alias("mapped"))
            .select(*keys, F.col("top.mood").alias("mood"),
                    F.col("top.count").alias("count"), F.col("mapped").cast("long").alias("mapped"),
                    (F.col("top.count") / F.col("mapped")).alias("share")))


def reaction_intensity(counts: DataFrame) -> DataFrame:
    """Each emoji's share of its window and its rank (count desc, emoji asc,
    null last).  Windows hold one row per emoji sent in them."""
    per_window = Window.partitionBy("window_start_ms")
    order = per_window.orderBy(F.col("count").desc(), F.col("emoji").asc_nulls_last())
    return counts.select(
        "window_start_ms", "emoji", "count",
        (F.col("count") / F.sum("count").over(per_window)).alias("share"),
        F.row_number().over(order).cast("int").alias("rank"))


def user_mood_profile(labelled: DataFrame) -> DataFrame:
    """Per user: reactions, mapped reactions, most expressed mood and its share."""
    per_mood = (labelled.where(F.col("user_id").isNotNull())
                .groupBy("user_id", "mood").agg(F.count(F.lit(1)).alias("n")))
    is_mapped = F.col("mood") != UNMAPPED
    top = F.min_by(F.when(is_mapped, F.struct("mood", "n")),
                   F.when(is_mapped, F.struct((-F.col("n")).alias("neg"), F.col("mood"))))
    return (per_mood.groupBy("user_id")
            .agg(F.sum("n").cast("long").alias("reactions"),
                 F.sum(F.when(is_mapped, F.col("n")).otherwise(0)).cast("long").alias("mapped"),
                 top.alias("top"))
            .select("user_id", "reactions", "mapped", F.col("top.mood").alias("top_mood"),
                    F.when(F.col("mapped") > 0, F.col("top.n") / F.col("mapped"))
                    .alias("top_share")))


def expressed_moods(labelled: DataFrame, length_ms: int = WINDOW_MS) -> DataFrame:
    """Each mood that a user expressed in a window, with how many of the crowd's
    reactions had it (``crowd_count``) and how many the window has in all
    (``reactions``).

    Reactions are counted once per user, window and mood.  Both the crowd's
    totals and the users' rows come from that one table, so the reactions are
    read once: its condition on the user involves the count, which keeps it from
    being pushed below the shared shuffle.
    """
    counts = (labelled.where(F.col("event_ms").isNotNull())
              .groupBy("user_id", floor_to(F.col("event_ms"), length_ms).alias("window_start_ms"),
                       "mood").agg(F.count(F.lit(1)).alias("n")))
    crowd = (counts.groupBy("window_start_ms", "mood").agg(F.sum("n").alias("crowd_count"))
             .withColumn("reactions",
                         F.sum("crowd_count").over(Window.partitionBy("window_start_ms"))))
    return (counts.where(F.when(F.col("user_id").isNotNull(), F.col("n")) > 0).drop("n")
            .join(crowd, ["window_start_ms", "mood"]))


def audience_agreement(labelled: DataFrame, length_ms: int = WINDOW_MS) -> DataFrame:
    """For each window and mood a user expressed, the crowd's share of that mood."""
    return expressed_moods(labelled, length_ms).select(
        "user_id", "window_start_ms", "mood", "crowd_count",
        (F.col("crowd_count") / F.col("reactions")).alias("crowd_share"))


def unmapped_emoji_affinity(labelled: DataFrame, min_senders: int = 5) -> DataFrame:
    """Suggest a mood for each popular unmapped emoji from its senders' moods.

    Joins (emoji, sender) pairs to (sender, mood) pairs on the sender; a sender
    contributes at most one row per mood, so the join grows with the number of
    moods, never with the sender's reaction count.
    """
    people = with_user(labelled)
    unmapped = (people.where((F.col("mood") == F.lit(UNMAPPED)) & F.col("emoji").isNotNull()
                             & (F.col("emoji") != ""))
                .select("emoji", "user_id").distinct())
    senders = (unmapped.groupBy("emoji").agg(F.count(F.lit(1)).alias("senders"))
               .where(F.col("senders") >= F.lit(int(min_senders))))
    user_moods = (people.where(F.col("mood") != F.lit(UNMAPPED))
                  .select("user_id", "mood").distinct())
    support = (unmapped.join(senders.select("emoji"), "emoji")
               .join(user_moods, "user_id")
               .groupBy("emoji", "mood").agg(F.count(F.lit(1)).alias("support")))
    best = support.groupBy("emoji").agg(F.min_by(
        F.struct("mood", "support"),
        F.struct((-F.col("support")).alias("neg"), F.col("mood"))).alias("best"))
    return (senders.join(best, "emoji", "left")
            .select("emoji", "senders", F.col("best.mood").alias("mood"),
                    F.coalesce(F.col("best.support"), F.lit(0)).cast("long").alias("support"),
                    (F.coalesce(F.col("best.support"), F.lit(0)) / F.col("senders"))
                    .alias("confidence")))


def segment_mood_share(labelled: DataFrame, segment_col: str = "country") -> DataFrame:
    """Moods per segment over the whole show, with each mood's share."""
    counts = labelled.groupBy(segment_col, "mood").agg(F.count(F.lit(1)).alias("count"))
    return counts.withColumn(
        "share", F.col("count") / F.sum("count").over(Window.partitionBy(segment_col)))


def rollup_counts(labelled: DataFrame, length_ms: int = 3600000) -> DataFrame:
    """Hourly totals per mood with per-hour and overall subtotals (ROLLUP)."""
    hour = floor_to(F.col("event_ms"), length_ms).alias("hour_start_ms")
    return (labelled.where(F.col("event_ms").isNotNull())
            .rollup(hour, "mood")
            .agg(F.count(F.lit(1)).alias("count"), F.grouping_id().alias("gid"))
            .select(F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
                    .cast("int").alias("level"),
                    "hour_start_ms", "mood", "count"))


def highlight_moods(alerts: DataFrame, labelled: DataFrame, after_ms: int = 60000,
                    length_ms: int = 10000) -> DataFrame:
    """The crowd's mood mix in the ``after_ms`` starting at each spike alert.

    Mood counts are first reduced to one row per ``length_ms`` window and
    mood; each alert then takes the windows in [start, start + after_ms),
    which it finds by an equi-join on the window starts it covers (a handful
    per alert), never by comparing alerts with every window.
    """
    per_window = (labelled.where(F.col("event_ms").isNotNull())
                  .groupBy(floor_to(F.col("event_ms"), length_ms).alias("w"), "mood")
                  .agg(F.count(F.lit(1)).alias("n")))
    steps = -(-int(after_ms) // int(length_ms))
    covered = alerts.select(
        F.col("window_start_ms"), F.col("emoji"),
        F.explode(F.sequence(F.col("window_start_ms"),
                             F.col("window_start_ms") + F.lit((steps - 1) * int(length_ms)),
                             F.lit(int(length_ms)).cast("long"))).alias("w"))
    mix = (covered.join(per_window, "w")
           .groupBy("window_start_ms", "emoji", "mood").agg(F.sum("n").cast("long").alias("count")))
    return mix.withColumn("share", F.col("count") / F.sum("count").over(
        Window.partitionBy("window_start_ms", "emoji")))
