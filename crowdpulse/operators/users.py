"""Per-user behaviour: bursts of reactions and emoji sent together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdpulse.functions.time import floor_to
from crowdpulse.operators.decode import timed, with_user
from crowdpulse.operators.moods import UNMAPPED


def burst_starts(reactions: DataFrame, label: str, gap_ms: int = 30000) -> DataFrame:
    """Each user's reactions with the ``start_ms`` of their burst, counted by ``label``.

    A burst is a run of one user's reactions whose consecutive gaps are at most
    ``gap_ms``; equal times share a burst.  Each user's timeline is cut into
    buckets as wide as the gap, so the reactions of a bucket are always in one
    burst.  They are shuffled by (user, bucket) and counted there per ``label``:
    ``n`` of them, the last at ``last_ms``.  Only these counts meet by user, so a
    heavy account brings a row per bucket and label, however much it sends.  A
    count opens a burst when its first reaction comes more than the gap after
    all reactions before it.

    The result is partitioned by user: grouping it by burst needs no shuffle.
    """
    counted = (timed(with_user(reactions))
               .select("user_id", "event_ms", label, floor_to(F.col("event_ms"), gap_ms).alias("b"))
               .repartition("user_id", "b").groupBy("user_id", "b", label)
               .agg(F.min("event_ms").alias("first_ms"), F.max("event_ms").alias("last_ms"),
                    F.count(F.lit(1)).alias("n")))
    in_order = Window.partitionBy("user_id").orderBy("first_ms")
    before = F.max("last_ms").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = before.isNull() | (F.col("first_ms") - before > F.lit(int(gap_ms)))
    return (counted.withColumn("opened_ms", F.when(opens, F.col("first_ms")))
            .select("user_id", F.max("opened_ms").over(in_order).alias("start_ms"), label,
                    "last_ms", "n"))


def reaction_bursts(reactions: DataFrame, gap_ms: int = 30000) -> DataFrame:
    """Per user, runs of reactions whose consecutive gaps are at most ``gap_ms``.

    A burst's counts are sorted by emoji, so that its last row's rank is the
    number of different emoji (less one if some are null).
    """
    by_emoji = Window.partitionBy("user_id", "start_ms").orderBy("emoji")
    burst = by_emoji.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    no_emoji = F.max(F.col("emoji").isNull().cast("int")).over(burst)
    return (burst_starts(reactions, "emoji", gap_ms)
            .select("user_id", "start_ms",
                    (F.max("last_ms").over(burst) + F.lit(int(gap_ms))).alias("end_ms"),
                    F.sum("n").over(burst).alias("reactions"),
                    (F.dense_rank().over(by_emoji) - no_emoji).cast("long").alias("distinct_emoji"),
                    F.lead("n").over(by_emoji).isNull().alias("is_last"))
            .where("is_last").drop("is_last"))


def viewer_journey(labelled: DataFrame, gap_ms: int = 30000) -> DataFrame:
    """Per user, the start and the leading mood of each burst, in time order.

    A burst's mood is the one with most of its mapped reactions (ties to the
    first name), or ``Unmapped`` when it has none.
    """
    moods = burst_starts(labelled, "mood", gap_ms).withColumn(
        "n", F.sum("n").over(Window.partitionBy("user_id", "start_ms", "mood")))
    bursts = moods.groupBy("user_id", "start_ms").agg(F.min_by(
        "mood", F.struct(F.col("mood") == UNMAPPED, -F.col("n"), "mood")).alias("mood"))
    steps = F.sort_array(F.collect_list(F.struct("start_ms", "mood")))
    return (bursts.groupBy("user_id").agg(steps.alias("steps"))
            .select("user_id", F.col("steps.start_ms").alias("start_ms"),
                    F.col("steps.mood").alias("moods")))


def emoji_cooccurrence(reactions: DataFrame, length_ms: int = 10000) -> DataFrame:
    """Units (one user in one window) in which two different emoji were sent.

    Each unit's emoji are made distinct first; the self-join on the unit then
    emits each unordered pair of a unit once, and every emitted pair is one
    unit of its output count.  Units are keyed by user and window, so a heavy
    account spreads over its windows.
    """
    units = (timed(with_user(reactions)).where(F.col("emoji").isNotNull())
             .select("user_id", floor_to(F.col("event_ms"), length_ms).alias("w"), "emoji")
             .distinct())
    a = units.select("user_id", "w", F.col("emoji").alias("emoji_a"))
    b = units.select("user_id", "w", F.col("emoji").alias("emoji_b"))
    pairs = a.join(b, ["user_id", "w"]).where(F.col("emoji_a") < F.col("emoji_b"))
    return pairs.groupBy("emoji_a", "emoji_b").agg(F.count(F.lit(1)).alias("together"))


def user_engagement(reactions: DataFrame, gap_ms: int = 30000, minute_ms: int = 60000
                    ) -> DataFrame:
    """Per user: reactions, bursts, active minutes and reactions per active
    minute, first and last event time, to tell steady viewers from bursty ones.

    Bursts come from ``reaction_bursts`` (split by user and time bucket);
    active minutes are distinct (user, minute) pairs, counted after a
    map-side partial aggregate.
    """
    timed_users = timed(with_user(reactions))
    bursts = reaction_bursts(reactions, gap_ms).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("bursts"))
    per_user = timed_users.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reactions"),
        F.count_distinct(floor_to(F.col("event_ms"), minute_ms)).alias("active_minutes"),
        F.min("event_ms").alias("first_event_ms"), F.max("event_ms").alias("last_event_ms"))
    return per_user.join(bursts, "user_id").select(
        "user_id", "reactions", "bursts", "active_minutes",
        (F.col("reactions") / F.col("active_minutes")).alias("reactions_per_active_minute"),
        "first_event_ms", "last_event_ms")


def emoji_retention(reactions: DataFrame, span_ms: int = 600000) -> DataFrame:
    """Per emoji: users who first sent it in some span, and how many of them
    sent it again in the next span.

    Reactions are reduced to distinct (emoji, user, span) rows first; each
    user's first span per emoji is an aggregate, and the "again" test is a
    semi-join on (emoji, user, next span), so no user's history is gathered in
    one place.
    """
    spans = (timed(with_user(reactions)).where(F.col("emoji").isNotNull())
             .select("emoji", "user_id", floor_to(F.col("event_ms"), span_ms).alias("span"))
             .distinct())
    first = spans.groupBy("emoji", "user_id").agg(F.min("span").alias("first_span"))
    again = first.join(spans.select("emoji", "user_id",
                                    (F.col("span") - F.lit(int(span_ms))).alias("first_span")),
                       ["emoji", "user_id", "first_span"], "left_semi")
    totals = first.groupBy("emoji").agg(F.count(F.lit(1)).alias("first_users"))
    kept = again.groupBy("emoji").agg(F.count(F.lit(1)).alias("retained"))
    return (totals.join(kept, "emoji", "left")
            .select("emoji", "first_users",
                    F.coalesce("retained", F.lit(0)).cast("long").alias("retained"),
                    (F.coalesce("retained", F.lit(0)) / F.col("first_users")).alias("retention")))
