"""Repaired clocks, broadcast delay and what the connected audience felt, on
small tables made up for the tests."""

from crowdpulse.operators.audience import connected_viewers, mood_reach, personal_mood_feed
from crowdpulse.operators.moods import audience_agreement, mood_dimension, mood_lookup
from crowdpulse.operators.users import viewer_journey
from crowdpulse.plans.common import reactions
from crowdpulse.sources.tables import read_table

NOW = 1_779_000_000_000
ARCHIVED = ("topic string, partition int, offset long, arrival_ms long, user_id long, timestamp long, "
            "emoji string, event_ms long, arrival_hour_ms long")


def test_viewers_count_once_however_they_connect(spark):
    intervals = spark.createDataFrame(
        [(1, 1_000, 25_000), (1, 5_000, 41_000), (1, 60_000, None), (1, 70_000, 80_000),
         (2, 10_000, 10_000), (2, 11_000, 19_000), (3, 10_000, None), (None, 0, None), (0, 0, None)],
        "user_id long, from_ms long, until_ms long")
    spans = connected_viewers(intervals, 10_000).collect()
    present = {(r["user_id"], w) for r in spans for w in range(0, 100_000, 10_000)
               if r["from_ms"] <= w < r["until_ms"]}
    assert present == {(1, w * 10_000) for w in (1, 2, 3, 4, 6, 7, 8, 9)} | {
        (3, w * 10_000) for w in range(1, 10)}
    assert sum(sum(r["from_ms"] <= w < r["until_ms"] for r in spans)
               for w in range(0, 100_000, 10_000)) == len(present)

    sent = spark.createDataFrame(
        [(1, 10_500, "joy"), (1, 11_000, "joy"), (3, 50_000, "joy"), (2, 12_000, "joy"),
         (3, 99_000_000_000, "awe"), (3, 10_000, "Unmapped"), (None, 10_000, "joy")],
        "user_id long, event_ms long, mood string")
    got = {(r["window_start_ms"], r["mood"]): (r["viewers"], r["audience"])
           for r in mood_reach(sent, intervals, 10_000).collect()}
    assert got == {(10_000, "joy"): (1, 2), (50_000, "joy"): (1, 1), (99_000_000_000, "awe"): (1, 2)}


def test_journeys_and_personal_messages(spark):
    sent = spark.createDataFrame(
        [(1, 90_000, "awe"), (1, 500, "joy"), (1, 900, "awe"), (1, 950, "Unmapped"), (1, 990, "Unmapped"),
         (2, 1_000, "Unmapped"), (None, 700, "joy"), (0, 700, "joy")],
        "user_id long, event_ms long, mood string")
    journeys = {r["user_id"]: (r["start_ms"], r["moods"]) for r in viewer_journey(sent).collect()}
    assert journeys == {1: ([500, 90_000], ["awe", "awe"]), 2: ([1_000], ["Unmapped"])}
    open_at = spark.createDataFrame([(7, 1, 2_000, 2_001), (8, 1, 0, 2_000), (9, 1, 2_001, None), (5, None, 0, None)],
                                    "subscriber_id long, user_id long, from_ms long, until_ms long")
    frames = sorted((r["subscriber_id"], r["frame"]) for r in personal_mood_feed(sent, open_at).collect())
    assert frames == [(7, 'data: {"mood":"awe","count":1,"reactions":7}\n\n'),
                      (7, 'data: {"mood":"joy","count":3,"reactions":7}\n\n'),
                      (9, 'data: {"mood":"awe","count":1,"reactions":1}\n\n')]


def test_agreement_reads_the_topic_once(spark, data_root):
    folder = f"{data_root}/sf0.001"
    labelled = mood_lookup(reactions(spark, folder, ["user_id", "event_ms", "emoji"]),
                           mood_dimension(read_table(spark, folder, "mood_sets")))
    found = audience_agreement(labelled)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("reaction_topic") == 1


def test_journey_sums_a_mood_over_a_long_burst(spark):
    """A burst's moods are counted over all of it, whatever order its rows come in."""
    sent = [(1, t, mood) for t, mood in [
        (29_000, "awe"), (29_500, "awe"), (31_000, "joy"), (61_000, "joy"), (90_000, "joy"), (90_000, "joy"),
        (120_001, "Unmapped"), (-5, "joy"), (-5, "awe"), (None, "awe")]]
    frame = spark.createDataFrame(sent[::-1] + [(-3, 0, "Unmapped")], "user_id long, event_ms long, mood string")
    got = {r["user_id"]: (r["start_ms"], r["moods"]) for r in viewer_journey(frame).collect()}
    assert got == {1: ([-5, 120_001], ["joy", "Unmapped"]), -3: ([0], ["Unmapped"])}


def test_journey_shuffles_reactions_once_and_joins_nothing(spark):
    sent = spark.createDataFrame([(1, 500, "joy")], "user_id long, event_ms long, mood string")
    plan = viewer_journey(sent)._jdf.queryExecution().executedPlan().toString()
    # Reactions by user and bucket, then their counts by user.
    assert plan.count("Exchange hashpartitioning") == 2 and "Join" not in plan
