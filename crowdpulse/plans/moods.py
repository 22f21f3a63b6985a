"""Crowd mood queries: the taxonomy applied to decoded reactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdpulse.functions.time import floor_to
from crowdpulse.operators import moods as M
from crowdpulse.operators.propagation import propagate_moods
from crowdpulse.operators.segments import UNKNOWN, clean_country
from crowdpulse.operators.sequence import previous_values
from crowdpulse.operators.trends import user_mood_clusters as cluster_users
from crowdpulse.operators.users import emoji_cooccurrence as cooccurrence
from crowdpulse.plans.common import reactions, sql_floor, with_topic_reactions
from crowdpulse.sources.tables import read_table


def moods(spark: SparkSession, folder: str) -> DataFrame:
    return M.mood_dimension(read_table(spark, folder, "mood_sets"))


def labelled(spark: SparkSession, folder: str, columns=None) -> DataFrame:
    """Decoded reactions with their mood."""
    cols = None if columns is None else list(set(columns) | {"emoji"})
    return M.mood_lookup(reactions(spark, folder, cols), moods(spark, folder))


MOODS_CTE = """moods AS (
  SELECT e AS emoji, min(mood) AS mood FROM (SELECT mood, unnest(emoji) AS e FROM mood_sets)
  WHERE e IS NOT NULL GROUP BY e),
labelled AS (
  SELECT r.*, coalesce(m.mood, 'Unmapped') AS mood
  FROM topic_reactions r LEFT JOIN moods m ON r.emoji = m.emoji)"""


def mood_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each decoded reaction labelled with its mood, or Unmapped."""
    return labelled(spark, folder).select("topic", "partition", "offset", "user_id", "event_ms",
                                          "emoji", "mood")


MOOD_LOOKUP_SQL = with_topic_reactions(
    MOODS_CTE + '\nSELECT topic, "partition", "offset", user_id, event_ms, emoji, mood FROM labelled')


def crowd_mood(spark: SparkSession, folder: str, length_ms: int = 2000) -> DataFrame:
    """Reactions per mood in 2-second event-time windows."""
    return M.crowd_mood(labelled(spark, folder, ["event_ms"]), length_ms)


CROWD_MOOD_SQL = with_topic_reactions(MOODS_CTE + f"""
SELECT {sql_floor('event_ms', 2000)} AS window_start_ms, {sql_floor('event_ms', 2000)} + 2000 AS window_end_ms,
       mood, count(*) AS "count"
FROM labelled WHERE event_ms IS NOT NULL GROUP BY ALL""")


# The mood stream's final table: window counts with their published value.
CROWD_MOOD_STREAM_SQL = with_topic_reactions(MOODS_CTE + f"""
SELECT window_start_ms, window_end_ms, mood, "count",
       json_object('mood', mood, 'count', "count")::VARCHAR AS value
FROM (SELECT {sql_floor('event_ms', 2000)} AS window_start_ms,
             {sql_floor('event_ms', 2000)} + 2000 AS window_end_ms, mood, count(*) AS "count"
      FROM labelled WHERE event_ms IS NOT NULL GROUP BY ALL)""")


def dominant_mood_per_window(spark: SparkSession, folder: str, length_ms: int = 10000) -> DataFrame:
    """The crowd's leading mapped mood in each 10-second window."""
    return M.dominant_mood(crowd_mood(spark, folder, length_ms))


DOMINANT_CTE = MOODS_CTE + f""",
mc AS (SELECT {sql_floor('event_ms', 10000)} AS window_start_ms, mood, count(*) AS "count"
       FROM labelled WHERE event_ms IS NOT NULL AND mood <> 'Unmapped' GROUP BY ALL),
dominant AS (
  SELECT window_start_ms, arg_min(mood, ("count" * -1, mood)) AS mood,
         max("count") AS "count", sum("count")::BIGINT AS mapped,
         max("count") / sum("count") AS share
  FROM mc GROUP BY window_start_ms)"""

DOMINANT_MOOD_PER_WINDOW_SQL = with_topic_reactions(DOMINANT_CTE + "\nSELECT * FROM dominant")


def mood_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Windows whose leading mood differs from the previous non-empty window's."""
    dom = dominant_mood_per_window(spark, folder).select("window_start_ms", "mood")
    prev = previous_values(dom, [], ["window_start_ms"],
                           floor_to(F.col("window_start_ms"), 86400000),
                           ["mood", "window_start_ms"])
    return (prev.where(F.col("prev_mood").isNotNull() & (F.col("prev_mood") != F.col("mood")))
            .select("window_start_ms", "mood", F.col("prev_mood").alias("previous_mood"),
                    F.col("prev_window_start_ms").alias("previous_start_ms")))


MOOD_SHIFTS_SQL = with_topic_reactions(DOMINANT_CTE + """
SELECT window_start_ms, mood, previous_mood, previous_start_ms
FROM (SELECT window_start_ms, mood,
             lag(mood) OVER (ORDER BY window_start_ms) AS previous_mood,
             lag(window_start_ms) OVER (ORDER BY window_start_ms) AS previous_start_ms
      FROM dominant)
WHERE previous_mood IS NOT NULL AND previous_mood <> mood""")


def audience_agreement(spark: SparkSession, folder: str, length_ms: int = 2000) -> DataFrame:
    """For each window and mood a user expressed, the crowd's share of that mood."""
    return M.audience_agreement(labelled(spark, folder, ["user_id", "event_ms"]), length_ms)


AUDIENCE_AGREEMENT_SQL = with_topic_reactions(MOODS_CTE + f""",
t AS (SELECT *, {sql_floor('event_ms', 2000)} AS window_start_ms FROM labelled WHERE event_ms IS NOT NULL),
crowd AS (SELECT window_start_ms, mood, count(*) AS crowd_count,
                 sum(count(*)) OVER (PARTITION BY window_start_ms) AS total
          FROM t GROUP BY window_start_ms, mood)
SELECT DISTINCT t.user_id, t.window_start_ms, t.mood, c.crowd_count, c.crowd_count / c.total AS crowd_share
FROM t JOIN crowd c USING (window_start_ms, mood) WHERE t.user_id IS NOT NULL""")


def user_mood_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: reactions, mapped reactions and the most expressed mood."""
    return M.user_mood_profile(labelled(spark, folder, ["user_id"]))


USER_MOOD_PROFILE_SQL = with_topic_reactions(MOODS_CTE + """,
um AS (SELECT user_id, mood, count(*) AS n FROM labelled WHERE user_id IS NOT NULL GROUP BY ALL)
SELECT user_id, sum(n)::BIGINT AS reactions,
       coalesce(sum(n) FILTER (WHERE mood <> 'Unmapped'), 0)::BIGINT AS mapped,
       arg_min(mood, (-n, mood)) FILTER (WHERE mood <> 'Unmapped') AS top_mood,
       max(n) FILTER (WHERE mood <> 'Unmapped') / sum(n) FILTER (WHERE mood <> 'Unmapped') AS top_share
FROM um GROUP BY user_id""")


def _countries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "viewers").select(
        "user_id", clean_country(F.col("country")).alias("country"))


def segment_mood_share(spark: SparkSession, folder: str) -> DataFrame:
    """Mood mix per viewer country over the whole show."""
    lab = labelled(spark, folder, ["user_id"]).join(_countries(spark, folder), "user_id", "left")
    lab = lab.withColumn("country", F.coalesce(F.col("country"), F.lit(UNKNOWN)))
    return M.segment_mood_share(lab, "country").select("country", "mood", "count", "share")


SEGMENT_MOOD_SHARE_SQL = with_topic_reactions(MOODS_CTE + """
SELECT country, mood, count(*) AS "count", count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM (SELECT coalesce(upper(trim(v.country)), 'unknown') AS country, l.mood
      FROM labelled l LEFT JOIN viewers v ON l.user_id = v.user_id)
GROUP BY country, mood""")


def unmapped_emoji_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """A suggested mood for each popular emoji outside the taxonomy."""
    return M.unmapped_emoji_affinity(labelled(spark, folder, ["user_id"]))


UNMAPPED_EMOJI_AFFINITY_SQL = with_topic_reactions(MOODS_CTE + """,
p AS (SELECT * FROM labelled WHERE user_id IS NOT NULL AND user_id <> 0),
u AS (SELECT DISTINCT emoji, user_id FROM p WHERE mood = 'Unmapped' AND emoji IS NOT NULL AND emoji <> ''),
s AS (SELECT emoji, count(*) AS senders FROM u GROUP BY emoji HAVING count(*) >= 5),
um AS (SELECT DISTINCT user_id, mood FROM p WHERE mood <> 'Unmapped'),
sup AS (SELECT u.emoji, um.mood, count(*) AS support FROM u JOIN s USING (emoji) JOIN um USING (user_id)
        GROUP BY ALL),
best AS (SELECT emoji, arg_min(mood, (-support, mood)) AS mood, max(support) AS support FROM sup GROUP BY emoji)
SELECT s.emoji, s.senders, best.mood, coalesce(best.support, 0)::BIGINT AS support,
       coalesce(best.support, 0) / s.senders AS confidence
FROM s LEFT JOIN best USING (emoji)""")


def mood_propagation(spark: SparkSession, folder: str, max_rounds: int = 20) -> DataFrame:
    """Moods spread to unmapped emoji over the co-occurrence graph."""
    edges = cooccurrence(reactions(spark, folder, ["user_id", "event_ms", "emoji"]))
    return propagate_moods(edges, moods(spark, folder), max_rounds)


def rollup_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly totals per mood, per hour, and overall."""
    return M.rollup_counts(labelled(spark, folder, ["event_ms"]))


ROLLUP_COUNTS_SQL = with_topic_reactions(MOODS_CTE + f"""
SELECT CAST(CASE grouping(hour_start_ms, mood) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       hour_start_ms, mood, count(*) AS "count"
FROM (SELECT {sql_floor('event_ms', 3600000)} AS hour_start_ms, mood FROM labelled WHERE event_ms IS NOT NULL)
GROUP BY ROLLUP (hour_start_ms, mood)""")


def enriched_reactions(spark: SparkSession, folder: str) -> DataFrame:
    """The wide reaction table: decoded reactions with mood and viewer attributes."""
    viewers = read_table(spark, folder, "viewers").select(
        "user_id", clean_country(F.col("country")).alias("country"), "geo_cell", "joined_at",
        F.lit(True).alias("known_viewer"))
    lab = labelled(spark, folder).join(viewers, "user_id", "left")
    return lab.select("topic", "partition", "offset", "arrival_ms", "user_id", "event_ms", "emoji",
                      "mood", F.coalesce(F.col("known_viewer"), F.lit(False)).alias("known_viewer"),
                      "country", "geo_cell", "joined_at")


ENRICHED_REACTIONS_SQL = with_topic_reactions(MOODS_CTE + """
SELECT l.topic, l."partition", l."offset", l.arrival_ms, l.user_id, l.event_ms, l.emoji, l.mood,
       v.user_id IS NOT NULL AS known_viewer, upper(trim(v.country)) AS country, v.geo_cell, v.joined_at
FROM labelled l LEFT JOIN viewers v ON l.user_id = v.user_id""")


def user_mood_clusters(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    """Users clustered (k-means) by the mix of moods they express."""
    names = [r[0] for r in read_table(spark, folder, "mood_sets").select("mood").collect()]
    return cluster_users(labelled(spark, folder, ["user_id"]), sorted(names) + [M.UNMAPPED], k)


def highlight_moods(spark: SparkSession, folder: str) -> DataFrame:
    """For each reaction spike, what the crowd felt in the minute that followed."""
    from crowdpulse.operators.trends import spike_alerts
    alerts = spike_alerts(reactions(spark, folder, ["event_ms", "emoji"]))
    return M.highlight_moods(alerts.select("window_start_ms", "emoji"),
                             labelled(spark, folder, ["event_ms"])).select(
        "window_start_ms", "emoji", "mood", "count", "share")


HIGHLIGHT_MOODS_SQL = with_topic_reactions(MOODS_CTE + f""",
c AS (SELECT {sql_floor('event_ms', 10000)} AS window_start_ms, emoji, count(*) AS "count"
      FROM topic_reactions WHERE event_ms IS NOT NULL AND emoji IS NOT NULL GROUP BY ALL),
s AS (SELECT *, coalesce(sum("count") OVER w, 0)::DOUBLE AS s1,
             coalesce(sum("count" * "count") OVER w, 0)::DOUBLE AS s2
      FROM c WINDOW w AS (PARTITION BY emoji ORDER BY window_start_ms
                          RANGE BETWEEN 300000 PRECEDING AND 10000 PRECEDING)),
alerts AS (SELECT window_start_ms, emoji FROM s
           WHERE "count" >= 20 AND "count" > s1 / 30 + 3 * sqrt(greatest(s2 / 30 - (s1 / 30) * (s1 / 30), 0))),
mix AS (SELECT a.window_start_ms, a.emoji, l.mood, count(*) AS "count"
        FROM alerts a JOIN labelled l
          ON l.event_ms >= a.window_start_ms AND l.event_ms < a.window_start_ms + 60000
        GROUP BY ALL)
SELECT *, "count" / sum("count") OVER (PARTITION BY window_start_ms, emoji) AS share FROM mix""")


def country_mood_trend(spark: SparkSession, folder: str, span_ms: int = 600000) -> DataFrame:
    """Per viewer country and 10-minute span, the leading mapped mood and its
    share, to follow how each audience's mood moves through the show."""
    lab = (labelled(spark, folder, ["user_id", "event_ms"]).where(F.col("event_ms").isNotNull())
           .join(_countries(spark, folder), "user_id", "left")
           .withColumn("country", F.coalesce(F.col("country"), F.lit(UNKNOWN))))
    counts = lab.groupBy(floor_to(F.col("event_ms"), span_ms).alias("span_start_ms"),
                         "country", "mood").agg(F.count(F.lit(1)).alias("count"))
    return M.dominant_mood(counts, ("span_start_ms", "country"))


COUNTRY_MOOD_TREND_SQL = with_topic_reactions(MOODS_CTE + f""",
c AS (SELECT {sql_floor('l.event_ms', 600000)} AS span_start_ms,
             coalesce(upper(trim(v.country)), 'unknown') AS country, l.mood, count(*) AS "count"
      FROM labelled l LEFT JOIN viewers v ON l.user_id = v.user_id
      WHERE l.event_ms IS NOT NULL AND l.mood <> 'Unmapped' GROUP BY ALL)
SELECT span_start_ms, country, arg_min(mood, (-"count", mood)) AS mood, max("count") AS "count",
       sum("count")::BIGINT AS mapped, max("count") / sum("count") AS share
FROM c GROUP BY span_start_ms, country""")
