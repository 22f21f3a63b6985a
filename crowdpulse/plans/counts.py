"""Counting queries over the decoded submission topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdpulse.operators import counts as C
from crowdpulse.operators import sketches, trends, users
from crowdpulse.operators.changelog import count_records as encode_count_records
from crowdpulse.operators.moods import reaction_intensity as intensity
from crowdpulse.operators.topic_audit import plausible_clock
from crowdpulse.functions.wire import encode_window_count_json
from crowdpulse.plans.common import reactions, sql_floor, with_topic_reactions
from crowdpulse.sources.tables import read_table


def windowed_emoji_counts(spark: SparkSession, folder: str, length_ms: int = 2000) -> DataFrame:
    """Reactions per emoji in 2-second event-time tumbling windows (batch)."""
    return C.windowed_emoji_counts(reactions(spark, folder, ["event_ms", "emoji"]), length_ms)


# CTE ``counts``: the windowed emoji counts, for queries built on them.
COUNTS_CTE = f"""counts AS (
SELECT {sql_floor('event_ms', 2000)} AS window_start_ms,
       {sql_floor('event_ms', 2000)} + 2000 AS window_end_ms,
       emoji, count(*) AS "count"
FROM topic_reactions WHERE event_ms IS NOT NULL GROUP BY ALL)"""

WINDOWED_EMOJI_COUNTS_SQL = with_topic_reactions(COUNTS_CTE + "\nSELECT * FROM counts")


# The flagship stream's final table: counts with their published key and value.
WINDOWED_COUNT_STREAM_SQL = with_topic_reactions(COUNTS_CTE + """
SELECT window_start_ms, window_end_ms, emoji, "count", emoji AS key,
       CASE WHEN emoji IS NULL THEN '{"count":' || "count" || '}'
            ELSE json_object('emoji', emoji, 'count', "count")::VARCHAR END AS value
FROM counts""")


def sliding_emoji_counts(spark: SparkSession, folder: str, length_ms: int = 10000,
                         slide_ms: int = 2000) -> DataFrame:
    """Reactions per emoji in 10-second windows advancing every 2 seconds."""
    return C.sliding_emoji_counts(reactions(spark, folder, ["event_ms", "emoji"]), length_ms,
                                  slide_ms)


SLIDING_EMOJI_COUNTS_SQL = with_topic_reactions(f"""
SELECT s AS window_start_ms, s + 10000 AS window_end_ms, emoji, count(*) AS "count"
FROM (SELECT emoji, {sql_floor('event_ms', 2000)} - k * 2000 AS s
      FROM topic_reactions, range(5) t(k) WHERE event_ms IS NOT NULL)
GROUP BY ALL""")


def emoji_family_counts(spark: SparkSession, folder: str, length_ms: int = 2000) -> DataFrame:
    """Windowed counts with skin-tone and presentation variants folded."""
    return C.emoji_family_counts(reactions(spark, folder, ["event_ms", "emoji"]), length_ms)


EMOJI_FAMILY_COUNTS_SQL = with_topic_reactions(f"""
SELECT {sql_floor('event_ms', 2000)} AS window_start_ms,
       regexp_replace(emoji, '[\\x{{FE0E}}\\x{{FE0F}}\\x{{1F3FB}}-\\x{{1F3FF}}]', '', 'g') AS family,
       count(*) AS "count"
FROM topic_reactions WHERE event_ms IS NOT NULL GROUP BY ALL""")


def emoji_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-show totals per emoji."""
    return C.emoji_totals(reactions(spark, folder, ["event_ms", "emoji", "user_id"]))


EMOJI_TOTALS_SQL = with_topic_reactions("""
SELECT emoji, count(*) AS reactions,
       count(DISTINCT CASE WHEN user_id <> 0 THEN user_id END) AS users,
       min(event_ms) AS first_event_ms, max(event_ms) AS last_event_ms
FROM topic_reactions GROUP BY emoji""")


def distinct_reactors(spark: SparkSession, folder: str) -> DataFrame:
    """Reactions and exact distinct users per event-time minute."""
    return C.distinct_reactors(reactions(spark, folder, ["event_ms", "user_id"]))


DISTINCT_REACTORS_SQL = with_topic_reactions(f"""
SELECT {sql_floor('event_ms', 60000)} AS minute_start_ms, count(*) AS reactions,
       count(DISTINCT CASE WHEN user_id <> 0 THEN user_id END) AS reactors
FROM topic_reactions WHERE event_ms IS NOT NULL GROUP BY 1""")


def heavy_reactors(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k users with most reactions over the whole topic."""
    return C.heavy_reactors(reactions(spark, folder, ["user_id"]), k)


HEAVY_REACTORS_SQL = with_topic_reactions("""
SELECT CAST(row_number() OVER (ORDER BY reactions DESC, user_id) AS INTEGER) AS rank,
       user_id, reactions, reactions / sum(reactions) OVER () AS share
FROM (SELECT user_id, count(*) AS reactions FROM topic_reactions
      WHERE user_id IS NOT NULL AND user_id <> 0 GROUP BY user_id)
QUALIFY rank <= 20""")


def rate_limit_violations(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    """Users exceeding ``limit`` reactions in one 2-second window."""
    return C.rate_limit_violations(reactions(spark, folder, ["event_ms", "user_id"]), limit)


RATE_LIMIT_VIOLATIONS_SQL = with_topic_reactions(f"""
SELECT user_id, {sql_floor('event_ms', 2000)} AS window_start_ms, count(*) AS reactions
FROM topic_reactions
WHERE event_ms IS NOT NULL AND user_id IS NOT NULL AND user_id <> 0
GROUP BY ALL HAVING count(*) > 10""")


def reaction_bursts(spark: SparkSession, folder: str, gap_ms: int = 30000) -> DataFrame:
    """Each user's bursts of reactions separated by quiet gaps."""
    return users.reaction_bursts(reactions(spark, folder, ["event_ms", "user_id", "emoji"]), gap_ms)


REACTION_BURSTS_SQL = with_topic_reactions("""
pts AS (
  SELECT user_id, event_ms, emoji,
         CASE WHEN lag(event_ms) OVER (PARTITION BY user_id ORDER BY event_ms) IS NULL
                OR event_ms - lag(event_ms) OVER (PARTITION BY user_id ORDER BY event_ms) > 30000
              THEN 1 ELSE 0 END AS starts
  FROM topic_reactions
  WHERE event_ms IS NOT NULL AND user_id IS NOT NULL AND user_id <> 0),
ided AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_ms
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst
  FROM pts)
SELECT user_id, min(event_ms) AS start_ms, max(event_ms) + 30000 AS end_ms,
       count(*) AS reactions, count(DISTINCT emoji) AS distinct_emoji
FROM ided GROUP BY user_id, burst""")


def emoji_cooccurrence(spark: SparkSession, folder: str, length_ms: int = 10000) -> DataFrame:
    """Units (user x 10-second window) in which two different emoji were sent."""
    return users.emoji_cooccurrence(reactions(spark, folder, ["event_ms", "user_id", "emoji"]),
                                    length_ms)


EMOJI_COOCCURRENCE_SQL = with_topic_reactions(f"""
units AS (SELECT DISTINCT user_id, {sql_floor('event_ms', 10000)} AS w, emoji
          FROM topic_reactions
          WHERE event_ms IS NOT NULL AND emoji IS NOT NULL AND user_id IS NOT NULL AND user_id <> 0)
SELECT a.emoji AS emoji_a, b.emoji AS emoji_b, count(*) AS together
FROM units a JOIN units b ON a.user_id = b.user_id AND a.w = b.w AND a.emoji < b.emoji
GROUP BY ALL""")


def count_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per-window counts in the published wire format (key, value; no window)."""
    return encode_count_records(windowed_emoji_counts(spark, folder))


COUNT_RECORDS_SQL = with_topic_reactions(COUNTS_CTE + """
SELECT emoji AS key,
       CASE WHEN emoji IS NULL THEN '{"count":' || "count" || '}'
            ELSE json_object('emoji', emoji, 'count', "count")::VARCHAR END AS value
FROM counts""")


def windowed_count_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per-window counts as keyed JSON records that keep their window."""
    counts = windowed_emoji_counts(spark, folder)
    return counts.select("window_start_ms", "emoji", F.col("emoji").alias("key"),
                         encode_window_count_json(F.col("window_start_ms"), F.col("window_end_ms"),
                                                  F.col("emoji"), F.col("count")).alias("value"))


WINDOWED_COUNT_RECORDS_SQL = with_topic_reactions(COUNTS_CTE + """
SELECT window_start_ms, emoji, emoji AS key,
       CASE WHEN emoji IS NULL
            THEN json_object('window_start_ms', window_start_ms, 'window_end_ms', window_end_ms,
                             'count', "count")::VARCHAR
            ELSE json_object('window_start_ms', window_start_ms, 'window_end_ms', window_end_ms,
                             'emoji', emoji, 'count', "count")::VARCHAR END AS value
FROM counts""")


def reaction_intensity(spark: SparkSession, folder: str) -> DataFrame:
    """Each emoji's share of its 2-second window and its rank there."""
    return intensity(windowed_emoji_counts(spark, folder))


INTENSITY_CTE = COUNTS_CTE + """,
intensity AS (
SELECT window_start_ms, emoji, "count",
       "count" / sum("count") OVER (PARTITION BY window_start_ms) AS share,
       CAST(row_number() OVER (PARTITION BY window_start_ms ORDER BY "count" DESC, emoji ASC NULLS LAST)
            AS INTEGER) AS rank
FROM counts)"""

REACTION_INTENSITY_SQL = with_topic_reactions(INTENSITY_CTE + "\nSELECT * FROM intensity")


def top_emoji_per_window(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The k most sent emoji of each 2-second window (live leaderboard)."""
    return (reaction_intensity(spark, folder).where(F.col("rank") <= F.lit(int(k)))
            .select("window_start_ms", "rank", "emoji", "count"))


TOP_EMOJI_PER_WINDOW_SQL = with_topic_reactions(
    INTENSITY_CTE + '\nSELECT window_start_ms, rank, emoji, "count" FROM intensity WHERE rank <= 3')


def arrival_filtered_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Windowed counts ignoring reactions whose client clock is implausible."""
    return C.windowed_emoji_counts(plausible_clock(
        reactions(spark, folder, ["arrival_ms", "event_ms", "emoji"])))


ARRIVAL_FILTERED_COUNTS_SQL = with_topic_reactions(COUNTS_CTE.replace(
    "WHERE event_ms IS NOT NULL",
    "WHERE event_ms IS NOT NULL AND event_ms >= arrival_ms - 21600000 "
    "AND event_ms <= arrival_ms + 60000") + "\nSELECT * FROM counts")


def reaction_spike_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Windows where an emoji surges far above its recent level."""
    return trends.spike_alerts(reactions(spark, folder, ["event_ms", "emoji"]))


REACTION_SPIKE_ALERTS_SQL = with_topic_reactions(f"""
c AS (SELECT {sql_floor('event_ms', 10000)} AS window_start_ms, emoji, count(*) AS "count"
      FROM topic_reactions WHERE event_ms IS NOT NULL AND emoji IS NOT NULL GROUP BY ALL),
s AS (SELECT *,
        coalesce(sum("count") OVER w, 0)::DOUBLE AS s1,
        coalesce(sum("count" * "count") OVER w, 0)::DOUBLE AS s2
      FROM c
      WINDOW w AS (PARTITION BY emoji ORDER BY window_start_ms
                   RANGE BETWEEN 300000 PRECEDING AND 10000 PRECEDING)),
b AS (SELECT window_start_ms, emoji, "count", s1 / 30 AS baseline_mean,
             sqrt(greatest(s2 / 30 - (s1 / 30) * (s1 / 30), 0)) AS baseline_sd FROM s)
SELECT * FROM b WHERE "count" >= 20 AND "count" > baseline_mean + 3 * baseline_sd""")


def volume_forecast(spark: SparkSession, folder: str, horizon: int = 5) -> DataFrame:
    """Per emoji, linear-trend forecasts of the next minutes of reactions."""
    return trends.volume_forecast(reactions(spark, folder, ["event_ms", "emoji"]), horizon=horizon)


def approx_distinct_reactors(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct reacting users per minute from fixed-size HyperLogLog sketches."""
    return sketches.approx_distinct_per_window(reactions(spark, folder, ["event_ms", "user_id"]))


def approx_top_emoji(spark: SparkSession, folder: str) -> DataFrame:
    """Emoji with at least 1% of all reactions, from bounded summaries."""
    found = sketches.frequent_items(reactions(spark, folder, ["emoji"]), "emoji", 0.01,
                                   capacity=2000)
    return found.select(F.col("item").alias("emoji"), "est_count")


def approx_heavy_reactors(spark: SparkSession, folder: str) -> DataFrame:
    """Users with at least 0.1% of all user reactions, from bounded summaries."""
    from crowdpulse.operators.decode import with_user
    found = sketches.frequent_items(with_user(reactions(spark, folder, ["user_id"])), "user_id", 0.001,
                                    capacity=20000)
    return found.select(F.col("item").cast("long").alias("user_id"),
                        F.col("est_count").alias("est_reactions"))


def segmented_counts(spark: SparkSession, folder: str, length_ms: int = 2000) -> DataFrame:
    """Reactions per window, viewer country and emoji."""
    from crowdpulse.operators.segments import segment_counts, viewer_country
    return segment_counts(reactions(spark, folder, ["event_ms", "user_id", "emoji"]),
                          viewer_country(read_table(spark, folder, "viewers")),
                          "country", length_ms)


SEGMENTED_COUNTS_SQL = with_topic_reactions(f"""
v AS (SELECT user_id, upper(trim(country)) AS country FROM viewers)
SELECT {sql_floor('r.event_ms', 2000)} AS window_start_ms, coalesce(v.country, 'unknown') AS country,
       r.emoji, count(*) AS "count"
FROM topic_reactions r LEFT JOIN v ON r.user_id = v.user_id
WHERE r.event_ms IS NOT NULL GROUP BY ALL""")


def proximity_counts(spark: SparkSession, folder: str, length_ms: int = 10000,
                     prefix: int = 3) -> DataFrame:
    """Reactions per window, location area (geo-cell prefix) and emoji."""
    from crowdpulse.operators.segments import segment_counts, viewer_area
    return segment_counts(reactions(spark, folder, ["event_ms", "user_id", "emoji"]),
                          viewer_area(read_table(spark, folder, "viewers"), prefix),
                          "area", length_ms)


PROXIMITY_COUNTS_SQL = with_topic_reactions(f"""
v AS (SELECT user_id, substr(geo_cell, 1, 3) AS area FROM viewers)
SELECT {sql_floor('r.event_ms', 10000)} AS window_start_ms, coalesce(v.area, 'unknown') AS area,
       r.emoji, count(*) AS "count"
FROM topic_reactions r LEFT JOIN v ON r.user_id = v.user_id
WHERE r.event_ms IS NOT NULL GROUP BY ALL""")


def trending_emoji(spark: SparkSession, folder: str) -> DataFrame:
    """Per minute, the five emoji whose share rose most against the ten
    minutes before, for a trending strip."""
    return trends.trending_emoji(reactions(spark, folder, ["event_ms", "emoji"]))


TRENDING_EMOJI_SQL = with_topic_reactions(f"""
c AS (SELECT {sql_floor('event_ms', 60000)} AS m, emoji, count(*) AS "count"
      FROM topic_reactions WHERE event_ms IS NOT NULL AND emoji IS NOT NULL GROUP BY ALL),
t AS (SELECT {sql_floor('event_ms', 60000)} AS m, count(*) AS total
      FROM topic_reactions WHERE event_ms IS NOT NULL GROUP BY 1),
tp AS (SELECT m, total, coalesce(sum(total) OVER (ORDER BY m RANGE BETWEEN 600000 PRECEDING
                                                  AND 60000 PRECEDING), 0) AS prior_total FROM t),
cp AS (SELECT m, emoji, "count", coalesce(sum("count") OVER (PARTITION BY emoji ORDER BY m
                 RANGE BETWEEN 600000 PRECEDING AND 60000 PRECEDING), 0) AS prior_count FROM c),
s AS (SELECT cp.m, cp.emoji, cp."count", cp."count" / tp.total AS share,
             CASE WHEN tp.prior_total > 0 THEN cp.prior_count / tp.prior_total ELSE 0.0 END
               AS baseline_share
      FROM cp JOIN tp USING (m) WHERE cp."count" >= 5),
r AS (SELECT *, share - baseline_share AS lift,
             CAST(row_number() OVER (PARTITION BY m ORDER BY share - baseline_share DESC, emoji)
                  AS INTEGER) AS rank FROM s)
SELECT m AS minute_start_ms, rank, emoji, "count", share, baseline_share, lift FROM r
WHERE rank <= 5""")


def user_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: reactions, bursts and active minutes over the show."""
    return users.user_engagement(reactions(spark, folder, ["event_ms", "user_id", "emoji"]))


USER_ENGAGEMENT_SQL = with_topic_reactions("""
pts AS (
  SELECT user_id, event_ms,
         CASE WHEN lag(event_ms) OVER (PARTITION BY user_id ORDER BY event_ms) IS NULL
                OR event_ms - lag(event_ms) OVER (PARTITION BY user_id ORDER BY event_ms) > 30000
              THEN 1 ELSE 0 END AS starts
  FROM topic_reactions
  WHERE event_ms IS NOT NULL AND user_id IS NOT NULL AND user_id <> 0)
SELECT user_id, count(*) AS reactions, sum(starts)::BIGINT AS bursts,
       count(DISTINCT event_ms - ((event_ms % 60000) + 60000) % 60000) AS active_minutes,
       count(*) / count(DISTINCT event_ms - ((event_ms % 60000) + 60000) % 60000)
         AS reactions_per_active_minute,
       min(event_ms) AS first_event_ms, max(event_ms) AS last_event_ms
FROM pts GROUP BY user_id""")


def emoji_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per emoji, the share of its first-time senders in a 10-minute span who
    send it again in the next span."""
    return users.emoji_retention(reactions(spark, folder, ["event_ms", "user_id", "emoji"]))


EMOJI_RETENTION_SQL = with_topic_reactions(f"""
spans AS (SELECT DISTINCT emoji, user_id, {sql_floor('event_ms', 600000)} AS span
          FROM topic_reactions
          WHERE event_ms IS NOT NULL AND emoji IS NOT NULL AND user_id IS NOT NULL AND user_id <> 0),
first AS (SELECT emoji, user_id, min(span) AS first_span FROM spans GROUP BY ALL)
SELECT f.emoji, count(*) AS first_users,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM spans s WHERE s.emoji = f.emoji
                                        AND s.user_id = f.user_id
                                        AND s.span = f.first_span + 600000)) AS retained,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM spans s WHERE s.emoji = f.emoji
                                        AND s.user_id = f.user_id
                                        AND s.span = f.first_span + 600000)) / count(*) AS retention
FROM first f GROUP BY f.emoji""")


def reaction_geo_spread(spark: SparkSession, folder: str, minute_ms: int = 60000,
                        prefix: int = 3) -> DataFrame:
    """Per minute and emoji: reactions, those from viewers with a known location,
    and the distinct location areas they came from, to tell local moments
    from show-wide ones."""
    from crowdpulse.functions.time import floor_to
    from crowdpulse.operators.segments import viewer_area
    timed = reactions(spark, folder, ["event_ms", "user_id", "emoji"]).where(
        F.col("event_ms").isNotNull() & F.col("emoji").isNotNull())
    located = timed.join(viewer_area(read_table(spark, folder, "viewers"), prefix), "user_id", "left")
    return (located.groupBy(floor_to(F.col("event_ms"), minute_ms).alias("minute_start_ms"), "emoji")
            .agg(F.count(F.lit(1)).alias("reactions"),
                 F.count("area").alias("located"),
                 F.count_distinct("area").alias("areas")))


REACTION_GEO_SPREAD_SQL = with_topic_reactions(f"""
SELECT {sql_floor('r.event_ms', 60000)} AS minute_start_ms, r.emoji, count(*) AS reactions,
       count(substr(v.geo_cell, 1, 3)) AS located, count(DISTINCT substr(v.geo_cell, 1, 3)) AS areas
FROM topic_reactions r LEFT JOIN viewers v ON r.user_id = v.user_id
WHERE r.event_ms IS NOT NULL AND r.emoji IS NOT NULL GROUP BY ALL""")
