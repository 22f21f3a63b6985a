"""Label propagation of moods over the emoji co-occurrence graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdpulse.session import checkpoint_root


def propagate_moods(pairs: DataFrame, seeds: DataFrame, max_rounds: int = 20) -> DataFrame:
    """Spread taxonomy moods to unlabelled emoji, round by round.

    ``pairs`` are undirected weighted edges ``emoji_a, emoji_b, together``;
    ``seeds`` is the taxonomy ``emoji, mood`` (those labels never change).  In
    each round every other emoji of the graph takes, all at once, the mood with
    the largest total edge weight to neighbours labelled with it in the
    previous round (ties to the first mood name), or keeps its label when no
    neighbour is labelled.  Rounds stop when one changes nothing, or after
    ``max_rounds``.  Returns ``emoji, mood, round`` for the emoji that end up
    labelled, ``round`` being the last round their label changed.

    Each round is three joins and an aggregate over the edge list; the labels
    are checkpointed every round so the plan does not grow with the rounds.
    """
    spark = pairs.sparkSession
    checkpoint_root(spark)
    pairs = pairs.select("emoji_a", "emoji_b", "together").checkpoint()  # every round reads them
    edges = (pairs.select(F.col("emoji_a").alias("dst"), F.col("emoji_b").alias("src"), "together")
             .unionByName(pairs.select(F.col("emoji_b").alias("dst"), F.col("emoji_a").alias("src"),
                                       "together")))
    seed = seeds.select(F.col("emoji").alias("src"), F.col("mood").alias("src_mood"))
    nodes = (edges.select(F.col("dst").alias("emoji")).distinct()
             .join(seeds.select("emoji"), "emoji", "left_anti"))
    labels = nodes.select("emoji", F.lit(None).cast("string").alias("mood"),
                          F.lit(None).cast("int").alias("round")).checkpoint()
    for rnd in range(1, max_rounds + 1):
        current = labels.where(F.col("mood").isNotNull()).select(
            F.col("emoji").alias("src"), F.col("mood").alias("src_mood"))
        labelled_src = seed.unionByName(current)
        votes = (edges.join(labelled_src, "src")
                 .groupBy("dst", "src_mood").agg(F.sum("together").alias("weight")))
        best = votes.groupBy("dst").agg(F.min_by(
            "src_mood", F.struct((-F.col("weight")).alias("neg"), F.col("src_mood"))).alias("best"))
        nxt = (labels.join(best, labels.emoji == best.dst, "left")
               .select("emoji",
                       F.coalesce(F.col("best"), F.col("mood")).alias("mood"),
                       F.when(F.col("best").isNotNull() & ~F.col("best").eqNullSafe(F.col("mood")),
                              F.lit(rnd)).otherwise(F.col("round")).cast("int").alias("round"),
                       (F.col("best").isNotNull() & ~F.col("best").eqNullSafe(F.col("mood")))
                       .alias("_changed"))
               .checkpoint())
        changed = nxt.where("_changed").limit(1).count()
        labels = nxt.drop("_changed")
        if changed == 0:
            break
    return labels.where(F.col("mood").isNotNull())
