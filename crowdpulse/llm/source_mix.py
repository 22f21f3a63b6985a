"""Mixing the sources of a corpus to target weights by weighted fair queueing.

Every source queues its documents in a shuffled order, pass after pass.  A
queued document finishes at a virtual time: the words its source has served by
then, divided by the source's weight.  Serving the queues in order of that
time until the budget is spent gives each source its weighted share, and a
source that runs out leaves its share to the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdpulse.llm.common import WORD, shuffled_place, shuffled_totals, stored
from crowdpulse.sources.tables import read_table


def cycling_weight(rank: Column) -> Column:
    """Weights 1, 2, 3, 1, 2, 3, ... for sources ranked from 0."""
    return rank % 3 + 1


def source_targets(sizes: DataFrame, passes: int = 3, weight=cycling_weight) -> DataFrame:
    """Per source: its size, weight, target words and the closing virtual time.

    ``sizes`` holds one row per source (``source``, ``source_size``).  The
    budget is the sum of all sizes.  No source gives more than ``passes`` times
    its size; what it can't give goes to the others by weight.  Only this
    table, with one row per source, is ordered as a whole.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    ranked = sizes.withColumn("rank", F.row_number().over(by_name) - 1)
    ranked = ranked.withColumn("weight", weight(F.col("rank")).cast("double"))
    # Sources run dry in this order.  The queues close at the time by which
    # those still open have served what the dry ones left of the budget.  That
    # is the first level that comes before its own source runs dry, and later
    # levels are never higher.
    most = F.col("source_size") * passes
    by_end = Window.orderBy(most / F.col("weight"), "rank")
    spent = F.coalesce(F.sum(most).over(by_end.rowsBetween(Window.unboundedPreceding, -1)),
                       F.lit(0))
    still_open = F.sum("weight").over(by_end.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - spent) / still_open
    levels = ranked.withColumns({"level": level, "end": most / F.col("weight")})
    closing = F.max(F.when(F.col("level") <= F.col("end"), F.col("level"))).over(everything)
    return (levels.withColumn("closing", F.coalesce(closing, F.lit(0.0)))
            .withColumn("target", F.least(most.cast("double"), F.col("weight") * F.col("closing")))
            .drop("level", "end"))


def _queued(docs: DataFrame, id_column: str, text_column: str, source_column: str, passes: int,
            seed: int) -> DataFrame:
    """Each document in its source's queue, with the words ``taken`` from it."""
    words = F.regexp_count(F.coalesce(F.col(text_column), F.lit("")), F.lit(WORD))
    rows = stored(docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                              words.cast("long").alias("size"),
                              F.xxhash64(text_column).alias("text_hash")), "document-sizes")
    targets = stored(source_targets(rows.groupBy("source").agg(
        F.sum("size").alias("source_size")), passes), "source-targets")
    queued = rows.alias("d").join(targets.alias("t"), F.expr("d.source <=> t.source")).select(
        "id", "d.source", "size", "text_hash", "rank", "source_size", "target", "weight")
    queued = shuffled_totals(queued, "rank", ["id", "text_hash"], F.col("size"), seed)
    # What the source serves of this document in each pass over its queue.
    goal = F.round("target").cast("long")
    served = [F.greatest(F.lit(0), F.least(F.col("size"), goal - F.col("before")
                                           - F.col("source_size") * turn))
              for turn in range(passes)]
    return queued.withColumn("taken", sum(served).cast("long"))


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", passes: int = 3, seed: int = 17) -> DataFrame:
    """How many words a mix of all sources takes from each document.

    Returns one row per input row, in the order in which the mix first
    finishes the documents: id, ``size`` (words), ``source_size``, ``target``
    of the source, ``taken`` (words taken, repeats counted) and ``finish``, the
    virtual time at which the document's first copy is served.  The document at
    the closing time is taken in part, so that a source meets its target.

    A null or blank text has size 0 and nothing is taken from it.  A null
    source is a source of its own.  Repeated rows queue one after the other.
    """
    finish = (F.col("before") + F.col("size")) / F.col("weight")
    return (_queued(docs, id_column, text_column, source_column, passes, seed)
            .select(F.col("id").alias(id_column), "size", "source_size", "target", "taken",
                    finish.alias("finish")).orderBy("finish", id_column))


def mixed_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    source_column: str = "source", passes: int = 3, seed: int = 17) -> DataFrame:
    """The documents of the mix with all their columns, each as often as taken.

    Copies are whole: a document taken in part appears if at least half of it
    was taken.  See ``mix_sources`` for odd rows; rows that repeat an id and a
    text are taken as often as the one of them that is taken most.

    A source takes its queue some times over and then once more up to some
    place.  One row per source says how often and up to where, and documents
    are compared with it where they are, so no text is shuffled.
    """
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    queued = (_queued(docs, id_column, text_column, source_column, passes, seed).where("size > 0")
              .select("source", "place", copies.alias("copies")))
    # The number of copies never rises along a queue and falls by one at most.
    served = queued.groupBy("source", "copies").agg(F.max("place").alias("last"))
    limits = stored(served.groupBy("source").agg(
        F.min("copies").alias("copies"), F.max_by("last", "copies").alias("last"),
        (F.max("copies") > F.min("copies")).alias("partly")), "source-limits")
    place = shuffled_place([F.col(id_column), F.xxhash64(text_column)], seed)
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(source_column).alias("source"),
                       place.alias("place")).where(F.col(f"row.`{text_column}`").rlike(WORD))
    once_more = (F.col("partly") & (F.col("place") <= F.col("last"))).cast("int")
    taken = rows.alias("d").join(limits.alias("t"), F.expr("d.source <=> t.source")).select(
        "row", (F.col("copies") + once_more).alias("copies")).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all document sources takes from each document."""
    return mix_sources(read_table(spark, folder, "documents"))
