"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdpulse.session import work_dir

# ASCII white space separates words; every other character is part of one.
BLANKS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_batches(spark: SparkSession, batch_rows: int | None = 1000) -> Iterator[None]:
    """Jobs that start within send at most ``batch_rows`` rows to Python at once."""
    usual = spark.conf.get(BATCH_ROWS)
    try:
        if batch_rows:
            spark.conf.set(BATCH_ROWS, str(batch_rows))
        yield
    finally:
        spark.conf.set(BATCH_ROWS, usual)


def stored(df: DataFrame, name: str, batch_rows: int | None = None) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    The files survive the loss of executors, and every later use reads them
    instead of repeating the work behind them.  ``batch_rows`` limits how many
    rows go to Python at once while ``df`` is written: whole texts are long.
    """
    spark, path = df.sparkSession, work_dir(df.sparkSession, name)
    with small_batches(spark, batch_rows):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keep_one_each(docs: DataFrame, judged: Callable[[DataFrame], DataFrame], id_column: str,
                  text_column: str, name: str) -> DataFrame:
    """The documents that a judgement keeps, one row of each group.

    ``judged`` gets rows of ``id`` and ``text`` and returns, for each, its
    ``id`` and whether it is ``kept``.  This id holds the document's own id and
    a hash of its text, so documents with null or repeated ids are judged
    apart.  It sorts by the own id, nulls last.  Of rows that repeat both the
    id and the text, one stays.
    """
    key = F.struct(F.col(id_column).isNull().alias("missing"), F.col(id_column).alias("id"),
                   F.md5(F.col(text_column).cast("binary")).alias("text_hash"))
    found = judged(docs.select(key.alias("id"), F.col(text_column).alias("text")))
    # Only documents that go or that landed more than once need a closer look.
    # All others miss the bit set of these, but for a few, and stay where they are.
    special = stored(found.groupBy("id").agg(F.count("*").alias("rows"),
                                             F.max("kept").alias("kept"))
                     .where("not kept or rows > 1")
                     .select(F.col("id").alias("key"), "kept"), name)
    listed = bit_set(special.select(F.xxhash64("key").alias("hash")), f"{name}-places")
    keyed = docs.select(F.struct(*docs.columns).alias("row"), key.alias("key"))
    listing = may_hold(F.col("listed"), F.xxhash64("key"))
    keyed = keyed.withColumn("listed", listed.scalar())
    doubtful = keyed.where(listing).drop("listed")
    once = keyed.where(~listing).select("row.*").unionByName(
        doubtful.join(special, "key", "left_anti").select("row.*"))
    again = special.where("kept")
    if again.isEmpty():
        return once
    landed = doubtful.join(again, "key", "left_semi").groupBy("key").agg(
        F.first("row").alias("row"))
    return once.unionByName(landed.select("row.*"))


def bit_set(hashes: DataFrame, name: str, bits: int = 24) -> DataFrame:
    """One row with ``bits``, a set of ``2**bits`` places as words of 64 bits.

    ``hashes`` has a column ``hash`` of 64 bits, whose first ``bits`` bits are
    its place.  The set has the same size for any input, so every task can hold
    it.  It is stored under ``name``.
    """
    one = F.lit(1).cast("long")
    held = hashes.groupBy(F.shiftrightunsigned("hash", 70 - bits).alias("id")).agg(F.bit_or(
        F.call_function("shiftleft", one, _bit_place(F.col("hash"), bits))).alias("held"))
    # Words without a hash are zero, so that a word's number is its index.
    words = hashes.sparkSession.range(1 << bits - 6).join(held, "id", "left").select(
        F.struct("id", F.coalesce("held", F.lit(0)).alias("held")).alias("word"))
    return stored(words.agg(F.sort_array(F.collect_list("word")).alias("words"))
                  .select(F.col("words.held").alias("bits")), name)


def may_hold(held: Column, value: Column, bits: int = 24) -> Column:
    """Whether a bit set has the place of a hash: true for all hashes in it."""
    word = F.get(held, F.shiftrightunsigned(value, 70 - bits).cast("int"))
    return F.call_function("shiftright", word, _bit_place(value, bits)).bitwiseAND(F.lit(1)) == 1


def _bit_place(value: Column, bits: int) -> Column:
    return F.shiftrightunsigned(value, 64 - bits).bitwiseAND(F.lit(63)).cast("int")


def fold(id_column: Column, folds: int) -> Column:
    """A stable fold number from 0 to ``folds - 1``: crc32 of the id as text."""
    return F.crc32(F.coalesce(id_column.cast("string"), F.lit("")).cast("binary")) % folds


def shuffled_place(ties: list[Column], seed: int = 0, slices: int = 1024) -> Column:
    """The place of a row in a shuffled order, which starts with its slice."""
    place = F.xxhash64(F.lit(seed), *ties)
    return F.struct(F.pmod(F.shiftright(place, 40), F.lit(slices)).alias("slice"), place.alias("hash"),
                    *[tie.alias(f"tie{i}") for i, tie in enumerate(ties)])


def shuffled_totals(rows: DataFrame, group: str, ties: list[str], value: Column,
                    seed: int = 0) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the rows of the same group
    that come earlier in a shuffled order, and ``place`` in that order.

    The order follows a hash of the ``ties`` columns, which should tell rows
    apart, so reruns agree.  Each group is cut into slices of that order.
    Slices are summed in parallel and one row per slice carries the total
    across them, so a group that holds most rows still spreads over many tasks.
    ``group`` must not be null.
    """
    rows = rows.withColumns({"_value": value,
                             "place": shuffled_place([F.col(tie) for tie in ties], seed)})
    rows = rows.withColumn("_slice", F.col("place.slice"))
    sums = rows.groupBy(group, "_slice").agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = sums.select(group, "_slice", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))
                          .alias("_carried"))
    inside = Window.partitionBy(group, "_slice").orderBy("place").rowsBetween(
        Window.unboundedPreceding, -1)
    return (rows.join(carried, [group, "_slice"])
            .withColumn("before", F.col("_carried")
                        + F.coalesce(F.sum("_value").over(inside), F.lit(0)))
            .drop("_value", "_slice", "_carried"))


def by_size(texts: pa.Array, most: int = 8 << 20) -> Iterator[pa.Array]:
    """Slices of whole texts with about ``most`` bytes each.

    Memory that the last slice needed goes back before the next one.
    """
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, done + most, "right")))
        yield texts.slice(start, end - start)
        pa.default_memory_pool().release_unused()
        start = end
