"""Exact duplicate removal by content hash with a comparison of the bytes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdpulse.llm.common import BLANKS, bit_set, keep_one_each, may_hold, stored
from crowdpulse.sources.tables import read_table


def content_hash(content: Column) -> Column:
    """128 bits that stand for a text while rows are grouped."""
    return F.unhex(F.md5(content.cast("binary")))


def _keepers(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of equal texts, its size and the document that stays."""
    rank = F.struct(-F.col("chars"), F.col("id").isNull(), F.col("id"))
    return rows.groupBy(*keys).agg(F.count("*").alias("group_size"),
                                   F.min_by("id", rank).alias("keep_id"))


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                hashed: Callable[[Column], Column] = content_hash) -> DataFrame:
    """Find documents whose texts are equal but for ASCII white space.

    Returns one row per input row: the id, ``keep_id`` (the group's longest
    original text, then its smallest id), ``group_size``, ``kept`` and
    ``text_sha256`` of the text without white space.

    Rows are grouped by a 128-bit hash of the text.  The bytes of every group
    with several rows are then compared, and texts that merely share a hash
    are told apart by their bytes.  A null text counts as empty.  Null ids
    stay only where a group has no other.  Rows that repeat an id and a text
    are copies that share one outcome.  Other columns are ignored, and no rows
    give no rows.
    """
    texts = docs.select(F.col(id_column).alias("id"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    content = F.regexp_replace("text", BLANKS, "")
    hashes = stored(
        texts.select("id", F.char_length("text").alias("chars"), content.alias("content"))
        .select("id", "chars", hashed(F.col("content")).alias("hash"),
                F.sha2("content", 256).alias("text_sha256")), "text-hashes")
    groups = stored(_keepers(hashes, ["hash"]).where("group_size > 1"), "copy-groups")

    # Equal hashes are proof only once the bytes agree: each hash must stand
    # for one text.  Only texts that may be in a group are sent, and copies merge
    # before the shuffle, so a large group is cheap.
    listed = bit_set(groups.select(F.xxhash64("hash").alias("hash")), "copy-places")
    repeated = (texts.select("id", F.char_length("text").alias("chars"), content.alias("content"))
                .withColumn("hash", hashed(F.col("content"))).withColumn("listed", listed.scalar())
                .where(may_hold(F.col("listed"), F.xxhash64("hash"))).drop("listed"))
    collided = stored(repeated.groupBy("hash", "content").count().groupBy("hash")
                      .agg(F.count("*").alias("texts")).where("texts > 1").select("hash"),
                      "hash-collisions")

    marked = hashes.join(groups, "hash", "left")
    if not collided.isEmpty():
        apart = repeated.join(collided, "hash", "left_semi")
        apart = (apart.join(_keepers(apart, ["hash", "content"]), ["hash", "content"])
                 .withColumn("text_sha256", F.sha2("content", 256)))
        marked = (marked.join(collided, "hash", "left_anti")
                  .unionByName(apart.drop("content")))
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return marked.select(
        F.col("id").alias(id_column), keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """One document of each group of equal texts, with all its columns.

    It is the one that ``mark_copies`` names.  Exactly one row stays, also if
    ids are null or repeated.
    """
    return keep_one_each(docs, lambda rows: mark_copies(rows, "id", "text"), id_column,
                         text_column, "dropped-copies")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of it that a training set should keep."""
    return mark_copies(read_table(spark, folder, "documents"))
