"""Near-duplicate documents by SimHash fingerprints and a pigeonring filter.

The 64 bits of a fingerprint form a ring of segments.  If two fingerprints
differ in few bits, some chain of consecutive segments stays within its
proportional share of those bits at every length.  While that share is below
one bit the segments are equal, so they serve as a join key; the longer chains
then weed out pairs before all bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdpulse.llm.common import by_size, keep_one_each, stored
from crowdpulse.llm.components import connected_components
from crowdpulse.sources.tables import read_table

BITS = 64


def simhash_texts(texts: pa.Array, shingle: int = 3, seed: int = 42) -> np.ndarray:
    """64-bit fingerprints of texts, as signed integers.

    A bit is set if it is set in over half of the XXH64 hashes of the text's
    word shingles, repeats included.  Shorter texts are one shingle; texts
    without words have fingerprint 0.
    """
    from xxhash import xxh64_intdigest
    found = np.zeros(len(texts), np.uint64)
    hashes: list[int] = []
    counts = np.zeros(len(texts), np.int64)
    for row, text in enumerate(pc.ascii_lower(texts).to_numpy(zero_copy_only=False)):
        words = text.encode().split()
        if not words:
            continue
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        width = min(shingle, len(words))
        starts = np.append(0, ends[:len(words) - width]).tolist()
        held = [xxh64_intdigest(joined[a:b], seed)
                for a, b in zip(starts, (ends[width - 1:] - 1).tolist(), strict=True)]
        hashes += held
        counts[row] = len(held)
    rows = np.flatnonzero(counts)
    if not len(rows):
        return found.view(np.int64)
    hashes, counts = np.array(hashes, np.uint64), counts[rows]
    first = np.cumsum(counts) - counts
    for bit in range(BITS):
        ones = np.add.reduceat(hashes >> np.uint64(bit) & np.uint64(1), first)
        found[rows] |= (2 * ones > counts.astype(np.uint64)).astype(np.uint64) << np.uint64(bit)
    return found.view(np.int64)


def fingerprints(docs: DataFrame, shingle: int = 3, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``id`` and ``print``, the fingerprint of the whole text, for every row."""
    rows = docs.select(F.col(id_column).alias("id"),
                       F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash_texts(part, shingle) for part in by_size(batch.column("text"))]
            if prints:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(np.concatenate(prints))], names=["id", "print"])

    return rows.mapInArrow(hashed, f"id {dict(rows.dtypes)['id']}, print long")


def _bits(value: Column, start: int, width: int) -> Column:
    """``width`` bits of a ring of 64 from bit ``start`` on."""
    turned = F.shiftrightunsigned(value, start)
    if start + width > BITS:
        turned = turned.bitwiseOR(F.shiftleft(value, BITS - start))
    return turned.bitwiseAND(F.lit((1 << width) - 1))


def near_links(prints: DataFrame, distance: int = 2, segments: int = 8,
               pairs_up_to: int = 12) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``distance`` bits.

    ``prints`` holds distinct fingerprints.  Every pair that may be close shares
    a key of equal segments.  Up to ``pairs_up_to`` fingerprints with one key
    are compared pair by pair.  A key shared by more would make too many pairs:
    there, fingerprints that share a neighbour half the distance away are linked
    through the smallest of them, which connects exactly the same ones.  That
    way needs an even ``distance``.
    """
    width = BITS // segments
    # The longest chain whose share of the differing bits is below one.
    equal = -(-segments // distance) - 1 if distance else segments
    keys = [F.struct(F.lit(i).alias("place"), _bits(F.col("print"), i * width, equal * width)
                     .alias("part")) for i in range(segments)]
    keyed = prints.select("print", F.inline(F.array(*keys)))
    sizes = keyed.groupBy("place", "part").agg(F.count("*").alias("members")).where("members > 1")
    shared = stored(keyed.join(sizes, ["place", "part"]), "shared-segments")

    few = shared.where(F.col("members") <= pairs_up_to)
    one, other = few.alias("x"), few.alias("y")
    pairs = one.join(other, F.expr("x.place = y.place and x.part = y.part and x.print < y.print"))
    differing = F.expr("x.print").bitwiseXOR(F.expr("y.print"))
    within = F.lit(False)
    for i in range(segments):
        chain = F.expr(f"x.place = {i}")
        for length in range(equal + 1, segments + 1):
            budget = length * distance // segments
            chain &= F.bit_count(_bits(differing, i * width, length * width)
                                 if length < segments else differing) <= budget
        within |= chain
    close = pairs.where(within).select(F.expr("x.print").alias("a"), F.expr("y.print").alias("b"))

    many = shared.where(F.col("members") > pairs_up_to)
    around = many.select("print").distinct().select(
        "print", F.explode(_neighbours(F.col("print"), distance // 2)).alias("at"))
    least = around.groupBy("at").agg(F.min("print").alias("low"), F.max("print").alias("high"))
    hubs = least.where("low < high").select("at", "low")
    stars = around.join(hubs, "at").where("print > low")
    return close.union(stars.select("print", "low")).distinct()


def _neighbours(value: Column, distance: int) -> Column:
    """All values within ``distance`` bits of a value."""
    near = F.array(value)
    for _ in range(distance):
        one = F.lit(1).cast("long")
        flips = F.array(one - one, *[F.shiftleft(one, bit) for bit in range(BITS)])
        near = F.array_distinct(F.flatten(F.transform(
            near, lambda v: F.transform(flips, lambda flip: v.bitwiseXOR(flip)))))
    return near


def group_near_copies(docs: DataFrame, shingle: int = 3, distance: int = 2,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``distance`` bits.

    Returns one row per input row: id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id that can be reached over links.  A null
    text counts as empty, and texts without words are linked with each other.
    Null ids belong to their component but never name it, unless it has no
    other.  Repeated rows are returned as often as they occur.
    """
    prints = stored(fingerprints(docs, shingle, id_column, text_column), "simhash-fingerprints",
                    batch_rows=1000)
    firsts = prints.groupBy("print").agg(F.min("id").alias("first_id"))
    roots = connected_components(near_links(firsts.select("print"), distance))
    linked = firsts.join(roots, firsts["print"] == roots["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root"))
    names = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = linked.join(names, "root").select("print", "component_id")
    return prints.join(groups, "print").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 3, distance: int = 2,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each group of near copies, with all its columns.

    The document with the group's smallest id stays.  Exactly one row stays,
    also if ids are null or repeated.
    """
    def judged(rows: DataFrame) -> DataFrame:
        return group_near_copies(rows, shingle, distance, "id", "text").select(
            "id", (F.col("id") == F.col("component_id")).alias("kept"))

    return keep_one_each(docs, judged, id_column, text_column, "dropped-near-copies")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    return group_near_copies(read_table(spark, folder, "documents"))
