"""A Merkle manifest: one digest that stands for a whole table, with proofs.

Every row is a leaf.  The leaves of a source form a tree, and the roots of all
sources form another one on top.  Whoever knows the top root can check a single
row with its proof, the digests beside its way up.

A tree is built in blocks.  An aligned block holds each of its levels as one
string of digests in hex, all of the same width, so plain substrings give the
digests that make up a parent and those on either side of a node.  The roots of
the blocks are the leaves of the next round until one root is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdpulse.llm.common import stored

WIDTH = 64  # hex digits of a digest
MOST = 1000  # nodes of a block at most
NO_PROOF = "array<struct<left: binary, right: binary>>"


def digest(*parts: Column) -> Column:
    """SHA-256 in lower-case hex of all parts, one after the other."""
    return F.sha2(F.concat(*[part.cast("binary") for part in parts]), 256)


def leaf_digest(*columns: Column) -> Column:
    """The leaf of a row: each value with its UTF-8 length before it.

    A null counts as ``-``, which no value can look like.
    """
    def sized(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*[sized(column) for column in columns])


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the digests of its proof lead to."""
    return F.aggregate(proof, leaf.cast("binary"), lambda node, step: digest(
        step["left"], node, step["right"]).cast("binary")).cast("string")


def proof_digest(proof: Column) -> Column:
    """One digest of all digests in a proof, from the leaf up, left to right."""
    return F.sha2(F.aggregate(proof, F.lit(b""), lambda text, step: F.concat(
        text, step["left"], step["right"])), 256)


def _numbered(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``place``, each row's number in its tree, and ``size`` of the tree.

    Rows are sorted across all tasks at once, and what each task holds of a
    tree is counted, so a tree of any size is numbered in parallel.
    """
    at = F.monotonically_increasing_id()
    ordered = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                     .withColumns({"part": F.shiftright(at, 33),
                                   "at": at.bitwiseAND(F.lit((1 << 33) - 1))}), "ordered-leaves")
    held = ordered.groupBy("tree", "part").agg(F.count("*").alias("held"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    held = held.select("tree", "part", F.sum("held").over(tree).alias("size"), (
        F.coalesce(F.sum("held").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return (ordered.join(held, ["tree", "part"])
            .withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift"))


def _grown(nodes: DataFrame, fan: int) -> list[DataFrame]:
    """The blocks of all trees, from the leaves to the blocks with the roots.

    ``nodes`` has ``tree, place, size, node`` and ``row``, which stays with its
    node.  Blocks have ``tree, block``, their ``members``, ``levels`` and ``root``.
    """
    height = 1
    while fan ** (height + 1) <= MOST:
        height += 1
    span = fan ** height

    def parents(level: Column) -> Column:
        starts = F.sequence(F.lit(0), F.floor((F.octet_length(level) - 1) / (WIDTH * fan)).cast("int"))
        return F.array_join(F.transform(starts, lambda i: F.sha2(F.substring(
            level, i * (WIDTH * fan) + 1, F.lit(WIDTH * fan)), 256)), "").cast("binary")

    rounds = []
    while True:
        # A small tree ends within a block, at the level with one node.
        depth = sum((F.col("size") > fan ** i).cast("int") for i in range(height))
        blocks = nodes.groupBy("tree", "size", F.floor(F.col("place") / span).alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("place", "node", "row"))).alias("members"))
        lowest = F.array_join(F.col("members.node"), "").cast("binary")
        ups = F.slice(F.array(*[F.lit(i) for i in range(height)]), F.lit(1), depth)
        blocks = stored(blocks.withColumn("levels", F.aggregate(
            ups, F.array(lowest), lambda levels, i: F.array_append(
                levels, parents(F.element_at(levels, F.lit(-1))))))
            .withColumn("root", F.element_at("levels", -1).cast("string")), "tree-blocks")
        rounds.append(blocks)
        if blocks.where(F.col("size") > span).isEmpty():
            return rounds
        nodes = blocks.select("tree", F.col("block").alias("place"), F.col("root").alias("node"),
                              F.ceil(F.col("size") / span).alias("size"),
                              F.lit(None).cast("struct<none: int>").alias("row"))


def _proven(rounds: list[DataFrame], above: DataFrame, fan: int) -> DataFrame:
    """``tree, place, node, row, top, proof`` of all leaves.

    ``above`` has ``tree, proof`` and ``top``: the way on from each tree's root
    and what it leads to.
    """
    found = None
    for blocks in reversed(rounds):
        if found is None:
            higher = blocks.join(above, "tree")
        else:
            higher = blocks.join(found.select("tree", F.col("place").alias("block"), "top", "proof"),
                                 ["tree", "block"])
        steps = F.transform("levels", lambda level, i: F.struct(level.alias("level"),
                                                                F.pow(F.lit(fan), i).cast("int").alias("below")))
        higher = higher.withColumn("steps", F.slice(steps, F.lit(1), F.size("levels") - 1))

        def beside(i: Column, step: Column) -> Column:
            at = F.floor(i / step["below"]).cast("int")
            start = at - at % fan
            return F.struct(
                F.substring(step["level"], start * WIDTH + 1, (at - start) * WIDTH).alias("left"),
                F.substring(step["level"], (at + 1) * WIDTH + 1,
                            (start + fan - 1 - at) * WIDTH).alias("right"))

        found = higher.select("tree", "top", F.inline(F.transform("members", lambda member, i: F.struct(
            member["place"].alias("place"), member["node"].alias("node"), member["row"].alias("row"),
            F.concat(F.transform(F.col("steps"), lambda step: beside(i, step)),
                     F.col("proof")).alias("proof")))))
    return found


def build_manifest(docs: DataFrame, columns: list[str], id_column: str = "doc_id",
                   group_column: str = "source", fan: int = 3, also: tuple[str, ...] = ()) -> DataFrame:
    """The manifest of a table: one row per row, with what proves it.

    Returns the id, ``leaf``, ``subroot`` of the row's group, ``root`` of the
    table and ``proof``, an array with the digests to the ``left`` and the
    ``right`` at each level.  The columns ``also`` are returned as they are.

    ``columns`` are covered by the leaf.  In each group, leaves ascend by id,
    nulls first; rows that repeat an id are leaves of their own, in the order of
    their digests.  Groups ascend by name, with the null group first.  Every
    ``fan`` consecutive nodes make a parent until one is left.  An empty table
    has no rows and no root.
    """
    leaves = stored(docs.select(
        F.struct(F.col(group_column).isNotNull().alias("named"), F.col(group_column).alias("name"))
        .alias("tree"), F.col(id_column).alias("id"), leaf_digest(*[F.col(c) for c in columns])
        .alias("node"), F.struct(F.col(id_column).alias("id"), F.struct(*also).alias("also"))
        .alias("row") if also else F.struct(F.col(id_column).alias("id")).alias("row")), "leaves")
    groups = _grown(_numbered(leaves, [F.col("id").asc_nulls_first(), F.col("node")]).drop("id"), fan)
    roots = groups[-1].select(F.lit(0).alias("tree"), "root", F.col("tree").alias("group"))
    top = _grown(_numbered(roots, [F.col("group")]).select(
        "tree", "place", "size", F.col("root").alias("node"), F.struct("group").alias("row")), fan)
    table = top[-1].select("tree", F.struct(F.lit("").alias("subroot"), "root").alias("top"),
                           F.array().cast(NO_PROOF).alias("proof"))
    subroots = _proven(top, table, fan).select(
        F.col("row.group").alias("tree"), "proof",
        F.struct(F.col("node").alias("subroot"), F.col("top.root").alias("root")).alias("top"))
    return _proven(groups, stored(subroots, "subroots"), fan).select(
        F.col("row.id").alias(id_column), F.col("node").alias("leaf"), "top.subroot", "top.root",
        "proof", *[F.col("row.also")[c].alias(c) for c in also])
