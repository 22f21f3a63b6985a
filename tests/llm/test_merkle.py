"""Manifests against trees that are built by hand."""

import hashlib
import random

from pyspark.sql import functions as F

from crowdpulse.llm import merkle
from crowdpulse.llm.merkle import build_manifest, fold_proof, leaf_digest, proof_digest

COLUMNS = ["doc_id", "source", "text"]


def hashed(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return hashed(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(nodes, fan=3):
    """The root, and for each leaf its siblings from the bottom up."""
    at, beside = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [nodes[i:i + fan] for i in range(0, len(nodes), fan)]
        for i, place in enumerate(at):
            run = runs[place // fan]
            beside[i] += run[:place % fan] + run[place % fan + 1:]
            at[i] = place // fan
        nodes = [hashed(*run) for run in runs]
    return nodes[0], beside


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    grown = []
    for source in sources:
        held = sorted((r for r in rows if r[1] == source),
                      key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        grown.append((held, *tree([leaf(r) for r in held])))
    root, above = tree([subroot for _, subroot, _ in grown])
    return sorted((str(r[0]), leaf(r), subroot, root, hashed(*beside, *above[i]))
                  for i, (held, subroot, sides) in enumerate(grown)
                  for r, beside in zip(held, sides, strict=True))


def check(docs):
    rows = [tuple(r) for r in docs.select(*COLUMNS).collect()]
    manifest = build_manifest(docs, COLUMNS).withColumns({
        "folded": fold_proof(F.col("leaf"), F.col("proof")), "beside": proof_digest(F.col("proof"))}).collect()
    assert sorted((str(r["doc_id"]), r["leaf"], r["subroot"], r["root"], r["beside"])
                  for r in manifest) == expected(rows)
    assert all(r["folded"] == r["root"] for r in manifest)


def test_trees_of_many_sizes(spark, documents, monkeypatch):
    monkeypatch.setattr(merkle, "MOST", 9)  # blocks of 9 leaves, so that trees have several rounds
    draw = random.Random(5)
    sizes = {"a": 100, "b": 1, "c": 9, "d": 10, "é": 27, "Z": 28, None: 3, "": 2}
    rows = [(draw.randrange(10**9), source, draw.choice(["", None, "Zwölf\nBoxer", "x" * 50]))
            for source, size in sizes.items() for _ in range(size)]
    check(documents(rows, "doc_id long, source string, text string"))


def test_odd_tables(documents):
    schema = "doc_id long, source string, text string"
    check(documents([(7, "one", "alone")], schema))
    check(documents([(None, None, None), (None, "s", "a"), (1, "s", "a"), (1, "s", "a"), (1, "s", "b")], schema))
    assert build_manifest(documents([], schema), COLUMNS).count() == 0


def test_changed_rows_miss_the_root(documents):
    docs = documents([(i, "s", f"line {i}\n") for i in range(20)], "doc_id long, source string, text string")
    changed = leaf_digest(F.col("doc_id"), F.col("source"), F.when(F.col("doc_id") == 4, "line 4")
                          .otherwise(F.col("text")))
    found = build_manifest(docs.withColumn("tree", changed), COLUMNS, also=("tree",))
    assert [r["doc_id"] for r in found.where(fold_proof(F.col("tree"), F.col("proof")) != F.col("root"))
            .collect()] == [4]
