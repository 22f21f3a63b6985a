import itertools
import math
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from crowdpulse.llm.markov import (Model, count_words, expected_counts, log_likelihoods,
                                   score_texts, train)


def model():
    rng = np.random.default_rng(5)
    emits = rng.random((4, 2))
    moves = rng.random((2, 2))
    return Model(pa.array(["a"]), np.array([0.3, 0.7]), moves / moves.sum(1, keepdims=True),
                 emits / emits.sum(0))


def paths(m, seen):
    for path in itertools.product(range(2), repeat=len(seen)):
        p = m.start[path[0]] * m.emits[seen[0], path[0]]
        for (a, b), s in zip(itertools.pairwise(path), seen[1:], strict=True):
            p *= m.moves[a, b] * m.emits[s, b]
        yield path, p


def test_likelihoods_and_counts_equal_sums_over_all_paths():
    m, texts = model(), [[0, 1, 2, 3], [3], [2, 2, 0, 1, 1, 3]]
    symbols, sizes = np.concatenate(texts), np.array(list(map(len, texts)))
    totals = [sum(p for _, p in paths(m, t)) for t in texts]
    assert np.allclose(log_likelihoods(m, symbols, sizes), np.log10(totals))
    starts, moves, emits = np.zeros(2), np.zeros((2, 2)), np.zeros((4, 2))
    for text, total in zip(texts, totals, strict=True):
        for path, p in paths(m, text):
            starts[path[0]] += p / total
            for a, b in itertools.pairwise(path):
                moves[a, b] += p / total
            for s, k in zip(text, path, strict=True):
                emits[s, k] += p / total
    for got, want in zip(expected_counts(m, symbols, sizes), (starts, moves, emits), strict=True):
        assert np.allclose(got, want, rtol=1e-4)


def test_scores(documents):
    rows = [(1, "The cat"), (2, "the dog"), (3, None), (4, "the the"), (5, " ")]
    docs = documents(rows).select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    counts = count_words(docs)
    asked = docs.union(documents([(6, "the bird"), (6, "the bird"), (7, "dog " * 30_000)]))
    got = score_texts(asked, train(docs, counts, states=2, frequent=1), counts).collect()
    assert len(got) == 8
    held, below = {"the": 4, "cat": 1, "dog": 1, None: 5}, 11 + 0.1 * 5
    for r in got:
        words = {**{i: (t or "").lower().split() for i, t in rows}, 6: ["the", "bird"],
                 7: ["dog"] * 30_000}[r["id"]] + [None]
        base = sum(math.log10((held.get(w, 0) + 0.1) / below) for w in words)
        assert (r["n_tokens"], r["n_known"]) == (len(words), sum(w in held for w in words))
        assert r["train_tokens"] == 11 and math.isclose(r["base_score"], base, rel_tol=1e-9)
        assert r["score"] < 0


def test_model_beats_word_frequencies_on_held_out_texts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select(
        F.col("doc_id").alias("id"), "text")
    learned = docs.where("id % 10 <> 3")
    counts = count_words(learned)
    total = score_texts(docs.where("id % 10 = 3"), train(learned, counts), counts).agg(
        F.sum("score"), F.sum("base_score")).first()
    assert total[0] > total[1]
