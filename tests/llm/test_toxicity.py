import numpy as np

from pyspark.sql import functions as F

from crowdpulse.llm.toxicity import (ExampleIndex, document_toxicity, learn_examples,
                                     score_toxicity)
from crowdpulse.sources.tables import read_table


def test_nearest_examples_equal_a_full_search():
    rng = np.random.default_rng(2)
    vectors = rng.random((320, 12)) * (rng.random((320, 12)) < 0.2)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    blocks = vectors.reshape(-1, 64, 12)
    index = ExampleIndex({}, np.ones(12), np.arange(320), np.zeros(320), blocks, blocks.max(1), 0.1)
    for query in vectors[:40]:
        near, _ = index.nearest(query, 7)
        full = np.sort(vectors @ query)[::-1][:7]
        assert np.allclose(near, full[full > 0])


def test_scores_and_odd_texts(documents):
    # Invented examples in which one made-up word marks the toxic ones.
    rows = [(i, f"word{chr(97 + i % 26)} common {'blorf' if i % 4 == 0 else 'fine'} {chr(97 + i // 26) * 3}",
             int(i % 4 == 0)) for i in range(400)]
    index = learn_examples(documents([*rows, (900, None, 1), (901, "x", None)],
                                     "id long, text string, toxic int"))
    asked = documents([(1, "You BLORF, common"), (2, "all fine"), (3, None), (4, ""), (5, "ok " * 50_000),
                       (None, "blorf"), (1, "blorf")])
    got = score_toxicity(asked, index).collect()
    assert len(got) == 7
    assert all((r["predicted"] == 1) == (r["doc_id"] in (1, None)) and 0 <= r["score"] <= 1
               and bool(r["evidence"]) == bool(r["predicted"]) for r in got)
    empty = learn_examples(documents([], "id long, text string, toxic int"))
    assert {r["predicted"] for r in score_toxicity(asked, empty).collect()} == {0}


def test_held_out_documents_and_calibration(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = read_table(spark, folder, "labels").where("toxic is not null").select("doc_id", "toxic")
    scored = document_toxicity(spark, folder).where("held_out").join(labels, "doc_id")
    sizes = {(r["toxic"], r["predicted"]): r["count"]
             for r in scored.groupBy("toxic", "predicted").count().collect()}
    assert sizes[1, 1] >= 0.8 * (sizes[1, 1] + sizes[1, 0])
    assert sizes[0, 1] <= 0.01 * (sizes[0, 1] + sizes[0, 0])
    for low, high in ((0, 0.2), (0.8, 1.01)):
        said, true = scored.where(F.col("score").between(low, high)).agg(
            F.avg("score"), F.avg("toxic")).first()
        assert abs(said - true) < 0.08


def test_training_and_scoring_split_words_alike(documents):
    # Invented examples in which a made-up word follows a raised digit.
    rows = [(i, f"{chr(97 + i // 26) * 3}{chr(97 + i % 26)} {'x²blorf' if i % 4 == 0 else 'x²fine'}",
             int(i % 4 == 0)) for i in range(400)]
    index = learn_examples(documents(rows, "id long, text string, toxic int"))
    asked = documents([(1, "x²blorf"), (2, "x²fine")])
    assert {r["doc_id"]: r["predicted"] for r in score_toxicity(asked, index).collect()} == {1: 1, 2: 0}
