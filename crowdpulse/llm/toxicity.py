"""Toxicity scores from the nearest labelled examples.

Examples are compared by the exact cosine of TF-IDF vectors over the terms that
tell the two labels apart.  An inverted index keeps each term's largest weight
per block of examples, so that blocks which can't hold a nearer example are
never scored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdpulse.llm.common import fold, stored
from crowdpulse.sources.tables import read_table

LETTERS = regex.compile(r"\p{L}+")
PRIOR_VOTES = 0.2


@dataclass
class ExampleIndex:
    """Unit TF-IDF vectors of labelled examples, in blocks."""

    terms: dict[str, int]
    idf: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    vectors: np.ndarray  # (blocks, examples in a block, terms)
    highest: np.ndarray  # (blocks, terms): the largest weight in the block
    prior: float  # share of toxic examples among those without any term

    def vector(self, counts: dict[int, int]) -> np.ndarray:
        found = np.zeros(len(self.idf))
        for term, count in counts.items():
            found[term] = (1 + np.log(count)) * self.idf[term]
        return found / np.linalg.norm(found)

    def nearest(self, query: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Similarities and places of the ``most`` nearest examples, exactly.

        Equally near examples are taken in the order of the index.
        """
        bounds = self.highest @ query
        size = self.vectors.shape[1]
        near, places = np.empty(0), np.empty(0, np.int64)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(near) == most and bounds[block] < near[-1]:
                break
            near = np.append(near, self.vectors[block] @ query)
            places = np.append(places, np.arange(block * size, (block + 1) * size))
            best = np.lexsort((places, -np.round(near, 12)))[:most]
            near, places = near[best], places[best]
        real = near > 0
        return near[real], places[real]

    def score(self, query: np.ndarray, most: int) -> tuple[float, list[int]]:
        """Distance-weighted vote of the nearest examples, and their ids.

        Votes weigh by squared similarity.  The prior has a fifth of a vote, so
        that few or distant neighbours give no extreme score.
        """
        near, places = self.nearest(query, most)
        near = near ** 2
        votes = (near * self.toxic[places]).sum() + PRIOR_VOTES * self.prior
        return float(votes / (near.sum() + PRIOR_VOTES)), self.ids[places].tolist()


def _term_counts(text: str, terms: dict[str, int]) -> dict[int, int]:
    return Counter(terms[w] for w in LETTERS.findall(text.lower()) if w in terms)


def learn_examples(examples: DataFrame, most_examples: int = 8000, most_terms: int = 1000,
                   certainty: float = 6.0, block: int = 64) -> ExampleIndex:
    """Index labelled examples ``id, text, toxic``.

    The vocabulary has the terms that toxic examples use more often than chance
    allows: by at least ``certainty`` standard deviations, and ``most_terms`` at
    most.  Equal texts count once, so copies don't pass for evidence.  The index
    holds at most ``most_examples`` rows that use such a term, those with the
    lowest hashes of their ids.
    """
    labelled = stored(
        examples.dropna(subset=["toxic"])
        .select("id", F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int"))
        .withColumn("text_key", F.xxhash64("text")).dropDuplicates(["text_key"]), "distinct-examples")
    totals = labelled.agg(F.count("*").alias("rows"), F.sum("toxic").alias("toxic")).first()
    rows, toxic = totals["rows"], totals["toxic"] or 0
    share = toxic / rows if rows else 0.0
    empty = ExampleIndex({}, np.empty(0), np.empty(0), np.empty(0), np.empty((0, block, 0)),
                         np.empty((0, 0)), share)
    if not 0 < toxic < rows:
        return empty
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    used = (labelled.select("toxic", F.explode(words).alias("term")).where("term <> ''")
            .groupBy("term").agg(F.count("*").alias("rows"), F.sum("toxic").alias("toxic"))
            .withColumn("lead", (F.col("toxic") - F.col("rows") * share)
                        / F.sqrt(F.col("rows") * share * (1 - share))))
    best = (used.where(F.col("lead") >= certainty).orderBy(F.desc("lead"), "term")
            .limit(most_terms).toPandas())
    terms = {term: place for place, term in enumerate(best["term"])}
    if not terms:
        return empty
    idf = np.log(1 + rows / best["rows"].to_numpy(float))

    wanted = F.array(*[F.lit(t) for t in terms])
    using = labelled.withColumn("uses", F.arrays_overlap(words, wanted))
    silent = using.where("not uses").agg(F.coalesce(F.avg("toxic"), F.lit(0.0))).first()[0]
    held = (using.where("uses").orderBy(F.xxhash64("id"), "id").limit(most_examples)
            .select("id", "toxic", F.filter(F.split(F.lower("text"), r"[^\p{L}]+"),
                                            lambda w: w.isin(*terms)).alias("words"))).toPandas()
    index = ExampleIndex(terms, idf, held["id"].to_numpy(), held["toxic"].to_numpy(float),
                         np.empty(0), np.empty(0), float(silent))
    vectors = np.zeros((-(-len(held) // block) * block, len(terms)), np.float32)
    for place, found in enumerate(held["words"]):
        vectors[place] = index.vector(Counter(terms[w] for w in found))
    index.vectors = vectors.reshape(-1, block, len(terms))
    index.highest = index.vectors.max(1)
    return index


def score_toxicity(docs: DataFrame, index: ExampleIndex, neighbours: int = 15,
                   threshold: float = 0.7, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Score every document's whole text by its nearest examples.

    Returns one row per input row: id, ``score`` (0 to 1), ``predicted`` (1 from
    ``threshold`` on) and ``evidence``, the ids of the examples that voted,
    nearest first.  Texts without any telling term, null and empty ones
    included, get the toxic share of such examples and no evidence.
    """
    rows = docs.select(F.col(id_column).alias("id"),
                       F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, known = shared.value, {}
        for batch in batches:
            found = []
            for text in batch["text"]:
                counts = _term_counts(text, index.terms)
                key = tuple(sorted(counts.items()))
                if key not in known:
                    if len(known) > 50_000:
                        known.clear()
                    known[key] = (index.score(index.vector(counts), neighbours) if counts
                                  else (index.prior, []))
                found.append(known[key])
            yield pd.DataFrame({"id": batch["id"], "score": [s for s, _ in found],
                                "evidence": [e for _, e in found]})

    id_type = dict(rows.dtypes)["id"]
    scored = rows.mapInPandas(score, f"id {id_type}, score double, evidence array<{id_type}>")
    return scored.select(F.col("id").alias(id_column), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"), "evidence")


def document_toxicity(spark: SparkSession, folder: str, most_labels: int = 40_000) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels.

    The classifier is fitted on ``most_labels`` labelled rows at most, those
    with the lowest hashes of their ids.
    """
    docs = read_table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    labels = (read_table(spark, folder, "labels").where(~held_out & F.col("toxic").isNotNull())
              .select(F.col("doc_id").alias("id"), "toxic").orderBy(F.xxhash64("id"), "id")
              .limit(most_labels))
    examples = docs.select(F.col("doc_id").alias("id"), "text").join(F.broadcast(labels), "id")
    return (score_toxicity(docs, learn_examples(examples))
            .select("doc_id", held_out.alias("held_out"), "score", "predicted", "evidence"))
