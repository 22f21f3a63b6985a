"""Language identification that treats a document as a mixture of languages.

Byte n-gram frequencies of labelled texts give the likelihood of every word in
every language.  Expectation-maximisation then finds each document's language
proportions, and a penalised likelihood decides how many languages it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdpulse.llm.common import by_size, fold, small_batches
from crowdpulse.sources.tables import read_table

GRAM_BITS = 16  # n-grams are counted in this many hashed classes per language
UNDETERMINED = "und"


def _joined_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all words, and the text that each word is from.

    Words are lower-cased and padded with a blank on both sides.
    """
    words = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    flat = words.flatten()
    full = pc.greater(pc.binary_length(flat), 0)
    parents = pc.list_parent_indices(words).filter(full).to_numpy()
    joined = pc.binary_join(pa.ListArray.from_arrays([0, pc.sum(full).as_py() or 0],
                                                     flat.filter(full)), " ")[0].as_py()
    return np.frombuffer(f" {joined}   ".encode(), np.uint8), parents


def _gram_classes(data: np.ndarray) -> np.ndarray:
    """Hashed 4-byte grams, one starting at each byte but the last three."""
    code = data.astype(np.uint32)
    code = code[:-3] | code[1:-2] << 8 | code[2:-1] << 16 | code[3:] << 24
    return (code * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The gram classes of all texts, the place where each word's grams start,
    and the number of words per text."""
    data, parents = _joined_words(texts)
    starts = np.flatnonzero(data[:-3] == 32)[:len(parents)]
    return _gram_classes(data), starts, np.bincount(parents, minlength=len(texts))


def count_grams(batches: Iterator[pa.RecordBatch],
                step: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """How often each n-gram class occurs in each ``lang``, over all batches.

    Grams take many times the size of their texts, so ``step`` of them are made at a time.
    """
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang in pc.unique(batch.column("lang")).to_pylist():
            own = batch.filter(pc.equal(batch.column("lang"), lang))
            for texts in by_size(own.column("text")):
                data = _joined_words(texts)[0]
                for at in range(0, len(data) - 3, step):
                    grams = np.bincount(_gram_classes(data[at:at + step + 3]),
                                        minlength=1 << GRAM_BITS)
                    totals[lang] = totals.get(lang, 0) + grams
    for lang, grams in totals.items():
        seen = np.flatnonzero(grams)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()),
             pa.array(grams[seen], pa.int64())], names=["lang", "gram", "count"])


def learn_languages(docs: DataFrame, text_column: str = "text",
                    lang_column: str = "lang") -> dict[str, np.ndarray]:
    """Log-probabilities of the n-gram classes in every language.

    Counts cover all rows with a text and a language.  Each task sends one row
    per language and n-gram class at most, and the driver gets one table of
    fixed size per language.
    """
    labelled = docs.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang"))
    counts = (labelled.dropna().mapInArrow(count_grams, "lang string, gram int, count long")
              .groupBy("lang", "gram").agg(F.sum("count").alias("count")))
    with small_batches(docs.sparkSession):
        counts = counts.toPandas()
    model = {}
    for lang, own in sorted(counts.groupby("lang")):
        grams = np.full(1 << GRAM_BITS, 0.5)
        grams[own["gram"]] += own["count"]
        model[lang] = np.log(grams / grams.sum()).astype(np.float32)
    return model


def _proportions(likelihood: np.ndarray, text_of: np.ndarray, starts: np.ndarray,
                 sizes: np.ndarray, weights: np.ndarray, rounds: int) -> np.ndarray:
    """Expectation-maximisation of every text's language proportions."""
    for _ in range(rounds):
        share = likelihood * weights[text_of]
        share /= share.sum(1, keepdims=True)
        weights = np.add.reduceat(share, starts) / sizes[:, None]
    return weights


def mixture(texts: pa.Array, model: np.ndarray, rounds: int = 8,
            penalty: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the proportion of each language and how many it holds.

    The languages of a text are its heaviest ones; their number maximises the
    log-likelihood less ``penalty`` times the log of the word count for each
    further language.  Proportions of other languages are 0.
    """
    found = np.zeros((len(texts), model.shape[1]))
    held = np.zeros(len(texts), np.int64)
    grams, starts, words = _grams(texts)
    rows = np.flatnonzero(words)
    if not len(rows):
        return found, held
    sizes = words[rows]
    log = np.add.reduceat(model[grams], starts)
    log -= log.max(1, keepdims=True)
    likelihood = np.exp(np.maximum(log, -60)).astype(np.float64)
    text_of = np.repeat(np.arange(len(rows)), sizes)
    first = np.cumsum(sizes) - sizes
    even = np.full((len(rows), model.shape[1]), 1 / model.shape[1])
    weights = _proportions(likelihood, text_of, first, sizes, even, rounds)
    order = np.argsort(np.argsort(-weights, axis=1, kind="stable"), axis=1)

    best = np.full(len(rows), -np.inf)
    chosen, number = weights, np.ones(len(rows), np.int64)
    for languages in range(1, model.shape[1] + 1):
        some = np.where(order < languages, np.maximum(weights, 1e-9), 0)
        some = _proportions(likelihood, text_of, first, sizes, some / some.sum(1, keepdims=True),
                            2 if languages > 1 else 1)
        fit = np.add.reduceat(np.log((likelihood * some[text_of]).sum(1)), first)
        fit -= penalty * (languages - 1) * np.log(sizes + 1)
        better = fit > best
        if not better.any():
            break
        best = np.where(better, fit, best)
        chosen = np.where(better[:, None], some, chosen)
        number = np.where(better, languages, number)
    found[rows], held[rows] = chosen, number
    return found, held


def _written(text_column: str) -> Column:
    """Whether a text has any letter; null for a null text."""
    return F.col(text_column).rlike(r"\p{L}")


def identify_languages(docs: DataFrame, model: dict[str, np.ndarray], id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Predict the languages of every document from its whole text.

    Returns one row per input row: id, ``lang_pred`` (the language with the
    largest proportion), ``score`` (that proportion) and ``languages``, all
    languages of the text from the largest proportion down.  A null text or one
    without letters is ``und`` with score 0, and so is every text if the model
    knows no language.  Repeated rows are predicted alike.
    """
    names = list(model)
    table = np.stack([model[n] for n in names], 1) if names else None
    rows = docs.select(F.col(id_column).alias("id"), F.when(
        _written(text_column), F.col(text_column)).alias("text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in by_size(batch.column("text").fill_null(""), 2 << 20):
                shares, held = mixture(part, table)
                ranked = np.argsort(-shares, axis=1, kind="stable")
                known = pc.is_valid(batch.column("text").slice(at, len(part))).to_numpy(False)
                langs = [[names[k] for k in order[:n]] if ok else []
                         for order, n, ok in zip(ranked, held, known, strict=True)]
                score = np.where(known, shares.max(1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(at, len(part)),
                     pa.array([x[0] if x else UNDETERMINED for x in langs], pa.string()),
                     pa.array(np.minimum(score, 1.0)), pa.array(langs, pa.list_(pa.string()))],
                    names=["id", "lang_pred", "score", "languages"])
                at += len(part)

    if not names:
        return rows.select(F.col("id").alias(id_column), F.lit(UNDETERMINED).alias("lang_pred"),
                           F.lit(0.0).alias("score"),
                           F.array().cast("array<string>").alias("languages"))
    id_type = dict(rows.dtypes)["id"]
    return rows.mapInArrow(
        predict, f"id {id_type}, lang_pred string, score double, languages array<string>"
    ).withColumnRenamed("id", id_column)


def keep_identified(docs: DataFrame, text_column: str = "text",
                    lang_column: str = "lang") -> DataFrame:
    """The documents written in some language, with all their columns.

    The languages are learned from the documents' own labels.  Documents whose
    language stays undetermined are dropped: those without any letter.  If no
    document has a label, all others stay.
    """
    model = learn_languages(docs, text_column, lang_column)
    if not model:
        return docs.where(_written(text_column))
    names, table = list(model), np.stack(list(model.values()), 1)

    @F.arrow_udf("string")
    def main_language(texts: pa.Array) -> pa.Array:
        shares = [mixture(part, table)[0] for part in by_size(texts.fill_null(""), 1 << 20)]
        return pa.array([names[k] for part in shares for k in part.argmax(1)], pa.string())

    written = F.when(_written(text_column), F.col(text_column))
    found = F.when(written.isNotNull(), main_language(written)).otherwise(UNDETERMINED)
    return docs.where(found != UNDETERMINED)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = learn_languages(docs.where(~held_out))
    return (identify_languages(docs, model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages"))
