"""A hidden Markov language model, trained and applied on whole corpora.

Latent states emit words.  Frequent words are symbols of their own; the others
share a symbol with words of the same ending, and each of them has its share of
that symbol's probability by its count.  Baum-Welch counts are summed over all
partitions in every round.  The scaled forward recursion gives the exact
likelihood of a text; it runs in step over many texts at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdpulse.llm.common import by_size, fold, stored
from crowdpulse.sources.tables import read_table

ENDINGS = 256  # symbols that rare words share by their last two bytes
EXTRA = 0.1  # added to every count, and the count of an unknown word


@dataclass
class Model:
    """``start`` and ``moves`` between states, ``emits`` per symbol and state.

    The symbols are the frequent ``words``, then the endings, then the end.
    """

    words: pa.Array
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and the number of words per text."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    flat = lists.flatten()
    full = pc.greater(pc.binary_length(flat), 0)
    parents = pc.list_parent_indices(lists).filter(full).to_numpy()
    return flat.filter(full), np.bincount(parents, minlength=len(texts))


def _endings(words: pa.Array) -> np.ndarray:
    """The class of each word's last two bytes."""
    if not len(words):
        return np.empty(0, np.int64)
    words = pa.concat_arrays([words])  # starts at offset 0
    ends = np.frombuffer(words.buffers()[1], np.int32)[1:len(words) + 1]
    data = np.frombuffer(words.buffers()[2], np.uint8)
    sizes = np.diff(ends, prepend=0)
    before = np.where(sizes > 1, data[np.maximum(ends - 2, 0)], 0).astype(np.int64)
    return (before * 31 + data[ends - 1]) % ENDINGS


def _symbols(words: pa.Array, frequent: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The symbol of each word, and which words are rare."""
    symbols = pc.index_in(words, frequent).fill_null(-1).to_numpy().astype(np.int64)
    rare = symbols < 0
    symbols[rare] = len(frequent) + _endings(words.filter(pa.array(rare)))
    return symbols, rare


def count_words(docs: DataFrame) -> DataFrame:
    """``word, ending, count`` over all texts; the end of a text is a null word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in by_size(batch.column("text")):
                words, _ = _words(texts)
                found = words.value_counts()
                names = found.field("values")
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([names, pa.nulls(1, pa.string())]),
                     pa.array(np.append(_endings(names), -1), pa.int32()),
                     pa.array(np.append(found.field("counts").to_numpy(), len(texts)), pa.int64())],
                    names=["word", "ending", "count"])

    return (docs.select("text").mapInArrow(count, "word string, ending int, count long")
            .groupBy("word", "ending").agg(F.sum("count").alias("count")))


def _in_step(symbols: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sequences in groups of similar length, as ``(rows, symbols by step)``.

    Steps past a sequence's end hold -1.  Longer sequences come first in a
    group, so those still running are always its first ones.
    """
    first = np.cumsum(sizes) - sizes
    order = np.argsort(-sizes, kind="stable")
    at = 0
    while at < len(order):
        longest = int(sizes[order[at]])
        rows = order[at:at + max(1, (1 << 18) // longest)]
        steps = np.arange(longest)[:, None]
        inside = steps < sizes[rows]
        yield rows, np.where(inside, symbols[np.minimum(first[rows] + steps, len(symbols) - 1)], -1)
        at += len(rows)


def log_likelihoods(model: Model, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """log10 probability of each sequence, by the scaled forward recursion."""
    found = np.zeros(len(sizes))
    for rows, steps in _in_step(symbols, sizes):
        running = (steps >= 0).sum(1)
        ahead = np.tile(model.start, (len(rows), 1))
        total = np.zeros(len(rows))
        for step, n in zip(steps, running, strict=True):
            state = ahead[:n] * model.emits[step[:n]]
            scale = state.sum(1)
            total[:n] += np.log10(scale)
            ahead = (state / scale[:, None]) @ model.moves
        found[rows] = total
    return found


def expected_counts(model: Model, symbols: np.ndarray,
                    sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch: expected starts, moves and emissions of the sequences."""
    states = len(model.start)
    starts, moves = np.zeros(states), np.zeros((states, states))
    emits = np.zeros((len(model.emits), states))
    for _, steps in _in_step(symbols, sizes):
        running = (steps >= 0).sum(1)
        seen = np.where((steps >= 0)[..., None], model.emits[steps], 0).astype(np.float32)
        forward = np.zeros_like(seen)
        ahead = np.tile(model.start, (steps.shape[1], 1))
        for t, n in enumerate(running):
            state = ahead[:n] * seen[t, :n]
            forward[t, :n] = state / state.sum(1, keepdims=True)
            ahead = forward[t, :n] @ model.moves
        held = np.zeros_like(seen)
        held[-1] = forward[-1]
        back = np.ones((steps.shape[1], states), np.float32)
        for t in range(len(steps) - 2, -1, -1):
            n, more = running[t], running[t + 1]
            # Chance of what follows, scaled so that the shares below sum to 1.
            after = seen[t + 1, :more] * back[:more]
            after /= ((forward[t, :more] @ model.moves) * after).sum(1, keepdims=True)
            moves += forward[t, :more].T.astype(np.float64) @ after
            back[:more] = after @ model.moves.T
            held[t, :n] = forward[t, :n] * back[:n]
        starts += held[0].sum(0)
        real = steps >= 0
        for k in range(states):
            emits[:, k] += np.bincount(steps[real], held[..., k][real], len(emits))
    return starts, moves * model.moves, emits


def _sections(symbols: np.ndarray, sizes: np.ndarray, most: int) -> np.ndarray:
    """Sizes after cutting sequences into sections of at most ``most`` symbols."""
    parts = -(-sizes // most)
    cut = np.full(parts.sum(), most)
    cut[np.cumsum(parts) - 1] = sizes - (parts - 1) * most
    return cut


def _with_ends(symbols: np.ndarray, counts: np.ndarray, end: int) -> np.ndarray:
    return np.insert(symbols, np.cumsum(counts), end)


def _improved(model: Model, starts: np.ndarray, moves: np.ndarray, emits: np.ndarray,
              base: np.ndarray) -> Model:
    """The model that fits the expected counts.

    Every state also draws from the overall symbol frequencies ``base``, with
    the weight of a few thousand words, so no symbol is impossible in a state.
    """
    emits = emits + 3000 * base[:, None]
    return Model(model.words, (starts + 1) / (starts + 1).sum(),
                 (moves + 1) / (moves + 1).sum(1, keepdims=True), emits / emits.sum(0))


def train(docs: DataFrame, counts: DataFrame, states: int = 8, frequent: int = 100_000,
          rounds: int = 2, section: int = 256, first_texts: int = 1000) -> Model:
    """Train on all texts of ``docs``; ``counts`` are their word counts.

    A first guess comes from ``first_texts`` texts with the lowest hashes, which
    only chooses where training starts.  Each round then covers all texts, cut
    into sections that bound the memory of a task.
    """
    words = counts.where("word is not null")
    head = words.orderBy(F.desc("count"), "word").limit(frequent).select("word", "count").toArrow().to_pandas()
    rest = (words.join(F.broadcast(docs.sparkSession.createDataFrame(
        head[["word"]], "word string")), "word", "left_anti")
        .groupBy("ending").agg(F.sum("count").alias("count")).toArrow().to_pandas())
    ends = counts.where("word is null").agg(F.sum("count")).first()[0] or 0
    base = np.full(len(head) + ENDINGS + 1, EXTRA)
    base[:len(head)] += head["count"]
    base[len(head) + rest["ending"].to_numpy(int)] += rest["count"]
    base[-1] += ends
    base /= base.sum()
    known = pa.array(head["word"], pa.string())

    def section_counts(model: Model, texts: pa.Array) -> tuple:
        found, sizes = _words(texts)
        symbols = _with_ends(_symbols(found, known)[0], sizes, len(base) - 1)
        return expected_counts(model, symbols, _sections(symbols, sizes + 1, section))

    rng = np.random.default_rng(1)
    model = Model(known, np.full(states, 1 / states),
                  np.full((states, states), 0.05 / states) + 0.95 * np.eye(states),
                  base[:, None] * rng.uniform(0.5, 1.5, (len(base), states)))
    model.emits /= model.emits.sum(0)
    some = docs.orderBy(F.xxhash64("text"), "id").limit(first_texts).select("text").toArrow().to_pandas()
    for _ in range(12 if len(some) else 0):
        model = _improved(model, *section_counts(model, pa.array(some["text"], pa.string())), base)

    for _ in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast(model)

        def gather(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pd.DataFrame]:
            total = None
            for batch in batches:
                for texts in by_size(batch.column("text"), 2 << 20):
                    found = section_counts(shared.value, texts)
                    total = found if total is None else [a + b for a, b in
                                                         zip(total, found, strict=True)]
            if total is not None:
                # Rows below 0 hold the starts and the moves out of each state.
                rows = np.vstack([total[0], total[1], total[2]])
                used = rows.any(1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((np.arange(len(rows)) - states - 1)[used], pa.int32()),
                     *[pa.array(rows[used, k], pa.float32()) for k in range(states)]],
                    names=["row", *[f"s{k}" for k in range(states)]])

        fields = ", ".join(f"s{k} float" for k in range(states))
        summed = (docs.select("text").mapInArrow(gather, f"row int, {fields}").groupBy("row")
                  .agg(*[F.sum(f"s{k}").alias(f"s{k}") for k in range(states)])).toArrow().to_pandas()
        rows = np.zeros((states + 1 + len(base), states))
        rows[summed["row"].to_numpy(int) + states + 1] = summed.drop(columns="row").to_numpy()
        model = _improved(model, rows[0], rows[1:states + 1], rows[states + 1:], base)
        shared.unpersist()
    return model


def score_texts(docs: DataFrame, model: Model, counts: DataFrame) -> DataFrame:
    """Score ``id, text`` rows with a model and the word counts it came from.

    Returns per row ``id, n_tokens, n_known, train_tokens, base_score, score``:
    words and one end, those that occur in training, the number of training
    tokens, and the log10 probability of the text by word frequency alone and
    by the model.  An empty text is one end.
    """
    spark, frequent = docs.sparkSession, len(model.words)
    all_counts = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    below = np.log10(all_counts[0] + EXTRA * (all_counts[1] + 1))
    places = spark.createDataFrame(pd.DataFrame(
        {"word": model.words.to_pandas(), "symbol": np.arange(frequent)}), "word string, symbol int")
    placed = counts.where("word is not null").join(F.broadcast(places), "word", "left")
    seen = np.zeros(frequent + 1)
    for r in placed.where("symbol is not null").select("symbol", "count").collect():
        seen[r["symbol"]] = r["count"]
    seen[-1] = counts.where("word is null").agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    # What the rare words of an ending and one unknown word add up to.
    shares = np.full(ENDINGS, EXTRA)
    for r in placed.where("symbol is null").groupBy("ending").agg(
            F.sum(F.col("count") + F.lit(EXTRA)).alias("sum")).collect():
        shares[r["ending"]] += r["sum"]
    shared = spark.sparkContext.broadcast((model, np.log10(seen + EXTRA), seen > 0,
                                           np.log10(shares)))

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, logs, known, shares = shared.value
        for batch in batches:
            at = 0
            for texts in by_size(batch.column("text"), 2 << 20):
                words, sizes = _words(texts)
                symbols, rare = _symbols(words, model.words)
                text_of = np.repeat(np.arange(len(texts)), sizes)
                score = log_likelihoods(
                    model, _with_ends(symbols, sizes, len(model.emits) - 1), sizes + 1)
                score -= np.bincount(text_of[rare], shares[symbols[rare] - len(model.words)],
                                     len(texts))
                often = symbols[~rare]
                plain = np.bincount(text_of[~rare], logs[often], len(texts)) + logs[-1]
                found = np.bincount(text_of[~rare], known[often], len(texts)) + known[-1]
                ends = np.cumsum(np.bincount(text_of[rare], minlength=len(texts)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(at, len(texts)),
                     batch.column("text_key").slice(at, len(texts)), pa.array(sizes + 1, pa.int64()),
                     pa.array(found.astype(np.int64)), pa.array(plain - (sizes + 1) * below),
                     pa.array(score), pa.ListArray.from_arrays(
                         pa.array(np.append(0, ends), pa.int32()), words.filter(pa.array(rare)))],
                    names=["id", "text_key", "n_tokens", "found", "plain", "ahead", "rare"])
                at += len(texts)

    keyed = docs.select("id", "text", F.xxhash64("id", "text").alias("text_key"))
    scored = stored(keyed.mapInArrow(
        forward, f"id {dict(docs.dtypes)['id']}, text_key long, n_tokens long, found long, "
                 "plain double, ahead double, rare array<string>"), "frequent-word-scores")
    # Rare words meet their counts in a join: their table grows with the corpus.
    # Hashes stand for the words there, and repeated texts share a key.
    asked = scored.select("text_key", F.explode("rare").alias("word")).select(
        "text_key", F.xxhash64("word").alias("word_key"))
    held = placed.where("symbol is null").select(F.xxhash64("word").alias("word_key"), "count")
    rest = (asked.join(held, "word_key", "left").groupBy("text_key")
            .agg(F.count("*").alias("words"), F.count("count").alias("known"),
                 F.sum(F.log10(F.coalesce("count", F.lit(0)) + F.lit(EXTRA))).alias("log")))
    own = F.coalesce(F.size("rare") / F.col("words"), F.lit(0.0))  # below 1 for repeated texts
    extra = F.coalesce(F.col("log") * own, F.lit(0.0))
    return scored.join(rest, "text_key", "left").select(
        "id", "n_tokens",
        (F.col("found") + F.coalesce(F.round(F.col("known") * own), F.lit(0))).cast("long")
        .alias("n_known"), F.lit(all_counts[0]).cast("long").alias("train_tokens"),
        (F.col("plain") + extra).alias("base_score"), (F.col("ahead") + extra).alias("score"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a model of nine tenths of them."""
    docs = read_table(spark, folder, "documents").select(
        F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    held_out = fold(F.col("id"), 10) == 0
    learned = docs.where(~held_out)
    counts = stored(count_words(learned), "word-counts")
    scores = score_texts(docs, train(learned, counts), counts)
    return scores.select(F.col("id").alias("doc_id"), held_out.alias("held_out"), "n_tokens",
                         "n_known", "train_tokens", "base_score", "score")
