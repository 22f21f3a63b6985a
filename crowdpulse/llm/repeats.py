"""Removal of long passages that occurred earlier in the corpus, to the byte.

A string counts as a repeat if the same ``length`` bytes start earlier: in a
document with a smaller id, or further up in the same one.  Strings are compared
only around anchors, places that the text itself chooses so that every string
of that length holds at least one.  Anchors whose bytes occur once are dropped
first.  Hashes of the surroundings then find whole copies, and only what is left
is sorted by anchor and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdpulse.llm.common import stored
from crowdpulse.sources.tables import read_table

GRAM = 32  # bytes of an anchor
FILTER_BITS = 27  # the filter of repeated anchors takes 16 MB, whatever the input
FACTOR = 0x9E3779B97F4A7C15


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the ``width`` bytes from every place on (last axis)."""
    part, size, factor = _mixed(data.astype(np.uint64) + np.uint64(1)), 1, FACTOR
    total, done = None, 0
    while True:
        if width & size:
            ahead = part[..., done:]
            total = part if total is None else (
                total[..., :ahead.shape[-1]] * np.uint64(factor) + ahead[..., :total.shape[-1]])
            done += size
        if done == width:
            return _mixed(total)
        part = part[..., :-size] * np.uint64(factor) + part[..., size:]
        factor, size = factor * factor % 2**64, size * 2


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of a text of at least ``length`` bytes.

    Every string of ``length`` bytes has its gram with the smallest hash as an
    anchor, the first of equal ones.
    """
    hashes = window_hashes(data, GRAM)
    low = hashes >> np.uint64(32) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    left, size = length - GRAM, 1
    while left:
        step = min(size, left)
        low = np.minimum(low[:-step], low[step:])
        left, size = left - step, size + step
    places = np.unique(low[np.append(True, low[1:] != low[:-1])] & np.uint64(2**32 - 1))
    places = places.astype(np.int64)
    return places, hashes[places]


def _bit_set(bits: DataFrame) -> np.ndarray:
    """The places ``bit`` from 0 to ``2**FILTER_BITS - 1`` as words of 64 bits."""
    words = (bits.groupBy(F.shiftright("bit", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")).alias("bits")).toArrow())
    held = np.zeros(1 << FILTER_BITS - 6, np.int64)
    held[words["word"].to_numpy()] = words["bits"].to_numpy()
    return held


def _holds(held: np.ndarray, bit: np.ndarray) -> np.ndarray:
    return (held[bit >> 6] >> (bit & 63) & 1).astype(bool)


def _repeated_anchors(texts: DataFrame, length: int) -> np.ndarray:
    """A bit set of the hashes of anchors that occur more than once."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, np.uint64)]
            for text in batch.column("data"):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                if len(data) >= length:
                    found.append(anchors(data, length)[1])
            hashes, counts = np.unique(np.concatenate(found) >> np.uint64(64 - 48), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.astype(np.int64)), pa.array(counts)], names=["gram", "count"])

    grams = texts.select("data").mapInArrow(find, "gram long, count long")
    repeated = grams.groupBy("gram").agg(F.sum("count").alias("count")).where("count > 1")
    return _bit_set(repeated.select(F.shiftright("gram", 48 - FILTER_BITS).alias("bit")))


def repeated_spans(texts: DataFrame, length: int = 100) -> DataFrame:
    """Spans ``id, begin, end`` of bytes that repeat an earlier string.

    ``texts`` has ``id`` and ``data``.  Spans of a text may overlap.

    The bytes around an anchor are its context.  All strings of a context start
    earlier where it occurred first, so later ones are repeats as a whole, and
    hashes suffice to find them.  Bytes are sent only for the first occurrence
    of each context, and only if the anchor has several contexts.
    """
    reach = length - GRAM
    repeated = texts.sparkSession.sparkContext.broadcast(_repeated_anchors(texts, length))
    id_type = dict(texts.dtypes)["id"]
    texts = texts.select("id", "data", F.xxhash64("id").alias("key"))

    def repeated_places(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at, hashes = anchors(data, length)
        some = _holds(repeated.value, (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64))
        return at[some], hashes[some]

    def find_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, columns = [], []
            for row, text in enumerate(batch.column("data")):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                if len(data) < length:
                    continue
                at, hashes = repeated_places(data)
                before, after = np.minimum(at, reach), np.minimum(len(data) - at, length)
                around = window_hashes(np.pad(data, reach), length + reach)[at]
                around = _mixed(around + (before * 256 + after).astype(np.uint64))
                rows += [row] * len(at)
                columns.append((hashes.view(np.int64), around.view(np.int64), at, at - before,
                                at + after))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(rows)),
                     *[pa.array(np.concatenate(x)) for x in zip(*columns, strict=True)]],
                    names=["id", "gram", "context", "place", "begin", "end"])

    contexts = texts.mapInArrow(find_contexts, f"id {id_type}, gram long, context long, "
                                               "place long, begin long, end long")
    firsts = stored(contexts.groupBy("context").agg(
        F.min(F.struct("id", "place")).alias("first"), F.min("gram").alias("gram"),
        F.count("*").alias("number")), "first-contexts")
    copies = (contexts.select("id", "context", "place", "begin", "end")
              .join(firsts.where("number > 1").select("context", "first"), "context")
              .where(F.struct("id", "place") > F.col("first")).select("id", "begin", "end"))

    several = firsts.groupBy("gram").agg(F.count("*").alias("contexts")).where("contexts > 1")
    asked = texts.sparkSession.sparkContext.broadcast(_bit_set(
        firsts.join(several, "gram", "left_semi").select(
            F.shiftrightunsigned(F.xxhash64("first.id"), 64 - FILTER_BITS).bitwiseXOR(
                F.col("first.place").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))).alias("bit"))))

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, grams, places, around, before, after = [], [], [], [], [], []
            keys = batch.column("key").to_numpy().view(np.uint64) >> np.uint64(64 - FILTER_BITS)
            for row, text in enumerate(batch.column("data")):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                if len(data) < length:
                    continue
                at, hashes = repeated_places(data)
                some = _holds(asked.value, int(keys[row]) ^ at & (1 << FILTER_BITS) - 1)
                at, hashes = at[some], hashes[some]
                padded = bytes(reach) + text.as_py() + bytes(reach)
                around += [padded[p:p + length + reach] for p in at.tolist()]
                rows += [row] * len(at)
                grams.append(hashes.view(np.int64))
                places.append(at)
                before.append(np.minimum(at, reach))
                after.append(np.minimum(len(data) - at, length))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(rows)), *[pa.array(np.concatenate(x)) for x in
                                                                (grams, places, before, after)],
                     pa.array(around, pa.binary())],
                    names=["id", "gram", "place", "before", "after", "around"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come by anchor and then in corpus order.  Strings of the anchor
        # that the last batch ended with are remembered for the next one.
        last, known, spot = None, np.empty(0, np.uint64), None
        shifts = np.arange(reach + 1)  # bytes between the string's start and the anchor
        for batch in batches:
            # A document that landed twice has the same place twice: one will do.
            spots = list(zip(*(batch.column(c).to_pylist() for c in ("gram", "id", "place")),
                             strict=True))
            batch = batch.filter(pa.array([a != b for a, b in zip([spot, *spots], spots)],
                                          pa.bool_()))
            if not len(batch):
                continue
            spot = spots[-1]
            gram, place, before, after = (batch.column(c).to_numpy()
                                          for c in ("gram", "place", "before", "after"))
            data = np.frombuffer(b"".join(batch.column("around").to_pylist()), np.uint8)
            strings = window_hashes(data.reshape(len(batch), -1), length)[:, ::-1]
            strings = _mixed(strings + gram.view(np.uint64)[:, None]) + shifts.astype(np.uint64)
            real = (shifts <= before[:, None]) & (length - shifts <= after[:, None])
            keys = strings[real]
            _, first, group = np.unique(keys, return_index=True, return_inverse=True)
            seen = first[group] != np.arange(len(keys))
            if gram[0] == last:
                seen |= np.isin(keys, known)
            repeat = np.zeros((len(batch), reach + 3), np.int8)
            repeat[:, 1:-1][real] = seen
            step = np.diff(repeat, axis=1)
            row, low = np.nonzero(step == 1)
            high = np.nonzero(step == -1)[1] - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), pa.array(place[row] - high),
                 pa.array(place[row] - low + length)], names=["id", "begin", "end"])
            ending = np.unique(strings[gram == gram[-1]][real[gram == gram[-1]]])
            known = np.union1d(known, ending) if gram[-1] == last else ending
            last = gram[-1]

    near = texts.mapInArrow(surround, f"id {id_type}, gram long, place long, before long, "
                                      "after long, around binary")
    differing = (near.repartition("gram").sortWithinPartitions("gram", "id", "place")
                 .mapInArrow(compare, f"id {id_type}, begin long, end long"))
    return copies.union(differing)


def remove_repeats(docs: DataFrame, length: int = 100, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Remove every byte that an earlier occurrence of ``length`` bytes covers.

    Returns one row per input row: id, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed runs) and ``kept``, the remaining bytes.  Repeats are judged on the
    input, not on what is left.  A null text counts as empty.  A document that
    landed twice does not repeat itself: both rows lose what one would.  Rows
    that share an id but not a text are not compared at equal places and lose
    what any of them repeats.  Rows without an id keep all their bytes.
    """
    texts = docs.select(F.col(id_column).alias("id"),
                        F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("data"))
    spans = (repeated_spans(texts.where("id is not null"), length).groupBy("id")
             .agg(F.collect_set(F.struct("begin", "end")).alias("spans")))
    id_type = dict(texts.dtypes)["id"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, runs, kept = [], [], [], []
            for data, spans in zip(batch.column("data"), batch.column("spans"), strict=True):
                data, left, end, number = data.as_py(), [], 0, 0
                for span in sorted((s["begin"], s["end"]) for s in spans.as_py() or []):
                    if span[0] > end or not number:
                        left.append(data[end:span[0]])
                        number += 1
                    end = max(end, min(span[1], len(data)))
                left.append(data[end:])
                kept.append(b"".join(left))
                sizes.append(len(data))
                removed.append(len(data) - len(kept[-1]))
                runs.append(number)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *[pa.array(x, pa.int64()) for x in (sizes, removed, runs)],
                 pa.array(kept, pa.binary())],
                names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(spans, "id", "left").mapInArrow(
        cut, f"id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary"
    ).withColumnRenamed("id", id_column)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 repeated bytes."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
