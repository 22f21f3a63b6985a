"""Packing tokenized documents into training sequences of fixed capacity.

Documents are tokenized in parallel and cut only where they exceed the
capacity.  How pieces share sequences depends on their lengths alone, so the
plan is made from the count of pieces per length: a table no longer than the
capacity, however large the corpus.  Pieces of over a third of the capacity are
matched first, at most two to a sequence, and smaller pieces then go where they
leave the smallest gap.
"""

from __future__ import annotations

import bisect
import functools
import os
import re
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdpulse.llm.common import by_size, shuffled_totals, stored
from crowdpulse.sources.tables import read_table

PLAN_SCHEMA = "length long, first long, count long, sequence long, offset long"


class ChunkTokenizer:
    """Token ids of texts, encoding every distinct run of letters only once.

    The vocabulary drops white space and never merges letters with other
    characters, so a text's ids are those of its parts in order.  Parts with an
    apostrophe are encoded whole, since contractions join both kinds.  So are
    those with one of the vocabulary's added tokens, such as an end of text.
    """

    PART = re.compile(r"[^\W\d_]+|[\W\d_]+")
    # One token that never occurs in the parts encoded between two of them.
    MARK = "0"

    def __init__(self, path: str, most: int = 800_000):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.mark = self._encode(self.MARK)[0]
        self.most = most
        self.known: dict[str, bytes] = {}  # ids as unsigned 32-bit numbers

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _parts(self, chunk: str) -> list[str]:
        if chunk.isalpha() or "'" in chunk or any(token in chunk for token in self.added):
            return [chunk]
        composed = unicodedata.normalize("NFC", chunk)
        # The lower case of this letter ends in a mark, which joins what follows.
        return [chunk] if "\u0130" in composed else self.PART.findall(composed)

    def _learn(self, parts: list[str]) -> None:
        """Encode new parts, a few hundred to a call."""
        plain = [p for p in parts if self.MARK not in p]
        for p in parts:
            if self.MARK in p:
                self.known[p] = self._encode(p).tobytes()
        for at in range(0, len(plain), 200):
            some = plain[at:at + 200]
            ids = self._encode(f" {self.MARK} ".join(some))
            ends = (4 * np.append(np.flatnonzero(ids == self.mark), len(ids))).tolist()
            held, start = ids.tobytes(), 0
            for part, end in zip(some, ends, strict=True):
                self.known[part] = held[start:end]
                start = end + 4

    def _lowered(self, texts: pa.Array) -> pa.Array:
        """Texts in lower case, which have fewer distinct words but the same ids.

        Added tokens count only as they are spelled, so texts that hold one in
        any case stay as they are.
        """
        lowered = pc.ascii_lower(texts)
        for token in self.added:
            holds = pc.match_substring(lowered, pc.ascii_lower(pa.scalar(token)).as_py())
            if pc.any(holds).as_py():
                lowered = pc.if_else(holds, texts, lowered)
        return lowered

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and where each text's ids end."""
        words = pc.ascii_split_whitespace(self._lowered(texts))
        chunks = words.flatten().dictionary_encode()
        names = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > self.most:
            self.known.clear()
        known = self.known
        self._learn(list({p for c in names if c not in known for p in self._parts(c)
                          if p not in known}))
        per_chunk = [known[c] if c in known else b"".join([known[p] for p in self._parts(c)])
                     for c in names]
        sizes = np.fromiter(map(len, per_chunk), np.int64, len(per_chunk)) // 4
        flat = np.frombuffer(b"".join(per_chunk), np.uint32)
        index = chunks.indices.to_numpy(zero_copy_only=False)
        counts = sizes[index]
        ends = np.cumsum(counts)
        # Position of every output id inside the table of distinct chunks.
        start = (np.cumsum(sizes) - sizes)[index] - (ends - counts)
        ids = flat[np.repeat(start, counts) + np.arange(int(counts.sum()))]
        word_ends = np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))
        return ids, np.append(0, ends)[word_ends]


@functools.cache
def worker_tokenizer(path: str, most: int) -> ChunkTokenizer:
    """One tokenizer per Python worker, so tasks share what it has encoded."""
    return ChunkTokenizer(path, most)


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 4096,
                     end_id: int = 1, id_column: str = "doc_id", text_column: str = "text",
                     cached_words: int = 800_000) -> DataFrame:
    """Every document's token ids, cut where they exceed ``capacity``.

    Returns id, ``piece`` (from 0), ``start``, ``length`` and ``ids_crc32``.
    ``end_id`` follows each document's last token.  A null or empty text is one
    piece that holds only this id.
    """
    rows = docs.select(F.col(id_column).alias("id"),
                       F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    id_type = dict(rows.dtypes)["id"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(tokenizer_path, cached_words)
        for batch in batches:
            at = 0
            for texts in by_size(batch.column("text"), 12 << 20):
                ids, ends = tokenizer.encode(texts)
                found, begin = [], 0
                for row, end in enumerate(ends.tolist(), at):
                    own = np.append(ids[begin:end], np.uint32(end_id)).astype("<u4")
                    begin = end
                    for piece, start in enumerate(range(0, len(own), capacity)):
                        held = own[start:start + capacity]
                        found.append((row, piece, start, len(held), zlib.crc32(held.tobytes())))
                row, piece, start, length, crc = map(pa.array, zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(row), piece.cast(pa.int32()), start, length, crc],
                    names=["id", "piece", "start", "length", "ids_crc32"])
                at += len(texts)

    return rows.mapInArrow(
        cut, f"id {id_type}, piece int, start long, length long, ids_crc32 long"
    ).withColumnRenamed("id", id_column)


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go.

    ``counts`` has the number of pieces per length.  A plan row ``(length,
    first, count, sequence, offset)`` puts the pieces ``first`` to ``first +
    count - 1`` of that length into as many sequences from ``sequence`` on, one
    in each, at ``offset``.
    """
    left = {n: c for n, c in counts.items() if c}
    placed = dict.fromkeys(left, 0)
    plan, sequences = [], 0
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap: (first sequence, number of them)
    sizes: list[int] = []  # the gaps that occur, in ascending order

    def put(length: int, count: int, sequence: int, offset: int) -> None:
        plan.append((length, placed[length], count, sequence, offset))
        placed[length] += count
        left[length] -= count

    def leave(gap: int, sequence: int, count: int) -> None:
        if gap and count:
            if gap not in gaps:
                gaps[gap] = []
                bisect.insort(sizes, gap)
            gaps[gap].append((sequence, count))

    # Large pieces: the largest takes the largest partner that still fits.
    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        length = large[-1]
        fits = bisect.bisect_right(large, capacity - length)
        partner = large[fits - 1] if fits else None
        if partner is None:
            count = left[length]
            put(length, count, sequences, 0)
        elif partner == length and left[length] == 1:
            # The last of its length can pair only with a shorter one.
            partner = large[fits - 2] if fits > 1 else None
            count = 1
            put(length, count, sequences, 0)
        else:
            count = left[length] // 2 if partner == length else min(left[length], left[partner])
            put(length, count, sequences, 0)
        if partner is not None:
            put(partner, count, sequences, length)
        leave(capacity - length - (partner or 0), sequences, count)
        sequences += count
        large = [n for n in large if left[n]]

    # Small pieces, longest first, fill the smallest gap that holds them.
    for length in sorted((n for n in left if left[n]), reverse=True):
        while left[length]:
            at = bisect.bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                sequence, count = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            else:
                gap, sequence, count = capacity, sequences, -(-left[length] // (capacity // length))
                sequences += count
            fit = gap // length
            full = min(count, left[length] // fit)
            for turn in range(fit if full else 0):
                put(length, full, sequence, capacity - gap + turn * length)
            leave(gap - fit * length, sequence, full)
            rest = min(left[length], fit) if full < count else 0
            for turn in range(rest):
                put(length, 1, sequence + full, capacity - gap + turn * length)
            if rest:
                leave(gap - rest * length, sequence + full, 1)
            leave(gap, sequence + full + bool(rest), count - full - bool(rest))
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = 4096, id_column: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece.

    Sequences hold at most ``capacity`` tokens without gaps between pieces.
    ``pieces`` has a ``length`` from 1 to ``capacity`` in each row; pieces of
    equal length are dealt out in a shuffled order.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    # At most a few rows per length and gap, so it fits in memory at any scale.
    plan = pieces.sparkSession.createDataFrame(packing_plan(counts, capacity), PLAN_SCHEMA)
    plan = plan.select(F.col("length").alias("plan_length"), "first", "count", "sequence",
                       F.col("offset").alias("plan_offset"))
    ties = [id_column, "piece", "ids_crc32"]
    numbered = shuffled_totals(pieces, "length", ties, F.lit(1))
    within = ((F.col("length") == F.col("plan_length")) & (F.col("before") >= F.col("first"))
              & (F.col("before") < F.col("first") + F.col("count")))
    return numbered.join(F.broadcast(plan), within).select(
        *pieces.columns, (F.col("sequence") + F.col("before") - F.col("first"))
        .alias("sequence_id"), F.col("plan_offset").alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1,
                   id_column: str = "doc_id", text_column: str = "text",
                   cached_words: int = 800_000, batch_rows: int | None = None) -> DataFrame:
    """Tokenize documents and pack them into as few sequences as possible.

    Returns one row per piece: the columns of ``tokenized_pieces`` with
    ``sequence_id`` and ``offset``.  Rows that repeat an id are packed each for
    itself, null ids included, and no rows give no rows.  Fewer ``cached_words``
    and ``batch_rows`` take less memory and more time.
    """
    pieces = stored(tokenized_pieces(docs, tokenizer_path, capacity, end_id, id_column,
                                     text_column, cached_words), "token-pieces", batch_rows)
    return pack_pieces(pieces, capacity, id_column)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens.

    The tokenizer file is taken from the folder that TOKENIZER_DIR names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, folder, "documents"), path)
