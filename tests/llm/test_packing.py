import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from crowdpulse.llm.packing import ChunkTokenizer, pack_documents, packing_plan

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", "  ", "a", "it's  don't '' 's", "x² Ⅷ 10 0 a0b", "été ́a", "ΣΑΣ İstanbul",
       "one two three", "<|endoftext|> </s>", "日本語 テスト。", "🙂🙂 ok", "A.B.C!!! ***", "\x00\x1c",
       "See<|endoftext|>HERE, A1 <|startoftext|><|EndOfText|>", "<|ENDOFTEXT|> a<|endoftext|",
       "BELED\u0130YES\u0130, \u01303 I\u0307. <|endoftext|> I\u0307."]


@pytest.fixture(scope="module")
def encoder():
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(TOKENIZER)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_chunked_ids_equal_whole_text_ids(encoder, spark, data_root):
    real = [r["text"] for r in spark.read.parquet(
        os.path.join(data_root, "sf0.001", "documents.parquet")).select("text").collect()]
    texts = ODD + real
    ids, ends = ChunkTokenizer(TOKENIZER, most=500).encode(pa.array(texts))
    assert [x.tolist() for x in np.split(ids, ends[:-1])] == [encoder(t) for t in texts]


@pytest.mark.parametrize("capacity", [7, 60, 100])
def test_plan_places_every_piece_once_and_without_gaps(capacity):
    rng = random.Random(capacity)
    for _ in range(60):
        counts = {rng.randint(1, capacity): rng.randint(1, 40) for _ in range(rng.randint(0, 20))}
        filled, seen = {}, {n: [] for n in counts}
        for length, first, count, sequence, offset in packing_plan(counts, capacity):
            seen[length] += range(first, first + count)
            for s in range(sequence, sequence + count):
                filled.setdefault(s, []).append((offset, length))
        assert {n: sorted(x) for n, x in seen.items()} == {n: list(range(c)) for n, c in counts.items()}
        for spans in filled.values():
            end = 0
            for offset, length in sorted(spans):
                assert offset == end
                end += length
            assert end <= capacity
            assert sum(3 * length > capacity for _, length in spans) <= 2
        # Never more than the bound that best-fit packing keeps to.
        total = sum(n * c for n, c in counts.items())
        assert len(filled) <= 1.25 * max(-(-total // capacity), _large_bound(counts, capacity)) + 1


def _large_bound(counts, capacity):
    return sum(c for n, c in counts.items() if 2 * n > capacity)


def test_documents_come_back_whole(documents, encoder):
    long_text = "word " * 250
    rows = [(1, "one two"), (2, None), (3, ""), (4, long_text), (4, long_text), (None, "no id"),
            (5, "x")]
    packed = pack_documents(documents(rows), TOKENIZER, capacity=100).collect()
    by_sequence = {}
    for r in packed:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for spans in by_sequence.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 100
    assert sorted((r["piece"], r["start"], r["length"]) for r in packed if r["doc_id"] == 4) == \
        sorted(2 * [(0, 0, 100), (1, 100, 100), (2, 200, 51)])
    one = next(r for r in packed if r["doc_id"] == 1)
    assert one["ids_crc32"] == zlib.crc32(np.array(encoder("one two") + [1], "<u4").tobytes())
    assert {r["length"] for r in packed if r["doc_id"] in (2, 3)} == {1}
    assert pack_documents(documents([]), TOKENIZER).count() == 0
