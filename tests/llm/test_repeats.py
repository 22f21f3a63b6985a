import os
import random

from crowdpulse.llm.repeats import remove_repeats


def brute_force(rows, length):
    """Every string of ``length`` bytes in corpus order; later equal ones go."""
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - length + 1):
            string = data[start:start + length]
            if string in seen:
                gone[start:start + length] = b"\1" * length
            seen.add(string)
        runs = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        out[i] = (len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g))
    return out


def result(df):
    return {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
            for r in df.collect()}


def test_equals_brute_force(documents):
    rng = random.Random(3)

    def words(n):
        return "".join(rng.choice("abcdé \n") for _ in range(n))

    shared = [words(n) for n in (99, 100, 101, 150, 700)]
    rows = [(i, words(rng.randint(0, 300)) + rng.choice(shared) + words(rng.randint(0, 90))
             + rng.choice(shared)) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "a" * 1000), (103, "a" * 100), (104, "ab" * 300),
             (105, rows[0][1]), (106, "x" + rows[0][1][1:]), (107, shared[0])]
    assert result(remove_repeats(documents(rows).repartition(7))) == brute_force(rows, 100)
    assert remove_repeats(documents([])).count() == 0


def test_documents_that_landed_twice(documents):
    rng = random.Random(5)
    parts = ["".join(rng.choice("abcde ") for _ in range(n)) for n in (150, 200, 400)]
    rows = [(1, parts[0] + parts[1]), (2, parts[2] + parts[0]), (3, parts[1] + "x" + parts[2])]
    twice = remove_repeats(documents(rows + rows + [(None, parts[0])]))
    assert twice.count() == 7
    assert result(twice.where("doc_id is not null")) == brute_force(rows, 100)


def test_real_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    rows = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]
    assert result(remove_repeats(docs)) == brute_force(rows, 100)
