"""Benchmark passages in documents against a comparison at every word."""

import random
import re

from pyspark.sql import functions as F

from crowdpulse.llm.leaks import find_leaks, words_hit


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(docs, items, size):
    rows = []
    for i, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item, item_text in items:
            held = words_of(item_text)
            windows = {tuple(held[a:a + size]) for a in range(max(1, len(held) - size + 1))} - {()}
            for window in windows:
                for a in range(len(words) - len(window) + 1):
                    if tuple(words[a:a + len(window)]) == window:
                        hit |= set(range(a, a + len(window)))
                        found |= {str(item)} - {"None"}
        rows.append((str(i), len(words), len(hit), sorted(found)))
    return sorted(rows)


def check(documents, docs, items, size):
    found = find_leaks(documents(docs).withColumn("known", F.lit(1)), documents(items, "item_id long, text string"),
                       size).withColumn("n_hit", words_hit(F.col("spans")))
    assert sorted((str(r["doc_id"]), r["n_words"], r["n_hit"], r["items"])
                  for r in found.collect()) == expected(docs, items, size)


def test_equals_a_full_comparison(documents):
    # Invented words in several cases and scripts, with all sorts of separators.
    draw = random.Random(8)
    vocabulary = ["Ab", "aB", "ab", "ÄB", "äb", "ΟΔΟΣ", "οδος", "x1", "9", "İz", "iz", "ß", "漢字", "é"]

    def text(least, most):
        return "".join(draw.choice(vocabulary) + draw.choice([" ", ". ", "\n", "'", "_", "\x00", "{"])
                       for _ in range(draw.randrange(least, most)))

    items = [(draw.randrange(30), text(0, 16)) for _ in range(25)] + [(None, text(9, 12)), (5, None), (6, " .")]
    docs = []
    for _ in range(60):
        parts = [text(0, 30)]
        for _ in range(draw.randrange(3)):
            parts += [draw.choice(items)[1] or "", text(0, 5)]
        docs.append((draw.choice([None, 3, draw.randrange(10**6)]), " ".join(parts)))
    docs += [(1, None), (2, ""), (4, "word " * 3000)]
    check(documents, docs, items, 10)
    check(documents, docs, items, 4)


def test_empty_tables(documents):
    docs = [(1, "one two three four five six seven eight nine ten eleven")]
    check(documents, docs, [], 10)
    check(documents, docs, [(1, ""), (2, None)], 10)
    assert find_leaks(documents([]), documents(docs, "item_id long, text string")).count() == 0
