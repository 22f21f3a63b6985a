"""Periodic runs against a search over all periods."""

import random

import numpy as np
import pytest

from crowdpulse.llm.periodic import find_runs, periodic_runs


def all_runs(words, least=12):
    """Every run by comparing the words at each possible period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i + period - start >= max(least, 2 * period):
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def collapse(words, runs):
    dropped = {i for s, length, p in runs for i in range(s + p, s + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def invented(draw, kind):
    """Words full of nested and touching repeats, made up for the test."""
    size = draw.randrange(1, 400)
    if kind == 0:
        return [draw.choice("ab") for _ in range(size)]
    if kind == 1:  # two touching stretches of one short period
        part = [draw.choice("abc") for _ in range(draw.randrange(1, 6))]
        return (part * 80)[:size] + (part * 80)[draw.randrange(6):][:draw.randrange(200)]
    words = [draw.choice("abcdefgh") for _ in range(draw.randrange(1, 30))]
    while len(words) < size:
        start = draw.randrange(len(words))
        part = words[start:start + draw.randrange(1, 120)]
        words += part * draw.randrange(1, 4) + [draw.choice("abcdefgh")] * draw.randrange(3)
    return words


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_a_full_search(seed):
    draw = random.Random(seed)
    for number in range(400):
        words = invented(draw, number % 3)
        numbers = np.array([ord(w) for w in words] + [-1], np.int32)
        found = [(s, e - s, p) for s, e, p in find_runs(numbers, len(words)).tolist()]
        assert found == all_runs(words), words


def test_texts_with_odd_rows(documents):
    draw = random.Random(3)
    texts = [None, "", " \n\t", "one", "x" * 100000, "a " * 5000, " ".join(["a"] * 11), " ".join(["a"] * 12),
             "\x0bone\x0ctwo " * 6, "a b " * 12, "a b c " * 12]
    texts += [draw.choice([" ", "\r\n", "\t "]).join(invented(draw, i % 3)) for i in range(60)]
    rows = [(draw.choice([None, 7, i]), text) for i, text in enumerate(texts)]
    docs = documents([(i, text, "x", 5) for i, text in rows], "doc_id long, text string, runs string, id long")
    expected = []
    for i, text in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = all_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        expected.append((str(i), len(words), runs, collapse(words, runs)))
    found = [(str(r["doc_id"]), r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"])
             for r in periodic_runs(docs).collect()]
    assert sorted(found) == sorted(expected)
    assert periodic_runs(docs.limit(0)).count() == 0
