"""Percentiles, sketches, propagation, forecasts and clusters against brute force."""

import math
import random
from collections import Counter

import pytest

from crowdpulse.operators.propagation import propagate_moods


def _nearest(values, p):
    s = sorted(values)
    return s[max(1, math.ceil(p * len(s))) - 1]


def _brute_propagation(pairs, seeds, rounds=20):
    nbrs = {}
    for a, b, w in pairs:
        nbrs.setdefault(a, []).append((b, w))
        nbrs.setdefault(b, []).append((a, w))
    labels = {e: (None, None) for e in nbrs if e not in seeds}
    for rnd in range(1, rounds + 1):
        new, changed = {}, False
        for e, (mood, r) in labels.items():
            votes = Counter()
            for n, w in nbrs[e]:
                m = seeds.get(n) or labels.get(n, (None,))[0]
                if m:
                    votes[m] += w
            if votes:
                best = min(votes, key=lambda m: (-votes[m], m))
                if best != mood:
                    new[e], changed = (best, rnd), True
                    continue
            new[e] = (mood, r)
        labels = new
        if not changed:
            break
    return {e: v for e, v in labels.items() if v[0] is not None}


def test_propagation_matches_brute_force(spark):
    rnd = random.Random(9)
    nodes = [f"e{i}" for i in range(40)]
    pairs = {}
    for _ in range(90):
        a, b = sorted(rnd.sample(nodes, 2))
        pairs[(a, b)] = rnd.randint(1, 5)
    pairs = [(a, b, w) for (a, b), w in pairs.items()]
    seeds = {"e0": "joy", "e1": "anger", "e2": "joy", "e3": "awe"}
    got = {r.emoji: (r.mood, r.round) for r in propagate_moods(
        spark.createDataFrame(pairs, "emoji_a string, emoji_b string, together long"),
        spark.createDataFrame(list(seeds.items()), "emoji string, mood string")).collect()}
    assert got == _brute_propagation(pairs, seeds)
