"""Per-key scans split into time buckets agree with a plain sequential replay."""

import random
from crowdpulse.operators.users import reaction_bursts


def _reactions(spark, rows):
    return spark.createDataFrame(rows, "user_id long, event_ms long, emoji string")


def _brute_bursts(rows, gap):
    by_user = {}
    for u, t, e in rows:
        if u is None or u == 0 or t is None:
            continue
        by_user.setdefault(u, []).append((t, e))
    out = set()
    for u, evs in by_user.items():
        evs.sort(key=lambda x: x[0])
        start, last, n, emo = None, None, 0, set()
        for t, e in evs:
            if last is not None and t - last > gap:
                out.add((u, start, last + gap, n, len(emo)))
                start, n, emo = None, 0, set()
            if start is None:
                start = t
            last, n = t, n + 1
            if e is not None:
                emo.add(e)
        out.add((u, start, last + gap, n, len(emo)))
    return out


def test_bursts_match_replay_with_a_hot_user(spark):
    rnd = random.Random(3)
    rows = []
    # a heavy account: a long chain of reactions crossing many gap-sized buckets
    t = 0
    for _ in range(3000):
        t += rnd.choice([1, 500, 5000, 29999, 30000, 30001, 90000])
        rows.append((1, t, rnd.choice(["a", "b", None])))
    for u in range(2, 40):
        t = rnd.randint(-100000, 100000)
        for _ in range(rnd.randint(1, 30)):
            t += rnd.choice([0, 10, 31000, 400000])
            rows.append((u, t, rnd.choice(["a", "c", "d"])))
    rows += [(None, 5, "a"), (0, 5, "a"), (7, None, "a")]  # not users / no time
    got = {tuple(r) for r in reaction_bursts(_reactions(spark, rows), 30000).collect()}
    assert got == _brute_bursts(rows, 30000)


def test_bursts_count_emoji_once_over_buckets(spark):
    rows = [(1, 10, "a"), (1, 10, "a"), (1, 30005, "a"), (1, 30005, None), (1, 60000, "b"), (2, 10, None),
            (-3, -30001, ""), (-3, -1, "")]
    got = sorted(tuple(r) for r in reaction_bursts(_reactions(spark, rows), 30000).collect())
    assert got == [(-3, -30001, 29999, 2, 1), (1, 10, 90000, 5, 2), (2, 10, 30010, 1, 0)]


def test_bursts_shuffle_reactions_once_and_join_nothing(spark):
    plan = reaction_bursts(_reactions(spark, [(1, 5, "a")]))._jdf.queryExecution().executedPlan().toString()
    # Reactions by user and bucket, then their counts by user.
    assert plan.count("Exchange hashpartitioning") == 2 and "Join" not in plan
