"""Estimating queries stay within their stated error bounds on the real tables."""

import math
import os

import pytest

from crowdpulse.plans import counts
from oracle import duckdb_over
from crowdpulse.plans.common import with_topic_reactions


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def con(folder):
    return duckdb_over(folder)


def _exact(con, sql):
    return con.execute(with_topic_reactions(sql)).fetchall()


def test_approx_top_emoji_bounds(spark, folder, con):
    exact = dict(_exact(con, "SELECT emoji, count(*) FROM topic_reactions GROUP BY emoji"))
    n = sum(exact.values())
    got = {r.emoji: r.est_count for r in counts.approx_top_emoji(spark, folder).collect()}
    for emoji, c in exact.items():
        if c >= 0.01 * n:
            assert emoji in got
    for emoji, est in got.items():
        assert exact[emoji] >= 0.005 * n
        assert abs(est - exact[emoji]) <= 0.001 * n


def test_approx_heavy_reactors_bounds(spark, folder, con):
    exact = dict(_exact(con, "SELECT user_id, count(*) FROM topic_reactions "
                             "WHERE user_id IS NOT NULL AND user_id <> 0 GROUP BY user_id"))
    n = sum(exact.values())
    got = {r.user_id: r.est_reactions for r in counts.approx_heavy_reactors(spark, folder).collect()}
    for user, c in exact.items():
        if c >= 0.001 * n:
            assert user in got
    for user, est in got.items():
        assert exact[user] >= 0.0005 * n
        assert abs(est - exact[user]) <= 0.0001 * n


def _check_distinct(rows, exact):
    assert {r.minute_start_ms for r in rows} == set(exact)
    big = [r for r in rows if exact[r.minute_start_ms][1] >= 1000]
    close = [r for r in big if abs(r.reactors_estimate - exact[r.minute_start_ms][1])
             <= 0.05 * exact[r.minute_start_ms][1]]
    assert len(close) >= 0.95 * len(big)
    for r in rows:
        reactions, reactors = exact[r.minute_start_ms]
        assert r.reactions == reactions
        assert abs(r.reactors_estimate - reactors) <= max(0.15 * reactors, 3)


EXACT_MINUTES = """
SELECT event_ms - ((event_ms % 60000) + 60000) % 60000 AS m, count(*),
       count(DISTINCT CASE WHEN user_id <> 0 THEN user_id END)
FROM topic_reactions WHERE event_ms IS NOT NULL GROUP BY 1"""


def test_approx_distinct_reactors_bounds(spark, folder, con):
    exact = {m: (a, b) for m, a, b in _exact(con, EXACT_MINUTES)}
    _check_distinct(counts.approx_distinct_reactors(spark, folder).collect(), exact)
