"""HMAC-SHA256 columns agree with Python's hmac module."""

import datetime as dt
import hashlib
import hmac
import random
import unicodedata

from crowdpulse.operators.signing import current_key, sign_with_key, sign_with_rotation


def _hmac(key, msg):
    return None if msg is None else hmac.new(key, msg.encode("utf-8"), hashlib.sha256).hexdigest()


MESSAGES = ["", "hello", "café", unicodedata.normalize("NFD", "café"), "line\r\nbreak",
            "😀" * 50, None, "x" * 20000, "  padded  "]


def test_sign_with_key_matches_hmac(spark):
    rnd = random.Random(11)
    for key in [bytes(rnd.randrange(256) for _ in range(n)) for n in (1, 32, 64, 65, 100)]:
        keys = spark.createDataFrame([(9, key)], "key_id long, secret binary")
        msgs = spark.createDataFrame(list(enumerate(MESSAGES)), "request_id long, message string")
        got = {r.request_id: (r.key_id, r.signature) for r in sign_with_key(msgs, keys).collect()}
        for i, m in enumerate(MESSAGES):
            assert got[i] == (9, _hmac(key, m))


def test_rotation_picks_the_key_in_force(spark):
    t = dt.datetime
    keys = spark.createDataFrame([
        (1, b"k1", t(2026, 1, 1), t(2026, 2, 1)),
        (2, b"k2", t(2026, 2, 1), None),
        (3, b"k3", t(2026, 3, 1), t(2026, 3, 2)),   # overlaps key 2 and wins while live
    ], "key_id long, secret binary, created_at timestamp, retired_at timestamp")
    reqs = spark.createDataFrame([
        (1, "a", t(2025, 12, 31)), (2, "a", t(2026, 1, 15)), (3, "a", t(2026, 2, 1)),
        (4, "a", t(2026, 3, 1, 12)), (5, "a", t(2026, 3, 5)), (6, None, t(2026, 3, 5)),
    ], "request_id long, message string, requested_at timestamp")
    got = {r.request_id: (r.key_id, r.signature) for r in sign_with_rotation(reqs, keys).collect()}
    want_keys = {1: None, 2: 1, 3: 2, 4: 3, 5: 2, 6: 2}
    secrets = {1: b"k1", 2: b"k2", 3: b"k3"}
    for rid, kid in want_keys.items():
        msg = None if rid == 6 else "a"
        assert got[rid] == (kid, None if kid is None else _hmac(secrets[kid], msg))
    assert current_key(keys).collect()[0].key_id == 2


def test_rotation_needs_no_nested_loop(spark, data_root):
    from crowdpulse.plans.signing import key_rotation_signatures
    signed = key_rotation_signatures(spark, f"{data_root}/sf0.001")
    signed.collect()
    assert "NestedLoop" not in signed._jdf.queryExecution().executedPlan().toString()
