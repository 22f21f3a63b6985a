"""Batch jobs: archive, counts merge, count-log replay and the command line."""

import glob
import os

from crowdpulse import cli
from crowdpulse.sources.tables import read_table


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_cli_count_stream_then_count_log(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    cli.run(spark, cli_args("count-stream", "--input", folder, "--glob", "reaction_topic.parquet",
                            "--output", f"{scratch}/counts", "--checkpoint", f"{scratch}/ckpt",
                            "--once"))
    published = spark.read.parquet(f"{scratch}/counts")
    # made up for the test: an unreadable file among the published ones
    with open(os.path.join(f"{scratch}/counts", "batch_id=0", "part-broken.parquet"), "wb") as f:
        f.write(b"not parquet")
    cli.run(spark, cli_args("count-log", "--counts", f"{scratch}/counts",
                            "--output", f"{scratch}/log"))
    lines = [ln for p in glob.glob(f"{scratch}/log/*.txt") for ln in open(p, encoding="utf-8")]
    assert len(lines) == published.count()
    offsets = sorted(int(ln.split(" offset ")[1].split(":")[0]) for ln in lines)
    assert offsets == list(range(len(lines)))
    assert all(ln.startswith("emoji count at offset ") and " = {" in ln for ln in lines)


def cli_args(*argv):
    import argparse
    captured = {}

    def grab(spark, args):
        captured["args"] = args

    real_run, real_build = cli.run, cli.build_session
    cli.run, cli.build_session = grab, (lambda name: None)
    try:
        cli.main(list(argv))
    finally:
        cli.run, cli.build_session = real_run, real_build
    assert isinstance(captured["args"], argparse.Namespace)
    return captured["args"]


def test_cli_sign_rewrites_the_same_rows(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    args = ["sign", "--requests", os.path.join(folder, "sign_requests.parquet"),
            "--keys", os.path.join(folder, "signing_keys.parquet"), "--output", f"{scratch}/signed"]
    cli.run(spark, cli_args(*args))
    cli.run(spark, cli_args(*args))  # a rerun rewrites, never adds
    signed = spark.read.parquet(f"{scratch}/signed")
    requests = read_table(spark, folder, "sign_requests")
    assert signed.count() == requests.count() == signed.select("request_id").distinct().count()
