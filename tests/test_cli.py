"""Jobs run from the command line, with the arguments that users give."""

import os

import pytest

from crowdpulse import cli

# Request bodies made up for the test.
BODIES = ['{"user_id":1,"timestamp":1704067200000,"emoji":"a"}', "no body",
          '{"user_id":2,"timestamp":1704067201000,"emoji":"b"}']


@pytest.fixture()
def posts(scratch):
    os.makedirs(f"{scratch}/posts")
    with open(f"{scratch}/posts/1.txt", "w") as file:
        file.write("\n".join(BODIES) + "\n")
    return f"{scratch}/posts"


def test_publishing_needs_one_place(scratch):
    for places in ([], ["--output", "out", "--publish-bootstrap", "broker:9092"]):
        with pytest.raises(SystemExit):
            cli.main(["count-stream", "--input", scratch, "--checkpoint", "c", *places])


def test_counts_are_logged_once_from_the_start(spark, scratch):
    spark.createDataFrame([(0, "a", "a", "1")], "window_start_ms long, emoji string, key string, value string") \
        .write.parquet(f"{scratch}/counts/batch_id=0")
    for _ in range(2):
        cli.main(["count-log", "--counts", f"{scratch}/counts", "--output", f"{scratch}/lines"])
    assert [r["value"] for r in spark.read.text(f"{scratch}/lines").collect()] == [
        "emoji count at offset 0: a = 1"]
