"""The count log goes on after restarts and names the files it could not read."""

import os

from pyspark.sql import functions as F

from crowdpulse.streaming import count_log


def _publish(spark, counts, batch, rows):
    frame = spark.createDataFrame(rows, "window_start_ms long, emoji string, key string, value string")
    frame.coalesce(1).write.parquet(f"{counts}/batch_id={batch}")


def _run(spark, scratch, files=None):
    count_log.start_count_log(spark, f"{scratch}/counts", f"{scratch}/lines", f"{scratch}/progress",
                              f"{scratch}/checkpoint", available_now=True,
                              max_files_per_trigger=files).awaitTermination()
    return {row["value"] for row in spark.read.text(f"{scratch}/lines").collect()}


def test_offsets_continue_and_broken_files_are_reported(spark, scratch):
    counts = f"{scratch}/counts"
    _publish(spark, counts, 0, [(2000, "b", "b", "2"), (0, "a", "a", "1"), (2000, None, None, "3")])
    _publish(spark, counts, 1, [(0, "a", "a", "4")])
    # Made up for the test: a file that is no Parquet file beside good ones.
    os.makedirs(f"{counts}/batch_id=2")
    broken = f"{counts}/batch_id=2/part-broken.parquet"
    with open(broken, "wb") as file:
        file.write(b"not a table" * 20)
    first = ["emoji count at offset 0: a = 1", "emoji count at offset 1:  = 3",
             "emoji count at offset 2: b = 2", "emoji count at offset 3: a = 4"]
    assert _run(spark, scratch) == set(first)

    _publish(spark, counts, 3, [(4000, "c", "c", "5")])
    assert _run(spark, scratch) == {*first, "emoji count at offset 4: c = 5"}
    _publish(spark, counts, 4, [(4000, "c", "c", "6")])
    _publish(spark, counts, 5, [(6000, "c", "c", "7")])
    assert len(_run(spark, scratch, files=1)) == 7

    progress = spark.read.schema(count_log.PROGRESS_SCHEMA).parquet(f"{scratch}/progress")
    assert [(r["first_offset"], r["records"]) for r in progress.orderBy("batch_id").collect()] == [
        (0, 4), (4, 1), (5, 1), (6, 1)]
    skipped = progress.select(F.explode("skipped").alias("file")).select("file.*").collect()
    assert len(skipped) == 1 and skipped[0]["path"].endswith("part-broken.parquet")
    assert skipped[0]["reason"].startswith("FAILED_READ_FILE")
