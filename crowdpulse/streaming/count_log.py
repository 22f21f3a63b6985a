"""A log of published counts that goes on after restarts and broken files."""

from __future__ import annotations

import logging

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crowdpulse.functions.wire import count_log_line
from crowdpulse.operators.changelog import with_offsets
from crowdpulse.session import checkpoint_root
from crowdpulse.sources.sinks import with_retry, write_batch
from crowdpulse.streaming.jobs import _trigger
from crowdpulse.streaming.sources import file_stream

log = logging.getLogger(__name__)

FILES_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
COUNTS_SCHEMA = "window_start_ms bigint, emoji string, key string, value string, batch_id bigint"
PROGRESS_SCHEMA = ("first_offset bigint, records bigint, "
                   "skipped array<struct<path: string, reason: string>>, batch_id bigint")
# Error conditions that are about a file and not about the cluster.
UNREADABLE = ("FAILED_READ_FILE", "PATH_NOT_FOUND")


def read_whole_files(spark: SparkSession, paths: list[str], schema: str,
                     root: str) -> tuple[DataFrame, list[tuple[str, str]]]:
    """The rows of all files that can be read, and the other files with a reason.

    All files are read at once.  Only if that fails are they tried by halves,
    down to the broken ones.  So a file gives all of its rows or none, and a good
    one is never lost to a bad one.  Any other error is raised.
    """
    try:
        files = spark.read.schema(schema).options(
            basePath=root, ignoreCorruptFiles="false", ignoreMissingFiles="false")
        rows = files.parquet(*paths) if paths else spark.createDataFrame([], schema)
        return rows.checkpoint(), []
    except Exception as error:
        reason = next((name for name in UNREADABLE if name in str(error)), None)
        if reason is None:
            raise
        if len(paths) == 1:
            named = error.getCondition() if isinstance(error, PySparkException) else None
            return spark.createDataFrame([], schema), [(paths[0], named or reason)]
    half = len(paths) // 2
    first, first_skipped = read_whole_files(spark, paths[:half], schema, root)
    second, second_skipped = read_whole_files(spark, paths[half:], schema, root)
    return first.unionByName(second), first_skipped + second_skipped


def _log_records(spark: SparkSession, files: DataFrame, counts_path: str
                 ) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Records of the listed files, numbered from 0, and the unreadable files."""
    paths = [row["path"] for row in files.collect()]  # names only, never contents
    records, skipped = read_whole_files(spark, paths, COUNTS_SCHEMA, counts_path)
    for path, reason in skipped:
        log.warning("skipped %s: %s", path, reason)
    return with_offsets(records.withColumnRenamed("batch_id", "batch_ms")), skipped


def _lines(records: DataFrame, first: int = 0) -> DataFrame:
    return records.select(count_log_line(F.col("offset") + F.lit(first), F.col("key"),
                                         F.col("value")).alias("line"))


def replay_count_log(spark: SparkSession, counts_path: str,
                     output_path: str) -> list[tuple[str, str]]:
    """Write one text line for every record published so far, from offset 0.

    Returns the files that could not be read, each with the reason.
    """
    checkpoint_root(spark)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
             .load(counts_path).select("path"))
    records, skipped = _log_records(spark, files, counts_path)
    _lines(records).write.mode("overwrite").text(output_path)
    return skipped


def start_count_log(spark: SparkSession, counts_path: str, lines_path: str, progress_path: str,
                    checkpoint_path: str, trigger_ms: int | None = None,
                    available_now: bool = False,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Write one text line for every record that the count stream publishes.

    Offsets have no gaps and go on where the last batch ended, also after a
    restart.  Records of a batch are ordered by the count stream's batch, window
    and emoji.  The table at ``progress_path`` has one row per batch: its first
    offset, its number of records, and the files that could not be read.  A batch
    that runs again replaces its own lines and its own row.
    """
    checkpoint_root(spark)
    files = file_stream(spark, counts_path, FILES_SCHEMA, fmt="binaryFile",
                        max_files_per_trigger=max_files_per_trigger).select("path")

    def publish(batch: DataFrame, batch_id: int) -> None:
        records, skipped = _log_records(spark, batch, counts_path)
        first = 0 if batch_id == 0 else (
            spark.read.schema(PROGRESS_SCHEMA).parquet(progress_path)
            .where(F.col("batch_id") < batch_id)
            .agg(F.max(F.col("first_offset") + F.col("records"))).first()[0])
        with_retry(lambda: write_batch(_lines(records, first), lines_path, batch_id, "text"))
        progress = spark.createDataFrame([(first, records.count(), skipped, batch_id)],
                                         PROGRESS_SCHEMA).drop("batch_id")
        with_retry(lambda: write_batch(progress, progress_path, batch_id))

    writer = files.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint_path)
    return _trigger(writer, trigger_ms, available_now).start()
