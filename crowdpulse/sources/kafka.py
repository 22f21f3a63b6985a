"""Kafka topics as batch sources and sinks (needs Spark's Kafka connector).

Records use Spark's Kafka schema: ``key`` and ``value`` bytes plus topic,
partition, offset, timestamp and timestampType on reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdpulse.sources.sinks import send_missing

ID_HEADER = "request_id"


def read_topic(spark: SparkSession, bootstrap: str, topic: str,
               options: dict | None = None) -> DataFrame:
    """All records of a topic, from the earliest offset of every partition to
    the latest, as a batch DataFrame (replaying a counts topic, archiving)."""
    reader = (spark.read.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest")
              .option("endingOffsets", "latest"))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def write_topic(records: DataFrame, bootstrap: str, topic: str,
                options: dict | None = None) -> None:
    """Append ``key``/``value`` records, with ``headers`` if there are any, to a topic.  Each task produces its
    own partition of the data; retries and batching are producer options
    (for example ``kafka.retries``, ``kafka.retry.backoff.ms``,
    ``kafka.linger.ms``).  Kafka writes are at least once."""
    columns = [c for c in ("key", "value", "headers") if c in records.columns]
    writer = (records.select(*columns).write.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap)
              .option("topic", topic))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()


def publish_requests(records: DataFrame, since_ms: int | None, bootstrap: str, topic: str,
                     options: dict | None = None, attempts: int = 5,
                     first_delay_ms: int = 500) -> None:
    """Append records with a ``request_id`` to a topic, each once.

    The id travels in a header.  Each attempt reads back the topic from
    ``since_ms`` on, before which none of the records can have been sent, and
    leaves out those that have arrived.  A repeated batch therefore adds nothing.
    """
    name = F.col("request_id").cast("string").cast("binary")
    tagged = records.withColumn("headers", F.array(F.struct(F.lit(ID_HEADER).alias("key"), name.alias("value"))))
    start = {"includeHeaders": "true"} | ({} if since_ms is None else {
        "startingTimestamp": str(since_ms), "startingOffsetsByTimestampStrategy": "latest"})

    def sent() -> DataFrame:
        found = read_topic(records.sparkSession, bootstrap, topic, start)
        headers = F.filter("headers", lambda h: h["key"] == ID_HEADER)
        return found.where(F.size(headers) > 0).select(
            F.element_at(headers, 1)["value"].cast("string").cast("long").alias("request_id"))

    send_missing(tagged, "request_id", sent, lambda rest: write_topic(rest, bootstrap, topic, options),
                 attempts, first_delay_ms)
