"""Record schemas and constants shared by batch and streaming jobs."""

from pyspark.sql import types as T

# The submission topic's record, as Spark's Kafka source delivers it.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Columns that identify one topic record; landed copies share them.
RECORD_KEY = ["topic", "partition", "offset"]

# Payload of a reaction, as the live count reads it.
PAYLOAD_DDL = "user_id BIGINT, timestamp BIGINT, emoji STRING"

# Raw HTTP bodies landed by the gateway in front of the intake service.
POSTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

SUBSCRIBER_LOG_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("subscriber_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("at_ms", T.LongType()),
    T.StructField("node", T.StringType()),
])

SIGN_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("message", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z: the
# range of instants a timestamp can hold.  Client times outside it have no
# event time.
MIN_EVENT_MS = -62135596800000
MAX_EVENT_MS = 253402300799999

# The counting window and micro-batch interval of the live pipeline.
WINDOW_MS = 2000
TRIGGER_MS = 2000
