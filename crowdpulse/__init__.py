"""crowdpulse: live audience reaction analytics on Apache Spark.

Reactions (an emoji tapped by a viewer during a live show) arrive as JSON
records on a submission topic.  The library decodes them, counts them per emoji
in event-time windows, publishes the changing counts as a checkpointed stream,
fans updates out to live-feed subscribers and derives crowd mood, intensity,
audience and data-quality reports.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark's own functions, so the
same code serves batch tables and Structured Streaming.
"""

__version__ = "0.1.0"
