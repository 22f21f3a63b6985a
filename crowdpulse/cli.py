"""Command-line entry points for the pipeline's jobs.

Run with ``spark-submit`` (ship the package with ``--py-files``) or, locally,
``python -m crowdpulse.cli <job> ...``.  Inputs are either Kafka
(``--kafka-bootstrap`` and ``--topic``) or a folder of landed Parquet files;
outputs and checkpoints are paths the caller chooses.
"""

from __future__ import annotations

import argparse

from crowdpulse.session import build_session


def _topic_source(spark, args):
    from crowdpulse.streaming.sources import kafka_topic_stream, landed_topic_stream
    if args.kafka_bootstrap:
        return kafka_topic_stream(spark, args.kafka_bootstrap, args.topic)
    return landed_topic_stream(spark, args.input, args.glob,
                               None if args.once else args.max_files_per_trigger)


def _add_source(p):
    p.add_argument("--input", help="folder of landed topic files")
    p.add_argument("--glob", default="*.parquet", help="file name pattern inside --input")
    p.add_argument("--kafka-bootstrap", help="Kafka bootstrap servers (instead of --input)")
    p.add_argument("--topic", default="audience.reactions.v1")
    p.add_argument("--max-files-per-trigger", type=int)


def _add_publishing(p, topic):
    p.add_argument("--output", help="folder to publish to")
    p.add_argument("--publish-bootstrap", help="Kafka bootstrap servers (instead of --output)")
    p.add_argument("--publish-topic", default=topic)


def _check_publishing(parser, args):
    if "publish_bootstrap" in args and bool(args.output) == bool(args.publish_bootstrap):
        parser.error("give either --output or --publish-bootstrap")
    if args.job == "intake" and args.publish_bootstrap and args.checkpoint:
        parser.error("the intake stream publishes to a folder; leave out --checkpoint for Kafka")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="crowdpulse")
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("count-stream", help="live windowed emoji counts to a folder or topic")
    _add_source(p)
    _add_publishing(p, "audience.reaction-counts")
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--trigger-ms", type=int, default=2000)
    p.add_argument("--once", action="store_true", help="process what is available, then stop")
    p.add_argument("--no-dedup", action="store_true", help="source has no landed copies")
    p.add_argument("--dedup-delay", help="bound dedup state by broker time, e.g. '1 hour'")

    for job, text in (("mood-stream", "live per-window mood counts"),
                      ("audience-stream", "live reactions and distinct-user estimate per minute")):
        p = sub.add_parser(job, help=text)
        _add_source(p)
        p.add_argument("--output", required=True)
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--once", action="store_true")
        p.add_argument("--no-dedup", action="store_true")
        p.add_argument("--dedup-delay")
        if job == "mood-stream":
            p.add_argument("--moods", required=True, help="path of the mood taxonomy (Parquet)")

    p = sub.add_parser("backfill", help="run-to-completion count into a counts table")
    _add_source(p)
    p.add_argument("--table", required=True)
    p.add_argument("--checkpoint", required=True)
    p.set_defaults(once=True)

    p = sub.add_parser("intake", help="validate landed bodies and publish submission records")
    p.add_argument("--input", required=True, help="folder of landed posts")
    p.add_argument("--format", choices=["parquet", "text"], default="parquet",
                   help="text: one request body per line")
    p.add_argument("--glob", default="*")
    _add_publishing(p, "audience.reactions.v1")
    p.add_argument("--quarantine", required=True)
    p.add_argument("--checkpoint", help="run as a stream with this checkpoint")
    p.add_argument("--batch-id", type=int, default=0)

    p = sub.add_parser("count-log", help="write published counts as text log lines")
    p.add_argument("--counts", help="counts folder written by count-stream")
    p.add_argument("--kafka-bootstrap", help="read a Kafka counts topic instead")
    p.add_argument("--topic", default="audience.reaction-counts")
    p.add_argument("--output", required=True)
    p.add_argument("--progress", help="table of offsets and skipped files, with --checkpoint")
    p.add_argument("--checkpoint", help="go on from here and keep running; else replay all once")

    p = sub.add_parser("sign", help="sign requested messages with the key in use")
    p.add_argument("--requests", required=True, help="path of the sign request table (Parquet)")
    p.add_argument("--keys", required=True, help="path of the signing key table (Parquet)")
    p.add_argument("--output", required=True)

    p = sub.add_parser("feed-delivery", help="fan count updates out to live connections")
    p.add_argument("--log", required=True, help="folder with the connection log (Parquet)")
    p.add_argument("--counts", required=True, help="folder of count updates")
    p.add_argument("--output", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--once", action="store_true")

    p = sub.add_parser("archive", help="land the decoded topic partitioned by arrival hour")
    p.add_argument("--input", required=True)
    p.add_argument("--glob", default="*.parquet")
    p.add_argument("--table", required=True)
    p.add_argument("--quarantine", required=True)

    p = sub.add_parser("sign-stream", help="sign requests as they arrive")
    p.add_argument("--requests", required=True)
    p.add_argument("--keys", required=True, help="path of the signing key table (Parquet)")
    p.add_argument("--output", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--once", action="store_true")

    p = sub.add_parser("subscriber-merge", help="keep connection intervals current")
    p.add_argument("--log", required=True)
    p.add_argument("--lines", required=True)
    p.add_argument("--intervals", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--once", action="store_true")

    args = parser.parse_args(argv)
    _check_publishing(parser, args)
    if args.job == "count-log" and bool(args.progress) != bool(args.checkpoint):
        parser.error("--progress and --checkpoint go together")
    spark = build_session(f"crowdpulse-{args.job}")
    run(spark, args)


def run(spark, args) -> None:
    from crowdpulse.schemas import SIGN_REQUEST_SCHEMA, SUBSCRIBER_LOG_SCHEMA
    from crowdpulse.streaming import jobs, more_jobs
    from crowdpulse.streaming.sources import file_stream, landed_posts, posts_stream

    if args.job == "count-stream":
        kafka = args.publish_bootstrap and {"kafka.bootstrap.servers": args.publish_bootstrap,
                                            "topic": args.publish_topic}
        q = jobs.start_emoji_count_stream(
            _topic_source(spark, args), args.output, args.checkpoint, args.trigger_ms,
            available_now=args.once, dedup=not (args.no_dedup or args.kafka_bootstrap),
            dedup_delay=args.dedup_delay, kafka=kafka)
        q.awaitTermination()
    elif args.job == "mood-stream":
        from crowdpulse.operators.moods import mood_dimension
        moods = mood_dimension(spark.read.parquet(args.moods))
        jobs.start_crowd_mood_stream(_topic_source(spark, args), moods, args.output,
                                     args.checkpoint, available_now=args.once,
                                     dedup=not (args.no_dedup or args.kafka_bootstrap), dedup_delay=args.dedup_delay
                                     ).awaitTermination()
    elif args.job == "audience-stream":
        jobs.start_audience_size_stream(_topic_source(spark, args), args.output, args.checkpoint,
                                        available_now=args.once, dedup=not (args.no_dedup or args.kafka_bootstrap),
                                        dedup_delay=args.dedup_delay).awaitTermination()
    elif args.job == "backfill":
        jobs.start_backfill_stream(spark, _topic_source(spark, args), args.table,
                                   args.checkpoint).awaitTermination()
    elif args.job == "intake":
        if args.checkpoint:
            posts = posts_stream(spark, args.input, args.format, args.glob)
            more_jobs.start_intake_stream(posts, args.output, args.quarantine,
                                          args.checkpoint).awaitTermination()
        else:
            from crowdpulse.plans.intake import run_intake
            posts = landed_posts(spark, args.input, args.format, args.glob).drop("source_file")
            kafka = args.publish_bootstrap and {"bootstrap": args.publish_bootstrap,
                                                "topic": args.publish_topic}
            run_intake(posts, args.output, args.quarantine, args.batch_id, kafka=kafka)
    elif args.job == "count-log":
        from crowdpulse.plans.changelog import replay_counts_topic
        from crowdpulse.streaming.count_log import replay_count_log, start_count_log
        if args.kafka_bootstrap:
            replay_counts_topic(spark, args.kafka_bootstrap, args.topic, args.output)
        elif args.checkpoint:
            start_count_log(spark, args.counts, args.output, args.progress,
                            args.checkpoint).awaitTermination()
        else:
            replay_count_log(spark, args.counts, args.output)
    elif args.job == "sign":
        from crowdpulse.operators.signing import current_key, sign_with_key
        from crowdpulse.plans.signing import write_signed
        requests = spark.read.schema(SIGN_REQUEST_SCHEMA).parquet(args.requests)
        signed = sign_with_key(requests, current_key(spark.read.parquet(args.keys)))
        write_signed(signed.select("request_id", "user_id", "message", "requested_at", "key_id",
                                   "signature"), args.output)
    elif args.job == "feed-delivery":
        from crowdpulse.operators.delivery import subscriber_intervals

        def intervals():
            return subscriber_intervals(spark.read.schema(SUBSCRIBER_LOG_SCHEMA).parquet(args.log))

        updates = file_stream(spark, args.counts,
                              "emitted_ms bigint, window_start_ms bigint, emoji string, value string")
        more_jobs.start_feed_delivery_stream(intervals, updates, args.output, args.checkpoint,
                                             available_now=args.once).awaitTermination()
    elif args.job == "archive":
        from crowdpulse.plans.topic import archive_topic
        from crowdpulse.schemas import ENVELOPE_SCHEMA
        topic = spark.read.schema(ENVELOPE_SCHEMA).option("pathGlobFilter", args.glob) \
            .parquet(args.input)
        archive_topic(topic, args.table, args.quarantine)
    elif args.job == "sign-stream":
        requests = file_stream(spark, args.requests, SIGN_REQUEST_SCHEMA)
        more_jobs.start_sign_stream(requests, spark.read.parquet(args.keys), args.output,
                                    args.checkpoint, available_now=args.once).awaitTermination()
    elif args.job == "subscriber-merge":
        log = file_stream(spark, args.log, SUBSCRIBER_LOG_SCHEMA)
        more_jobs.start_subscriber_merge_stream(spark, log, args.lines, args.intervals,
                                                args.checkpoint, available_now=args.once
                                                ).awaitTermination()


if __name__ == "__main__":
    main()
