"""Run the service: stream the topic into the event and summary tables until either stream ends.

    spark-submit postpulse/streaming/__main__.py /shared/posts \\
        --option kafka.bootstrap.servers=broker:9092 --option subscribe=community_posts

Start it again with the same folder to resume after a stop.  The event table grows in that
folder as ``post_events.parquet``, where every report job finds it:

    python -m postpulse community_activity /shared/posts
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from postpulse.plans.stream_jobs import serve_posts
from postpulse.sources.topic import read_messages


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="postpulse.streaming", description="Keep the event and summary tables up to date.")
    parser.add_argument("work", help="folder for the tables and checkpoints, shared by the cluster")
    parser.add_argument("--format", default="kafka", help="kafka, or parquet for archived topic files")
    parser.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="option of the topic reader")
    parser.add_argument("--every", default="10 seconds", help="time between micro-batches")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("postpulse-service").getOrCreate()
    options = dict(option.split("=", 1) for option in args.option)
    serve_posts(spark, read_messages(spark, args.format, **options), args.work, {"processingTime": args.every})


if __name__ == "__main__":
    main()
