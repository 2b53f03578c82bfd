"""Run one batch job from the command line.

    python -m postpulse community_activity /data/posts --out /data/reports/activity
    spark-submit --master yarn postpulse/__main__.py merge_summary_updates /data/posts

Without ``--out`` the first rows are printed.  Stream jobs need a topic and a work
folder and are started from Python (see the README).
"""

from __future__ import annotations

import argparse
import inspect

from postpulse.plans import event_reports, summary_jobs, topic_jobs


def batch_jobs() -> dict:
    """Every public job of the batch plan modules that takes ``(spark, tables)``."""
    jobs = {}
    for module in (event_reports, topic_jobs, summary_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = batch_jobs()
    parser = argparse.ArgumentParser(prog="postpulse", description="Run a postpulse batch job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables", help="folder holding the stored Parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"postpulse-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
