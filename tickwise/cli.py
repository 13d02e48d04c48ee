"""Command entry: ``python -m tickwise.cli BROKER TOPICS NUMBER [--work-dir DIR]``.

Starts the moving-average (1), profit (2) or volume (3) job on the given
Kafka broker and comma-separated topics.  With ``--landed PATH`` it reads a
landed copy of the message log instead of Kafka.  Blank arguments are
rejected before anything starts.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tickwise.session import build_session, new_work_dir
from tickwise.streaming.jobs import ANALYSES, JobRun, start_analysis
from tickwise.streaming.sources import kafka_stream, landed_stream


def is_blank(text: str | None) -> bool:
    return text is None or text.strip() == ""


def run_analysis(spark: SparkSession, broker: str, topics: str, number: str, landed_path: str | None = None,
                 work_dir: str | None = None, trigger: dict | None = None, preview_rows: int = 10) -> JobRun:
    """Validate the arguments and start the chosen job."""
    for name, value in (("broker", broker), ("topics", topics), ("analysis number", number)):
        if is_blank(value):
            raise ValueError(f"{name} must not be blank")
    try:
        analysis = ANALYSES[int(number)]
    except (ValueError, KeyError):
        raise ValueError(f"analysis number must be one of {sorted(ANALYSES)}, got {number!r}") from None
    if landed_path:
        messages = landed_stream(spark, landed_path, topics)
    else:
        messages = kafka_stream(spark, broker, topics)
    work_dir = work_dir or new_work_dir(spark, analysis.name)
    return start_analysis(messages, analysis, work_dir, trigger=trigger, preview_rows=preview_rows)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="tickwise", description="Start the moving-average (1), profit (2) or volume (3) streaming job.")
    parser.add_argument("broker", help="Kafka bootstrap servers (any non-blank text with --landed)")
    parser.add_argument("topics", help="comma-separated topic list; repeats count once, names are not trimmed")
    parser.add_argument("number", help="analysis number: 1, 2 or 3")
    parser.add_argument("--landed", help="read a landed Parquet message log instead of Kafka")
    parser.add_argument("--work-dir", help="output folder (default: below spark.checkpoint.dir)")
    parser.add_argument("--once", action="store_true", help="process what is available, then stop")
    args = parser.parse_args(argv)
    spark = build_session("tickwise-analysis")
    try:
        run = run_analysis(spark, args.broker, args.topics, args.number, landed_path=args.landed,
                           work_dir=args.work_dir, trigger={"availableNow": True} if args.once else None)
    except ValueError as error:
        print(f"error: {error}", file=sys.stderr)
        return 2
    run.await_all()
    return 0


if __name__ == "__main__":
    sys.exit(main())
