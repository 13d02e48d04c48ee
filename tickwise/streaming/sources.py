"""Streaming sources with the columns of Spark's Kafka source.

``kafka_stream`` subscribes to live topics (it needs the
``spark-sql-kafka-0-10`` connector on the classpath).  ``landed_stream`` reads
a landed copy of the log (Parquet files with the same columns) as a file
stream, so replays and tests run the very same downstream plan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.feed import parse_topics
from tickwise.schemas import MESSAGE_COLUMNS, MESSAGE_SCHEMA


def kafka_options(bootstrap_servers: str, topics: str, starting_offsets: str = "latest",
                  max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Options of the Kafka source for a comma-separated topic list."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(parse_topics(topics)),
        "startingOffsets": starting_offsets,
    }
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return options


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: str,
                 starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to the listed topics as one stream of raw records."""
    reader = spark.readStream.format("kafka")
    for key, value in kafka_options(bootstrap_servers, topics, starting_offsets, max_offsets_per_trigger).items():
        reader = reader.option(key, value)
    return reader.load().select(*MESSAGE_COLUMNS)


def landed_stream(spark: SparkSession, path: str, topics: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a landed message log: a Parquet file or a folder of them."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet") and "://" not in path and os.path.isfile(path):
        folder, name = os.path.split(path)
        stream = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        stream = reader.parquet(path)
    stream = stream.select(*MESSAGE_COLUMNS)
    if topics is not None:
        stream = stream.where(F.col("topic").isin(*parse_topics(topics)))
    return stream
