"""Queries over the raw message log and the consumer positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.functions import decode
from tickwise.operators import feed
from tickwise.sources.tables import read_consumer_offsets, read_messages, spread_small_input

# Topics subscribed by the example read: split on commas only, repeats collapse.
EXAMPLE_TOPICS = "bars.fx,bars.crypto,bars.fx"
# Consumer group whose restart backlog the example resume query computes.
EXAMPLE_GROUP = "profit-reader"


def _parse_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread_small_input(read_messages(spark, data_dir))


def raw_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.raw_payloads(read_messages(spark, data_dir))


def subscribed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch read of the landed log, restricted to the example topic list."""
    return feed.subscribe(read_messages(spark, data_dir), EXAMPLE_TOPICS)


def decode_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.decode_messages(_parse_input(spark, data_dir))


def parse_tick_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.parse_tick_time(_parse_input(spark, data_dir))


def decode_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.decode_error_summary(_parse_input(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.schema_drift_report(_parse_input(spark, data_dir))


def duplicate_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.duplicate_message_report(read_messages(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.consumer_lag(read_messages(spark, data_dir), read_consumer_offsets(spark, data_dir))


def resume_from_committed_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.resume_from_committed_offsets(read_messages(spark, data_dir),
                                              read_consumer_offsets(spark, data_dir), EXAMPLE_GROUP)


def out_of_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.out_of_order_report(_parse_input(spark, data_dir))


def approx_distinct_symbols_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.approx_distinct_symbols_hourly(_parse_input(spark, data_dir))
