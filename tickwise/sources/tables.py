"""Batch readers of the Parquet tables a deployment lands.

Each reader names the columns it needs, so Parquet scans read only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.schemas import ARCHIVE_COLUMNS, MESSAGE_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw message log: one row per delivered Kafka record."""
    return read_table(spark, data_dir, "tick_messages").select(*MESSAGE_COLUMNS)


def read_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed tick archive."""
    return read_table(spark, data_dir, "ticks").select(*ARCHIVE_COLUMNS)


def read_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference data: one row per listed symbol."""
    return read_table(spark, data_dir, "symbols")


def read_watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watchlists")


def read_consumer_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "consumer_offsets")


def spread_small_input(df: DataFrame) -> DataFrame:
    """Round-robin repartition an input that has fewer splits than cores.

    For CPU-heavy per-row work such as JSON parsing.  A large input already
    has at least one split per core and is returned unchanged, so no shuffle
    is added where the data is big.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
