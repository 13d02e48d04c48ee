"""Sinks: per-window text folders, console previews and announcement lines."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.text import java_double_text, tuple_line

FOLDER_TIME = "yyyyMMdd'T'HHmmss"


def window_lines(scores: DataFrame, measure: str, prefix: str = "") -> DataFrame:
    """``(window_end, line)`` with lines ``(SYMBOL,value)`` or ``(SYMBOL,volume=value)``."""
    value = java_double_text(measure)
    if prefix:
        value = F.concat(F.lit(prefix), value)
    return scores.select("window_end", tuple_line("symbol", value).alias("line"))


def write_window_text(lines: DataFrame, path: str) -> None:
    """One folder per window (``window_end=yyyyMMddTHHmmss``), all its lines in one file.

    Only the folders of the windows present in ``lines`` are replaced, so
    re-writing an updated window leaves the others alone.
    """
    folder = F.date_format("window_end", FOLDER_TIME).alias("window_end")
    # An explicit count: adaptive execution would otherwise merge the small
    # shuffle into one task, which then creates every folder in turn.
    writers = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (lines.select(folder, "line")
     .repartition(writers, "window_end")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("window_end")
     .text(path))


@contextmanager
def listing_parallelism(spark: SparkSession, tasks: int):
    """Temporarily list folders with at most ``tasks`` tasks.

    Spark lists a folder with many subfolders in a job of one task per
    subfolder (up to 10,000); for thousands of small window folders, a few
    tasks listing many folders each are far quicker.  Listing happens when
    the reader resolves the path, so the setting is restored right after.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, str(tasks))
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def read_window_text(spark: SparkSession, path: str) -> DataFrame:
    """The lines written by :func:`write_window_text`, with their window end."""
    with listing_parallelism(spark, spark.sparkContext.defaultParallelism):
        raw = spark.read.schema("value string, window_end string").text(path)
    return raw.select(F.to_timestamp("window_end", FOLDER_TIME).alias("window_end"),
                      F.col("value").alias("line"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write announcement lines as text, ordered by window."""
    lines.orderBy("window_end").select("line").write.mode("overwrite").text(path)


def preview(df: DataFrame, rows: int = 10) -> None:
    """Print the first rows of a DataFrame, untruncated, as the console sink does."""
    df.show(rows, truncate=False)
