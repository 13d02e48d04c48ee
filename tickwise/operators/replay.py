"""The tick archive as bar messages, so that the streaming analyses can run again on past data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.text import java_double_text
from tickwise.operators.series import sequence_index

MEASURES = ["close", "high", "low", "open", "volume"]


def unsendable(ticks_time: str = "ts") -> Column:
    """Why a tick can't be a message, NULL if it can."""
    ts = F.col(ticks_time)
    missing = infinite = F.lit(False)
    for c in MEASURES:
        missing, infinite = missing | F.col(c).isNull(), infinite | (F.abs(c) == float("inf"))
    inexact = (F.pmod(F.unix_micros(ts), F.lit(1_000_000)) != 0) | ~F.year(ts).between(1, 9999)
    return (F.when(missing, "missing_measure").when(infinite, "infinite_measure")
            .when(F.col("arrival_ts").isNull(), "missing_arrival").when(inexact, "inexact_timestamp"))


def bar_messages(ticks: DataFrame) -> DataFrame:
    """``key``, ``value`` and ``timestamp`` of each tick's message; all ticks must be sendable.

    The decoder turns every value back into its tick.
    """
    # An array of one string is written with exactly the escapes that JSON asks for.
    symbol = F.to_json(F.array("symbol"))
    ts = F.coalesce(F.concat(F.lit('"'), F.date_format("ts", "yyyy-MM-dd HH:mm:ss"), F.lit('"')), F.lit("null"))
    numbers = [F.when(F.isnan(c), '"NaN"').otherwise(java_double_text(c)) for c in MEASURES]
    prices = [part for c, n in zip(MEASURES, numbers) for part in (F.lit(f',"{c}":' if c != MEASURES[0] else f'"{c}":'), n)]
    value = F.concat(F.lit('{"symbol":'), F.substring(symbol, F.lit(2), F.length(symbol) - 2), F.lit(',"timestamp":'), ts,
                     F.lit(',"priceData":{'), *prices, F.lit("}}"))
    return ticks.select(F.encode("symbol", "UTF-8").alias("key"), F.encode(value, "UTF-8").alias("value"),
                        F.col("arrival_ts").alias("timestamp"))


def replay(ticks: DataFrame, topic: str, folder: str, partitions: int = 12) -> tuple[DataFrame, DataFrame]:
    """Write ``ticks`` as messages of ``topic`` to a message table; returns it and the table of unsent ticks.

    The messages of a symbol share a partition, whose offsets follow their
    timestamps.  The table has the layout of the landed message log, so the
    streaming jobs can read it.  ``folder`` must be new.
    """
    spark = ticks.sparkSession
    marked = ticks.withColumn("reason", unsendable())
    marked.where(F.col("reason").isNotNull()).write.parquet(f"{folder}/unsent")
    messages = bar_messages(marked.where(F.col("reason").isNull())).withColumn(
        "partition", F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int"))
    (sequence_index(messages, key="partition", ts="timestamp", name="offset")
     .select("key", "value", F.lit(topic).alias("topic"), "partition", "offset", "timestamp",
             F.lit(0).alias("timestampType")).write.parquet(f"{folder}/messages"))
    return spark.read.parquet(f"{folder}/messages"), spark.read.parquet(f"{folder}/unsent")
