"""Thinning of the tick archive: single bars first become 10-minute bars, later daily bars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MINUTES_10 = 600_000_000
DAY = 86_400_000_000


def single_bars(bars: DataFrame) -> DataFrame:
    """Deduplicated ticks in the layout of the thinned archive, each on its own."""
    return bars.select("symbol", F.lit("bar").alias("resolution"), F.col("ts").alias("start"), "open", "high", "low",
                       "close", F.abs("volume").alias("volume"), F.lit(1).cast("bigint").alias("bars"))


def thin(archive: DataFrame, as_of: dt.datetime, single_days: int = 7, window_days: int = 14) -> DataFrame:
    """Merge rows older than ``single_days`` per 10 minutes and those older than ``window_days`` per UTC day.

    ``archive`` holds single bars, rows thinned earlier, or both, so the
    result can be thinned again at a later ``as_of``.  That must be a UTC
    midnight: the two borders then never cut a window or a day.
    """
    as_of = as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc)
    now = (as_of - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    if now % DAY:
        raise ValueError("as_of must be a UTC midnight")
    at = F.unix_micros("start")
    daily = (at < now - window_days * DAY) | (F.col("resolution") == "1d")
    windowed = (at < now - single_days * DAY) | (F.col("resolution") == "10m")
    start = F.when(daily, at - F.pmod(at, F.lit(DAY))).when(windowed, at - F.pmod(at, F.lit(MINUTES_10))).otherwise(at)
    merged = archive.groupBy(
        "symbol", F.when(daily, "1d").when(windowed, "10m").otherwise("bar").alias("resolution"),
        F.timestamp_micros(start).alias("thinned_start"),
    ).agg(F.min_by("open", "start").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
          F.max_by("close", "start").alias("close"), F.sum("volume").alias("volume"), F.sum("bars").alias("bars"))
    return merged.withColumnRenamed("thinned_start", "start")
