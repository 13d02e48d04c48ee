"""Bars derived from the deduplicated archive: 10-minute OHLCV, daily summaries, last price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.windows import WINDOW_LENGTH, window_column


def ohlcv_bars(bars: DataFrame, length: str = WINDOW_LENGTH) -> DataFrame:
    """Resample bars into tumbling windows: first open, greatest high, least low,
    last close, absolute volume and bar count per window and symbol."""
    grouped = bars.groupBy(window_column("ts", length, None), "symbol").agg(
        F.min_by("open", "ts").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "ts").alias("close"),
        F.sum(F.abs("volume")).alias("volume"),
        F.count(F.lit(1)).alias("bars"))
    return grouped.select(F.col("window.start").alias("window_start"), "symbol", "open", "high", "low",
                          "close", "volume", "bars")


def _positive(col: str):
    return F.col(col).isNotNull() & ~F.isnan(col) & (F.col(col) > 0)


def daily_summary(bars: DataFrame) -> DataFrame:
    """Per symbol and UTC day: first open, last close, day return, bars and volume."""
    daily = bars.groupBy("symbol", F.to_date("ts").alias("day")).agg(
        F.min_by("open", "ts").alias("first_open"),
        F.max_by("close", "ts").alias("last_close"),
        F.count(F.lit(1)).alias("bars"),
        F.sum(F.abs("volume")).alias("total_volume"))
    day_return = F.when(_positive("first_open") & _positive("last_close"),
                        F.col("last_close") / F.col("first_open") - 1)
    return daily.select("symbol", "day", "first_open", "last_close", day_return.alias("day_return"),
                        "bars", "total_volume")


def latest_price(bars: DataFrame) -> DataFrame:
    """The bar with the greatest time of every symbol: its time, close and arrival."""
    latest = F.max_by(F.struct("ts", "close", "arrival_ts"), "ts").alias("_last")
    return bars.groupBy("symbol").agg(latest).select("symbol", "_last.ts", "_last.close", "_last.arrival_ts")
