"""The three windowed measures: moving average, profit and traded volume.

All are mergeable partial-plus-final aggregates (sums and counts), so each is
one shuffle on ``(window, symbol)`` after a map-side combine.  Copies of a tick
count each time; a symbol without ticks in a window has no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.operators.windows import SLIDE, WINDOW_LENGTH, window_agg


def avg_close() -> Column:
    return F.avg("close").alias("avg_close")


def profit() -> Column:
    # Difference of the two means, not the mean of differences: the means skip
    # their own NULLs.
    return (F.avg("close") - F.avg("open")).alias("profit")


def total_abs_volume(name: str = "total_volume") -> Column:
    # Absolute value per tick before summing, so opposite signs never cancel.
    return F.sum(F.abs("volume")).alias(name)


def moving_avg_close(ticks: DataFrame, time_col: str = "ts", length: str = WINDOW_LENGTH,
                     slide: str = SLIDE, flatten: bool = True) -> DataFrame:
    """Simple moving average of close per symbol: mean over the ticks seen, not over 10."""
    return window_agg(ticks, avg_close(), time_col=time_col, length=length, slide=slide, flatten=flatten)


def window_profit(ticks: DataFrame, time_col: str = "ts", length: str = WINDOW_LENGTH,
                  slide: str = SLIDE, flatten: bool = True) -> DataFrame:
    """Average close minus average open per symbol and sliding window."""
    return window_agg(ticks, profit(), time_col=time_col, length=length, slide=slide, flatten=flatten)


def traded_volume(ticks: DataFrame, time_col: str = "ts", length: str = WINDOW_LENGTH,
                  flatten: bool = True) -> DataFrame:
    """Total absolute volume per symbol and tumbling window."""
    return window_agg(ticks, total_abs_volume(), time_col=time_col, length=length, slide=None,
                      flatten=flatten)


def arrival_time_agg(ticks: DataFrame, length: str = WINDOW_LENGTH) -> DataFrame:
    """Traded volume per symbol in tumbling windows of arrival time.

    A delayed tick counts in the window in which it arrives, so no tick is
    ever late; the bar's own time may be NULL or far off.
    """
    return traded_volume(ticks, time_col="arrival_ts", length=length)


def vwap_window(ticks: DataFrame, length: str = WINDOW_LENGTH) -> DataFrame:
    """Volume-weighted average of the typical price per symbol and tumbling window."""
    valid = ticks.where(
        F.col("ts").isNotNull()
        & F.col("high").isNotNull() & ~F.isnan("high")
        & F.col("low").isNotNull() & ~F.isnan("low")
        & F.col("close").isNotNull() & ~F.isnan("close")
        & F.col("volume").isNotNull() & ~F.isnan("volume")
    )
    weight = F.abs("volume")
    typical = (F.col("high") + F.col("low") + F.col("close")) / 3
    out = window_agg(
        valid,
        F.sum(typical * weight).alias("pv"),
        F.sum(weight).alias("total_volume"),
        length=length, slide=None,
    )
    return out.select(
        "window_start", "symbol",
        F.when(F.col("total_volume") != 0, F.col("pv") / F.col("total_volume")).alias("vwap"),
        "total_volume",
    )
