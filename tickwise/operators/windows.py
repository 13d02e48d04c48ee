"""Time windows over ticks.

Windows are half-open ``[window_start, window_end)`` spans aligned to the
epoch.  A sliding window of 10 minutes every 5 minutes puts each tick in two
windows; a tumbling window puts it in one.  Rows with a NULL time belong to no
window.  Grouping is on ``(window, symbol)``, so a busy symbol is spread over
as many shuffle keys as it has windows, and Spark's partial aggregation
combines rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_LENGTH = "10 minutes"
SLIDE = "5 minutes"


def window_column(time_col: str | Column, length: str = WINDOW_LENGTH, slide: str | None = SLIDE) -> Column:
    """Spark's window struct; ``slide=None`` gives tumbling windows."""
    if slide is None or slide == length:
        return F.window(time_col, length).alias("window")
    return F.window(time_col, length, slide).alias("window")


def flatten_window(df: DataFrame, keep_struct: bool = False) -> DataFrame:
    """Replace the ``window`` struct by ``window_start`` and ``window_end`` columns."""
    others = [c for c in df.columns if c != "window"]
    cols = [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]
    if keep_struct:
        cols.append(F.col("window"))
    return df.select(*cols, *others)


def window_agg(
    ticks: DataFrame,
    *aggs: Column,
    time_col: str = "ts",
    length: str = WINDOW_LENGTH,
    slide: str | None = SLIDE,
    key: str = "symbol",
    flatten: bool = True,
) -> DataFrame:
    """Aggregate ``aggs`` per key and window of ``time_col``."""
    grouped = ticks.groupBy(window_column(time_col, length, slide), F.col(key)).agg(*aggs)
    return flatten_window(grouped) if flatten else grouped


def sliding_window_agg(ticks: DataFrame, time_col: str = "ts", length: str = WINDOW_LENGTH,
                       slide: str = SLIDE) -> DataFrame:
    """Ticks per symbol in 10-minute windows starting every 5 minutes."""
    return window_agg(ticks, F.count(F.lit(1)).alias("n_ticks"), time_col=time_col,
                      length=length, slide=slide)


def tumbling_window_agg(ticks: DataFrame, time_col: str = "ts", length: str = WINDOW_LENGTH) -> DataFrame:
    """Ticks per symbol in disjoint 10-minute windows."""
    return window_agg(ticks, F.count(F.lit(1)).alias("n_ticks"), time_col=time_col,
                      length=length, slide=None)
