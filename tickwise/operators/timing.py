"""Arrival timing and activity gaps: late ticks, corrections, sessions, holes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.metrics import profit, window_profit
from tickwise.operators.scan import prefix_max
from tickwise.operators.windows import SLIDE, WINDOW_LENGTH, window_column

MICROS = 1_000_000


def late_tick_report(ticks: DataFrame, delay_seconds: int = 60, block: str = "minute") -> DataFrame:
    """Per symbol, ticks that an event-time watermark ``delay`` behind would reject.

    Ticks are taken in arrival order; a tick's watermark is the greatest bar
    time among ticks that arrived strictly earlier, minus the delay.  The
    running maximum is a blocked prefix scan over minutes of arrival, as one
    block holds the ticks of all symbols.
    """
    rows = (ticks.where(F.col("ts").isNotNull() & F.col("arrival_ts").isNotNull())
            .select("symbol", F.unix_micros("ts").alias("ts_us"), F.unix_micros("arrival_ts").alias("arr_us"),
                    F.date_trunc(block, "arrival_ts").alias("_block")))
    scanned = prefix_max(rows, "ts_us", F.col("arr_us"), F.col("_block"))
    watermark = F.col("prior_max") - delay_seconds * MICROS
    late = F.coalesce(F.col("ts_us") < watermark, F.lit(False))
    return scanned.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count_if(late).alias("late_ticks"),
        F.max(F.when(late, (watermark - F.col("ts_us")) / MICROS)).alias("max_late_seconds"))


def late_window_corrections(ticks: DataFrame, cutoff: dt.datetime, length: str = WINDOW_LENGTH,
                            slide: str = SLIDE) -> DataFrame:
    """Window profits that ticks arriving at or after ``cutoff`` change.

    Both versions come from one aggregation: the profit over all ticks and the
    profit over the ticks that had arrived before the cutoff.  Windows ending
    after the cutoff are left out; NaN equals NaN and NULL equals NULL.
    """
    cut = F.lit(cutoff).cast("timestamp")
    early = F.coalesce(F.col("arrival_ts") < cut, F.lit(False))
    both = (ticks.where(F.col("ts").isNotNull())
            .groupBy(window_column("ts", length, slide), "symbol")
            .agg(profit().alias("new_profit"),
                 (F.avg(F.when(early, F.col("close"))) - F.avg(F.when(early, F.col("open")))).alias("old_profit"),
                 F.count_if(early).alias("_early")))
    before = F.when(F.col("_early") > 0, F.col("old_profit"))
    return (both.where(F.col("window.end") <= cut)
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    "symbol", before.alias("old_profit"), "new_profit", "_early")
            .where((F.col("_early") == 0) | ~F.col("old_profit").eqNullSafe(F.col("new_profit")))
            .drop("_early"))


def scores_at(ticks: DataFrame, cutoff: dt.datetime, length: str = WINDOW_LENGTH, slide: str = SLIDE) -> DataFrame:
    """The window profits as they stood at ``cutoff``: closed windows over the ticks that had arrived."""
    cut = F.lit(cutoff).cast("timestamp")
    return window_profit(ticks.where(F.col("arrival_ts") < cut), length=length, slide=slide).where(F.col("window_end") <= cut)


def upsert_window_scores(stored: DataFrame, changes: DataFrame, value: str = "new_profit",
                         target: str = "profit") -> DataFrame:
    """Stored window scores with ``changes`` applied, keyed by (window_start, symbol)."""
    keys = ["window_start", "symbol"]
    updates = changes.select("window_start", "window_end", "symbol", F.col(value).alias(target))
    kept = stored.join(updates.select(*keys), [stored[k].eqNullSafe(updates[k]) for k in keys], "left_anti")
    return kept.unionByName(updates)


def session_ticks(ticks: DataFrame, gap_seconds: int = 300, block: str = "hour") -> DataFrame:
    """Ticks with non-NULL symbol and time, each tagged with ``session_start``.

    A tick opens a session when the previous tick time of its symbol
    (strictly earlier, from a blocked prefix scan) is more than ``gap`` before
    it; every tick belongs to the latest session opened at or before it,
    found by a second scan.  Equal times never split a session.
    """
    rows = (ticks.where(F.col("symbol").isNotNull() & F.col("ts").isNotNull())
            .withColumn("_ts_us", F.unix_micros("ts")).withColumn("_block", F.date_trunc(block, "ts")))
    with_prev = prefix_max(rows, "_ts_us", F.col("_ts_us"), F.col("_block"), keys=["symbol"], name="_prev_us")
    opens = F.col("_prev_us").isNull() | (F.col("_ts_us") - F.col("_prev_us") > gap_seconds * MICROS)
    flagged = with_prev.withColumn("_open_us", F.when(opens, F.col("_ts_us")))
    with_start = prefix_max(flagged, "_open_us", F.col("_ts_us"), F.col("_block"), keys=["symbol"],
                            name="_prior_open")
    start = F.timestamp_micros(F.coalesce("_open_us", "_prior_open")).alias("session_start")
    return with_start.select(*ticks.columns, start)


def trading_sessions(ticks: DataFrame, gap_seconds: int = 300, block: str = "hour") -> DataFrame:
    """Sessions of activity per symbol, split where ticks are more than ``gap`` apart."""
    tagged = session_ticks(ticks.select("symbol", "ts", "volume"), gap_seconds, block)
    return tagged.groupBy("symbol", "session_start").agg(
        F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("ticks"),
        F.sum(F.abs("volume")).alias("total_volume"))


def session_profit(ticks: DataFrame, gap_seconds: int = 300, block: str = "hour") -> DataFrame:
    """Profit (mean close minus mean open) per symbol and trading session."""
    tagged = session_ticks(ticks.select("symbol", "ts", "open", "close"), gap_seconds, block)
    return tagged.groupBy("symbol", "session_start").agg(
        F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("ticks"), profit().alias("profit"))


def gap_report(ticks: DataFrame, max_gap_seconds: int = 60, block: str = "hour") -> DataFrame:
    """Holes in each symbol's bar series: consecutive bar times more than a minute apart."""
    times = (ticks.where(F.col("symbol").isNotNull() & F.col("ts").isNotNull())
             .select("symbol", "ts").distinct()
             .select("symbol", "ts", F.unix_micros("ts").alias("ts_us"), F.date_trunc(block, "ts").alias("_b")))
    with_prev = prefix_max(times, "ts_us", F.col("ts_us"), F.col("_b"), keys=["symbol"], name="prev_us")
    diff = F.col("ts_us") - F.col("prev_us")
    return (with_prev.where(diff > max_gap_seconds * MICROS)
            .select("symbol", F.timestamp_micros("prev_us").alias("gap_after"), F.col("ts").alias("gap_before"),
                    (F.floor(diff / (60 * MICROS)) - 1).cast("bigint").alias("missing_minutes")))


def arrival_delay_quantiles(ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per symbol, approximate median and 99th percentile of arrival delay, and the exact maximum."""
    delay = (F.unix_micros("arrival_ts") - F.unix_micros("ts")) / MICROS
    rows = ticks.where(F.col("ts").isNotNull() & F.col("arrival_ts").isNotNull()).select("symbol",
                                                                                         delay.alias("delay"))
    q = F.percentile_approx("delay", [0.5, 0.99], accuracy)
    return (rows.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"), F.max("delay").alias("max_delay"))
            .select("symbol", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"), "max_delay"))
