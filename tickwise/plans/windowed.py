"""The windowed price analyses over the tick archive.

Moving average and profit use 10-minute windows every 5 minutes; traded volume
uses disjoint 10-minute windows.  Leaders pick the best symbol of each window,
records follow the all-time best single-window score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import leaders, metrics, windows
from tickwise.session import materialize, new_work_dir
from tickwise.sources.tables import read_ticks
from tickwise.streaming import sinks


def _ticks(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return read_ticks(spark, data_dir).select(*cols)


def symbol_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tick keyed by symbol with its time, open and close, unchanged."""
    return _ticks(spark, data_dir, "symbol", "ts", "open", "close")


def absolute_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tick keyed by symbol with the absolute value of its volume."""
    return _ticks(spark, data_dir, "symbol", "ts", "volume").select(
        "symbol", "ts", F.abs("volume").alias("abs_volume"))


def sliding_window_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.sliding_window_agg(_ticks(spark, data_dir, "symbol", "ts"))


def tumbling_window_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.tumbling_window_agg(_ticks(spark, data_dir, "symbol", "ts"))


def moving_avg_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.moving_avg_close(_ticks(spark, data_dir, "symbol", "ts", "close"))


def window_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.window_profit(_ticks(spark, data_dir, "symbol", "ts", "open", "close"))


def traded_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.traded_volume(_ticks(spark, data_dir, "symbol", "ts", "volume"))


def arrival_time_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.arrival_time_agg(_ticks(spark, data_dir, "symbol", "arrival_ts", "volume"))


def vwap_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.vwap_window(_ticks(spark, data_dir, "symbol", "ts", "high", "low", "close", "volume"))


def top_profit_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaders.top_symbol(window_profit(spark, data_dir), "profit")


def top_volume_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaders.top_symbol(traded_volume(spark, data_dir), "total_volume")


def record_profit_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaders.running_record(top_profit_symbol(spark, data_dir))


def record_volume_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaders.running_record(top_volume_symbol(spark, data_dir))


def record_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaders.record_changes(top_profit_symbol(spark, data_dir))


def record_volume_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows in which a new traded-volume record was set."""
    return leaders.record_changes(top_volume_symbol(spark, data_dir))


def leader_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding windows led by each symbol by profit, and their share of all windows."""
    return leaders.leader_share(top_profit_symbol(spark, data_dir))


def announce_leader(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """One line per window naming the record holder, written as text to ``path`` (a new folder if not given)."""
    lines = materialize(leaders.announce(record_profit_symbol(spark, data_dir), leaders.PROFIT_LABEL), "announcements")
    sinks.write_lines(lines, path or f"{new_work_dir(spark, 'announced')}/lines")
    return lines


def leader_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaders.leader_streaks(top_profit_symbol(spark, data_dir))


def profit_rank_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaders.rank_in_window(window_profit(spark, data_dir), "profit")


def daily_top_k_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaders.daily_top_k_volume(_ticks(spark, data_dir, "symbol", "ts", "volume"))
