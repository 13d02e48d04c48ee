"""Queries over the typed tick archive, the symbol reference data and watchlists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.decode import decode_messages
from tickwise.operators import (backfill, backtest, bars, correlation, curation, indicators, models, quality, reference,
                                replay, rereads, series, sketches, studies, thinning, timing)
from tickwise.plans.windowed import top_volume_symbol, vwap_window, window_profit
from tickwise.session import materialize, new_work_dir
from tickwise.sources.tables import read_consumer_offsets, read_messages, read_symbols, read_ticks, read_watchlists
from tickwise.sources.versioned import VersionedTable

# The span the archive covers; bars outside it are flagged by validation.
SPAN_START = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)
SPAN_END = dt.datetime(2026, 3, 4, tzinfo=dt.timezone.utc)
# Reporting time of the staleness and watchlist reports: the end of the span.
AS_OF = SPAN_END
# Arrival cut-off of the late-data correction report.
CORRECTION_CUTOFF = dt.datetime(2026, 2, 17, tzinfo=dt.timezone.utc)


def dedupe_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dedupe_ticks(read_ticks(spark, data_dir))


def validate_ticks(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Ticks that break a rule go to ``folder``/quarantine, which is returned; the others to ``folder``/valid."""
    folder = folder or new_work_dir(spark, "validated-ticks")
    valid, flagged = quality.split_valid(read_ticks(spark, data_dir), SPAN_START, SPAN_END)
    valid.write.parquet(f"{folder}/valid")
    flagged.write.parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine")


def symbol_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.symbol_variants(read_ticks(spark, data_dir), read_symbols(spark, data_dir))


def unknown_symbol_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unknown_symbol_ticks(read_ticks(spark, data_dir), read_symbols(spark, data_dir))


def record_profit_by_asset_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The never-reset profit record kept separately inside each asset class."""
    from tickwise.operators import leaders

    scores = window_profit(spark, data_dir).join(read_symbols(spark, data_dir).select("symbol", "asset_class"),
                                                 "symbol")
    top = leaders.top_symbol(scores, "profit", keys=["asset_class"])
    return leaders.running_record(top, keys=["asset_class"])


def enrich_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return reference.enrich_ticks(read_ticks(spark, data_dir), read_symbols(spark, data_dir))


def asset_class_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return reference.asset_class_hourly_volume(read_ticks(spark, data_dir), read_symbols(spark, data_dir))


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reference.volume_rollup(read_ticks(spark, data_dir), read_symbols(spark, data_dir))


def stale_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return reference.stale_symbols(read_ticks(spark, data_dir), read_symbols(spark, data_dir), AS_OF)


def watchlist_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return reference.watchlist_filter(read_ticks(spark, data_dir), read_watchlists(spark, data_dir))


def watchlist_entry_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return reference.watchlist_entry_price(read_watchlists(spark, data_dir), dedupe_ticks(spark, data_dir))


def watchlist_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reference.watchlist_performance(read_watchlists(spark, data_dir), dedupe_ticks(spark, data_dir), AS_OF)


def ohlcv_bars_10m(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars.ohlcv_bars(dedupe_ticks(spark, data_dir))


def daily_symbol_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars.daily_summary(dedupe_ticks(spark, data_dir))


def latest_price_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars.latest_price(dedupe_ticks(spark, data_dir))


def late_tick_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return timing.late_tick_report(read_ticks(spark, data_dir))


def late_window_corrections(spark: SparkSession, data_dir: str, scores_path: str | None = None) -> DataFrame:
    """Window profits changed by late ticks, which are also put into the versioned table of scores at ``scores_path``.

    If that table doesn't exist yet, it starts with the scores of the cut-off time.
    """
    ticks = read_ticks(spark, data_dir)
    changes = materialize(timing.late_window_corrections(ticks, CORRECTION_CUTOFF), "window-corrections")
    scores = VersionedTable(spark, scores_path or new_work_dir(spark, "window-scores"))
    stored = scores.read() if scores.latest()[0] else timing.scores_at(ticks, CORRECTION_CUTOFF)
    scores.publish(timing.upsert_window_scores(stored, changes))
    return changes


def trading_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return timing.trading_sessions(read_ticks(spark, data_dir))


def session_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return timing.session_profit(read_ticks(spark, data_dir))


def gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return timing.gap_report(read_ticks(spark, data_dir))


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return timing.arrival_delay_quantiles(read_ticks(spark, data_dir))


def approx_profit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.profit_quantiles(window_profit(spark, data_dir))


def heavy_hitter_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.heavy_hitters(read_ticks(spark, data_dir))


def sampled_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.sample_ticks(read_ticks(spark, data_dir))


def minute_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.minute_returns(dedupe_ticks(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.rolling_volatility(minute_returns(spark, data_dir))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.price_spikes(dedupe_ticks(spark, data_dir))


def ema_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.ema_close(dedupe_ticks(spark, data_dir))


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.bollinger_bands(dedupe_ticks(spark, data_dir))


def sma_crossover_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.sma_crossover_signals(dedupe_ticks(spark, data_dir))


def rsi_14(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.rsi(dedupe_ticks(spark, data_dir))


def macd_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.macd_signals(dedupe_ticks(spark, data_dir))


def rolling_vwap_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each bar's close lies from its symbol's VWAP of the last 10 minutes."""
    return indicators.rolling_vwap_deviation(dedupe_ticks(spark, data_dir))


def asset_class_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """A price index per asset class, the yardstick for single symbols."""
    return indicators.asset_class_index(dedupe_ticks(spark, data_dir), read_symbols(spark, data_dir))


def archive_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the bars that the message log holds and the archive lacks; returns what was added."""
    decoded = decode_messages(read_messages(spark, data_dir), keep=["timestamp"]).where(F.col("error").isNull())
    additions = f"{new_work_dir(spark, 'archive-additions')}/ticks"
    backfill.backfill(read_ticks(spark, data_dir), decoded.withColumnRenamed("timestamp", "arrival_ts"), additions)
    return spark.read.parquet(additions)


def curated_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean bar archive: repaired ticks, one per listed symbol and time; rejected ticks are quarantined."""
    clean, _ = curation.curate(read_ticks(spark, data_dir), read_symbols(spark, data_dir), SPAN_START, SPAN_END,
                               new_work_dir(spark, "curated-bars"))
    return clean


def volume_pick_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade every window's most traded symbol on past data; the trade list and the final equity are written."""
    folder = new_work_dir(spark, "volume-pick-backtest")
    backtest.backtest_picks(top_volume_symbol(spark, data_dir), vwap_window(spark, data_dir)).write.parquet(f"{folder}/trades")
    trades = spark.read.parquet(f"{folder}/trades")
    backtest.final_equity(trades).coalesce(1).write.json(f"{folder}/final-equity")
    return trades


def archive_thinning_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Keep the last week's bars, merge those of the week before per 10 minutes and older ones per day.

    The thinned archive is published in one step as a new version of the table at ``path``.
    """
    archive = VersionedTable(spark, path or new_work_dir(spark, "thinned-archive"))
    return archive.publish(thinning.thin(thinning.single_bars(dedupe_ticks(spark, data_dir)), AS_OF))


def reread_repair_job(spark: SparkSession, data_dir: str, scores_path: str | None = None) -> DataFrame:
    """Windows whose profit counts messages twice since the profit reader was set back; the stored scores are put right.

    The scores lie in a versioned table at ``scores_path``; if it doesn't
    exist yet, it starts with what the reader had computed.
    """
    decoded = decode_messages(read_messages(spark, data_dir), keep=["topic", "partition", "offset", "timestamp"])
    ticks = decoded.where(F.col("error").isNull()).withColumnRenamed("timestamp", "arrival_ts")
    commits = read_consumer_offsets(spark, data_dir).where(F.col("group_id") == "profit-reader")
    windows = materialize(rereads.profits_as_read(ticks, commits), "profits-as-read")
    wrong = windows.where(F.col("reads") > F.col("ticks"))
    scores = VersionedTable(spark, scores_path or new_work_dir(spark, "profit-scores"))
    if not scores.latest()[0]:
        scores.publish(windows.select("window_start", "window_end", "symbol", F.col("wrong_profit").alias("profit")))
    rereads.repair_scores(scores, wrong)
    return wrong


def archive_replay_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The archive as messages of the topic ``bars.replay``; what can't be sent lies in ``folder``/unsent."""
    messages, _ = replay.replay(read_ticks(spark, data_dir), "bars.replay", folder or new_work_dir(spark, "replay"))
    return messages.select("key", "value", "timestamp")


def _clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(series.clean_bars(dedupe_ticks(spark, data_dir).select("symbol", "ts", "open", "close")), "clean-bars")


def sma_length_search_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Gain of every pair of moving-average lengths per symbol; the best pairs go to ``folder``/best."""
    folder = folder or new_work_dir(spark, "sma-lengths")
    studies.sma_length_search(_clean_bars(spark, data_dir)).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    studies.best_lengths(pairs).write.parquet(f"{folder}/best")
    return pairs


def volume_trend_study_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do prices that move on exceptional volume keep moving that way more often than others?"""
    return studies.volume_trend_study(_clean_bars(spark, data_dir), volume_spikes(spark, data_dir))


def watchlist_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each watchlist may lose in a bad hour, judged by the past hours of its symbols."""
    return studies.watchlist_risk(_clean_bars(spark, data_dir), read_watchlists(spark, data_dir), AS_OF)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.max_drawdown(dedupe_ticks(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.volume_spikes(dedupe_ticks(spark, data_dir))


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.return_correlation(dedupe_ticks(spark, data_dir))


def correlated_symbol_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.correlated_groups(correlation.return_correlation(dedupe_ticks(spark, data_dir)))


# Training windows end here; the last week of the span is forecast.
FORECAST_START = dt.datetime(2026, 2, 24, tzinfo=dt.timezone.utc)


def symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.symbol_clusters(dedupe_ticks(spark, data_dir), read_symbols(spark, data_dir))


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.volatility_regimes(minute_returns(spark, data_dir))


def next_window_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    from tickwise.plans.windowed import traded_volume

    return models.next_window_volume_forecast(traded_volume(spark, data_dir), FORECAST_START)


def return_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.return_direction_model(dedupe_ticks(spark, data_dir), FORECAST_START)
