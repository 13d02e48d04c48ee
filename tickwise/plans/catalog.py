"""All named queries of the library, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickwise.plans import archive, feed, jobs, windowed

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    return {
        "symbol_prices": windowed.symbol_prices,
        "absolute_volume": windowed.absolute_volume,
        "sliding_window_agg": windowed.sliding_window_agg,
        "tumbling_window_agg": windowed.tumbling_window_agg,
        "arrival_time_agg": windowed.arrival_time_agg,
        "moving_avg_close": windowed.moving_avg_close,
        "window_profit": windowed.window_profit,
        "traded_volume": windowed.traded_volume,
        "vwap_window": windowed.vwap_window,
        "top_profit_symbol": windowed.top_profit_symbol,
        "top_volume_symbol": windowed.top_volume_symbol,
        "record_profit_symbol": windowed.record_profit_symbol,
        "record_volume_symbol": windowed.record_volume_symbol,
        "record_changes": windowed.record_changes,
        "record_volume_changes": windowed.record_volume_changes,
        "leader_share": windowed.leader_share,
        "announce_leader": windowed.announce_leader,
        "leader_streaks": windowed.leader_streaks,
        "profit_rank_per_window": windowed.profit_rank_per_window,
        "daily_top_k_volume": windowed.daily_top_k_volume,
        "raw_payloads": feed.raw_payloads,
        "subscribed_messages": feed.subscribed_messages,
        "decode_ticks": feed.decode_ticks,
        "parse_tick_time": feed.parse_tick_time,
        "decode_error_summary": feed.decode_error_summary,
        "schema_drift_report": feed.schema_drift_report,
        "duplicate_message_report": feed.duplicate_message_report,
        "consumer_lag": feed.consumer_lag,
        "resume_from_committed_offsets": feed.resume_from_committed_offsets,
        "out_of_order_report": feed.out_of_order_report,
        "approx_distinct_symbols_hourly": feed.approx_distinct_symbols_hourly,
        "dedupe_ticks": archive.dedupe_ticks,
        "validate_ticks": archive.validate_ticks,
        "symbol_variants": archive.symbol_variants,
        "unknown_symbol_ticks": archive.unknown_symbol_ticks,
        "enrich_ticks": archive.enrich_ticks,
        "record_profit_by_asset_class": archive.record_profit_by_asset_class,
        "asset_class_hourly_volume": archive.asset_class_hourly_volume,
        "volume_rollup": archive.volume_rollup,
        "stale_symbols": archive.stale_symbols,
        "watchlist_filter": archive.watchlist_filter,
        "watchlist_entry_price": archive.watchlist_entry_price,
        "watchlist_performance": archive.watchlist_performance,
        "ohlcv_bars_10m": archive.ohlcv_bars_10m,
        "daily_symbol_summary": archive.daily_symbol_summary,
        "latest_price_per_symbol": archive.latest_price_per_symbol,
        "late_tick_report": archive.late_tick_report,
        "late_window_corrections": archive.late_window_corrections,
        "trading_sessions": archive.trading_sessions,
        "session_profit": archive.session_profit,
        "gap_report": archive.gap_report,
        "arrival_delay_quantiles": archive.arrival_delay_quantiles,
        "approx_profit_quantiles": archive.approx_profit_quantiles,
        "heavy_hitter_symbols": archive.heavy_hitter_symbols,
        "sampled_ticks": archive.sampled_ticks,
        "minute_returns": archive.minute_returns,
        "rolling_volatility": archive.rolling_volatility,
        "price_spikes": archive.price_spikes,
        "ema_close": archive.ema_close,
        "bollinger_bands": archive.bollinger_bands,
        "sma_crossover_signals": archive.sma_crossover_signals,
        "rsi_14": archive.rsi_14,
        "macd_signals": archive.macd_signals,
        "rolling_vwap_deviation": archive.rolling_vwap_deviation,
        "asset_class_index": archive.asset_class_index,
        "archive_backfill_job": archive.archive_backfill_job,
        "curated_bars_job": archive.curated_bars_job,
        "volume_pick_backtest_job": archive.volume_pick_backtest_job,
        "archive_thinning_job": archive.archive_thinning_job,
        "reread_repair_job": archive.reread_repair_job,
        "archive_replay_job": archive.archive_replay_job,
        "sma_length_search_job": archive.sma_length_search_job,
        "volume_trend_study_job": archive.volume_trend_study_job,
        "watchlist_risk_job": archive.watchlist_risk_job,
        "max_drawdown": archive.max_drawdown,
        "volume_spikes": archive.volume_spikes,
        "return_correlation": archive.return_correlation,
        "correlated_symbol_groups": archive.correlated_symbol_groups,
        "symbol_clusters": archive.symbol_clusters,
        "volatility_regimes": archive.volatility_regimes,
        "next_window_volume_forecast": archive.next_window_volume_forecast,
        "return_direction_model": archive.return_direction_model,
        "moving_average_job": jobs.moving_average_job,
        "profit_job": jobs.profit_job,
        "volume_job": jobs.volume_job,
        "compacted_window_scores": jobs.compacted_window_scores,
        "watchlist_alert_job": jobs.watchlist_alert_job,
        "event_time_volume_job": jobs.event_time_volume_job,
        "decode_quarantine_job": jobs.decode_quarantine_job,
        "land_ticks_job": jobs.land_ticks_job,
        "streaming_dedup_messages": jobs.streaming_dedup_messages,
        "streaming_latest_price": jobs.streaming_latest_price,
        "read_tick_stream": jobs.read_tick_stream,
        "preview_stream": jobs.preview_stream,
        "write_window_text": jobs.write_window_text,
        "analysis_entry_point": jobs.analysis_entry_point,
    }
