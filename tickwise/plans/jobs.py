"""Streaming jobs run as replays of the landed message log.

Each query starts a job on ``tick_messages`` read as a file stream, lets it
catch up (``availableNow``) in a fresh folder below the session's checkpoint
root, and returns what the job wrote, so a replay can be compared with the
batch queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.plans.feed import EXAMPLE_TOPICS
from tickwise.schemas import LANDED_SCHEMA, MESSAGE_SCHEMA
from tickwise.session import new_work_dir
from tickwise.sources.tables import read_watchlists, table_path
from tickwise.streaming import alerts, jobs, sinks
from tickwise.streaming.changelog import latest_per_key, read_records
from tickwise.streaming.sources import landed_stream

CATCH_UP = {"availableNow": True}
ALL_TOPICS = "bars.crypto,bars.equity,bars.fx"


def _messages(spark: SparkSession, data_dir: str, topics: str | None = None) -> DataFrame:
    return landed_stream(spark, table_path(data_dir, "tick_messages"), topics)


def _run_analysis(spark: SparkSession, data_dir: str, number: int) -> DataFrame:
    run = jobs.start_analysis(_messages(spark, data_dir), number, new_work_dir(spark, f"analysis{number}"),
                              trigger=CATCH_UP)
    run.await_all()
    return jobs.read_scores(spark, run.paths["partials"], jobs.ANALYSES[number])


def moving_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving average of close per symbol and arrival-time window, from the stream."""
    return _run_analysis(spark, data_dir, 1)


def profit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit per symbol and arrival-time window, from the stream."""
    return _run_analysis(spark, data_dir, 2)


def volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traded volume per symbol and arrival-time window, from the stream."""
    return _run_analysis(spark, data_dir, 3)


def compacted_window_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three measures per arrival-time window and symbol, from the table that replaces the batches' partial sums."""
    run = jobs.start_window_scores(_messages(spark, data_dir), new_work_dir(spark, "window-scores"), trigger=CATCH_UP)
    run.await_all()
    table = jobs.window_sums_table(spark, run.paths["sums"])
    table.compact()
    return jobs.window_scores(table.read())


def watchlist_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watchlist entries whose price has moved 5 percent since they were added, with the tick that showed it."""
    run = alerts.start_alerts(_messages(spark, data_dir), read_watchlists(spark, data_dir),
                              new_work_dir(spark, "watchlist-alerts"), trigger=CATCH_UP)
    run.await_all()
    return alerts.read_alerts(spark, run.paths["alerts"])


def event_time_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume per closed bar-time window with a one-minute watermark, and the ticks that came too late for it."""
    run = jobs.start_event_time_volume(_messages(spark, data_dir), new_work_dir(spark, "event-time-volume"),
                                       trigger=CATCH_UP)
    run.await_all()
    return jobs.read_event_time_volume(spark, run.paths)


def decode_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of undecodable messages written by the splitting job."""
    run = jobs.start_quarantine(_messages(spark, data_dir), new_work_dir(spark, "quarantine"), trigger=CATCH_UP)
    run.await_all()
    return spark.read.parquet(run.paths["quarantine"]).select(*jobs.QUARANTINE_COLUMNS)


def land_ticks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tick table landed exactly once per record."""
    run = jobs.start_landing(_messages(spark, data_dir), new_work_dir(spark, "landing"), trigger=CATCH_UP)
    run.await_all()
    return read_records(spark, run.paths["ticks"], LANDED_SCHEMA)


def streaming_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message log with each record once."""
    run = jobs.start_dedup(_messages(spark, data_dir), new_work_dir(spark, "dedup"), trigger=CATCH_UP)
    run.await_all()
    return read_records(spark, run.paths["messages"], MESSAGE_SCHEMA)


def streaming_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest bar per symbol kept by the stateful job."""
    run = jobs.start_latest_price(_messages(spark, data_dir), new_work_dir(spark, "latest"), trigger=CATCH_UP)
    run.await_all()
    return jobs.read_latest_prices(spark, run.paths["latest"])


def read_tick_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The example topic list read as a stream until caught up."""
    work = new_work_dir(spark, "subscribe")
    query = (_messages(spark, data_dir, EXAMPLE_TOPICS).writeStream.format("parquet")
             .option("path", f"{work}/messages").option("checkpointLocation", f"{work}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{work}/messages")


def preview_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the console preview showed for each micro-batch."""
    run = jobs.start_preview(_messages(spark, data_dir), new_work_dir(spark, "preview"), trigger=CATCH_UP)
    run.await_all()
    return spark.read.parquet(run.paths["preview"])


def write_window_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving averages written as one text folder per window, read back."""
    from tickwise.plans.windowed import moving_avg_close

    path = f"{new_work_dir(spark, 'window-text')}/text"
    sinks.write_window_text(sinks.window_lines(moving_avg_close(spark, data_dir), "avg_close"), path)
    return sinks.read_window_text(spark, path)


def analysis_entry_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """The command entry run for the profit analysis over the landed log."""
    from tickwise.cli import run_analysis

    run = run_analysis(spark, "landed", ALL_TOPICS, "2", landed_path=table_path(data_dir, "tick_messages"),
                       work_dir=new_work_dir(spark, "entry"), trigger=CATCH_UP)
    run.await_all()
    return latest_per_key(spark.read.parquet(run.paths["announcements"]), ["window_end"])
