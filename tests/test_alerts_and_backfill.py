"""Watchlist alerts over several batches, the archive backfill run twice, and scans across block borders."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir
from tickwise.operators import backfill, indicators
from tickwise.operators.scan import running_sum
from tickwise.plans import jobs as plans
from tickwise.sources.tables import read_ticks, read_watchlists
from tickwise.streaming import alerts
from tickwise.streaming.sources import landed_stream

CATCH_UP = {"availableNow": True}
START = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)


def _add_file(spark, folder, name, ticks):
    """One file of made-up messages: symbol, minute and close."""
    rows = [(None, ('{"symbol":"%s","timestamp":"%s","priceData":{"close":%s}}'
                    % (s, (START + dt.timedelta(minutes=m)).strftime("%Y-%m-%d %H:%M:%S"), c)).encode(), "t", 0, 100 * name + i, START, 1)
            for i, (s, m, c) in enumerate(ticks)]
    schema = ("key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/staged/{name}")
    part = [f for f in os.listdir(f"{folder}/staged/{name}") if f.endswith(".parquet")][0]
    os.makedirs(f"{folder}/log", exist_ok=True)
    os.link(f"{folder}/staged/{name}/{part}", f"{folder}/log/{name}.parquet")


def test_late_ticks_correct_alerts(spark, scratch_dir):
    lists = spark.createDataFrame([(1, "A", START, None), (1, "A", START, None), (2, "A", START, START + dt.timedelta(minutes=90)),
                                   (3, "B", START + dt.timedelta(minutes=10), None)],
                                  "watchlist_id bigint, symbol string, added_at timestamp, removed_at timestamp")

    def after(name, *ticks):
        _add_file(spark, scratch_dir, name, ticks)
        run = alerts.start_alerts(landed_stream(spark, f"{scratch_dir}/log"), lists, f"{scratch_dir}/job", trigger=CATCH_UP)
        run.await_all()
        return sorted((r.watchlist_id, r.entry_close, int((r.alert_ts.replace(tzinfo=None) - START.replace(tzinfo=None)).total_seconds() / 60),
                       r.alert_close) for r in alerts.read_alerts(spark, run.paths["alerts"]).collect())

    assert after(0, ("A", 5, 100), ("A", 30, 104), ("B", 9, 1), ("B", 11, 50)) == []
    # Entry 2 is over by the time the price has moved.
    assert after(1, ("A", 200, 106), ("B", 12, 51)) == [(1, 100.0, 200, 106.0)]
    # A late tick between the two raises the alert earlier, for both entries.
    assert after(2, ("A", 80, 94)) == [(1, 100.0, 80, 94.0), (2, 100.0, 80, 94.0)]
    # A late first tick changes the price that all others are compared with.
    assert after(3, ("A", 1, 99), ("C", 1, 1)) == [(1, 99.0, 30, 104.0), (2, 99.0, 30, 104.0)]
    assert after(4, ("A", 0, 98.9), ("A", 300, 500)) == [(1, 98.9, 30, 104.0), (2, 98.9, 30, 104.0)]
    # Now nothing but the last ticks is far enough away.
    assert after(5, ("A", 0, 98), ("B", 5000, 60)) == [(1, 98.9, 30, 104.0), (2, 98.9, 30, 104.0), (3, 50.0, 5000, 60.0)]


def test_alerts_do_not_depend_on_batches(spark, scratch_dir):
    folder = data_dir("sf0.001")
    log = spark.read.parquet(f"{folder}/tick_messages.parquet")
    log.repartitionByRange(3, F.xxhash64("offset")).write.parquet(f"{scratch_dir}/log")
    run = alerts.start_alerts(landed_stream(spark, f"{scratch_dir}/log", max_files_per_trigger=1), read_watchlists(spark, folder),
                              f"{scratch_dir}/job", trigger=CATCH_UP)
    run.await_all()
    assert_same_rows(spark_rows(alerts.read_alerts(spark, run.paths["alerts"])), spark_rows(plans.watchlist_alert_job(spark, folder)))


def test_backfill_adds_nothing_twice(spark, scratch_dir):
    archive = read_ticks(spark, data_dir("odd"))
    kept = archive.where(F.coalesce(F.minute("ts") % 7 != 0, F.lit(True)))
    for _ in range(2):
        backfill.backfill(kept, archive, f"{scratch_dir}/added")
        added = spark.read.parquet(f"{scratch_dir}/added")
        assert added.count() == added.select("symbol", "ts").distinct().count() > 0
    whole = backfill.with_additions(kept, f"{scratch_dir}/added")
    assert backfill.missing_bars(whole, archive).isEmpty()
    assert added.join(kept, ["symbol", "ts"], "left_semi").isEmpty()


def test_vwap_frames_across_hours(spark):
    # Made-up bars around a full hour, one exactly ten minutes after another.
    seconds = [3000, 3001, 3400, 3599, 3600, 3601, 4000, 4199, 4200, 4201, 9000]
    rows = [("A", START + dt.timedelta(seconds=s), 10.0 + i, 8.0 + i % 3, 9.0 + i % 2, (-1) ** i * (i % 4)) for i, s in enumerate(seconds)]
    bars = spark.createDataFrame([(*r[:5], float(r[5])) for r in rows], "symbol string, ts timestamp, high double, low double, close double, volume double")
    got = {r.at: (r.vwap, r.spread) for r in indicators.rolling_vwap_deviation(bars).select(
        (F.unix_timestamp("ts") - int(START.timestamp())).alias("at"), "vwap", "spread").collect()}
    assert len(got) == len(seconds)
    for s in seconds:
        window = [r for r, t in zip(rows, seconds) if s - 600 < t <= s]
        weight = sum(abs(r[5]) for r in window)
        vwap, spread = got[s]
        assert spread == max(r[2] for r in window) - min(r[3] for r in window)
        assert vwap is None if not weight else math.isclose(vwap, sum((r[2] + r[3] + r[4]) / 3 * abs(r[5]) for r in window) / weight)


def test_running_sum_across_blocks(spark):
    rows = spark.createDataFrame([(k, i, float(i)) for k in ("a", None) for i in range(20)], "key string, i int, x double")
    got = running_sum(rows, "x", "i", F.floor(F.col("i") / 3), ["key"]).collect()
    assert len(got) == 40 and all(r.running_sum == r.i * (r.i + 1) / 2 for r in got)
