"""Thinning, replay, repair of rereads and the archive studies, with what they write; small rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir
from tickwise.functions.decode import decode_messages
from tickwise.operators import metrics, replay, rereads, series, studies, thinning
from tickwise.plans import archive
from tickwise.schemas import ARCHIVE_SCHEMA, MESSAGE_SCHEMA, TICK_COLUMNS
from tickwise.sources.tables import read_ticks
from tickwise.sources.versioned import VersionedTable

NIGHT = dt.datetime(2026, 3, 4)
T0 = dt.datetime(2026, 2, 2, 12)


def _minutes(n):
    return T0 + dt.timedelta(minutes=n)


def test_a_failed_version_leaves_the_old_one(spark, scratch_dir):
    table = VersionedTable(spark, f"{scratch_dir}/table")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.publish(spark.range(3))
    with pytest.raises(Exception, match="halfway"):
        table.publish(spark.range(9).select(F.when(F.col("id") < 5, F.col("id")).otherwise(
            F.raise_error(F.lit("halfway")).cast("long")).alias("id")))
    assert table.latest()[0] == 1 and table.read().count() == 3
    assert table.publish(table.read().where("id > 0")).count() == 2


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_thinning_in_steps_equals_thinning_at_once(spark, scale):
    bars = thinning.single_bars(archive.dedupe_ticks(spark, data_dir(scale))).persist()
    later = NIGHT + dt.timedelta(days=5)
    once = thinning.thin(bars, NIGHT).persist()
    assert {r.resolution for r in once.select("resolution").distinct().collect()} == {"bar", "10m", "1d"}
    assert_same_rows(spark_rows(thinning.thin(once, NIGHT)), spark_rows(once))
    assert_same_rows(spark_rows(thinning.thin(once, later)), spark_rows(thinning.thin(bars, later)))
    totals = [F.sum("bars").alias("bars"), F.sum("volume").alias("volume")]
    assert_same_rows(spark_rows(once.groupBy("symbol").agg(*totals)), spark_rows(bars.groupBy("symbol").agg(*totals)))
    assert thinning.thin(bars.limit(0), NIGHT).isEmpty()
    with pytest.raises(ValueError):
        thinning.thin(bars, NIGHT + dt.timedelta(hours=1))


def test_message_text_and_reasons(spark, scratch_dir):
    bar = (32095.15, 32205.65, 32067.25, 32186.85, -878.3228)
    nan, inf = float("nan"), float("inf")
    rows = [("KRVX", dt.datetime(2026, 2, 2, 0, 8, 38), *bar, T0),
            ('a"\\\n\x1f/é', None, 1e7, nan, 0.0, -0.0, 2e-4, T0),
            (None, T0, *bar, _minutes(1)),
            ("A", T0, None, *bar[1:], T0), ("B", T0, inf, *bar[1:], T0), ("C", T0, *bar, None),
            ("D", T0 + dt.timedelta(microseconds=1), *bar, T0)]
    messages, unsent = replay.replay(spark.createDataFrame(rows, ARCHIVE_SCHEMA), "again", f"{scratch_dir}/replay")
    found = {None if r.key is None else bytes(r.key).decode(): bytes(r.value).decode() for r in messages.collect()}
    assert found["KRVX"] == ('{"symbol":"KRVX","timestamp":"2026-02-02 00:08:38","priceData":{"close":32186.85,'
                             '"high":32205.65,"low":32067.25,"open":32095.15,"volume":-878.3228}}')
    assert found['a"\\\n\x1f/é'] == ('{"symbol":"a\\"\\\\\\n\\u001F/é","timestamp":null,"priceData":{"close":-0.0,'
                                     '"high":"NaN","low":0.0,"open":1.0E7,"volume":2.0E-4}}')
    assert found[None].startswith('{"symbol":null,"timestamp":"2026-02-02 12:00:00"') and len(found) == 3
    assert {r.symbol: r.reason for r in unsent.collect()} == {
        "A": "missing_measure", "B": "infinite_measure", "C": "missing_arrival", "D": "inexact_timestamp"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_replayed_ticks_decode_to_themselves_in_order(spark, scratch_dir, scale):
    ticks = read_ticks(spark, data_dir(scale))
    messages, unsent = replay.replay(ticks, "again", f"{scratch_dir}/replay", partitions=3)
    assert set(messages.columns) == set(MESSAGE_SCHEMA.names)
    decoded = decode_messages(messages, keep=["timestamp"])
    assert decoded.where("error is not null").isEmpty()
    sent = ticks.where(replay.unsendable().isNull())
    back = decoded.select(*TICK_COLUMNS, F.col("timestamp").alias("arrival_ts"))
    assert_same_rows(spark_rows(back), spark_rows(sent))
    assert_same_rows(spark_rows(metrics.arrival_time_agg(back)), spark_rows(metrics.arrival_time_agg(sent)))
    assert messages.count() + unsent.count() == ticks.count()
    for _, part in messages.select("partition", "offset", "timestamp").toPandas().groupby("partition"):
        part = part.sort_values("offset")
        assert list(part["offset"]) == list(range(len(part))) and part["timestamp"].is_monotonic_increasing


def test_reads_are_counted_across_blocks(spark):
    positions = [0, 4, 9, 2, 2, 7, 12, 12, 5, 30]
    commits = spark.createDataFrame([("t", 0, _minutes(i), p) for i, p in enumerate(positions)] + [("t", 0, T0, 0)],
                                    "topic string, partition int, committed_at timestamp, committed_offset bigint")
    records = spark.range(40).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"))
    records = records.unionByName(records.withColumn("partition", F.lit(1)))
    wanted = {o: n for o in range(40) if (n := sum(a <= o < b for a, b in zip(positions, positions[1:])))}
    for block in (3, 1_000_000):
        found = rereads.count_reads(records, commits, block).collect()
        assert {r.offset: r.reads for r in found} == wanted and len(found) == len(wanted)
    assert rereads.count_reads(records, commits.limit(0)).isEmpty()


def test_corrections_and_quarantine_lie_where_they_were_asked_for(spark, scratch_dir):
    changes = archive.late_window_corrections(spark, data_dir("sf0.01"), f"{scratch_dir}/scores")
    stored = {(r.window_start, r.symbol): r.profit
              for r in VersionedTable(spark, f"{scratch_dir}/scores").read().collect()}
    rows = changes.collect()
    assert rows and all(stored[r.window_start, r.symbol] == pytest.approx(r.new_profit, nan_ok=True)
                        for r in rows if r.new_profit is not None)
    flagged = archive.validate_ticks(spark, data_dir("sf0.01"), f"{scratch_dir}/checked")
    valid = spark.read.parquet(f"{scratch_dir}/checked/valid")
    assert_same_rows(spark_rows(spark.read.parquet(f"{scratch_dir}/checked/quarantine")), spark_rows(flagged))
    assert 0 < valid.count() < read_ticks(spark, data_dir("sf0.01")).count()


def test_misprints_go_at_every_chunk_border(spark):
    closes = [9.0, 1.0, 1.0, 2.5, 1.0, 0.4, 1.0, 2.0, 1.0, 3.0, 3.0, 1.0, 1.0, 0.1]
    bars = spark.createDataFrame([("A", _minutes(i), c) for i, c in enumerate(closes)], "symbol string, ts timestamp, close double")
    for size in (1, 2, 3, 5, 4096):
        kept = [r.close for r in series.clean_bars(bars, size).orderBy("ts").collect()]
        assert kept == [c for i, c in enumerate(closes) if i not in (3, 5)]


def test_short_and_flat_series_give_defined_studies(spark):
    bars = spark.createDataFrame([("A", _minutes(i), 2.0, 2.0) for i in range(12)] + [("B", T0, 1.0, 2.0)],
                                 "symbol string, ts timestamp, open double, close double")
    found = studies.sma_length_search(bars).collect()
    assert [tuple(r) for r in found] == [("A", 5, 10, 2, 0, 0, 0.0, 0.0)]
    assert studies.best_lengths(studies.sma_length_search(bars)).first().short == 5
    assert studies.volume_trend_study(bars, bars.select("symbol", "ts").limit(0)).isEmpty()
    lists = spark.createDataFrame([(1, "A", T0, None), (1, "A", T0, None), (2, "B", T0, T0), (3, "Z", T0, None)],
                                  "watchlist_id bigint, symbol string, added_at timestamp, removed_at timestamp")
    assert {tuple(r) for r in studies.watchlist_risk(bars, lists, NIGHT).collect()} == {(1, 1, 0, None, None), (3, 1, 0, None, None)}
