"""Streaming jobs: equal to the batch plans, independent of batching, restart-safe."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir
from tickwise.cli import run_analysis
from tickwise.functions.decode import decode_messages
from tickwise.operators import metrics
from tickwise.schemas import LANDED_SCHEMA
from tickwise.streaming import jobs
from tickwise.streaming.changelog import BATCH_COLUMN, read_records
from tickwise.streaming.sources import landed_stream

CATCH_UP = {"availableNow": True}


@pytest.fixture(scope="module")
def split_log(spark, tmp_path_factory):
    """The sf0.001 message log cut into four files, to be read one file per batch."""
    folder = str(tmp_path_factory.mktemp("log"))
    messages = spark.read.parquet(f"{data_dir('sf0.001')}/tick_messages.parquet")
    ordered = messages.withColumn("_part", F.floor(F.col("offset") % 4))
    for part in range(4):
        ordered.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(f"{folder}/p{part}")
    flat = f"{folder}/all"
    os.makedirs(flat)
    for part in range(4):
        sub = f"{folder}/p{part}"
        name = [f for f in os.listdir(sub) if f.endswith(".parquet")][0]
        os.link(f"{sub}/{name}", f"{flat}/part-{part}.parquet")
    return flat


def _batch_profit(spark, path):
    decoded = decode_messages(spark.read.parquet(path), keep=["timestamp"])
    good = decoded.where(F.col("error").isNull())
    return metrics.window_profit(good, time_col="timestamp")


def test_profit_job_equals_batch_over_several_batches(spark, split_log, scratch_dir):
    stream = landed_stream(spark, split_log, max_files_per_trigger=1)
    run = jobs.start_analysis(stream, 2, scratch_dir, trigger=CATCH_UP)
    run.await_all()
    batches = spark.read.parquet(run.paths["partials"]).select(BATCH_COLUMN).distinct().count()
    assert batches == 4
    got = spark_rows(jobs.read_scores(spark, run.paths["partials"], jobs.PROFIT))
    assert_same_rows(got, spark_rows(_batch_profit(spark, split_log)))
    announced = spark.read.parquet(run.paths["announcements"])
    assert announced.where(~F.col("line").startswith("Most Profitable stock: ")).count() == 0


def test_moving_average_job_sends_only_the_shown_messages_to_the_console(spark, split_log, scratch_dir, capsys):
    _check_message_preview(jobs.start_analysis(landed_stream(spark, split_log), 1, scratch_dir, trigger=CATCH_UP, preview_rows=3),
                           capsys, 3)


def test_profit_job_sends_only_the_shown_messages_to_the_console(spark, split_log, scratch_dir, capsys):
    _check_message_preview(jobs.start_analysis(landed_stream(spark, split_log), 2, scratch_dir, trigger=CATCH_UP, preview_rows=3), capsys, 3)


def test_volume_job_sends_only_the_shown_messages_to_the_console(spark, split_log, scratch_dir, capsys):
    _check_message_preview(jobs.start_analysis(landed_stream(spark, split_log), 3, scratch_dir, trigger=CATCH_UP, preview_rows=3), capsys, 3)


def test_entry_point_sends_only_the_shown_messages_to_the_console(spark, split_log, scratch_dir, capsys):
    _check_message_preview(run_analysis(spark, "landed", "bars.crypto,bars.equity,bars.fx", "2", landed_path=split_log, work_dir=scratch_dir,
                                        trigger=CATCH_UP, preview_rows=3), capsys, 3)


def _check_message_preview(run, capsys, rows):
    run.await_all()
    shown = [line for line in capsys.readouterr().out.splitlines() if '"priceData"' in line]
    assert len(shown) == rows
    # Spark's own console sink would collect whole batches.
    assert not any("ConsoleTable" in query.lastProgress.sink.description for query in run.queries)


def _counted(messages, reads):
    """The same messages; ``reads`` goes up by one each time that a message's value is computed."""
    def same(value):
        reads.add(1)
        return value

    return messages.withColumn("value", F.udf(same, "binary")("value"))


def test_profit_job_reads_each_message_once(spark, split_log, scratch_dir):
    reads = spark.sparkContext.accumulator(0)
    jobs.start_analysis(_counted(landed_stream(spark, split_log), reads), 2, scratch_dir, trigger=CATCH_UP, preview_rows=0).await_all()
    assert reads.value == spark.read.parquet(split_log).count()


def test_volume_job_reads_each_message_once(spark, split_log, scratch_dir):
    reads = spark.sparkContext.accumulator(0)
    jobs.start_analysis(_counted(landed_stream(spark, split_log), reads), 3, scratch_dir, trigger=CATCH_UP, preview_rows=0).await_all()
    assert reads.value == spark.read.parquet(split_log).count()


def test_entry_point_reads_each_message_once(spark, split_log, scratch_dir, monkeypatch):
    reads = spark.sparkContext.accumulator(0)
    monkeypatch.setattr("tickwise.cli.landed_stream", lambda *args: _counted(landed_stream(*args), reads))
    run_analysis(spark, "landed", "bars.crypto,bars.equity,bars.fx", "2", landed_path=split_log, work_dir=scratch_dir,
                 trigger=CATCH_UP, preview_rows=0).await_all()
    assert reads.value == spark.read.parquet(split_log).count()


def test_volume_job_restart_adds_nothing(spark, split_log, scratch_dir):
    first = jobs.start_analysis(landed_stream(spark, split_log, max_files_per_trigger=2), 3, scratch_dir,
                                trigger=CATCH_UP)
    first.await_all()
    before = spark_rows(jobs.read_scores(spark, first.paths["partials"], jobs.VOLUME))
    again = jobs.start_analysis(landed_stream(spark, split_log, max_files_per_trigger=2), 3, scratch_dir,
                                trigger=CATCH_UP)
    again.await_all()
    after = spark_rows(jobs.read_scores(spark, again.paths["partials"], jobs.VOLUME))
    assert_same_rows(after, before)
    text = spark.read.text(first.paths["text"])
    assert text.where(~F.col("value").rlike(r"^\(.*,volume=.*\)$")).count() == 0
    lines = spark.read.parquet(again.paths["announcements"])
    assert lines.count() > 0
    assert lines.where(~F.col("line").startswith("Stock that can be purchased : ")).count() == 0


def test_landing_is_exactly_once(spark, split_log, scratch_dir):
    for _ in range(2):
        run = jobs.start_landing(landed_stream(spark, split_log, max_files_per_trigger=1), scratch_dir,
                                 trigger=CATCH_UP)
        run.await_all()
    def landed():
        return read_records(spark, run.paths["ticks"], LANDED_SCHEMA)

    before = spark_rows(landed())
    decoded = decode_messages(spark.read.parquet(split_log)).where(F.col("error").isNull())
    assert len(before) == decoded.select("topic", "partition", "offset").distinct().count()
    assert landed().groupBy("topic", "partition", "offset").count().where("count > 1").count() == 0
    # A fresh checkpoint with other batch borders re-reads everything and changes nothing.
    rerun = jobs.start_landing(landed_stream(spark, split_log, max_files_per_trigger=3), scratch_dir, trigger=CATCH_UP,
                               checkpoint=f"{scratch_dir}/other-checkpoint")
    rerun.await_all()
    assert rerun.queries[0].lastProgress["numInputRows"] > 0
    assert_same_rows(spark_rows(landed()), before)


def test_window_scores_over_merges_and_restarts(spark, split_log, scratch_dir, tmp_path):
    for name in sorted(os.listdir(split_log)):  # one more file before each restart
        os.makedirs(tmp_path / "log", exist_ok=True)
        os.link(f"{split_log}/{name}", tmp_path / "log" / name)
        run = jobs.start_window_scores(landed_stream(spark, str(tmp_path / "log")), scratch_dir, trigger=CATCH_UP, merge_every=2)
        run.await_all()
    table = jobs.window_sums_table(spark, run.paths["sums"])
    assert table.manifest()[0] == 2 and table.manifest()[2] == 3
    got = spark_rows(jobs.window_scores(table.read()))
    good = decode_messages(spark.read.parquet(split_log), keep=["timestamp"]).where(F.col("error").isNull())
    want = spark_rows(metrics.window_profit(good, time_col="timestamp"))
    assert_same_rows(got[list(want.columns)], want)
    volume = spark_rows(metrics.traded_volume(good, time_col="timestamp"))
    tumbling = got[[t.minute % 10 == 0 for t in got.window_start]]
    assert_same_rows(tumbling[list(volume.columns)], volume)


def test_quarantine_covers_every_bad_message(spark, split_log, scratch_dir):
    run = jobs.start_quarantine(landed_stream(spark, split_log, max_files_per_trigger=1), scratch_dir,
                                trigger=CATCH_UP)
    run.await_all()
    total = spark.read.parquet(split_log).count()
    good = spark.read.parquet(run.paths["ticks"]).count()
    bad = spark.read.parquet(run.paths["quarantine"]).count()
    assert good + bad == total
    counts = spark.read.parquet(run.paths["error_counts"]).agg(F.sum("messages")).first()[0]
    assert counts == bad


def test_latest_price_matches_batch(spark, split_log, scratch_dir):
    run = jobs.start_latest_price(landed_stream(spark, split_log, max_files_per_trigger=1), scratch_dir,
                                  trigger=CATCH_UP)
    run.await_all()
    got = spark_rows(jobs.read_latest_prices(spark, run.paths["latest"]))
    decoded = decode_messages(spark.read.parquet(split_log), keep=["topic", "partition", "offset", "timestamp"])
    ticks = decoded.where(F.col("error").isNull() & F.col("ts").isNotNull())
    bar = F.struct("ts", "open", "high", "low", "close", "volume", F.col("timestamp").alias("arrival_ts"))
    want = (ticks.groupBy("symbol").agg(F.max_by(bar, F.struct("ts", "timestamp", "topic", "partition", "offset"))
                                        .alias("b")).select("symbol", "b.*"))
    assert_same_rows(got, spark_rows(want))


def test_event_time_job_counts_late_ticks(spark, scratch_dir):
    # Made-up messages, one per micro-batch.
    rows = [
        ("t", 0, 1, '{"symbol":"A","timestamp":"2024-01-01 00:00:00","priceData":{"volume":-5}}'),
        ("t", 0, 2, '{"symbol":"A","timestamp":"2024-01-01 00:20:00","priceData":{"volume":2}}'),
        ("t", 0, 3, '{"symbol":"B","timestamp":"2024-01-01 00:25:00","priceData":{"volume":1}}'),
        # Late rows are judged against the watermark of the batch before, so
        # this one, two batches after the 00:20 tick, is dropped.
        ("t", 0, 4, '{"symbol":"A","timestamp":"2024-01-01 00:01:00","priceData":{"volume":7}}'),
        ("t", 0, 5, '{"symbol":"A","timestamp":"2024-01-01 00:02:00","priceData":{"volume":9}}'),
        ("t", 0, 6, '{"symbol":"Z","timestamp":"2024-01-01 02:00:00","priceData":{"volume":1}}'),
        ("t", 0, 7, '{"symbol":"Z","timestamp":"2024-01-01 02:00:30","priceData":{"volume":1}}'),
        # No tick of this window came in time.
        ("t", 0, 8, '{"symbol":"B","timestamp":"2024-01-01 01:00:00","priceData":{"volume":4}}'),
    ]
    folder = os.path.join(scratch_dir, "log")
    for i, row in enumerate(rows):
        frame = spark.createDataFrame([(None, row[3].encode(), row[0], row[1], row[2])],
                                      "key binary, value binary, topic string, partition int, offset long")
        frame = frame.select("*", F.lit("2024-01-01 03:00:00").cast("timestamp").alias("timestamp"),
                             F.lit(1).alias("timestampType"))
        frame.coalesce(1).write.parquet(f"{folder}/b{i}")
    flat = os.path.join(scratch_dir, "flat")
    os.makedirs(flat)
    for i in range(len(rows)):
        sub = f"{folder}/b{i}"
        name = [f for f in os.listdir(sub) if f.endswith(".parquet")][0]
        os.link(f"{sub}/{name}", f"{flat}/part-{i}.parquet")
        # The file source reads files in modification-time order.
        os.utime(f"{flat}/part-{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    run = jobs.start_event_time_volume(landed_stream(spark, flat, max_files_per_trigger=1),
                                       os.path.join(scratch_dir, "job"), trigger=CATCH_UP)
    run.await_all()
    got = {(r.window_start.hour, r.window_start.minute, r.symbol): (r.total_volume, r.ticks, r.late_ticks)
           for r in jobs.read_event_time_volume(spark, run.paths).collect()}
    assert got == {(0, 0, "A"): (5.0, 1, 2), (0, 20, "A"): (2.0, 1, 0), (0, 20, "B"): (1.0, 1, 0),
                   (1, 0, "B"): (None, 0, 1)}


def test_streaming_record_holder(spark, scratch_dir):
    from tickwise.streaming.records import run_record_holder_once

    # The nine golden ticks (made up for the test) plus a far-future sentinel
    # that moves the watermark past the last real window.
    ticks = [("BTC", "00:00:00", 100, 98, 10), ("ETH", "00:01:00", 50, 49, -30), ("BTC", "00:04:59", 98, 98, -10),
             ("BTC", "00:05:00", 98, 106, 5), ("ETH", "00:09:59", 49, 52, 5), ("ETH", "00:10:00", 52, 55, 20),
             ("LTC", "00:12:00", 20, 23, -20), ("XRP", "00:30:00", 1, 9, 35), ("LTC", "00:41:00", 23, 33, -36),
             ("ZZZ", "02:00:00", 1, 1, 0)]
    rows = []
    for i, (sym, t, o, c, v) in enumerate(ticks):
        text = ('{"symbol":"%s","timestamp":"2024-01-01 %s","priceData":{"open":%s,"close":%s,"volume":%s}}'
                % (sym, t, o, c, v))
        rows.append((None, text.encode(), "t", 0, i))
    frame = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
    frame = frame.select("*", F.lit("2024-01-01 03:00:00").cast("timestamp").alias("timestamp"),
                         F.lit(1).alias("timestampType"))
    log = os.path.join(scratch_dir, "log")
    frame.coalesce(1).write.parquet(log)
    run = run_record_holder_once(landed_stream(spark, log), os.path.join(scratch_dir, "rec"), "volume")
    got = [(r.window_end.minute, r.symbol, r.score)
           for r in spark.read.parquet(run.paths["records"]).orderBy("window_end").collect()]
    assert got == [(10, "ETH", 35.0), (20, "ETH", 35.0), (40, "ETH", 35.0), (50, "LTC", 36.0)]
    profit = run_record_holder_once(landed_stream(spark, log), os.path.join(scratch_dir, "profit"), "profit")
    lines = [r.line for r in spark.read.parquet(profit.paths["records"]).orderBy("window_end").collect()]
    assert lines == ["Most Profitable stock: null", "Most Profitable stock: BTC", "Most Profitable stock: BTC",
                     "Most Profitable stock: BTC", "Most Profitable stock: BTC", "Most Profitable stock: BTC",
                     "Most Profitable stock: LTC", "Most Profitable stock: LTC"]


def _golden_file(spark, folder, name, ticks, mtime):
    rows = []
    for i, (sym, t, o, c, v) in enumerate(ticks):
        text = ('{"symbol":"%s","timestamp":"2024-01-01 %s","priceData":{"open":%s,"close":%s,"volume":%s}}'
                % (sym, t, o, c, v))
        rows.append((None, text.encode(), "t", 0, mtime * 100 + i))
    frame = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
    frame = frame.select("*", F.lit("2024-01-01 03:00:00").cast("timestamp").alias("timestamp"),
                         F.lit(1).alias("timestampType"))
    out = os.path.join(folder, "staging", name)
    frame.coalesce(1).write.parquet(out)
    part = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
    target = os.path.join(folder, "log", f"{name}.parquet")
    os.makedirs(os.path.dirname(target), exist_ok=True)
    os.link(os.path.join(out, part), target)
    os.utime(target, (1_700_000_000 + mtime, 1_700_000_000 + mtime))


def test_leaders_restart_with_late_tick(spark, scratch_dir):
    from tickwise.streaming.records import run_record_holder_once

    # The golden ticks, made up for the test; then, after a restart, a late
    # tick for an already closed window and a far-future sentinel.
    golden = [("BTC", "00:00:00", 100, 98, 10), ("ETH", "00:01:00", 50, 49, -30),
              ("BTC", "00:04:59", 98, 98, -10), ("BTC", "00:05:00", 98, 106, 5),
              ("ETH", "00:09:59", 49, 52, 5), ("ETH", "00:10:00", 52, 55, 20),
              ("LTC", "00:12:00", 20, 23, -20), ("XRP", "00:30:00", 1, 9, 35),
              ("LTC", "00:41:00", 23, 33, -36)]
    _golden_file(spark, scratch_dir, "first", golden, 1)
    work = os.path.join(scratch_dir, "job")
    log = os.path.join(scratch_dir, "log")
    first = run_record_holder_once(landed_stream(spark, log), work, "profit")
    assert spark.read.parquet(first.paths["leaders"]).count() == 6
    _golden_file(spark, scratch_dir, "second", [("BTC", "00:02:00", 1, 999, 1), ("ZZZ", "02:00:00", 1, 1, 0)], 2)
    second = run_record_holder_once(landed_stream(spark, log), work, "profit")
    got = [(r.window_end.minute, r.symbol, r.score)
           for r in spark.read.parquet(second.paths["leaders"]).orderBy("window_end").collect()]
    assert got == [(5, "BTC", -1.0), (10, "BTC", 2.0), (15, "BTC", 8.0), (20, "ETH", 3.0),
                   (35, "XRP", 8.0), (40, "XRP", 8.0), (45, "LTC", 10.0), (50, "LTC", 10.0)]
    dropped = sum(op.numRowsDroppedByWatermark for p in second.queries[0].recentProgress
                  for op in (p.stateOperators or []))
    # The late tick belongs to two sliding windows, both already closed.
    assert dropped == 2
    records = [(r.window_end.minute, r.symbol, r.score)
               for r in spark.read.parquet(second.paths["records"]).orderBy("window_end").collect()]
    assert records == [(5, None, 0.0), (10, "BTC", 2.0), (15, "BTC", 8.0), (20, "BTC", 8.0),
                       (35, "BTC", 8.0), (40, "BTC", 8.0), (45, "LTC", 10.0), (50, "LTC", 10.0)]
