"""Tables that jobs keep: topic names as text, and window scores brought up to date."""

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir
from tickwise.operators import metrics, quality, timing
from tickwise.plans import windowed
from tickwise.schemas import LANDED_SCHEMA
from tickwise.sources.tables import read_ticks
from tickwise.streaming import sinks
from tickwise.streaming.changelog import append_new_records, read_records
from tickwise.streaming.merged_table import MergedTable, add_up

CUTOFF = dt.datetime(2026, 2, 17, tzinfo=dt.timezone.utc)


def test_topics_that_look_like_numbers_stay_apart(spark, scratch_dir):
    table = f"{scratch_dir}/ticks"
    for batch_id, topic in enumerate(["1", "01", "1"]):
        row = spark.createDataFrame([(topic, 0, 5)], "topic string, partition int, offset bigint")
        written = append_new_records(row.select("*", F.lit("A").alias("symbol")), table, batch_id, spark)
        assert written == (batch_id < 2)
    assert sorted(r.topic for r in read_records(spark, table, LANDED_SCHEMA).select("topic").collect()) == ["01", "1"]


def test_reruns_with_other_batches_keep_what_is_landed(spark, scratch_dir):
    def landed(run, *batches):
        for batch_id, offsets in enumerate(batches):
            rows = spark.createDataFrame([("t", 0, o) for o in offsets], "topic string, partition int, offset bigint")
            append_new_records(rows.withColumn("symbol", F.lit("A")), f"{scratch_dir}/ticks", batch_id, spark, run)
        return sorted(r.offset for r in read_records(spark, f"{scratch_dir}/ticks", LANDED_SCHEMA).collect())

    assert landed("first", [1], [2, 3]) == [1, 2, 3]
    assert landed("second", [1, 2], [3], [3, 4]) == [1, 2, 3, 4]
    assert landed("second", [1, 2]) == [1, 2, 3, 4]


def test_merged_table(spark, scratch_dir):
    schema = StructType.fromDDL("key string, n long")

    def table():  # as after a restart: only the folders on disk are known
        return MergedTable(spark, f"{scratch_dir}/sums", schema, add_up("key"), every=2)

    def rows(*pairs):
        return spark.createDataFrame(pairs, schema)

    assert table().read().collect() == [] and table().compact() is None
    one = table()
    one.write(rows(("a", 1), (None, 5)), 0)
    early = one.read()
    one.write(rows(("a", 2), ("b", 1)), 1)  # merges both
    assert one.manifest()[::2] == (1, 1)
    assert sorted(map(tuple, early.collect()), key=str) == [("a", 1), (None, 5)]  # a reader that began before may finish
    one = table()
    one.write(rows(("a", 2), ("b", 1)), 1)  # runs again after a failure
    one.write(rows(("a", 10)), 2)
    one.write(rows(("a", 10)), 2)
    assert {r.key: r.n for r in one.read().collect()} == {"a": 13, "b": 1, None: 5}
    one.compact()
    base = one.compact()
    assert {r.key: r.n for r in spark.read.parquet(base).collect()} == {"a": 13, "b": 1, None: 5}
    for batch in range(3, 12):
        one.write(rows(("b", 1)), batch)
    assert {r.key: r.n for r in table().read().collect()} == {"a": 13, "b": 10, None: 5}
    # Replaced folders are gone but for the last merge and those of the first object.
    assert len(os.listdir(f"{scratch_dir}/sums/batches")) <= 5
    assert len(os.listdir(f"{scratch_dir}/sums/bases")) <= 3


def test_corrections_bring_stored_scores_up_to_date(spark):
    ticks = read_ticks(spark, data_dir("sf0.001"))
    changes = timing.late_window_corrections(ticks, CUTOFF)
    updated = timing.upsert_window_scores(timing.scores_at(ticks, CUTOFF), changes)
    now = metrics.window_profit(ticks).where(F.col("window_end") <= F.lit(CUTOFF).cast("timestamp"))
    assert_same_rows(spark_rows(updated.select(now.columns)), spark_rows(now))


def test_valid_and_flagged_ticks_partition_the_archive(spark):
    ticks = read_ticks(spark, data_dir("odd"))
    start, end = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc), dt.datetime(2026, 3, 4, tzinfo=dt.timezone.utc)
    valid, flagged = quality.split_valid(ticks, start, end)
    assert quality.validate_ticks(valid, start, end).isEmpty()
    assert_same_rows(spark_rows(flagged), spark_rows(quality.validate_ticks(ticks, start, end)))
    assert valid.count() < ticks.count()


def test_announcements_are_written_in_order(spark, scratch_dir):
    returned = windowed.announce_leader(spark, data_dir("sf0.001"), f"{scratch_dir}/lines")
    wanted = [r.line for r in returned.orderBy("window_end").collect()]
    files = sorted(f for f in os.listdir(f"{scratch_dir}/lines") if f.startswith("part-"))
    assert wanted == [line for f in files for line in open(f"{scratch_dir}/lines/{f}").read().splitlines()]
    assert wanted[-1].startswith("Most Profitable stock: ")


def test_one_folder_and_file_per_window(spark, scratch_dir):
    scores = metrics.moving_avg_close(read_ticks(spark, data_dir("sf0.001"))).where("symbol = 'KRVX'").limit(20)
    rows = scores.collect()
    scores = spark.createDataFrame(rows, scores.schema)
    sinks.write_window_text(sinks.window_lines(scores, "avg_close"), f"{scratch_dir}/text")
    folders = sorted(f for f in os.listdir(f"{scratch_dir}/text") if "=" in f)
    assert folders == sorted({r.window_end.strftime("window_end=%Y%m%dT%H%M%S") for r in rows})
    for folder in folders:
        assert len([f for f in os.listdir(f"{scratch_dir}/text/{folder}") if f.startswith("part-")]) == 1
