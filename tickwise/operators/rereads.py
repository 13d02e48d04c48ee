"""Window profits that count messages more than once because a reader's position was set back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.scan import prefix_max
from tickwise.operators.timing import upsert_window_scores
from tickwise.operators.windows import SLIDE, WINDOW_LENGTH, flatten_window, window_column
from tickwise.sources.versioned import VersionedTable

PARTITION = ["topic", "partition"]


def read_ranges(commits: DataFrame) -> DataFrame:
    """How often each offset was read: ``reads`` holds from ``offset`` on, up to the partition's next row.

    ``commits`` are one group's positions.  Each two successive ones read the
    offsets from the earlier to the later position; a step back reads nothing.
    """
    order = Window.partitionBy(*PARTITION).orderBy("committed_at", "committed_offset")
    steps = (commits.select(*PARTITION, "committed_at", "committed_offset").distinct()
             .withColumn("until", F.lead("committed_offset").over(order))
             .where(F.col("until") > F.col("committed_offset")))
    changes = steps.select(*PARTITION, F.explode(F.array(
        F.struct(F.col("committed_offset").alias("offset"), F.lit(1).alias("change")),
        F.struct(F.col("until").alias("offset"), F.lit(-1).alias("change")))).alias("at")).select(*PARTITION, "at.*")
    so_far = Window.partitionBy(*PARTITION).orderBy("offset")
    return (changes.groupBy(*PARTITION, "offset").agg(F.sum("change").alias("change"))
            .select(*PARTITION, "offset", F.sum("change").over(so_far).alias("reads")))


def count_reads(records: DataFrame, commits: DataFrame, block: int = 1_000_000) -> DataFrame:
    """``records`` with ``reads``; those never read go.

    The latest range that begins at or before a record is found by a scan over
    blocks of offsets, so neither a long range nor a busy partition is
    multiplied or put into one task.
    """
    ranges = read_ranges(commits).select(*PARTITION, "offset", F.struct("offset", "reads").alias("range"))
    both = records.withColumn("is_record", F.lit(1)).unionByName(ranges.withColumn("is_record", F.lit(0)),
                                                                 allowMissingColumns=True)
    found = prefix_max(both, "range", 2 * F.col("offset") + F.col("is_record"), F.floor(F.col("offset") / block),
                       PARTITION, "last_range")
    return (found.where((F.col("is_record") == 1) & (F.col("last_range.reads") > 0))
            .select(*records.columns, F.col("last_range.reads").alias("reads")))


def profits_as_read(ticks: DataFrame, commits: DataFrame, length: str = WINDOW_LENGTH, slide: str = SLIDE) -> DataFrame:
    """Per arrival-time window and symbol the profit as the group's reader computed it, and the right one.

    ``ticks`` are decoded messages with topic, partition, offset and
    ``arrival_ts``; copies of a record count once.
    """
    records = ticks.select(*PARTITION, "offset", "arrival_ts", "symbol", "open", "close").dropDuplicates([*PARTITION, "offset"])
    reads = F.sum("reads")
    wrong = F.sum(F.col("close") * F.col("reads")) / reads - F.sum(F.col("open") * F.col("reads")) / reads
    return flatten_window(
        count_reads(records, commits).groupBy(window_column("arrival_ts", length, slide), "symbol")
        .agg(F.count("*").alias("ticks"), reads.alias("reads"), wrong.alias("wrong_profit"),
             (F.avg("close") - F.avg("open")).alias("right_profit")))


def repair_scores(scores: VersionedTable, wrong: DataFrame) -> int:
    """Put the right profits into the stored ``scores``; returns how many rows changed.

    Rows that are right already are left alone, so a rerun publishes nothing.
    """
    stored = scores.read()
    keys = ["window_start", "symbol"]
    known = stored.select(*[F.col(c).alias(f"stored_{c}") for c in [*keys, "profit"]])
    same = [F.col(k).eqNullSafe(F.col(f"stored_{k}")) for k in keys]
    changes = wrong.join(known, same, "left").where(~F.col("right_profit").eqNullSafe(F.col("stored_profit")))
    changed = changes.count()
    if changed:
        scores.publish(upsert_window_scores(stored, changes, value="right_profit"))
    return changed
