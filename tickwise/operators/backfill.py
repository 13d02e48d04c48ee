"""Insert-only merge of bars that the tick archive lacks.

The archive may be far larger than what it lacks, so it is not rewritten:
missing bars go to a table of additions beside it, and the archive is read as
both together.  Spark stages the new files and moves them in when all are
written, so readers see a run's additions whole or not at all.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.quality import dedupe_ticks
from tickwise.schemas import ARCHIVE_COLUMNS, ARCHIVE_SCHEMA


def missing_bars(archive: DataFrame, bars: DataFrame) -> DataFrame:
    """One of ``bars`` for each (symbol, ts) of which the archive has no row, whatever that row's other columns hold."""
    present = archive.select("symbol", "ts").where(F.col("symbol").isNotNull() & F.col("ts").isNotNull()).distinct()
    return dedupe_ticks(bars).join(present, ["symbol", "ts"], "left_anti").select(ARCHIVE_COLUMNS)


def with_additions(archive: DataFrame, additions: str) -> DataFrame:
    """The archive with all bars that earlier runs added at the path ``additions``."""
    try:
        added = archive.sparkSession.read.schema(ARCHIVE_SCHEMA).parquet(additions)
    except AnalysisException:  # no run has added anything yet
        return archive
    return archive.select(ARCHIVE_COLUMNS).unionByName(added.select(ARCHIVE_COLUMNS))


def backfill(archive: DataFrame, bars: DataFrame, additions: str) -> None:
    """Add those of ``bars`` that the archive lacks; a second run adds nothing."""
    missing_bars(with_additions(archive, additions), bars).write.mode("append").parquet(additions)
