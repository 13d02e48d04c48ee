"""A table that micro-batches add to and that stays small.

Every batch writes its rows to a folder of its own.  From time to time the
folders are merged into one base table, and a manifest names the base and the
last batch in it.  Publishing is one rename of the manifest's only file, so a
reader sees either the old base with all later batches or the new one, never a
mixture.  Layout below ``path``::

    batches/batch_id=N    rows of one batch
    bases/<name>          merged rows
    manifest/version=V    the base and the last batch merged into it

A batch that runs again after a failure writes the same rows to the same
folder, or nothing if it was merged already.  Replaced folders go one merge
later, so that readers can finish; only folders made by this object are removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickwise.streaming.changelog import BATCH_COLUMN, latest_per_key

MANIFEST_SCHEMA = "version long, base string, merged long"


def keep_latest(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Merge by keeping each key's row of the latest batch."""
    return lambda rows: latest_per_key(rows, list(keys))


def add_up(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Merge by adding up all columns that are not keys."""
    def merge(rows: DataFrame) -> DataFrame:
        sums = [F.sum(c).alias(c) for c in rows.columns if c not in (*keys, BATCH_COLUMN)]
        return rows.groupBy(*keys).agg(*sums)
    return merge


@dataclass
class MergedTable:
    """``merge`` takes rows with their ``batch_id`` and returns at most one row for each key."""

    spark: SparkSession
    path: str
    schema: StructType
    merge: Callable[[DataFrame], DataFrame]
    every: int = 20
    _replaced: list[str] = field(default_factory=list, repr=False)
    _own: set[str] = field(default_factory=set, repr=False)

    def manifest(self) -> tuple[int, str | None, int]:
        """Version, base and last merged batch; ``(0, None, -1)`` before the first merge."""
        try:
            latest = (self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.path}/manifest")
                      .select("version", "base", "merged").orderBy(F.desc("version")).first())
        except AnalysisException:
            latest = None
        return tuple(latest) if latest else (0, None, -1)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store one batch; every ``every``-th one merges all batches up to it."""
        if batch_id <= self.manifest()[2]:
            return
        folder = f"{self.path}/batches/{BATCH_COLUMN}={batch_id}"
        rows.select(self.schema.names).write.mode("overwrite").parquet(folder)
        self._own.add(folder)
        if (batch_id + 1) % self.every == 0:
            self.compact()

    def _state(self) -> tuple[DataFrame, tuple[int, str | None, int]]:
        version, base, merged = self.manifest()
        stored = StructType([*self.schema.fields, StructField(BATCH_COLUMN, LongType())])
        try:
            rows = self.spark.read.schema(stored).parquet(f"{self.path}/batches").where(F.col(BATCH_COLUMN) > merged)
        except AnalysisException:
            rows = self.spark.createDataFrame([], stored)
        if base is not None:
            rows = rows.unionByName(self.spark.read.schema(self.schema).parquet(base)
                                    .withColumn(BATCH_COLUMN, F.lit(merged).cast("long")))
        return rows, (version, base, merged)

    def read(self) -> DataFrame:
        """The merged rows of all batches so far."""
        return self.merge(self._state()[0]).select(self.schema.names)

    def compact(self) -> str | None:
        """Merge all batches into a new base and publish it; returns its folder, None if nothing was ever written."""
        rows, (version, base, merged) = self._state()
        newest = rows.agg(F.max(BATCH_COLUMN)).first()[0]
        if newest is None or newest == merged:
            return base
        folder = f"{self.path}/bases/{uuid.uuid4().hex[:12]}"
        self.merge(rows).select(self.schema.names).write.parquet(folder)
        manifest = f"{self.path}/manifest/version={version + 1}"
        (self.spark.createDataFrame([(folder, newest)], "base string, merged long").coalesce(1)
         .write.mode("overwrite").parquet(manifest))
        for old in self._replaced:
            self._remove(old)
        batches = [f"{self.path}/batches/{BATCH_COLUMN}={n}" for n in range(merged + 1, newest + 1)]
        self._replaced = [f for f in [*batches, base, f"{self.path}/manifest/version={version}"] if f in self._own]
        self._own |= {folder, manifest}
        return folder

    def _remove(self, folder: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        self._own.discard(folder)
