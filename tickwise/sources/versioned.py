"""A table that is replaced whole, in one step.

Rows go to a new folder first; a manifest then names it.  Publishing is one
rename of the manifest's only file, so a reader sees the old version or the
new one, never a mixture, and a run that stops halfway leaves the old version
in place.  Layout below ``path``::

    versions/<name>       rows of one version
    manifest/version=V    the folder of version V

Earlier versions stay for readers that still use them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class VersionedTable:
    spark: SparkSession
    path: str

    def latest(self) -> tuple[int, str | None]:
        """Number and folder of the current version; ``(0, None)`` before the first one."""
        try:
            row = (self.spark.read.schema("version long, name string").parquet(f"{self.path}/manifest")
                   .select("version", "name").orderBy(F.desc("version")).first())
        except AnalysisException:
            row = None
        return (row.version, f"{self.path}/versions/{row.name}") if row else (0, None)

    def read(self) -> DataFrame:
        version, folder = self.latest()
        if folder is None:
            raise FileNotFoundError(f"no version of {self.path} has been published")
        return self.spark.read.parquet(folder)

    def publish(self, rows: DataFrame) -> DataFrame:
        """Make ``rows`` the next version; fails if another writer published it meanwhile."""
        version, _ = self.latest()
        name = uuid.uuid4().hex[:12]
        rows.write.parquet(f"{self.path}/versions/{name}")
        (self.spark.createDataFrame([(name,)], "name string").coalesce(1)
         .write.mode("error").parquet(f"{self.path}/manifest/version={version + 1}"))
        return self.read()
