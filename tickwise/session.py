"""Session settings and shared scratch locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every tickwise session relies on: UTC wall clock (bar times are
# zone-less UTC text), adaptive execution (partition coalescing, skew-join
# splitting) and a state store that keeps streaming state off the JVM heap.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "tickwise", master: str | None = None) -> SparkSession:
    """Create or reuse a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, landed tables and lineage cuts go below it, so a
    lost executor or a restarted job finds them again.  When the setting is
    absent and Spark runs in local mode (tests, a laptop), a fresh folder
    serves for the rest of the session; on a cluster the setting is required.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root is None:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tickwise-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder name below the checkpoint root for one run of a job.

    Spark's writers create the folder on the file system the path belongs to.
    """
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet below the checkpoint root and read it back.

    Cuts the lineage of a multi-stage computation (each later stage starts
    from the written table) with a single evaluation, unlike an eager
    ``checkpoint()``, which evaluates its input once to count and again to
    write unless it was cached.
    """
    spark = df.sparkSession
    path = f"{new_work_dir(spark, name)}/table"
    df.write.parquet(path)
    return spark.read.parquet(path)
