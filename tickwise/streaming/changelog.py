"""Idempotent per-micro-batch tables.

A ``foreachBatch`` writer puts the rows of batch ``N`` in ``<table>/batch_id=N``
and overwrites that folder if the batch runs again after a failure, so a
restart neither loses nor repeats rows.  Readers see either every row
(``read_log``) or, for keyed tables, the latest version of each key
(``latest_per_key``), which is how an upsert is expressed without a
transactional table format.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

BATCH_COLUMN = "batch_id"
RUN_COLUMN = "run_id"


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table}/{BATCH_COLUMN}={batch_id}")


def table_exists(spark: SparkSession, table: str) -> bool:
    try:
        spark.read.parquet(table).schema
    except AnalysisException:
        return False
    return True


def read_log(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """All rows of a table with these columns and ``batch_id``.

    Some columns are folder names, whose types Spark would guess: topics ``1``
    and ``01`` would both become the number 1.
    """
    stored = StructType([*schema.fields, StructField(BATCH_COLUMN, LongType())])
    return spark.read.schema(stored).parquet(table).select(stored.names)


def read_records(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The rows that :func:`append_new_records` put into a table."""
    return _stored_records(spark, table, schema).select(schema.names)


def _stored_records(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    written = [StructField(RUN_COLUMN, StringType()), StructField(BATCH_COLUMN, LongType())]
    return spark.read.schema(StructType([*schema.fields, *written])).parquet(table)


def current_run(spark: SparkSession) -> str:
    """The id of the streaming query whose batch is being processed.

    It stays the same when a query restarts from its checkpoint, and a fresh
    checkpoint gives a new one.
    """
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """For every key, the row written by the latest batch."""
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    latest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


OFFSET_BUCKET = 1 << 20
RECORD_KEYS = ["topic", "partition", "offset"]
RECORD_LAYOUT = ["topic", "partition", "offset_bucket"]


def with_offset_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("offset_bucket", F.floor(F.col("offset") / OFFSET_BUCKET).cast("bigint"))


def append_new_records(batch: DataFrame, table: str, batch_id: int, spark: SparkSession, run: str | None = None) -> int:
    """Insert the batch's records whose (topic, partition, offset) the table lacks.

    An insert-only merge.  Copies inside the batch collapse to one row.  The
    table is laid out by topic, partition and offset bucket, and only the
    buckets this batch touches are read to find existing keys, so the cost
    of a batch does not grow with the table.  Rows written earlier by the same
    batch of the same ``run`` are ignored, so a retried batch writes the same
    rows again.  A run with a fresh checkpoint counts its batches from 0 again;
    its folders are its own, so it never replaces what earlier runs landed.
    """
    run = run or current_run(spark)
    fresh = with_offset_bucket(batch.dropDuplicates(RECORD_KEYS)).persist()
    if table_exists(spark, table):
        # The touched buckets: at most a few per Kafka partition in one batch.
        buckets = fresh.select(*RECORD_LAYOUT).distinct().collect()
        touched = F.lit(False)
        for row in buckets:
            touched = touched | ((F.col("topic") == row.topic) & (F.col("partition") == row.partition)
                                 & (F.col("offset_bucket") == row.offset_bucket))
        existing = (_stored_records(spark, table, fresh.schema)
                    .where(touched & ((F.col(RUN_COLUMN) != run) | (F.col(BATCH_COLUMN) != batch_id)))
                    .select(*RECORD_KEYS))
        fresh_new = fresh.join(existing, RECORD_KEYS, "left_anti")
    else:
        fresh_new = fresh
    fresh_new = fresh_new.persist()
    written = fresh_new.count()
    write_batch(fresh_new, f"{table}/{RUN_COLUMN}={run}", batch_id, partition_by=RECORD_LAYOUT)
    fresh_new.unpersist()
    fresh.unpersist()
    return written
