"""Operators on the raw message log: delivery, decoding quality and consumer positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.decode import decode_messages, is_single_object, message_text, parsed, unknown_field_names
from tickwise.operators.scan import prefix_max


def parse_topics(spec: str) -> list[str]:
    """Split a topic list on commas only: names are not trimmed, repeats count once."""
    seen: list[str] = []
    for name in spec.split(","):
        if name not in seen:
            seen.append(name)
    return seen


def subscribe(messages: DataFrame, topics: str) -> DataFrame:
    """Rows of the listed topics, all columns unchanged."""
    return messages.where(F.col("topic").isin(*parse_topics(topics)))


def raw_payloads(messages: DataFrame) -> DataFrame:
    """The record value as UTF-8 text, byte for byte; NULL stays NULL."""
    return messages.select(message_text("value").alias("payload"))


def decode_error_summary(messages: DataFrame) -> DataFrame:
    """Undecodable messages per topic, hour of arrival and error code."""
    decoded = decode_messages(messages, keep=["topic", "timestamp"])
    return (decoded.where(F.col("error").isNotNull())
            .groupBy("topic", F.date_trunc("hour", "timestamp").alias("hour_start"), "error")
            .agg(F.count(F.lit(1)).alias("messages")))


def schema_drift_report(messages: DataFrame) -> DataFrame:
    """Field names the bar schema does not know, with counts and first/last sighting."""
    text = message_text("value")
    staged = messages.select("timestamp", text.alias("_text")).withColumn("_v", parsed(F.col("_text")))
    fields = F.array_distinct(unknown_field_names(F.col("_v")))
    return (staged.where(is_single_object(F.col("_text"), F.col("_v")))
            .select("timestamp", F.explode(fields).alias("field"))
            .groupBy("field")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.min("timestamp").alias("first_seen"),
                 F.max("timestamp").alias("last_seen")))


def duplicate_message_report(messages: DataFrame) -> DataFrame:
    """Redelivered records and repeated payloads per topic.

    Copies of a record share (topic, partition, offset) and are identical, so
    records are first reduced to one row each; payloads are then counted over
    records.
    """
    records = (messages.groupBy("topic", "partition", "offset")
               .agg(F.count(F.lit(1)).alias("copies"), F.first("value").alias("value")))
    per_topic = records.groupBy("topic").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("value").isNull()).alias("null_values"))
    payloads = (records.where(F.col("value").isNotNull()).select("topic", "value").distinct()
                .groupBy("topic").agg(F.count(F.lit(1)).alias("payloads")))
    return (per_topic.join(payloads, "topic", "left")
            .select("topic", F.col("rows").cast("bigint").alias("rows"), "records",
                    (F.col("rows") - F.col("records")).cast("bigint").alias("redelivered"),
                    F.coalesce("payloads", F.lit(0)).cast("bigint").alias("payloads"),
                    F.col("null_values").cast("bigint").alias("null_values")))


def committed_positions(offsets: DataFrame) -> DataFrame:
    """Per group, topic and partition: the offset of the latest commit (ties: the
    largest offset), even when it went back, and the time of that commit."""
    latest = F.max_by("committed_offset", F.struct("committed_at", "committed_offset"))
    return offsets.groupBy("group_id", "topic", "partition").agg(
        latest.alias("committed_offset"), F.max("committed_at").alias("last_commit"))


def partition_ends(messages: DataFrame) -> DataFrame:
    """One past the greatest offset of each topic and partition."""
    return messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def consumer_lag(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """How far each group's committed position trails the end of each partition."""
    return (committed_positions(offsets)
            .join(partition_ends(messages), ["topic", "partition"], "left")
            .select("group_id", "topic", "partition", "committed_offset", "end_offset",
                    (F.col("end_offset") - F.col("committed_offset")).alias("lag"), "last_commit"))


def resume_from_committed_offsets(messages: DataFrame, offsets: DataFrame, group: str) -> DataFrame:
    """Messages ``group`` has still to read when it restarts from its committed positions.

    Partitions the group never committed for contribute nothing: it would
    start at their end.
    """
    positions = (committed_positions(offsets.where(F.col("group_id") == group))
                 .select("topic", "partition", F.col("committed_offset").alias("_position")))
    return (messages.join(positions, ["topic", "partition"], "inner")
            .where(F.col("offset") >= F.col("_position"))
            .select(*messages.columns))


def out_of_order_report(messages: DataFrame, offsets_per_block: int = 1 << 20) -> DataFrame:
    """Per partition, records whose bar time is behind a bar seen earlier in the log."""
    decoded = decode_messages(messages.dropDuplicates(["topic", "partition", "offset"]))
    records = decoded.where(F.col("error").isNull() & F.col("ts").isNotNull()).select(
        "topic", "partition", "offset", F.unix_micros("ts").alias("ts_us"))
    scanned = prefix_max(records, "ts_us", F.col("offset"),
                         F.floor(F.col("offset") / offsets_per_block), keys=["topic", "partition"])
    behind = F.col("prior_max") - F.col("ts_us")
    late = F.col("ts_us") < F.col("prior_max")
    return scanned.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(late).alias("out_of_order"),
        F.max(F.when(late, F.floor(behind / 1_000_000))).cast("bigint").alias("max_behind_seconds"))


def approx_distinct_symbols_hourly(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct symbols and exact message count per hour of arrival."""
    decoded = decode_messages(messages, keep=["timestamp"])
    return (decoded.where(F.col("error").isNull() & F.col("symbol").isNotNull())
            .groupBy(F.date_trunc("hour", "timestamp").alias("hour_start"))
            .agg(F.approx_count_distinct("symbol", rsd).alias("symbols"),
                 F.count(F.lit(1)).alias("messages")))

