"""The streaming jobs.

Moving average, profit and volume (``start_analysis``) window ticks by the
time their message arrived (the record timestamp), not by bar time.  Arrival order is not
monotone (producer clocks, retries), so instead of letting a watermark drop
rows, every micro-batch appends mergeable partial aggregates (sums and counts
per window and symbol) to a table; a window's value is the merge of its
partials.  Results therefore do not depend on how the stream is cut into
batches, and ``foreachBatch`` writes are idempotent per batch id, so a restart
from the checkpoint loses and repeats nothing.  After each batch the touched
windows are re-rendered as text folders, and for profit and volume the
window leaders and the running record holder are refreshed and announced.

``start_event_time_volume`` is the event-time variant: Spark's own watermark
and state store, append mode, late ticks dropped and counted per window.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickwise.functions.decode import decode_messages, message_text
from tickwise.operators import leaders
from tickwise.operators.windows import SLIDE, WINDOW_LENGTH, flatten_window, window_column
from tickwise.streaming import changelog, sinks
from tickwise.streaming.merged_table import MergedTable, add_up, keep_latest

QUARANTINE_COLUMNS = ["topic", "partition", "offset", "timestamp", "error", "payload"]


@dataclass(frozen=True)
class Analysis:
    """One of the three windowed analyses."""

    number: int
    name: str
    measure: str
    slide: str | None
    partials: tuple[str, ...]
    text_prefix: str = ""
    label: str | None = None

    def partial_columns(self) -> list[Column]:
        """Per-batch aggregates that merge by summing."""
        return [_partial_column(name) for name in self.partials]

    def final(self) -> Column:
        s = {name: F.sum(name) for name in self.partials}
        # A mean over no values is NULL, as Spark's avg gives.
        if self.name == "moving_average":
            value = F.try_divide(s["sum_close"], s["n_close"])
        elif self.name == "profit":
            value = F.try_divide(s["sum_close"], s["n_close"]) - F.try_divide(s["sum_open"], s["n_open"])
        else:
            value = s["sum_abs_volume"]
        return value.alias(self.measure)


def _partial_column(name: str) -> Column:
    if name == "sum_abs_volume":
        return F.sum(F.abs("volume")).alias(name)
    kind, measure = name.split("_", 1)
    return (F.sum(measure) if kind == "sum" else F.count(measure)).alias(name)


MOVING_AVERAGE = Analysis(1, "moving_average", "avg_close", SLIDE, ("sum_close", "n_close"))
PROFIT = Analysis(2, "profit", "profit", SLIDE, ("sum_close", "n_close", "sum_open", "n_open"),
                  label=leaders.PROFIT_LABEL)
VOLUME = Analysis(3, "volume", "total_volume", None, ("sum_abs_volume",),
                  text_prefix="volume=", label=leaders.VOLUME_LABEL)
ANALYSES = {a.number: a for a in (MOVING_AVERAGE, PROFIT, VOLUME)}


@dataclass
class JobRun:
    """Handles and output locations of a started job."""

    queries: list[StreamingQuery]
    paths: dict[str, str] = field(default_factory=dict)

    def await_all(self) -> None:
        for query in self.queries:
            query.awaitTermination()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"processingTime": "1 minute"}))


def decode_batch(batch: DataFrame) -> DataFrame:
    """Every message decoded, with its text where that failed; persist it before splitting, as decoding is the costly part."""
    decoded = decode_messages(batch, keep=["topic", "partition", "offset", "timestamp", "value"])
    payload = F.when(F.col("error").isNotNull(), message_text("value"))
    return decoded.withColumn("payload", payload).drop("value")


def split_decoded(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ticks (with ``arrival_ts``) and the quarantine of undecodable messages, from :func:`decode_batch`."""
    good = (decoded.where(F.col("error").isNull())
            .select("topic", "partition", "offset", F.col("timestamp").alias("arrival_ts"),
                    "symbol", "ts", "open", "high", "low", "close", "volume"))
    bad = decoded.where(F.col("error").isNotNull()).select(*QUARANTINE_COLUMNS)
    return good, bad


def analysis_scores(partials: DataFrame, analysis: Analysis) -> DataFrame:
    """Merge partial aggregates into one value per window and symbol."""
    return (partials.groupBy("window_start", "window_end", "symbol").agg(analysis.final())
            .select("window_start", "window_end", "symbol", analysis.measure))


def read_scores(spark: SparkSession, partials_path: str, analysis: Analysis) -> DataFrame:
    return analysis_scores(read_partials(spark, partials_path), analysis)


def write_partials(partials: DataFrame, path: str, batch_id: int) -> None:
    """Store one batch's partial aggregates under ``window_day=D/batch_id=N``.

    Day first, so a batch that touches a few days lists and reads only those
    folders.  Dynamic partition overwrite replaces exactly this batch's
    folders, so a retried batch writes the same rows again.
    """
    (partials.withColumn(changelog.BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("window_day", changelog.BATCH_COLUMN).parquet(path))


def read_partials(spark: SparkSession, path: str, days: list | None = None) -> DataFrame:
    """All partial aggregates, or those of the given window days only."""
    if days is None:
        return spark.read.parquet(path)
    folders = [f"{path}/window_day={day.isoformat()}" for day in days]
    return spark.read.option("basePath", path).parquet(*folders)


def _process_analysis_batch(spark: SparkSession, analysis: Analysis, paths: dict[str, str],
                            length: str, preview_rows: int):
    leader_log = leaders_table(spark, paths["leaders"])

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = decode_batch(batch).persist()
        good, bad = split_decoded(batch)
        changelog.write_batch(bad, paths["quarantine"], batch_id)
        window = window_column("arrival_ts", length, analysis.slide)
        partials = (good.groupBy(window, "symbol").agg(*analysis.partial_columns())
                    .transform(flatten_window)
                    .withColumn("window_day", F.to_date("window_start"))).persist()
        write_partials(partials, paths["partials"], batch_id)
        batch.unpersist()

        touched = partials.select("window_day", "window_start").distinct().persist()
        # The days this batch touched: a handful, whatever the size of the table.
        days = [row.window_day for row in touched.select("window_day").distinct().collect()]
        if days:
            merged = read_partials(spark, paths["partials"], days).join(
                touched, ["window_day", "window_start"], "left_semi")
            scores = analysis_scores(merged, analysis).persist()
            sinks.write_window_text(sinks.window_lines(scores, analysis.measure, analysis.text_prefix),
                                    paths["text"])
            if preview_rows:
                sinks.preview(scores.orderBy("window_start", "symbol"), preview_rows)
            if analysis.label is not None:
                # A window whose last valid score is gone loses the leader stored earlier.  One pass finds both:
                # in a join of the scores with themselves, Spark would decode the messages again for one side.
                leader_log.write(leaders.top_symbol(scores, analysis.measure, empty_windows=True), batch_id)
                _announce(spark, analysis, paths, leader_log.read(), scores, batch_id)
            scores.unpersist()
        touched.unpersist()
        partials.unpersist()

    return process


def leaders_table(spark: SparkSession, path: str) -> MergedTable:
    """The leader of every window so far; a NULL score says that a window has none."""
    schema = "window_start timestamp, window_end timestamp, symbol string, score double"
    return MergedTable(spark, path, StructType.fromDDL(schema), keep_latest("window_start"))


def _announce(spark: SparkSession, analysis: Analysis, paths: dict[str, str], top: DataFrame, scores: DataFrame,
              batch_id: int) -> None:
    """Refresh the record holder from the touched windows on; write and print each window's line."""
    records = leaders.running_record(top.where(F.col("score").isNotNull()))
    first_touched = scores.agg(F.min("window_end").alias("from_end"))
    lines = (leaders.announce(records, analysis.label)
             .join(first_touched, F.col("window_end") >= F.col("from_end"))
             .drop("from_end"))
    changelog.write_batch(lines, paths["announcements"], batch_id)
    written = spark.read.parquet(f"{paths['announcements']}/{changelog.BATCH_COLUMN}={batch_id}")
    sinks.write_lines(written, f"{paths['lines']}/{changelog.BATCH_COLUMN}={batch_id}")
    for row in written.orderBy("window_end").select("line").toLocalIterator():
        print(row.line, file=sys.stdout, flush=True)


def start_analysis(messages: DataFrame, analysis: Analysis | int, work_dir: str,
                   trigger: dict | None = None, length: str = WINDOW_LENGTH,
                   preview_rows: int = 10) -> JobRun:
    """Start the moving-average (1), profit (2) or volume (3) job on a message stream.

    Outputs under ``work_dir``: ``partials`` (mergeable aggregates),
    ``text`` (one folder per window), ``quarantine`` (undecodable messages),
    and for profit and volume ``leaders``, ``announcements`` and their text
    ``lines``.  Unless ``preview_rows`` is 0, the first raw messages and window results of every
    micro-batch are shown on the console.
    """
    spark = messages.sparkSession
    if isinstance(analysis, int):
        analysis = ANALYSES[analysis]
    names = ["partials", "text", "quarantine", "leaders", "announcements", "lines", "checkpoint", "preview"]
    paths = {name: f"{work_dir}/{name}" for name in names}
    writer = (messages.writeStream
              .foreachBatch(_process_analysis_batch(spark, analysis, paths, length, preview_rows))
              .option("checkpointLocation", f"{paths['checkpoint']}/analysis"))
    queries = [_trigger(writer, trigger).queryName(f"{analysis.name}-{work_dir.rsplit('/', 1)[-1]}").start()]
    if preview_rows:
        # Spark's console sink would send every row of a batch to the driver to show a few.
        preview = (messages.select(message_text("value").alias("value")).writeStream
                   .foreachBatch(lambda batch, batch_id: sinks.preview(batch, preview_rows))
                   .option("checkpointLocation", f"{paths['checkpoint']}/preview"))
        queries.append(_trigger(preview, trigger).start())
    return JobRun(queries, paths)


def window_sums_table(spark: SparkSession, path: str) -> MergedTable:
    """Ticks and sums per window and symbol, merged every few batches."""
    schema = ("window_start timestamp, window_end timestamp, symbol string, "
              "ticks bigint, sum_close double, sum_open double, sum_abs_volume double")
    return MergedTable(spark, path, StructType.fromDDL(schema), add_up("window_start", "window_end", "symbol"))


def window_scores(sums: DataFrame) -> DataFrame:
    """Mean close, profit and volume of each window; volume only for the windows of the volume analysis."""
    avg_close = F.col("sum_close") / F.col("ticks")
    tumbling = F.unix_seconds("window_start") % 600 == 0
    return sums.select("window_start", "window_end", "symbol", "ticks", avg_close.alias("avg_close"),
                       (avg_close - F.col("sum_open") / F.col("ticks")).alias("profit"),
                       F.when(tumbling, F.col("sum_abs_volume")).alias("total_volume"))


def start_window_scores(messages: DataFrame, work_dir: str, trigger: dict | None = None,
                        merge_every: int = 20) -> JobRun:
    """Keep the sums behind all three analyses in one table that stays compact (``window_sums_table``)."""
    spark = messages.sparkSession
    paths = {name: f"{work_dir}/{name}" for name in ["sums", "quarantine", "checkpoint"]}
    table = window_sums_table(spark, paths["sums"])
    table.every = merge_every

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = decode_batch(batch).persist()
        good, bad = split_decoded(batch)
        changelog.write_batch(bad, paths["quarantine"], batch_id)
        sums = good.groupBy(window_column("arrival_ts", WINDOW_LENGTH, SLIDE), "symbol").agg(
            F.count("*").alias("ticks"), F.sum("close").alias("sum_close"), F.sum("open").alias("sum_open"),
            F.sum(F.abs("volume")).alias("sum_abs_volume"))
        table.write(flatten_window(sums), batch_id)
        batch.unpersist()

    writer = messages.writeStream.foreachBatch(process).option("checkpointLocation", paths["checkpoint"])
    return JobRun([_trigger(writer, trigger).start()], paths)


def start_event_time_volume(messages: DataFrame, work_dir: str, trigger: dict | None = None,
                            delay: str = "1 minute", length: str = WINDOW_LENGTH,
                            max_ahead: str = "1 hour") -> JobRun:
    """Traded volume per symbol in tumbling windows of the bar's own time.

    A watermark ``delay`` behind the greatest bar time seen closes windows;
    ticks for closed windows are dropped by Spark.  Every micro-batch also
    stores how many ticks arrived per window, which tells the dropped ones
    exactly (``read_event_time_volume``).  A bar time more than
    ``max_ahead`` after its message's arrival would push the watermark past
    every real tick, so such ticks are set aside with the undecodable ones.
    """
    spark = messages.sparkSession
    paths = {name: f"{work_dir}/{name}" for name in ["scores", "arrived", "quarantine", "checkpoint"]}
    decoded = decode_messages(messages, keep=["topic", "partition", "offset", "timestamp", "value"])
    ahead = F.col("ts") > F.col("timestamp") + F.expr(f"INTERVAL {max_ahead}")
    error = (F.when(F.col("error").isNotNull(), F.col("error"))
             .when(F.col("ts").isNull(), F.lit("missing_timestamp"))
             .when(ahead, F.lit("future_timestamp")))
    staged = decoded.withColumn("error", error)
    ticks = staged.where(F.col("error").isNull())
    volume = (ticks.withWatermark("ts", delay)
              .groupBy(window_column("ts", length, None), "symbol")
              .agg(F.sum(F.abs("volume")).alias("total_volume"), F.count(F.lit(1)).alias("ticks"))
              .transform(flatten_window))
    scores_q = (volume.writeStream.outputMode("append").format("parquet")
                .option("path", paths["scores"])
                .option("checkpointLocation", f"{paths['checkpoint']}/scores"))

    def count_arrivals(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        bad = batch.where(F.col("error").isNotNull()).select(
            "topic", "partition", "offset", "timestamp", "error", message_text("value").alias("payload"))
        changelog.write_batch(bad, paths["quarantine"], batch_id)
        arrived = (batch.where(F.col("error").isNull()).groupBy(window_column("ts", length, None), "symbol")
                   .agg(F.count(F.lit(1)).alias("arrived"), F.max("ts").alias("latest_ts"))
                   .transform(flatten_window))
        changelog.write_batch(arrived, paths["arrived"], batch_id)
        batch.unpersist()

    arrived_q = (staged.writeStream.foreachBatch(count_arrivals)
                 .option("checkpointLocation", f"{paths['checkpoint']}/arrived"))
    return JobRun([_trigger(scores_q, trigger).start(), _trigger(arrived_q, trigger).start()], paths)


def read_event_time_volume(spark: SparkSession, paths: dict[str, str], delay: str = "1 minute") -> DataFrame:
    """Closed windows of the event-time job, once it has caught up, with their late ticks.

    ``ticks`` went into ``total_volume``; ``late_ticks`` came after the window
    had closed.  A window whose ticks all came late has a NULL volume.
    """
    keys = ["window_start", "window_end", "symbol"]
    arrived = spark.read.parquet(paths["arrived"])
    watermark = arrived.agg(F.max("latest_ts") - F.expr(f"INTERVAL {delay}")).scalar()
    both = spark.read.parquet(paths["scores"]).unionByName(
        arrived.where(F.col("window_end") <= watermark).select(*keys, "arrived"), allowMissingColumns=True)
    ticks = F.coalesce(F.sum("ticks"), F.lit(0))
    return both.groupBy(*keys).agg(F.max("total_volume").alias("total_volume"), ticks.alias("ticks"),
                                   (F.sum("arrived") - ticks).alias("late_ticks"))


def start_quarantine(messages: DataFrame, work_dir: str, trigger: dict | None = None) -> JobRun:
    """Split messages into a tick table and a quarantine, counting rows per error code."""
    spark = messages.sparkSession
    paths = {name: f"{work_dir}/{name}" for name in ["ticks", "quarantine", "error_counts", "checkpoint"]}

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = decode_batch(batch).persist()
        good, bad = split_decoded(batch)
        changelog.write_batch(good, paths["ticks"], batch_id)
        changelog.write_batch(bad, paths["quarantine"], batch_id)
        counts = (spark.read.parquet(f"{paths['quarantine']}/{changelog.BATCH_COLUMN}={batch_id}")
                  .groupBy("error").agg(F.count(F.lit(1)).alias("messages")))
        changelog.write_batch(counts, paths["error_counts"], batch_id)
        batch.unpersist()

    writer = messages.writeStream.foreachBatch(process).option("checkpointLocation", paths["checkpoint"])
    return JobRun([_trigger(writer, trigger).start()], paths)


def start_landing(messages: DataFrame, work_dir: str, trigger: dict | None = None, checkpoint: str | None = None) -> JobRun:
    """Land decoded ticks exactly once per (topic, partition, offset).

    Each batch inserts only records whose key the table does not hold yet, so
    redeliveries, reruns over the same input and restarts add nothing, also
    with another ``checkpoint`` than the one below ``work_dir``.
    """
    spark = messages.sparkSession
    paths = {name: f"{work_dir}/{name}" for name in ["ticks", "quarantine", "checkpoint"]}

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = decode_batch(batch).persist()
        good, bad = split_decoded(batch)
        changelog.append_new_records(good, paths["ticks"], batch_id, spark)
        changelog.append_new_records(bad, paths["quarantine"], batch_id, spark)
        batch.unpersist()

    writer = messages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint or paths["checkpoint"])
    return JobRun([_trigger(writer, trigger).start()], paths)


def start_dedup(messages: DataFrame, work_dir: str, trigger: dict | None = None, checkpoint: str | None = None) -> JobRun:
    """Keep each record once, by (topic, partition, offset); nothing is dropped as late."""
    spark = messages.sparkSession
    paths = {name: f"{work_dir}/{name}" for name in ["messages", "checkpoint"]}

    def process(batch: DataFrame, batch_id: int) -> None:
        changelog.append_new_records(batch, paths["messages"], batch_id, spark)

    writer = messages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint or paths["checkpoint"])
    return JobRun([_trigger(writer, trigger).start()], paths)


def start_latest_price(messages: DataFrame, work_dir: str, trigger: dict | None = None) -> JobRun:
    """Per symbol, the bar with the greatest time seen so far, kept in the state store.

    Ties go to the later message timestamp, then the greater (topic,
    partition, offset).  Every batch writes the symbols whose latest bar
    changed; the table view keeps each symbol's newest version.
    """
    paths = {name: f"{work_dir}/{name}" for name in ["latest", "checkpoint"]}
    decoded = decode_messages(messages, keep=["topic", "partition", "offset", "timestamp"])
    ticks = decoded.where(F.col("error").isNull() & F.col("ts").isNotNull())
    bar = F.struct("ts", "open", "high", "low", "close", "volume", F.col("timestamp").alias("arrival_ts"))
    order = F.struct("ts", "timestamp", "topic", "partition", "offset")
    latest = (ticks.groupBy("symbol").agg(F.max_by(bar, order).alias("bar"))
              .select("symbol", "bar.*"))

    def process(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch, paths["latest"], batch_id)

    writer = (latest.writeStream.outputMode("update").foreachBatch(process)
              .option("checkpointLocation", paths["checkpoint"]))
    return JobRun([_trigger(writer, trigger).start()], paths)


def read_latest_prices(spark: SparkSession, path: str) -> DataFrame:
    return changelog.latest_per_key(spark.read.parquet(path), ["symbol"])


def start_preview(messages: DataFrame, work_dir: str, trigger: dict | None = None, rows: int = 10,
                  length: str = WINDOW_LENGTH) -> JobRun:
    """Show the first raw messages of every micro-batch and the first results of each of its windows.

    The shown rows are also kept per batch under ``work_dir/preview`` with a
    ``kind`` column (``message`` or ``result``).
    """
    spark = messages.sparkSession
    paths = {name: f"{work_dir}/{name}" for name in ["preview", "checkpoint"]}

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        raw = batch.select(F.lit("message").alias("kind"), message_text("value").alias("text")).limit(rows)
        good, _ = split_decoded(decode_batch(batch))
        results = (good.groupBy(window_column("arrival_ts", length, SLIDE), "symbol")
                   .agg(F.avg("close").alias("avg_close")).transform(flatten_window)
                   .withColumn("place", F.row_number().over(Window.partitionBy("window_start").orderBy("symbol")))
                   .where(F.col("place") <= rows)
                   .select(F.lit("result").alias("kind"),
                           F.concat_ws(",", F.col("window_end").cast("string"),
                                       F.coalesce("symbol", F.lit("null")),
                                       F.col("avg_close").cast("string")).alias("text")))
        shown = raw.unionByName(results)
        changelog.write_batch(shown, paths["preview"], batch_id)
        stored = spark.read.parquet(f"{paths['preview']}/{changelog.BATCH_COLUMN}={batch_id}")
        for row in stored.orderBy("kind", "text").toLocalIterator():
            print(row.kind, row.text, file=sys.stdout, flush=True)
        batch.unpersist()

    writer = messages.writeStream.foreachBatch(process).option("checkpointLocation", paths["checkpoint"])
    return JobRun([_trigger(writer, trigger).start()], paths)
