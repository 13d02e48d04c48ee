"""Streaming leaders and the running record holder on event-time windows.

Three queries with separate checkpoints:

1. decoded ticks -> windowed scores (watermarked, append mode) -> per-window
   leader (a second aggregation chained in the same query) -> a Parquet
   leaders table;
2. that table read as a file stream -> ``applyInPandasWithState`` holding the
   record ``(score, symbol)`` -> record rows and announcement lines.

The record state is one small row, and every micro-batch of the second query
carries one row per closed window, sorted by window end before it is applied.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickwise.functions.decode import decode_messages
from tickwise.operators import leaders
from tickwise.operators.windows import SLIDE, WINDOW_LENGTH, window_column
from tickwise.streaming.jobs import JobRun, _trigger

LEADER_SCHEMA = "window_start timestamp, window_end timestamp, symbol string, score double"
RECORD_SCHEMA = "window_start timestamp, window_end timestamp, symbol string, score double, line string"
STATE_SCHEMA = "score double, symbol string"


def _record_updates(label: str):
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        score, holder = (0.0, None)
        if state.exists:
            score, holder = state.get
        rows = pd.concat(list(batches), ignore_index=True).sort_values("window_end", kind="stable")
        out = []
        for row in rows.itertuples(index=False):
            if row.score > score:
                score = row.score
                if row.symbol is not None:
                    holder = row.symbol
            line = label + (holder if holder is not None else "null")
            out.append((row.window_start, row.window_end, holder, score, line))
        state.update((score, holder))
        yield pd.DataFrame(out, columns=["window_start", "window_end", "symbol", "score", "line"])

    return update


def event_time_leaders(messages: DataFrame, measure: str = "profit", delay: str = "1 minute",
                       length: str = WINDOW_LENGTH) -> DataFrame:
    """Per closed event-time window, the leading symbol by profit or traded volume."""
    ticks = decode_messages(messages, keep=[]).where(F.col("error").isNull() & F.col("ts").isNotNull())
    if measure == "profit":
        slide, agg = SLIDE, (F.avg("close") - F.avg("open")).alias("score")
    else:
        slide, agg = None, F.sum(F.abs("volume")).alias("score")
    scores = (ticks.withWatermark("ts", delay)
              .groupBy(window_column("ts", length, slide), "symbol").agg(agg)
              .where(F.col("score").isNotNull() & ~F.isnan("score")))
    best = F.min_by(F.struct("symbol", "score"), F.struct((-F.col("score")).alias("neg"), F.col("symbol")))
    return (scores.groupBy("window").agg(best.alias("best"))
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    "best.symbol", "best.score"))


def start_record_holder(messages: DataFrame, work_dir: str, measure: str = "profit",
                        trigger: dict | None = None, delay: str = "1 minute") -> JobRun:
    """Start the leaders query and the record-holder query; see the module notes.

    The record query reads what the leaders query committed, so with
    ``availableNow`` run the first to completion before starting the second
    (``run_record_holder_once`` does that).
    """
    spark = messages.sparkSession
    paths = {name: f"{work_dir}/{name}" for name in ["leaders", "records", "checkpoint"]}
    lead = (event_time_leaders(messages, measure, delay).writeStream.outputMode("append").format("parquet")
            .option("path", paths["leaders"]).option("checkpointLocation", f"{paths['checkpoint']}/leaders"))
    lead_query = _trigger(lead, trigger).start()
    return JobRun([lead_query], paths)


def start_record_query(spark, paths: dict[str, str], measure: str = "profit",
                       trigger: dict | None = None):
    label = leaders.PROFIT_LABEL if measure == "profit" else leaders.VOLUME_LABEL
    stream = spark.readStream.schema(LEADER_SCHEMA).parquet(paths["leaders"])
    records = (stream.withColumn("_key", F.lit(measure)).groupBy("_key")
               .applyInPandasWithState(_record_updates(label), RECORD_SCHEMA, STATE_SCHEMA, "append",
                                       GroupStateTimeout.NoTimeout))
    writer = (records.writeStream.outputMode("append").format("parquet").option("path", paths["records"])
              .option("checkpointLocation", f"{paths['checkpoint']}/records"))
    return _trigger(writer, trigger).start()


def run_record_holder_once(messages: DataFrame, work_dir: str, measure: str = "profit",
                           delay: str = "1 minute") -> JobRun:
    """Catch up both queries in order: leaders first, then the record holder."""
    run = start_record_holder(messages, work_dir, measure, {"availableNow": True}, delay)
    run.await_all()
    record_query = start_record_query(messages.sparkSession, run.paths, measure, {"availableNow": True})
    record_query.awaitTermination()
    run.queries.append(record_query)
    return run
