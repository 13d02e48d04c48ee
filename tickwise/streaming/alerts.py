"""Watchlist alerts: one per entry, when its price has moved far enough since it was added.

The first tick of an entry sets its price; the first later tick whose close is
``threshold`` away raises the alert.  The state of every entry is kept in a
merged table, the ticks of watched symbols in a table by day.  A batch looks
only at entries whose symbol it touches and, unless a tick came before the
entry's first one, only at ticks from the batch's earliest time on.  So a late
tick corrects an alert, or takes it back, without a search through everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwise.streaming import jobs
from tickwise.streaming.merged_table import MergedTable, keep_latest

ENTRY = ["watchlist_id", "symbol", "added_at", "until"]
NEVER = "timestamp '9999-12-31 00:00:00'"  # the end of entries that were not removed
STATE = ("watchlist_id bigint, symbol string, added_at timestamp, until timestamp, first_ts timestamp, "
         "entry_close double, alert_ts timestamp, alert_close double, change double")


def alert_table(spark: SparkSession, path: str) -> MergedTable:
    return MergedTable(spark, path, StructType.fromDDL(STATE), keep_latest(*ENTRY))


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The entries that alert, as of the last batch."""
    state = alert_table(spark, path).read().where(F.col("alert_ts").isNotNull())
    removed_at = F.when(F.col("until") != F.expr(NEVER), F.col("until")).alias("removed_at")
    return state.select("watchlist_id", "symbol", "added_at", removed_at, "entry_close", "alert_ts", "alert_close", "change")


def find_alerts(entries: DataFrame, ticks: DataFrame, threshold: float) -> DataFrame:
    """The state of ``entries`` from ``ticks``.

    Entries have ``since``, from where on to look, and ``first_ts`` and
    ``entry_close`` where these are known.  An entry meets one row per hour of
    its symbol, and single ticks only in the hours where its span begins and
    ends and in the first hour between them that holds a far enough price.
    """
    order = ["ts", "arrival_ts", "topic", "partition", "offset", "close"]
    ticks = ticks.withColumn("hour", F.date_trunc("hour", "ts")).withColumn("tick", F.struct(*order))
    hours = ticks.groupBy("symbol", "hour").agg(F.min("tick").alias("first_tick"), F.min("close").alias("low"),
                                                F.max("close").alias("high"))
    entries = entries.withColumn("since_hour", F.date_trunc("hour", "since"))

    new = entries.where(F.col("entry_close").isNull())
    same_hour = new.join(ticks.select("symbol", F.col("hour").alias("since_hour"), "tick"), ["symbol", "since_hour"])
    same_hour = same_hour.where(F.col("tick.ts") >= F.col("since"))
    later = new.join(hours, "symbol").where(F.col("hour") > F.col("since_hour")).withColumn("tick", F.col("first_tick"))
    firsts = (same_hour.select(*ENTRY, "tick").unionByName(later.select(*ENTRY, "tick"))
              .where(F.col("tick.ts") < F.col("until")).groupBy(*ENTRY).agg(F.min("tick").alias("first")))
    started = entries.join(firsts, ENTRY, "left").select(
        *ENTRY, "since", "since_hour", F.coalesce("first_ts", "first.ts").alias("first_ts"),
        F.coalesce("entry_close", "first.close").alias("entry_close"))

    def change(price: str):
        return F.col(price) / F.col("entry_close") - 1

    until_hour = F.date_trunc("hour", "until")
    far_hours = (started.join(hours, "symbol").where((F.col("hour") > F.col("since_hour")) & (F.col("hour") < until_hour))
                 .where((change("high") >= threshold) | (change("low") <= -threshold))
                 .groupBy(*ENTRY).agg(F.min("hour").alias("far_hour")))
    looked_at = F.array_distinct(F.array_compact(F.array("since_hour", "far_hour", until_hour)))
    alerts = (started.join(far_hours, ENTRY, "left").withColumn("hour", F.explode(looked_at))
              .join(ticks.select("symbol", "hour", "tick"), ["symbol", "hour"])
              .where((F.col("tick.ts") >= F.col("since")) & (F.col("tick.ts") < F.col("until")))
              .where((change("tick.close") >= threshold) | (change("tick.close") <= -threshold))
              .groupBy(*ENTRY).agg(F.min("tick").alias("alert")))
    return started.join(alerts, ENTRY, "left").select(
        *ENTRY, "first_ts", "entry_close", F.col("alert.ts").alias("alert_ts"), F.col("alert.close").alias("alert_close"),
        change("alert.close").alias("change"))


def start_alerts(messages: DataFrame, watchlists: DataFrame, work_dir: str, trigger: dict | None = None,
                 threshold: float = 0.05) -> jobs.JobRun:
    """Watch a message stream for the entries of ``watchlists``; read the result with :func:`read_alerts`."""
    spark = messages.sparkSession
    paths = {name: f"{work_dir}/{name}" for name in ["alerts", "ticks", "checkpoint"]}
    state = alert_table(spark, paths["alerts"])
    entries = watchlists.select("watchlist_id", "symbol", "added_at",
                                F.coalesce("removed_at", F.expr(NEVER)).alias("until")).distinct()

    def process(batch: DataFrame, batch_id: int) -> None:
        good, _ = jobs.split_decoded(jobs.decode_batch(batch))
        usable = F.col("ts").isNotNull() & (F.col("close") > 0) & (F.col("close") < float("inf"))
        watched = (good.where(usable).join(entries.select("symbol").distinct(), "symbol", "left_semi")
                   .select("symbol", "ts", "arrival_ts", "topic", "partition", "offset", "close",
                           F.to_date("ts").alias("window_day"))).persist()
        jobs.write_partials(watched, paths["ticks"], batch_id)
        touched = watched.groupBy("symbol").agg(F.min("ts").alias("from_ts"), F.max("ts").alias("to_ts"))
        anew = F.col("first_ts").isNull() | (F.col("from_ts") <= F.col("first_ts"))
        concerned = (entries.join(touched, "symbol").where("from_ts < until AND to_ts >= added_at")
                     .join(state.read(), ENTRY, "left").where("alert_ts IS NULL OR from_ts <= alert_ts")
                     .select(*ENTRY, F.when(anew, F.col("added_at")).otherwise(F.col("from_ts")).alias("since"),
                             F.when(~anew, F.col("first_ts")).alias("first_ts"),
                             F.when(~anew, F.col("entry_close")).alias("entry_close"))).persist()
        earliest = concerned.agg(F.to_date(F.min("since"))).first()[0]
        if earliest is not None:
            ticks = jobs.read_partials(spark, paths["ticks"]).where(F.col("window_day") >= F.lit(earliest))
            state.write(find_alerts(concerned, ticks, threshold), batch_id)
        concerned.unpersist()
        watched.unpersist()

    writer = messages.writeStream.foreachBatch(process).option("checkpointLocation", paths["checkpoint"])
    return jobs.JobRun([writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()], paths)
