"""Joins of ticks with reference data (listed symbols) and watchlists.

The symbols table has one row per listed instrument; Spark broadcasts it when
its statistics say it is small and falls back to a shuffle join otherwise.
Aggregations that only need per-symbol totals are reduced before the join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.asof import asof_lookup
from tickwise.operators.scan import prefix_max


def enrich_ticks(ticks: DataFrame, symbols: DataFrame) -> DataFrame:
    """Every tick with its asset class, venue and quote currency (NULL when unlisted)."""
    ref = symbols.select("symbol", "asset_class", "venue", "quote_currency")
    return (ticks.select("symbol", "ts", "close", "volume")
            .join(ref, "symbol", "left")
            .select("symbol", "ts", "close", "volume", "asset_class", "venue", "quote_currency"))


def asset_class_hourly_volume(ticks: DataFrame, symbols: DataFrame) -> DataFrame:
    """Ticks, active symbols and traded volume per asset class and hour.

    Ticks are first reduced to one row per (symbol, hour), so the join and the
    distinct count work on that much smaller table.
    """
    per_symbol_hour = (ticks.where(F.col("ts").isNotNull())
                       .groupBy("symbol", F.date_trunc("hour", "ts").alias("hour_start"))
                       .agg(F.count(F.lit(1)).alias("ticks"), F.sum(F.abs("volume")).alias("volume")))
    joined = per_symbol_hour.join(symbols.select("symbol", "asset_class"), "symbol")
    return joined.groupBy("asset_class", "hour_start").agg(
        F.sum("ticks").cast("bigint").alias("ticks"),
        F.count(F.lit(1)).alias("symbols"),
        F.sum("volume").alias("total_volume"))


def volume_rollup(ticks: DataFrame, symbols: DataFrame) -> DataFrame:
    """Traded volume by (asset class, venue, symbol) with subtotals and a grand total.

    ``level`` counts the rolled-up columns: 0 for a symbol, 3 for the total.
    """
    per_symbol = (ticks.groupBy("symbol")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum(F.abs("volume")).alias("v")))
    joined = per_symbol.join(symbols.select("symbol", "asset_class", "venue"), "symbol")
    rolled = joined.rollup("asset_class", "venue", "symbol").agg(
        F.bit_count(F.grouping_id()).cast("int").alias("level"),
        F.sum("n").cast("bigint").alias("ticks"),
        F.sum("v").alias("total_volume"))
    return rolled.select("level", "asset_class", "venue", "symbol", "ticks", "total_volume")


def stale_symbols(ticks: DataFrame, symbols: DataFrame, as_of: dt.datetime, quiet: str = "60 minutes") -> DataFrame:
    """Listed, not delisted symbols with no tick in the ``quiet`` span before ``as_of``."""
    as_of_col = F.lit(as_of).cast("timestamp")
    last = (ticks.where(F.col("ts") <= as_of_col).groupBy("symbol").agg(F.max("ts").alias("last_ts")))
    active = symbols.where(F.col("delisted_at").isNull() | (F.col("delisted_at") > as_of_col)).select("symbol")
    minutes = F.floor((F.unix_micros(as_of_col) - F.unix_micros("last_ts")) / 60_000_000).cast("bigint")
    return (active.join(last, "symbol", "left")
            .where(F.col("last_ts").isNull() | (F.col("last_ts") < as_of_col - F.expr(f"INTERVAL {quiet}")))
            .select("symbol", "last_ts", minutes.alias("minutes_quiet")))


def coverage_intervals(watchlists: DataFrame, block: str = "day") -> DataFrame:
    """Per symbol, the disjoint spans covered by at least one watchlist entry.

    An entry covers ``[added_at, removed_at)``; a NULL ``removed_at`` is open.
    In ``added_at`` order an entry opens a new span when it starts after every
    earlier entry has ended; otherwise it extends the current span.  Both steps
    are blocked prefix scans, so a symbol on many lists needs no single task.
    """
    far = F.lit(dt.datetime(9999, 12, 31, tzinfo=dt.timezone.utc)).cast("timestamp")
    entries = (watchlists.select("symbol", "added_at", F.coalesce("removed_at", far).alias("until"))
               .where(F.col("added_at") < F.col("until"))
               .withColumn("_from", F.unix_micros("added_at")).withColumn("_to", F.unix_micros("until")))
    order, blocks = F.col("_from"), F.date_trunc(block, "added_at")
    reach = prefix_max(entries, "_to", order, blocks, keys=["symbol"], name="_reach")
    opens = reach.withColumn("_open", F.when(F.col("_reach").isNull() | (F.col("_from") > F.col("_reach")),
                                             F.col("_from")))
    spans = prefix_max(opens, "_open", order, blocks, keys=["symbol"], name="_prior_open")
    return (spans.groupBy("symbol", F.coalesce("_open", "_prior_open").alias("_span"))
            .agg(F.min("added_at").alias("start"), F.max("until").alias("until")).drop("_span"))


def watchlist_filter(ticks: DataFrame, watchlists: DataFrame, bucket: str = "day") -> DataFrame:
    """Ticks whose symbol was on some watchlist at the tick's time, each tick once.

    A range join made an equi-join: every merged coverage span is exploded
    into the ``bucket`` periods it touches, ticks join on (symbol, period) and
    keep the rows inside the span.  The semi join keeps copies as copies.
    """
    spans = coverage_intervals(watchlists)
    ticks = ticks.where(F.col("symbol").isNotNull() & F.col("ts").isNotNull())
    # Open spans end at the last tick: a scalar subquery, evaluated once by Spark.
    last_day = F.least(F.col("until"), ticks.agg(F.max("ts")).scalar())
    periods = spans.where(F.col("start") <= last_day).select(
        "symbol", "start", "until",
        F.explode(F.sequence(F.date_trunc(bucket, "start"), F.date_trunc(bucket, last_day),
                             F.expr(f"INTERVAL 1 {bucket.upper()}"))).alias("_bucket"))
    keyed = ticks.withColumn("_bucket", F.date_trunc(bucket, "ts"))
    p = periods.alias("p")
    cond = ((keyed["symbol"] == p["symbol"]) & (keyed["_bucket"] == p["_bucket"])
            & (keyed["ts"] >= p["start"]) & (keyed["ts"] < p["until"]))
    return keyed.join(p, cond, "left_semi").drop("_bucket")


def watchlist_entry_price(watchlists: DataFrame, bars: DataFrame) -> DataFrame:
    """For every distinct entry, the last bar of its symbol at or before ``added_at``."""
    entries = watchlists.select("watchlist_id", "symbol", "added_at").distinct()
    found = asof_lookup(entries, bars.select("symbol", "ts", "close"), "symbol", "added_at", "ts",
                        ["ts", "close"])
    return found.select("watchlist_id", "symbol", "added_at", F.col("ts").alias("entry_ts"),
                        F.col("close").alias("entry_close"))


def watchlist_performance(watchlists: DataFrame, bars: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Return of each open entry from its entry close to the last close at ``as_of``."""
    as_of_col = F.lit(as_of).cast("timestamp")
    open_entries = (watchlists.where((F.col("added_at") <= as_of_col)
                                     & (F.col("removed_at").isNull() | (F.col("removed_at") > as_of_col)))
                    .select("watchlist_id", "symbol", "added_at").distinct())
    entry = watchlist_entry_price(open_entries, bars)
    last = (bars.where(F.col("ts") <= as_of_col).groupBy("symbol")
            .agg(F.max_by("close", "ts").alias("last_close")))
    def good(c):
        return F.col(c).isNotNull() & ~F.isnan(c) & (F.col(c) > 0)

    change = F.when(good("entry_close") & good("last_close"), F.col("last_close") / F.col("entry_close") - 1)
    return (entry.join(last, "symbol", "left")
            .select("watchlist_id", "symbol", "added_at", "entry_close", "last_close", change.alias("change")))
