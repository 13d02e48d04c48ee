"""Studies over the whole archive: moving-average lengths, volume and trends, the risk of watchlists.

All take clean bars (:func:`series.clean_bars`).
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators import series

LENGTHS = (5, 10, 20, 50, 100, 200)
HORIZONS = (1, 5, 15, 30, 60)
MINUTE = 60_000_000


def sma_length_search(clean: DataFrame, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Trade every pair of moving-average lengths: hold a symbol for one bar while the short mean is above the long one.

    The return from one bar to the next is booked on the later bar, with the
    means of the bar before it, so every frame looks back only.
    """
    chunks = series.with_halo(series.sequence_index(clean.select("symbol", "ts", "close")), halo=max(lengths) + 1)
    order = Window.partitionBy("symbol", "chunk").orderBy("idx")
    means = F.array(*[F.avg("close").over(series.rolling(preceding=n - 1)) for n in lengths])
    staged = (chunks.withColumn("means", means)
              .select("symbol", "idx", "halo", F.lag("means").over(order).alias("now"),
                      F.lag("means", 2).over(order).alias("before"),
                      (F.log("close") - F.log(F.lag("close").over(order))).alias("step"))
              .where(~F.col("halo") & (F.col("idx") >= min(lengths))))

    def above(at: str, short: int, long: int):
        return F.get(at, F.lit(short)) > F.get(at, F.lit(long)) * (1 + 1e-9)

    pairs = [F.when(F.col("idx") >= lengths[j], F.struct(
        F.lit(lengths[i]).alias("short"), F.lit(lengths[j]).alias("long"), above("now", i, j).alias("held"),
        ((F.col("idx") > lengths[j]) & above("before", i, j)).alias("held_before")))
        for i, j in combinations(range(len(lengths)), 2)]
    held = F.col("pair.held")
    return (staged.select("symbol", "step", F.explode(F.array_compact(F.array(*pairs))).alias("pair"))
            .groupBy("symbol", "pair.short", "pair.long")
            .agg(F.count("*").alias("bars"), F.count_if(held).alias("held"),
                 F.count_if(held & ~F.col("pair.held_before")).alias("trades"),
                 F.sum(F.when(held, F.col("step")).otherwise(0.0)).alias("gain"), F.sum("step").alias("buy_and_hold")))


def best_lengths(search: DataFrame) -> DataFrame:
    """Each symbol's pair with the greatest gain beside buying and holding it; ties go to the shorter lengths."""
    best = F.max_by(F.struct("short", "long", "gain", "buy_and_hold", "trades"),
                    F.struct("gain", -F.col("short"), -F.col("long"))).alias("best")
    return search.groupBy("symbol").agg(best).select("symbol", "best.*")


def volume_trend_study(clean: DataFrame, spikes: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Whether moves on exceptional volume go on more often than others, per direction and horizon in minutes.

    ``spikes`` holds the (symbol, ts) of bars with exceptional volume.
    """
    chunks = series.with_time_halo(clean.select("symbol", "ts", "open", "close"), max(horizons) * MINUTE, ahead=True)
    order = Window.partitionBy("symbol", "chunk").orderBy("at")
    later = F.array(*[F.struct(F.lit(h).alias("horizon_minutes"),
                               F.last("close").over(order.rangeBetween(1, h * MINUTE)).alias("later")) for h in horizons])
    moved = (F.col("open") > 0) & (F.col("open") < float("inf")) & (F.col("open") != F.col("close"))
    marked = spikes.select("symbol", "ts", F.lit(True).alias("spike"))
    moves = (chunks.withColumn("later", later).where(~F.col("halo") & moved).join(marked, ["symbol", "ts"], "left")
             .select(F.coalesce("spike", F.lit(False)).alias("spike"), "close",
                     F.when(F.col("close") > F.col("open"), "up").otherwise("down").alias("direction"),
                     F.inline("later")).where(F.col("later").isNotNull()))
    went_on = F.when(F.col("direction") == "up", F.col("later") > F.col("close")).otherwise(F.col("later") < F.col("close"))
    return moves.groupBy("spike", "direction", "horizon_minutes").agg(
        F.count("*").alias("moves"), F.avg(F.log("later") - F.log("close")).alias("mean_return"),
        F.avg(went_on.cast("int")).alias("continued"))


def watchlist_risk(clean: DataFrame, watchlists: DataFrame, as_of: dt.datetime, one_in: int = 20) -> DataFrame:
    """What each watchlist lost in its worst hours: the mildest of the worst ``1 / one_in`` of them, and their mean.

    A list's hourly return is the mean over the symbols that were on it at
    ``as_of``.  Lists whose symbols have no return keep a row with 0 hours.
    """
    now = F.lit(as_of).cast("timestamp")
    members = (watchlists.where((F.col("added_at") <= now) & (F.col("removed_at").isNull() | (F.col("removed_at") > now)))
               .select("watchlist_id", "symbol").distinct())
    closes = (clean.where(F.col("ts") < now)
              .groupBy("symbol", F.floor(F.unix_micros("ts") / (60 * MINUTE)).alias("hour"))
              .agg(F.max_by("close", "ts").alias("close")))
    before = closes.select("symbol", (F.col("hour") + 1).alias("hour"), F.col("close").alias("before"))
    returns = closes.join(before, ["symbol", "hour"]).select("symbol", "hour", (F.col("close") / F.col("before") - 1).alias("r"))
    hourly = members.join(returns, "symbol").groupBy("watchlist_id", "hour").agg(F.avg("r").alias("r"))
    of_list = Window.partitionBy("watchlist_id")
    worst = F.col("place") <= F.ceil(F.col("hours") / one_in)
    risks = (hourly.withColumn("place", F.row_number().over(of_list.orderBy("r"))).withColumn("hours", F.count("*").over(of_list))
             .where(worst).groupBy("watchlist_id")
             .agg(F.first("hours").alias("hours"), F.max("r").alias("bad_hour"), F.avg("r").alias("worst_mean")))
    return (members.groupBy("watchlist_id").agg(F.count("*").alias("members")).join(risks, "watchlist_id", "left")
            .select("watchlist_id", "members", F.coalesce("hours", F.lit(0)).alias("hours"), "bad_hour", "worst_mean"))
