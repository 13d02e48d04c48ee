"""Backtest of the advice to buy each window's most traded symbol."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.operators.scan import running_sum
from tickwise.session import materialize


def _tradable(price: str) -> Column:
    return (F.col(price) > 0) & (F.col(price) < float("inf"))


def window_trades(prices: DataFrame, length: str = "10 minutes") -> DataFrame:
    """Per symbol and window ``bought``: the price there, the price one window later and their ratio ``growth``.

    Each price is sent to the trade it opens and to the one it closes, so one
    grouping pairs them up without joining the prices with themselves.
    """
    none = F.lit(None).cast("double")
    opens = F.struct(F.col("window_start").alias("bought"), F.col("vwap").alias("entry"), none.alias("exit"))
    closes = F.struct((F.col("window_start") - F.expr(f"INTERVAL {length}")).alias("bought"), none.alias("entry"),
                      F.col("vwap").alias("exit"))
    return (prices.where(F.col("symbol").isNotNull()).select("symbol", F.inline(F.array(opens, closes)))
            .groupBy("symbol", "bought").agg(F.max("entry").alias("entry_price"), F.max("exit").alias("exit_price"))
            .withColumn("growth", F.when(_tradable("entry_price") & _tradable("exit_price"),
                                         F.col("exit_price") / F.col("entry_price"))))


def backtest_picks(picks: DataFrame, prices: DataFrame, length: str = "10 minutes") -> DataFrame:
    """One row per pick: bought in the window after it, sold one window later, beside the mean trade of all symbols.

    ``picks`` has one ``symbol`` per ``window_end`` (NULL symbols are no
    picks), ``prices`` a ``vwap`` per symbol and ``window_start``.  A trade
    without two positive finite prices has a NULL return and leaves the equity
    as it is.  Equity is summed up as logarithms within days, then across them.
    """
    trades = materialize(window_trades(prices, length), "window-trades")
    market = trades.groupBy("bought").agg(F.avg("growth").alias("market_growth"))
    chosen = picks.where(F.col("symbol").isNotNull()).select("symbol", F.col("window_end").alias("bought"))
    rows = materialize(chosen.join(trades, ["symbol", "bought"], "left").join(market, "bought", "left")
                       .withColumns({"log_growth": F.log("growth"), "log_market": F.log("market_growth")}), "pick-trades")
    day = F.to_date("bought")
    summed = running_sum(running_sum(rows, "log_growth", "bought", day, name="log_equity"),
                         "log_market", "bought", day, name="log_market_equity")
    return summed.select(F.col("bought").alias("window_end"), "symbol", "entry_price", "exit_price",
                         (F.col("growth") - 1).alias("trade_return"), (F.col("market_growth") - 1).alias("market_return"),
                         F.exp("log_equity").alias("equity"), F.exp("log_market_equity").alias("market_equity"))


def final_equity(trade_list: DataFrame) -> DataFrame:
    """One row: the number of trades with a return and the last equity of the picks beside that of the market."""
    return trade_list.agg(F.count("trade_return").alias("trades"), F.max_by("equity", "window_end").alias("equity"),
                          F.max_by("market_equity", "window_end").alias("market_equity"))
