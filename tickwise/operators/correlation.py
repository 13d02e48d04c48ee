"""Return correlation between symbols and clusters of strongly correlated symbols."""

from __future__ import annotations

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.operators.series import valid_close
from tickwise.session import checkpoint_root, materialize

# Symbols of a block: two blocks and a day's minutes make matrices of about 12 MB.
BLOCK_SYMBOLS = 500
# Relative variance below which returns count as constant.
ROUNDING = 1e-13


def minute_log_returns(bars: DataFrame) -> DataFrame:
    """Per symbol and UTC minute, ln(close / close of the minute just before).

    The minute close is the close of the minute's last valid bar; a return
    exists only when both minutes have one.  One row per (symbol, minute).
    """
    minute = F.date_trunc("minute", "ts")
    closes = (valid_close(bars).groupBy("symbol", minute.alias("minute"))
              .agg(F.max_by("close", "ts").alias("mclose")))
    prev = closes.select(F.col("symbol").alias("_s"), (F.col("minute") + F.expr("INTERVAL 1 MINUTE")).alias("_m"),
                         F.col("mclose").alias("_prev"))
    joined = closes.join(prev, (F.col("symbol") == F.col("_s")) & (F.col("minute") == F.col("_m")))
    return joined.select("symbol", "minute", F.log(F.col("mclose") / F.col("_prev")).alias("ret"))


def pair_sums(rows: pd.DataFrame) -> pd.DataFrame:
    """Sums over common minutes for all symbol pairs between two blocks, from matrix products.

    ``rows`` holds ``symbol``, ``minute``, ``ret``, the symbol's ``block`` and
    the two blocks' numbers ``low`` and ``high``.
    """
    symbols, column = np.unique(rows["symbol"].to_numpy(str), return_inverse=True)
    minutes, line = np.unique(rows["minute"].to_numpy(), return_inverse=True)
    ret, block = rows["ret"].to_numpy(), np.zeros(len(symbols), int)
    block[column] = rows["block"]
    finite = np.isfinite(ret)
    there, value, odd = (np.zeros((len(minutes), len(symbols))) for _ in range(3))
    there[line, column] = 1
    value[line, column] = np.where(finite, ret, 0)
    odd[line, column] = ~finite
    left, right = (np.flatnonzero(block == rows[side].iloc[0]) for side in ("low", "high"))
    here, mine, also, other = there[:, left], value[:, left], there[:, right], value[:, right]
    n = here.T @ also
    sums = [mine.T @ also, here.T @ other, (mine ** 2).T @ also, here.T @ other ** 2, mine.T @ other]
    if not finite.all():  # an infinite return leaves its pairs without a number
        sums[4][(odd[:, left].T @ also + here.T @ odd[:, right]) > 0] = np.nan
    i, j = np.nonzero(n)
    a, b = left[i], right[j]
    kept = a < b if rows["low"].iloc[0] == rows["high"].iloc[0] else a != b
    i, j, a, b = i[kept], j[kept], a[kept], b[kept]
    x, y, xx, yy, xy = (s[i, j] for s in sums)
    turned = a > b
    return pd.DataFrame({
        "symbol_a": symbols[np.minimum(a, b)], "symbol_b": symbols[np.maximum(a, b)], "n": n[i, j].astype(np.int64),
        "x": np.where(turned, y, x), "y": np.where(turned, x, y),
        "xx": np.where(turned, yy, xx), "yy": np.where(turned, xx, yy), "xy": xy})


def return_correlation(bars: DataFrame, min_minutes: int = 30, block_symbols: int = BLOCK_SYMBOLS) -> DataFrame:
    """Pearson correlation of minute returns for every pair of symbols.

    Symbols are dealt to blocks; each task takes two blocks for one day and
    sums products for all their pairs at once, so a return is copied once per
    block instead of once per partner, and one partial row per pair and day is
    shuffled.  Pairs need at least ``min_minutes`` common minutes and returns
    that vary on both sides (by more than rounding of the sums).
    """
    returns = materialize(minute_log_returns(bars), "minute-returns")
    blocks = max(1, -(-returns.select("symbol").distinct().count() // block_symbols))
    dealt = returns.select("symbol", "minute", "ret", F.to_date("minute").alias("day"),
                           F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int").alias("block"),
                           F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("partner"))
    dealt = dealt.select("symbol", "minute", "ret", "day", "block", F.least("block", "partner").alias("low"),
                         F.greatest("block", "partner").alias("high"))
    sums = (dealt.groupBy("low", "high", "day").applyInPandas(
        pair_sums, "symbol_a string, symbol_b string, n long, x double, y double, xx double, yy double, xy double")
        .groupBy("symbol_a", "symbol_b").agg(*[F.sum(c).alias(c) for c in ("n", "x", "y", "xx", "yy", "xy")]))

    def spread(total: str, squares: str) -> Column:
        varied = F.col("n") * F.col(squares) - F.col(total) * F.col(total)
        return F.when(varied > ROUNDING * F.col("n") * F.col(squares), varied)

    both = sums.where(F.col("n") >= min_minutes).withColumns({"_a": spread("x", "xx"), "_b": spread("y", "yy")})
    return (both.where(F.col("_a").isNotNull() & F.col("_b").isNotNull())
            .select("symbol_a", "symbol_b", "n",
                    ((F.col("n") * F.col("xy") - F.col("x") * F.col("y")) / (F.sqrt("_a") * F.sqrt("_b"))).alias("corr")))


def connected_components(edges: DataFrame, checkpoint_every: int = 4) -> DataFrame:
    """``(node, component)`` where component is the smallest node reachable.

    Minimum-label propagation: every round each node takes the smallest label
    among itself and its neighbours; it stops when no label changes.  Each
    round is a join and an aggregate; lineage is cut with reliable
    checkpoints under the session's checkpoint folder.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    both = (edges.select(F.col("src"), F.col("dst"))
            .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            .distinct())
    labels = both.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node"))
    held = None
    for round_no in count(1):
        offered = (both.join(labels, both["src"] == labels["node"])
                   .select(F.col("dst").alias("node"), F.col("label").alias("offer")))
        updated = (labels.join(offered.groupBy("node").agg(F.min("offer").alias("offer")), "node", "left")
                   .select("node", F.least("label", F.coalesce("offer", "label")).alias("label"),
                           (F.col("offer") < F.col("label")).alias("_moved")))
        if round_no % checkpoint_every == 0:
            updated = updated.checkpoint()
        else:
            updated = updated.persist()
        moved = updated.where(F.col("_moved")).limit(1).count()
        if held is not None:
            held.unpersist()
        held = updated
        labels = updated.drop("_moved")
        if moved == 0:
            break
    return labels.withColumnRenamed("label", "component")


def correlated_groups(correlations: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Symbols linked by chains of |corr| >= threshold, with group id and size."""
    links = (correlations.where(F.abs("corr") >= threshold)
             .select(F.col("symbol_a").alias("src"), F.col("symbol_b").alias("dst")))
    # The links are few; stored once, no round computes the correlations again.
    components = connected_components(materialize(links, "symbol-links"))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (components.join(sizes, "component")
            .select(F.col("node").alias("symbol"), F.col("component").alias("group_id"), "group_size"))
