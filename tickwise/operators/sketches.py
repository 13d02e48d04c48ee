"""Approximate summaries: quantiles, heavy hitters and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profit_quantiles(scores: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of each symbol's window profit.

    ``percentile_approx`` keeps a mergeable quantile summary per symbol; its
    rank error is at most n / accuracy.
    """
    valid = scores.where(F.col("profit").isNotNull() & ~F.isnan("profit"))
    q = F.percentile_approx("profit", [0.1, 0.5, 0.9], accuracy)
    return (valid.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("symbol", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90")))


def heavy_hitters(ticks: DataFrame, share: float = 0.01) -> DataFrame:
    """Symbols holding at least ``share`` of all ticks, with their counts.

    Counts per symbol are a combining aggregate (exact, and small after the
    map-side combine); the total is a scalar subquery that Spark evaluates
    once, so nothing passes through the driver.
    """
    total = ticks.agg(F.count(F.lit(1))).scalar()
    counts = (ticks.where(F.col("symbol").isNotNull()).groupBy("symbol")
              .agg(F.count(F.lit(1)).alias("approx_count")))
    return counts.where(F.col("approx_count") >= F.lit(share) * total)


def sample_ticks(ticks: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Each row kept independently with probability ``fraction`` (Bernoulli sampling)."""
    return ticks.sample(withReplacement=False, fraction=fraction, seed=seed)
