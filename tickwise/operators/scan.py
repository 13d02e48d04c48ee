"""Prefix scans that do not funnel a whole key into one task.

A running maximum "over all earlier rows" is normally a window function
partitioned by the key, which puts every row of a busy key in one task.  Here
rows are cut into blocks that follow the order column (an hour of time, a
range of offsets).  Each block is scanned on its own, and the blocks are then
joined with a carry: the greatest value of all earlier blocks, computed over a
summary with one row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def prefix_max(
    df: DataFrame,
    value: str,
    order: Column,
    block: Column,
    keys: Sequence[str] = (),
    name: str = "prior_max",
) -> DataFrame:
    """Add ``name``: the greatest ``value`` among rows of the same ``keys`` whose
    ``order`` is strictly smaller.  NULL when there is none.

    ``order`` must be numeric and ``block`` non-decreasing in ``order``.
    """
    keys = list(keys)
    staged = df.withColumn("__scan_order", order).withColumn("__scan_block", block)
    local = (Window.partitionBy(*keys, "__scan_block").orderBy("__scan_order")
             .rangeBetween(Window.unboundedPreceding, -1))
    summary = staged.groupBy(*keys, "__scan_block").agg(F.max(value).alias("__scan_block_max"))
    earlier_blocks = (Window.partitionBy(*keys).orderBy("__scan_block")
                      .rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.select(*keys, "__scan_block", F.max("__scan_block_max").over(earlier_blocks).alias("__scan_carry"))
    return (staged.withColumn("__scan_local", F.max(value).over(local))
            .join(carry, [*keys, "__scan_block"], "left")
            .withColumn(name, F.greatest("__scan_local", "__scan_carry"))
            .drop("__scan_order", "__scan_block", "__scan_local", "__scan_carry"))


def running_sum(df: DataFrame, value: str, order: str, block: Column, keys: Sequence[str] = (),
                name: str = "running_sum") -> DataFrame:
    """Add ``name``: the sum of ``value`` over this row and all earlier ones of the same ``keys`` (NULL is a key too).

    ``order`` must be unique within the keys and ``block`` non-decreasing in it.
    """
    keys = list(keys)
    staged = df.withColumn("__scan_block", block)
    local = Window.partitionBy(*keys, "__scan_block").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    sums = staged.groupBy(*keys, "__scan_block").agg(F.sum(value).alias("__scan_sum"))
    earlier = Window.partitionBy(*keys).orderBy("__scan_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = sums.select(*[F.col(c).alias(f"__scan_{c}") for c in keys], F.col("__scan_block").alias("__scan_of"),
                        F.coalesce(F.sum("__scan_sum").over(earlier), F.lit(0.0)).alias("__scan_carry"))
    same = F.col("__scan_block") == F.col("__scan_of")
    for c in keys:
        same = same & F.col(c).eqNullSafe(F.col(f"__scan_{c}"))
    return (staged.withColumn("__scan_local", F.sum(value).over(local)).join(carry, same)
            .withColumn(name, F.col("__scan_carry") + F.coalesce("__scan_local", F.lit(0.0)))
            .select(*df.columns, name))
