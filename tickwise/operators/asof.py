"""As-of lookup: for each left row, the latest right row of the same key at or before its time.

Spark has no as-of join operator, and a window over the union of both sides
partitioned by key would put a busy key in one task.  Here the time axis is
cut into buckets (days by default):

1. inside a (key, bucket), both sides stand in one time order, and each left
   row takes the last right row before it; no pairs are built, so many lookups
   of a busy key cost no more than their rows;
2. left rows with no match there take the last right row of the latest
   earlier bucket, found over a summary with one row per (key, bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_lookup(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                values: list[str], bucket: str = "day") -> DataFrame:
    """``left`` (distinct rows) with ``values`` of the matching right row, NULL if none.

    Keys compare exactly; NULL keys never match.
    """
    payload = F.struct(*[F.col(v).alias(v) for v in values])
    r = (right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull())
         .select(F.col(key).alias("_k"), F.date_trunc(bucket, right_time).alias("_b"),
                 F.col(right_time).alias("_time"), payload.alias("_payload")))
    can_match = F.col(key).isNotNull() & F.col(left_time).isNotNull()
    keyed = (left.where(can_match)
             .select(F.col(key).alias("_k"), F.date_trunc(bucket, left_time).alias("_b"),
                     F.col(left_time).alias("_time"), F.struct(*[left[c] for c in left.columns]).alias("_left")))

    # Of equal times the right row, which has no _left, comes first.
    in_bucket = (Window.partitionBy("_k", "_b").orderBy("_time", F.col("_left").isNotNull())
                 .rowsBetween(Window.unboundedPreceding, 0))
    local = (r.unionByName(keyed, allowMissingColumns=True)
             .withColumn("_local", F.last("_payload", ignorenulls=True).over(in_bucket))
             .where(F.col("_left").isNotNull()).select("_k", "_b", "_left", "_local"))

    summary = (r.groupBy("_k", "_b").agg(F.max_by("_payload", "_time").alias("_last"))
               .select("_k", "_b", "_last", F.lit(1).alias("_kind")))
    markers = (keyed.select("_k", "_b").distinct()
               .select("_k", "_b", F.lit(None).cast(summary.schema["_last"].dataType).alias("_last"),
                       F.lit(0).alias("_kind")))
    scan = Window.partitionBy("_k").orderBy("_b", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    carry = (markers.unionByName(summary)
             .withColumn("_carry", F.last("_last", ignorenulls=True).over(scan))
             .where(F.col("_kind") == 0).select("_k", "_b", "_carry"))

    best = F.coalesce("_local", "_carry")
    found = (local.join(carry, ["_k", "_b"], "left")
             .select(*[F.col("_left")[c].alias(c) for c in left.columns], *[best[v].alias(v) for v in values]))
    return found.unionByName(left.where(~can_match), allowMissingColumns=True)
