"""Shards of near-equal size by sampled splitters.

Records are ordered by a key made of their text's hash and their id's hash,
so equal texts stand together and a large group of copies can still be cut.
A size-weighted sample of the keys gives quantile boundaries; records are
partitioned into those ranges, and ranges that turn out overfull are
subdivided.  Running sizes inside ranges and over the small table of range
totals give every record its place on one line of bytes, which is cut into
the shards.

A record that is large against a shard would spoil the cut, so the few
records above one percent of a shard are placed first, copies together and the
largest groups into the emptiest shards, and the line fills up what they leave.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.session import materialize

RANGES = 256
SAMPLES_PER_RANGE = 40
PIECES = 16  # of an overfull range
LARGE_PART = 100  # a record of over 1/100 of a shard is large: under 100 of them per shard


def _room(loads: list[int], total: int) -> list[int]:
    """Sizes that, added to ``loads``, level the shards and sum to ``total``."""
    order = sorted(loads)
    level = 0
    for n in range(len(order), 0, -1):
        level = (sum(order[:n]) + total) // n
        if level >= order[n - 1]:
            break
    return [max(0, level - x) for x in loads]


def _place_large(large: DataFrame, n_shards: int, fair: float) -> tuple[list[tuple], list[int], list[int]]:
    """Largest groups first into the emptiest shard: (row, shard, slot), bytes and records per shard.

    A group is cut only if no shard has room for it below its ``fair`` size.
    """
    groups: dict[int, list] = defaultdict(list)
    for r in large.select("row", "size", "group_hash").orderBy("row").collect():
        groups[r["group_hash"]].append(r)
    heap, loads, counts, placed = [(0, s) for s in range(n_shards)], [0] * n_shards, [0] * n_shards, []
    for _, rows in sorted(groups.items(), key=lambda g: (-sum(r["size"] for r in g[1]), g[0])):
        while rows:
            _, s = heapq.heappop(heap)
            room = max(1, int((fair - loads[s]) // rows[0]["size"]))
            for r in rows[:room]:
                placed.append((r["row"], s, counts[s]))
                loads[s] += r["size"]
                counts[s] += 1
            rows = rows[room:]
            heapq.heappush(heap, (loads[s], s))
    return placed, loads, counts


def _at_or_below(bounds: list[int], value: Column) -> Column:
    """How many of the sorted ``bounds`` are at most ``value``."""
    if not bounds:
        return F.lit(0)
    return F.size(F.filter(F.array(*[F.lit(b).cast("long") for b in bounds]), lambda b: b <= value))


def _before(totals: DataFrame, order: list[str], column: str) -> Column:
    """Sum of ``column`` over the earlier rows of a table of range totals."""
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(column).over(w), F.lit(0))


def shard_evenly(records: DataFrame, n_shards: int, n_ranges: int = RANGES) -> DataFrame:
    """``records`` with ``shard`` (0 to n_shards - 1) and ``slot`` (gapless from 0 in each shard).

    ``records`` has a positive ``size`` and two hashes: ``group_hash`` (equal
    for records to keep together where sizes allow) and ``own_hash``.  The
    names ``row``, ``key``, ``part``, ``sub`` and ``bounds`` are used inside and
    must be free.  Repeated rows are separate records.  An empty table stays empty.
    """
    low = (1 << 24) - 1
    rows = materialize(records.withColumns({
        "row": F.monotonically_increasing_id(),
        "key": F.col("group_hash").bitwiseAND(F.lit(~low)).bitwiseOR(F.col("own_hash").bitwiseAND(F.lit(low)))}),
        "shard-keys")
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    is_large = F.col("size") * (LARGE_PART * n_shards) > total
    placed, loads, counts = _place_large(rows.where(is_large), n_shards, total / n_shards)
    light, light_total = rows.where(~is_large), total - sum(loads)

    # Size-weighted sample: a record is drawn with a probability in proportion to its size.
    draw = F.pmod(F.xxhash64("own_hash", "row"), F.lit(1 << 30)) / float(1 << 30)
    wanted = n_ranges * SAMPLES_PER_RANGE
    quantiles = [i / n_ranges for i in range(1, n_ranges)]
    splitters = (light.where(draw * max(light_total, 1) < F.col("size") * wanted)
                 .agg(F.percentile_approx("key", quantiles, 100 * n_ranges)).first()[0]) or []
    splitters = sorted(set(splitters))
    ranged = light.withColumn("part", _at_or_below(splitters, F.col("key")))

    # Overfull ranges are cut again at finer quantiles of their keys, so copies stay side by side.
    sizes = ranged.groupBy("part").agg(F.sum("size").alias("part_size"))
    overfull = sizes.where(F.col("part_size") * n_ranges > 2 * light_total).select("part")
    finer = (ranged.join(F.broadcast(overfull), "part")
             .where(draw * max(light_total, 1) < F.col("size") * wanted * PIECES).groupBy("part")
             .agg(F.percentile_approx("key", [i / PIECES for i in range(1, PIECES)], 100 * PIECES).alias("bounds")))
    below = F.size(F.filter("bounds", lambda b: b <= F.col("key")))
    ranged = materialize(ranged.join(F.broadcast(finer), "part", "left").withColumn(
        "sub", F.when(F.col("bounds").isNull(), 0).otherwise(below)).drop("bounds"), "shard-ranges")

    ends, filled = [], 0
    for room in _room(loads, light_total)[:-1]:
        filled += room
        ends.append(filled)
    starts = ranged.groupBy("part", "sub").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    starts = starts.select("part", "sub", _before(starts, ["part", "sub"], "bytes").alias("bytes_before"),
                           _before(starts, ["part", "sub"], "n").alias("n_before"))
    inside = Window.partitionBy("part", "sub").orderBy("key", "row")
    middle = F.col("bytes_before") + F.sum("size").over(
        inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    cut = materialize(
        ranged.join(F.broadcast(starts), ["part", "sub"])
        .withColumns({"middle": middle.cast("long"), "rank": F.col("n_before") + F.row_number().over(inside) - 1})
        .withColumn("shard", _at_or_below(ends, F.col("middle")))
        .drop("bytes_before", "n_before", "middle", "part", "sub"), "shard-cut")
    first = cut.groupBy("shard").agg(F.min("rank").alias("first"))
    taken = F.get(F.array(*[F.lit(c) for c in counts]), F.col("shard"))
    columns = [*records.columns, "shard", "slot"]
    lights = cut.join(F.broadcast(first), "shard").withColumn("slot", F.col("rank") - F.col("first") + taken)
    spark = records.sparkSession
    table = spark.createDataFrame(placed, "row long, shard int, slot long")
    larges = rows.where(is_large).join(F.broadcast(table), "row")
    return lights.select(columns).unionByName(larges.select(columns))
