"""Per-symbol bar-sequence building blocks that scale with a skewed symbol.

A window function partitioned by symbol would put all bars of a busy symbol
in one task.  Instead:

* ``sequence_index`` numbers each symbol's bars 0, 1, 2, ... in time order from
  per-(symbol, hour) counts and their running totals, so a bar's predecessor
  is an equi-join on ``(symbol, idx - 1)``;
* ``with_halo`` cuts the numbered bars into chunks of ``size`` rows and copies
  the last ``halo`` rows of each chunk into the next one, so a rolling window
  of up to ``halo + 1`` bars runs inside ``(symbol, chunk)`` partitions;
* ``ema`` evaluates the recurrence ``y = alpha * x + (1 - alpha) * y_prev``
  in closed form inside chunks (running sums of ``x * c^-k``) and carries the
  values at the ends of all earlier chunks over.  A chunk is long enough that
  ``(1 - alpha)^size < 1e-18``, so the chunk before last still counts where the
  last one was all zeros, and one ``CARRIED_CHUNKS`` back is below the
  smallest double.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_ROWS = 4096
CARRIED_CHUNKS = 18


def valid_close(bars: DataFrame) -> DataFrame:
    """Bars whose close is a positive number (not NULL, not NaN)."""
    return bars.where(F.col("close").isNotNull() & ~F.isnan("close") & (F.col("close") > 0))


def clean_bars(bars: DataFrame, size: int = CHUNK_ROWS) -> DataFrame:
    """Bars with a positive, finite close, without misprints.

    A misprint's close is above twice, or below half, both neighbouring closes
    of its symbol; a symbol's first and last bar stay.
    """
    indexed = sequence_index(valid_close(bars).where(F.col("close") < float("inf")))
    own, before, after = (F.floor((F.col("idx") + near) / size).cast("bigint") for near in (0, -1, 1))
    chunks = indexed.withColumn("chunk", F.explode(F.array_distinct(F.array(own, before, after)))).withColumn("own", own)
    order = Window.partitionBy("symbol", "chunk").orderBy("idx")
    chunks = chunks.withColumn("last", F.lag("close").over(order)).withColumn("next", F.lead("close").over(order))
    misprint = ((F.col("close") > 2 * F.greatest("last", "next")) | (F.col("close") < F.least("last", "next") / 2))
    inner = F.col("last").isNotNull() & F.col("next").isNotNull()
    return chunks.where((F.col("chunk") == F.col("own")) & ~(inner & misprint)).select(bars.columns)


def sequence_index(bars: DataFrame, key: str = "symbol", ts: str = "ts", block: str = "hour",
                   name: str = "idx") -> DataFrame:
    """Add ``name``: the 0-based position of each row in its key's ``ts`` order.

    ``(key, ts)`` must be unique, as it is after deduplication.
    """
    staged = bars.withColumn("__seq_block", F.date_trunc(block, ts))
    counts = staged.groupBy(key, "__seq_block").agg(F.count(F.lit(1)).alias("__seq_n"))
    before = Window.partitionBy(key).orderBy("__seq_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, "__seq_block",
                            F.coalesce(F.sum("__seq_n").over(before), F.lit(0)).alias("__seq_offset"))
    local = Window.partitionBy(key, "__seq_block").orderBy(ts)
    return (staged.join(offsets, [key, "__seq_block"])
            .withColumn(name, (F.col("__seq_offset") + F.row_number().over(local) - 1).cast("bigint"))
            .drop("__seq_block", "__seq_offset"))


def previous_values(indexed: DataFrame, cols: list[str], key: str = "symbol", idx: str = "idx",
                    prefix: str = "prev_") -> DataFrame:
    """Attach the predecessor's ``cols`` as ``prefix + col`` (NULL for the first row)."""
    prev = indexed.select(F.col(key).alias("__prev_key"), (F.col(idx) + 1).alias("__prev_idx"),
                          *[F.col(c).alias(prefix + c) for c in cols])
    cond = (F.col(key) == F.col("__prev_key")) & (F.col(idx) == F.col("__prev_idx"))
    return indexed.join(prev, cond, "left").drop("__prev_key", "__prev_idx")


def with_halo(indexed: DataFrame, halo: int, size: int = CHUNK_ROWS, idx: str = "idx") -> DataFrame:
    """Add ``chunk`` and ``halo`` columns; the last ``halo`` rows of every chunk
    appear again, flagged, at the start of the next chunk."""
    if halo > size:
        raise ValueError("halo must not exceed the chunk size")
    # Copies are made row by row: a union would compute the bars twice.
    own, reached = (F.floor((F.col(idx) + ahead) / size).cast("bigint") for ahead in (0, halo))
    return (indexed.withColumn("chunk", F.explode(F.array_distinct(F.array(own, reached))))
            .withColumn("halo", F.col("chunk") != own))


def with_time_halo(rows: DataFrame, length_us: int, block_us: int = 3_600_000_000, ts: str = "ts",
                   ahead: bool = False) -> DataFrame:
    """Add ``at`` (microseconds), ``chunk`` and ``halo``: rows of the last ``length_us`` before a chunk's end
    appear again, flagged, in the next chunk, so a frame reaching ``length_us`` back fits into one chunk.
    With ``ahead``, the first rows of a chunk appear in the one before, for frames that reach forward."""
    if length_us > block_us:
        raise ValueError("a frame must not be longer than a chunk")
    rows = rows.withColumn("at", F.unix_micros(ts))
    reach = -length_us if ahead else length_us
    chunk, reached = (F.floor((F.col("at") + moved) / block_us).cast("bigint") for moved in (0, reach))
    return (rows.withColumn("chunk", F.explode(F.array_distinct(F.array(chunk, reached))))
            .withColumn("halo", F.col("chunk") != chunk))


def rolling(key: str = "symbol", idx: str = "idx", preceding: int = 0, following: int = 0):
    """A bounded row frame inside (key, chunk) partitions of :func:`with_halo` output."""
    return Window.partitionBy(key, "chunk").orderBy(idx).rowsBetween(-preceding, following)


def chunk_rows_for(alpha: float) -> int:
    """Rows per chunk so that ``(1 - alpha) ** rows`` is below 1e-18."""
    decay = 1.0 - alpha
    if decay <= 0.0:
        return 1
    return max(1, math.ceil(math.log(1e-18) / math.log(decay)))


def ema(rows: DataFrame, x: str, alpha: float, init: DataFrame, key: str = "symbol", pos: str = "pos",
        name: str = "ema") -> DataFrame:
    """Add ``name``: ``y[pos] = alpha * x[pos] + (1 - alpha) * y[pos - 1]``.

    ``pos`` numbers each key's rows from 0; ``init`` holds ``(key, init)``, the
    value before position 0.  ``x`` must not be NULL.
    """
    return emas(rows, [(name, x, alpha, init.select(key, F.col("init").alias(name + "__init")))], key, pos)


def emas(rows: DataFrame, specs: list[tuple[str, str, float, DataFrame]], key: str = "symbol",
         pos: str = "pos") -> DataFrame:
    """Several EMAs in one pass: ``specs`` holds ``(name, x, alpha, init)`` where
    ``init`` has columns ``(key, name + "__init")``.

    One chunking serves all of them: the longest chunk any alpha needs.
    """
    size = max(chunk_rows_for(alpha) for _, _, alpha, _ in specs)
    for _, _, alpha, _ in specs:
        if size * -math.log(1.0 - alpha) > 700:
            raise ValueError("alphas too far apart for one chunking")
    k = F.col("__ema_k")
    staged = (rows.withColumn("__ema_chunk", F.floor(F.col(pos) / size).cast("bigint"))
              .withColumn("__ema_k", F.col(pos) % size))
    in_chunk = Window.partitionBy(key, "__ema_chunk").orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    for name, x, alpha, _ in specs:
        c = 1.0 - alpha
        scaled = F.lit(alpha) * F.col(x) * F.pow(F.lit(c), -k)
        staged = staged.withColumn(f"{name}__local", F.pow(F.lit(c), k) * F.sum(scaled).over(in_chunk))

    ends = staged.groupBy(key, "__ema_chunk").agg(
        *[F.max_by(f"{name}__local", pos).alias(f"{name}__end") for name, _, _, _ in specs])
    for _, _, _, init in specs:
        ends = ends.join(init, key, "left")
    earlier = Window.partitionBy(key).orderBy("__ema_chunk").rowsBetween(-CARRIED_CHUNKS, -1)

    def carried(name: str, full: float) -> Column:
        before = F.aggregate(F.collect_list(f"{name}__end").over(earlier), F.lit(0.0), lambda y, end: y * full + end)
        return (before + F.col(f"{name}__init") * F.pow(F.lit(full), F.col("__ema_chunk"))).alias(f"{name}__carry")

    carries = ends.select(key, "__ema_chunk", *[carried(name, (1.0 - alpha) ** size) for name, _, alpha, _ in specs])
    staged = staged.join(carries, [key, "__ema_chunk"], "left")
    for name, _, alpha, _ in specs:
        staged = staged.withColumn(name, F.col(f"{name}__local") + F.pow(F.lit(1.0 - alpha), k + 1) * F.col(f"{name}__carry"))
    return staged.drop("__ema_chunk", "__ema_k", *[f"{name}__{part}" for name, _, _, _ in specs for part in ("local", "carry")])


def first_value_per_key(indexed: DataFrame, value: str | Column, key: str = "symbol", idx: str = "idx",
                        at: int = 0) -> DataFrame:
    """``(key, init)`` with ``value`` at position ``at``."""
    col = F.col(value) if isinstance(value, str) else value
    return indexed.where(F.col(idx) == at).select(key, col.alias("init"))
