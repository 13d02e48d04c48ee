"""Leading symbol per window and the never-reset record holder.

``top_symbol`` keeps one row per window: a two-phase ``min_by`` aggregate, so
every window is reduced map-side before the shuffle.

``running_record`` follows a record that starts as ``(NULL, 0.0)``, is replaced
only by a strictly greater score, and never resets.  It is a prefix scan over
windows in time order.  Rather than moving every leader row into one task, the
scan runs in two levels: inside blocks of time (a day by default) with windows
partitioned by block, and across blocks over a summary with one row per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Announcement labels, printed exactly as written here (spacing included).
PROFIT_LABEL = "Most Profitable stock: "
VOLUME_LABEL = "Stock that can be purchased : "

LEADER_COLUMNS = ["window_start", "window_end", "symbol", "score"]


def top_symbol(scores: DataFrame, score_col: str, keys: list[str] | None = None, empty_windows: bool = False) -> DataFrame:
    """The row with the greatest score of each window (per ``keys``, if given).

    NULL and NaN scores do not count (NaN would otherwise compare greater
    than every number).  Among equal scores a NULL symbol comes first, then the
    smallest symbol by code point.  Windows without a valid score are absent,
    or with ``empty_windows`` have a NULL symbol and score.
    """
    keys = keys or []
    valid = F.col(score_col).isNotNull() & ~F.isnan(score_col)
    if not empty_windows:
        scores = scores.where(valid)
    best = F.min_by(
        F.struct(F.col("symbol"), F.col(score_col).alias("score")),
        F.when(valid, F.struct((-F.col(score_col)).alias("neg"), F.col("symbol"))),
    ).alias("best")
    return (scores.groupBy(*keys, "window_start", "window_end").agg(best)
            .select(*keys, "window_start", "window_end", "best.symbol", "best.score"))


def _join_null_safe(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    """Left join on ``cols`` where NULL matches NULL (a NULL key is a group of its own)."""
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in cols else F.col(c) for c in right.columns])
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(renamed[f"__r_{c}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, "left").drop(*[f"__r_{c}" for c in cols])


def _record_scan(leaders: DataFrame, block_unit: str = "day", keys: list[str] | None = None) -> DataFrame:
    """Leader rows with ``previous``, ``sets``, the record ``symbol`` and ``score``."""
    keys = keys or []
    block = F.date_trunc(block_unit, F.col("window_end"))
    rows = leaders.select(*keys, *LEADER_COLUMNS).withColumn("block", block)
    in_block = Window.partitionBy(*keys, "block").orderBy("window_end")
    earlier = in_block.rowsBetween(Window.unboundedPreceding, -1)
    so_far = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    # Level 1: greatest score of every earlier block (one row per block).
    block_max = rows.groupBy(*keys, "block").agg(F.max("score").alias("block_max"))
    across = Window.partitionBy(*keys).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carry_max = block_max.select(*keys, "block", F.max("block_max").over(across).alias("carry_max"))

    rows = (_join_null_safe(rows, carry_max, [*keys, "block"])
            .withColumn("local_max", F.max("score").over(earlier))
            .withColumn("previous", F.greatest(F.lit(0.0), F.coalesce("carry_max", F.lit(0.0)),
                                               F.coalesce("local_max", F.lit(0.0))))
            .withColumn("sets", F.col("score") > F.col("previous")))

    # Level 2: the symbol of the latest record-setting row with a symbol.
    setter = F.when(F.col("sets") & F.col("symbol").isNotNull(), F.col("symbol"))
    rows = rows.withColumn("local_symbol", F.last(setter, ignorenulls=True).over(so_far))
    block_symbol = (rows.where(F.col("sets") & F.col("symbol").isNotNull())
                    .groupBy(*keys, "block").agg(F.max_by("symbol", "window_end").alias("block_symbol")))
    all_blocks = _join_null_safe(block_max.select(*keys, "block"), block_symbol, [*keys, "block"])
    carry_symbol = all_blocks.select(
        *keys, "block", F.last("block_symbol", ignorenulls=True).over(across).alias("carry_symbol"))
    return (_join_null_safe(rows, carry_symbol, [*keys, "block"])
            .select(*keys, "window_start", "window_end",
                    F.coalesce("local_symbol", "carry_symbol").alias("symbol"),
                    F.greatest("score", "previous").alias("score"),
                    "sets"))


def running_record(leaders: DataFrame, block_unit: str = "day", keys: list[str] | None = None) -> DataFrame:
    """After each leader row in ``window_end`` order, the record holder so far.

    ``score`` is the greatest of 0 and all scores up to and including the row;
    ``symbol`` is the symbol of the latest row that set a record (strictly
    greater than all before it and than 0) and had a symbol, NULL before any.
    With ``keys``, one independent record per key value (NULL is a value).
    """
    return _record_scan(leaders, block_unit, keys).drop("sets")


def record_changes(leaders: DataFrame, block_unit: str = "day") -> DataFrame:
    """Windows in which a new record was set, with the holder and its score."""
    return (_record_scan(leaders, block_unit).where("sets")
            .select("window_end", "symbol", "score"))


def announce(records: DataFrame, label: str = PROFIT_LABEL) -> DataFrame:
    """One printable line per window: the label and the holder, or ``null``."""
    return records.select(
        "window_end",
        F.concat(F.lit(label), F.coalesce(F.col("symbol"), F.lit("null"))).alias("line"),
    )


def leader_streaks(leaders: DataFrame, slide_seconds: int = 300) -> DataFrame:
    """Maximal runs of consecutive windows led by the same symbol.

    A row opens a streak when no row of the same symbol (NULL equal to NULL)
    starts one slide earlier, and closes it when none starts one slide later.
    Per symbol, the k-th opening and the k-th closing bound the k-th streak,
    so only the boundary rows are ordered.
    """
    rows = leaders.select("window_start", "window_end", "symbol")
    step = F.expr(f"INTERVAL {slide_seconds} SECONDS")
    nxt = rows.select(F.col("symbol").alias("n_symbol"), (F.col("window_start") - step).alias("n_prev"))
    prv = rows.select(F.col("symbol").alias("p_symbol"), (F.col("window_start") + step).alias("p_next"))
    starts = rows.join(prv, (F.col("window_start") == F.col("p_next")) & F.col("symbol").eqNullSafe(F.col("p_symbol")),
                       "left_anti")
    ends = rows.join(nxt, (F.col("window_start") == F.col("n_prev")) & F.col("symbol").eqNullSafe(F.col("n_symbol")),
                     "left_anti")
    order_start = Window.partitionBy("symbol").orderBy("window_start")
    starts = starts.select("symbol", F.col("window_start").alias("streak_start"),
                           F.row_number().over(order_start).alias("k"))
    ends = ends.select(F.col("symbol").alias("e_symbol"), F.col("window_start").alias("last_start"),
                       F.col("window_end").alias("streak_end"),
                       F.row_number().over(order_start).alias("e_k"))
    joined = starts.join(ends, F.col("symbol").eqNullSafe(F.col("e_symbol")) & (F.col("k") == F.col("e_k")))
    windows = ((F.unix_seconds("last_start") - F.unix_seconds("streak_start")) / slide_seconds + 1).cast("bigint")
    return joined.select("symbol", "streak_start", "streak_end", windows.alias("windows"))


def rank_in_window(scores: DataFrame, score_col: str = "profit") -> DataFrame:
    """Rank every symbol inside its window; equal scores share a rank."""
    valid = scores.where(F.col(score_col).isNotNull() & ~F.isnan(score_col))
    per_window = Window.partitionBy("window_start")
    ordered = per_window.orderBy(F.col(score_col).desc())
    return valid.select(
        "window_start", "window_end", "symbol", score_col,
        F.rank().over(ordered).cast("int").alias("rank"),
        F.count(F.lit(1)).over(per_window).alias("n_symbols"),
    )


def daily_top_k_volume(ticks: DataFrame, k: int = 5) -> DataFrame:
    """The k symbols of each UTC day with the largest total absolute volume."""
    daily = (ticks.where(F.col("symbol").isNotNull() & F.col("ts").isNotNull() & F.col("volume").isNotNull())
             .groupBy(F.to_date("ts").alias("day"), "symbol")
             .agg(F.sum(F.abs("volume")).alias("total_volume")))
    order = Window.partitionBy("day").orderBy(F.col("total_volume").desc(), F.col("symbol").asc())
    return (daily.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k)
            .select("day", "rank", "symbol", "total_volume"))


def leader_share(top: DataFrame) -> DataFrame:
    """How many windows each symbol led, and its share of all led windows.

    The total is a scalar subquery, evaluated once by Spark.
    """
    total = top.agg(F.count(F.lit(1))).scalar()
    return (top.groupBy("symbol").agg(F.count(F.lit(1)).alias("windows"), F.max("score").alias("best_score"))
            .select("symbol", "windows", (F.col("windows") / total).alias("share"), "best_score"))
