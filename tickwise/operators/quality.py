"""Cleaning of the tick archive: copies, re-sent bars, rule checks, symbol spellings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.schemas import ARCHIVE_COLUMNS

RULES = ["null_field", "nan_value", "non_positive_price", "high_below_low", "outside_range",
         "ts_outside_span", "arrival_before_ts", "bad_symbol"]


def dedupe_ticks(ticks: DataFrame) -> DataFrame:
    """One bar per (symbol, ts): the latest re-sent version, copies dropped.

    The kept row has the greatest ``arrival_ts`` (NULL lowest); remaining ties
    go to the greatest close, then open, high, low and volume, with NULL lowest
    and NaN highest, so the result does not depend on row order and applying
    it twice changes nothing.  A two-phase aggregate: rows of one bar are
    reduced map-side before the shuffle on (symbol, ts).
    """
    rest = [c for c in ARCHIVE_COLUMNS if c not in ("symbol", "ts")]
    order = F.struct("arrival_ts", "close", "open", "high", "low", "volume")
    best = F.max_by(F.struct(*rest), order).alias("_best")
    return (ticks.where(F.col("symbol").isNotNull() & F.col("ts").isNotNull())
            .groupBy("symbol", "ts").agg(best)
            .select("symbol", "ts", *[F.col(f"_best.{c}").alias(c) for c in rest]))


def _number(col: str):
    """The value when it is a real number (not NULL, not NaN), else NULL."""
    return F.when(~F.isnan(col), F.col(col))


def trimmed_upper(col: str):
    return F.upper(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def broken_rules(span_start: dt.datetime, span_end: dt.datetime):
    """An array column naming every rule a tick breaks.

    A comparison with a NULL or NaN operand breaks no rule except the rule
    about NULLs or NaNs itself.
    """
    o, h, lo, c = (_number(x) for x in ("open", "high", "low", "close"))
    checks = [
        ("null_field", F.greatest(*[F.col(x).isNull().cast("int") for x in ARCHIVE_COLUMNS]) == 1),
        ("nan_value", F.greatest(*[F.coalesce(F.isnan(x), F.lit(False)).cast("int")
                                   for x in ["open", "high", "low", "close", "volume"]]) == 1),
        ("non_positive_price", F.coalesce(o <= 0, F.lit(False)) | F.coalesce(h <= 0, F.lit(False))
         | F.coalesce(lo <= 0, F.lit(False)) | F.coalesce(c <= 0, F.lit(False))),
        ("high_below_low", F.coalesce(h < lo, F.lit(False))),
        ("outside_range", F.coalesce(o > h, F.lit(False)) | F.coalesce(o < lo, F.lit(False))
         | F.coalesce(c > h, F.lit(False)) | F.coalesce(c < lo, F.lit(False))),
        ("ts_outside_span", F.coalesce((F.col("ts") < F.lit(span_start)) | (F.col("ts") >= F.lit(span_end)),
                                       F.lit(False))),
        ("arrival_before_ts", F.coalesce(F.col("arrival_ts") < F.col("ts"), F.lit(False))),
        ("bad_symbol", F.coalesce(F.col("symbol") != trimmed_upper("symbol"), F.lit(False))),
    ]
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())


def validate_ticks(ticks: DataFrame, span_start: dt.datetime, span_end: dt.datetime) -> DataFrame:
    """One row per tick and broken rule; ticks breaking nothing are absent."""
    return (ticks.select("symbol", "ts", "arrival_ts", broken_rules(span_start, span_end).alias("_rules"))
            .select("symbol", "ts", "arrival_ts", F.explode("_rules").alias("rule")))


def split_valid(ticks: DataFrame, span_start: dt.datetime, span_end: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(ticks breaking no rule, flagged rows) for quarantine before analysis."""
    staged = ticks.withColumn("_rules", broken_rules(span_start, span_end))
    clean = staged.where(F.size("_rules") == 0).drop("_rules")
    flagged = staged.where(F.size("_rules") > 0).select("symbol", "ts", "arrival_ts",
                                                        F.explode("_rules").alias("rule"))
    return clean, flagged


def symbol_variants(ticks: DataFrame, symbols: DataFrame) -> DataFrame:
    """Unlisted spellings (other case, surrounding white space) of listed symbols."""
    listed = symbols.select("symbol")
    counts = (ticks.where(F.col("symbol").isNotNull()).groupBy("symbol")
              .agg(F.count(F.lit(1)).alias("ticks")))
    unlisted = counts.join(listed, "symbol", "left_anti")
    canonical = listed.select(F.col("symbol").alias("listed_symbol"))
    return (unlisted.join(canonical, trimmed_upper("symbol") == F.col("listed_symbol"))
            .select(F.col("symbol").alias("variant"), "listed_symbol", "ticks"))


def unknown_symbol_ticks(ticks: DataFrame, symbols: DataFrame) -> DataFrame:
    """Symbols that tick but are not listed (NULL included), with their tick counts."""
    per_symbol = ticks.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("ticks"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return per_symbol.join(symbols.select("symbol"), "symbol", "left_anti")
