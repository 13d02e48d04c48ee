"""The clean bar archive: repaired ticks, one per listed symbol and time, and a quarantine of the rest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.operators.quality import broken_rules, dedupe_ticks, trimmed_upper
from tickwise.schemas import ARCHIVE_COLUMNS, ARCHIVE_SCHEMA


def repair_ticks(ticks: DataFrame, symbols: DataFrame) -> DataFrame:
    """``ticks`` with repaired values, the row as received (``received``) and whether its symbol is ``listed``.

    An unlisted spelling takes its listed form, swapped high and low change
    places, and volume loses its sign.
    """
    listed = symbols.select("symbol").distinct()
    exact = listed.select(F.col("symbol").alias("_exact"))
    respelt = listed.select(F.col("symbol").alias("_respelt"))
    swapped = F.coalesce(~F.isnan("high") & ~F.isnan("low") & (F.col("high") < F.col("low")), F.lit(False))
    repaired = {
        "symbol": F.coalesce("_exact", "_respelt", "symbol"),
        "high": F.when(swapped, F.col("low")).otherwise(F.col("high")),
        "low": F.when(swapped, F.col("high")).otherwise(F.col("low")),
        "volume": F.abs("volume"),
    }
    return (ticks.join(exact, F.col("symbol") == F.col("_exact"), "left")
            .join(respelt, trimmed_upper("symbol") == F.col("_respelt"), "left")
            .select(*[repaired.get(c, F.col(c)).alias(c) for c in ARCHIVE_COLUMNS],
                    F.struct(*ARCHIVE_COLUMNS).alias("received"),
                    F.coalesce("_exact", "_respelt").isNotNull().alias("listed")))


def sort_out(ticks: DataFrame, symbols: DataFrame, span_start: dt.datetime, span_end: dt.datetime) -> DataFrame:
    """Every tick once: accepted ones with repaired values, ``rejected`` ones as received with all their ``reasons``."""
    unlisted = F.when(~F.col("listed"), F.array(F.lit("unlisted_symbol"))).otherwise(F.array().cast("array<string>"))
    checked = (repair_ticks(ticks, symbols)
               .withColumn("reasons", F.concat(unlisted, broken_rules(span_start, span_end)))
               .withColumn("rejected", F.size("reasons") > 0))
    return checked.select(*[F.when(F.col("rejected"), F.col(f"received.{c}")).otherwise(F.col(c)).alias(c)
                            for c in ARCHIVE_COLUMNS], "reasons", "rejected")


def curate(ticks: DataFrame, symbols: DataFrame, span_start: dt.datetime, span_end: dt.datetime,
           folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the clean bars to ``folder``/bars; returns them and the quarantined ticks.

    The ticks are read once: accepted and rejected rows go to two parts of
    ``folder``/sorted, so the quarantine is complete with that write and only
    accepted rows are shuffled to find the latest version of each bar.  A
    rejected newer version therefore never displaces an accepted older one.
    ``folder`` must be new.
    """
    spark = ticks.sparkSession
    sort_out(ticks, symbols, span_start, span_end).write.partitionBy("rejected").parquet(f"{folder}/sorted")
    schema = T.StructType([*ARCHIVE_SCHEMA.fields, T.StructField("reasons", T.ArrayType(T.StringType())),
                           T.StructField("rejected", T.BooleanType())])
    whole = spark.read.schema(schema).parquet(f"{folder}/sorted")
    accepted = whole.where(~F.col("rejected")).select(ARCHIVE_COLUMNS)
    dedupe_ticks(accepted).select(ARCHIVE_COLUMNS).write.parquet(f"{folder}/bars")
    return spark.read.parquet(f"{folder}/bars"), whole.where(F.col("rejected")).drop("rejected")
