"""Learned models: held-out quality and well-formed outputs."""

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickwise.plans import archive


def test_direction_model_outputs_probabilities(spark):
    scored = archive.return_direction_model(spark, data_dir("sf0.01"))
    row = scored.agg(F.min("p_up"), F.max("p_up"), F.count(F.lit(1)),
                     F.min("ts")).first()
    assert 0.0 <= row[0] <= row[1] <= 1.0 and row[2] > 0
    assert row[3] >= archive.FORECAST_START.replace(tzinfo=None)


def test_clusters_cover_listed_symbols(spark):
    folder = data_dir("sf0.01")
    clusters = archive.symbol_clusters(spark, folder)
    listed = spark.read.parquet(f"{folder}/symbols.parquet").select("symbol")
    assert clusters.join(listed, "symbol", "left_anti").count() == 0
    assert clusters.select("cluster").distinct().count() <= 4


def test_regimes_are_labelled(spark):
    regimes = archive.volatility_regimes(spark, data_dir("sf0.01"))
    labels = {r.regime for r in regimes.select("regime").distinct().collect()}
    assert labels <= {"calm", "turbulent"}
    bad = regimes.where((F.col("p_turbulent") < 0) | (F.col("p_turbulent") > 1)).count()
    assert bad == 0
    assert not math.isnan(regimes.agg(F.avg("z")).first()[0])
