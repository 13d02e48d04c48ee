"""Approximate summaries, samples and clusters checked against exact computations."""

import math

import pandas as pd
import pytest

from tests.compare import spark_rows
from tests.conftest import data_dir
from tickwise.operators.correlation import connected_components
from tickwise.plans import archive

NULL_KEY = "\0null"


def _rank_ok(values, estimate, q):
    """True when ``estimate`` is a value whose rank is within the allowed error."""
    ordered = sorted(values)
    n = len(ordered)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == estimate]
    return any(abs(r - target) <= 0.01 * n + 1 for r in ranks)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profit_quantiles(spark, scale):
    folder = data_dir(scale)
    profits = spark_rows(archive.window_profit(spark, folder))
    profits = profits[profits.profit.map(lambda v: v is not None and v == v)]
    got = spark_rows(archive.approx_profit_quantiles(spark, folder))
    profits["symbol"] = profits.symbol.fillna(NULL_KEY)
    groups = {k: list(g.profit) for k, g in profits.groupby("symbol")}
    assert len(got) == len(groups)
    for row in got.itertuples():
        values = groups[NULL_KEY if row.symbol is None else row.symbol]
        assert row.n == len(values)
        assert row.p10 <= row.p50 <= row.p90
        for q, est in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert _rank_ok(values, est, q), (row.symbol, q)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_arrival_delay_quantiles(spark, scale):
    folder = data_dir(scale)
    ticks = pd.read_parquet(f"{folder}/ticks.parquet")
    ticks = ticks[ticks.ts.notna() & ticks.arrival_ts.notna()]
    ticks["delay"] = (ticks.arrival_ts - ticks.ts).dt.total_seconds()
    got = spark_rows(archive.arrival_delay_quantiles(spark, folder))
    ticks["symbol"] = ticks.symbol.fillna(NULL_KEY)
    groups = {k: list(g.delay) for k, g in ticks.groupby("symbol")}
    assert len(got) == len(groups)
    for row in got.itertuples():
        values = groups[NULL_KEY if row.symbol is None else row.symbol]
        assert row.n == len(values)
        assert math.isclose(row.max_delay, max(values), rel_tol=1e-9)
        assert _rank_ok(values, row.p50, 0.5) and _rank_ok(values, row.p99, 0.99)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters(spark, scale):
    folder = data_dir(scale)
    ticks = pd.read_parquet(f"{folder}/ticks.parquet")
    n = len(ticks)
    counts = ticks.symbol.value_counts()
    got = spark_rows(archive.heavy_hitter_symbols(spark, folder)).set_index("symbol")
    assert set(counts[counts >= 0.01 * n].index) <= set(got.index)
    assert not set(got.index) & set(counts[counts < 0.009 * n].index)
    for sym, row in got.iterrows():
        assert abs(row.approx_count - counts[sym]) <= 0.001 * n


def test_sample_size(spark):
    folder = data_dir("sf0.1")
    n = spark.read.parquet(f"{folder}/ticks.parquet").count()
    k = archive.sampled_ticks(spark, folder).count()
    assert abs(k - 0.01 * n) <= 5 * math.sqrt(0.01 * n) + 2


def test_connected_components(spark):
    # Two chains and a single link, with labels out of order.
    edges = spark.createDataFrame(
        [("d", "c"), ("c", "b"), ("b", "a"), ("x", "z"), ("z", "y"), ("m", "n")], "src string, dst string")
    got = {r.node: r.component for r in connected_components(edges, checkpoint_every=2).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "x", "z": "x", "m": "m", "n": "m"}


@pytest.mark.parametrize("scale", ["sf0.1"])
def test_correlated_groups_match_union_find(spark, scale):
    folder = data_dir(scale)
    corr = spark_rows(archive.return_correlation(spark, folder))
    links = corr[corr["corr"].abs() >= 0.8]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in zip(links.symbol_a, links.symbol_b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for s in parent:
        members.setdefault(find(s), []).append(s)
    want = {s: (min(m), len(m)) for m in members.values() for s in m}
    got = {r.symbol: (r.group_id, r.group_size) for r in archive.correlated_symbol_groups(spark, folder).collect()}
    assert got == want
