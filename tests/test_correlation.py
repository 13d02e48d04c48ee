"""Return correlation by blocks of symbols against numpy on made-up prices."""

import datetime as dt

import numpy as np
import pytest

from tickwise.operators.correlation import return_correlation

START = dt.datetime(2026, 2, 2, 23)


@pytest.mark.parametrize("block_symbols", [2, 500])
def test_pairs_within_and_between_blocks(spark, block_symbols):
    draw = np.random.default_rng(5)
    common = draw.normal(0, 0.01, 120)
    prices = {s: 100 * np.exp(np.cumsum(common * (-1) ** i + draw.normal(0, 0.01, 120))) for i, s in enumerate("ABCDEé")}
    prices["still"] = np.full(120, 7.0)
    present = {s: draw.random(120) < (0.2 if s == "E" else 0.95) for s in prices}
    rows = [(s, START + dt.timedelta(minutes=m), float(p)) for s in prices for m, p in enumerate(prices[s]) if present[s][m]]
    bars = spark.createDataFrame(rows, "symbol string, ts timestamp, close double")
    found = {(r.symbol_a, r.symbol_b): (r.n, r.corr) for r in return_correlation(bars, block_symbols=block_symbols).collect()}
    wanted = {}
    for a in prices:
        for b in prices:
            both = [m for m in range(1, 120) if all(present[s][m] and present[s][m - 1] for s in (a, b))]
            if a < b and len(both) >= 30 and "still" not in (a, b):
                x, y = (np.log(prices[s][both] / prices[s][np.array(both) - 1]) for s in (a, b))
                wanted[a, b] = len(both), np.corrcoef(x, y)[0, 1]
    assert found.keys() == wanted.keys() and len(wanted) == 10
    for pair, (n, corr) in wanted.items():
        assert found[pair][0] == n and abs(found[pair][1] - corr) < 1e-9
    assert return_correlation(bars.limit(0)).isEmpty()
