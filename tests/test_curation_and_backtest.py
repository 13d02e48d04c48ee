"""The clean bar archive and the backtest of volume picks, on small made-up rows."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir
from tickwise.operators import backtest, curation
from tickwise.plans.archive import SPAN_END, SPAN_START
from tickwise.schemas import ARCHIVE_COLUMNS, ARCHIVE_SCHEMA
from tickwise.sources.tables import read_symbols, read_ticks

T0 = dt.datetime(2026, 2, 2, 12)


def _late(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_repairs_and_quarantine(spark, scratch_dir):
    symbols = spark.createDataFrame([("AAAAA",), ("lower",)], "symbol string")
    rows = [
        ("AAAAA", T0, 2.0, 3.0, 1.0, 2.0, -5.0, _late(1)),         # volume loses its sign
        (" aaaaa\t", T0, 2.0, 1.0, 3.0, 2.5, 5.0, _late(2)),       # newer, respelt, high and low swapped
        ("AAAAA", T0, 2.0, 3.0, 1.0, -2.0, 5.0, _late(3)),         # newest, but its price is wrong
        ("AAAAA", _late(1), 2.0, 3.0, 1.0, float("nan"), 1.0, _late(3)),
        ("lower", T0, 2.0, 3.0, 1.0, 2.0, 1.0, _late(1)),          # listed, yet no well-formed symbol
        ("OTHER", T0, 2.0, 3.0, 1.0, 2.0, -1.0, _late(1)),
        (None, None, None, None, None, None, None, None),
    ]
    ticks = spark.createDataFrame(rows, ARCHIVE_SCHEMA)
    clean, rejected = curation.curate(ticks, symbols, SPAN_START, SPAN_END, f"{scratch_dir}/job")
    assert [tuple(r) for r in clean.select(ARCHIVE_COLUMNS).collect()] == [("AAAAA", T0, 2.0, 3.0, 1.0, 2.5, 5.0, _late(2))]
    found = {(r.symbol, r.arrival_ts, r.volume): r.reasons for r in rejected.collect()}
    assert found == {
        ("AAAAA", _late(3), 5.0): ["non_positive_price", "outside_range"],
        ("AAAAA", _late(3), 1.0): ["nan_value"],
        ("lower", _late(1), 1.0): ["bad_symbol"],
        ("OTHER", _late(1), -1.0): ["unlisted_symbol"],
        (None, None, None): ["unlisted_symbol", "null_field"],
    }


def test_curation_is_stable_and_blind_to_signs(spark, scratch_dir):
    ticks, symbols = read_ticks(spark, data_dir("odd")), read_symbols(spark, data_dir("odd"))

    def bars(df, name):
        return curation.curate(df, symbols, SPAN_START, SPAN_END, f"{scratch_dir}/{name}")

    clean, rejected = bars(ticks, "first")
    again, none = bars(clean, "again")
    assert none.isEmpty() and not rejected.isEmpty()
    assert_same_rows(spark_rows(again), spark_rows(clean))
    assert_same_rows(spark_rows(bars(ticks.withColumn("volume", -F.col("volume")), "turned")[0]), spark_rows(clean))
    empty, nothing = bars(ticks.limit(0), "empty")
    assert empty.isEmpty() and nothing.isEmpty()


def test_backtest_over_days(spark):
    start = dt.datetime(2026, 2, 2, 23, 30)
    ends = [start + dt.timedelta(minutes=10 * i) for i in range(8)]
    prices = {"A": [10.0, 11.0, None, 12.0, 6.0, 0.0, 9.0, 9.0], "B": [5.0, 5.0, 6.0, float("inf"), 8.0, 8.0, 8.0, 4.0]}
    picked = ["A", "B", "A", None, "B", "A", "B", "C"]
    table = spark.createDataFrame([(e, s, p) for s, row in prices.items() for e, p in zip(ends, row)] + [(ends[0], None, 1.0)],
                                  "window_start timestamp, symbol string, vwap double")
    picks = spark.createDataFrame(list(zip(ends, picked)), "window_end timestamp, symbol string")
    result = backtest.backtest_picks(picks, table)
    found = {r.window_end: r for r in result.collect()}
    assert len(found) == 7 and ends[3] not in found

    def growth(symbol, i):
        pair = [prices[symbol][k] if symbol in prices and k < len(ends) else None for k in (i, i + 1)]
        return pair[1] / pair[0] if all(p is not None and 0 < p < math.inf for p in pair) else None

    equity = market_equity = 1.0
    for i, (end, symbol) in enumerate(zip(ends, picked)):
        if symbol is None:
            continue
        all_grown = [g for g in (growth(s, i) for s in prices) if g is not None]
        own, market = growth(symbol, i), sum(all_grown) / len(all_grown) if all_grown else None
        equity, market_equity = equity * (own or 1), market_equity * (market or 1)
        r = found[end]
        for value, wanted in ((r.trade_return, own), (r.market_return, market)):
            assert value is None if wanted is None else math.isclose(value, wanted - 1, abs_tol=1e-12)
        assert math.isclose(r.equity, equity) and math.isclose(r.market_equity, market_equity)
    last = backtest.final_equity(result).first()
    assert last.trades == 4 and math.isclose(last.equity, equity) and math.isclose(last.market_equity, market_equity)
