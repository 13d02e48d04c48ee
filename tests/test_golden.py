"""Nine hand-made ticks that pin down window boundaries, ties, losses and records.

The ticks are invented for the test.  All times are 2024-01-01 UTC.
"""

import datetime as dt

import pytest

from tickwise.operators import leaders, metrics
from tickwise.streaming.sinks import window_lines

T0 = dt.datetime(2024, 1, 1)


def at(minutes, seconds=0):
    return T0 + dt.timedelta(minutes=minutes, seconds=seconds)


# symbol, ts, open, close, volume: each row probes one rule.
GOLDEN = [
    ("BTC", at(0), 100.0, 98.0, 10.0),       # a window includes its start
    ("ETH", at(1), 50.0, 49.0, -30.0),       # the first window has only losses
    ("BTC", at(4, 59), 98.0, 98.0, -10.0),   # cancels tick 1 if abs came after sum
    ("BTC", at(5), 98.0, 106.0, 5.0),        # on a slide boundary
    ("ETH", at(9, 59), 49.0, 52.0, 5.0),     # the last second of a window
    ("ETH", at(10), 52.0, 55.0, 20.0),       # a window excludes its end
    ("LTC", at(12), 20.0, 23.0, -20.0),      # ties with ETH on both scores
    ("XRP", at(30), 1.0, 9.0, 35.0),         # after a gap, equals both records
    ("LTC", at(41), 23.0, 33.0, -36.0),      # breaks both records
]


@pytest.fixture(scope="module")
def ticks(spark):
    rows = [(s, t, o, max(o, c), min(o, c), c, v) for s, t, o, c, v in GOLDEN]
    schema = "symbol string, ts timestamp, open double, high double, low double, close double, volume double"
    return spark.createDataFrame(rows, schema)


def by_end(df, value):
    out = {}
    for r in df.collect():
        out.setdefault(r.window_end, {})[r.symbol] = r[value]
    return out


def test_moving_average(ticks):
    got = by_end(metrics.moving_avg_close(ticks), "avg_close")
    assert got == {
        at(5): {"BTC": 98.0, "ETH": 49.0},
        at(10): {"BTC": 100.66666666666667, "ETH": 50.5},
        at(15): {"BTC": 106.0, "ETH": 53.5, "LTC": 23.0},
        at(20): {"ETH": 55.0, "LTC": 23.0},
        at(35): {"XRP": 9.0}, at(40): {"XRP": 9.0},
        at(45): {"LTC": 33.0}, at(50): {"LTC": 33.0},
    }


def test_profit_leaders_and_records(ticks):
    profit = metrics.window_profit(ticks)
    assert by_end(profit, "profit")[at(10)] == {"BTC": 2.0, "ETH": 1.0}
    top = leaders.top_symbol(profit, "profit")
    assert {r.window_end: (r.symbol, r.score) for r in top.collect()} == {
        at(5): ("BTC", -1.0), at(10): ("BTC", 2.0), at(15): ("BTC", 8.0), at(20): ("ETH", 3.0),
        at(35): ("XRP", 8.0), at(40): ("XRP", 8.0), at(45): ("LTC", 10.0), at(50): ("LTC", 10.0)}
    records = leaders.running_record(top)
    assert {r.window_end: (r.symbol, r.score) for r in records.collect()} == {
        at(5): (None, 0.0), at(10): ("BTC", 2.0), at(15): ("BTC", 8.0), at(20): ("BTC", 8.0),
        at(35): ("BTC", 8.0), at(40): ("BTC", 8.0), at(45): ("LTC", 10.0), at(50): ("LTC", 10.0)}
    lines = {r.window_end: r.line for r in leaders.announce(records).collect()}
    assert lines[at(5)] == "Most Profitable stock: null"
    assert lines[at(45)] == "Most Profitable stock: LTC"
    changes = [(r.window_end, r.symbol, r.score) for r in leaders.record_changes(top).orderBy("window_end").collect()]
    assert changes == [(at(10), "BTC", 2.0), (at(15), "BTC", 8.0), (at(45), "LTC", 10.0)]


def test_volume_leaders_and_records(ticks):
    volume = metrics.traded_volume(ticks)
    assert by_end(volume, "total_volume") == {
        at(10): {"BTC": 25.0, "ETH": 35.0}, at(20): {"ETH": 20.0, "LTC": 20.0},
        at(40): {"XRP": 35.0}, at(50): {"LTC": 36.0}}
    top = leaders.top_symbol(volume, "total_volume")
    assert {r.window_end: r.symbol for r in top.collect()} == {
        at(10): "ETH", at(20): "ETH", at(40): "XRP", at(50): "LTC"}
    records = leaders.running_record(top)
    assert {r.window_end: (r.symbol, r.score) for r in records.collect()} == {
        at(10): ("ETH", 35.0), at(20): ("ETH", 35.0), at(40): ("ETH", 35.0), at(50): ("LTC", 36.0)}


def test_records_cross_day_blocks(spark):
    # Leaders spread over three days, so the record carries across blocks.
    rows = [(T0 + dt.timedelta(days=d, minutes=m), s, v)
            for d, m, s, v in [(0, 5, "A", -1.0), (0, 10, None, 3.0), (1, 5, "B", 2.0), (2, 5, "C", 4.0),
                               (2, 10, "D", 4.0)]]
    top = spark.createDataFrame(rows, "window_end timestamp, symbol string, score double").selectExpr(
        "window_end - INTERVAL 10 MINUTES AS window_start", "window_end", "symbol", "score")
    got = [(r.symbol, r.score) for r in leaders.running_record(top).orderBy("window_end").collect()]
    assert got == [(None, 0.0), (None, 3.0), (None, 3.0), ("C", 4.0), ("C", 4.0)]


def test_window_text_lines(ticks):
    lines = window_lines(metrics.moving_avg_close(ticks), "avg_close").where(f"window_end = '{at(10)}'")
    assert sorted(r.line for r in lines.collect()) == ["(BTC,100.66666666666667)", "(ETH,50.5)"]
    volume = window_lines(metrics.traded_volume(ticks), "total_volume", "volume=").where(f"window_end = '{at(10)}'")
    assert sorted(r.line for r in volume.collect()) == ["(BTC,volume=25.0)", "(ETH,volume=35.0)"]
