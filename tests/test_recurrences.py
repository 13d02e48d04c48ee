"""RSI and MACD where prices stand still for thousands of bars, against plain loops."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickwise.operators import indicators

START = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)
# Made-up closes: never moving, and still for 3,000 bars after and between moves.
CLOSES = {
    "STILL": [0.1 + 0.2] * 3000,
    "MOVED": [10.0 + (i * 7 % 5) * 0.3 for i in range(60)] + [11.7] * 3000 + [11.9, 11.6, 11.8] * 10,
    "SHORT": [1.0, 2.0, 1.5],
}


@pytest.fixture(scope="module")
def bars(spark):
    rows = [(s, START + dt.timedelta(minutes=i), c) for s, closes in CLOSES.items() for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "symbol string, ts timestamp, close double")


def minute(column):
    return ((F.unix_timestamp(column) - int(START.timestamp())) / 60).cast("int").alias("minute")


def test_rsi_after_long_standstill(bars):
    want = {}
    for symbol, closes in CLOSES.items():
        changes = [b - a for a, b in zip(closes, closes[1:])]
        gain = loss = 0.0
        for i, change in enumerate(changes, 1):
            if i <= 14:
                gain, loss = gain + max(change, 0) / 14, loss + max(-change, 0) / 14
            else:
                gain, loss = (gain * 13 + max(change, 0)) / 14, (loss * 13 + max(-change, 0)) / 14
            if i >= 14:
                want[symbol, i] = 100 - 100 / (1 + gain / loss) if loss else 100.0 if gain else 50.0
    got = {(r.symbol, r.minute): r.rsi for r in indicators.rsi(bars).select("symbol", minute("ts"), "rsi").collect()}
    assert got == pytest.approx(want, rel=1e-9)


def test_macd_is_quiet_while_prices_stand_still(bars):
    found = indicators.macd_signals(bars).select("symbol", minute("ts"), "direction", "macd", "signal").collect()
    assert not [r for r in found if r.symbol == "STILL"]
    want = {}
    for symbol, closes in CLOSES.items():
        fast = slow = closes[0]
        signal = before = 0.0
        for i, close in enumerate(closes):
            fast, slow = fast + (close - fast) * 2 / 13, slow + (close - slow) * 2 / 27
            signal += (fast - slow - signal) * 2 / 10
            hist = fast - slow - signal
            if abs(hist) > 1e-9:  # below that, the loop shows rounding only
                if before * hist < 0 or before == 0:
                    want[symbol, i] = "up" if hist > 0 else "down"
                before = hist
    got = {(r.symbol, r.minute): r.direction for r in found}
    assert got == want
