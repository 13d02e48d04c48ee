"""Indicators checked against straightforward sequential loops in pandas."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir
from tickwise.plans import archive


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    folder = data_dir(request.param)
    bars = spark_rows(archive.dedupe_ticks(spark, folder))
    for col in ["open", "high", "low", "close", "volume"]:
        bars[col] = bars[col].astype(float)
    bars = bars.sort_values(["symbol", "ts"]).reset_index(drop=True)
    return folder, bars


def _valid(bars):
    ok = bars["close"].notna() & (bars["close"] > 0)
    return bars[ok]


def _frame(rows, columns):
    return pd.DataFrame(rows, columns=columns, dtype=object)


def _ema_loop(values, alpha, first):
    out, y = [], first
    for x in values:
        y = alpha * x + (1 - alpha) * y
        out.append(y)
    return out


def test_minute_returns(spark, case):
    folder, bars = case
    rows = []
    for sym, g in bars.groupby("symbol"):
        ts, close = list(g.ts), list(g.close)
        for i in range(1, len(g)):
            a, b = close[i - 1], close[i]
            ok = all(v == v and v > 0 for v in (a, b))
            rows.append((sym, ts[i], ts[i - 1], math.log(b / a) if ok else None))
    want = _frame(rows, ["symbol", "ts", "prev_ts", "log_return"])
    assert_same_rows(spark_rows(archive.minute_returns(spark, folder)), want)


def test_price_spikes(spark, case):
    folder, bars = case
    rows = []
    for sym, g in _valid(bars).groupby("symbol"):
        ts, close = list(g.ts), list(g.close)
        for i in range(1, len(g)):
            change = close[i] / close[i - 1] - 1
            if abs(change) > 0.05:
                rows.append((sym, ts[i], ts[i - 1], close[i - 1], close[i], change))
    want = _frame(rows, ["symbol", "ts", "prev_ts", "prev_close", "close", "change"])
    assert_same_rows(spark_rows(archive.price_spikes(spark, folder)), want)


def test_ema_close(spark, case):
    folder, bars = case
    rows = []
    for sym, g in _valid(bars).groupby("symbol"):
        emas = _ema_loop(list(g.close), 2 / 11, g.close.iloc[0])
        rows += [(sym, t, c, e) for t, c, e in zip(g.ts, g.close, emas)]
    want = _frame(rows, ["symbol", "ts", "close", "ema"])
    assert_same_rows(spark_rows(archive.ema_close(spark, folder)), want)


def test_bollinger_bands(spark, case):
    folder, bars = case
    rows = []
    for sym, g in _valid(bars).groupby("symbol"):
        close, ts = list(g.close), list(g.ts)
        for i in range(19, len(close)):
            w = np.array(close[i - 19:i + 1])
            sma, sd = w.mean(), w.std()
            rows.append((sym, ts[i], close[i], sma, sma + 2 * sd, sma - 2 * sd))
    want = _frame(rows, ["symbol", "ts", "close", "sma", "upper", "lower"])
    assert_same_rows(spark_rows(archive.bollinger_bands(spark, folder)), want)


def test_sma_crossover(spark, case):
    folder, bars = case
    rows = []
    for sym, g in _valid(bars).groupby("symbol"):
        close, ts = list(g.close), list(g.ts)
        s5 = [np.mean(close[i - 4:i + 1]) if i >= 19 else None for i in range(len(close))]
        s20 = [np.mean(close[i - 19:i + 1]) if i >= 19 else None for i in range(len(close))]
        for i in range(20, len(close)):
            if s5[i] > s20[i] and s5[i - 1] <= s20[i - 1]:
                rows.append((sym, ts[i], s5[i], s20[i], "golden"))
            elif s5[i] < s20[i] and s5[i - 1] >= s20[i - 1]:
                rows.append((sym, ts[i], s5[i], s20[i], "death"))
    want = _frame(rows, ["symbol", "ts", "sma5", "sma20", "signal"])
    assert_same_rows(spark_rows(archive.sma_crossover_signals(spark, folder)), want)


def test_rsi(spark, case):
    folder, bars = case
    rows = []
    for sym, g in _valid(bars).groupby("symbol"):
        close, ts = list(g.close), list(g.ts)
        if len(close) < 15:
            continue
        ch = [close[i] - close[i - 1] for i in range(1, len(close))]
        gains = [max(c, 0.0) for c in ch]
        losses = [max(-c, 0.0) for c in ch]
        ag, al = sum(gains[:14]) / 14, sum(losses[:14]) / 14
        for k in range(14, len(close)):
            if k > 14:
                ag = (ag * 13 + gains[k - 1]) / 14
                al = (al * 13 + losses[k - 1]) / 14
            value = (100.0 if ag > 0 else 50.0) if al == 0 else 100 - 100 / (1 + ag / al)
            rows.append((sym, ts[k], value))
    want = _frame(rows, ["symbol", "ts", "rsi"])
    assert_same_rows(spark_rows(archive.rsi_14(spark, folder)), want)


def test_macd(spark, case):
    folder, bars = case
    rows = []
    for sym, g in _valid(bars).groupby("symbol"):
        close, ts = list(g.close), list(g.ts)
        e12 = _ema_loop(close, 2 / 13, close[0])
        e26 = _ema_loop(close, 2 / 27, close[0])
        macd = [a - b for a, b in zip(e12, e26)]
        sig = _ema_loop(macd, 2 / 10, macd[0])
        hist = [m - s for m, s in zip(macd, sig)]
        for i in range(1, len(close)):
            if hist[i] > 0 and hist[i - 1] <= 0:
                rows.append((sym, ts[i], macd[i], sig[i], "up"))
            elif hist[i] < 0 and hist[i - 1] >= 0:
                rows.append((sym, ts[i], macd[i], sig[i], "down"))
    want = _frame(rows, ["symbol", "ts", "macd", "signal", "direction"])
    assert_same_rows(spark_rows(archive.macd_signals(spark, folder)), want)


def test_max_drawdown(spark, case):
    folder, bars = case
    rows = []
    for sym, g in _valid(bars).groupby("symbol"):
        close, ts = list(g.close), list(g.ts)
        peak, peaks, dds = -math.inf, [], []
        for c in close:
            peak = max(peak, c)
            peaks.append(peak)
            dds.append(1 - c / peak)
        worst = max(dds)
        t = dds.index(worst)
        p = next(i for i in range(t + 1) if close[i] == peaks[t])
        rows.append((sym, ts[p], ts[t], worst))
    want = _frame(rows, ["symbol", "peak_ts", "trough_ts", "max_drawdown"])
    assert_same_rows(spark_rows(archive.max_drawdown(spark, folder)), want)


def test_volume_spikes(spark, case):
    folder, bars = case
    rows = []
    ok = bars[bars.volume.notna()]
    for sym, g in ok.groupby("symbol"):
        vol, ts = [abs(v) for v in g.volume], list(g.ts)
        for i in range(60, len(vol)):
            base = float(np.median(vol[i - 60:i]))
            if vol[i] > 10 * base:
                rows.append((sym, ts[i], vol[i], base))
    want = _frame(rows, ["symbol", "ts", "abs_volume", "baseline"])
    assert_same_rows(spark_rows(archive.volume_spikes(spark, folder)), want)
