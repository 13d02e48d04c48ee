"""Decoding of bar messages, checked against a plain-Python decoder."""

import datetime as dt
import json
import math
import re

import pandas as pd
import pytest

from tests.conftest import data_dir
from tickwise.functions.decode import decode_messages, parse_tick_time

TOP = {"symbol", "timestamp", "priceData"}
PRICES = {"close", "high", "low", "open", "volume"}
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
LAYOUT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")
EPOCH = dt.datetime(1970, 1, 1)


class Malformed(Exception):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Malformed("duplicate key")
    return dict(pairs)


def _no_constants(name):
    raise Malformed(name)


def brute_decode(value):
    """(symbol, ts, open, high, low, close, volume, error) for one message value."""
    none = (None,) * 7
    if value is None:
        return none + ("malformed_json",)
    text = bytes(value).decode("utf-8", errors="replace")
    try:
        obj = json.loads(text, object_pairs_hook=_pairs, parse_constant=_no_constants)
    except (ValueError, Malformed):
        return none + ("malformed_json",)
    if not isinstance(obj, dict):
        return none + ("malformed_json",)
    prices = obj.get("priceData")
    if set(obj) - TOP or (isinstance(prices, dict) and set(prices) - PRICES):
        return none + ("unknown_field",)
    if not isinstance(prices, dict):
        return none + ("missing_prices",)
    measures = {}
    for name in ["open", "high", "low", "close", "volume"]:
        x = prices.get(name)
        if x is None:
            measures[name] = 0.0
        elif isinstance(x, bool):
            return none + ("bad_number",)
        elif isinstance(x, (int, float)):
            measures[name] = float(x)
        elif isinstance(x, str) and (DECIMAL.fullmatch(x) or x == "NaN"):
            measures[name] = float(x)
        else:
            return none + ("bad_number",)
    t = obj.get("timestamp")
    ts = None
    if t is not None:
        if isinstance(t, bool) or isinstance(t, float):
            return none + ("bad_timestamp",)
        if isinstance(t, int):
            ts = EPOCH + dt.timedelta(milliseconds=t)
        elif isinstance(t, str) and LAYOUT.fullmatch(t):
            try:
                ts = dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
            except ValueError:
                return none + ("bad_timestamp",)
        else:
            return none + ("bad_timestamp",)
    symbol = obj.get("symbol")
    return (symbol, ts, measures["open"], measures["high"], measures["low"], measures["close"],
            measures["volume"], None)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_matches_plain_python(spark, scale):
    messages = spark.read.parquet(f"{data_dir(scale)}/tick_messages.parquet")
    got = decode_messages(messages, keep=["topic", "partition", "offset", "value"]).toPandas()
    assert len(got) == messages.count()
    mismatches = []
    for row in got.itertuples(index=False):
        want = brute_decode(row.value)
        ts = None if pd.isna(row.ts) else pd.Timestamp(row.ts).to_pydatetime().replace(tzinfo=None)
        have = (row.symbol, ts, row.open, row.high, row.low, row.close, row.volume, row.error)
        have = tuple(None if (isinstance(x, float) and x != x and w is None) else x for x, w in zip(have, want))
        if not all(_same(h, w) for h, w in zip(have, want)):
            mismatches.append((row.value, have, want))
    assert not mismatches, mismatches[:5]


# Hand-made message texts, one decoding rule each (invented for the test).
CASES = [
    ('{"symbol":"BTC","timestamp":"2024-01-01 00:00:00","priceData":{"close":98.0,"high":100.0,"low":98.0,"open":100.0,"volume":10.0}}',
     ("BTC", dt.datetime(2024, 1, 1), 100.0, 100.0, 98.0, 98.0, 10.0, None)),
    ('{"symbol":"BTC","timestamp":"2024-01-01 00:00:00","priceData":{"open":1}}',
     ("BTC", dt.datetime(2024, 1, 1), 1.0, 0.0, 0.0, 0.0, 0.0, None)),
    ('{"symbol":"BTC","priceData":{"close":"2.5","volume":"NaN"}}',
     ("BTC", None, 0.0, 0.0, 0.0, 2.5, float("nan"), None)),
    ('{"symbol":"BTC","timestamp":1704067200000,"priceData":{}}',
     ("BTC", dt.datetime(2024, 1, 1), 0.0, 0.0, 0.0, 0.0, 0.0, None)),
    ('{"timestamp":null,"priceData":{"close":null}}', (None, None, 0.0, 0.0, 0.0, 0.0, 0.0, None)),
    (' {\n "priceData" : {"close": 5},\n "symbol": "X"\n} ', ("X", None, 0.0, 0.0, 0.0, 5.0, 0.0, None)),
    ('{"symbol":"BTC","priceData":{"close":"abc"}}', (None,) * 7 + ("bad_number",)),
    ('{"symbol":"BTC","priceData":{"close":"1,234.5"}}', (None,) * 7 + ("bad_number",)),
    ('{"symbol":"BTC","priceData":{"close":""}}', (None,) * 7 + ("bad_number",)),
    ('{"symbol":"BTC","priceData":{"close":true}}', (None,) * 7 + ("bad_number",)),
    ('{"symbol":"BTC","timestamp":"2024-01-01T00:00:00Z","priceData":{}}', (None,) * 7 + ("bad_timestamp",)),
    ('{"symbol":"BTC","timestamp":"2024-02-30 00:00:00","priceData":{}}', (None,) * 7 + ("bad_timestamp",)),
    ('{"symbol":"BTC","timestamp":"2024-01-01 00:00:00.5","priceData":{}}', (None,) * 7 + ("bad_timestamp",)),
    ('{"symbol":"BTC","timestamp":"01/01/2024 00:00","priceData":{}}', (None,) * 7 + ("bad_timestamp",)),
    ('{"symbol":"BTC","timestamp":"2024-01-01 00:00:00"}', (None,) * 7 + ("missing_prices",)),
    ('{"symbol":"BTC","priceData":null}', (None,) * 7 + ("missing_prices",)),
    ('{"Symbol":"BTC","priceData":{}}', (None,) * 7 + ("unknown_field",)),
    ('{"symbol":"BTC","priceData":{"vwap":1}}', (None,) * 7 + ("unknown_field",)),
    ('{"symbol":"BTC","priceData":null,"seq":1}', (None,) * 7 + ("unknown_field",)),
    ('{"symbol":"BTC","priceData":{"close":1}', (None,) * 7 + ("malformed_json",)),
    ('{"symbol":"BTC","priceData":{}} trailing', (None,) * 7 + ("malformed_json",)),
    ('{"symbol":"BTC","priceData":{}} {"symbol":"ETH","priceData":{}}', (None,) * 7 + ("malformed_json",)),
    ('[1, 2]', (None,) * 7 + ("malformed_json",)),
    ('', (None,) * 7 + ("malformed_json",)),
    (None, (None,) * 7 + ("malformed_json",)),
]


def test_decode_cases(spark):
    rows = [("t", 0, i, None if text is None else text.encode()) for i, (text, _) in enumerate(CASES)]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    got = decode_messages(messages).orderBy("offset").collect()
    for row, (text, want) in zip(got, CASES):
        have = (row.symbol, row.ts.replace(tzinfo=None) if row.ts else None, row.open, row.high, row.low,
                row.close, row.volume, row.error)
        assert all(_same(h, w) for h, w in zip(have, want)), (text, have, want)
        plain = brute_decode(None if text is None else text.encode())
        assert all(_same(p, w) for p, w in zip(plain, want)), (text, plain, want)


def test_parse_tick_time(spark):
    texts = [
        '{"timestamp":"2024-01-01 00:00:00","priceData":{}}',
        '{"timestamp":1704067200000}',
        '{"timestamp":"2024-01-01T00:00:00Z"}',
        '{"timestamp":null}',
        '{"symbol":"A"}',
        '{"timestamp":"2024-01-01 00:00:00"',
    ]
    rows = [("t", 0, i, t.encode()) for i, t in enumerate(texts)]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    got = {r.offset: (r.ts_text, r.ts) for r in parse_tick_time(messages).collect()}
    assert set(got) == {0, 1, 2}
    assert got[0] == ("2024-01-01 00:00:00", dt.datetime(2024, 1, 1))
    assert got[1] == ("1704067200000", dt.datetime(2024, 1, 1))
    assert got[2] == ("2024-01-01T00:00:00Z", None)


def test_error_policies(spark):
    # Two made-up messages: one valid, one truncated.
    rows = [("t", 0, 1, b'{"symbol":"A","priceData":{"close":1}}'), ("t", 0, 2, b'{"symbol":')]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    assert decode_messages(messages, on_error="keep").count() == 2
    assert [r.offset for r in decode_messages(messages, on_error="drop").collect()] == [1]
    with pytest.raises(Exception, match="undecodable message: malformed_json"):
        decode_messages(messages, on_error="fail").collect()
