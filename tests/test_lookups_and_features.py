"""Lookups and model features whose cost follows the rows, not the pairs of rows."""

import datetime as dt
import math

import pytest
from tickwise.operators.asof import asof_lookup

START = dt.datetime(2026, 2, 3, 10)


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_asof_lookup_orders_rows_instead_of_pairing_them(spark):
    def at(minute):
        return START + dt.timedelta(minutes=minute)

    bars = spark.createDataFrame([("A", at(n), float(n)) for n in range(0, 100, 10)] + [("B", at(-2000), 7.0)],
                                 "symbol string, ts timestamp, close double")
    entries = [(1, "A", at(25)), (1, "A", at(30)), (None, "A", at(41)), (2, "A", at(-1)), (2, "A", at(5000)),
               (3, "B", at(0)), (4, None, at(5)), (5, "A", None), (6, "C", at(5))]
    found = asof_lookup(spark.createDataFrame(entries, "id long, symbol string, added timestamp"), bars,
                        "symbol", "added", "ts", ["close"])
    assert "Join Inner" not in _plan(found)
    got = {(r.id, r.symbol, r.added): r.close for r in found.collect()}
    assert got == dict(zip(entries, [20.0, 30.0, 40.0, None, 90.0, 7.0, None, None, None]))
