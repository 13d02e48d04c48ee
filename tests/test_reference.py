"""Watchlist coverage spans against a brute-force merge."""

import datetime as dt
import random

from tickwise.operators.reference import coverage_intervals

T0 = dt.datetime(2026, 1, 1)


def brute_spans(entries):
    spans = {}
    for sym in {e[0] for e in entries}:
        items = sorted((a, r or dt.datetime(9999, 12, 31)) for s, a, r in entries if s == sym)
        items = [(a, r) for a, r in items if a < r]
        merged = []
        for a, r in items:
            if merged and a <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], r)
            else:
                merged.append([a, r])
        spans[sym] = [tuple(m) for m in merged]
    return spans


def test_coverage_spans_match_brute_force(spark):
    # Made-up watchlist entries: overlapping, touching, nested, equal starts,
    # empty and open-ended ones, over several days.
    rng = random.Random(3)
    entries = []
    for _ in range(300):
        sym = rng.choice(["AAA", "BBB", "CCC"])
        start = T0 + dt.timedelta(hours=rng.randint(0, 24 * 10))
        end = None if rng.random() < 0.05 else start + dt.timedelta(hours=rng.randint(-2, 30))
        entries.append((sym, start, end))
    entries += [("DDD", T0, T0 + dt.timedelta(hours=5)), ("DDD", T0 + dt.timedelta(hours=5), T0 + dt.timedelta(hours=7)),
                ("DDD", T0, T0 + dt.timedelta(hours=1)), ("DDD", T0 + dt.timedelta(hours=9), None)]
    df = spark.createDataFrame(entries, "symbol string, added_at timestamp, removed_at timestamp")
    got = {}
    for row in coverage_intervals(df).collect():
        got.setdefault(row.symbol, []).append((row.start, row.until))
    got = {k: sorted(v) for k, v in got.items()}
    assert got == brute_spans(entries)
