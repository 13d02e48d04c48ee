"""Laws of the windowed measures, leaders and records on generated ticks.

The ticks are generated for the test: a few symbols (one NULL), times within
two hours (some NULL), prices and volumes of either sign.
"""

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickwise.operators import leaders, metrics, quality, windows

T0 = dt.datetime(2024, 3, 1)
SCHEMA = ("symbol string, ts timestamp, open double, high double, low double, close double, "
          "volume double, arrival_ts timestamp")

tick = st.tuples(
    st.sampled_from(["AAA", "BBB", "ccc", "DDD ", None]),
    st.one_of(st.none(), st.integers(min_value=0, max_value=7200)),
    st.integers(min_value=1, max_value=500),
    st.integers(min_value=1, max_value=500),
    st.integers(min_value=-1000, max_value=1000),
    st.integers(min_value=0, max_value=600),
)
ticks = st.lists(tick, min_size=1, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, rows):
    data = []
    for sym, sec, o, c, v, lag in rows:
        ts = None if sec is None else T0 + dt.timedelta(seconds=sec)
        arrival = None if ts is None else ts + dt.timedelta(seconds=lag)
        data.append((sym, ts, float(o), float(max(o, c)), float(min(o, c)), float(c), float(v), arrival))
    return spark.createDataFrame(data, SCHEMA)


def as_set(df):
    rows = [tuple(r) for r in df.collect()]
    return sorted(rows, key=lambda row: tuple((value is None, str(value)) for value in row))


@SETTINGS
@given(rows=ticks)
def test_window_counts(spark, rows):
    df = frame(spark, rows)
    timed = sum(1 for r in rows if r[1] is not None)
    sliding = windows.sliding_window_agg(df).agg(F.sum("n_ticks")).first()[0] or 0
    tumbling = windows.tumbling_window_agg(df).agg(F.sum("n_ticks")).first()[0] or 0
    assert sliding == 2 * timed and tumbling == timed


@SETTINGS
@given(rows=ticks, seed=st.integers(0, 1000))
def test_row_order_and_volume_sign_do_not_matter(spark, rows, seed):
    shuffled = rows[:]
    random.Random(seed).shuffle(shuffled)
    flipped = [(s, t, o, c, -v, lag) for s, t, o, c, v, lag in shuffled]
    base = as_set(metrics.traded_volume(frame(spark, rows)))
    assert as_set(metrics.traded_volume(frame(spark, flipped))) == base
    assert as_set(metrics.window_profit(frame(spark, shuffled))) == as_set(metrics.window_profit(frame(spark, rows)))


@SETTINGS
@given(rows=ticks)
def test_records_never_fall(spark, rows):
    top = leaders.top_symbol(metrics.window_profit(frame(spark, rows)), "profit")
    records = leaders.running_record(top).orderBy("window_end").collect()
    scores = [r.score for r in records]
    assert all(a <= b for a, b in zip(scores, scores[1:]))
    assert all(s >= 0 for s in scores)
    for before, after in zip(records, records[1:]):
        if after.symbol != before.symbol:
            assert after.score > before.score
    assert len(records) == top.count()


@SETTINGS
@given(rows=ticks)
def test_dedupe_is_idempotent(spark, rows):
    once = quality.dedupe_ticks(frame(spark, rows))
    twice = quality.dedupe_ticks(once.select(*[c for c in once.columns]))
    assert as_set(once) == as_set(twice)
    assert once.groupBy("symbol", "ts").count().where("count > 1").count() == 0
