"""Physical plans of the core measures: one shuffle, pruned scans, no Python."""

import pytest

from tests.conftest import data_dir
from tickwise.plans import archive, feed, windowed


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query,columns", [
    (windowed.moving_avg_close, {"symbol", "ts", "close"}),
    (windowed.window_profit, {"symbol", "ts", "open", "close"}),
    (windowed.traded_volume, {"symbol", "ts", "volume"}),
])
def test_measure_is_one_shuffle_without_python(spark, query, columns):
    df = query(spark, data_dir("sf0.01"))
    plan = plan_text(df)
    assert plan.count("Exchange") == 1, plan
    assert "Python" not in plan
    read = df._jdf.queryExecution().executedPlan().toString()
    schema = read[read.index("ReadSchema: struct<") + len("ReadSchema: struct<"):].split(">")[0]
    assert {f.split(":")[0] for f in schema.split(",")} == columns


def test_window_filter_reaches_scan(spark):
    df = windowed.moving_avg_close(spark, data_dir("sf0.01"))
    assert "PushedFilters: [IsNotNull(ts)]" in plan_text(df)


def test_decoding_has_no_python(spark):
    assert "Python" not in plan_text(feed.decode_ticks(spark, data_dir("sf0.01")))


def test_indicators_have_no_python(spark):
    for query in (archive.ema_close, archive.bollinger_bands, archive.rsi_14, archive.volume_spikes):
        assert "Python" not in plan_text(query(spark, data_dir("sf0.01")))
