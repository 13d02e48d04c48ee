"""Feed-quality reports, checked against plain pandas over the decoded messages."""

import json

import pandas as pd
import pytest

from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir
from tests.test_decode import Malformed, _no_constants, _pairs, brute_decode
from tickwise.plans import feed


def _messages(scale):
    frame = pd.read_parquet(f"{data_dir(scale)}/tick_messages.parquet")
    frame["timestamp"] = frame["timestamp"].dt.tz_convert("UTC").dt.tz_localize(None)
    decoded = [brute_decode(v) for v in frame["value"]]
    cols = ["symbol", "ts", "open", "high", "low", "close", "volume", "error"]
    return pd.concat([frame, pd.DataFrame(decoded, columns=cols, index=frame.index)], axis=1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    return request.param


def test_decode_error_summary(spark, scale):
    m = _messages(scale)
    bad = m[m.error.notna()].assign(hour_start=lambda d: d.timestamp.dt.floor("h"))
    want = bad.groupby(["topic", "hour_start", "error"]).size().reset_index(name="messages")
    got = spark_rows(feed.decode_error_summary(spark, data_dir(scale)))
    assert_same_rows(got, want)


def test_schema_drift_report(spark, scale):
    m = _messages(scale)
    rows = []
    for value, ts in zip(m["value"], m["timestamp"]):
        if value is None:
            continue
        try:
            obj = json.loads(bytes(value).decode("utf-8", "replace"), object_pairs_hook=_pairs,
                             parse_constant=_no_constants)
        except (ValueError, Malformed):
            continue
        if not isinstance(obj, dict):
            continue
        names = {k for k in obj if k not in {"symbol", "timestamp", "priceData"}}
        if isinstance(obj.get("priceData"), dict):
            names |= {"priceData." + k for k in obj["priceData"]
                      if k not in {"close", "high", "low", "open", "volume"}}
        rows += [(n, ts) for n in names]
    frame = pd.DataFrame(rows, columns=["field", "ts"])
    want = frame.groupby("field").agg(messages=("ts", "size"), first_seen=("ts", "min"),
                                      last_seen=("ts", "max")).reset_index()
    got = spark_rows(feed.schema_drift_report(spark, data_dir(scale)))
    assert_same_rows(got, want)


def test_out_of_order_report(spark, scale):
    m = _messages(scale).drop_duplicates(["topic", "partition", "offset"])
    rec = m[m.error.isna() & m.ts.notna()].sort_values("offset").copy()
    rec["prior"] = rec.groupby(["topic", "partition"]).ts.transform(lambda s: s.cummax().shift(1))
    rec["late"] = rec.ts < rec.prior
    rec["behind"] = ((rec.prior - rec.ts).dt.total_seconds() // 1).where(rec.late)
    want = rec.groupby(["topic", "partition"]).agg(
        records=("ts", "size"), out_of_order=("late", "sum"), max_behind_seconds=("behind", "max")).reset_index()
    want["max_behind_seconds"] = want["max_behind_seconds"].astype("Int64")
    want["partition"] = want["partition"].astype("int32")
    got = spark_rows(feed.out_of_order_report(spark, data_dir(scale)))
    assert_same_rows(got, want)


def test_approx_distinct_symbols_hourly(spark, scale):
    m = _messages(scale)
    ok = m[m.error.isna() & m.symbol.notna()].assign(hour_start=lambda d: d.timestamp.dt.floor("h"))
    want = ok.groupby("hour_start").agg(symbols=("symbol", "nunique"), messages=("symbol", "size"))
    got = spark_rows(feed.approx_distinct_symbols_hourly(spark, data_dir(scale))).set_index("hour_start")
    assert sorted(got.index) == sorted(want.index)
    joined = got.join(want, rsuffix="_exact")
    assert (joined.messages == joined.messages_exact).all()
    assert ((joined.symbols - joined.symbols_exact).abs() <= (0.05 * joined.symbols_exact).round() + 1).all()
