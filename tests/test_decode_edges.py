"""Texts around the edge of "one JSON object", and times out of range (all made up for the test)."""

import pytest

from tickwise.functions.decode import decode_messages, parse_tick_time

GOOD = '{"symbol":"A","timestamp":"2026-02-02 00:08:38","priceData":{"close":1.0}}'
TIMED = '{"symbol":"A","timestamp":%d,"priceData":{"close":1.0}}'


@pytest.mark.parametrize("text,error", [
    (GOOD, None), (f" {GOOD}\n", None), (GOOD + "}", "malformed_json"), (f"{GOOD},{GOOD}", "malformed_json"),
    (GOOD + " x}", "malformed_json"), (f"{GOOD}] [{GOOD}", "malformed_json"), (f"{GOOD}{GOOD}", "malformed_json"),
    (f"[{GOOD}]", "malformed_json"), ("", "malformed_json"), (TIMED % 99999999999999999, "bad_timestamp"),
    (TIMED % -99999999999999999, "bad_timestamp"), (TIMED % 1770000000000, None),
])
def test_error_code(spark, text, error):
    messages = spark.createDataFrame([("t", 0, 1, text.encode())], "topic string, partition int, offset long, value binary")
    assert [r["error"] for r in decode_messages(messages).collect()] == [error]
    parse_tick_time(messages).collect()
