"""tickwise: price-bar analytics on Spark.

Decodes JSON bar messages (symbol, time, open, high, low, close, volume) from a
Kafka topic or its landed copy, and computes windowed moving averages, profit
and traded volume per symbol, the leading symbol of every window, the running
record holder, feed-quality reports and per-symbol time-series indicators.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
built-ins, so the same code serves batch tables and Structured Streaming.
"""

__version__ = "0.1.0"
