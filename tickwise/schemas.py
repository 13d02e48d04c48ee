"""Canonical schemas of the tables tickwise reads and writes."""

from pyspark.sql import types as T

# The envelope of one Kafka record, as Spark's Kafka source delivers it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]

# One decoded bar.
TICK_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
])

# The typed tick archive: a decoded bar plus the time it was received.
ARCHIVE_SCHEMA = T.StructType(TICK_SCHEMA.fields + [T.StructField("arrival_ts", T.TimestampType())])

# A decoded bar landed with the place of its message in the log.
LANDED_SCHEMA = T.StructType(
    [f for f in MESSAGE_SCHEMA.fields if f.name in ("topic", "partition", "offset")]
    + [T.StructField("arrival_ts", T.TimestampType())] + TICK_SCHEMA.fields)

TICK_COLUMNS = [f.name for f in TICK_SCHEMA.fields]
ARCHIVE_COLUMNS = [f.name for f in ARCHIVE_SCHEMA.fields]
MEASURES = ["open", "high", "low", "close", "volume"]

# Field names of a bar message; anything else is an unknown field.
TOP_LEVEL_FIELDS = ["symbol", "timestamp", "priceData"]
PRICE_FIELDS = ["close", "high", "low", "open", "volume"]
