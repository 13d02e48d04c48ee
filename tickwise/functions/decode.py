"""Decoding of JSON bar messages into typed ticks, entirely with Spark built-ins.

A message is ``{"symbol": ..., "timestamp": ..., "priceData": {"close", "high",
"low", "open", "volume"}}``.  The text is parsed once into a VARIANT and every
field is read from it, so the rules below need no Python:

* ``malformed_json``: NULL or empty text, invalid or truncated JSON, or not a
  single JSON object.
* ``unknown_field``: a key other than the five price fields inside
  ``priceData`` or the three top-level fields (case-sensitive).
* ``missing_prices``: ``priceData`` absent, null or not an object.
* ``bad_number``: a measure that is neither a JSON number, null, nor a string
  holding a decimal number or ``NaN``.
* ``bad_timestamp``: a timestamp that is neither an integer of epoch
  milliseconds nor text of exactly ``yyyy-MM-dd HH:mm:ss`` naming a real time
  (read as UTC).

The first rule that applies gives the error.  Without an error, an absent or
null measure is 0.0 and an absent or null timestamp gives a NULL ``ts``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.schemas import MEASURES, PRICE_FIELDS, TOP_LEVEL_FIELDS

ERROR_CODES = ["malformed_json", "unknown_field", "missing_prices", "bad_number", "bad_timestamp"]

TIME_LAYOUT = "yyyy-MM-dd HH:mm:ss"
TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def message_text(value: str | Column = "value") -> Column:
    """The record value as UTF-8 text."""
    col = F.col(value) if isinstance(value, str) else value
    return col.cast("string")


def parsed(text: Column) -> Column:
    """The only JSON value in ``text``; NULL if there is none or more than one.

    The parser stops after a complete value, so the text is parsed as the
    content of an array: anything after the value then is an error or a
    second element.
    """
    array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.when(F.try_variant_get(array, "$[1]", "variant").isNull(), F.try_variant_get(array, "$[0]", "variant"))


def is_single_object(text: Column, variant: Column) -> Column:
    """True when ``text`` is exactly one JSON object.

    ``variant`` comes from :func:`parsed`.  A text that closes the array around
    it (``{...}] ...``) must also parse as the value of an object.
    """
    shape = text.rlike(r"^\s*\{") & text.rlike(r"\}\s*$")
    inside = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return variant.isNotNull() & shape & F.when(text.rlike(r"\}\s*\]"), inside).otherwise(True)


def _keys(variant: Column, path: str) -> Column:
    return F.map_keys(F.try_variant_get(variant, path, "map<string,variant>"))


def _has_unknown(keys: Column, known: list[str]) -> Column:
    allowed = F.array(*[F.lit(k) for k in known])
    return F.coalesce(F.exists(keys, lambda k: ~F.array_contains(allowed, k)), F.lit(False))


def unknown_field_names(variant: Column) -> Column:
    """Unknown keys of a message: top-level names, and ``priceData.``-prefixed inner names."""
    top = F.filter(_keys(variant, "$"), lambda k: ~k.isin(*TOP_LEVEL_FIELDS))
    inner = F.filter(_keys(variant, "$.priceData"), lambda k: ~k.isin(*PRICE_FIELDS))
    inner = F.transform(inner, lambda k: F.concat(F.lit("priceData."), k))
    return F.concat(F.coalesce(top, F.array().cast("array<string>")),
                    F.coalesce(inner, F.array().cast("array<string>")))


def _valid_number_text(text: Column) -> Column:
    return text.isNull() | text.rlike(DECIMAL_TEXT) | (text == F.lit("NaN"))


def timestamp_kind(variant: Column) -> Column:
    """``absent``, ``null``, ``integer``, ``text`` or ``other`` for the timestamp field."""
    raw = F.try_variant_get(variant, "$.timestamp", "variant")
    kind = F.schema_of_variant(raw)
    return (F.when(raw.isNull(), F.lit("absent"))
            .when(kind == "VOID", F.lit("null"))
            .when(kind.isin(*INTEGER_TYPES), F.lit("integer"))
            .when(kind == "STRING", F.lit("text"))
            .otherwise(F.lit("other")))


def timestamp_text(variant: Column) -> Column:
    return F.try_variant_get(variant, "$.timestamp", "string")


def parse_time_text(text: Column) -> Column:
    """Exactly ``yyyy-MM-dd HH:mm:ss`` naming a real time, as UTC; else NULL."""
    return F.when(text.rlike(TIME_TEXT), F.try_to_timestamp(text, F.lit(TIME_LAYOUT)))


def parse_millis(millis: Column) -> Column:
    """Epoch milliseconds as a time between the years 1 and 9999; else NULL."""
    return F.when(millis.between(-62_135_596_800_000, 253_402_300_799_999), F.timestamp_millis(millis))


def timestamp_value(variant: Column, kind: Column) -> Column:
    text = timestamp_text(variant)
    millis = F.try_variant_get(variant, "$.timestamp", "bigint")
    return (F.when(kind == "integer", parse_millis(millis))
            .when(kind == "text", parse_time_text(text)))


def _staged_fields(messages: DataFrame, keep: list[str]) -> DataFrame:
    """Parse each message once and pull out every field the rules look at.

    Each extraction is its own column, referenced by name afterwards, so the
    optimizer evaluates it once per row instead of once per rule.
    """
    text = message_text("value")
    parsed_rows = messages.select(*keep, text.alias("_text")).withColumn("_v", parsed(F.col("_text")))
    v = F.col("_v")
    top = F.try_variant_get(v, "$", "map<string,variant>")
    # NULL unless priceData is a JSON object.
    prices = F.try_variant_get(v, "$.priceData", "map<string,variant>")
    return parsed_rows.select(
        *keep,
        is_single_object(F.col("_text"), v).alias("_one"),
        top.alias("_top"),
        prices.alias("_prices"),
        F.try_variant_get(v, "$.timestamp", "variant").alias("_tsv"),
    ).select(
        *keep, "_one", F.col("_prices").isNotNull().alias("_has_prices"),
        F.map_keys("_top").alias("_top_keys"),
        F.map_keys("_prices").alias("_price_keys"),
        *[F.try_variant_get(F.col("_prices")[m], "$", "string").alias(f"_{m}") for m in MEASURES],
        F.try_variant_get(F.col("_top")["symbol"], "$", "string").alias("_symbol"),
        F.when(F.col("_tsv").isNull(), F.lit("absent"))
        .otherwise(F.schema_of_variant("_tsv")).alias("_ts_type"),
        F.try_variant_get("_tsv", "$", "string").alias("_ts_text"),
        F.try_variant_get("_tsv", "$", "bigint").alias("_ts_millis"),
    )


def decode_messages(messages: DataFrame, keep: list[str] | None = None, on_error: str = "keep") -> DataFrame:
    """Decode every message row into a tick and an error code.

    Returns ``keep`` (default: topic, partition, offset) followed by symbol, ts,
    open, high, low, close, volume and error.  Fields are NULL when error is
    set.  ``on_error`` decides what happens to undecodable rows: ``keep``
    (one output row per input row), ``drop`` (left out) or ``fail`` (the
    query stops with the error code, as a job that must not skip data would).
    """
    if on_error not in ("keep", "drop", "fail"):
        raise ValueError("on_error must be keep, drop or fail")
    keep = ["topic", "partition", "offset"] if keep is None else keep
    fields = _staged_fields(messages, keep)
    ts_type = F.col("_ts_type")
    integer = ts_type.isin(*INTEGER_TYPES)
    text = ts_type == "STRING"
    ts_value = (F.when(integer, parse_millis(F.col("_ts_millis")))
                .when(text, parse_time_text(F.col("_ts_text"))))
    numbers_ok = F.lit(True)
    for m in MEASURES:
        numbers_ok = numbers_ok & _valid_number_text(F.col(f"_{m}"))
    error = (
        F.when(~F.col("_one"), F.lit("malformed_json"))
        .when(_has_unknown(F.col("_top_keys"), TOP_LEVEL_FIELDS) | _has_unknown(F.col("_price_keys"), PRICE_FIELDS),
              F.lit("unknown_field"))
        .when(~F.col("_has_prices"), F.lit("missing_prices"))
        .when(~numbers_ok, F.lit("bad_number"))
        .when((integer | text) & F.col("_ts").isNull(), F.lit("bad_timestamp"))
        .when(~(integer | text | ts_type.isin("absent", "VOID")), F.lit("bad_timestamp"))
    )
    staged = fields.withColumn("_ts", ts_value).withColumn("error", error)
    ok = F.col("error").isNull()
    out = [F.when(ok, F.col("_symbol")).alias("symbol"), F.when(ok, F.col("_ts")).alias("ts")]
    out += [F.when(ok, F.coalesce(F.col(f"_{m}").try_cast("double"), F.lit(0.0))).alias(m) for m in MEASURES]
    # The decoded row leaves through a one-element generator.  Filters on the
    # decoded columns (``error IS NULL`` above all) then stay above it instead
    # of being pushed down with the whole parse inlined into the condition.
    decoded = staged.select(*keep, F.inline(F.array(F.struct(*out, F.col("error")))))
    if on_error == "drop":
        return decoded.where(F.col("error").isNull())
    if on_error == "fail":
        failure = F.raise_error(F.concat(F.lit("undecodable message: "), F.col("error")))
        return decoded.withColumn("error", F.when(F.col("error").isNotNull(), failure.cast("string")))
    return decoded


def parse_tick_time(messages: DataFrame) -> DataFrame:
    """The bar timestamp of each message as written and as a UTC time.

    Only messages that are one JSON object with a non-null top-level
    ``timestamp`` are returned.  Integers are epoch milliseconds; text must be
    exactly ``yyyy-MM-dd HH:mm:ss`` naming a real time, anything else gives a
    NULL ``ts``.
    """
    text = message_text("value")
    staged = messages.select("topic", "partition", "offset", text.alias("_text")).withColumn(
        "_v", parsed(F.col("_text")))
    v = F.col("_v")
    kind = timestamp_kind(v)
    return (staged.where(is_single_object(F.col("_text"), v) & kind.isin("integer", "text", "other"))
            .select("topic", "partition", "offset",
                    timestamp_text(v).alias("ts_text"),
                    timestamp_value(v, kind).alias("ts")))
