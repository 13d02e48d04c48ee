"""Text renderings of results as the console and text files show them."""

from __future__ import annotations

import math
import sys
from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def java_double(value: float | None) -> str:
    """A double as Java prints it, with the shortest digits that read back exactly.

    ``98.0``, ``100.66666666666667``, ``1.0E7``, ``1.5E-4``, ``NaN``,
    ``Infinity``; ``null`` for a missing value.  Scientific form is used when
    the magnitude is at least 10^7 or below 10^-3.
    """
    if value is None:
        return "null"
    if math.isnan(value):
        return "NaN"
    if math.isinf(value):
        return "Infinity" if value > 0 else "-Infinity"
    if value == 0:
        return "-0.0" if math.copysign(1.0, value) < 0 else "0.0"
    sign = "-" if value < 0 else ""
    digits_tuple = Decimal(repr(abs(value))).normalize().as_tuple()
    digits = "".join(str(d) for d in digits_tuple.digits)
    exponent = len(digits) - 1 + digits_tuple.exponent
    magnitude = abs(value)
    if magnitude >= 1e7 or magnitude < 1e-3:
        mantissa = digits[0] + "." + (digits[1:] or "0")
        return f"{sign}{mantissa}E{exponent}"
    if exponent >= 0:
        whole = digits[: exponent + 1].ljust(exponent + 1, "0")
        frac = digits[exponent + 1:] or "0"
    else:
        whole = "0"
        frac = "0" * (-exponent - 1) + digits
    return f"{sign}{whole}.{frac}"


# Ship this small module with the UDF closure, so Python workers need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(T.StringType())
def _java_double_udf(values: pd.Series) -> pd.Series:
    return values.map(java_double)


def java_double_text(col: str | Column) -> Column:
    """Column version of :func:`java_double`, evaluated in Arrow batches."""
    column = F.col(col) if isinstance(col, str) else col
    return F.when(column.isNull(), F.lit("null")).otherwise(_java_double_udf(column))


def tuple_line(symbol: str | Column, value: Column) -> Column:
    """``(SYMBOL,value)``, the layout of the per-window text files; NULL symbol prints ``null``."""
    sym = F.col(symbol) if isinstance(symbol, str) else symbol
    return F.concat(F.lit("("), F.coalesce(sym, F.lit("null")), F.lit(","), value, F.lit(")"))
