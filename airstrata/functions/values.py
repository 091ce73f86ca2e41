"""Helpers for numeric and string columns."""

from __future__ import annotations

import operator
import string
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def is_finite(value: ColumnOrName) -> Column:
    """Check that the value is neither NaN nor infinite; null for null. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), to_column(value))


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp a non-null value to [low, high]."""
    return F.greatest(F.lit(low), F.least(F.lit(high), value))


def floor_div(value: ColumnOrName, bin_width: float) -> Column:
    """Return the value's bin index by floor division, which also handles negative values."""
    return F.floor(to_column(value) / bin_width)


def ascii_upper(text: ColumnOrName) -> Column:
    """Uppercase only the letters a to z. The much faster ``upper`` is safe only for pure ASCII input."""
    translated = F.translate(text, string.ascii_lowercase, string.ascii_uppercase)
    return F.when(F.octet_length(text) == F.length(text), F.upper(text)).otherwise(
        translated
    )
