"""Validity of measured and forecast values."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from stratus.schemas import SENTINEL_FLOOR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid(c, floor: float = SENTINEL_FLOOR) -> Column:
    """True for a real value: not null, not NaN and above the sentinel floor.

    Spark orders NaN above every number, so NaN must be excluded explicitly.
    Null input gives false, never null, so the result can drive a filter or count.
    """
    c = _col(c)
    return F.coalesce(c.isNotNull() & ~F.isnan(c) & (c > F.lit(floor)), F.lit(False))


def valid_or_null(c, floor: float = SENTINEL_FLOOR) -> Column:
    """The value when it is valid, else null."""
    c = _col(c)
    return F.when(is_valid(c, floor), c)


def nan_to_null(c) -> Column:
    c = _col(c)
    return F.when(~F.isnan(c), c)
