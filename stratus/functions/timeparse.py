"""Parsing of request times."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Accepted request time layout: a date, 'T' or one space, hours and minutes,
# optional seconds and an optional trailing 'Z'. Everything else is rejected.
REQUEST_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2})?Z?$"


def parse_request_time(c) -> Column:
    """A request time string as a UTC timestamp, or null when it does not parse."""
    c = F.col(c) if isinstance(c, str) else c
    body = F.regexp_replace(F.regexp_replace(c, "Z$", ""), "T", " ")
    full = F.when(F.length(body) == 16, F.concat(body, F.lit(":00"))).otherwise(body)
    return F.when(c.rlike(REQUEST_TIME_PATTERN),
                  F.try_to_timestamp(full, F.lit("yyyy-MM-dd HH:mm:ss")))
