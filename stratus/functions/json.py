"""Checks of JSON text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def whole_json(text: Column) -> Column:
    """The text's JSON when it is one whole valid value, else null.

    The value is read as the first element of an array whose second is the text's own
    hash. The hash is not the second of two when the text ends early, goes on, closes
    more than it opened or holds several values, and no text can hold its own hash.
    """
    end = F.md5(text)
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), end, F.lit('"]')), "array<string>", _STRICT)
    return F.when((F.size(parsed) == 2) & (F.get(parsed, F.lit(1)) == end), F.get(parsed, F.lit(0)))
