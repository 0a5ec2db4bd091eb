"""Column expressions over text shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and nothing else; null counts as empty.

    Texts of ASCII characters alone take the fast built-in path.
    """
    text = text_or_empty(text)
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def run_hashes(frame: DataFrame, parts: str, length: int, position: str, hashed: str,
               whole_when_short: bool = False) -> DataFrame:
    """One row per run of ``length`` consecutive elements of the array ``parts``.

    Adds the run's start ``position`` and its 64-bit hash ``hashed``, and drops
    ``parts``. An array with fewer elements yields one row over the whole of it
    when ``whole_when_short`` is set and it is not empty, else no row. The elements
    are read in place from the row's array, so no run is ever built.
    """
    size = F.size(parts)
    last = F.greatest(size - length, F.lit(0)) if whole_when_short else size - length
    enough = size > 0 if whole_when_short else size >= length
    kept = [c for c in frame.columns if c != parts]
    # No filter: it would move below the column and split every text twice.
    runs = frame.select(
        *kept, parts, F.explode(F.when(enough, F.sequence(F.lit(0), last))).alias(position))
    elements = [F.get(F.col(parts), F.col(position) + k) for k in range(length)]
    return runs.select(*kept, position, F.xxhash64(*elements).alias(hashed))
