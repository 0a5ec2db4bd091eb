"""Landed point-API documents: hourly multi-parameter and daily precipitation.

A document holds ``properties.parameter.{CODE}.{time key} = value``. Parsing
and flattening happen row by row (``from_json`` and map lookups, no shuffle);
overlapping documents are resolved by one partial aggregate per output key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from stratus.functions.json import whole_json
from stratus.schemas import MEASURE_COLUMNS, PARAMETERS

BODY_SCHEMA = "properties struct<parameter: map<string, map<string, string>>>"


def parse_documents(payloads: DataFrame, grain: str) -> DataFrame:
    """Adds ``params`` (code -> key -> value) and ``reason`` (null for a good document).

    Validity is judged on the whole text, apart from reading it: a value that is
    no number becomes null and leaves its document good.
    """
    docs = payloads.filter(F.col("grain") == grain)
    params = F.from_json("body", BODY_SCHEMA)["properties"]["parameter"]
    params = F.transform_values(params, lambda _, values: F.transform_values(
        values, lambda _, v: v.try_cast("double")))
    docs = docs.withColumns({"params": params, "_valid": whole_json(F.col("body")).isNotNull()})
    reason = (F.when(~F.col("_valid"), F.lit("invalid_json"))
              .when(F.col("params").isNull(), F.lit("no_parameters"))
              .when(F.size("params") == 0, F.lit("empty_parameters")))
    return docs.withColumn("reason", reason).drop("_valid")


def quarantine(docs: DataFrame) -> DataFrame:
    """Bad documents, once per payload, with the reason they were set aside."""
    return (docs.filter(F.col("reason").isNotNull())
            .select("payload_id", "site_id", "grain", "requested_at", "reason")
            .dropDuplicates(["payload_id"]))


def hourly_rows(docs: DataFrame, codes: list[tuple[str, str]]) -> DataFrame:
    """One row per key of the first present code; every measure looked up at that key.

    ``codes``: (code, column name) in priority order.
    """
    good = docs.filter(F.col("reason").isNull())
    p = F.col("params")
    first = F.coalesce(*[F.when(F.map_contains_key(p, code), F.lit(code)) for code, _ in codes])
    keys = F.map_keys(F.try_element_at(p, first))
    rows = good.select("payload_id", "site_id", "location_name", "lat", "lon", "requested_at",
                       "params", F.explode(keys).alias("key"))
    measures = [F.try_element_at(F.try_element_at(F.col("params"), F.lit(code)), F.col("key"))
                .cast("double").alias(col) for code, col in codes]
    ts = F.try_to_timestamp(F.col("key"), F.lit("yyyyMMddHH"))
    return rows.select("payload_id", "site_id", "location_name", "lat", "lon", "requested_at",
                       ts.alias("ts"), *measures).filter(F.col("ts").isNotNull())


def latest_per_key(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Per key, the row from the latest request, then the larger payload id.

    A max over a struct is merged map-side (partial aggregation), so repeated
    and overlapping documents shrink before the shuffle.
    """
    order = ["requested_at", "payload_id"]
    best = F.max(F.struct(*order, *[v for v in values if v not in order])).alias("_best")
    out = rows.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{v}").alias(v) for v in values])


def combine_locations(payloads: DataFrame, codes: list[tuple[str, str]]) -> DataFrame:
    """Every hour of every good document, columns matched by name.

    A measure that a document lacks is null in its rows. Overlapping documents all
    keep their rows; a document that landed twice counts once.
    """
    rows = hourly_rows(parse_documents(payloads, "hourly").dropDuplicates(["payload_id"]), codes)
    return rows.select("payload_id", "location_name", "lat", "lon", "ts", *measures(codes))


def measures(codes: list[tuple[str, str]]) -> list[Column]:
    """All measure columns; those without a fetched code are null."""
    fetched = {column for _, column in codes}
    return [F.col(c) if c in fetched else F.lit(None).cast("double").alias(c) for c in MEASURE_COLUMNS]


def landed_observations(docs: DataFrame, codes: list[tuple[str, str]]) -> DataFrame:
    """Rows of parsed hourly documents in the layout of stored observations.

    The request time of a row's document stands as its ``fetched_at``.
    """
    rows = latest_per_key(hourly_rows(docs, codes), ["site_id", "ts"],
                          ["location_name", "lat", "lon", "requested_at", *[c for _, c in codes]])
    return rows.select("site_id", "location_name", "lat", "lon", "ts", *measures(codes),
                       F.col("requested_at").alias("fetched_at"))


def ingest_hourly(payloads: DataFrame, codes: list[tuple[str, str]] | None = None
                  ) -> tuple[DataFrame, DataFrame]:
    """(wide observations per site and hour, quarantined documents)."""
    codes = codes or [(c, col) for c, _, col, _ in PARAMETERS]
    docs = parse_documents(payloads, "hourly")
    rows = hourly_rows(docs, codes)
    cols = [c for _, c in codes]
    wide = latest_per_key(rows, ["site_id", "ts"], ["location_name", "lat", "lon", *cols])
    wide = wide.select("site_id", "location_name", "lat", "lon", "ts", *cols)
    return wide, quarantine(docs)


def ingest_daily_precipitation(payloads: DataFrame, code: str = "PRECTOTCORR"
                               ) -> tuple[DataFrame, DataFrame]:
    """(site, day, precipitation) rows and quarantined documents."""
    docs = parse_documents(payloads, "daily")
    good = docs.filter(F.col("reason").isNull())
    series = F.try_element_at(F.col("params"), F.lit(code))
    rows = good.select("payload_id", "site_id", "requested_at",
                       F.explode(series).alias("key", "precipitation_mm"))
    rows = rows.withColumn("obs_date", F.to_date(F.try_to_timestamp(F.col("key"),
                                                                    F.lit("yyyyMMdd"))))
    rows = rows.filter(F.col("obs_date").isNotNull())
    out = latest_per_key(rows, ["site_id", "obs_date"], ["precipitation_mm"])
    return out, quarantine(docs)
