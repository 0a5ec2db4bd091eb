"""Incoming activity requests: validation and place search."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from stratus.functions.timeparse import parse_request_time

REQUIRED_FIELDS = ["location_name", "latitude", "longitude", "start_time", "end_time",
                   "activity_type"]


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Client retries repeat a request row with its id; keep one per id."""
    return requests.dropDuplicates(["request_id"])


def validate_requests(requests: DataFrame) -> DataFrame:
    """Check fields, coordinates and times of every request.

    Keeps rejected requests beside the valid ones: ``reasons`` lists, in a fixed
    order, every rule a request breaks and ``valid`` is true when none applies.
    The input columns are kept so later stages can use them.
    """
    df = distinct_requests(requests)
    start_ts = parse_request_time("start_time")
    end_ts = parse_request_time("end_time")
    df = df.withColumns({"start_ts": start_ts, "end_ts": end_ts})
    missing = F.lit(False)
    for c in REQUIRED_FIELDS:
        missing = missing | F.col(c).isNull()
    lat_bad = F.col("latitude").isNotNull() & ~F.col("latitude").between(-90.0, 90.0)
    lon_bad = F.col("longitude").isNotNull() & ~F.col("longitude").between(-180.0, 180.0)
    bad_time = ((F.col("start_time").isNotNull() & F.col("start_ts").isNull())
                | (F.col("end_time").isNotNull() & F.col("end_ts").isNull()))
    not_after = F.col("end_ts") <= F.col("start_ts")
    reasons = F.array_compact(F.array(
        F.when(missing, F.lit("missing_field")),
        F.when(lat_bad, F.lit("latitude_range")),
        F.when(lon_bad, F.lit("longitude_range")),
        F.when(bad_time, F.lit("bad_time")),
        F.when(F.coalesce(not_after, F.lit(False)), F.lit("end_not_after_start")),
    ))
    seconds = F.unix_seconds("end_ts") - F.unix_seconds("start_ts")
    duration = F.when(seconds >= 0, F.floor(seconds / 3600)).otherwise(-F.floor(-seconds / 3600))
    return df.withColumns({
        "duration_hours": duration.cast("bigint"),
        "reasons": reasons,
    }).withColumn("valid", F.size("reasons") == 0)


def valid_requests(requests: DataFrame) -> DataFrame:
    """Requests that pass validation, with parsed times and duration."""
    return validate_requests(requests).filter("valid")


def search_locations(sites: DataFrame, queries: DataFrame, limit: int = 5,
                     query_col: str = "query") -> DataFrame:
    """Suggest places whose lower-cased name contains the lower-cased query.

    A substring test cannot be an equi-join, and comparing every query with
    every site does not scale. Instead each site name is cut into all its
    substrings of up to three characters (the empty string included) and each
    query keeps its first three characters: a query can only match a site that
    holds that prefix, so an equi-join on it finds every candidate, and the
    exact ``contains`` test then confirms it. Queries of up to three characters
    are matched exactly by the join alone.
    """
    if not 1 <= limit <= 20:
        raise ValueError("limit must be between 1 and 20")
    q = (queries.select(F.col(query_col).alias("query")).filter(F.col("query").isNotNull())
         .distinct()
         .withColumn("q_lower", F.lower("query"))
         .withColumn("gram", F.substring("q_lower", 1, 3)))
    s = sites.select("site_id", "name", "lat", "lon", "site_type").withColumn(
        "n_lower", F.lower("name"))
    n = F.length("n_lower")

    def cut(k: int):
        return lambda i: F.substring(F.col("n_lower"), i, F.lit(k))

    grams = F.array_distinct(F.flatten(F.array(
        F.array(F.lit("")),
        *[F.transform(F.sequence(F.lit(1), F.greatest(n - F.lit(k - 1), F.lit(1))), cut(k))
          for k in (1, 2, 3)]
    )))
    site_grams = s.withColumn("gram", F.explode(grams)).filter(F.length("gram") <= n)
    matches = (q.join(site_grams, "gram")
               .filter(F.col("n_lower").contains(F.col("q_lower"))))
    # The count is a partial aggregate and the top-k a ranked window that
    # Spark limits per partition before the shuffle, so a query matching
    # every site (the empty one) never gathers all its matches in one task.
    counts = matches.groupBy("query").agg(F.count(F.lit(1)).alias("match_count"))
    w = Window.partitionBy("query").orderBy("site_id")
    top = matches.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= limit)
    return (top.join(counts, "query")
            .select("query", F.col("rank").cast("int"), "site_id", "name", "lat", "lon",
                    "site_type", F.col("match_count").cast("bigint")))
