"""Ingest, load, publish and export jobs.

Outputs go below the session's shared folder (``spark.checkpoint.dir``), in
one folder per job and input, so every executor reads and writes the same
place and a lost executor never loses a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stratus.operators import observations as ob
from stratus.schemas import FORECASTS, OBSERVATIONS, PARAMETERS, WIDE_OBSERVATIONS
from stratus.session import job_dir, use_utc
from stratus.sources import grid as gd
from stratus.sources import grid_store as gs
from stratus.sources import payloads as pl
from stratus.sources import sinks
from stratus.sources.stored import store
from stratus.sources.tables import WEATHER_TABLES, Tables, read_table

DATABASE = "weather"


def fetched_codes(param_codes: DataFrame) -> list[tuple[str, str]]:
    """(code, column) of the fetched codes, in catalog order.

    The catalog is read once, to shape the output columns.
    """
    rows = param_codes.filter("fetched").select("code", "column_name").collect()
    known = dict((r["code"], r["column_name"]) for r in rows)
    order = [c for c, _, _, _ in PARAMETERS if c in known]
    order += sorted(c for c in known if c not in order)
    return [(c, known[c]) for c in order]


def ingest_point_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly documents -> wide observations, bad documents quarantined, then loaded."""
    use_utc(spark)
    t = Tables(spark, base_dir)
    wide, bad = pl.ingest_hourly(t.point_payloads, fetched_codes(t.param_codes))
    out = job_dir(spark, "ingest_point_payloads", base_dir)
    bad.write.mode("errorifexists").parquet(sinks.new_version_path(f"{out}/quarantine"))
    files = sinks.write_observations(wide, sinks.new_version_path(f"{out}/files"))
    return sinks.load_table(spark, files, f"{DATABASE}.point_observations", WIDE_OBSERVATIONS,
                            f"{out}/table")


def ingest_daily_precipitation(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, base_dir)
    daily, bad = pl.ingest_daily_precipitation(t.point_payloads)
    out = job_dir(spark, "ingest_daily_precipitation", base_dir)
    bad.write.mode("errorifexists").parquet(sinks.new_version_path(f"{out}/quarantine"))
    return daily


def ingest_grid_chunks(spark: SparkSession, base_dir: str, box: gd.Box | None = None,
                       variable: str = "precipitation") -> DataFrame:
    """Decode chunks into an hourly area-mean series; bad chunks quarantined."""
    use_utc(spark)
    box = box or gd.Box()
    chunks = gd.prune_chunks(read_table(spark, base_dir, "grid_chunks"), variable, box)
    partials = gd.hourly_partials(chunks, box).persist()
    out = job_dir(spark, "ingest_grid_chunks", base_dir)
    gd.bad_chunks(partials).write.mode("errorifexists").parquet(
        sinks.new_version_path(f"{out}/quarantine"))
    path = sinks.new_version_path(f"{out}/series")
    gd.area_mean(partials).write.parquet(path)
    sinks.mark_current(spark, path)
    partials.unpersist()
    return spark.read.parquet(path)


def load_grid_store(spark: SparkSession, folder: str, box: gd.Box | None = None, variable: str = "precipitation") -> DataFrame:
    """Load the daily rain of every cell from a folder of chunk files; bad chunks quarantined."""
    use_utc(spark)
    box = box or gd.Box()
    days = store(gs.days_of_cells(gs.read_chunk_files(spark, folder, variable, box), box), "grid-days")
    out = job_dir(spark, "load_grid_store", folder)
    gd.bad_chunks(days).write.mode("errorifexists").parquet(sinks.new_version_path(f"{out}/quarantine"))
    sinks.publish_table(spark, gs.daily_rain(days), f"{out}/table", f"{DATABASE}.daily_grid_rain")
    return spark.table(f"{DATABASE}.daily_grid_rain")


def spatial_mean(spark: SparkSession, base_dir: str, half_width: float = 0.75) -> DataFrame:
    """Hourly mean of gridded rain in a box around every site."""
    use_utc(spark)
    t = Tables(spark, base_dir)
    edges = [(F.round(F.col(c) + sign * half_width, 4)).alias(f"{c}_{side}")
             for c in ("lat", "lon") for sign, side in ((-1, "min"), (1, "max"))]
    boxes = t.sites.select(F.col("site_id").alias("box_id"), *edges)
    means = gd.box_means(t.grid_chunks.where(F.col("variable") == "precipitation"), boxes)
    return means.withColumnsRenamed({"box_id": "site_id", "area_mean": "area_mean_mm"})


def subset_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precipitation cells of 2025-12-31 (the whole day), all latitudes and longitudes."""
    use_utc(spark)
    box = gd.Box(time_from="2025-12-31", time_to="2025-12-31")
    return gd.subset_grid(read_table(spark, base_dir, "grid_chunks"), "precipitation", box)


def load_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Truncate-load the observation files under the declared schema."""
    use_utc(spark)
    out = job_dir(spark, "load_observations", base_dir)
    table = f"{DATABASE}.observations"
    loaded = sinks.load_table(spark, f"{base_dir.rstrip('/')}/weather_obs.parquet", table,
                              OBSERVATIONS, f"{out}/table")
    return loaded


def load_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the observations, then report on what the table holds."""
    return sinks.load_report(load_observations(spark, base_dir))


def combine_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """All landed hourly documents as one table, stored by location and hour."""
    use_utc(spark)
    t = Tables(spark, base_dir)
    rows = pl.combine_locations(t.point_payloads, fetched_codes(t.param_codes)).orderBy("location_name", "ts")
    table = f"{DATABASE}.combined_locations"
    sinks.publish_table(spark, rows, f"{job_dir(spark, 'combine_locations', base_dir)}/table", table)
    return spark.table(table)


def current_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly reload: latest fetch per site and hour replaces the stored table."""
    use_utc(spark)
    cur = ob.current_observations(Tables(spark, base_dir).weather_obs)
    out = job_dir(spark, "current_observations", base_dir)
    sinks.publish_table(spark, cur, f"{out}/table", f"{DATABASE}.current_observations")
    return spark.table(f"{DATABASE}.current_observations")


def materialize_forecast(spark: SparkSession, base_dir: str,
                         forecasts: DataFrame | None = None) -> DataFrame:
    """Publish a forecast result as the serving table, partitioned by forecast_date.

    Range partitioning on (date, lat, lon) gives balanced write tasks that each
    cover a contiguous slice of days, so each date folder gets few files; rows
    are sorted by series and time inside each file, so date filters prune
    folders and series lookups read few row groups.
    """
    use_utc(spark)
    fc = forecasts if forecasts is not None else read_table(spark, base_dir, "forecast_hours")
    fc = (fc.select(*[F.col(f.name).cast(f.dataType) for f in FORECASTS.fields])
          .repartitionByRange("forecast_date", "lat", "lon")
          .sortWithinPartitions("forecast_date", "lat", "lon", "parameter", "forecast_timestamp"))
    out = job_dir(spark, "materialize_forecast", base_dir)
    table = f"{DATABASE}.forecast_results"
    sinks.publish_table(spark, fc, f"{out}/table", table, partition_by=["forecast_date"])
    return spark.table(table).select(*[f.name for f in FORECASTS.fields])


def export_forecasts_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    fc = read_table(spark, base_dir, "forecast_hours")
    out = job_dir(spark, "export_forecasts_csv", base_dir)
    path = sinks.mark_current(spark, sinks.export_csv(fc, sinks.new_version_path(out)))
    return sinks.read_csv(spark, path, FORECASTS)


def describe_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns, types and row counts of the ten stored weather tables."""
    frames = [sinks.describe(read_table(spark, base_dir, name), name) for name in WEATHER_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def run_sql(spark: SparkSession, base_dir: str, sql: str | None = None,
            args: dict | None = None, max_rows: int = 100) -> DataFrame:
    """Run ad hoc SQL over the tables: first ``max_rows`` rows, total count, ISO times.

    The tables are registered as temporary views under their names; ``args``
    are bound as named parameters. Each returned row carries ``total_rows``,
    the count of the full result; timestamp columns are ISO-8601 strings.
    """
    use_utc(spark)
    for name in ("weather_obs", "forecast_hours"):
        read_table(spark, base_dir, name).createOrReplaceTempView(name)
    sql = sql or ("SELECT parameter, forecast_timestamp, avg(forecast_value) AS mean_value "
                  "FROM forecast_hours WHERE forecast_value > -900 AND NOT isnan(forecast_value) "
                  "GROUP BY parameter, forecast_timestamp")
    result = spark.sql(sql, args=args) if args else spark.sql(sql)
    total = result.select(F.count(F.lit(1))).scalar()
    cols = []
    for f in result.schema.fields:
        if f.dataType.simpleString() in ("timestamp", "timestamp_ntz"):
            cols.append(F.date_format(F.col(f.name), "yyyy-MM-dd'T'HH:mm:ss").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return result.limit(max_rows).select(*cols, total.alias("total_rows"))
