"""Writers: observation files, versioned tables, exports and table descriptions.

Tables are replaced by publishing a new, fully written version folder and
then swinging the catalog entry to it in one metadata operation, so a reader
sees either the old or the new rows, never a mix. Older version folders are
left in place for a retention job; nothing here deletes data.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from stratus.schemas import MEASURE_COLUMNS


def new_version_path(table_dir: str) -> str:
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{table_dir.rstrip('/')}/v{stamp}_{uuid.uuid4().hex[:8]}"


def write_observations(df: DataFrame, path: str) -> str:
    """Snappy Parquet: the four key columns and the hour first, every measure as double."""
    keys = ["site_id", "location_name", "lat", "lon", "ts"]
    rest = [c for c in df.columns if c not in keys]
    cols = [F.col("site_id").cast("bigint"), F.col("location_name").cast("string"),
            F.col("lat").cast("double"), F.col("lon").cast("double"),
            F.col("ts").cast("timestamp")]
    cols += [F.col(c).cast("double") if c in MEASURE_COLUMNS else F.col(c) for c in rest]
    df.select(*cols).write.option("compression", "snappy").parquet(path)
    return path


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def publish_table(spark: SparkSession, df: DataFrame, table_dir: str, table: str,
                  partition_by: list[str] | None = None,
                  schema: T.StructType | None = None) -> str:
    """Write ``df`` as a new version of ``table`` and make it the current one.

    ``table`` is ``database.name``; the database is created when absent.
    Unpartitioned tables are external tables whose location is swapped;
    partitioned tables are served through a view over the version folder.
    Returns the version folder.
    """
    path = new_version_path(table_dir)
    writer = df.write.option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    schema = schema or df.schema
    if partition_by:
        database, name = table.split(".", 1)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS "
                  f"SELECT {', '.join(f'`{c}`' for c in df.columns)} FROM parquet.`{path}`")
    else:
        point_table(spark, path, table, schema)
    return path


def point_table(spark: SparkSession, path: str, table: str, schema: T.StructType, using: str = "parquet",
                options: dict[str, str] | None = None) -> None:
    """Make the files at ``path`` the content of ``table``, creating it when absent."""
    database, name = table.split(".", 1)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE `{database}`.`{name}` SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE `{database}`.`{name}`")
    else:
        settings = f"OPTIONS ({', '.join(f"'{k}' '{v}'" for k, v in options.items())})" if options else ""
        spark.sql(f"CREATE TABLE `{database}`.`{name}` ({_ddl(schema)}) USING {using} {settings} LOCATION '{path}'")


def load_table(spark: SparkSession, path: str, table: str, schema: T.StructType,
               table_dir: str) -> DataFrame:
    """Truncate-load Parquet files into ``table`` under an explicit schema.

    The files are read with ``schema`` (nothing inferred), copied into a new
    table version and the table is pointed at it; loading twice leaves one copy.
    """
    df = spark.read.schema(schema).parquet(path)
    publish_table(spark, df, table_dir, table, schema=schema)
    return spark.table(table)


def load_report(df: DataFrame) -> DataFrame:
    """One row per column of a loaded table: type, missing and invalid values, and the table's size.

    Only measures have invalid values, which are NaN or a sentinel of -900 or less.
    All counts come from one pass.
    """
    counts = [F.count(F.lit(1)).alias("row_count")]
    rows = []
    for i, field in enumerate(df.schema.fields):
        c = F.col(field.name)
        counts.append(F.count_if(c.isNull()).alias(f"null_{i}"))
        invalid = F.lit(None).cast("bigint")
        if field.name in MEASURE_COLUMNS:
            counts.append(F.count_if(F.isnan(c) | (c <= -900)).alias(f"invalid_{i}"))
            invalid = F.col(f"invalid_{i}")
        rows.append(F.struct(
            F.lit(i + 1).alias("position"), F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"), F.col("row_count"),
            F.col(f"null_{i}").alias("null_count"), invalid.alias("invalid_count")))
    return df.agg(*counts).select(F.inline(F.array(*rows))).withColumn(
        "size_bytes", F.lit(stored_size(df)).cast("bigint"))


def describe(df: DataFrame, name: str) -> DataFrame:
    """One row per column: position, simple type name, the table's row count and size.

    The row count is a count over the scan (Parquet answers it from file
    footers); the stored size comes from the file listing, so no data is read
    for it.
    """
    spark = df.sparkSession
    cols = [(name, f.name, i + 1, f.dataType.simpleString(),
             (f.metadata or {}).get("comment")) for i, f in enumerate(df.schema.fields)]
    columns = spark.createDataFrame(cols, "table_name string, column_name string, position int, "
                                          "data_type string, description string")
    row_count = df.select(F.count(F.lit(1)).cast("bigint")).scalar()
    size = F.lit(stored_size(df)).cast("bigint")
    return columns.select("table_name", "column_name", "position", "data_type",
                          row_count.alias("row_count"), size.alias("size_bytes"),
                          "description")


def stored_size(df: DataFrame) -> int | None:
    """Total bytes of the files behind a file-based DataFrame, from the file listing only."""
    spark = df.sparkSession
    files = df.inputFiles()
    if not files:
        return None
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for f in files:
        p = jvm.org.apache.hadoop.fs.Path(f)
        total += p.getFileSystem(conf).getFileStatus(p).getLen()
    return int(total)


def mark_current(spark: SparkSession, path: str) -> str:
    """Name the version folder ``path`` in the file ``CURRENT`` beside it, in place of the one named before.

    Called once a version is complete, so whoever follows the name, inside Spark or not,
    finds a whole export.
    """
    folder, version = path.rsplit("/", 1)
    name = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/CURRENT")
    out = name.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(name, True)
    out.write(bytearray(version.encode()))
    out.close()
    return path


def current_version(spark: SparkSession, folder: str) -> str:
    """The version folder that ``folder`` names as current."""
    return f"{folder}/{spark.read.text(f'{folder}/CURRENT').first()[0]}"


def export_csv(df: DataFrame, path: str) -> str:
    """CSV folder with one header line; null as an empty field, times in UTC ISO form."""
    (df.write.mode("errorifexists").option("header", True).option("nullValue", "")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (spark.read.schema(schema).option("header", True).option("nullValue", "")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))


def export_json(df: DataFrame, path: str, drop: tuple = ("raw_response",)) -> str:
    """JSON lines, one object per row with all its members; non-ASCII text is written as is."""
    df.drop(*drop).write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return path
