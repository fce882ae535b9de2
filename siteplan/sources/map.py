"""Map extract sources: tagged nodes, POI node selection and the landed-file ledger."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from siteplan.config import POI_NODE_KEYS
from siteplan.functions.distance import in_range
from siteplan.sources.tables import path_exists

NODE_SCHEMA = T.StructType(
    [
        T.StructField("osm_id", T.LongType()),
        T.StructField("osm_type", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
        T.StructField("version", T.IntegerType()),
        T.StructField("changeset", T.LongType()),
        T.StructField("edited_at", T.TimestampType()),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("download_id", T.StringType(), False),
        T.StructField("download_date", T.DateType(), False),
        T.StructField("region", T.StringType(), False),
        T.StructField("osm_file_path", T.StringType(), False),
        T.StructField("file_size_mb", T.LongType(), False),
        T.StructField("download_status", T.StringType(), False),
        T.StructField("duration_seconds", T.DoubleType(), False),
        T.StructField("download_start", T.TimestampType(), False),
        T.StructField("download_end", T.TimestampType(), False),
    ]
)


def has_any_key(tags, keys) -> F.Column:
    """Tags contain at least one of the keys (exact, case-sensitive); null tags never match."""
    wanted = F.array(*[F.lit(k) for k in keys])
    return F.coalesce(F.arrays_overlap(F.map_keys(tags), wanted), F.lit(False))


def filter_poi_nodes(nodes: DataFrame, keys: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Nodes carrying any listed tag key; the default key list is used when none is given."""
    chosen = tuple(keys) if keys else POI_NODE_KEYS
    return nodes.filter(has_any_key(F.col("tags"), chosen))


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail fast when a job input or output is empty (one tiny probe job)."""
    if df.isEmpty():
        raise ValueError(f"{what} is empty")
    return df


def extract_raw_pois(nodes: DataFrame) -> DataFrame:
    """Located nodes with a POI tag key, as the raw POI table (osm_id as text)."""
    kept = filter_poi_nodes(nodes).filter(in_range(F.col("latitude"), F.col("longitude")))
    return kept.select(
        F.col("osm_id").cast("string").alias("osm_id"),
        "osm_type",
        "latitude",
        "longitude",
        "tags",
    )


def map_poi_extract_job(nodes: DataFrame, out_path: str | None = None) -> DataFrame:
    """Bronze job: raw POIs from the map extract; fails on empty input or empty output."""
    require_rows(nodes, "map node input")
    raw = extract_raw_pois(nodes)
    require_rows(raw, "raw POI output")
    if out_path:
        raw.write.mode("overwrite").parquet(out_path)
        return raw.sparkSession.read.parquet(out_path)
    return raw


def file_ledger(
    spark: SparkSession,
    folder: str,
    ledger_path: str,
    region: str,
    started: dt.datetime,
    ended: dt.datetime,
    pattern: str = "*",
) -> DataFrame:
    """Append one ledger row per landed file; files already logged are marked ``existing``.

    ``pattern`` names files or table folders in ``folder``; of a table, each part file is logged.

    Only file metadata is scanned (the ``content`` column is pruned).  The
    ledger is append-only, so a rerun after a stop just logs the files again as
    existing and never rewrites earlier rows.  Returns this run's rows.
    """
    files = (
        spark.read.format("binaryFile")
        .load(f"{folder.rstrip('/')}/{pattern}")
        .select(F.col("path").alias("osm_file_path"), F.col("length"))
    )
    if path_exists(spark, ledger_path):
        seen = spark.read.parquet(ledger_path).select("osm_file_path").distinct().withColumn("_seen", F.lit(True))
    else:
        seen = spark.createDataFrame([], "osm_file_path string, _seen boolean")
    run_ns = uuid.uuid4().hex
    duration = (ended - started).total_seconds()
    rows = files.join(seen, "osm_file_path", "left").select(
        F.concat(F.lit(run_ns + "-"), F.sha2(F.col("osm_file_path"), 256).substr(1, 16)).alias("download_id"),
        F.to_date(F.lit(started)).alias("download_date"),
        F.lit(region).alias("region"),
        "osm_file_path",
        F.floor(F.col("length") / F.lit(1048576)).cast("long").alias("file_size_mb"),
        F.when(F.col("_seen"), "existing").otherwise("completed").alias("download_status"),
        F.when(F.col("_seen"), F.lit(0.0)).otherwise(F.lit(duration)).alias("duration_seconds"),
        F.lit(started).cast("timestamp").alias("download_start"),
        F.lit(ended).cast("timestamp").alias("download_end"),
    )
    rows.write.mode("append").parquet(ledger_path)
    names = [f.name for f in LEDGER_SCHEMA.fields]
    return spark.read.parquet(ledger_path).filter(F.col("download_id").startswith(run_ns + "-")).select(*names)
