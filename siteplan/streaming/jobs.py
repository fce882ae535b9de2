"""Restartable Structured Streaming jobs over landed files.

Both jobs read a folder of landed Parquet files as a file stream and keep
their progress in a checkpoint folder, so they can be stopped at any point and
restarted without losing or repeating rows:

* ``stream_clean_pois`` appends cleaned POIs through the file sink, whose
  commit log makes every micro-batch land exactly once.
* ``stream_router_areas`` upserts the best router response per store into a
  snapshot table; each micro-batch writes the snapshot numbered by its batch
  id, so a replayed batch rewrites the same snapshot.  Late (older) responses
  are merged too and simply lose to newer ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from siteplan.operators.pois import clean_pois
from siteplan.sources.map import NODE_SCHEMA, extract_raw_pois
from siteplan.sources.router import parse_responses, quarantined
from siteplan.streaming.merge import committed_versions, merge_newest, snapshot_path

ROUTER_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("store_number", T.StringType()),
        T.StructField("drive_time_minutes", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)


def stream_clean_pois(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    wait: bool = True,
):
    """Clean POIs from map node files as they land; processes everything available, then stops."""
    reader = spark.readStream.schema(NODE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    nodes = reader.parquet(source)
    cleaned = clean_pois(extract_raw_pois(nodes), F.current_timestamp())
    query = (
        cleaned.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink)
    )
    if wait:
        query.awaitTermination()
    return query


ROUTER_KEEP = ["store_number", "good", "requested_at", "request_id", "drive_time_minutes", "geometry"]


def router_candidates(responses: DataFrame) -> DataFrame:
    """Responses reduced to what the upsert ranks on: good first, then newest, then largest id."""
    parsed = parse_responses(responses)
    return parsed.select(*ROUTER_KEEP)


def stream_router_areas(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    wait: bool = True,
):
    """Upsert the best router response per store as responses land; bad ones go to ``<target>_rejected``."""
    reader = spark.readStream.schema(ROUTER_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    responses = reader.parquet(source)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        quarantined(batch).write.mode("overwrite").parquet(f"{target}_rejected/batch={batch_id}")
        merge_newest(router_candidates(batch), target, ["store_number"], ["good", "requested_at", "request_id"], batch_id + 1)

    query = (
        responses.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    if wait:
        query.awaitTermination()
    return query


def current_router_candidates(spark: SparkSession, target: str) -> DataFrame | None:
    versions = committed_versions(spark, target)
    return spark.read.parquet(snapshot_path(target, versions[-1])) if versions else None
