"""Streaming jobs: stop/restart safety and equality with the batch jobs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from siteplan.plans import queries as q
from siteplan.sources.tables import read_table
from siteplan.streaming.jobs import current_router_candidates, stream_clean_pois, stream_router_areas
from siteplan.sources import router
from siteplan.operators import regions

from .compare import diff

CLEAN_COLS = ["poi_id", "name", "poi_category", "poi_subcategory", "latitude", "longitude", "address", "osm_id", "osm_type"]


def test_poi_stream_survives_restarts(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    landing = str(tmp_path / "landing")
    nodes = read_table(spark, folder, "map_nodes")
    # Land the table as several files, then stream it one file per batch with restarts in between.
    nodes.repartition(5).write.parquet(landing)
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    query = stream_clean_pois(spark, landing, sink, ck, files_per_batch=1, wait=False)
    query.processAllAvailable()
    query.stop()
    stream_clean_pois(spark, landing, sink, ck, files_per_batch=2)
    stream_clean_pois(spark, landing, sink, ck, files_per_batch=2)
    got = spark.read.parquet(sink).select(*CLEAN_COLS).collect()
    batch = q.poi_cleaning(spark, folder).select(*CLEAN_COLS).collect()
    missing, extra = diff(got, batch)
    assert not missing and not extra


def test_router_stream_matches_batch_ingest(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.1")
    landing = str(tmp_path / "landing")
    responses = read_table(spark, folder, "router_responses")
    # Land newest responses first so older (late) ones arrive afterwards.
    responses.orderBy(F.col("requested_at").desc()).repartition(4, "request_id").write.parquet(landing)
    target, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    stream_router_areas(spark, landing, target, ck, files_per_batch=1)
    stream_router_areas(spark, landing, target, ck, files_per_batch=1)
    grids = regions.state_grids(read_table(spark, folder, "state_bounds"))
    streamed = router.latest_areas(current_router_candidates(spark, target), grids).select(
        "store_number", "request_id", "status", "area_sqkm"
    ).collect()
    batch = router.router_area_ingest(responses, grids).select("store_number", "request_id", "status", "area_sqkm").collect()
    missing, extra = diff(streamed, batch)
    assert not missing and not extra
