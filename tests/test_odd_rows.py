"""Rows at the edges of what landed tables may hold: each has a defined result and stops no job.

All rows here are made up for the tests, some of them malformed on purpose.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from siteplan.functions import clipping, geometry
from siteplan.operators import analysis, proximity, regions, trade_areas
from siteplan.sources import census, router
from siteplan.sources import map as mapsrc


def haversine(a, b):
    (la, lo), (lb, lp) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 3958.8 * math.asin(min(1, math.sqrt(h)))


def test_distances_across_the_date_line_match_brute_force(spark):
    rng = random.Random(1)
    place = lambda: (rng.uniform(-60, 60), rng.choice([-1, 1]) * rng.uniform(179.2, 180))
    probes, targets = [(i, *place()) for i in range(40)] + [(90, 10.0, 180.0), (91, 10.0, -180.0)], [(i, *place()) for i in range(60)]
    targets.append((99, 10.0, -179.999))
    p = spark.createDataFrame(probes, "id int, latitude double, longitude double")
    t = spark.createDataFrame(targets, "tid int, t_latitude double, t_longitude double")
    nearest = {r.id: r.tid for r in proximity.nearest(p, t, ["id"], target_id="tid").collect()}
    assert nearest == {i: min(targets, key=lambda x: haversine(p[0:2], x[1:]))[0] for i, *p in probes}
    within = {(r.id, r.tid) for r in proximity.within_radius(p, t, 300.0).select("id", "tid").collect()}
    assert within == {(i, x[0]) for i, *p in probes for x in targets if haversine(p, x[1:]) <= 300.0}
    left = {r.id for r in proximity.exclude_near(p, t, ["id"], 300.0, "latitude", "longitude").collect()}
    assert left == {i for i, *_ in probes} - {i for i, _ in within}


@pytest.mark.parametrize("shift", [0.0, 5000.0])
def test_overlap_of_polygons_with_shared_borders(shift):
    square = lambda x0, y0, x1, y1: np.array([(x0, y0), (x1, y0), (x1, y1), (x0, y1)], float) + shift
    outer, ring = square(0, 0, 4, 4), [square(0, 0, 4, 4), square(1, 1, 3, 3)]
    cases = [
        ([[outer]], [[outer]], 16),
        ([[outer]], [[outer[::-1]]], 16),
        ([[outer]], [[square(0, 0, 2, 4)]], 8),  # nested, three shared edges
        ([[outer]], [[square(1, 0, 3, 2)]], 4),  # nested, part of an edge
        ([[outer]], [[square(4, 0, 8, 4)]], 0),  # neighbours
        ([[outer]], [[square(4, 1, 8, 3)]], 0),
        ([ring], [[square(1, 1, 3, 3)]], 0),  # fills the hole
        ([ring], [ring], 12),
        ([ring], [[outer]], 12),
        ([[outer]], [[square(2, 2, 6, 6)]], 4),
    ]
    for a, b, area in cases:
        assert clipping.intersection_area(a, b) == pytest.approx(area, abs=1e-7)
        assert clipping.intersection_area(b, a) == pytest.approx(area, abs=1e-7)


def test_trade_area_outside_every_state_keeps_its_row(spark, small):
    wkt = "POLYGON ((170 10, 170.1 10, 170.1 10.1, 170 10.1, 170 10))"
    grids = regions.state_grids(spark.read.parquet(f"{small}/state_bounds.parquet"))
    areas = spark.range(1).select(
        F.lit("s1").alias("store_number"), F.lit("ok").alias("status"), F.lit(None).cast("string").alias("area_state_fips"),
        geometry.wkt_to_geometry(F.lit(wkt)).alias("geometry"),
    )
    zone = spark.createDataFrame([("z", wkt, 1000, 400), ("y", "POLYGON EMPTY", 5, 5)], "geoid string, geometry_wkt string, total_population long, total_households long")
    (row,) = trade_areas.area_demographics(areas, zone, grids).collect()
    assert (row.zone_count, round(row.total_population, 6), round(row.total_households, 6)) == (1, 1000, 400)
    (none,) = trade_areas.area_demographics(areas, zone.limit(0), grids).collect()
    assert (none.zone_count, none.total_population) == (0, 0.0)


def test_census_bodies_are_read_strictly(spark):
    good = '[["NAME","block group","X"],["a","1",null],["b","2","3"]]'
    bad = [
        '[["NAME","X"],["a",1]]', '[["NAME","X"],["a",{"b":"c"}]]', "[['NAME','X'],['a','b']]", good + " tail", '[["X","X"],["a","b"]]',
        '[["X",null],["a","b"]]', '[["block group","block_group"],["a","b"]]', '[["NAME","X"]]', '[["NAME","X"],["a"]]', "", None, "error", "[]", "{}",
    ]
    rows = [(i, "25", "001", 2023, dt.datetime(2024, 1, 1), b) for i, b in enumerate([good, *bad])]
    table = spark.createDataFrame(rows, "response_id long, state_fips string, county_fips string, survey_year int, fetched_at timestamp, body string")
    got = sorted((r.response_id, r.row_index, r.fields) for r in census.census_response_rows(table).collect())
    assert got == [(0, 1, {"NAME": "a", "block_group": "1", "X": None}), (0, 2, {"NAME": "b", "block_group": "2", "X": "3"})]
    assert {r.response_id for r in census.rejected_responses(table).collect()} == set(range(1, len(rows)))


def test_router_areas_without_vertices_are_unroutable(spark, small):
    body = lambda kind, c: json.dumps({"type": "FeatureCollection", "features": [{"type": "Feature", "geometry": {"type": kind, "coordinates": c}}]})
    box = [[[-71.0, 42.0], [-70.9, 42.0], [-70.9, 42.1], [-71.0, 42.0]]]
    bodies = [body("Polygon", []), body("Polygon", [[]]), body("MultiPolygon", [[]]), body("MultiPolygon", []), body("Polygon", box), body("LineString", box[0])]
    rows = [(i, f"s{i}", 5, dt.datetime(2024, 1, 1), 200, b) for i, b in enumerate(bodies)]
    table = spark.createDataFrame(rows, "request_id long, store_number string, drive_time_minutes int, requested_at timestamp, status_code int, body string")
    grids = regions.state_grids(spark.read.parquet(f"{small}/state_bounds.parquet"))
    got = {r.store_number: r.status for r in router.router_area_ingest(table, grids).collect()}
    assert got == {f"s{i}": "ok" if i == 4 else "unroutable" for i in range(6)}
    assert router.quarantined(table).count() == 5


def test_empty_zone_has_no_centre(spark):
    x, y = geometry.first_ring_mean(geometry.wkt_to_geometry(F.col("w")))
    rows = spark.createDataFrame([("POLYGON EMPTY",), (None,), ("POLYGON ((0 0, 2 0, 2 2, 0 2, 0 0))",)], "w string").select(x, y).collect()
    assert [tuple(r) for r in rows] == [(None, None), (None, None), (1.0, 1.0)]


def test_ledger_lists_the_files_of_a_table_folder(spark, tmp_path):
    spark.range(10).repartition(3).write.parquet(f"{tmp_path}/map_nodes.parquet")
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    log = lambda: mapsrc.file_ledger(spark, str(tmp_path), f"{tmp_path}/ledger", "r", start, start + dt.timedelta(seconds=5), "map_nodes*.parquet").collect()
    assert [(r.download_status, r.duration_seconds) for r in log()] == [("completed", 5.0)] * 3
    assert [(r.download_status, r.duration_seconds) for r in log()] == [("existing", 0.0)] * 3


def test_sales_driver_families(spark):
    names = [*analysis.CORE_FEATURES, *(f"poi_count_{c}" for c in analysis.POI_CATEGORIES), *analysis.ALL_MEASURES]
    columns = {n: F.lit(1.0) for n in names} | {"total_population": F.col("id") * -2.0, "cell_count": F.when(F.col("id") < 1, 5)}
    got = analysis.sales_driver_families(spark.range(5).select(F.col("id").alias("annual_sales"), *(c.alias(n) for n, c in columns.items()))).collect()
    rows = {(r.family, r.feature): (r.store_count, r.correlation_with_sales) for r in got}
    assert len(got) == len(rows) == 62
    assert rows["core", "total_population"] == rows["demographic", "total_population"] == (5, pytest.approx(-1.0))
    assert rows["core", "cell_count"] == (1, None) and rows["core", "area_sqkm"] == (5, None)


def test_quantile_of_tied_values(spark):
    from siteplan.operators.ranking import exact_quantile

    rng = random.Random(2)
    values = [0.0] * 950 + [rng.random() for _ in range(50)] + [None]
    table = spark.createDataFrame([(v,) for v in values], "v double")
    known = sorted(v for v in values if v is not None)
    for p in (0.0, 0.5, 0.75, 0.95, 0.951, 0.99, 1.0):
        assert exact_quantile(table, "v", p) == known[max(1, math.ceil(round(p * len(known), 6))) - 1]
