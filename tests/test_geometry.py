"""Geometry, grid and clipping checks against hand-computed values and brute force."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from siteplan.functions import clipping
from siteplan.functions import geometry as geo
from siteplan.functions import grid
from siteplan.functions.distance import miles
from siteplan.operators import regions


def square(x0, y0, x1, y1):
    return np.array([[x0, y0], [x1, y0], [x1, y1], [x0, y1]], float)


def test_square_with_hole_area():
    polys = [[square(0, 0, 2, 2), square(0.5, 0.5, 1.5, 1.5)]]
    assert math.isclose(clipping.polygons_area(polys), 3.0)


def test_hexagon_inside_big_square_keeps_full_area():
    area, shapes = clipping.clip_polygons_to_hexagon([[square(-5, -5, 5, 5)]], 0.0, 0.0, 0.5)
    assert math.isclose(area, 1.5 * math.sqrt(3) * 0.25, rel_tol=1e-12)
    assert len(shapes) == 1


def test_hexagon_clip_subtracts_hole():
    s = 0.5
    full = 1.5 * math.sqrt(3) * s * s
    hole = square(-0.1, -0.1, 0.1, 0.1)
    area, _ = clipping.clip_polygons_to_hexagon([[square(-5, -5, 5, 5), hole]], 0.0, 0.0, s)
    assert math.isclose(area, full - 0.04, rel_tol=1e-12)


def test_zone_inside_one_cell_has_ratio_one():
    tiny = square(0.05, 0.05, 0.1, 0.12)
    area, _ = clipping.clip_polygons_to_hexagon([[tiny]], 0.0, 0.0, 0.5)
    assert math.isclose(area / clipping.polygons_area([[tiny]]), 1.0)


def test_intersection_area_of_overlapping_squares():
    a = [[square(0, 0, 2, 2)]]
    b = [[square(1, 1, 3, 4)]]
    assert math.isclose(clipping.intersection_area(a, b), 1.0, rel_tol=1e-12)


def test_intersection_area_with_hole_and_concave_shape():
    a = [[square(0, 0, 4, 4), square(1, 1, 2, 2)]]
    l_shape = np.array([[0, 0], [3, 0], [3, 1], [1, 1], [1, 3], [0, 3]], float)
    # A half-size L (area 1.25) lying wholly inside the square and away from its hole.
    inner = l_shape * 0.5 + 2.2
    assert math.isclose(clipping.intersection_area(a, [[inner]]), 1.25, rel_tol=1e-12)
    moved = l_shape + 0.5
    rng = np.random.default_rng(3)
    pts = rng.uniform(0, 4, size=(200000, 2))
    ea, eb = clipping._edges(a), clipping._edges([[moved]])
    inside = clipping._inside(pts[:, 0], pts[:, 1], ea) & clipping._inside(pts[:, 0], pts[:, 1], eb)
    estimate = inside.mean() * 16
    assert abs(clipping.intersection_area(a, [[moved]]) - estimate) < 0.05


def test_wkt_parsing(spark):
    rows = [
        ("POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 2, 1 1))",),
        ("multipolygon (((0 0, 1 0, 1 1, 0 0)), ((5 5, 6 5, 6 6, 5 5)))",),
        ("POLYGON EMPTY",),
        (None,),
    ]
    df = spark.createDataFrame(rows, "w string").select(geo.wkt_to_geometry(F.col("w")).alias("g"))
    got = [r["g"] for r in df.collect()]
    assert len(got[0]) == 1 and len(got[0][0]) == 2 and got[0][0][1][2]["x"] == 2.0
    assert len(got[1]) == 2 and got[1][1][0][0]["x"] == 5.0
    assert got[2] == []
    assert got[3] is None
    area = spark.createDataFrame(rows[:1], "w string").select(geo.geometry_area(geo.wkt_to_geometry(F.col("w")))).first()[0]
    assert math.isclose(area, 15.0)


def test_haversine_one_degree_of_latitude(spark):
    d = spark.range(1).select(miles(F.lit(42.0), F.lit(-71.0), F.lit(43.0), F.lit(-71.0))).first()[0]
    assert abs(d - 69.0976) < 1e-3


def test_point_cell_is_nearest_centre(spark):
    rnd = random.Random(7)
    pts = [(rnd.uniform(-71.5, -70.5), rnd.uniform(42.0, 42.7)) for _ in range(3000)]
    lon0, lat0 = -71.0, 42.35
    df = spark.createDataFrame(pts, "lon double, lat double")
    x, y = grid.project(F.col("lon"), F.col("lat"), F.lit(lon0), F.lit(lat0))
    q, r = grid.axial(x, y)
    rows = df.select(x.alias("x"), y.alias("y"), q.alias("q"), r.alias("r")).collect()
    s = grid.HEX_SIDE_KM
    for row in rows:
        best = None
        q0 = round((math.sqrt(3) / 3 * row.x - row.y / 3) / s)
        r0 = round(2 / 3 * row.y / s)
        for dq in range(-2, 3):
            for dr in range(-2, 3):
                cq, cr = q0 + dq, r0 + dr
                cx, cy = s * math.sqrt(3) * (cq + cr / 2), 1.5 * s * cr
                d = (cx - row.x) ** 2 + (cy - row.y) ** 2
                if best is None or d < best[0]:
                    best = (d, cq, cr)
        assert (row.q, row.r) == (best[1], best[2])


def test_cell_centre_maps_back_to_its_cell(spark):
    df = spark.createDataFrame([(q, r) for q in range(-30, 30, 3) for r in range(-30, 30, 3)], "q long, r long")
    cid = grid.cell_id(F.col("q"), F.col("r"))
    lon, lat = grid.cell_center(cid, F.lit(-71.0), F.lit(42.35))
    back = grid.point_cell(lon, lat, F.lit(-71.0), F.lit(42.35))
    assert df.filter(back != cid).count() == 0


def test_cover_matches_point_in_polygon_brute_force(spark):
    wkt = (
        "POLYGON ((-71.2 42.2, -70.9 42.25, -70.95 42.5, -71.1 42.45, -71.2 42.2), "
        "(-71.05 42.3, -71.0 42.3, -71.0 42.35, -71.05 42.35, -71.05 42.3))"
    )
    polys = spark.createDataFrame([("s", wkt)], "k string, w string").select(
        "k", geo.wkt_to_geometry(F.col("w")).alias("geometry")
    ).withColumn("lon0", F.lit(-71.05)).withColumn("lat0", F.lit(42.35))
    cover = {r.cell_id for r in regions.cover_cells(polys, ["k"]).collect()}
    cand = spark.range(-40, 41).select(F.col("id").alias("q")).crossJoin(spark.range(-40, 41).select(F.col("id").alias("r")))
    cid = grid.cell_id(F.col("q"), F.col("r"))
    lon, lat = grid.cell_center(cid, F.lit(-71.05), F.lit(42.35))
    g = polys.select("geometry").first()["geometry"]
    gdf = cand.select(cid.alias("cell_id"), lon.alias("x"), lat.alias("y"))
    gdf = gdf.join(polys.select("geometry"), how="cross").filter(geo.point_in_geometry(F.col("geometry"), F.col("x"), F.col("y")))
    brute = {r.cell_id for r in gdf.select("cell_id").collect()}
    assert g is not None and cover == brute and len(cover) > 100


def test_clipped_cells_sum_to_polygon_area(spark):
    wkt = "POLYGON ((-71.2 42.2, -70.9 42.25, -70.95 42.5, -71.1 42.45, -71.2 42.2), (-71.05 42.3, -71.0 42.3, -71.0 42.35, -71.05 42.35, -71.05 42.3))"
    polys = spark.createDataFrame([("s", wkt)], "k string, w string").select(
        "k", geo.wkt_to_geometry(F.col("w")).alias("geometry")
    ).withColumn("lon0", F.lit(-71.05)).withColumn("lat0", F.lit(42.35))
    pieces = regions.polygon_cells(polys, ["k"], with_shape=True)
    total = pieces.agg(F.sum("area_sqkm")).first()[0]
    whole = polys.select(regions.geometry_area_sqkm(F.col("geometry"), F.col("lon0"), F.col("lat0"))).first()[0]
    assert math.isclose(total, whole, rel_tol=1e-9)
    shape_area = pieces.select(
        (F.abs(regions.geometry_area_sqkm(F.col("geometry"), F.lit(-71.05), F.lit(42.35)) - F.col("area_sqkm"))).alias("d")
    ).agg(F.max("d")).first()[0]
    assert shape_area < 1e-6


def test_many_hexagons_are_clipped_as_one_by_one():
    rng = np.random.default_rng(3)
    angles = np.sort(rng.random(400)) * 2 * np.pi
    outline = (6 + rng.random(400) * 3)[:, None] * np.column_stack([np.cos(angles), np.sin(angles)])
    shapes = [[outline, square(-2, -2, 1.3, 2)], [square(-1, -1, 0, 0)]]
    s = 0.6
    centres = np.array([(s * math.sqrt(3) * (q + r / 2), 1.5 * s * r) for q in range(-12, 13) for r in range(-12, 13)])
    got = {i: area for i, area, _ in clipping.clip_polygons_to_hexagons(shapes, centres, s)}
    for i, centre in enumerate(centres):
        area, _ = clipping.clip_polygons_to_hexagon(shapes, *centre, s)
        assert math.isclose(got.get(i, 0.0), area, abs_tol=1e-12)
    assert math.isclose(sum(got.values()), clipping.polygons_area(shapes), rel_tol=1e-12)


def test_points_meet_only_the_edges_near_their_tile(spark):
    rng = np.random.default_rng(4)
    rings = {"a": [square(0.01, 0.01, 0.9, 0.8), square(0.2, 0.2, 0.6, 0.61)], "b": [square(0.3, 0.3, 0.5, 0.5)], "c": [square(0.9, 0.01, 1.2, 0.8)]}
    wkt = lambda polygon: "POLYGON (" + ", ".join("(" + ", ".join(f"{x} {y}" for x, y in [*ring, ring[0]]) + ")" for ring in polygon) + ")"
    polys = spark.createDataFrame([(k, wkt(v)) for k, v in rings.items()], "k string, w string").select("k", geo.wkt_to_geometry(F.col("w")).alias("geometry"))
    points = [(i, float(x), float(y)) for i, (x, y) in enumerate(rng.random((800, 2)) * 1.3)]
    got = {(r.i, r.k) for r in regions.locate_points(spark.createDataFrame(points, "i int, longitude double, latitude double"), polys, ["k"]).collect()}
    within = lambda ring, x, y: ring[:, 0].min() <= x < ring[:, 0].max() and ring[:, 1].min() <= y < ring[:, 1].max()
    expected = set()
    for i, x, y in points:
        hits = [k for k, (outer, *holes) in rings.items() if within(outer, x, y) and not any(within(h, x, y) for h in holes)]
        expected |= {(i, k) for k in hits or [None]}
    assert got == expected
