"""Merged outlines, the learned sales model and spaced plans, against plain computations on made-up rows."""

from __future__ import annotations

import json
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from siteplan.config import HEX_SIDE_KM
from siteplan.functions import geometry as geo
from siteplan.functions import grid
from siteplan.operators import outlines, regions, scoring

LON0, LAT0 = -71.5, 42.2


def inside(polygons, x, y):
    crossings = 0
    for ring in (ring for polygon in polygons for ring in polygon):
        for (ax, ay), (bx, by) in zip(ring, ring[1:]):
            crossings += (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax
    return crossings % 2 == 1


def test_trade_area_outlines(spark):
    rng = random.Random(2)
    ring = [(1, 0), (0, 1), (-1, 1), (-1, 0), (0, -1), (1, -1)]
    areas = {
        "one": [(0, 0)],
        "hole": ring,
        "island in the hole": [(0, 0), *((q * 2 + dq, r * 2 + dr) for q, r in ring for dq, dr in [(0, 0), *ring] if max(abs(q * 2 + dq), abs(r * 2 + dr), abs(q * 2 + dq + r * 2 + dr)) > 1)],
        "two groups": [(0, 0), (1, 0), (9, 9)],
        "random": [(q, r) for q in range(-9, 9) for r in range(-9, 9) if rng.random() < 0.6],
    }
    rows = [(name, q, r) for name, cells in areas.items() for q, r in sorted(set(cells))]
    cells = spark.createDataFrame(rows, "name string, q long, r long").select(
        "name", grid.cell_id(F.col("q"), F.col("r")).alias("cell_id"), F.lit(LON0).alias("lon0"), F.lit(LAT0).alias("lat0")
    )
    area = regions.geometry_area_sqkm(F.col("geometry"), F.lit(LON0), F.lit(LAT0)).alias("area")
    feature = geo.geojson_feature(F.col("geometry"), "name").alias("feature")
    got = {r.name: r for r in outlines.merged_cells(cells.repartition(3), ["name"]).select("name", area, feature).collect()}
    square = spark.range(-11, 11).selectExpr("id as q").crossJoin(spark.range(-11, 11).selectExpr("id as r"))
    lon, lat = grid.cell_center(grid.cell_id(F.col("q"), F.col("r")), F.lit(LON0), F.lit(LAT0))
    centres = square.select("q", "r", lon.alias("lon"), lat.alias("lat")).collect()
    assert set(got) == set(areas)
    for name, cells in areas.items():
        shape = json.loads(got[name].feature)
        assert shape["properties"] == {"name": name}
        polygons = shape["geometry"]["coordinates"]
        polygons = [polygons] if shape["geometry"]["type"] == "Polygon" else polygons
        assert all(ring[0] == ring[-1] for polygon in polygons for ring in polygon)
        assert math.isclose(got[name].area, len(set(cells)) * 1.5 * math.sqrt(3) * HEX_SIDE_KM**2, rel_tol=1e-9)
        assert {(c.q, c.r) for c in centres if inside(polygons, c.lon, c.lat)} == set(cells)
    count = lambda name: [len(p) for p in json.loads(got[name].feature)["geometry"]["coordinates"]]
    assert count("hole") == [7 + 6 * 2, 7] and len(count("two groups")) == 2  # a ring's corners for a single polygon
    assert sorted(count("island in the hole")) == [1, 2]


def test_zones_become_one_area(spark):
    box = lambda x, y, size=1: [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]
    lake = box(0.25, 0.25, 0.5)
    zones = [
        ("a", [[box(0, 0), lake[::-1]]]), ("a", [[box(1, 0)[::-1]]]), ("a", [[box(0, 1)]]), ("a", [[box(5, 5)]]), ("a", []), ("a", None),
        ("filled", [[box(0, 0), lake]]), ("filled", [[lake[::-1]]]),
        ("corner", [[box(0, 0)], [box(1, 1)]]),
    ]
    shape = [(name, g and [[[{"x": float(x), "y": float(y)} for x, y in ring] for ring in polygon] for polygon in g]) for name, g in zones]
    table = spark.createDataFrame(shape, "name string, geometry array<array<array<struct<x:double,y:double>>>>")
    got = {r.name: r for r in outlines.merged_polygons(table.repartition(4), ["name"]).select("name", "geometry", geo.geometry_area(F.col("geometry")).alias("area")).collect()}
    assert {name: round(r.area, 9) for name, r in got.items()} == {"a": 3.75, "filled": 1.0, "corner": 2.0}
    assert sorted(len(p) for p in got["a"].geometry) == [1, 2] and [len(p) for p in got["filled"].geometry] == [1]
    assert len(got["corner"].geometry) == 2


FEATURES = [
    "male_18_to_24", "female_18_to_24", "income_100k_125k", "income_125k_150k", "income_150k_200k", "income_200k_plus", "bachelors_degree",
    "masters_degree", "total_poi_count", "distance_to_valuemart_miles", "distance_to_quickshop_market_miles", "total_population",
]


def seven(row):
    far = lambda x: 0.0 if x == 999999.0 else x
    return [row[0] + row[1], sum(row[2:6]), row[6] + row[7], row[8], far(row[9]), far(row[10]), row[11]]


def plain_ridge(rows, sales, row):
    x, y = np.array([seven(r) for r in rows]), np.array(sales, float)
    used = [i for i in range(7) if len(set(x[:, i])) > 1]
    mean, std = x[:, used].mean(axis=0), x[:, used].std(axis=0)
    z = (x[:, used] - mean) / std
    weights = np.linalg.solve(z.T @ z + np.eye(len(used)), z.T @ (y - y.mean()))
    return y.mean() + (np.array(seven(row))[used] - mean) / std @ weights


def haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 3959 * math.asin(math.sqrt(h))


def test_plans_for_many_spacings_match_one_scan_each(spark):
    rng = random.Random(8)
    place = lambda: (42 + rng.random() * 0.4, -71 + rng.random() * 0.4)
    sites = [(f"s{i:03}", *place(), rng.randrange(40)) for i in range(150)] + [("nowhere", None, None, 99)]
    stores = [place() for _ in range(4)] + [(None, 1.0), (95.0, 0.0)]
    spacings = [(e, n) for e in (0.0, 1.0, 4.5) for n in (0.0, 2.0, 7.5)]
    got = scoring.select_for_spacings(
        spark.createDataFrame(sites, "store_number string, latitude double, longitude double, sales long").repartition(5),
        spark.createDataFrame(stores, "latitude double, longitude double"), "latitude", "longitude",
        [F.desc("sales"), F.asc("store_number")], spacings, 6,
    ).collect()
    expected = set()
    for existing, new in spacings:
        chosen = []
        for s in sorted(sites[:-1], key=lambda s: (-s[3], s[0])):
            free = all(haversine(s[1:3], t) >= existing for t in stores[:4]) and all(haversine(s[1:3], c[1:3]) >= new for c in chosen)
            if free and len(chosen) < 6:
                chosen.append(s)
                expected.add((existing, new, len(chosen), s[0]))
    assert {(r.min_existing_miles, r.min_new_miles, r.site_count, r.store_number) for r in got} == expected


@pytest.mark.parametrize("body, good", [("{}", True), ("{} x", False), ("{}{}", False), ("{},{}", False), (" {}\n", True)])
def test_router_bodies_must_be_json_as_a_whole(spark, body, good):
    from siteplan.sources import router

    area = '{"type":"FeatureCollection","features":[{"geometry":{"type":"Polygon","coordinates":[[[0,0],[1,0],[1,1],[0,0]]]}}]}'
    rows = [(200, body.replace("{}", area, 1)), (200, area.replace('"', "'"))]
    got = router.parse_responses(spark.createDataFrame(rows, "status_code int, body string")).collect()
    assert [r.good for r in got] == [good, False]
