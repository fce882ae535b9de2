"""The main pipeline's steps on a few rows whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from siteplan.config import BRANDS, COUNT_MEASURES, RATE_MEASURES, SeedDefaults
from siteplan.functions import grid
from siteplan.operators import features, regions, roads, sites, trade_areas
from siteplan.sources.tables import cut

AT = dt.datetime(2024, 1, 1)
LON0, LAT0 = -71.0, 42.0


def demographics(spark, rows):
    """Zones with total_population, bachelors_degree and median_household_income; other measures are 0."""
    table = spark.createDataFrame(rows, "geoid string, total_population long, bachelors_degree long, median_household_income long")
    rest = [m for m in (*COUNT_MEASURES, *RATE_MEASURES) if m not in table.columns]
    return table.select("*", *(F.lit(0).cast("long").alias(m) for m in rest))


@pytest.fixture(scope="module")
def cells(spark):
    """Features of three cells: the first shares zone a with the second, and zone b lies in the first alone."""
    cover = spark.createDataFrame([("01", c, LAT0, LON0 + c / 100) for c in (1, 2, 3)], "state_fips string, cell_id long, center_latitude double, center_longitude double")
    placed = "state_fips string, cell_id long, "
    pois = spark.createDataFrame(
        [("01", 1, "shop"), ("01", 1, "shop"), ("01", 1, "office"), ("01", 2, "amenity"), ("01", 9, "shop"), (None, None, "shop")], placed + "poi_category string"
    )
    rivals = spark.createDataFrame([("01", 1, BRANDS[0]), ("01", 1, BRANDS[0].upper()), ("01", 3, None), ("01", 9, "x")], placed + "store_type string")
    overlay = spark.createDataFrame(
        [("01", 1, "a", 0.25), ("01", 2, "a", 0.75), ("01", 1, "b", 1.0), ("01", 2, "unknown", 0.9)], placed + "geoid string, intersection_ratio double"
    )
    people = demographics(spark, [("a", 10, 3, 50_000), ("b", 100, None, None)])
    counts = features.cell_poi_counts(cover, pois)
    distance = cover.select("state_fips", "cell_id", (F.col("cell_id") * 1.5).alias("distance_to_nearest_store_miles"))
    clip = cover.select("state_fips", "cell_id", F.lit(8).alias("resolution"), F.lit("shape").alias("geometry"))
    built = features.assemble_cell_features(
        cover, clip, counts, features.apportion_counts(overlay, people), features.dominant_zone_values(overlay, people),
        features.cell_competitor_counts(cover, rivals), distance,
        cover.select("state_fips", "cell_id", F.lit(999999.0).alias("distance_to_valuemart_miles")), features.cell_urbanicity(counts), AT,
    )
    return built.cache()


def test_cell_features(cells):
    got = {r.cell_id: r for r in cells.collect()}
    assert set(got) == {1, 2, 3}
    columns = ("total_poi_count", "poi_count_shop", "total_competitor_count", "competitor_count_ValueMart", "total_population", "bachelors_degree", "median_household_income")
    assert [got[1][c] for c in columns] == [3, 2, 2, 1, 102, 0, None]  # 10 / 4 + 100, cut to a whole number; b is the larger share
    assert [got[2][c] for c in columns] == [1, 0, 0, 0, 7, 2, 50_000]
    assert [got[3][c] for c in columns] == [0, 0, 1, 0, 0, 0, None]
    assert [round(got[c].urbanicity_score, 6) for c in (1, 2, 3)] == [0.4, round(0.4 / 3, 6), 0.0]


def test_trade_area_rollup(spark, cells):
    rows = [("s", "01", 1, "ok"), ("s", "01", 2, "ok"), ("s", "01", 77, "ok"), ("gone", "01", 88, "ok"), ("lost", "01", None, "unroutable")]
    routed = spark.createDataFrame(rows, "store_number string, state_fips string, cell_id long, status string").selectExpr(
        "*", "5 as drive_time_minutes", "2.211D as area_sqkm", "'urban' as urbanicity_category"
    )
    stores = spark.createDataFrame(
        [("s", 42.0, -71.0, "Own", "Here", "XX"), ("s", 42.0, -71.0, "Own", "Here", "XX")],
        "store_number string, latitude double, longitude double, store_type string, city string, state string",
    )
    (row,) = trade_areas.trade_area_rollup(routed, cells, stores, AT).collect()
    assert (row.store_number, row.city, row.cell_count, row.total_population, row.total_poi_count) == ("s", "Here", 2, 109, 4)
    assert (row.median_household_income, row.distance_to_nearest_store_miles, row.total_competitor_count) == (50_000, 1.5, 2)
    assert row.urbanicity_score == pytest.approx((0.4 + 0.4 / 3) / 2) and row.population_density == pytest.approx(109 / 2.211)


def test_trade_area_follows_the_road_as_far_as_time_allows(spark):
    ends = [(1, 42.001, -71.003), (2, 42.013, -70.96), (3, 42.05, -70.9)]
    nodes = spark.createDataFrame([(*end, 1, AT) for end in ends], "osm_id long, latitude double, longitude double, version int, edited_at timestamp")
    edges = spark.createDataFrame([(1, 2, 200), (2, 3, 400), (3, 2, 400)], "src long, dst long, seconds long")
    site = "store_number string, state_fips string, latitude double, longitude double, lon0 double, lat0 double"
    stores = spark.createDataFrame([("s", "01", 42.0, -71.003, LON0, LAT0), ("abroad", None, 42.0, -71.003, None, None)], site).selectExpr(
        "*", "'rural' as urbanicity_category", "0.0D as urbanicity_score", "5 as drive_time_minutes"
    )
    got = roads.trade_areas(stores, edges, nodes).collect()
    (abroad,) = [r for r in got if r.store_number == "abroad"]
    assert (abroad.status, abroad.cell_id, abroad.area_sqkm) == ("unroutable", None, 0.0)
    # Points on the way, close together: all of the first road and a quarter of the second.
    x, y = zip(*(grid.project(F.lit(lon), F.lit(lat), F.lit(LON0), F.lit(LAT0)) for _, lat, lon in ends))
    t = F.col("id") / 20000
    on = lambda v: F.when(t <= 1, v[0] + t * (v[1] - v[0])).otherwise(v[1] + (t - 1) * (v[2] - v[1]))
    walked = spark.range(25001).select(grid.cell_id(*grid.axial(on(x), on(y))).alias("cell_id")).distinct()
    own = {r.cell_id for r in got if r.store_number == "s"}
    assert own == {r.cell_id for r in walked.collect()} and len(own) > 5
    assert all(r.area_sqkm == pytest.approx(len(own) * 0.737) for r in got if r.store_number == "s")


def test_trade_areas_store_no_nodes_on_the_way(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(roads, "cut", lambda df: kept.append(cut(df)) or kept[-1])
    street = [(n, 42.0, -71.0 + n * 1e-5, 1, AT) for n in range(200)]  # 165 m with a junction at every step
    nodes = spark.createDataFrame(street, "osm_id long, latitude double, longitude double, version int, edited_at timestamp")
    edges = spark.createDataFrame([e for n in range(199) for e in ((n, n + 1, 1), (n + 1, n, 1))], "src long, dst long, seconds long")
    stores = spark.range(20).selectExpr("string(id) as store_number", "42.0D as latitude", "-71.0D as longitude", f"{LON0}D as lon0", f"{LAT0}D as lat0")
    cells = roads.drive_time_cells(stores, edges, nodes, (1, 5))
    reached = {(r.drive_time_minutes, r.store_number): r["count"] for r in cells.groupBy("drive_time_minutes", "store_number").count().collect()}
    assert len(reached) == 40 and set(reached.values()) <= {1, 2}
    assert max(table.count() for table in kept) <= edges.count()


def test_zones_are_shared_out_among_cells(spark):
    box = lambda x, y: f"POLYGON (({x} {y}, {x + 0.05} {y}, {x + 0.05} {y + 0.03}, {x} {y + 0.03}, {x} {y}))"
    states = spark.createDataFrame([("01", "POLYGON ((-71.2 41.9, -70.8 41.9, -70.8 42.1, -71.2 42.1, -71.2 41.9))")], "state_fips string, geometry_wkt string")
    later = dt.datetime(2024, 2, 1)
    zones = spark.createDataFrame(
        [("a", "01", box(-71, 42), later), ("a", "01", box(-71.1, 41.95), AT), ("b", "01", box(-70.95, 42), AT), ("c", "01", None, AT), ("d", "09", box(0, 0), AT)],
        "geoid string, state_fips string, geometry_wkt string, ingested_at timestamp",
    )
    got = regions.zone_cell_overlay(zones, regions.state_grids(states)).collect()
    for zone, low, high in (("a", -71, -70.95), ("b", -70.95, -70.9)):
        own = {r.cell_id: r.intersection_ratio for r in got if r.geoid == zone}
        assert sum(own.values()) == pytest.approx(1, abs=1e-9)
        # Share of points thrown at the zone, in steps of equal area near enough.
        steps = spark.range(160_000).selectExpr("id % 400 as i", "id div 400 as j")
        lon, lat = F.lit(low) + (F.col("i") + 0.5) * (high - low) / 400, F.lit(42.0) + (F.col("j") + 0.5) * 0.03 / 400
        thrown = steps.select(grid.point_cell(lon, lat, F.lit(LON0), F.lit(42.0)).alias("cell_id")).groupBy("cell_id").count().collect()
        assert all(own[r.cell_id] == pytest.approx(r["count"] / 160_000, abs=2e-3) for r in thrown)
    assert {r.geoid for r in got} == {"a", "b"}


def test_seed_records(spark):
    busy = spark.createDataFrame(
        [("01", 7, 5, 0.5, 0.5), ("01", 3, 9, 0.5, 1.5), ("01", 2, 5, 9.0, 9.0)],
        "state_fips string, cell_id long, total_poi_count long, center_latitude double, center_longitude double",
    )
    zones = spark.createDataFrame(
        [("a", "Little Town, Some County", "01", "003", "POLYGON ((0 0, 1 0, 1 1, 0 1, 0 0))", AT), ("b", "Block Group 2", "01", "005", "POLYGON ((1 0, 2 0, 2 1, 1 1, 1 0))", AT)],
        "geoid string, name string, state_fips string, county_fips string, geometry_wkt string, ingested_at timestamp",
    )
    got = sites.format_seed_sites(busy, zones, SeedDefaults(default_city="Elsewhere")).orderBy("store_number").collect()
    assert [(r.store_number, r.longitude, r.city) for r in got] == [("20001", 1.5, "Elsewhere"), ("20002", 9.0, "Elsewhere"), ("20003", 0.5, "Little Town")]
    assert len(got[0]) == 15 and len({r.phone_number for r in got}) == 3
