"""Reports, lookups and stored layers on small made-up rows, with figures worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
from statistics import correlation, stdev

import pytest

from siteplan.config import ALL_MEASURES, POI_CATEGORIES, DriveTimes
from siteplan.operators import analysis, features, pois, ranking, regions, scoring, sites
from siteplan.sources import census, tables

AT = dt.datetime(2024, 1, 1)
FRAME = "store_number string, urbanicity_category string, annual_sales long, total_population double, total_households double, total_poi_count long, competitors_within long"


@pytest.fixture(scope="module")
def frame(spark):
    rows = [
        ("1", "urban", 100, 10.0, 4.0, 5, 0), ("2", "urban", 301, 20.0, 4.0, 8, 2),
        ("3", "rural", 200, None, 4.0, 6, 1), ("4", "suburban", 400, 40.0, None, None, 3),
    ]
    return spark.createDataFrame(rows, FRAME)


def only(df):
    (row,) = df.collect()
    return tuple(row)


def test_store_columns_are_described(frame):
    got = {r.feature: tuple(r)[1:] for r in analysis.describe_features(frame).collect()}
    assert got["annual_sales"] == (4, 250.25, pytest.approx(stdev([100, 301, 200, 400])), 100.0, 100.0, 200.0, 301.0, 400.0)
    assert got["total_population"] == (3, pytest.approx(70 / 3), pytest.approx(stdev([10, 20, 40])), 10.0, 10.0, 20.0, 40.0, 40.0)
    assert got["total_households"] == (3, 4.0, 0.0, 4.0, 4.0, 4.0, 4.0, 4.0)
    none = {r.feature: tuple(r)[1:] for r in analysis.describe_features(frame.limit(0)).collect()}
    assert none == {c: (0,) + (None,) * 7 for c in analysis.DRIVER_COLUMNS}


def test_correlations(frame):
    got = {(r.feature_a, r.feature_b): r.correlation for r in analysis.correlation_matrix(frame).collect()}
    assert len(got) == 25
    assert got["annual_sales", "annual_sales"] == 1.0
    assert got["annual_sales", "competitors_within"] == got["competitors_within", "annual_sales"] == pytest.approx(correlation([100, 301, 200, 400], [0, 2, 1, 3]))
    assert got["annual_sales", "total_poi_count"] == pytest.approx(correlation([100, 301, 200], [5, 8, 6]))  # of the first three stores
    assert got["total_households", "total_households"] is None
    found = analysis.sales_correlations(frame)
    assert {r.feature: r.correlation_with_sales for r in found.collect()} == {b: pytest.approx(v) if v else v for (a, b), v in got.items() if a == "annual_sales" != b}
    top = [(r["list"], r["rank"], r.feature) for r in analysis.top_drivers(found, 1).collect()]
    assert top == [("top", 1, "competitors_within"), ("bottom", 1, "total_population")]


def test_sales_by_class_and_network_figures(spark, frame):
    got = [tuple(r) for r in analysis.sales_by_urbanicity(frame).collect()]
    assert got == [
        ("suburban", 1, 400.0, 400, 400, 40.0, None, 3.0),
        ("urban", 2, 201.0, 100, 301, 15.0, 7.0, 1.0),
        ("rural", 1, 200.0, 200, 200, None, 6.0, 1.0),
    ]
    places = [("1", 30.0, -100.0), ("1", 31.0, -100.0), ("2", 40.0, -90.0), ("3", None, -1.0), ("9", 0.0, 0.0)]
    stores = spark.createDataFrame(places, "store_number string, latitude double, longitude double")
    assert only(analysis.network_kpis(frame, stores)) == (4, 1001, 250.25, pytest.approx(70 / 3), 35.0, -95.0)


def test_candidate_figures_and_filters(spark):
    rows = [("a", 100, 10, 1, 1.234, 30.0, -100.0), ("b", 201, 21, 4, 2.0, 40.0, -90.0), ("c", None, 50, 1, 2.0, 0.0, 0.0)]
    table = spark.createDataFrame(
        rows, "store_number string, predicted_annual_sales long, total_population long, total_poi_count long, distance_to_valuemart_miles double, latitude double, longitude double"
    )
    two = table.where("store_number != 'c'")
    assert only(analysis.candidate_kpis(two)) == (2, 301, 150.5, 100, 201, 10, 21, 35.0, -95.0)
    assert only(analysis.prediction_summary(two)) == (2, 151.0, 100, 201, 16.0, 3.0, 1.62)
    kept = lambda *least: {r.store_number for r in scoring.filter_candidates(table, *least).collect()}
    assert kept(100, 10) == {"a", "b"} and kept(101, 10) == {"b"} and kept(1, 22) == set()
    assert only(analysis.candidate_kpis(two.limit(0)))[:3] == (0, None, None)


def test_trade_area_and_seed_figures(spark):
    areas = spark.createDataFrame(
        [("1", 5, "ok", 1.0, 10, 3, 1, 2), ("2", 5, "ok", 2.555, 21, 4, 1, 3), ("3", 8, "ok", 4.0, 0, 0, 0, 6), ("4", 8, "bad", 9.0, 0, 0, 0, 0)],
        "store_number string, drive_time_minutes int, status string, area_sqkm double, total_population long, total_poi_count long, total_competitor_count long, cell_count long",
    )
    assert only(analysis.trade_area_summary(areas.where("store_number < '3'"))) == (2, 1.78, 16.0, 4.0, 1.0, 3.0)
    classes = spark.createDataFrame([("1", "urban", 5), ("2", "urban", 5), ("3", "rural", 8), ("4", "rural", 8)], "store_number string, urbanicity_category string, drive_time_minutes int")
    assert [tuple(r) for r in analysis.drive_time_area_summary(areas, classes).collect()] == [("rural", 8, 1, 4.0), ("urban", 5, 2, 1.78)]
    assert [tuple(r) for r in analysis.drive_time_distribution(classes).collect()] == [("rural", 8, 2), ("urban", 5, 2)]
    seeds = spark.createDataFrame([("x", "new", 30.0, -100.0), ("x", "new", 31.0, -90.0), (None, "new", 32.0, -95.0)], "city string, store_type string, latitude double, longitude double")
    assert only(analysis.seed_summary(seeds)) == (3, 1, 1, 30.0, 32.0, -100.0, -90.0)


def test_places_lost_outside_the_grid(spark):
    first, second = POI_CATEGORIES[:2]
    found = spark.createDataFrame([(first,), (first,), (second,)], "poi_category string")
    counts = spark.createDataFrame([tuple(int(c == first) for c in POI_CATEGORIES) + (1,)], [f"poi_count_{c}" for c in POI_CATEGORIES] + ["total_poi_count"])
    got = {r.category: tuple(r)[1:] for r in analysis.poi_category_totals(found, counts).collect()}
    assert len(got) == len(POI_CATEGORIES) + 1
    assert (got[first], got[second], got["total"], got[POI_CATEGORIES[2]]) == ((2, 1, 1), (1, 0, 1), (3, 1, 2), (0, 0, 0))


def test_sales_table_takes_one_position_a_store(spark):
    stores = spark.createDataFrame(
        [("1", 31.0, -99.0, "late", "B", "AA"), ("1", 30.0, -99.0, "first", "A", "AA"), ("2", None, None, "t", "C", "AA"), ("3", 1.0, 1.0, "t", "C", "AA")],
        "store_number string, latitude double, longitude double, store_type string, city string, state string",
    )
    sales = spark.createDataFrame([("1", 120, 10), ("2", 240, 20), ("3", None, 5), ("4", 1, 1)], "store_number string, annual_sales long, monthly_sales long")
    classes = spark.createDataFrame([("1", "urban")], "store_number string, urbanicity_category string")
    got = {tuple(r)[:7] for r in analysis.store_sales_table(stores, sales, classes, AT).collect()}
    assert got == {("1", "first", "A", "AA", "urban", 120, 10), ("2", "t", "C", "AA", "suburban", 240, 20)}


def test_site_classes_and_drive_times(spark):
    box = "POLYGON ((-101 30, -99 30, -99 32, -101 32, -101 30))"
    grids = regions.state_grids(spark.createDataFrame([("01", box)], "state_fips string, geometry_wkt string"))
    places = [("a", 31.0, -100.0), ("b", 31.5, -100.5), ("c", 30.5, -99.5), ("d", 31.2, -99.2), ("sea", 0.0, 0.0), ("bad", 91.0, 0.0)]
    table = spark.createDataFrame([(*p, None, None, None) for p in places], "store_number string, latitude double, longitude double, store_type string, city string, state string")
    cells = {r.store_number: r.cell_id for r in regions.index_points(table, grids).collect()}
    known = spark.createDataFrame(
        [("01", cells["a"], "urban", 0.9), ("01", cells["b"], "rural", 0.1), ("01", cells["c"], "suburban", 0.5)],
        "state_fips string, cell_id long, urbanicity_category string, urbanicity_score double",
    )
    times = DriveTimes(urban=3, suburban=7, rural=11)
    got = {r.store_number: (r.urbanicity_category, r.urbanicity_score, r.drive_time_minutes) for r in sites.site_urbanicity(table, grids, known, times).collect()}
    assert got == {"a": ("urban", 0.9, 3), "b": ("rural", 0.1, 11), "c": ("suburban", 0.5, 7), "d": ("suburban", 0.0, 7), "sea": ("suburban", 0.0, 7)}


def test_study_states(spark):
    box = lambda x: f"POLYGON (({x} 0, {x + 1} 0, {x + 1} 1, {x} 1, {x} 0))"
    states = spark.createDataFrame([("01", "AA", box(0)), ("02", "BB", box(1)), ("03", "CC", box(2))], "state_fips string, state_abbr string, geometry_wkt string")
    zones = spark.createDataFrame([("01",), ("01",), ("03",)], "state_fips string")
    chosen = lambda **choice: {r.state_fips for r in regions.study_states(regions.state_grids(states), zones, states=states, **choice).collect()}
    assert chosen() == {"01", "03"} and chosen(state_fips="02") == {"02"} and chosen(state_abbr="BB") == {"02"} and chosen(state_abbr="ZZ") == set()


def test_missing_numbers_become_zero(spark):
    df = spark.createDataFrame([(None, None, None, None)], "a long, b double, c string, rate long")
    assert only(features.fill_numeric(df, exclude=["rate"])) == (0, 0.0, None, None)


def test_leaderboard_breaks_ties(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 3), ("d", 1)], "name string, v int")
    order = [df.v.desc(), df.name.asc()]
    assert [(r["rank"], r.name) for r in ranking.leaderboard(df, order, 3).orderBy("rank").collect()] == [(1, "c"), (2, "a"), (3, "b")]
    assert ranking.leaderboard(df, order).count() == 4


def test_boundaries_and_their_demographics(spark):
    box = "POLYGON ((0 0, 1 0, 1 1, 0 1, 0 0))"
    columns = ["geoid", "name", "state_fips", "county_fips", "tract", "block_group_id", "area_land", "area_water", "geometry_wkt"]
    zones = spark.createDataFrame([("010010000011", "a", "01", "001", "000001", "1", 5, 0, box), ("010010000012", "b", "01", "001", "000001", "2", 5, 0, None)], columns)
    stamped = {r.geoid: r for r in census.ingest_boundaries(zones, "block_group", "run-7", AT).collect()}
    assert [(r.srid, r.geography_level, r.name) for r in stamped.values()] == [(4326, "block_group", "a"), (4326, "block_group", "b")]
    assert len(stamped["010010000011"].geometry[0][0]) == 5 and stamped["010010000012"].geometry is None
    assert all("run-7" in tuple(r) and AT in tuple(r) for r in stamped.values())
    people = spark.createDataFrame([("010010000011", *range(len(ALL_MEASURES))), ("999", *range(len(ALL_MEASURES)))], ["geoid", *ALL_MEASURES])
    (joined,) = census.zone_demographics_join(zones, people).collect()
    assert joined.geoid == "010010000011" and [joined[m] for m in ALL_MEASURES] == list(range(len(ALL_MEASURES)))


def test_layers_are_read_with_checks(spark, tmp_path):
    path, folder = str(tmp_path / "layer.parquet"), str(tmp_path)
    tables.write_layer(spark.range(3), path, "overwrite", files=1)
    tables.write_layer(spark.range(2).selectExpr("id", "'x' as more"), path, "append", merge_schema=True)
    assert sorted(map(str, tables.read_merged(spark, path).collect())) == sorted(
        ["Row(id=0, more=None)", "Row(id=1, more=None)", "Row(id=2, more=None)", "Row(id=0, more='x')", "Row(id=1, more='x')"]
    )
    assert tables.read_layer(spark, "other", override="layer", folder=folder).count() == 5
    assert tables.read_layer(spark, "layer", override="  ", folder=folder, require_rows=True).count() == 5
    tables.write_layer(spark.range(0), path, "overwrite")
    assert tables.read_layer(spark, "layer", folder=folder).isEmpty()
    with pytest.raises(ValueError):
        tables.read_layer(spark, "layer", folder=folder, require_rows=True)
    with pytest.raises(FileNotFoundError):
        tables.read_layer(spark, "absent", folder=folder)


def test_places_as_map_features(spark):
    rows = [("poi_1", 'The "Cup"', "amenity", "cafe", 30.0, -100.5, "1 Main St")]
    table = spark.createDataFrame(rows, "poi_id string, name string, poi_category string, poi_subcategory string, latitude double, longitude double, address string")
    feature = json.loads(only(pois.poi_features(table))[0])
    assert feature["type"] == "Feature" and feature["geometry"] == {"type": "Point", "coordinates": [-100.5, 30.0]}
    assert feature["properties"]["name"] == 'The "Cup"' and feature["properties"]["poi_category"] == "amenity"
