"""Operator checks on small rows built here: hand-computed cases and brute-force twins."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from siteplan.operators import analysis, features, pois, proximity, ranking, roads, scoring, sites
from siteplan.config import SelectionRule
from siteplan.sources import census

AT = dt.datetime(2024, 1, 1)


def raw(spark, rows):
    return spark.createDataFrame(rows, "osm_id string, osm_type string, latitude double, longitude double, tags map<string,string>")


def test_categories_addresses_and_bounds(spark):
    rows = [
        ("1", "node", 42.0, -71.0, {"amenity": "cafe", "shop": " bakery "}),
        ("2", "node", 42.0, -71.0, {"shop": " ", "amenity": "cafe"}),
        ("3", "node", 42.0, -71.0, {"natural": "tree"}),
        ("4", "node", 42.0, -71.0, {"shop": "x", "addr:housenumber": "12", "addr:street": "", "addr:city": "Salem"}),
        ("5", "node", 90.0, -71.0, {"shop": "x"}),
        ("6", "node", 90.0001, -71.0, {"shop": "x"}),
        ("7", "node", None, -71.0, {"shop": "x"}),
        ("8", "node", 42.0, -71.0, {"shop": "\tdeli "}),
    ]
    out = {r.osm_id: r for r in pois.clean_pois(raw(spark, rows), AT).collect()}
    assert (out["1"].poi_category, out["1"].poi_subcategory) == ("shop", "bakery")
    assert (out["2"].poi_category, out["2"].poi_subcategory) == ("amenity", "cafe")
    assert "3" not in out and "6" not in out and "7" not in out
    assert out["4"].address == "12, Salem"
    assert "5" in out
    assert out["8"].poi_subcategory == "deli"


def test_site_aliases_take_first_column_in_table_order(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0, "a")], "y double, lat double, lng double, id string")
    row = sites.normalize_sites(df).first()
    assert row.latitude == 1.0 and row.longitude == 3.0 and row.store_number == "a"
    with pytest.raises(ValueError):
        sites.normalize_sites(spark.createDataFrame([(1.0,)], "lat double"))


def test_urbanicity_scores_and_deciles(spark):
    counts = spark.createDataFrame([("s", i, c) for i, c in enumerate([0, 5, 10])], "state_fips string, cell_id long, total_poi_count long")
    got = sorted((r.total_poi_count, r.urbanicity_score) for r in features.cell_urbanicity(counts).collect())
    assert [round(s, 9) for _, s in got] == [0.0, 0.2, 0.4]
    flat = spark.createDataFrame([("s", i, 7) for i in range(3)], "state_fips string, cell_id long, total_poi_count long")
    assert {r.urbanicity_score for r in features.cell_urbanicity(flat).collect()} == {0.0}
    twelve = spark.createDataFrame([("s", i, i) for i in range(12)], "state_fips string, cell_id long, total_poi_count long")
    u = features.cell_urbanicity(twelve).orderBy("cell_id").collect()
    assert [r.urbanicity_decile for r in u] == [1, 1, 2, 2, 3, 4, 5, 6, 7, 8, 9, 10]
    cats = [r.urbanicity_category for r in u]
    assert cats.count("rural") == 5 and cats.count("suburban") == 4 and cats.count("urban") == 3


def test_ntile_and_row_number_match_spark_windows(spark):
    rnd = random.Random(3)
    df = spark.createDataFrame([(i, rnd.randint(0, 5)) for i in range(1003)], "k long, v long")
    order = [F.col("v").asc(), F.col("k").asc()]
    mine = ranking.ntile(df, order, 10, "t").select("k", "t")
    ref = df.select("k", F.ntile(10).over(Window.orderBy("v", "k")).alias("t"))
    assert mine.exceptAll(ref).count() == 0 and ref.exceptAll(mine).count() == 0
    rn = ranking.global_row_number(df, order, "n").select("k", "n")
    ref_rn = df.select("k", F.row_number().over(Window.orderBy("v", "k")).alias("n"))
    assert rn.exceptAll(ref_rn).count() == 0


def test_exact_quantile_and_top_quantile(spark):
    zeros = spark.createDataFrame([(i, 0) for i in range(4)], "k long, v long")
    assert ranking.top_quantile(zeros, "v", 0.75, positive_only=True).count() == 0
    sales = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (4, 3)], "k long, v long")
    assert sorted(r.k for r in ranking.top_quantile(sales, "v", 0.75).collect()) == [3, 4]


def test_sales_formula(spark):
    row = dict(
        male_18_to_24=60, female_18_to_24=40,
        income_100k_125k=50, income_125k_150k=50, income_150k_200k=50, income_200k_plus=50,
        bachelors_degree=200, masters_degree=100, total_poi_count=40,
        distance_to_valuemart_miles=1.5, distance_to_quickshop_market_miles=None, total_population=12345,
    )
    schema = ", ".join(f"{k} {'double' if 'distance' in k else 'long'}" for k in row)
    df = spark.createDataFrame([tuple(row.values())], schema)
    out = scoring.predicted_sales(df).first()
    assert (out.predicted_annual_sales, out.predicted_monthly_sales) == (324023, 27001)


def test_reachability_small_graph(spark):
    ids = {"a": 1, "b": 2, "c": 3, "d": 4, "e": 5}
    edges = spark.createDataFrame(
        [(1, 2, 100), (2, 3, 100), (1, 3, 250), (3, 4, 101), (5, 1, 1)], "src long, dst long, seconds long"
    )
    nodes = spark.createDataFrame(
        [(v, "node", 42.0 + v * 0.01, -71.0, {}, 1, 1, AT) for v in ids.values()],
        "osm_id long, osm_type string, latitude double, longitude double, tags map<string,string>, version int, changeset long, edited_at timestamp",
    )
    site = spark.createDataFrame([("s1", 42.01, -71.0, 300)], "store_number string, latitude double, longitude double, budget_seconds long")
    got = {r.node_id: r.seconds for r in roads.reachable_nodes(site, edges, nodes).collect()}
    assert got == {1: 0, 2: 100, 3: 200}


def test_nearest_and_radius_match_brute_force(spark):
    rnd = random.Random(11)
    probes = [(i, rnd.uniform(41.5, 42.5), rnd.uniform(-71.5, -70.5)) for i in range(300)]
    targets = [(j, rnd.choice(["A", "B"]), rnd.uniform(41.0, 43.0), rnd.uniform(-72.0, -70.0)) for j in range(40)]
    p = spark.createDataFrame(probes, "k long, latitude double, longitude double")
    t = spark.createDataFrame(targets, "tid long, brand string, t_latitude double, t_longitude double")

    def hav(a, b, c, d):
        p1, p2 = math.radians(a), math.radians(c)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
        return 2 * 3959.0 * math.asin(math.sqrt(min(1.0, h)))

    got = {(r.k, r.brand): (r.dist_miles, r.tid) for r in proximity.nearest(
        p.crossJoin(spark.createDataFrame([("A",), ("B",)], "brand string")), t, ["k"], target_id="tid", group_cols=["brand"]
    ).collect()}
    for k, la, lo in probes:
        for brand in ("A", "B"):
            best = min((hav(la, lo, tla, tlo), tid) for tid, b, tla, tlo in targets if b == brand)
            assert math.isclose(got[(k, brand)][0], best[0], rel_tol=1e-9) and got[(k, brand)][1] == best[1]
    near = proximity.within_radius(p, t, 10.0).select("k", "tid").collect()
    brute = {(k, tid) for k, la, lo in probes for tid, _, tla, tlo in targets if hav(la, lo, tla, tlo) <= 10.0}
    assert {(r.k, r.tid) for r in near} == brute


def test_greedy_selection_skips_rejected_sites(spark):
    cands = spark.createDataFrame(
        [("c1", 42.00, -71.0, 30), ("c2", 42.03, -71.0, 20), ("c3", 42.06, -71.0, 10)],
        "store_number string, latitude double, longitude double, score long",
    )
    no_stores = spark.createDataFrame([], "latitude double, longitude double")
    chosen = scoring.select_spaced(
        cands, no_stores, ["store_number"], "score", "latitude", "longitude", [F.col("store_number")],
        SelectionRule(k=5, min_existing_miles=2.0, min_new_miles=3.0),
    )
    assert [c["store_number"] for c in chosen] == ["c1", "c3"]


def test_constant_column_correlates_as_null(spark):
    frame = spark.createDataFrame(
        [(1, 5.0, 1.0, 2, 7), (2, 5.0, 2.0, 4, 7), (3, 5.0, 3.0, 7, 7)],
        "annual_sales long, total_population double, total_households double, total_poi_count long, competitors_within long",
    )
    corr = {r.feature: r.correlation_with_sales for r in analysis.sales_correlations(frame).collect()}
    assert corr["total_population"] is None and corr["competitors_within"] is None
    assert math.isclose(corr["total_households"], 1.0)
    top = analysis.top_drivers(analysis.sales_correlations(frame), 3).collect()
    assert {r.feature for r in top} == {"total_households", "total_poi_count"}


def test_census_bodies_are_validated(spark):
    # Made-up survey bodies for the test: one good, one error text, one header only, one ragged.
    good = '[["NAME","B01003_001E","state","county","tract","block group"],["BG 1","120","01","001","000100","1"],["BG 2",null,"01","001","000100","2"]]'
    rows = [
        (1, "01", "001", 2023, AT, good),
        (2, "01", "001", 2023, AT, "error: quota exceeded"),
        (3, "01", "002", 2023, AT, '[["NAME","state"]]'),
        (4, "01", "003", 2023, AT, '[["NAME","state"],["x"]]'),
    ]
    df = spark.createDataFrame(rows, "response_id long, state_fips string, county_fips string, survey_year int, fetched_at timestamp, body string")
    parsed = census.census_response_rows(df).collect()
    assert {r.response_id for r in parsed} == {1} and len(parsed) == 2
    assert parsed[0].fields["block_group"] in ("1", "2")
    demo = census.census_demographics(df, 2023, "run", AT).orderBy("geoid").collect()
    assert [d.geoid for d in demo] == ["010010001001", "010010001002"]
    assert demo[0].total_population == 120 and demo[1].total_population is None


def test_negative_and_malformed_measures_become_null(spark):
    df = spark.createDataFrame([("-666666666",), ("12",), (" 3",), ("4.5",), (None,), ("",)], "v string")
    got = [r[0] for r in df.select(census.measure_value(F.col("v"))).collect()]
    assert got == [None, 12, None, None, None, None]


def test_store_sales_estimate_adds_class_bonus(spark):
    cols = ["male_18_to_24", "female_18_to_24", "income_100k_125k", "income_125k_150k", "income_150k_200k",
            "income_200k_plus", "bachelors_degree", "masters_degree", "total_poi_count", "total_population"]
    schema = ", ".join(f"{c} long" for c in cols) + ", distance_to_valuemart_miles double, distance_to_quickshop_market_miles double, urbanicity_category string"
    rows = [tuple([0] * len(cols)) + (999999.0, None, cat) for cat in ("urban", "suburban", "rural", None)]
    got = [r.annual_sales for r in scoring.estimate_store_sales(spark.createDataFrame(rows, schema)).collect()]
    assert got == [500000, 400000, 350000, 350000]


def test_group_quantiles(spark):
    rng = random.Random(5)
    groups = {"one": [4.0], "ties": [1.0] * 7 + [2.0], "many": [float(rng.randrange(300)) for _ in range(2000)], "none": [None]}
    rows = [(name, v) for name, values in groups.items() for v in values]
    df = spark.createDataFrame(rows, "name string, v double").repartition(5)
    parts = {"least": 0.0, "tenth": 0.1, "half": 0.5, "most": 0.875, "all": 1.0}
    got = {r["name"]: r.asDict() for r in ranking.group_quantiles(df, "name", "v", parts).collect()}
    assert set(got) == {"one", "ties", "many"}
    for name, row in got.items():
        values = sorted(groups[name])
        assert {p: row[p] for p in parts} == {p: values[max(1, math.ceil(round(f * len(values), 6))) - 1] for p, f in parts.items()}
