"""Driving times over whole road networks and shares of people, against plain computations on made-up rows."""

from __future__ import annotations

import heapq
import math
import random

import pytest

from siteplan.operators import access, trade_areas


def miles(a, b):
    (lat1, lon1), (lat2, lon2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 3959 * math.asin(math.sqrt(h))


def node_table(spark, places):
    rows = [(i, 1, None, lat, lon) for i, (lat, lon) in places.items()]
    return spark.createDataFrame(rows, "osm_id long, version int, edited_at timestamp, latitude double, longitude double")


@pytest.mark.parametrize("area_deg", [0.1, 0.4, 5.0])
def test_soonest_sites(spark, area_deg):
    rng = random.Random(7)
    places = {i: (30 + rng.random(), -120 + rng.random()) for i in range(120)}
    edges = {}
    for _ in range(260):  # one-way roads, so some nodes lead nowhere
        a, b = rng.sample(range(118), 2)
        edges[a, b] = rng.choice([5, 10, 10, 25])
    sites = [("store", "9", 3), ("store", "10", 3), ("store", "2", 40), ("store", "11", 77), ("competitor", "x", 5), ("competitor", "y", 119)]
    want = {}
    for kind, site, node in sites:
        times, queue = {}, [(0, node)]
        while queue:
            time, here = heapq.heappop(queue)
            if here not in times:
                times[here] = time
                for (a, b), seconds in edges.items():
                    if b == here:
                        heapq.heappush(queue, (time + seconds, a))
        for here, time in times.items():
            want[here, kind] = min(want.get((here, kind), (math.inf, "")), (time, site))
    roads = spark.createDataFrame([(a, b, s) for (a, b), s in edges.items()], "src long, dst long, seconds long")
    starts = spark.createDataFrame(sites, "kind string, site_id string, node_id long")
    got = access.soonest_sites(starts, roads, node_table(spark, places), area_deg).collect()
    found = {(r.node_id, r.kind): (r.seconds, r.site_id) for r in got}
    used = {n for edge in edges for n in edge}
    assert len(got) == len(found)
    assert {k: v for k, v in found.items() if k[0] in used} == {k: v for k, v in want.items() if k[0] in used}


CELLS = "state_fips string, cell_id long, total_population double, center_latitude double, center_longitude double"
SITES = "kind string, site_id string, latitude double, longitude double"


def test_drive_time_access(spark):
    places = {1: (30.0, -120.0), 2: (30.0, -119.0), 3: (30.0, -118.0), 4: (31.0, -118.0)}
    roads = spark.createDataFrame([(1, 2, 60), (2, 3, 70), (3, 2, 70)], "src long, dst long, seconds long")
    cells = spark.createDataFrame([("01", i, 10.0 * i, lat, lon) for i, (lat, lon) in places.items()], CELLS)
    sites = spark.createDataFrame([("store", "7", 30.0, -118.01), ("competitor", "c", 30.0, -120.01)], SITES)
    got = access.drive_time_access(cells, sites, roads, node_table(spark, places)).orderBy("cell_id").collect()
    # The last cell lies nearest to the third node; nobody can drive back to the first one.
    assert [tuple(r) for r in got] == [
        ("01", 1, 10.0, "7", 130, "c", 0), ("01", 2, 20.0, "7", 70, None, None),
        ("01", 3, 30.0, "7", 0, None, None), ("01", 4, 40.0, "7", 0, None, None),
    ]
    none = access.drive_time_access(cells, sites.limit(0), roads, node_table(spark, places)).collect()
    assert len(none) == 4 and all(r.seconds_to_store is None and r.nearest_competitor_id is None for r in none)
    off_road = access.drive_time_access(cells, sites, roads.limit(0), node_table(spark, places)).collect()
    assert len(off_road) == 4 and all(r.seconds_to_store is None for r in off_road)


def test_market_share_shift(spark):
    rng = random.Random(3)
    place = lambda: (30 + rng.random() / 2, -120 + rng.random() / 2)
    cells = [("01", i, rng.choice([0.0, 5.5, 100.0]), *place()) for i in range(80)]
    sites = [(rng.choice(["store", "competitor"]), str(i), *place()) for i in range(6)]
    new = [(str(i), *place()) for i in range(5)] + [("on a cell", *cells[1][3:]), ("far away", 10.0, 10.0)]
    want = {}
    for name, *at in new:
        shift = [0.0] * 4
        for *_, people, lat, lon in cells:
            pull = lambda p: 1 / max(miles(p, (lat, lon)), 0.5) ** 2 if miles(p, (lat, lon)) <= 10 else 0.0
            own, other = (sum(pull(s[2:]) for s in sites if s[0] == kind) for kind in ("store", "competitor"))
            if mine := pull(at):
                after = own + other + mine
                shift[0] += people * mine / after
                if own + other:
                    shift[1] += people * own * (1 / (own + other) - 1 / after)
                    shift[2] += people * other * (1 / (own + other) - 1 / after)
                else:
                    shift[3] += people
        want[name] = shift
    candidates = spark.createDataFrame(new, "store_number string, latitude double, longitude double")
    got = access.market_share_shift(candidates, spark.createDataFrame(sites, SITES), spark.createDataFrame(cells, CELLS)).collect()
    assert len(got) == len(new) and any(w[3] for w in want.values())
    for r in got:
        assert list(r[1:]) == pytest.approx(want[r.store_number], rel=1e-9, abs=1e-9)
        assert sum(r[2:]) == pytest.approx(r.won_population)
    alone = spark.createDataFrame([("c", 30.0, -120.0)], "store_number string, latitude double, longitude double")
    one = spark.createDataFrame([("01", 1, 5.0, 30.0, -120.0)], CELLS)
    shift = lambda people: [tuple(r) for r in access.market_share_shift(alone, spark.createDataFrame([], SITES), people).collect()]
    assert shift(one) == [("c", 5.0, 0.0, 0.0, 5.0)] and shift(one.limit(0)) == [("c", 0.0, 0.0, 0.0, 0.0)]


def test_cell_people(spark):
    cover = spark.createDataFrame([("01", 1, 0.0, 0.0), ("01", 2, 0.0, 0.0), ("01", 3, 0.0, 0.0)], "state_fips string, cell_id long, center_latitude double, center_longitude double")
    overlay = spark.createDataFrame([("01", 1, "a", 0.5), ("01", 1, "b", 0.25), ("01", 2, "c", 1.0), ("01", 9, "a", 0.5)], "state_fips string, cell_id long, geoid string, intersection_ratio double")
    zones = spark.createDataFrame([("a", 11), ("b", 10), ("c", None)], "geoid string, total_population int")
    got = access.cell_people(cover, overlay, zones).collect()
    assert {r.cell_id: r.total_population for r in got} == {1: 8.0, 2: 0.0, 3: 0.0}


def test_places_in_areas(spark):
    routed = spark.createDataFrame(
        [("1", "01", 5, "ok"), ("1", "01", 6, "ok"), ("2", "01", 6, "ok"), ("3", "01", None, "unroutable")],
        "store_number string, state_fips string, cell_id long, status string",
    )
    stores = spark.createDataFrame([(s, 30.0, -120.0) for s in "123"], "store_number string, latitude double, longitude double")
    places = spark.createDataFrame(
        [("p", None, "shop", "books", "01", 6, 30.0, -120.0), ("q", "Q", "shop", "books", "02", 6, 30.0, -120.0), ("r", "R", "shop", "toys", "01", 5, 31.0, -120.0)],
        "poi_id string, name string, poi_category string, poi_subcategory string, state_fips string, cell_id long, latitude double, longitude double",
    )
    got = {(r.store_number, r.poi_id): r.miles for r in trade_areas.places_in_areas(routed, stores, places).collect()}
    assert got == {("1", "p"): 0.0, ("2", "p"): 0.0, ("1", "r"): pytest.approx(miles((30, -120), (31, -120)))}
