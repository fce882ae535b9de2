"""Routing against a plain shortest-path search, and what trade areas reach, on small rows built here."""

from __future__ import annotations

import datetime as dt
import heapq
import random

from siteplan.operators import pois, roads

AREA = "store_number string, state_fips string, cell_id long, people long"


def shortest(edges, start, budget):
    best, queue = {start: 0}, [(0, start)]
    while queue:
        so_far, node = heapq.heappop(queue)
        for a, b, seconds in edges:
            if a == node and so_far + seconds <= min(budget, best.get(b, budget + 1) - 1):
                best[b] = so_far + seconds
                heapq.heappush(queue, (best[b], b))
    return best


def test_junction_routing_matches_shortest_paths(spark):
    rnd = random.Random(5)
    edges = {}
    for _ in range(25):  # winding roads, some one-way, between and beyond ten crossings
        road = [rnd.randrange(10), *(100 + rnd.randrange(150) for _ in range(rnd.randrange(6))), rnd.randrange(10)]
        both = rnd.random() < 0.7
        for a, b in zip(road, road[1:]):
            if a != b:
                edges[a, b] = rnd.randint(1, 40)
                if both:
                    edges[b, a] = rnd.randint(1, 40)
    edges |= {(300, 301): 5, (301, 302): 5, (302, 300): 5, (301, 300): 5, (302, 301): 5, (300, 302): 5}  # a closed loop
    rows = [(a, b, s) for (a, b), s in edges.items()]
    ends = sorted({n for pair in edges for n in pair})
    at = dt.datetime(2024, 1, 1)
    nodes = spark.createDataFrame(
        [(n, 40.0 + n * 0.001, -71.0, 1, at) for n in ends], "osm_id long, latitude double, longitude double, version int, edited_at timestamp"
    )
    starts = [ends[0], ends[len(ends) // 2], 301]
    sites = spark.createDataFrame(
        [(str(n), 40.0 + n * 0.001, -71.0, 90) for n in starts], "store_number string, latitude double, longitude double, budget_seconds long"
    )
    graph = spark.createDataFrame(rows, "src long, dst long, seconds long")
    got = {(r.store_number, r.node_id): r.seconds for r in roads.reachable_nodes(sites, graph, nodes).collect()}
    assert got == {(str(s), n): t for s in starts for n, t in shortest(rows, s, 90).items()}


def test_places_mapped_several_times_are_kept_once(spark):
    step = 0.0004  # about 44 metres of latitude
    rows = [
        ("10", " Cafe Uno", 42.0), ("9", "cafe uno ", 42.0 + step), ("11", "CAFE UNO", 42.0 + 2 * step), ("12", "Cafe Uno", 42.0),
        ("13", "Cafe Uno", 42.0 + 4 * step), ("14", None, 42.0), ("15", None, 42.0), ("16", " ", 42.0), ("17", "Café Uno", 42.0),
    ]
    table = spark.createDataFrame(
        [(i, name, "amenity", "cafe", lat, -71.0) for i, name, lat in rows],
        "osm_id string, name string, poi_category string, poi_subcategory string, latitude double, longitude double",
    )
    got = {r.osm_id: r.duplicate_count for r in pois.deduplicate_pois(table).collect()}
    assert got == {"9": 3, "13": 0, "14": 0, "15": 0, "16": 0, "17": 0}
