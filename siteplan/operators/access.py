"""How soon people reach a site by road, however far it is, and whom new sites would win."""

from __future__ import annotations

import heapq
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteplan.operators import proximity, roads
from siteplan.sources.tables import cut

CELL = ["state_fips", "cell_id"]

#: Side in degrees of the areas whose roads one task searches.
SEARCH_AREA_DEG = 0.25

#: Nearer than this, a site attracts nobody more.
LEAST_MILES = 0.5


def cell_people(cover: DataFrame, overlay: DataFrame, zones: DataFrame) -> DataFrame:
    """Covered cells with ``total_population``: each zone's people by the share of its area, unrounded."""
    people = F.coalesce("total_population", F.lit(0)) * F.col("intersection_ratio")
    sums = overlay.join(zones.select("geoid", "total_population"), "geoid").groupBy(*CELL).agg(F.sum(people).alias("total_population"))
    places = cover.select(*CELL, "center_latitude", "center_longitude")
    return places.join(sums, CELL, "left").withColumn("total_population", F.coalesce("total_population", F.lit(0.0)))


def soonest_sites(sites: DataFrame, edges: DataFrame, nodes: DataFrame, area_deg: float = SEARCH_AREA_DEG) -> DataFrame:
    """For every road node and kind of site, the site that is reached soonest: node_id, kind, site_id, seconds.

    ``sites`` has kind, site_id and node_id.  Ties go to the smallest site_id; nodes from
    which no site of a kind can be reached are absent.

    Times spread backwards along the roads, from all sites at once.  The roads are split
    into square areas.  In each round, the areas that were entered sooner than before are
    searched, each in one task, and only the times at which their neighbours are entered
    leave it.  The number of rounds is that of the areas crossed on the longest way.  A last
    search gives the nodes inside all areas their times.
    """
    at = roads.node_positions(nodes).select(
        "node_id", F.struct(F.floor(F.col("longitude") / area_deg).alias("x"), F.floor(F.col("latitude") / area_deg).alias("y")).alias("area")
    )
    ends = [at.select(F.col("node_id").alias(end), F.col("area").alias(f"{end}_area")) for end in ("src", "dst")]
    back = edges.join(ends[0], "src").join(ends[1], "dst").select(
        "src", "dst", "seconds", F.col("src_area.x").alias("src_x"), F.col("src_area.y").alias("src_y"),
        F.col("dst_area.x").alias("x"), F.col("dst_area.y").alias("y"),
    ).transform(cut)
    entry = ["kind", "node_id", "x", "y"]
    soonest = F.min(F.struct("seconds", "site_id")).alias("best")
    start = sites.join(at, "node_id").select("kind", "node_id", "area.*", F.lit(0).cast("long").alias("seconds"), "site_id")
    entered = start.groupBy(*entry).agg(soonest).transform(cut)
    latest = entered
    while not latest.isEmpty():
        areas = back.join(latest.select("x", "y").distinct(), ["x", "y"], "left_semi")
        left = _search(areas, latest, leaving=True).groupBy(*entry).agg(soonest)
        known = entered.select("kind", "node_id", F.col("best").alias("known"))
        latest = left.join(known, ["kind", "node_id"], "left").where("known is null or best < known").drop("known").transform(cut)
        entered = entered.unionByName(latest).groupBy(*entry).agg(F.min("best").alias("best")).transform(cut)
    return _search(back, entered, leaving=False).select("node_id", "kind", "site_id", "seconds")


def _search(back: DataFrame, entered: DataFrame, leaving: bool) -> DataFrame:
    starts = entered.select("kind", "node_id", "x", "y", "best.*")
    found = "kind string, node_id long, x long, y long, seconds long, site_id string"
    together = back.groupBy("x", "y").cogroup(starts.groupBy("x", "y"))
    return together.applyInArrow(partial(_spread, leaving), found)


def _spread(leaving: bool, back: pa.Table, starts: pa.Table) -> pa.Table:
    """Dijkstra's search against the direction of an area's roads, from all its starts together.

    Returns the nodes found outside the area if ``leaving``, else those inside.
    """
    column = lambda table, name: table.column(name).to_numpy()
    src, dst, entries = column(back, "src"), column(back, "dst"), column(starts, "node_id")
    ids = np.unique(np.concatenate([src, dst, entries]))
    order = np.argsort(dst, kind="stable")
    first = np.searchsorted(dst[order], ids).tolist() + [len(order)]
    sources, seconds = np.searchsorted(ids, src[order]).tolist(), column(back, "seconds")[order].tolist()
    x, y = (np.full(len(ids), column(starts, c)[0] if len(starts) else 0) for c in ("x", "y"))
    here = (x[0], y[0]) if len(ids) else None
    x[np.searchsorted(ids, src)], y[np.searchsorted(ids, src)] = column(back, "src_x"), column(back, "src_y")
    # Site ids are compared by their place in order, which is quicker than by text.
    names = sorted(set(starts.column("site_id").to_pylist()))
    place = {name: i for i, name in enumerate(names)}
    queues: dict[str, list] = {}
    for kind, node, time, site in zip(
        starts.column("kind").to_pylist(), np.searchsorted(ids, entries).tolist(),
        starts.column("seconds").to_pylist(), starts.column("site_id").to_pylist(),
    ):
        queues.setdefault(kind, []).append((time, place[site], node))
    parts = []
    for kind, queue in queues.items():
        heapq.heapify(queue)
        best: dict[int, tuple[int, int]] = {}
        while queue:
            time, site, node = heapq.heappop(queue)
            if node in best:
                continue
            best[node] = (time, site)
            for i in range(first[node], first[node + 1]):
                if sources[i] not in best:
                    heapq.heappush(queue, (time + seconds[i], site, sources[i]))
        found = np.fromiter(best, np.int64, len(best))
        found = found[((x[found] == here[0]) & (y[found] == here[1])) != leaving]
        times, sites = zip(*(best[node] for node in found.tolist())) if len(found) else ((), ())
        parts.append(pa.table({
            "kind": pa.array([kind] * len(found), pa.string()), "node_id": ids[found], "x": x[found], "y": y[found],
            "seconds": pa.array(times, pa.int64()), "site_id": pa.array([names[s] for s in sites], pa.string()),
        }))
    if parts:
        return pa.concat_tables(parts)
    types = {"kind": pa.string(), "node_id": pa.int64(), "x": pa.int64(), "y": pa.int64(), "seconds": pa.int64(), "site_id": pa.string()}
    return pa.schema(types).empty_table()


def drive_time_access(cells: DataFrame, sites: DataFrame, edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Every cell of ``cell_people`` with its soonest own store and competitor and the seconds to drive there.

    ``sites`` has kind ('store' or 'competitor'), site_id, latitude and longitude.
    """
    places = cells.select(*CELL, F.col("center_latitude").alias("latitude"), F.col("center_longitude").alias("longitude"))
    starts = roads.snap_sites(places, edges, nodes, CELL)
    times = soonest_sites(roads.snap_sites(sites, edges, nodes, ["kind", "site_id"]), edges, nodes)
    of = lambda kind, name: F.max(F.when(F.col("kind") == kind, F.col(name)))
    soonest = starts.join(times, "node_id").groupBy(*CELL).agg(
        of("store", "site_id").alias("nearest_store_number"), of("store", "seconds").alias("seconds_to_store"),
        of("competitor", "site_id").alias("nearest_competitor_id"), of("competitor", "seconds").alias("seconds_to_competitor"),
    )
    return cells.select(*CELL, "total_population").join(soonest, CELL, "left")


def market_share_shift(candidates: DataFrame, sites: DataFrame, cells: DataFrame, reach_miles: float = 10.0) -> DataFrame:
    """People that each candidate would win, and from whom, if it alone were added to the existing sites.

    All sites within ``reach_miles`` of a cell's centre share its people in proportion to one
    over the squared distance.  ``cells`` come from ``cell_people``, ``sites`` are as in
    ``drive_time_access``.
    """
    pull = F.pow(F.greatest("dist_miles", F.lit(LEAST_MILES)), F.lit(-2.0))
    people = cells.where("total_population > 0").select(
        *CELL, F.col("total_population").alias("people"), F.col("center_latitude").alias("t_latitude"), F.col("center_longitude").alias("t_longitude")
    )
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, pull).otherwise(0.0)).alias(kind)
    served = proximity.within_radius(sites.select("kind", "latitude", "longitude"), people, reach_miles)
    served = people.join(served.groupBy(*CELL).agg(of("store"), of("competitor")), CELL, "left").transform(cut)
    pairs = proximity.within_radius(candidates.select("store_number", "latitude", "longitude"), served, reach_miles)
    before = F.coalesce(F.col("store") + F.col("competitor"), F.lit(0.0))
    won = F.col("people") * pull / (before + pull)
    sums = pairs.groupBy("store_number").agg(
        F.sum(won).alias("won_population"),
        F.sum(F.try_divide(won * F.col("store"), before)).alias("from_own_stores"),
        F.sum(F.try_divide(won * F.col("competitor"), before)).alias("from_competitors"),
        F.sum(F.when(before == 0, won)).alias("from_unserved"),
    )
    return candidates.select("store_number").join(sums, "store_number", "left").na.fill(0.0)
