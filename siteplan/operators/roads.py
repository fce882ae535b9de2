"""Road graph, drive-time reachability and drive-time trade areas.

Reachability is a local matter: within a few minutes nobody leaves the surroundings.
Spark brings each site together with the roads around it, once, and the ways from it
are searched there.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteplan.config import (
    CELL_AREA_KM2,
    DRIVABLE_ROADS,
    EARTH_RADIUS_KM,
    EARTH_RADIUS_MILES,
    FAST_ROADS,
    FAST_SPEED_KMH,
    HEX_SIDE_KM,
    LINK_ROADS,
    SLOW_SPEED_KMH,
)
from siteplan.functions import grid
from siteplan.functions.distance import in_range, metres, miles
from siteplan.operators import proximity
from siteplan.sources.tables import cut

#: Sites whose ways one task searches.
SITES_PER_SEARCH = 100

#: Pairs of a site and a node whose times a task holds at once.
TIMES_PER_SEARCH = 2_000_000

#: Road segments whose cells a task finds at once.
SEGMENTS_AT_ONCE = 50_000


def node_positions(nodes: DataFrame) -> DataFrame:
    """Newest version of each node (highest version, then latest edit) with valid coordinates."""
    best = nodes.groupBy("osm_id").agg(F.max(F.struct("version", "edited_at", "latitude", "longitude")).alias("b"))
    out = best.select(F.col("osm_id").alias("node_id"), F.col("b.latitude").alias("latitude"), F.col("b.longitude").alias("longitude"))
    return out.filter(in_range(F.col("latitude"), F.col("longitude")))


def build_road_edges(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Directed (src, dst, seconds) edges of drivable ways, least seconds per pair."""
    hw = F.col("tags")["highway"]
    drivable = F.array(*[F.lit(v) for v in DRIVABLE_ROADS + LINK_ROADS])
    fast = F.array(*[F.lit(v) for v in FAST_ROADS + tuple(f"{r}_link" for r in FAST_ROADS)])
    roads = ways.filter(F.array_contains(drivable, hw)).select(
        F.when(F.array_contains(fast, hw), F.lit(FAST_SPEED_KMH)).otherwise(F.lit(SLOW_SPEED_KMH)).alias("kmh"),
        F.col("tags")["oneway"].alias("oneway"),
        "node_ids",
    )
    n = F.size("node_ids")
    pairs = roads.select(
        "kmh",
        "oneway",
        F.explode(
            F.arrays_zip(
                F.slice("node_ids", 1, F.greatest(n - 1, F.lit(0))).alias("a"),
                F.slice("node_ids", 2, F.greatest(n - 1, F.lit(0))).alias("b"),
            )
        ).alias("p"),
    ).select("kmh", "oneway", F.col("p.a").alias("a"), F.col("p.b").alias("b"))
    pairs = pairs.filter(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    pos = node_positions(nodes)
    pa = pos.select(F.col("node_id").alias("a"), F.col("latitude").alias("alat"), F.col("longitude").alias("alon"))
    pb = pos.select(F.col("node_id").alias("b"), F.col("latitude").alias("blat"), F.col("longitude").alias("blon"))
    located = pairs.join(pa, "a").join(pb, "b")
    secs = F.greatest(
        F.lit(1),
        F.ceil(metres(F.col("alat"), F.col("alon"), F.col("blat"), F.col("blon")) / (F.col("kmh") / 3.6)),
    ).cast("long")
    located = located.withColumn("seconds", secs)
    forward_only = F.col("oneway").isin("yes", "1", "true")
    reverse_only = F.col("oneway") == "-1"
    fwd = located.filter(~F.coalesce(reverse_only, F.lit(False))).select(F.col("a").alias("src"), F.col("b").alias("dst"), "seconds")
    rev = located.filter(~F.coalesce(forward_only, F.lit(False))).select(F.col("b").alias("src"), F.col("a").alias("dst"), "seconds")
    return fwd.unionByName(rev).groupBy("src", "dst").agg(F.min("seconds").alias("seconds"))


def snap_sites(sites: DataFrame, edges: DataFrame, nodes: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Nearest edge endpoint of each site by haversine distance, ties to the smallest node id.

    ``keys`` name the columns that tell sites apart, store_number unless given.
    """
    keys = keys or ["store_number"]
    ends = edges.select(F.col("src").alias("node_id")).union(edges.select(F.col("dst").alias("node_id"))).distinct()
    targets = node_positions(nodes).join(ends, "node_id").select(
        "node_id", F.col("latitude").alias("t_latitude"), F.col("longitude").alias("t_longitude")
    )
    probes = sites.select(*keys, "latitude", "longitude")
    return proximity.nearest(probes, targets, keys, target_id="node_id").select(*keys, "node_id")


def reachable_nodes(sites: DataFrame, edges: DataFrame, nodes: DataFrame, budget_col: str = "budget_seconds") -> DataFrame:
    """Least driving seconds from each site to every node within its budget.

    ``sites`` has store_number, latitude, longitude and a budget in seconds.
    """
    sites = sites.select("store_number", "latitude", "longitude", F.array(F.col(budget_col).cast("long")).alias("budgets"))
    together = _sites_with_roads(sites, edges, nodes, [])
    return together.applyInArrow(_reached_nodes, "store_number string, node_id long, seconds long").transform(cut)


def _sites_with_roads(sites: DataFrame, edges: DataFrame, nodes: DataFrame, places: list[str]):
    """Each site together with all roads that it can reach within the longest of its ``budgets``.

    No road is driven faster than the fastest edge, which bounds how far from a site its way
    can lead.  So each road goes to the tiles from which it can be reached, and a tile's sites
    find their ways in one task, whatever the number of junctions on them.  Roads keep the
    columns ``places``, of src_latitude, src_longitude, dst_latitude and dst_longitude.
    """
    position = node_positions(nodes)
    node = position.select("node_id", F.col("latitude").alias("node_latitude"), F.col("longitude").alias("node_longitude"))
    about = sites.drop("latitude", "longitude")
    starts = snap_sites(sites, edges, nodes).join(about, "store_number").join(node, "node_id").transform(cut)
    at = [position.select(F.col("node_id").alias(end), *(F.col(c).alias(f"{end}_{c}") for c in ("latitude", "longitude"))) for end in ("src", "dst")]
    length = miles(*(F.col(f"{end}_{c}") for end in ("src", "dst") for c in ("latitude", "longitude")))
    roads = edges.join(at[0], "src").join(at[1], "dst").withColumn("speed", length / F.col("seconds")).transform(cut)
    farthest = (starts.agg(F.max(F.array_max("budgets"))).first()[0] or 0) * (roads.agg(F.max("speed")).first()[0] or 0.0)
    farthest = min(farthest * (1 + 1e-9), math.pi * EARTH_RADIUS_MILES)
    side = proximity.tile_size(2 * farthest)
    starts = starts.withColumns({"tx": F.floor(F.col("node_longitude") / side), "ty": F.floor(F.col("node_latitude") / side)})
    # Where many sites crowd into a tile, several tasks share them.
    tiles = starts.groupBy("tx", "ty").agg(F.ceil(F.count("*") / SITES_PER_SEARCH).alias("shares"))
    starts = starts.join(tiles, ["tx", "ty"]).withColumn("site_share", F.pmod(F.xxhash64("store_number"), "shares"))
    starts = starts.withColumnsRenamed({"tx": "site_tx", "ty": "site_ty"}).drop("shares")
    reached_from = F.explode(proximity.probe_tiles(F.col("src_latitude"), F.col("src_longitude"), farthest, side)).alias("tile")
    road = ["src", "dst", "seconds", *places]
    near = roads.select(*road, reached_from).select(*road, "tile.*").join(tiles, ["tx", "ty"])
    shares = F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share")
    near = near.select(*road, "tx", "ty", shares).groupBy("tx", "ty", "share")
    return near.cogroup(starts.groupBy("site_tx", "site_ty", "site_share"))


def _spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All whole numbers from each ``low`` to its ``high``, after the index of that pair."""
    counts = np.maximum(high - low + 1, 0)
    return np.repeat(np.arange(len(low)), counts), np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - low, counts)


class _Network:
    """A task's roads, sorted by the node where they begin."""

    def __init__(self, roads: pa.Table, starts: pa.Table):
        src, dst, at = roads.column("src").to_numpy(), roads.column("dst").to_numpy(), starts.column("node_id").to_numpy()
        self.order = np.argsort(src, kind="stable")
        self.ids = np.unique(np.concatenate([src, dst, at]))
        self.first = np.append(np.searchsorted(src[self.order], self.ids), len(src))
        self.ends = np.searchsorted(self.ids, dst[self.order])
        self.seconds = roads.column("seconds").to_numpy()[self.order]
        self.starts = np.searchsorted(self.ids, at)
        self.budgets = np.array(starts.column("budgets").to_pylist(), np.int64).reshape(len(at), -1 if len(at) else 1)

    def roads_from(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All roads that begin at the nodes, after the index of their node."""
        return _spread(self.first[nodes], self.first[nodes + 1] - 1)

    def searches(self, chosen: np.ndarray):
        """Some starts at a time with the least seconds from each to every node, above its budget where it's out of reach."""
        size = max(1, TIMES_PER_SEARCH // len(self.ids))
        for i in range(0, len(chosen), size):
            yield chosen[i:i + size], self._least_seconds(self.starts[chosen[i:i + size]], self.budgets[chosen[i:i + size]].max(axis=1))

    def _least_seconds(self, starts: np.ndarray, budgets: np.ndarray) -> np.ndarray:
        n = len(self.ids)
        best = np.repeat(budgets + 1, n)
        at = np.arange(len(starts)) * n + starts
        best[at] = 0
        while len(at):
            node = at % n
            way, road = self.roads_from(node)
            to, total = (at - node)[way] + self.ends[road], best[at][way] + self.seconds[road]
            sooner = total < best[to]
            to = to[sooner]
            np.minimum.at(best, to, total[sooner])
            at = np.unique(to)
        return best.reshape(-1, n)


def _reached_nodes(roads: pa.Table, starts: pa.Table) -> pa.Table:
    """The nodes that each start reaches within its budget."""
    network = _Network(roads, starts)
    stores, nodes, times = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for chosen, best in network.searches(np.arange(len(starts))):
        start, node = np.nonzero(best <= network.budgets[chosen])
        stores.append(chosen[start])
        nodes.append(network.ids[node])
        times.append(best[start, node])
    store_number = starts.column("store_number").take(pa.array(np.concatenate(stores)))
    return pa.table({"store_number": store_number, "node_id": np.concatenate(nodes), "seconds": np.concatenate(times)})


def _plane(lon: np.ndarray, lat: np.ndarray, lon0: float, lat0: float) -> np.ndarray:
    """Degrees to the plane of the grid with this origin, in km."""
    c0 = math.cos(math.radians(lat0))
    x, y = np.radians(lon - lon0) * c0, (np.sin(np.radians(lat)) - math.sin(math.radians(lat0))) / c0
    return EARTH_RADIUS_KM * np.column_stack([x, y])


def segment_cells(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every hexagon cell that each plane segment from ``a`` to ``b`` meets, after the segment's index (separating-axis test)."""
    s, found = HEX_SIDE_KM, [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for begin in range(0, len(a), SEGMENTS_AT_ONCE):
        (ax, ay), (bx, by) = a[begin:begin + SEGMENTS_AT_ONCE].T, b[begin:begin + SEGMENTS_AT_ONCE].T
        whole = lambda low, high: _spread(np.floor(low).astype(np.int64), np.ceil(high).astype(np.int64))
        i, r = whole((np.minimum(ay, by) - s) / (1.5 * s), (np.maximum(ay, by) + s) / (1.5 * s))
        width = s * math.sqrt(3)
        j, q = whole((np.minimum(ax, bx)[i] - s) / width - r / 2, (np.maximum(ax, bx)[i] + s) / width - r / 2)
        i, r = i[j], r[j]
        cx, cy = width * (q + r / 2), 1.5 * s * r
        ux, uy, dx, dy = ax[i] - cx, ay[i] - cy, (bx - ax)[i], (by - ay)[i]
        hits = np.ones(len(i), bool)
        for angle in (0, 60, 120):
            nx, ny = math.cos(math.radians(angle)), math.sin(math.radians(angle))
            p1 = ux * nx + uy * ny
            p2 = p1 + dx * nx + dy * ny
            hits &= (np.minimum(p1, p2) <= width / 2) & (np.maximum(p1, p2) >= -width / 2)
        # Across the segment, no corner of the hexagon lies farther from its centre than this.
        corners = [np.abs(dx * math.sin(math.radians(angle)) - dy * math.cos(math.radians(angle))) for angle in (30, 90, 150)]
        hits &= np.abs(ux * dy - uy * dx) <= s * np.maximum.reduce(corners)
        found.append((i[hits] + begin, grid.pack_cell(q[hits], r[hits])))
    return tuple(np.concatenate(part) for part in zip(*found))


def _reached_cells(roads: pa.Table, starts: pa.Table) -> pa.Table:
    """The cells of every start, and of all roads and parts of roads that it reaches within each of its budgets."""
    network = _Network(roads, starts)
    numbers = lambda table, *names: [table.column(name).to_numpy() for name in names]
    start_lon, start_lat, lon0, lat0 = numbers(starts, "node_longitude", "node_latitude", "lon0", "lat0")
    ends = [numbers(roads, f"{end}_longitude", f"{end}_latitude") for end in ("src", "dst")]
    found = []
    for origin in set(zip(lon0.tolist(), lat0.tolist())):
        chosen = np.flatnonzero((lon0 == origin[0]) & (lat0 == origin[1]))
        a, b = (_plane(lon[network.order], lat[network.order], *origin) for lon, lat in ends)
        road, cells = segment_cells(a, b)
        first = np.searchsorted(road, np.arange(len(a) + 1))
        ids, cells = np.unique(cells, return_inverse=True)
        place = _plane(start_lon[chosen], start_lat[chosen], *origin)
        own, own_cells = segment_cells(place, place)
        found += [(chosen[own], budget, own_cells) for budget in network.budgets[chosen[own]].T]
        for some, best in network.searches(chosen):
            for budget in network.budgets[some].T:
                start, node = np.nonzero(best <= budget[:, None])
                way, road = network.roads_from(node)
                start, left = start[way], (budget[start] - best[start, node])[way]
                whole = left >= network.seconds[road]
                met = np.zeros((len(some), len(ids)), bool)
                way, cell = _spread(first[road[whole]], first[road[whole] + 1] - 1)
                met[start[whole][way], cells[cell]] = True
                at, cell = np.nonzero(met)
                found.append((some[at], budget[at], ids[cell]))
                part = ~whole & (left > 0)
                start, road, left = start[part], road[part], left[part]
                way, cell = segment_cells(a[road], a[road] + (left / network.seconds[road])[:, None] * (b[road] - a[road]))
                found.append((some[start[way]], budget[start[way]], cell))
    at, budgets, cells = (np.concatenate([np.zeros(0, np.int64), *part]) for part in (zip(*found) if found else [[]] * 3))
    return pa.table({"store_number": starts.column("store_number").take(pa.array(at)), "budget": budgets, "cell_id": cells})


def reached_cells(sites: DataFrame, edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """(store_number, budget, cell_id) of every cell holding a reached node or the reached part of an edge.

    ``sites`` has store_number, latitude, longitude, its grid's origin (lon0, lat0) and an array
    ``budgets`` of seconds, as many for each site.  Ways are searched once, for the longest; cells
    are found in the same task, so the many nodes on the ways are never stored.  Sites outside
    every state have no grid and no cells.
    """
    sites = sites.select("store_number", "latitude", "longitude", "lon0", "lat0", "budgets").where("lon0 is not null and lat0 is not null")
    places = [f"{end}_{c}" for end in ("src", "dst") for c in ("latitude", "longitude")]
    together = _sites_with_roads(sites, edges, nodes, places)
    return together.applyInArrow(_reached_cells, "store_number string, budget long, cell_id long").distinct()


def drive_time_cells(sites: DataFrame, edges: DataFrame, nodes: DataFrame, minutes: tuple[int, ...]) -> DataFrame:
    """(store_number, drive_time_minutes, cell_id) of every cell that each site reaches in each time.

    Roads are searched once, for the longest time.
    """
    budgets = F.array(*(F.lit(60 * m).cast("long") for m in minutes)).alias("budgets")
    cells = reached_cells(sites.select("store_number", "latitude", "longitude", "lon0", "lat0", budgets), edges, nodes)
    return cells.select("store_number", (F.col("budget") / 60).cast("int").alias("drive_time_minutes"), "cell_id")


def trade_areas(sites: DataFrame, edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Drive-time trade area per site as grid cells, with class, score, minutes and area.

    ``sites`` are site_urbanicity rows (one per store, with grid origin and
    drive_time_minutes).  Sites with no reachable cell keep one row with a null
    cell and status 'unroutable' instead of disappearing.
    """
    s = sites.withColumn("budgets", F.array((F.col("drive_time_minutes") * 60).cast("long")))
    cells = reached_cells(s, edges, nodes).drop("budget").transform(cut)
    counts = cells.groupBy("store_number").agg(F.count(F.lit(1)).alias("_n"))
    attrs = s.select("store_number", "state_fips", "urbanicity_category", "urbanicity_score", "drive_time_minutes")
    routed = (
        attrs.join(cells, "store_number", "left")
        .join(counts, "store_number", "left")
        .withColumn("status", F.when(F.col("cell_id").isNull(), "unroutable").otherwise("ok"))
        .withColumn("area_sqkm", F.coalesce("_n", F.lit(0)) * F.lit(CELL_AREA_KM2))
        .drop("_n")
    )
    return routed.select(
        "store_number", "state_fips", "cell_id", "urbanicity_category", "urbanicity_score",
        "drive_time_minutes", "area_sqkm", "status",
    )
