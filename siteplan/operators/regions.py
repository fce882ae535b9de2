"""Study areas on the hexagon grid: state grids, point indexing, cover, clip and overlay.

Design for scale:

* Points find their state through an equi-join on 1-degree tiles; the tile
  table is bounded by the number of states, so the planner broadcasts it.
* The region cover is a scanline: each polygon edge is exploded over the grid
  rows it crosses, crossings are sorted per (polygon, row), and cells between
  crossing pairs are generated with ``sequence``.  Work grows with edges + cells,
  not edges x cells.
* Clipping touches only border cells (cells within one circumradius of an
  edge); interior cells get the whole hexagon without any geometry work.  The
  border clip is a numpy helper that gets each polygon once, with its cells.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from siteplan.config import EARTH_RADIUS_KM, HEX_SIDE_KM
from siteplan.functions import clipping
from siteplan.functions import geometry as geo
from siteplan.functions import grid

TILE_DEG = 1.0


def parse_boundaries(df: DataFrame, wkt_col: str = "geometry_wkt") -> DataFrame:
    return df.withColumn("geometry", geo.wkt_to_geometry(F.col(wkt_col)))


def state_grids(states: DataFrame) -> DataFrame:
    """One row per state: parsed geometry, bounding box and grid origin (box centre)."""
    parsed = states.select("state_fips", geo.wkt_to_geometry(F.col("geometry_wkt")).alias("geometry"))
    box = geo.bbox(F.col("geometry"))
    return (
        parsed.filter(F.col("geometry").isNotNull() & (F.size("geometry") > 0))
        .select("state_fips", "geometry", *[v.alias(k) for k, v in box.items()])
        .withColumn("lon0", (F.col("min_x") + F.col("max_x")) / 2.0)
        .withColumn("lat0", (F.col("min_y") + F.col("max_y")) / 2.0)
    )


def study_states(grids: DataFrame, zones: DataFrame, state_fips: str | None = None, state_abbr: str | None = None,
                 states: DataFrame | None = None) -> DataFrame:
    """Pick the study states: by code, by abbreviation, or every state that has zones."""
    if state_fips is not None:
        return grids.filter(F.col("state_fips") == state_fips)
    if state_abbr is not None and states is not None:
        codes = states.filter(F.col("state_abbr") == state_abbr).select("state_fips")
        return grids.join(codes, "state_fips", "left_semi")
    return grids.join(zones.select("state_fips").distinct(), "state_fips", "left_semi")


def _state_tiles(grids: DataFrame) -> DataFrame:
    """1-degree tiles, each with the sorted list of states whose bounding box meets it."""
    entry = F.struct("state_fips", "min_x", "max_x", "min_y", "max_y", "lon0", "lat0")
    return (
        grids.select(
            entry.alias("s"),
            F.explode(F.sequence(F.floor(F.col("min_x") / TILE_DEG), F.floor(F.col("max_x") / TILE_DEG))).alias("tx"),
            F.sequence(F.floor(F.col("min_y") / TILE_DEG), F.floor(F.col("max_y") / TILE_DEG)).alias("tys"),
        )
        .select("s", "tx", F.explode("tys").alias("ty"))
        .groupBy("tx", "ty")
        .agg(F.array_sort(F.collect_list("s")).alias("states"))
    )


def assign_state(points: DataFrame, grids: DataFrame, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Add ``state_fips``, ``lon0``, ``lat0``: the state whose bounding box holds the point.

    Ties go to the smallest state code; points in no box get nulls.
    """
    tiles = F.broadcast(_state_tiles(grids))
    px, py = F.col(lon), F.col(lat)
    keyed = points.withColumn("_tx", F.floor(px / TILE_DEG)).withColumn("_ty", F.floor(py / TILE_DEG))
    joined = keyed.join(tiles, (F.col("_tx") == F.col("tx")) & (F.col("_ty") == F.col("ty")), "left")
    hit = F.try_element_at(
        F.filter(
            F.coalesce(F.col("states"), F.array().cast("array<struct<state_fips:string,min_x:double,max_x:double,min_y:double,max_y:double,lon0:double,lat0:double>>")),
            lambda s: px.between(s["min_x"], s["max_x"]) & py.between(s["min_y"], s["max_y"]),
        ),
        F.lit(1),
    )
    return (
        joined.withColumn("_hit", hit)
        .withColumn("state_fips", F.col("_hit")["state_fips"])
        .withColumn("lon0", F.col("_hit")["lon0"])
        .withColumn("lat0", F.col("_hit")["lat0"])
        .drop("_tx", "_ty", "tx", "ty", "states", "_hit")
    )


def index_points(points: DataFrame, grids: DataFrame, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Add ``state_fips``, ``cell_id`` and the cell centre to every point."""
    placed = assign_state(points, grids, lon, lat)
    cid = grid.point_cell(F.col(lon), F.col(lat), F.col("lon0"), F.col("lat0"))
    placed = placed.withColumn("cell_id", cid)
    clon, clat = grid.cell_center(F.col("cell_id"), F.col("lon0"), F.col("lat0"))
    return placed.withColumn("center_latitude", clat).withColumn("center_longitude", clon)


def _lat_of_row(r: Column, lat0: Column) -> Column:
    _, lat = grid.unproject(F.lit(0.0), F.lit(1.5 * HEX_SIDE_KM) * r, F.lit(0.0), lat0)
    return lat


def cover_cells(polys: DataFrame, keys: list[str]) -> DataFrame:
    """Cells whose centre lies inside each polygon (scanline over grid rows).

    ``polys`` has ``keys``, ``geometry`` (degrees), ``lon0`` and ``lat0``.
    Returns keys, ``cell_id``, ``center_latitude``, ``center_longitude``.
    The inside rule is the even-odd ray test of ``point_in_geometry``.
    """
    rings = F.flatten(F.transform(F.col("geometry"), lambda p: F.transform(p, geo.ring_edges)))
    edges = (
        polys.select(*keys, "lon0", "lat0", F.explode(F.flatten(rings)).alias("e"))
        .filter(F.col("e.a.y") != F.col("e.b.y"))
    )
    _, ylo = grid.project(F.col("lon0"), F.least("e.a.y", "e.b.y"), F.col("lon0"), F.col("lat0"))
    _, yhi = grid.project(F.col("lon0"), F.greatest("e.a.y", "e.b.y"), F.col("lon0"), F.col("lat0"))
    rows = edges.withColumn(
        "r",
        F.explode(
            F.sequence(
                F.floor(grid.row_of_y(ylo)) - 1,
                F.ceil(grid.row_of_y(yhi)) + 1,
            )
        ),
    )
    lat_r = _lat_of_row(F.col("r"), F.col("lat0"))
    ax, ay, bx, by = F.col("e.a.x"), F.col("e.a.y"), F.col("e.b.x"), F.col("e.b.y")
    crossings = (
        rows.withColumn("lat_r", lat_r)
        .filter((ay > F.col("lat_r")) != (by > F.col("lat_r")))
        .withColumn("xc", (bx - ax) * (F.col("lat_r") - ay) / (by - ay) + ax)
        .groupBy(*keys, "lon0", "lat0", "r")
        .agg(F.array_sort(F.collect_list("xc")).alias("xs"))
    )
    spans = crossings.select(
        *keys, "lon0", "lat0", "r",
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.greatest(F.floor(F.size("xs") / 2).cast("int") - 1, F.lit(-1))),
                lambda i: F.struct(F.col("xs")[i * 2].alias("lo"), F.col("xs")[i * 2 + 1].alias("hi")),
            )
        ).alias("span"),
    ).filter(F.col("span").isNotNull())
    x_lo, _ = grid.project(F.col("span.lo"), F.col("lat0"), F.col("lon0"), F.col("lat0"))
    x_hi, _ = grid.project(F.col("span.hi"), F.col("lat0"), F.col("lon0"), F.col("lat0"))
    r = F.col("r")
    cells = spans.withColumn(
        "q",
        F.explode(F.sequence(F.floor(grid.q_of_x(x_lo, r)) - 1, F.ceil(grid.q_of_x(x_hi, r)) + 1)),
    ).withColumn("cell_id", grid.cell_id(F.col("q"), r))
    clon, clat = grid.cell_center(F.col("cell_id"), F.col("lon0"), F.col("lat0"))
    return (
        cells.withColumn("center_longitude", clon)
        .withColumn("center_latitude", clat)
        .filter((F.col("center_longitude") >= F.col("span.lo")) & (F.col("center_longitude") < F.col("span.hi")))
        .select(*keys, "cell_id", "center_latitude", "center_longitude")
        .dropDuplicates([*keys, "cell_id"])
    )


def region_cover(grids: DataFrame) -> DataFrame:
    """Covered cells of each study state with their centres."""
    return cover_cells(grids, ["state_fips"])


def _projected_edges(polys: DataFrame, keys: list[str]) -> DataFrame:
    def proj(v: Column) -> Column:
        x, y = grid.project(v["x"], v["y"], F.col("lon0"), F.col("lat0"))
        return F.struct(x.alias("x"), y.alias("y"))

    plane = geo.map_vertices(F.col("geometry"), proj)
    rings = F.flatten(F.transform(plane, lambda p: F.transform(p, geo.ring_edges)))
    return polys.select(*keys, "lon0", "lat0", F.explode(F.flatten(rings)).alias("e"))


def border_cells(polys: DataFrame, keys: list[str]) -> DataFrame:
    """Cells within one circumradius of any polygon edge: the only cells that need clipping."""
    s = HEX_SIDE_KM
    e = _projected_edges(polys, keys)
    ax, ay, bx, by = F.col("e.a.x"), F.col("e.a.y"), F.col("e.b.x"), F.col("e.b.y")
    rows = e.withColumn(
        "r",
        F.explode(F.sequence(F.floor(grid.row_of_y(F.least(ay, by) - s)), F.ceil(grid.row_of_y(F.greatest(ay, by) + s)))),
    )
    r = F.col("r")
    cand = rows.withColumn(
        "q",
        F.explode(F.sequence(F.floor(grid.q_of_x(F.least(ax, bx) - s, r)), F.ceil(grid.q_of_x(F.greatest(ax, bx) + s, r)))),
    )
    cx, cy = grid.center_xy(F.col("q"), r)
    dx, dy = bx - ax, by - ay
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), ((cx - ax) * dx + (cy - ay) * dy) / len2))).otherwise(0.0)
    px, py = ax + t * dx, ay + t * dy
    near = (cx - px) * (cx - px) + (cy - py) * (cy - py) <= F.lit(s * s * (1 + 1e-9))
    return cand.filter(near).select(*keys, grid.cell_id(F.col("q"), r).alias("cell_id")).distinct()


def _flat_geometry(geom: Column) -> list[Column]:
    """Geometry as flat x / y arrays plus per-ring length, polygon index and ring index."""
    xs = F.flatten(F.flatten(F.transform(geom, lambda p: F.transform(p, lambda r: F.transform(r, lambda v: v["x"])))))
    ys = F.flatten(F.flatten(F.transform(geom, lambda p: F.transform(p, lambda r: F.transform(r, lambda v: v["y"])))))
    lens = F.flatten(F.transform(geom, lambda p: F.transform(p, lambda r: F.size(r))))
    pidx = F.flatten(F.transform(geom, lambda p, i: F.transform(p, lambda r: i)))
    ridx = F.flatten(F.transform(geom, lambda p: F.transform(p, lambda r, j: j)))
    return [xs, ys, lens, pidx, ridx]


def project_geometry(geom: Column, lon0: Column, lat0: Column) -> Column:
    def proj(v: Column) -> Column:
        x, y = grid.project(v["x"], v["y"], lon0, lat0)
        return F.struct(x.alias("x"), y.alias("y"))

    return geo.map_vertices(geom, proj)


def _clip_border(batches, keys: list[str], with_shape: bool):
    """Each polygon's border cells with their part of it."""
    for batch in batches:
        rows, cells, areas, shapes = [], [], [], []
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i].as_py() for name in batch.schema.names if name not in keys}
            polygons = clipping.split_rings(*(row[f"flat{n}"] for n in range(5)))
            centres = np.column_stack([row["x"], row["y"]])
            for at, area, pieces in clipping.clip_polygons_to_hexagons(polygons, centres, HEX_SIDE_KM):
                rows.append(i)
                cells.append(row["cells"][at])
                areas.append(area)
                if with_shape:
                    back = lambda ring: clipping.unproject_ring(ring + centres[at] if len(ring) else ring, row["lon0"], row["lat0"], EARTH_RADIUS_KM)
                    shapes.append([[[{"x": x, "y": y} for x, y in back(ring)] for ring in polygon] for polygon in pieces])
        out = {k: batch.column(k).take(pa.array(rows, pa.int64())) for k in keys}
        out |= {"cell_id": pa.array(cells, pa.int64()), "area_sqkm": pa.array(areas, pa.float64())}
        if with_shape:
            out["geometry"] = pa.array(shapes, to_arrow_type(geo.GEOMETRY))
        yield pa.RecordBatch.from_pydict(out)


def polygon_cells(polys: DataFrame, keys: list[str], with_shape: bool = False) -> DataFrame:
    """Area of every (polygon, cell) intersection with positive area, in km² of the state's plane.

    Interior cells (centre inside, no edge within a circumradius) take the full
    hexagon; border cells are clipped exactly.  With ``with_shape`` the clipped
    shape is returned in degrees as ``geometry``.
    """
    cover = cover_cells(polys, keys).select(*keys, "cell_id")
    border = border_cells(polys, keys)
    interior = cover.join(border, [*keys, "cell_id"], "left_anti")
    inner = polys.select(*keys, "lon0", "lat0").join(interior, keys)
    inner = inner.withColumn("area_sqkm", F.lit(grid.HEX_AREA_KM2))
    if with_shape:
        inner = inner.withColumn("geometry", grid.hexagon_degrees(F.col("cell_id"), F.col("lon0"), F.col("lat0")))
    # One row holds a polygon and all cells on its border: no outline is copied to its cells.
    plane = polys.select(*keys, "lon0", "lat0", project_geometry(F.col("geometry"), F.col("lon0"), F.col("lat0")).alias("pg"))
    flat = plane.select(*keys, "lon0", "lat0", *[c.alias(f"flat{n}") for n, c in enumerate(_flat_geometry(F.col("pg")))])
    x, y = grid.center_xy(grid.cell_q(F.col("cell_id")), grid.cell_r(F.col("cell_id")))
    cells = border.select(*keys, F.struct("cell_id", x.alias("x"), y.alias("y")).alias("c")).groupBy(*keys).agg(F.collect_list("c").alias("c"))
    cells = cells.select(*keys, F.col("c.cell_id").alias("cells"), F.col("c.x").alias("x"), F.col("c.y").alias("y"))
    cols = [*keys, "cell_id", "area_sqkm"] + (["geometry"] if with_shape else [])
    # Few bytes, but much work: a fixed number of tasks keeps them from being merged into one.
    parts = int(polys.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    clipped = flat.join(cells, keys).repartition(parts, *keys).mapInArrow(lambda batches: _clip_border(batches, keys, with_shape), inner.select(*cols).schema)
    return inner.select(*cols).unionByName(clipped)


def geometry_area_sqkm(geom: Column, lon0: Column, lat0: Column) -> Column:
    """Area in km² of a degree geometry, measured in the state's equal-area plane."""
    return geo.geometry_area(project_geometry(geom, lon0, lat0))


def latest_zones(zones: DataFrame) -> DataFrame:
    """One row per geoid: the latest ``ingested_at`` (ties broken by content, so reruns agree)."""
    cols = [c for c in zones.columns if c not in ("geoid", "ingested_at")]
    best = F.max(F.struct(F.col("ingested_at"), *[F.col(c) for c in cols])).alias("b")
    return zones.groupBy("geoid").agg(best).select("geoid", *[F.col(f"b.{c}").alias(c) for c in cols], F.col("b.ingested_at").alias("ingested_at"))


def zone_shapes(zones: DataFrame, grids: DataFrame) -> DataFrame:
    """Latest zone rows with non-empty parsed geometry and their state's grid origin."""
    z = latest_zones(zones).withColumn("geometry", geo.wkt_to_geometry(F.col("geometry_wkt")))
    z = z.filter(F.col("geometry").isNotNull() & (F.size("geometry") > 0))
    return z.join(grids.select("state_fips", "lon0", "lat0"), "state_fips")


def zone_cell_overlay(zones: DataFrame, grids: DataFrame) -> DataFrame:
    """Per (zone, cell) with positive overlap: the share of the zone's area inside the hexagon."""
    shapes = zone_shapes(zones, grids)
    area = shapes.select("geoid", geometry_area_sqkm(F.col("geometry"), F.col("lon0"), F.col("lat0")).alias("zone_area"))
    pieces = polygon_cells(shapes.select("state_fips", "geoid", "geometry", "lon0", "lat0"), ["state_fips", "geoid"])
    return (
        pieces.join(area, "geoid")
        .select(
            "state_fips",
            "cell_id",
            "geoid",
            F.try_divide(F.col("area_sqkm"), F.col("zone_area")).alias("intersection_ratio"),
        )
        .filter(F.col("intersection_ratio").isNotNull())
    )


def cell_clip(grids: DataFrame) -> DataFrame:
    """Each hexagon meeting a state, clipped to the boundary, with resolution and km²."""
    pieces = polygon_cells(grids.select("state_fips", "geometry", "lon0", "lat0"), ["state_fips"], with_shape=True)
    return pieces.select(
        "state_fips",
        "cell_id",
        grid.cell_resolution(F.col("cell_id")).alias("resolution"),
        "area_sqkm",
        "geometry",
    )


def tile_keys(min_x: Column, max_x: Column, min_y: Column, max_y: Column, size: float) -> Column:
    """Array of (tx, ty) tiles of ``size`` degrees that a bounding box meets."""
    return F.flatten(
        F.transform(
            F.sequence(F.floor(min_x / size), F.floor(max_x / size)),
            lambda tx: F.transform(
                F.sequence(F.floor(min_y / size), F.floor(max_y / size)),
                lambda ty: F.struct(tx.alias("tx"), ty.alias("ty")),
            ),
        )
    )


def locate_points(points: DataFrame, polys: DataFrame, poly_cols: list[str], tile: float = 0.05,
                  lon: str = "longitude", lat: str = "latitude", how: str = "left") -> DataFrame:
    """Point-in-polygon join through a tile equi-join, then the exact even-odd test.

    ``polys`` has ``geometry`` plus ``poly_cols``.  A tile that a polygon's bounding box
    meets gets only the edges that a ray from one of its points to the right can cross;
    each point probes only its own tile.
    """
    box = geo.bbox(F.col("geometry"))
    rings = F.flatten(F.transform("geometry", lambda p: F.transform(p, geo.ring_edges)))
    ptiles = polys.select(
        *poly_cols, F.flatten(rings).alias("_e"), F.explode(tile_keys(box["min_x"], box["max_x"], box["min_y"], box["max_y"], tile)).alias("_t")
    )
    # Bounds a little wider than the tile make up for rounding.
    low_x, low_y, high_y = (F.col("_t.tx") - 0.001) * tile, (F.col("_t.ty") - 0.001) * tile, (F.col("_t.ty") + 1.001) * tile
    near = F.filter(
        "_e",
        lambda e: (F.greatest(e["a"]["x"], e["b"]["x"]) >= low_x)
        & (F.greatest(e["a"]["y"], e["b"]["y"]) >= low_y)
        & (F.least(e["a"]["y"], e["b"]["y"]) <= high_y),
    )
    ptiles = ptiles.select(*poly_cols, near.alias("_e"), F.col("_t.tx").alias("_ptx"), F.col("_t.ty").alias("_pty")).where("size(_e) > 0")
    keyed = points.withColumn("_qtx", F.floor(F.col(lon) / tile)).withColumn("_qty", F.floor(F.col(lat) / tile))
    cond = (
        (F.col("_qtx") == F.col("_ptx")) & (F.col("_qty") == F.col("_pty")) & geo.crosses_odd(F.col("_e"), F.col(lon), F.col(lat))
    )
    return keyed.join(ptiles, cond, how).drop("_qtx", "_qty", "_ptx", "_pty", "_e")


def zone_area_measure(zones: DataFrame, grids: DataFrame) -> DataFrame:
    """Every zone row with geometry: km² in its state's plane, holes subtracted."""
    parsed = zones.withColumn("geometry", geo.wkt_to_geometry(F.col("geometry_wkt"))).filter(F.col("geometry").isNotNull())
    joined = parsed.join(grids.select("state_fips", "lon0", "lat0"), "state_fips")
    return joined.select("geoid", geometry_area_sqkm(F.col("geometry"), F.col("lon0"), F.col("lat0")).alias("area_sqkm"))
