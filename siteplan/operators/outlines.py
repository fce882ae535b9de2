"""Outlines of merged shapes: grid cells to trade areas, block groups to tracts and counties.

Every shape gives its edges, with its inside on their left.  Where two shapes meet,
the same edge runs both ways and cancels out, so Spark removes all inner borders with
one aggregate.  What is left of each merged shape is put together to rings.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteplan.config import HEX_SIDE_KM
from siteplan.functions import geometry as geo
from siteplan.functions import grid

#: Corners of a hexagon from its centre, counter-clockwise, in half widths and half sides.
_CORNERS = ((1, 1), (0, 2), (-1, 1), (-1, -1), (0, -2), (1, -1))


def merged_cells(cells: DataFrame, keys: list[str]) -> DataFrame:
    """The outline of each key's cells together, in degrees: keys and geometry.

    ``cells`` has the keys, different ``cell_id`` and the grid origin (lon0, lat0).
    Whole numbers mark the corners, so that neighbours agree on them exactly.
    """
    q, r = grid.cell_q(F.col("cell_id")), grid.cell_r(F.col("cell_id"))
    corners = [((q * 2 + r + dx).cast("double"), (r * 3 + dy).cast("double")) for dx, dy in _CORNERS]
    edges = F.array(*(_edge(*a, *b) for a, b in zip(corners, corners[1:] + corners[:1])))
    merged = _joined_up(cells.select(*keys, "lon0", "lat0", F.explode(edges).alias("e")), [*keys, "lon0", "lat0"])

    def degrees(corner: Column) -> Column:
        x, y = corner["x"] * (HEX_SIDE_KM * math.sqrt(3) / 2), corner["y"] * (HEX_SIDE_KM / 2)
        lon, lat = grid.unproject(x, y, F.col("lon0"), F.col("lat0"))
        return F.struct(lon.alias("x"), lat.alias("y"))

    return merged.select(*keys, geo.map_vertices(F.col("geometry"), degrees).alias("geometry"))


def merged_polygons(shapes: DataFrame, keys: list[str]) -> DataFrame:
    """The union of each key's polygons, which don't overlap and have equal corners along common borders.

    ``shapes`` has the keys and a geometry; keys without any polygon are left out.
    """

    def ring_edges(ring: Column, place: Column) -> Column:
        inside_left = (geo.ring_signed_area(ring) > 0) == (place == 0)
        return F.transform(
            geo.ring_edges(ring),
            lambda e: F.when(inside_left, _edge(e["a"]["x"], e["a"]["y"], e["b"]["x"], e["b"]["y"])).otherwise(
                _edge(e["b"]["x"], e["b"]["y"], e["a"]["x"], e["a"]["y"])
            ),
        )

    edges = F.flatten(F.flatten(F.transform("geometry", lambda polygon: F.transform(polygon, ring_edges))))
    return _joined_up(shapes.select(*keys, F.explode(edges).alias("e")), keys)


def _edge(ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    """An edge from its smaller end, and whether it runs that way (1) or back (-1)."""
    a, b = F.struct(ax.alias("x"), ay.alias("y")), F.struct(bx.alias("x"), by.alias("y"))
    return F.struct(F.least(a, b).alias("low"), F.greatest(a, b).alias("high"), F.when(a < b, 1).otherwise(-1).alias("way"))


def _joined_up(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Keys and geometry of what the edges enclose; ``e`` is an edge."""
    border = edges.where("e.low <> e.high").groupBy(*keys, "e.low", "e.high").agg(F.sum("e.way").alias("way")).where("way <> 0")
    ends = [F.when(F.col("way") > 0, F.col(a)[c]).otherwise(F.col(b)[c]) for a, b in (("low", "high"), ("high", "low")) for c in "xy"]
    outlines = border.groupBy(*keys).agg(F.collect_list(F.array(*ends)).alias("edges"))
    return outlines.select(*keys, _polygons("edges").alias("geometry"))


@F.udf(returnType=geo.GEOMETRY)
def _polygons(edges):
    return polygons_of([tuple(edge) for edge in edges])


def polygons_of(edges: list[tuple[float, float, float, float]]) -> list:
    """Polygons (outer ring, then holes; closed) of all edges (ax, ay, bx, by) around one merged shape.

    Where a ring touches itself in a point it becomes two.  Edges that lead nowhere are left out.
    """
    rings = [np.array(ring) for ring in _rings(edges)]
    areas = [float(np.sum(r[:-1, 0] * r[1:, 1] - r[1:, 0] * r[:-1, 1])) for r in rings]
    outer = sorted((area, i) for i, area in enumerate(areas) if area > 0)
    polygons = {i: [rings[i]] for _, i in outer}
    for area, ring in zip(areas, rings):
        if area < 0:
            x, y = (ring[0] + ring[1]) / 2  # no other ring has this edge
            around = next((i for _, i in outer if _inside(rings[i], x, y)), None)
            if around is not None:
                polygons[around].append(ring)
    return [[[(float(x), float(y)) for x, y in ring] for ring in polygon] for polygon in polygons.values()]


def _rings(edges):
    onward: dict = {}
    for ax, ay, bx, by in sorted(edges):
        onward.setdefault((ax, ay), []).append((bx, by))
    for start in list(onward):
        while onward[start]:
            path, place, point = [start], {start: 0}, start
            while onward.get(point):
                point = onward[point].pop()
                if point in place:
                    yield [*path[place[point] :], point]
                    for passed in path[place[point] + 1 :]:
                        del place[passed]
                    del path[place[point] + 1 :]
                else:
                    place[point] = len(path)
                    path.append(point)


def _inside(ring: np.ndarray, x: float, y: float) -> bool:
    a, b = ring[:-1], ring[1:]
    crosses = (a[:, 1] > y) != (b[:, 1] > y)
    a, b = a[crosses], b[crosses]
    return bool(np.count_nonzero(x < (b[:, 0] - a[:, 0]) * (y - a[:, 1]) / (b[:, 1] - a[:, 1]) + a[:, 0]) % 2)
