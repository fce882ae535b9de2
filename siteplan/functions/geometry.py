"""Column expressions for polygon geometry stored as nested arrays.

A geometry is ``array<array<array<struct<x:double,y:double>>>>``: polygons, each a
list of rings (exterior first, then holes), each a list of vertices with x =
longitude and y = latitude.  Everything here is a built-in Spark expression, so
it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERTEX = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RING = T.ArrayType(VERTEX)
POLYGON = T.ArrayType(RING)
GEOMETRY = T.ArrayType(POLYGON)

_NUM = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"


def wkt_type(wkt: Column) -> Column:
    """Upper-case WKT type keyword, such as POLYGON or MULTIPOLYGON."""
    return F.upper(F.regexp_extract(wkt, r"^\s*([A-Za-z]+)", 1))


def wkt_to_geometry(wkt: Column) -> Column:
    """Parse POLYGON / MULTIPOLYGON WKT into the nested-array geometry.

    ``EMPTY`` gives an empty array, null stays null.  Coordinates become
    ``{"x":..,"y":..}`` objects and parentheses become JSON brackets, so a single
    ``from_json`` call does the parse on the executors.
    """
    kind = wkt_type(wkt)
    body = F.regexp_replace(wkt, r"^\s*[A-Za-z]+\s*", "")
    body = F.regexp_replace(body, rf"({_NUM})\s+({_NUM})(?:\s+{_NUM})*", '{"x":$1,"y":$2}')
    body = F.regexp_replace(body, r"\s+", "")
    body = F.regexp_replace(F.regexp_replace(body, r"\(", "["), r"\)", "]")
    body = F.regexp_replace(body, r"(?<=[\[,:])\+", "")
    body = F.regexp_replace(body, r"(?<=[\[,:]-?)\.", "0.")
    empty = F.upper(F.trim(body)).contains("EMPTY") | (F.trim(body) == "")
    polygon = F.from_json(body, POLYGON)
    multi = F.from_json(body, GEOMETRY)
    return (
        F.when(wkt.isNull(), F.lit(None).cast(GEOMETRY))
        .when(empty, F.array().cast(GEOMETRY))
        .when(kind == "POLYGON", F.array(polygon))
        .when(kind == "MULTIPOLYGON", multi)
    )


def geojson_geometry(geometry_json: Column) -> Column:
    """Parse a GeoJSON Polygon or MultiPolygon object into the nested-array geometry.

    Other geometry types give null.
    """
    kind = F.get_json_object(geometry_json, "$.type")
    coords = F.get_json_object(geometry_json, "$.coordinates")
    as_poly = F.from_json(coords, "array<array<array<double>>>")
    as_multi = F.from_json(coords, "array<array<array<array<double>>>>")

    def ring(r: Column) -> Column:
        return F.transform(r, lambda v: F.struct(v[0].alias("x"), v[1].alias("y")))

    def poly(p: Column) -> Column:
        return F.transform(p, ring)

    return (
        F.when(kind == "Polygon", F.array(poly(as_poly)))
        .when(kind == "MultiPolygon", F.transform(as_multi, poly))
        .otherwise(F.lit(None).cast(GEOMETRY))
    )


def geometry_to_geojson(geom: Column) -> Column:
    """GeoJSON geometry text (Polygon for one polygon, else MultiPolygon); empty or null gives null."""

    def ring(r: Column) -> Column:
        return F.transform(r, lambda v: F.array(v["x"], v["y"]))

    polys = F.transform(geom, lambda p: F.transform(p, ring))
    one = F.struct(F.lit("Polygon").alias("type"), polys[0].alias("coordinates"))
    many = F.struct(F.lit("MultiPolygon").alias("type"), polys.alias("coordinates"))
    return (
        F.when(geom.isNull() | (F.size(geom) == 0), F.lit(None).cast("string"))
        .when(F.size(geom) == 1, F.to_json(one))
        .otherwise(F.to_json(many))
    )


def geojson_feature(geom: Column, *properties: str) -> Column:
    """A GeoJSON Feature as text, with the named columns as properties; nulls stay."""
    return F.concat(
        F.lit('{"type":"Feature","geometry":'),
        F.coalesce(geometry_to_geojson(geom), F.lit("null")),
        F.lit(',"properties":'),
        F.to_json(F.struct(*properties), {"ignoreNullFields": "false"}),
        F.lit("}"),
    )


def all_vertices(geom: Column) -> Column:
    """Flat array of every vertex of every ring."""
    return F.flatten(F.flatten(geom))


def bbox(geom: Column) -> dict[str, Column]:
    """Bounding box of a geometry as min/max x/y expressions."""
    v = all_vertices(geom)
    xs = F.transform(v, lambda p: p["x"])
    ys = F.transform(v, lambda p: p["y"])
    return {
        "min_x": F.array_min(xs),
        "max_x": F.array_max(xs),
        "min_y": F.array_min(ys),
        "max_y": F.array_max(ys),
    }


def ring_edges(ring: Column) -> Column:
    """Consecutive vertex pairs of a ring as ``struct(a, b)``; the closing edge is added if open."""
    n = F.size(ring)
    closed = F.when(
        (n > 1) & ((ring[0]["x"] != F.element_at(ring, -1)["x"]) | (ring[0]["y"] != F.element_at(ring, -1)["y"])),
        F.concat(ring, F.array(ring[0])),
    ).otherwise(ring)
    m = F.size(closed)
    return F.arrays_zip(
        F.slice(closed, 1, F.greatest(m - 1, F.lit(0))).alias("a"),
        F.slice(closed, 2, F.greatest(m - 1, F.lit(0))).alias("b"),
    )


def _crosses(e: Column, px: Column, py: Column) -> Column:
    ax, ay, bx, by = e["a"]["x"], e["a"]["y"], e["b"]["x"], e["b"]["y"]
    straddles = (ay > py) != (by > py)
    x_at = F.try_divide((bx - ax) * (py - ay), by - ay) + ax
    return straddles & (px < x_at)


def point_in_ring(ring: Column, px: Column, py: Column) -> Column:
    """Even-odd ray test; a point on a shared edge belongs to exactly one side."""
    return crosses_odd(ring_edges(ring), px, py)


def crosses_odd(edges: Column, px: Column, py: Column) -> Column:
    """True when a ray from the point to the right crosses an odd number of edges."""
    return (F.size(F.filter(edges, lambda e: _crosses(e, px, py))) % 2) == 1


def point_in_geometry(geom: Column, px: Column, py: Column) -> Column:
    """True when the point is inside an exterior ring and outside that polygon's holes."""
    return F.coalesce(
        F.exists(
            geom,
            lambda p: (F.size(p) > 0)
            & point_in_ring(p[0], px, py)
            & ~F.exists(F.slice(p, 2, F.greatest(F.size(p) - 1, F.lit(0))), lambda h: point_in_ring(h, px, py)),
        ),
        F.lit(False),
    )


def ring_signed_area(ring: Column) -> Column:
    """Shoelace signed area of a ring in its own plane units."""
    return (
        F.aggregate(
            ring_edges(ring),
            F.lit(0.0),
            lambda acc, e: acc + e["a"]["x"] * e["b"]["y"] - e["b"]["x"] * e["a"]["y"],
        )
        / 2.0
    )


def geometry_area(geom: Column) -> Column:
    """Area of a planar geometry: exterior rings minus holes, summed over polygons."""
    per_polygon = F.transform(
        geom,
        lambda p: F.aggregate(
            p,
            F.struct(F.lit(0.0).alias("a"), F.lit(True).alias("first")),
            lambda acc, r: F.struct(
                F.when(acc["first"], acc["a"] + F.abs(ring_signed_area(r)))
                .otherwise(acc["a"] - F.abs(ring_signed_area(r)))
                .alias("a"),
                F.lit(False).alias("first"),
            ),
            lambda acc: acc["a"],
        ),
    )
    return F.aggregate(per_polygon, F.lit(0.0), lambda acc, a: acc + a)


def map_vertices(geom: Column, fn) -> Column:
    """Apply ``fn(vertex) -> struct(x, y)`` to every vertex of a geometry."""
    return F.transform(geom, lambda p: F.transform(p, lambda r: F.transform(r, fn)))


def first_ring_mean(geom: Column) -> tuple[Column, Column]:
    """Mean of the first exterior ring's vertices, closing vertex excluded; null without vertices."""
    ring = F.get(F.get(geom, F.lit(0)), F.lit(0))
    n = F.size(ring)
    first, last = F.get(ring, F.lit(0)), F.try_element_at(ring, F.lit(-1))
    closed = (n > 1) & (first["x"] == last["x"]) & (first["y"] == last["y"])
    pts = F.when(closed, F.slice(ring, 1, n - 1)).otherwise(ring)
    k = F.size(pts)
    mx = F.aggregate(pts, F.lit(0.0), lambda a, v: a + v["x"]) / F.nullif(k, F.lit(0))
    my = F.aggregate(pts, F.lit(0.0), lambda a, v: a + v["y"]) / F.nullif(k, F.lit(0))
    return mx, my
