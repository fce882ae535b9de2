"""Equal-area hexagonal grid as column arithmetic.

Each study state has its own grid, centred on the middle of the state's bounding
box.  Points are projected to a cylindrical equal-area plane in km, snapped to
pointy-top hexagons with circumradius ``HEX_SIDE_KM`` (about 0.737 km² per
cell), and given a 64-bit id that packs the resolution and the axial (q, r)
coordinates.  All of it is built-in Spark arithmetic, so indexing a billion
points is a projection, not a UDF call.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from siteplan.config import EARTH_RADIUS_KM, GRID_RESOLUTION, HEX_SIDE_KM

SQRT3 = math.sqrt(3.0)
_OFFSET = 1 << 27
_MASK = (1 << 28) - 1
HEX_AREA_KM2 = 1.5 * SQRT3 * HEX_SIDE_KM**2


def project(lon: Column, lat: Column, lon0: Column, lat0: Column) -> tuple[Column, Column]:
    """Degrees to the state's equal-area plane (km)."""
    c0 = F.cos(F.radians(lat0))
    x = F.lit(EARTH_RADIUS_KM) * F.radians(lon - lon0) * c0
    y = F.lit(EARTH_RADIUS_KM) * (F.sin(F.radians(lat)) - F.sin(F.radians(lat0))) / c0
    return x, y


def unproject(x: Column, y: Column, lon0: Column, lat0: Column) -> tuple[Column, Column]:
    """Plane (km) back to degrees."""
    c0 = F.cos(F.radians(lat0))
    lon = lon0 + F.degrees(x / (F.lit(EARTH_RADIUS_KM) * c0))
    lat = F.degrees(F.asin(y * c0 / F.lit(EARTH_RADIUS_KM) + F.sin(F.radians(lat0))))
    return lon, lat


def axial(x: Column, y: Column, s: float = HEX_SIDE_KM) -> tuple[Column, Column]:
    """Plane point to the axial (q, r) of the hexagon containing it (cube rounding)."""
    a = (F.lit(SQRT3) * x - y) / F.lit(3.0 * s)
    b = F.lit(2.0) * y / F.lit(3.0 * s)
    c = -a - b
    q0, r0, t0 = F.floor(a + 0.5), F.floor(b + 0.5), F.floor(c + 0.5)
    dq, dr, dt = F.abs(q0 - a), F.abs(r0 - b), F.abs(t0 - c)
    fix_q = (dq > dr) & (dq > dt)
    q = F.when(fix_q, -r0 - t0).otherwise(q0)
    r = F.when(fix_q, r0).when(dr > dt, -q0 - t0).otherwise(r0)
    return q.cast("long"), r.cast("long")


def cell_id(q: Column, r: Column, resolution: int = GRID_RESOLUTION) -> Column:
    """Pack resolution and axial coordinates into one bigint."""
    return (
        F.lit(resolution).cast("long") * F.lit(1 << 56)
        + (q + F.lit(_OFFSET)) * F.lit(1 << 28)
        + (r + F.lit(_OFFSET))
    )


def pack_cell(q: np.ndarray, r: np.ndarray) -> np.ndarray:
    """``cell_id`` of axial coordinates in arrays, for searches inside a task."""
    return (GRID_RESOLUTION << 56) + ((q + _OFFSET) << 28) + (r + _OFFSET)


def cell_q(cid: Column) -> Column:
    return F.shiftright(cid, 28).bitwiseAND(F.lit(_MASK)) - F.lit(_OFFSET)


def cell_r(cid: Column) -> Column:
    return cid.bitwiseAND(F.lit(_MASK)) - F.lit(_OFFSET)


def cell_resolution(cid: Column) -> Column:
    return F.shiftright(cid, 56).cast("int")


def center_xy(q: Column, r: Column, s: float = HEX_SIDE_KM) -> tuple[Column, Column]:
    """Plane centre of hexagon (q, r)."""
    return F.lit(s * SQRT3) * (q + r / 2.0), F.lit(1.5 * s) * r


def point_cell(lon: Column, lat: Column, lon0: Column, lat0: Column) -> Column:
    """Cell id of a point on the grid whose origin is (lon0, lat0)."""
    x, y = project(lon, lat, lon0, lat0)
    q, r = axial(x, y)
    return cell_id(q, r)


def cell_center(cid: Column, lon0: Column, lat0: Column) -> tuple[Column, Column]:
    """(longitude, latitude) of a cell centre."""
    cx, cy = center_xy(cell_q(cid), cell_r(cid))
    return unproject(cx, cy, lon0, lat0)


def hexagon_plane(cid: Column) -> Column:
    """Closed ring of the hexagon's six corners in the plane (km), counter-clockwise."""
    cx, cy = center_xy(cell_q(cid), cell_r(cid))
    pts = []
    for i in list(range(6)) + [0]:
        ang = math.radians(30 + 60 * i)
        pts.append(
            F.struct(
                (cx + F.lit(HEX_SIDE_KM * math.cos(ang))).alias("x"),
                (cy + F.lit(HEX_SIDE_KM * math.sin(ang))).alias("y"),
            )
        )
    return F.array(*pts)


def hexagon_degrees(cid: Column, lon0: Column, lat0: Column) -> Column:
    """The unclipped hexagon as a one-polygon geometry in degrees."""

    def back(v: Column) -> Column:
        lon, lat = unproject(v["x"], v["y"], lon0, lat0)
        return F.struct(lon.alias("x"), lat.alias("y"))

    return F.array(F.array(F.transform(hexagon_plane(cid), back)))


def row_of_y(y: Column, s: float = HEX_SIDE_KM) -> Column:
    """Fractional axial row index of a plane y coordinate."""
    return y / F.lit(1.5 * s)


def q_of_x(x: Column, r: Column, s: float = HEX_SIDE_KM) -> Column:
    """Fractional axial column index of a plane x coordinate on row r."""
    return x / F.lit(s * SQRT3) - r / 2.0
