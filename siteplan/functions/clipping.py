"""Planar polygon clipping helpers in numpy.

These run inside Arrow-batched pandas UDFs on one (polygon, cell) or
(polygon, polygon) pair per row; Spark does the candidate search, the joins and
the sums.  Rings arrive flattened: vertex coordinate arrays plus, per ring, its
vertex count, its polygon index and its position inside the polygon (0 =
exterior, >0 = hole).
"""

from __future__ import annotations

import math

import numpy as np

_HEX_ANGLES = np.radians(30.0 + 60.0 * np.arange(6))


def split_rings(xs, ys, lens, polys, parts):
    """Flattened arrays to ``[[exterior, hole, ...], ...]`` of open (n, 2) vertex arrays."""
    out: dict[int, list] = {}
    pos = 0
    for n, p, k in zip(lens, polys, parts):
        n = int(n)
        ring = np.column_stack([np.asarray(xs[pos : pos + n], float), np.asarray(ys[pos : pos + n], float)])
        pos += n
        if len(ring) > 1 and np.all(ring[0] == ring[-1]):
            ring = ring[:-1]
        out.setdefault(int(p), []).append((int(k), ring))
    return [[r for _, r in sorted(rings, key=lambda t: t[0])] for _, rings in sorted(out.items())]


def signed_area(ring: np.ndarray) -> float:
    if len(ring) < 3:
        return 0.0
    x, y = ring[:, 0], ring[:, 1]
    return 0.5 * float(np.dot(x, np.roll(y, -1)) - np.dot(np.roll(x, -1), y))


def hexagon(cx: float, cy: float, s: float) -> np.ndarray:
    """Counter-clockwise open ring of a pointy-top hexagon."""
    return np.column_stack([cx + s * np.cos(_HEX_ANGLES), cy + s * np.sin(_HEX_ANGLES)])


def _clip_half_plane(ring: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Keep the part of ``ring`` left of the directed line a -> b (one Sutherland–Hodgman pass)."""
    if len(ring) == 0:
        return ring
    d = (b[0] - a[0]) * (ring[:, 1] - a[1]) - (b[1] - a[1]) * (ring[:, 0] - a[0])
    nxt = np.roll(ring, -1, axis=0)
    dn = np.roll(d, -1)
    inside = d >= 0
    cross = inside != (dn >= 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        t = np.where(cross, d / (d - dn), 0.0)
    hit = ring + t[:, None] * (nxt - ring)
    out = np.empty((len(ring), 2, 2))
    out[:, 0] = ring
    out[:, 1] = hit
    keep = np.column_stack([inside, cross])
    return out[keep]


def clip_to_convex(ring: np.ndarray, clip: np.ndarray) -> np.ndarray:
    """Sutherland–Hodgman clip of any ring by a convex counter-clockwise ring."""
    out = ring
    for i in range(len(clip)):
        out = _clip_half_plane(out, clip[i], clip[(i + 1) % len(clip)])
        if len(out) == 0:
            break
    return out


def clip_polygons_to_hexagon(polygons, cx: float, cy: float, s: float):
    """Clip polygons (exterior plus holes) to one hexagon: (area, clipped polygons).

    Hexagons are convex, so clipping each ring separately gives the right area
    for any ring shape: exterior area minus hole areas, per polygon.
    """
    hexring = hexagon(cx, cy, s)
    lo = hexring.min(axis=0)
    hi = hexring.max(axis=0)
    area = 0.0
    shapes = []
    for rings in polygons:
        if not rings or len(rings[0]) < 3:
            continue
        ext = rings[0]
        if np.any(ext.max(axis=0) < lo) or np.any(ext.min(axis=0) > hi):
            continue
        clipped_ext = clip_to_convex(ext, hexring)
        a_ext = abs(signed_area(clipped_ext))
        if a_ext <= 0.0:
            continue
        pieces = [clipped_ext]
        a = a_ext
        for hole in rings[1:]:
            if len(hole) < 3:
                continue
            ch = clip_to_convex(hole, hexring)
            ah = abs(signed_area(ch))
            if ah > 0.0:
                a -= ah
                pieces.append(ch)
        area += a
        shapes.append(pieces)
    return area, shapes


def clip_polygons_to_hexagons(polygons, centres: np.ndarray, s: float):
    """Clip polygons to many hexagons: yields (place in ``centres``, area, clipped polygons around that centre).

    Where polygons have many corners, the hexagons are halved again and again, and the
    polygons with them, so that the last steps handle only the few edges near each hexagon.
    """
    waiting = [(polygons, np.arange(len(centres)))]
    while waiting:
        near, which = waiting.pop()
        own = centres[which]
        axis = int(np.argmax(np.ptp(own, axis=0)))
        lower = own[:, axis] <= (own[:, axis].min() + own[:, axis].max()) / 2
        if sum(len(ring) for rings in near for ring in rings) > 60 and not lower.all():
            for part, up in ((which[lower], True), (which[~lower], False)):
                limit = centres[part, axis].max() + s if up else centres[part, axis].min() - s
                halves = [[_clip_at(ring, axis, limit, up) for ring in rings] for rings in near]
                waiting.append(([rings for rings in halves if len(rings[0])], part))
            continue
        for i in which:
            moved = [[ring - centres[i] if len(ring) else ring for ring in rings] for rings in near]
            area, pieces = clip_polygons_to_hexagon(moved, 0.0, 0.0, s)
            # What rounding can leave where a polygon only touches the cell.
            size = max((np.abs(ring).max() for rings in moved for ring in rings if len(ring)), default=0.0) + np.abs(centres[i]).max()
            if area > 8 * np.finfo(float).eps * size * s:
                yield int(i), area, pieces


def _clip_at(ring: np.ndarray, axis: int, limit: float, up: bool) -> np.ndarray:
    """The part of a ring up to a limit on one axis, or from it on."""
    line = np.full((2, 2), limit)
    line[:, 1 - axis] = (0.0, 1.0) if up == (axis == 0) else (1.0, 0.0)
    return _clip_half_plane(ring, *line)


def _orient(ring: np.ndarray, ccw: bool) -> np.ndarray:
    a = signed_area(ring)
    return ring if (a > 0) == ccw else ring[::-1]


def _edges(polygons) -> np.ndarray:
    """All edges (x1, y1, x2, y2), exteriors counter-clockwise and holes clockwise."""
    segs = []
    for rings in polygons:
        for k, ring in enumerate(rings):
            if len(ring) < 3:
                continue
            r = _orient(ring, ccw=(k == 0))
            segs.append(np.column_stack([r, np.roll(r, -1, axis=0)]))
    return np.vstack(segs) if segs else np.zeros((0, 4))


def _inside(px: np.ndarray, py: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Even-odd test of many points against all edges of a polygon set."""
    if len(edges) == 0:
        return np.zeros(len(px), bool)
    ax, ay, bx, by = (edges[:, i][None, :] for i in range(4))
    pxc, pyc = px[:, None], py[:, None]
    straddle = (ay > pyc) != (by > pyc)
    with np.errstate(divide="ignore", invalid="ignore"):
        xat = (bx - ax) * (pyc - ay) / (by - ay) + ax
    return (np.count_nonzero(straddle & (pxc < xat), axis=1) % 2) == 1


def _boundary_inside(edges: np.ndarray, other: np.ndarray, count_shared: bool) -> float:
    """Green's-theorem contribution of the parts of ``edges`` that lie inside ``other``.

    Parts that run along an edge of ``other`` count if ``count_shared`` is set and both
    interiors lie on the same side; edges keep their interior on the left.
    """
    if len(edges) == 0 or len(other) == 0:
        return 0.0
    p = edges[:, None, 0:2]
    r = edges[:, None, 2:4] - p
    c = other[None, :, 0:2]
    sv = other[None, :, 2:4] - c
    denom = r[..., 0] * sv[..., 1] - r[..., 1] * sv[..., 0]
    cp = c - p
    off = cp[..., 0] * r[..., 1] - cp[..., 1] * r[..., 0]
    size, other_size = np.hypot(r[..., 0], r[..., 1]), np.hypot(sv[..., 0], sv[..., 1])
    reach = max(np.abs(edges).max(), np.abs(other).max())
    along = (np.abs(denom) <= 1e-12 * size * other_size) & (np.abs(off) <= 1e-12 * size * reach) & (size > 0) & (other_size > 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        t = (cp[..., 0] * sv[..., 1] - cp[..., 1] * sv[..., 0]) / denom
        u = off / denom
        begin = (cp * r).sum(axis=-1) / size**2
        end = ((cp + sv) * r).sum(axis=-1) / size**2
    ok = ~along & (denom != 0) & (t > 0) & (t < 1) & (u >= 0) & (u <= 1)
    cuts = [np.where(ok, t, np.nan), *(np.where(along & (x > 0) & (x < 1), x, np.nan) for x in (begin, end))]
    m = len(edges)
    ts = np.concatenate([np.zeros((m, 1)), *cuts, np.ones((m, 1))], axis=1)
    ts.sort(axis=1)
    t0, t1 = ts[:, :-1], ts[:, 1:]
    valid = ~np.isnan(t0) & ~np.isnan(t1) & (t1 > t0)
    tm = np.where(valid, (t0 + t1) / 2, 0.0)
    ex, ey = edges[:, 0][:, None], edges[:, 1][:, None]
    dx, dy = (edges[:, 2] - edges[:, 0])[:, None], (edges[:, 3] - edges[:, 1])[:, None]
    mx, my = ex + tm * dx, ey + tm * dy
    inside = np.zeros_like(valid)
    idx = np.nonzero(valid)
    if len(idx[0]):
        inside[idx] = _inside(mx[idx], my[idx], other)
    for i, j in zip(*np.nonzero(along)):
        on = (tm[i] > min(begin[i, j], end[i, j])) & (tm[i] < max(begin[i, j], end[i, j]))
        inside[i, on] = count_shared and end[i, j] > begin[i, j]
    x0, y0 = ex + np.nan_to_num(t0) * dx, ey + np.nan_to_num(t0) * dy
    x1, y1 = ex + np.nan_to_num(t1) * dx, ey + np.nan_to_num(t1) * dy
    cross = x0 * y1 - x1 * y0
    return 0.5 * float(np.sum(np.where(valid & inside, cross, 0.0)))


def intersection_area(polys_a, polys_b) -> float:
    """Area of the intersection of two planar polygon sets (holes allowed, any shape).

    The boundary of A ∩ B is the part of A's boundary inside B plus the part of
    B's boundary inside A, and what both share with their interiors on one side;
    summing the shoelace terms of those pieces gives the area without building the
    intersection polygon.
    """
    ea, eb = _edges(polys_a), _edges(polys_b)
    if len(ea) == 0 or len(eb) == 0:
        return 0.0
    lo_a, hi_a = ea[:, [0, 1]].min(axis=0), ea[:, [0, 1]].max(axis=0)
    lo_b, hi_b = eb[:, [0, 1]].min(axis=0), eb[:, [0, 1]].max(axis=0)
    if np.any(hi_a < lo_b) or np.any(hi_b < lo_a):
        return 0.0
    origin = np.tile(np.maximum(lo_a, lo_b), 2)  # small coordinates keep small areas exact
    ea, eb = ea - origin, eb - origin
    return max(0.0, _boundary_inside(ea, eb, True) + _boundary_inside(eb, ea, False))


def polygons_area(polygons) -> float:
    total = 0.0
    for rings in polygons:
        if not rings:
            continue
        a = abs(signed_area(rings[0]))
        for h in rings[1:]:
            a -= abs(signed_area(h))
        total += a
    return total


def unproject_ring(ring: np.ndarray, lon0: float, lat0: float, radius_km: float) -> list[list[float]]:
    """Plane ring (km) back to a closed list of [lon, lat] in degrees."""
    c0 = math.cos(math.radians(lat0))
    lon = lon0 + np.degrees(ring[:, 0] / (radius_km * c0))
    lat = np.degrees(np.arcsin(np.clip(ring[:, 1] * c0 / radius_km + math.sin(math.radians(lat0)), -1.0, 1.0)))
    pts = np.column_stack([lon, lat])
    if len(pts):
        pts = np.vstack([pts, pts[:1]])
    return pts.tolist()
