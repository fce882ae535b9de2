"""Distance searches between point sets without cross joins.

Both searches are tile equi-joins.  A probe point is exploded over the square
tiles (side = search radius in degrees of latitude) that cover every place within
the radius; targets sit in exactly one tile.  The box is widened in longitude by
``asin(sin(d) / cos(lat))``, the largest longitude change within great-circle
distance ``d``, so the candidate set is a superset of the true neighbours.

``nearest`` repeats the search with growing radii.  A probe whose best hit lies
within the searched radius is final (nothing closer can be outside the box);
the rest go to the next, wider level.

Where nothing is near, wider boxes would hold nearly all targets.  There, tiles are
compared instead of points, from large to small: a tile of targets stays only if it
could hold a nearer one than the nearest tile surely does.  Few tiles stay for each
tile of probes, however many targets lie farther away, and there is no distance cap.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteplan.config import EARTH_RADIUS_MILES
from siteplan.functions.distance import miles
from siteplan.sources.tables import checkpoint_root, cut

MILES_PER_DEG = EARTH_RADIUS_MILES * math.pi / 180.0
NEAREST_LEVELS = (0.5, 4.0, 32.0)

#: Side in degrees of the smallest tiles compared, and how many of them larger ones have on a side.
_FAR_TILE = 4.0 / MILES_PER_DEG
_FAR_SIZES = (64, 8, 1)


def probe_tiles(lat: Column, lon: Column, radius_miles: float, tile_deg: float) -> Column:
    """Array of (tx, ty) tiles covering every point within ``radius_miles`` of (lat, lon)."""
    ang = radius_miles / EARTH_RADIUS_MILES
    dlat = math.degrees(ang)
    if ang >= math.pi / 2:
        dlon = F.lit(180.0)
    else:
        c = F.cos(F.radians(lat))
        ratio = F.when(c > 0, F.lit(math.sin(ang)) / c).otherwise(F.lit(2.0))
        dlon = F.when(
            (ratio < 1.0) & (F.abs(lat) + dlat < 90.0), F.degrees(F.asin(F.least(F.lit(1.0), ratio)))
        ).otherwise(F.lit(180.0))
    def columns(west: Column, east: Column) -> Column:
        return F.sequence(F.floor(F.greatest(west, F.lit(-180.0)) / tile_deg), F.floor(F.least(east, F.lit(180.0)) / tile_deg))

    # A box that reaches across the 180° meridian goes on at the other side.
    none = F.array().cast("array<bigint>")
    xs = F.array_distinct(
        F.concat(
            columns(lon - dlon, lon + dlon),
            F.when(lon - dlon < -180.0, columns(lon - dlon + 360.0, F.lit(180.0))).otherwise(none),
            F.when(lon + dlon > 180.0, columns(F.lit(-180.0), lon + dlon - 360.0)).otherwise(none),
        )
    )
    lo_y = F.floor(F.greatest(lat - dlat, F.lit(-90.0)) / tile_deg)
    hi_y = F.floor(F.least(lat + dlat, F.lit(90.0)) / tile_deg)
    return F.flatten(
        F.transform(
            xs,
            lambda tx: F.transform(F.sequence(lo_y, hi_y), lambda ty: F.struct(tx.alias("tx"), ty.alias("ty"))),
        )
    )


def tile_size(radius_miles: float) -> float:
    """Tile side in degrees for a search radius: one radius of latitude."""
    return max(radius_miles / MILES_PER_DEG, 1e-6)


def within_radius(
    probes: DataFrame,
    targets: DataFrame,
    radius_miles: float,
    probe_lat: str = "latitude",
    probe_lon: str = "longitude",
    target_lat: str = "t_latitude",
    target_lon: str = "t_longitude",
    group_cols: list[str] | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """All (probe, target) pairs within the radius, with their distance ``dist_miles``.

    Column names of the two sides must not clash apart from ``group_cols``,
    which must match for a pair (for example a brand).
    """
    group_cols = group_cols or []
    tile = tile_size(radius_miles)
    t = targets.withColumn("_tx", F.floor(F.col(target_lon) / tile)).withColumn("_ty", F.floor(F.col(target_lat) / tile))
    p = probes.withColumn("_pt", F.explode(probe_tiles(F.col(probe_lat), F.col(probe_lon), radius_miles, tile)))
    p = p.withColumn("_tx", F.col("_pt.tx")).withColumn("_ty", F.col("_pt.ty")).drop("_pt")
    pairs = p.join(t, [*group_cols, "_tx", "_ty"]).drop("_tx", "_ty")
    d = miles(F.col(probe_lat), F.col(probe_lon), F.col(target_lat), F.col(target_lon))
    pairs = pairs.withColumn("dist_miles", d)
    keep = F.col("dist_miles") <= radius_miles if inclusive else F.col("dist_miles") < radius_miles
    return pairs.filter(keep)


def nearest(
    probes: DataFrame,
    targets: DataFrame,
    probe_keys: list[str],
    probe_lat: str = "latitude",
    probe_lon: str = "longitude",
    target_lat: str = "t_latitude",
    target_lon: str = "t_longitude",
    target_id: str | None = None,
    group_cols: list[str] | None = None,
    levels: tuple[float, ...] = NEAREST_LEVELS,
) -> DataFrame:
    """Nearest target of every probe: ``probe_keys + group_cols + [dist_miles, target_id]``.

    ``probe_keys`` (with ``group_cols``) must identify a probe row.  Ties on
    distance go to the smallest ``target_id``.  Probes with no target in their
    group at all are absent from the result.
    """
    group_cols = group_cols or []
    keys = [*probe_keys, *group_cols]
    tcols = [*group_cols, target_lat, target_lon] + ([target_id] if target_id else [])
    checkpoint_root(probes.sparkSession)
    tgt = targets.select(*tcols).distinct().transform(cut)
    remaining = probes.select(*keys, probe_lat, probe_lon).transform(cut)
    order = [F.col("dist_miles")] + ([F.col(target_id)] if target_id else [])
    out_cols = [*keys, "dist_miles"] + ([target_id] if target_id else [])
    found = []
    for radius in levels:
        if remaining.isEmpty():
            break
        pairs = within_radius(remaining, tgt, radius, probe_lat, probe_lon, target_lat, target_lon, group_cols)
        best = pairs.groupBy(*keys).agg(F.min(F.struct(*order)).alias("_b"))
        best = best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in out_cols[len(keys):]]).transform(cut)
        found.append(best)
        remaining = remaining.join(best.select(*keys), keys, "left_anti").transform(cut)
    if not remaining.isEmpty():
        pairs = _far_candidates(remaining, tgt, group_cols, (probe_lat, probe_lon), (target_lat, target_lon))
        best = pairs.groupBy(*keys).agg(F.min(F.struct(*order)).alias("_b"))
        found.append(best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in out_cols[len(keys):]]).transform(cut))
    if not found:
        return probes.sparkSession.createDataFrame([], probes.select(*keys).schema).select(
            *keys, F.lit(None).cast("double").alias("dist_miles"),
            *([F.lit(None).cast(targets.schema[target_id].dataType).alias(target_id)] if target_id else []),
        ).limit(0)
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def _far_candidates(
    probes: DataFrame, targets: DataFrame, group_cols: list[str], probe_at: tuple[str, str], target_at: tuple[str, str]
) -> DataFrame:
    """Probes with all targets that could be their nearest, and ``dist_miles``."""
    group = [F.col(c) for c in group_cols] or [F.lit(0)]
    p = _tiled(probes.withColumn("_g", F.struct(*group)), "_p", *probe_at)
    t = _tiled(targets.withColumn("_g", F.struct(*group)), "_t", *target_at).drop(*group_cols)
    tiles = lambda df, side, size: df.select("_g", *(F.floor(F.col(f"{side}{axis}") / size).alias(f"{side}{axis}") for axis in "xy")).distinct()
    # The globe has a few thousand of the largest tiles, so all of one group's fit into a row.
    largest = _FAR_SIZES[0]
    known = tiles(t, "_t", largest).groupBy("_g").agg(F.collect_list(F.struct("_tx", "_ty")).alias("_all"))
    pairs = tiles(p, "_p", largest).join(known, "_g").select("_g", "_px", "_py", F.explode("_all").alias("_one")).select("_g", "_px", "_py", "_one.*")
    pairs = _could_be_nearest(pairs, largest)
    for larger, size in zip(_FAR_SIZES, _FAR_SIZES[1:]):
        for df, side in ((p, "_p"), (t, "_t")):
            above = [f"{side}{axis}_above" for axis in "xy"]
            own = tiles(df, side, size)
            own = own.withColumns({name: F.floor(F.col(name[:3]) / (larger // size)) for name in above})
            pairs = pairs.withColumnsRenamed(dict(zip((f"{side}x", f"{side}y"), above))).join(own, ["_g", *above]).drop(*above)
        pairs = _could_be_nearest(pairs, size)
    near = p.join(pairs, ["_g", "_px", "_py"]).join(t, ["_g", "_tx", "_ty"])
    return near.withColumn("dist_miles", miles(*(F.col(c) for c in (*probe_at, *target_at))))


def _tiled(points: DataFrame, side: str, lat: str, lon: str) -> DataFrame:
    return points.withColumns({f"{side}x": F.floor(F.col(lon) / _FAR_TILE), f"{side}y": F.floor(F.col(lat) / _FAR_TILE)})


def _could_be_nearest(pairs: DataFrame, size: int) -> DataFrame:
    """Pairs of tiles without those whose targets are all farther than any target of another pair."""
    side = _FAR_TILE * size
    middle = [(F.col(c) + 0.5) * side for c in ("_py", "_px", "_ty", "_tx")]
    # No point is farther from its tile's middle than this.
    reach = 2 * EARTH_RADIUS_MILES * math.asin(min(1.0, math.radians(side) / 2 * math.sqrt(2) / 2))
    away = F.min("_d").over(Window.partitionBy("_g", "_px", "_py"))
    return pairs.withColumn("_d", miles(*middle)).withColumn("_least", away).where(F.col("_d") <= F.col("_least") + 4 * reach + 1e-6).drop("_d", "_least")


def exclude_near(
    candidates: DataFrame,
    sites: DataFrame,
    candidate_keys: list[str],
    radius_miles: float,
    cand_lat: str,
    cand_lon: str,
    site_lat: str = "t_latitude",
    site_lon: str = "t_longitude",
) -> DataFrame:
    """Candidates with no site strictly closer than the radius (exactly at the limit stays)."""
    close = within_radius(
        candidates.select(*candidate_keys, cand_lat, cand_lon),
        sites.select(site_lat, site_lon).distinct(),
        radius_miles,
        cand_lat,
        cand_lon,
        site_lat,
        site_lon,
        inclusive=False,
    ).select(*candidate_keys).distinct()
    return candidates.join(close, candidate_keys, "left_anti")
