"""Trade-area roll-ups and per-area measures."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteplan.sources.tables import cut
from pyspark.sql import types as T

from siteplan.config import BRANDS, COUNT_MEASURES, POI_CATEGORIES, RATE_MEASURES
from siteplan.functions import clipping
from siteplan.functions import geometry as geo
from siteplan.functions.distance import in_range, miles
from siteplan.operators import proximity, regions
from siteplan.operators.features import brand_column, fill_numeric
from siteplan.operators.sites import one_per_store

ROLLUP_COLUMNS = [
    "store_number", "latitude", "longitude", "store_type", "city", "state", "drive_time_minutes", "area_sqkm",
    "urbanicity_category", "total_population", "male_18_to_24", "female_18_to_24", "male_45_to_54",
    "female_45_to_54", "income_100k_125k", "income_125k_150k", "income_150k_200k", "income_200k_plus",
    "total_households", "bachelors_degree", "masters_degree", "total_poi_count", "total_competitor_count",
    "median_household_income", "distance_to_nearest_store_miles", "distance_to_valuemart_miles",
    "distance_to_quickshop_market_miles", "urbanicity_score", "cell_count", "population_density",
    "processing_timestamp",
]


def rollup_rules(columns: list[str]) -> dict[str, str]:
    """Roll-up rule per cell-feature column: 'sum', 'mean' or 'min'."""
    rules = {}
    for c in columns:
        if c in COUNT_MEASURES or c.startswith("poi_count_") or c.startswith("competitor_count_") or c in (
            "total_poi_count", "total_competitor_count"
        ):
            rules[c] = "sum"
        elif c in RATE_MEASURES or c == "urbanicity_score":
            rules[c] = "mean"
        elif c.startswith("distance_to_"):
            rules[c] = "min"
    return rules


def trade_area_rollup(routed: DataFrame, cell_features: DataFrame, sites: DataFrame, processed_at: dt.datetime) -> DataFrame:
    """Roll cell features up to each routed site with one rule per column family.

    ``routed`` has store_number, state_fips, cell_id, status, drive_time_minutes,
    area_sqkm, urbanicity_category.  Cells outside the feature grid drop out; an
    area left with no cell disappears.  Site attributes are joined back after
    grouping, so no wide column is carried through the shuffle.
    """
    rules = rollup_rules(cell_features.columns)
    ok = routed.filter(F.col("status") == "ok").select("store_number", "state_fips", "cell_id")
    joined = ok.join(cell_features.select("state_fips", "cell_id", *rules), ["state_fips", "cell_id"])
    aggs = [F.count(F.lit(1)).alias("cell_count")]
    for c, rule in rules.items():
        if rule == "sum":
            aggs.append(F.abs(F.sum(c)).cast("long").alias(c))
        elif rule == "mean":
            aggs.append(F.abs(F.avg(c)).alias(c))
        else:
            aggs.append(F.min(c).alias(c))
    rolled = joined.groupBy("store_number").agg(*aggs)
    area_attrs = routed.filter(F.col("status") == "ok").groupBy("store_number").agg(
        F.first("drive_time_minutes").alias("drive_time_minutes"),
        F.first("area_sqkm").alias("area_sqkm"),
        F.first("urbanicity_category").alias("urbanicity_category"),
    )
    located = sites.filter(in_range(F.col("latitude"), F.col("longitude")))
    site = one_per_store(located.select("store_number", "latitude", "longitude", "store_type", "city", "state"))
    out = rolled.join(area_attrs, "store_number").join(site, "store_number", "left")
    out = fill_numeric(out, exclude=RATE_MEASURES)
    out = out.withColumn("population_density", F.try_divide(F.col("total_population").cast("double"), F.col("area_sqkm")))
    out = out.withColumn("processing_timestamp", F.lit(processed_at).cast("timestamp"))
    first = ["store_number", "latitude", "longitude", "store_type", "city", "state", "drive_time_minutes", "area_sqkm", "urbanicity_category"]
    rest = [c for c in out.columns if c not in first]
    return out.select(*first, *rest)


def area_poi_counts(areas: DataFrame, pois: DataFrame, categories=POI_CATEGORIES) -> DataFrame:
    """Clean POIs inside each routed area (raw degrees as the plane), per category and in total."""
    polys = areas.filter(F.col("status") == "ok").select("store_number", "geometry")
    located = regions.locate_points(pois.select("poi_category", "latitude", "longitude"), polys, ["store_number"], how="inner")
    counts = located.groupBy("store_number").agg(
        *[F.count_if(F.col("poi_category") == c).alias(f"poi_count_{c}") for c in categories]
    )
    out = polys.select("store_number").join(counts, "store_number", "left")
    cols = [F.coalesce(F.col(f"poi_count_{c}"), F.lit(0)).cast("long").alias(f"poi_count_{c}") for c in categories]
    out = out.select("store_number", *cols)
    return out.withColumn("total_poi_count", sum((F.col(f"poi_count_{c}") for c in categories), F.lit(0)).cast("long"))


@F.pandas_udf(T.DoubleType())
def _intersection_area(axs: pd.Series, ays: pd.Series, alen: pd.Series, apol: pd.Series, arng: pd.Series,
                       bxs: pd.Series, bys: pd.Series, blen: pd.Series, bpol: pd.Series, brng: pd.Series) -> pd.Series:
    out = []
    for a in zip(axs, ays, alen, apol, arng, bxs, bys, blen, bpol, brng):
        pa = clipping.split_rings(*a[:5])
        pb = clipping.split_rings(*a[5:])
        out.append(clipping.intersection_area(pa, pb))
    return pd.Series(out, dtype="float64")


_intersection_area = _intersection_area.asNondeterministic()


def area_demographics(areas: DataFrame, zones_demo: DataFrame, grids: DataFrame, tile: float = 0.05) -> DataFrame:
    """Area-weighted population and households inside each routed area.

    Candidate (area, zone) pairs come from a tile equi-join on bounding boxes;
    the exact overlap of each pair is computed in the area's state plane, or its own.
    """
    ok = areas.filter(F.col("status") == "ok").select("store_number", "geometry", F.col("area_state_fips").alias("state_fips"))
    ok = ok.join(grids.select("state_fips", "lon0", "lat0"), "state_fips", "left")
    # Shares are the same in any equal-area plane, so an area outside every state has its own.
    corner = F.get(F.get(F.get("geometry", F.lit(0)), F.lit(0)), F.lit(0))
    ok = ok.withColumns({"lon0": F.coalesce("lon0", corner["x"]), "lat0": F.coalesce("lat0", corner["y"])})
    zd = zones_demo.withColumn("zgeom", geo.wkt_to_geometry(F.col("geometry_wkt"))).filter(
        F.col("zgeom").isNotNull() & (F.size("zgeom") > 0)
    )
    tiled = lambda df, key, shape: df.select(
        key, F.explode(regions.tile_keys(*(geo.bbox(F.col(shape))[side] for side in ("min_x", "max_x", "min_y", "max_y")), tile)).alias("t")
    )
    # Only ids go to the tiles; both shapes join each pair once.
    met = tiled(ok, "store_number", "geometry").join(tiled(zd, "geoid", "zgeom"), "t").select("store_number", "geoid").distinct()
    ag = regions.project_geometry(F.col("geometry"), F.col("lon0"), F.col("lat0"))
    areas = ok.select("store_number", "lon0", "lat0", *[c.alias(f"_a{i}") for i, c in enumerate(regions._flat_geometry(ag))])
    pairs = met.join(areas, "store_number").join(zd.select("geoid", "zgeom", "total_population", "total_households"), "geoid")
    zg = regions.project_geometry(F.col("zgeom"), F.col("lon0"), F.col("lat0"))
    staged = pairs.select(
        "store_number", "geoid", "total_population", "total_households", *[f"_a{i}" for i in range(5)],
        geo.geometry_area(zg).alias("zone_area"),
        *[c.alias(f"_z{i}") for i, c in enumerate(regions._flat_geometry(zg))],
    ).transform(cut)
    inter = staged.select(
        "store_number", "total_population", "total_households", "zone_area",
        _intersection_area(*[F.col(f"_a{i}") for i in range(5)], *[F.col(f"_z{i}") for i in range(5)]).alias("inter"),
    )
    share = F.try_divide(F.col("inter"), F.col("zone_area"))
    inter = inter.withColumn("share", share).filter(F.col("share") > 0)
    sums = inter.groupBy("store_number").agg(
        F.sum(F.coalesce(F.col("total_population"), F.lit(0)) * F.col("share")).alias("total_population"),
        F.sum(F.coalesce(F.col("total_households"), F.lit(0)) * F.col("share")).alias("total_households"),
        F.count(F.lit(1)).alias("zone_count"),
    )
    out = ok.select("store_number").join(sums, "store_number", "left")
    return out.select(
        "store_number",
        F.coalesce(F.col("total_population"), F.lit(0.0)).alias("total_population"),
        F.coalesce(F.col("total_households"), F.lit(0.0)).alias("total_households"),
        F.coalesce(F.col("zone_count"), F.lit(0)).cast("long").alias("zone_count"),
    )


def competitor_pressure(stores: DataFrame, competitors: DataFrame, miles: float = 2.0, brands=BRANDS) -> DataFrame:
    """Competitors within ``miles`` (inclusive) of each store, in total and per named brand."""
    one = one_per_store(stores.filter(in_range(F.col("latitude"), F.col("longitude"))).select("store_number", "latitude", "longitude"))
    comp = competitors.filter(in_range(F.col("latitude"), F.col("longitude"))).select(
        F.col("store_type").alias("brand"), F.col("latitude").alias("t_latitude"), F.col("longitude").alias("t_longitude")
    )
    near = proximity.within_radius(one, comp, miles)
    counts = near.groupBy("store_number").agg(
        F.count(F.lit(1)).alias("competitors_within"),
        *[F.count_if(F.col("brand") == b).alias(f"competitors_within_{brand_column(b)}") for b in brands],
    )
    names = ["competitors_within"] + [f"competitors_within_{brand_column(b)}" for b in brands]
    out = one.select("store_number").join(counts, "store_number", "left")
    return out.select("store_number", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names])


def places_in_areas(routed: DataFrame, stores: DataFrame, places: DataFrame) -> DataFrame:
    """Every place whose cell belongs to a store's routed trade area, with its distance from the store.

    ``routed`` and ``stores`` have one grid cell and one position a row, ``places`` are
    POIs with their state and cell.
    """
    cells = routed.where("status = 'ok'").select("store_number", "state_fips", "cell_id")
    at = stores.select("store_number", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
    near = cells.join(at, "store_number").join(places, ["state_fips", "cell_id"])
    distance = miles(F.col("_lat"), F.col("_lon"), F.col("latitude"), F.col("longitude"))
    return near.select("store_number", "poi_id", "name", "poi_category", "poi_subcategory", distance.alias("miles"))
