"""Per-cell feature blocks and the full cell feature matrix.

Every block is an aggregate keyed by (state_fips, cell_id), so the final
assembly is a chain of left joins on one key: each block is hash-partitioned
once on that key and the joins reuse the partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteplan.config import BRANDS, COUNT_MEASURES, MISSING_DISTANCE, POI_CATEGORIES, RATE_MEASURES
from siteplan.functions.distance import in_range
from siteplan.operators import proximity, ranking

CELL = ["state_fips", "cell_id"]


def brand_column(brand: str) -> str:
    """Brand name as a column suffix: case kept, spaces as underscores."""
    return brand.replace(" ", "_")


def brand_distance_column(brand: str) -> str:
    return f"distance_to_{brand.lower().replace(' ', '_')}_miles"


def cell_poi_counts(cover: DataFrame, indexed_pois: DataFrame, categories=POI_CATEGORIES) -> DataFrame:
    """POIs per covered cell and category, zero-filled; POIs outside the cover are not counted."""
    counts = indexed_pois.filter(F.col("cell_id").isNotNull()).groupBy(*CELL).agg(
        *[F.count_if(F.col("poi_category") == c).alias(f"poi_count_{c}") for c in categories]
    )
    out = cover.select(*CELL).join(counts, CELL, "left")
    cols = [F.coalesce(F.col(f"poi_count_{c}"), F.lit(0)).cast("long").alias(f"poi_count_{c}") for c in categories]
    out = out.select(*CELL, *cols)
    total = sum((F.col(f"poi_count_{c}") for c in categories), F.lit(0).cast("long"))
    return out.withColumn("total_poi_count", total.cast("long"))


def cell_competitor_counts(cover: DataFrame, indexed_competitors: DataFrame, brands=BRANDS) -> DataFrame:
    """Competitors per covered cell, in total and per named brand (exact match), zero-filled."""
    counts = indexed_competitors.filter(F.col("cell_id").isNotNull()).groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("total_competitor_count"),
        *[F.count_if(F.col("store_type") == b).alias(f"competitor_count_{brand_column(b)}") for b in brands],
    )
    names = ["total_competitor_count"] + [f"competitor_count_{brand_column(b)}" for b in brands]
    out = cover.select(*CELL).join(counts, CELL, "left")
    return out.select(*CELL, *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names])


def cell_urbanicity(poi_counts: DataFrame, weight: float = 0.4) -> DataFrame:
    """Min-max normalised POI count, score, global decile and class per cell."""
    stats = poi_counts.agg(F.min("total_poi_count").alias("lo"), F.max("total_poi_count").alias("hi")).first()
    lo, hi = stats["lo"], stats["hi"]
    if lo is None or hi == lo:
        norm = F.lit(0.0)
    else:
        norm = (F.col("total_poi_count") - F.lit(lo)).cast("double") / F.lit(float(hi - lo))
    scored = poi_counts.select(*CELL, "total_poi_count").withColumn("total_poi_count_norm", norm)
    scored = scored.withColumn("urbanicity_score", F.lit(weight) * F.col("total_poi_count_norm"))
    tiled = ranking.ntile(
        scored,
        [F.col("urbanicity_score").asc(), F.col("cell_id").asc(), F.col("state_fips").asc()],
        10,
        "urbanicity_decile",
    )
    d = F.col("urbanicity_decile")
    category = F.when(d >= 8, "urban").when(d >= 4, "suburban").otherwise("rural")
    return tiled.withColumn("urbanicity_category", category).select(
        *CELL, "total_poi_count", "total_poi_count_norm", "urbanicity_score", "urbanicity_decile", "urbanicity_category"
    )


def apportion_counts(overlay: DataFrame, demographics: DataFrame, measures=COUNT_MEASURES) -> DataFrame:
    """Area-weighted sums of count measures per overlay cell, rounded to 6 dp and truncated.

    Zones without demographics contribute zero, and their cells still get a row.
    """
    joined = overlay.join(demographics.select("geoid", *measures), "geoid", "left")
    sums = [
        F.round(F.sum(F.coalesce(F.col(m), F.lit(0)) * F.col("intersection_ratio")), 6).cast("long").alias(m)
        for m in measures
    ]
    return joined.groupBy(*CELL).agg(*sums)


def dominant_zone_values(overlay: DataFrame, demographics: DataFrame, rates=RATE_MEASURES) -> DataFrame:
    """Rates of the zone with the largest area share in each cell (ties: smallest geoid).

    A min over a struct keyed by (-share, geoid) is a map-side combinable
    aggregate, so a cell shared by many zones never gathers its rows in one task.
    """
    joined = overlay.join(demographics.select("geoid", *rates), "geoid")
    best = F.min(F.struct((-F.round(F.col("intersection_ratio"), 9)).alias("k"), "geoid", *rates)).alias("b")
    return joined.groupBy(*CELL).agg(best).select(*CELL, "b.geoid", *[F.col(f"b.{r}").alias(r) for r in rates])


def valid_sites(df: DataFrame) -> DataFrame:
    return df.filter(in_range(F.col("latitude"), F.col("longitude")))


def nearest_store_distance(cells: DataFrame, stores: DataFrame) -> DataFrame:
    """Miles from each cell centre to the nearest own store; 999999 when there is none."""
    targets = valid_sites(stores).select(F.col("latitude").alias("t_latitude"), F.col("longitude").alias("t_longitude"))
    probes = cells.select(*CELL, F.col("center_latitude").alias("latitude"), F.col("center_longitude").alias("longitude"))
    near = proximity.nearest(probes, targets, CELL)
    out = cells.select(*CELL).join(near.select(*CELL, "dist_miles"), CELL, "left")
    return out.select(
        *CELL, F.coalesce(F.col("dist_miles"), F.lit(MISSING_DISTANCE)).alias("distance_to_nearest_store_miles")
    )


def nearest_brand_distance(cells: DataFrame, competitors: DataFrame, brands=BRANDS) -> DataFrame:
    """Per cell and named brand, miles to the nearest competitor of that brand (exact name)."""
    wanted = F.array(*[F.lit(b) for b in brands])
    targets = valid_sites(competitors).filter(F.array_contains(wanted, F.col("store_type"))).select(
        F.col("store_type").alias("brand"), F.col("latitude").alias("t_latitude"), F.col("longitude").alias("t_longitude")
    )
    probes = cells.select(
        *CELL,
        F.col("center_latitude").alias("latitude"),
        F.col("center_longitude").alias("longitude"),
        F.explode(wanted).alias("brand"),
    )
    near = proximity.nearest(probes, targets, CELL, group_cols=["brand"])
    wide = near.groupBy(*CELL).agg(
        *[F.min(F.when(F.col("brand") == b, F.col("dist_miles"))).alias(brand_distance_column(b)) for b in brands]
    )
    out = cells.select(*CELL).join(wide, CELL, "left")
    return out.select(
        *CELL,
        *[F.coalesce(F.col(brand_distance_column(b)), F.lit(MISSING_DISTANCE)).alias(brand_distance_column(b)) for b in brands],
    )


def fill_numeric(df: DataFrame, exclude=()) -> DataFrame:
    """Null -> 0 in every long, int, double and float column except ``exclude``."""
    kinds = ("bigint", "int", "double", "float", "smallint", "tinyint")
    subset = [c for c, t in df.dtypes if t in kinds and c not in exclude]
    return df.fillna(0, subset=subset) if subset else df


def assemble_cell_features(
    cover: DataFrame,
    clip: DataFrame,
    poi_counts: DataFrame,
    apportioned: DataFrame,
    dominant: DataFrame,
    competitor_counts: DataFrame,
    store_distance: DataFrame,
    brand_distance: DataFrame,
    urbanicity: DataFrame,
    processed_at: dt.datetime,
) -> DataFrame:
    """Left-join every block onto the covered grid, then zero-fill all but the rates."""
    base = cover.select(*CELL).join(clip.select(*CELL, "resolution", "geometry"), CELL, "left")
    demo = apportioned.join(dominant.drop("geoid"), CELL, "full_outer")
    out = (
        base.join(poi_counts, CELL, "left")
        .join(demo, CELL, "left")
        .join(competitor_counts, CELL, "left")
        .join(store_distance, CELL, "left")
        .join(brand_distance, CELL, "left")
        .join(urbanicity.drop("total_poi_count"), CELL, "left")
        .withColumn("processing_timestamp", F.lit(processed_at).cast("timestamp"))
    )
    out = out.withColumn("resolution", F.coalesce(F.col("resolution"), F.lit(8)).cast("int"))
    for m in COUNT_MEASURES:
        if m not in out.columns:
            out = out.withColumn(m, F.lit(None).cast("long"))
    for r in RATE_MEASURES:
        if r not in out.columns:
            out = out.withColumn(r, F.lit(None).cast("long"))
    return fill_numeric(out, exclude=RATE_MEASURES)
