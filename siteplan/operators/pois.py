"""POI cleaning and profiles, all as native expressions (no Python UDFs)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteplan.config import ADDRESS_KEYS, POI_CATEGORIES
from siteplan.functions.distance import in_range, metres
from siteplan.operators import proximity
from siteplan.operators.components import connected
from siteplan.sources.map import require_rows
from siteplan.sources.tables import materialize

# Any Unicode white space at either end of a tag value.
_EDGE_SPACE = r"^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"


def strip_edges(value: Column) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` strips spaces only)."""
    return F.regexp_replace(value, r"(?U)" + _EDGE_SPACE, "")


def categorize(tags: Column, priority: tuple[str, ...] = POI_CATEGORIES) -> tuple[Column, Column]:
    """First priority key whose stripped value is non-empty: (category, stripped value)."""
    stripped = {k: strip_edges(tags[k]) for k in priority}
    category = F.coalesce(*[F.when(stripped[k] != "", F.lit(k)) for k in priority])
    value = F.coalesce(*[F.when(stripped[k] != "", stripped[k]) for k in priority])
    return category, value


def one_line_address(tags: Column, keys: tuple[str, ...] = ADDRESS_KEYS) -> Column:
    """Non-empty address parts joined by ', ' in order; null when there are none."""
    parts = [F.nullif(tags[k], F.lit("")) for k in keys]
    return F.nullif(F.concat_ws(", ", *parts), F.lit(""))


def clean_pois(raw: DataFrame, ingested_at: dt.datetime) -> DataFrame:
    """Raw POIs to clean POIs: id, name, category, subcategory, address; bad rows dropped."""
    category, sub = categorize(F.col("tags"))
    return (
        raw.filter(in_range(F.col("latitude"), F.col("longitude")))
        .select(
            F.concat(F.lit("poi_"), F.col("osm_id").cast("string")).alias("poi_id"),
            F.col("tags")["name"].alias("name"),
            category.alias("poi_category"),
            sub.alias("poi_subcategory"),
            F.col("latitude").cast("double").alias("latitude"),
            F.col("longitude").cast("double").alias("longitude"),
            one_line_address(F.col("tags")).alias("address"),
            F.col("osm_id").cast("string").alias("osm_id"),
            "osm_type",
            F.lit(ingested_at).cast("timestamp").alias("ingestion_timestamp"),
        )
        .filter(F.col("poi_category").isNotNull())
    )


def poi_cleaning_job(raw: DataFrame, ingested_at: dt.datetime, out_path: str | None = None) -> DataFrame:
    """Silver job: fails on an empty input, writes the clean POI table when a path is given."""
    require_rows(raw, "raw POI input")
    clean = clean_pois(raw, ingested_at)
    if out_path:
        clean.write.mode("overwrite").parquet(out_path)
        return raw.sparkSession.read.parquet(out_path)
    return clean


def deduplicate_pois(pois: DataFrame, within_metres: float = 50.0) -> DataFrame:
    """Every place once, though several map nodes may stand for it.

    POIs are one place if category, subcategory and name are the same but for case
    and outer white space, and they lie ``within_metres`` of each other, directly or
    over others in between.  The smallest osm_id stays, with ``duplicate_count``
    others.  POIs without a name stand for themselves.  ``osm_id`` must be unique.
    """
    label = F.array(*(F.lower(strip_edges(F.col(c))) for c in ("poi_category", "poi_subcategory", "name")))
    rows = pois.withColumns({"_node": F.col("osm_id").cast("long"), "_label": F.when(strip_edges(F.col("name")) != "", label)})
    spot = ["_label", "latitude", "longitude"]
    named = rows.where("_label is not null").select("_node", *spot)
    # Nodes at the very same spot are one row in the search.
    spots = materialize(named.groupBy(*spot).agg(F.min("_node").alias("_spot")), "spots")
    others = spots.select("_label", F.col("_spot").alias("_other"), F.col("latitude").alias("t_latitude"), F.col("longitude").alias("t_longitude"))
    near = proximity.within_radius(spots, others, within_metres / 1600, group_cols=["_label"])  # a little wider
    apart = metres(F.col("latitude"), F.col("longitude"), F.col("t_latitude"), F.col("t_longitude"))
    links = near.where((F.col("_other") < F.col("_spot")) & (apart <= within_metres)).select(F.col("_other").alias("a"), F.col("_spot").alias("b"))
    groups = connected(links).withColumnRenamed("node", "_spot")
    places = named.join(spots, spot).join(groups, "_spot", "left").groupBy(F.coalesce("component_id", "_spot").alias("_node")).count()
    kept = rows.join(places, "_node", "left").where("_label is null or count is not null")
    return kept.withColumn("duplicate_count", F.coalesce(F.col("count") - 1, F.lit(0))).drop("_node", "_label", "count")


def raw_poi_profile(raw: DataFrame) -> DataFrame:
    """Rows; distinct ids and types; rows with coordinates, with tags and without tags."""
    has_tags = F.col("tags").isNotNull() & (F.size(F.col("tags")) > 0)
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("osm_id").alias("distinct_osm_ids"),
        F.count_distinct("osm_type").alias("distinct_osm_types"),
        F.count_if(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("rows_with_coordinates"),
        F.count_if(has_tags).alias("rows_with_tags"),
        F.count_if(~has_tags).alias("rows_without_tags"),
    )


def clean_poi_profile(pois: DataFrame) -> DataFrame:
    """Rows; distinct categories, subcategories and types; rows with a name and an address."""
    return pois.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("poi_category").alias("distinct_categories"),
        F.count_distinct("poi_subcategory").alias("distinct_subcategories"),
        F.count_distinct("osm_type").alias("distinct_osm_types"),
        F.count("name").alias("rows_with_name"),
        F.count("address").alias("rows_with_address"),
    )


def poi_features(pois: DataFrame) -> DataFrame:
    """One GeoJSON Feature text per clean POI."""
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(
            F.lit("Point").alias("type"),
            F.array(F.col("longitude"), F.col("latitude")).alias("coordinates"),
        ).alias("geometry"),
        F.struct("poi_id", "name", "poi_category", "poi_subcategory", "address").alias("properties"),
    )
    return pois.select(F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature"))
