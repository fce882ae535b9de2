"""Externally routed drive-time areas landed as router responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteplan.functions import geometry as geo
from siteplan.operators import regions

AREA_COLUMNS = ["store_number", "request_id", "drive_time_minutes", "geometry", "area_sqkm", "status"]


def first_vertex(geometry: Column) -> Column:
    """The first vertex of a geometry, or null where there is none."""
    return F.get(F.get(F.get(geometry, F.lit(0)), F.lit(0)), F.lit(0))


def parse_responses(responses: DataFrame) -> DataFrame:
    """Each response with its parsed geometry (null unless good) and a ``good`` flag.

    Good means HTTP 200 and a FeatureCollection whose first feature is a
    Polygon or MultiPolygon with a vertex.  The body must be JSON as a whole, with
    nothing behind it.
    """
    # Brackets around the body make text after it an error, or a second value.
    whole = F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]")))
    body = F.when(whole.isNotNull() & F.try_variant_get(whole, "$[1]", "variant").isNull(), F.col("body"))
    kind = F.get_json_object(body, "$.type")
    g = geo.geojson_geometry(F.get_json_object(body, "$.features[0].geometry"))
    parsed = responses.withColumn("geometry", F.when((F.col("status_code") == 200) & (kind == "FeatureCollection"), g))
    ok = first_vertex(F.col("geometry")).isNotNull()
    return parsed.withColumn("good", F.coalesce(ok, F.lit(False)))


def quarantined(responses: DataFrame) -> DataFrame:
    """Responses rejected as errors or non-polygonal, kept aside for inspection."""
    return parse_responses(responses).filter(~F.col("good")).drop("geometry", "good")


def latest_areas(parsed: DataFrame, grids: DataFrame) -> DataFrame:
    """Latest good area per store (requested_at, then request_id), or an 'unroutable' row."""
    good = parsed.filter(F.col("good"))
    best = good.groupBy("store_number").agg(
        F.max(F.struct("requested_at", "request_id", "drive_time_minutes", "geometry")).alias("b")
    ).select(
        "store_number",
        F.col("b.request_id").alias("request_id"),
        F.col("b.drive_time_minutes").alias("drive_time_minutes"),
        F.col("b.geometry").alias("geometry"),
    )
    first = first_vertex(F.col("geometry"))
    located = regions.assign_state(
        best.withColumn("_fx", first["x"]).withColumn("_fy", first["y"]), grids, lon="_fx", lat="_fy"
    )
    area = regions.geometry_area_sqkm(F.col("geometry"), F.col("lon0"), F.col("lat0"))
    ok = located.select(
        "store_number", "request_id", "drive_time_minutes", "geometry",
        area.alias("area_sqkm"), F.lit("ok").alias("status"), F.col("state_fips").alias("area_state_fips"),
    )
    stores = parsed.select("store_number").distinct()
    failed = stores.join(best.select("store_number"), "store_number", "left_anti").select(
        "store_number",
        F.lit(None).cast("long").alias("request_id"),
        F.lit(None).cast("int").alias("drive_time_minutes"),
        F.lit(None).cast(geo.GEOMETRY).alias("geometry"),
        F.lit(None).cast("double").alias("area_sqkm"),
        F.lit("unroutable").alias("status"),
        F.lit(None).cast("string").alias("area_state_fips"),
    )
    return ok.unionByName(failed)


def router_area_ingest(responses: DataFrame, grids: DataFrame) -> DataFrame:
    return latest_areas(parse_responses(responses), grids)
