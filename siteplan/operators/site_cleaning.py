"""One clean table of sites out of several that repeat records, exchange coordinates or spell types differently."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteplan.functions import geometry as geo
from siteplan.operators import regions
from siteplan.operators.pois import strip_edges

#: From best to worst.
STATUSES = ("ok", "mended", "rejected")


def checked_records(tables: dict[str, DataFrame], states: DataFrame) -> DataFrame:
    """Every different record of the site tables with a status, its state and a usable position.

    ``tables`` maps a source's name to its table with site_id, store_type, latitude,
    longitude and state.  A record is 'ok' if its point lies in its own state, 'mended' if
    only the point with latitude and longitude exchanged does, else 'rejected'.  The
    position as landed stays in ``landed_latitude`` and ``landed_longitude``.
    """
    columns = ["site_id", "store_type", "latitude", "longitude", "state"]
    # Records that differ in any landed column count separately when spellings are compared.
    records = reduce(DataFrame.unionByName, (
        table.distinct().select(F.lit(source).alias("source"), *columns) for source, table in tables.items()
    ))
    code = lambda name: F.upper(strip_edges(F.col(name)))
    known = states.groupBy(code("state_abbr").alias("_code")).agg(F.min(F.struct("state_fips", "geometry_wkt")).alias("_s"))
    records = records.withColumn("_code", code("state")).join(known.select("_code", "_s.state_fips"), "_code", "left").drop("_code")

    spot = ["state_fips", "latitude", "longitude"]
    spots = records.select(*spot).dropna().distinct()
    ways = F.array(
        F.struct(F.lit(0).alias("_way"), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon")),
        F.struct(F.lit(1).alias("_way"), F.col("longitude").alias("_lat"), F.col("latitude").alias("_lon")),
    )
    shapes = known.select(F.col("_s.state_fips").alias("_in"), geo.wkt_to_geometry(F.col("_s.geometry_wkt")).alias("geometry")).where("size(geometry) > 0")
    tried = spots.select(*spot, F.explode(ways).alias("_p")).select(*spot, "_p.*")
    inside = regions.locate_points(tried, shapes, ["_in"], regions.TILE_DEG, "_lon", "_lat", "inner").where("_in = state_fips")
    right = inside.groupBy(*spot).agg(F.min(F.struct("_way", "_lat", "_lon")).alias("_right"))
    status = F.when(F.col("_right._way") == 0, STATUSES[0]).when(F.col("_right._way") == 1, STATUSES[1]).otherwise(STATUSES[2])
    return records.join(right, spot, "left").select(
        "source", "site_id", F.nullif(strip_edges(F.col("store_type")), F.lit("")).alias("store_type"),
        F.col("_right._lat").alias("latitude"), F.col("_right._lon").alias("longitude"), "state_fips", status.alias("status"),
        F.col("latitude").alias("landed_latitude"), F.col("longitude").alias("landed_longitude"), "state",
    )


def clean_sites(records: DataFrame) -> DataFrame:
    """One row per source and site_id out of ``checked_records``: the best status, then the smallest position.

    Types of a source that differ only in case take their most frequent spelling.
    """
    rank = F.array_position(F.array(*map(F.lit, STATUSES)), F.col("status"))
    kept = ["latitude", "longitude", "state_fips", "store_type", "status"]
    best = records.groupBy("source", "site_id").agg(F.min(F.struct(rank.alias("_rank"), *kept)).alias("_b"))
    folded = F.lower("store_type").alias("_type")
    spellings = records.where("store_type is not null").groupBy("source", "store_type").count()
    spellings = spellings.groupBy("source", folded).agg(F.min(F.struct(-F.col("count"), "store_type")).alias("_s"))
    sites = best.select("source", "site_id", *(f"_b.{c}" for c in kept)).withColumn("_type", F.lower("store_type")).drop("store_type")
    return sites.join(spellings.select("source", "_type", "_s.store_type"), ["source", "_type"], "left").select(
        "source", "site_id", "store_type", "latitude", "longitude", "state_fips", "status"
    )
