"""Site tables: normalisation, class lookup, zone lookup and seed records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteplan.config import DriveTimes, SeedDefaults
from siteplan.functions.distance import in_range
from siteplan.operators import ranking, regions

# Accepted input column names for each standard site column, in preference order.
SITE_ALIASES: dict[str, tuple[str, ...]] = {
    "store_number": ("store_number", "point_id", "id", "location_id"),
    "latitude": ("latitude", "lat", "y"),
    "longitude": ("longitude", "lon", "lng", "x"),
    "store_type": ("store_type", "type", "category"),
    "city": ("city", "municipality"),
    "state": ("state", "region"),
}

SITE_COLUMNS = ["store_number", "latitude", "longitude", "store_type", "city", "state"]


def normalize_sites(df: DataFrame, source: str | None = None) -> DataFrame:
    """Map any site table to six standard columns; rows without coordinates are dropped.

    Each output takes the first input column, in table order, whose name is
    accepted.  A missing or null id becomes a hash of the row's content, so
    reruns give the same id.
    """
    chosen = {}
    for out, names in SITE_ALIASES.items():
        chosen[out] = next((c for c in df.columns if c in names), None)
    if chosen["latitude"] is None or chosen["longitude"] is None:
        raise ValueError("site table has no latitude or longitude column")
    content_id = F.substring(F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns])), 256), 1, 16)
    sid = F.col(chosen["store_number"]).cast("string") if chosen["store_number"] else F.lit(None).cast("string")
    cols = [F.lit(source).cast("string").alias("source")] if source is not None else []
    cols += [
        F.coalesce(sid, content_id).alias("store_number"),
        F.col(chosen["latitude"]).cast("double").alias("latitude"),
        F.col(chosen["longitude"]).cast("double").alias("longitude"),
    ]
    for name in ("store_type", "city", "state"):
        src = chosen[name]
        cols.append((F.col(src).cast("string") if src else F.lit(None).cast("string")).alias(name))
    out = df.select(*cols)
    return out.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def one_per_store(sites: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per store number: the smallest latitude, then longitude (nulls last).

    A struct min is combined map-side, so a store number repeated many times
    never gathers its rows in one task.
    """
    rest = [c for c in (extra or [c for c in sites.columns if c not in ("store_number", "latitude", "longitude")])]
    best = F.min(
        F.struct(
            F.col("latitude").isNull().alias("_ln"), "latitude", F.col("longitude").isNull().alias("_on"), "longitude",
            *rest,
        )
    ).alias("_b")
    return sites.groupBy("store_number").agg(best).select(
        "store_number", "_b.latitude", "_b.longitude", *[F.col(f"_b.{c}").alias(c) for c in rest]
    )


def drive_minutes(category, times: DriveTimes = DriveTimes()):
    return (
        F.when(category == "urban", F.lit(times.urban))
        .when(category == "rural", F.lit(times.rural))
        .otherwise(F.lit(times.suburban))
        .cast("int")
    )


def site_urbanicity(sites: DataFrame, grids: DataFrame, urbanicity: DataFrame, times: DriveTimes = DriveTimes()) -> DataFrame:
    """Class, score and drive-time budget of each site, looked up by its grid cell.

    ``sites`` are normalised rows; they are reduced to one in-range row per
    store.  A site whose cell is not classified gets 'suburban' and 0.0.
    """
    one = one_per_store(sites.filter(in_range(F.col("latitude"), F.col("longitude"))))
    placed = regions.index_points(one, grids).drop("center_latitude", "center_longitude")
    looked = placed.join(
        urbanicity.select("state_fips", "cell_id", "urbanicity_category", "urbanicity_score"),
        ["state_fips", "cell_id"],
        "left",
    )
    cat = F.coalesce(F.col("urbanicity_category"), F.lit("suburban"))
    return looked.select(
        *[c for c in one.columns],
        "state_fips",
        "lon0",
        "lat0",
        "cell_id",
        cat.alias("urbanicity_category"),
        F.coalesce(F.col("urbanicity_score"), F.lit(0.0)).alias("urbanicity_score"),
        drive_minutes(cat, times).alias("drive_time_minutes"),
    )


def zone_polygons(zones: DataFrame) -> DataFrame:
    """Latest zone row per geoid with parsed, non-null geometry."""
    z = regions.latest_zones(zones).withColumn("geometry", regions.geo.wkt_to_geometry(F.col("geometry_wkt")))
    return z.filter(F.col("geometry").isNotNull())


def locate_in_zones(points: DataFrame, zones: DataFrame, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Left point-in-zone join adding geoid, name, state_fips and county_fips (nulls if none)."""
    polys = zone_polygons(zones).select(
        F.col("geoid"), F.col("name").alias("zone_name"), F.col("state_fips").alias("zone_state_fips"),
        F.col("county_fips").alias("zone_county_fips"), "geometry",
    )
    return regions.locate_points(points, polys, ["geoid", "zone_name", "zone_state_fips", "zone_county_fips"], lon=lon, lat=lat)


def point_zone_locate(stores: DataFrame, zones: DataFrame) -> DataFrame:
    pts = stores.select("store_number", "latitude", "longitude").filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    located = locate_in_zones(pts, zones)
    return located.select(
        "store_number", "latitude", "longitude", "geoid",
        F.col("zone_name").alias("name"),
        F.col("zone_state_fips").alias("state_fips"),
        F.col("zone_county_fips").alias("county_fips"),
    )


def format_seed_sites(busy: DataFrame, zones: DataFrame, defaults: SeedDefaults = SeedDefaults()) -> DataFrame:
    """Busy cells to 15-field new-store records, numbered by POI count (descending)."""
    order = [F.col("total_poi_count").desc(), F.col("cell_id").asc(), F.col("state_fips").asc()]
    ranked = ranking.global_row_number(busy, order, "n")
    located = locate_in_zones(ranked, zones, lon="center_longitude", lat="center_latitude")
    n = F.col("n")
    number = (F.lit(defaults.start_number) + n).cast("string")
    city = F.when(F.col("zone_name").contains(","), F.substring_index(F.col("zone_name"), ",", 1)).otherwise(
        F.lit(defaults.default_city)
    )
    phone = F.concat(
        F.lit(f"({defaults.area_code}) "),
        F.lpad((F.lit(800) + n % 200).cast("string"), 3, "0"),
        F.lit("-"),
        F.lpad(((n * 17) % 10000).cast("string"), 4, "0"),
    )
    return located.select(
        number.alias("store_number"),
        F.lit(defaults.store_type).alias("store_type"),
        F.concat(number, F.lit(" " + defaults.street)).alias("address"),
        city.cast("string").alias("city"),
        F.lit(defaults.state).cast("string").alias("state"),
        F.lit(defaults.zip_code).cast("string").alias("zip_code"),
        phone.alias("phone_number"),
        F.col("center_latitude").alias("latitude"),
        F.col("center_longitude").alias("longitude"),
        F.lit(defaults.store_hours).cast("string").alias("store_hours"),
        F.lit(defaults.store_services).alias("store_services"),
        F.lit(defaults.country).alias("country"),
        F.coalesce(F.col("zone_county_fips"), F.lit(defaults.default_county)).cast("string").alias("county"),
        F.lit(defaults.country_code).alias("country_code"),
        F.lit(defaults.geo_accuracy).cast("string").alias("geo_accuracy"),
    )
