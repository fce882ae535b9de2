"""Named jobs over a folder of landed tables: each takes (spark, folder) and returns a DataFrame.

Jobs that the pipeline persists ("whole jobs") also write their layer under the
layer root and return the rows read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteplan.config import ALL_MEASURES, SelectionRule
from siteplan.functions import geometry as geo
from siteplan.operators import (
    access,
    analysis,
    features,
    outlines,
    pois,
    ranking,
    regions,
    roads,
    scoring,
    site_cleaning as cleaning,
    sites,
    trade_areas,
)
from siteplan.plans.context import Run
from siteplan.sources import census, map as mapsrc, router
from siteplan.sources.tables import cut, intermediate_tables, layer_path, new_run_id, read_layer, read_table, write_layer

CELL = ["state_fips", "cell_id"]


def _run(spark: SparkSession, folder: str | Run, **choices) -> Run:
    """A new run over a folder; a run that is under way goes on, with all it has built so far."""
    return folder if isinstance(folder, Run) else Run(spark, folder, run_id=new_run_id(), **choices)


def _persist(df: DataFrame, spark: SparkSession, name: str, columns: list[str] | None = None) -> DataFrame:
    """Overwrite a layer and return it read back (optionally only some columns)."""
    path = layer_path(spark, name)
    write_layer(df, path, "overwrite")
    back = spark.read.parquet(path)
    return back.select(*columns) if columns else back


# ---- bronze: ingest -----------------------------------------------------------------

def census_response_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid survey responses exploded to one row per block-group data row; the others go to a table of rejects."""
    responses = _run(spark, folder).responses
    _persist(census.rejected_responses(responses), spark, "bronze_census_rejected_responses")
    return census.census_response_rows(responses)


def census_variable_standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Survey codes renamed to measure names and made integers."""
    return census.census_variable_standardize(census_response_rows(spark, folder))


def census_demographics_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze job: latest valid response per county for 2023, standardized, stamped and written."""
    r = _run(spark, folder)
    rejected = census.rejected_responses(r.responses)
    write_layer(rejected.select("response_id", "state_fips", "county_fips", "survey_year", "fetched_at"),
                layer_path(spark, "census_responses_rejected"), "overwrite")
    return _persist(r.demographics, spark, "bronze_census_demographics")


def zone_boundaries_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze job: block-group boundaries with parsed geometry and lineage."""
    r = _run(spark, folder)
    out = census.ingest_boundaries(r.table("zone_bounds"), "block_group", r.run_id, r.run_at)
    return _persist(out, spark, "bronze_census_blockgroups")


def state_boundaries_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze job: state boundaries with parsed geometry and lineage."""
    r = _run(spark, folder)
    out = census.ingest_boundaries(r.table("state_bounds"), "state", r.run_id, r.run_at)
    return _persist(out, spark, "bronze_census_states")


def map_poi_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze job: located map nodes with a POI tag key, written as the raw POI table."""
    return mapsrc.map_poi_extract_job(_run(spark, folder).table("map_nodes"), layer_path(spark, "bronze_osm_pois_raw"))


def poi_node_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Map nodes carrying any default POI tag key; fails when none is kept."""
    return mapsrc.require_rows(mapsrc.filter_poi_nodes(read_table(spark, folder, "map_nodes")), "POI node selection")


def extract_file_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Append the landed map extract files to the download ledger."""
    started = dt.datetime.now(dt.timezone.utc)
    read_table(spark, folder, "map_nodes").count()  # the extract must be readable before it is logged
    ended = dt.datetime.now(dt.timezone.utc)
    return mapsrc.file_ledger(spark, folder, layer_path(spark, "bronze_osm_downloads"), "study_region", started, ended,
                              pattern="map_nodes*.parquet")


def layer_read_checked(spark: SparkSession, folder: str) -> DataFrame:
    """Read the landed map node table by its default name; an empty one is fine."""
    return read_layer(spark, "map_nodes", folder=folder)


def layer_append_schema_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite a layer with stores, append competitors with a new column, read the union back."""
    path = layer_path(spark, "site_layer_demo")
    stores = sites.normalize_sites(read_table(spark, folder, "store_sites"), "store_sites")
    comps = sites.normalize_sites(read_table(spark, folder, "competitor_sites"), "competitor_sites")
    write_layer(stores, path, "overwrite")
    write_layer(comps.withColumn("brand_upper", F.upper("store_type")), path, "append", merge_schema=True)
    return spark.read.option("mergeSchema", "true").parquet(path).select(
        "source", "store_number", "latitude", "longitude", "store_type", "city", "state", "brand_upper"
    )


# ---- silver: POIs -------------------------------------------------------------------

def poi_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Silver job: raw POIs to clean POIs, written as the clean POI table."""
    r = _run(spark, folder)
    return pois.poi_cleaning_job(r.raw_pois, r.run_at, layer_path(spark, "silver_osm_pois"))


def raw_poi_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of the raw POI table: rows, distinct ids and types, rows with coordinates and with tags."""
    return pois.raw_poi_profile(_run(spark, folder).raw_pois)


def clean_poi_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of the clean POI table: rows, distinct categories, subcategories and types, named and addressed rows."""
    return pois.clean_poi_profile(_run(spark, folder).clean_pois)


def poi_geojson_export(spark: SparkSession, folder: str) -> DataFrame:
    """Clean POIs as GeoJSON Feature lines, written as text."""
    feats = pois.poi_features(_run(spark, folder).clean_pois)
    path = layer_path(spark, "export_poi_features")
    feats.write.mode("overwrite").text(path)
    return spark.read.text(path).withColumnRenamed("value", "feature")


def zone_geojson_export(spark: SparkSession, folder: str) -> DataFrame:
    """Block-group boundaries as GeoJSON Feature lines, written as text."""
    zones = read_table(spark, folder, "zone_bounds").filter(F.col("geometry_wkt").isNotNull())
    g = geo.wkt_to_geometry(F.col("geometry_wkt"))
    geom = F.when(F.size(g) == 0, F.lit(None).cast("string")).when(
        geo.wkt_type(F.col("geometry_wkt")) == "POLYGON",
        F.to_json(F.struct(F.lit("Polygon").alias("type"), F.transform(g[0], lambda r: F.transform(r, lambda v: F.array(v["x"], v["y"]))).alias("coordinates"))),
    ).otherwise(
        F.to_json(F.struct(F.lit("MultiPolygon").alias("type"), F.transform(g, lambda p: F.transform(p, lambda r: F.transform(r, lambda v: F.array(v["x"], v["y"])))).alias("coordinates")))
    )
    feature = F.concat(
        F.lit('{"type":"Feature","geometry":'),
        F.coalesce(geom, F.lit("null")),
        F.lit(',"properties":'),
        F.to_json(F.struct("geoid", "name", "state_fips", "county_fips"), {"ignoreNullFields": "false"}),
        F.lit("}"),
    )
    out = zones.select(feature.alias("feature"))
    path = layer_path(spark, "export_zone_features")
    out.write.mode("overwrite").text(path)
    return spark.read.text(path).withColumnRenamed("value", "feature")


# ---- grid and features ---------------------------------------------------------------

def point_cell_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean POI with its state, cell id and cell centre."""
    r = _run(spark, folder)
    return r.indexed_pois.select("poi_id", "poi_category", "state_fips", "cell_id", "center_latitude", "center_longitude")


def region_cell_cover(spark: SparkSession, folder: str, state_fips: str | None = None, state_abbr: str | None = None) -> DataFrame:
    """Cells whose centre lies inside the state chosen by code or abbreviation, or inside each state with zones."""
    return _run(spark, folder, state_fips=state_fips, state_abbr=state_abbr).cover


def cell_clip(spark: SparkSession, folder: str, state_fips: str | None = None, state_abbr: str | None = None) -> DataFrame:
    """Hexagons meeting the chosen state, or each state with zones, clipped to the boundary."""
    return _run(spark, folder, state_fips=state_fips, state_abbr=state_abbr).clip


def zone_area_measure(spark: SparkSession, folder: str) -> DataFrame:
    """Area in km² of every block-group boundary, holes subtracted, in its state's equal-area plane."""
    r = _run(spark, folder)
    return regions.zone_area_measure(r.table("zone_bounds"), r.grids)


def zone_cell_overlay(spark: SparkSession, folder: str) -> DataFrame:
    """Per (block group, cell) overlap, the share of the zone's area that lies in the hexagon."""
    return _run(spark, folder).overlay


def cell_poi_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean POIs per covered cell and category, zero-filled."""
    return _run(spark, folder).poi_counts


def cell_competitor_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Competitor stores per covered cell, in total and per named brand, zero-filled."""
    r = _run(spark, folder)
    return features.cell_competitor_counts(r.cover, r.competitors_indexed)


def cell_demographics_apportion(spark: SparkSession, folder: str) -> DataFrame:
    """Block-group counts spread over cells by area share, summed per cell and truncated."""
    r = _run(spark, folder)
    return features.apportion_counts(r.overlay, r.demographics)


def cell_dominant_zone_values(spark: SparkSession, folder: str) -> DataFrame:
    """Median and per-capita income values of each cell's dominant zone (largest area share)."""
    r = _run(spark, folder)
    return features.dominant_zone_values(r.overlay, r.demographics)


def cell_urbanicity(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised POI score per covered cell with its global decile and urban / suburban / rural class."""
    return _run(spark, folder).urbanicity


def nearest_store_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Miles from each covered cell centre to the nearest own store, with no radius limit."""
    r = _run(spark, folder)
    return features.nearest_store_distance(r.cover, r.store_sites)


def nearest_brand_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Per covered cell, miles to the nearest competitor of each named brand (999999 when absent)."""
    r = _run(spark, folder)
    return features.nearest_brand_distance(r.cover, r.table("competitor_sites"))


CELL_FEATURE_COLUMNS = [
    "state_fips", "cell_id", "resolution", "geometry", "total_population", "male_18_to_24", "female_18_to_24",
    "male_45_to_54", "female_45_to_54", "income_100k_125k", "income_125k_150k", "income_150k_200k",
    "income_200k_plus", "total_households", "bachelors_degree", "masters_degree", "total_poi_count",
    "total_competitor_count", "median_household_income", "distance_to_nearest_store_miles",
    "distance_to_valuemart_miles", "distance_to_quickshop_market_miles", "total_poi_count_norm",
    "urbanicity_score", "urbanicity_decile", "urbanicity_category", "processing_timestamp",
]


def cell_feature_build(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job: the full cell feature matrix, written with every column family."""
    return _persist(_run(spark, folder).cell_features, spark, "gold_cell_features", CELL_FEATURE_COLUMNS)


def cell_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most urban cells."""
    u = _run(spark, folder).urbanicity
    order = [F.col("urbanicity_score").desc(), F.col("cell_id").asc(), F.col("state_fips").asc()]
    top = ranking.leaderboard(u, order, 10)
    return top.select("rank", "state_fips", "cell_id", "total_poi_count", "urbanicity_score", "urbanicity_category")


def top_quantile_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Busy cells: POI count at or above the exact 75th percentile and above zero."""
    return _run(spark, folder).busy_cells.select(
        "state_fips", "cell_id", "total_poi_count", "center_latitude", "center_longitude"
    )


def top_quantile_cells_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Busy cells with a sketch-based 75th percentile, for very large grids."""
    r = _run(spark, folder)
    busy = ranking.top_quantile_approx(r.poi_counts.select(*CELL, "total_poi_count"), "total_poi_count", 0.75, positive_only=True)
    return busy.join(r.cover, CELL).select("state_fips", "cell_id", "total_poi_count", "center_latitude", "center_longitude")


def poi_category_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Clean POIs per category next to the grid's counts, showing POIs lost outside covered cells."""
    r = _run(spark, folder)
    return analysis.poi_category_totals(r.clean_pois, r.poi_counts)


def geometry_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, geometry presence, types, SRID and total area of both boundary layers."""
    r = _run(spark, folder)
    out = None
    for name in ("zone_bounds", "state_bounds"):
        t = r.table(name).select("state_fips", "geometry_wkt")
        g = t.withColumn("geometry", geo.wkt_to_geometry(F.col("geometry_wkt"))).join(
            r.grids.select("state_fips", "lon0", "lat0"), "state_fips", "left"
        )
        area = regions.geometry_area_sqkm(F.col("geometry"), F.col("lon0"), F.col("lat0"))
        prof = g.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("geometry_wkt").alias("non_null_geometries"),
            F.count_if(F.col("geometry_wkt").isNotNull() & (F.size(geo.all_vertices(F.col("geometry"))) == 0)).alias("empty_geometries"),
            F.array_sort(F.collect_set(geo.wkt_type(F.col("geometry_wkt")))).alias("geometry_types"),
            F.sum(area).alias("total_area_sqkm"),
        ).select(F.lit(name).alias("layer"), "rows", "non_null_geometries", "empty_geometries", "geometry_types",
                 F.lit(4326).alias("srid"), "total_area_sqkm")
        out = prof if out is None else out.unionByName(prof)
    return out


def poi_density_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Clean POIs per block group and per km² of its area."""
    r = _run(spark, folder)
    zones = sites.zone_polygons(r.table("zone_bounds"))
    zones = zones.join(r.grids.select("state_fips", "lon0", "lat0"), "state_fips", "left")
    located = sites.locate_in_zones(r.clean_pois.select("latitude", "longitude"), r.table("zone_bounds"))
    counts = located.filter(F.col("geoid").isNotNull()).groupBy("geoid").agg(F.count(F.lit(1)).alias("poi_count"))
    area = regions.geometry_area_sqkm(F.col("geometry"), F.col("lon0"), F.col("lat0"))
    base = zones.select("geoid", area.alias("area_sqkm"))
    out = base.join(counts, "geoid", "left").withColumn("poi_count", F.coalesce("poi_count", F.lit(0)).cast("long"))
    dens = F.when(F.col("area_sqkm") != 0, F.col("poi_count") / F.col("area_sqkm"))
    return out.select("geoid", "poi_count", "area_sqkm", dens.alias("pois_per_sqkm"))


def zone_demographics_join(spark: SparkSession, folder: str) -> DataFrame:
    """Block-group boundaries joined to standardized demographics by composite geography code."""
    return _run(spark, folder).zones_demo


def zone_sales_potential(spark: SparkSession, folder: str) -> DataFrame:
    """The fixed sales formula applied to every block group with demographics."""
    r = _run(spark, folder)
    zd = r.zones_demo.withColumn("geometry", geo.wkt_to_geometry(F.col("geometry_wkt")))
    located = sites.locate_in_zones(r.clean_pois.select("latitude", "longitude"), r.table("zone_bounds"))
    counts = located.filter(F.col("geoid").isNotNull()).groupBy("geoid").agg(F.count(F.lit(1)).alias("total_poi_count"))
    mx, my = geo.first_ring_mean(F.col("geometry"))
    probes = zd.select("geoid", my.alias("latitude"), mx.alias("longitude")).filter(F.col("latitude").isNotNull())
    comp = features.valid_sites(r.table("competitor_sites")).filter(F.col("store_type").isin("ValueMart", "QuickShop Market"))
    targets = comp.select(F.col("store_type").alias("brand"), F.col("latitude").alias("t_latitude"), F.col("longitude").alias("t_longitude"))
    near = features.proximity.nearest(
        probes.withColumn("brand", F.explode(F.array(F.lit("ValueMart"), F.lit("QuickShop Market")))), targets, ["geoid"], group_cols=["brand"]
    )
    dist = near.groupBy("geoid").agg(
        F.min(F.when(F.col("brand") == "ValueMart", F.col("dist_miles"))).alias("distance_to_valuemart_miles"),
        F.min(F.when(F.col("brand") == "QuickShop Market", F.col("dist_miles"))).alias("distance_to_quickshop_market_miles"),
    )
    base = zd.select("geoid", *ALL_MEASURES).join(counts, "geoid", "left").withColumn(
        "total_poi_count", F.coalesce("total_poi_count", F.lit(0)).cast("long")
    ).join(dist, "geoid", "left")
    return scoring.predicted_sales(base, r.model).select("geoid", "total_poi_count", "predicted_annual_sales", "predicted_monthly_sales")


def top_quantile_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Block groups whose formula sales reach the exact 75th percentile of all predictions."""
    scored = zone_sales_potential(spark, folder).filter(F.col("predicted_annual_sales").isNotNull()).transform(cut)
    return ranking.top_quantile(scored, "predicted_annual_sales", 0.75)


# ---- sites --------------------------------------------------------------------------

def site_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Store and competitor tables mapped to six standard site columns by accepted column aliases."""
    stores = sites.normalize_sites(read_table(spark, folder, "store_sites"), "store_sites")
    comps = sites.normalize_sites(read_table(spark, folder, "competitor_sites"), "competitor_sites")
    return stores.unionByName(comps)


def site_urbanicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each own store's cell class, score and drive-time budget in minutes."""
    return _run(spark, folder).store_classes.select(
        "store_number", "latitude", "longitude", "state_fips", "cell_id", "urbanicity_category", "urbanicity_score", "drive_time_minutes"
    )


def point_zone_locate(spark: SparkSession, folder: str) -> DataFrame:
    """The block group containing each own store; stores in no zone keep nulls."""
    return sites.point_zone_locate(read_table(spark, folder, "store_sites"), read_table(spark, folder, "zone_bounds"))


def seed_record_format(spark: SparkSession, folder: str) -> DataFrame:
    """Busy cells formatted as 15-field new-store records numbered by busyness."""
    return _run(spark, folder).seeds


def seed_site_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job: candidate sites at busy cell centres, written as the seed site table."""
    return _persist(_run(spark, folder).seeds, spark, "seed_points_expansion")


def seed_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, distinct cities and store types, and bounding box of the generated seed sites."""
    return analysis.seed_summary(_run(spark, folder).seeds)


def near_store_exclusion(spark: SparkSession, folder: str) -> DataFrame:
    """Busy cells with no own store strictly closer than 2 miles."""
    r = _run(spark, folder)
    busy = r.busy_cells.select("state_fips", "cell_id", "total_poi_count", "center_latitude", "center_longitude")
    stores = features.valid_sites(r.store_sites).select(F.col("latitude").alias("t_latitude"), F.col("longitude").alias("t_longitude"))
    return features.proximity.exclude_near(busy, stores, CELL, 2.0, "center_latitude", "center_longitude")


def spaced_site_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy spaced top-5 of busy cells by POI count, away from stores and each other."""
    r = _run(spark, folder)
    busy = r.busy_cells.select("state_fips", "cell_id", F.col("total_poi_count").alias("score"), "center_latitude", "center_longitude")
    chosen = scoring.select_spaced(
        busy, r.store_sites, CELL, "score", "center_latitude", "center_longitude",
        [F.col("cell_id").asc(), F.col("state_fips").asc()], SelectionRule(),
    )
    rows = [(i + 1, c["state_fips"], c["cell_id"], c["score"], c["center_latitude"], c["center_longitude"]) for i, c in enumerate(chosen)]
    return spark.createDataFrame(
        rows, "rank int, state_fips string, cell_id bigint, score bigint, center_latitude double, center_longitude double"
    )


# ---- roads and trade areas -------------------------------------------------------------

def road_edge_build(spark: SparkSession, folder: str) -> DataFrame:
    """Directed road edges with travel seconds from the drivable map ways."""
    return _run(spark, folder).edges


def reachable_road_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Least driving seconds from every own store to each node within its 5-minute budget."""
    r = _run(spark, folder)
    s = r.store_classes.withColumn("budget_seconds", (F.col("drive_time_minutes") * 60).cast("long"))
    return roads.reachable_nodes(s, r.edges, r.table("map_nodes")).select("store_number", "node_id", "seconds")


def trade_area_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Silver job: drive-time trade area per own store as grid cells, written."""
    routed = _run(spark, folder).store_routed
    return _persist(routed, spark, "silver_store_trade_areas", [
        "store_number", "cell_id", "urbanicity_category", "urbanicity_score", "drive_time_minutes", "area_sqkm", "status"
    ])


def trade_area_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Gold job: cell features rolled up to each store's trade area, written."""
    return _persist(_run(spark, folder).store_rollup, spark, "gold_store_trade_area_features", trade_areas.ROLLUP_COLUMNS)


def trade_area_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean area and mean population, POIs, competitors and cells of store trade areas."""
    return analysis.trade_area_summary(_run(spark, folder).store_rollup)


def drive_time_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Own stores per urbanicity class and drive-time budget."""
    return analysis.drive_time_distribution(_run(spark, folder).store_classes)


def router_area_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest good routed area per store; bad responses are quarantined."""
    r = _run(spark, folder)
    write_layer(router.quarantined(r.table("router_responses")), layer_path(spark, "router_responses_quarantine"), "overwrite")
    return _persist(r.router_areas, spark, "silver_routed_trade_areas", router.AREA_COLUMNS)


def drive_time_area_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Routed trade areas per urbanicity class and budget: count and mean area."""
    r = _run(spark, folder)
    return analysis.drive_time_area_summary(r.router_areas, r.store_classes)


def store_trade_area_poi_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean POIs inside each store's routed trade area, per category and in total."""
    r = _run(spark, folder)
    return trade_areas.area_poi_counts(r.router_areas, r.clean_pois)


def store_trade_area_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Population and households inside each routed trade area by area-weighting block groups."""
    r = _run(spark, folder)
    return trade_areas.area_demographics(r.router_areas, r.zones_demo, r.grids)


def store_competitor_pressure(spark: SparkSession, folder: str) -> DataFrame:
    """Competitors within two miles of each own store, in total and per named brand."""
    r = _run(spark, folder)
    return trade_areas.competitor_pressure(r.store_sites, r.table("competitor_sites"), 2.0)


# ---- gold: prediction and selection ---------------------------------------------------

PREDICTION_COLUMNS = trade_areas.ROLLUP_COLUMNS + ["predicted_annual_sales", "predicted_monthly_sales"]


def seed_sales_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Gold job: seed trade areas rolled up, scored, top quartile kept and written."""
    return _persist(_run(spark, folder).seed_predictions, spark, "gold_seed_points_expansion_top_25", PREDICTION_COLUMNS)


def prediction_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, sales range and means of the top-quartile candidate predictions."""
    return analysis.prediction_summary(_run(spark, folder).seed_predictions)


def _candidates(r: Run, min_sales: int = 0, min_population: int = 0, state_fips: str | None = None) -> DataFrame:
    kept = scoring.filter_candidates(r.seed_predictions, min_sales, min_population)
    if state_fips is None:
        return kept
    return kept.join(r.seed_classes.filter(F.col("state_fips") == state_fips).select("store_number"), "store_number", "left_semi")


def candidate_kpis(
    spark: SparkSession, folder: str, min_sales: int = 0, min_population: int = 0, state_fips: str | None = None
) -> DataFrame:
    """Headline figures of the candidate sites after the sales and population filters."""
    return analysis.candidate_kpis(_candidates(_run(spark, folder), min_sales, min_population, state_fips))


def _plan(r: Run, rule: SelectionRule = SelectionRule(), **choices) -> list[dict]:
    return scoring.select_spaced(
        _candidates(r, **choices), r.store_sites, ["store_number"], "predicted_annual_sales", "latitude", "longitude",
        [F.col("store_number").asc()], rule,
    )


def expansion_plan(
    spark: SparkSession,
    folder: str,
    rule: SelectionRule = SelectionRule(),
    min_sales: int = 0,
    min_population: int = 0,
    state_fips: str | None = None,
) -> DataFrame:
    """Flagship: the recommended spaced set of new store locations.

    A planner may choose the number of sites and their spacing (``rule``), the least
    predicted sales and people of a site, and one state.
    """
    r = _run(spark, folder)
    with intermediate_tables(spark):
        chosen = _plan(r, rule, min_sales=min_sales, min_population=min_population, state_fips=state_fips)
    rows = [(i + 1, c["store_number"], c["latitude"], c["longitude"], c["predicted_annual_sales"]) for i, c in enumerate(chosen)]
    return spark.createDataFrame(rows, "rank int, store_number string, latitude double, longitude double, predicted_annual_sales bigint")


#: Spacings in miles that a planner may choose from, to own stores and between new sites.
SPACINGS = [half_miles / 2 for half_miles in range(2, 21)]


def expansion_tradeoff(
    spark: SparkSession, folder: str, min_sales: int = 0, min_population: int = 0, state_fips: str | None = None
) -> DataFrame:
    """Expansion plans of up to 20 sites for every spacing: what each further site adds to predicted sales."""
    r = _run(spark, folder)
    plans = scoring.select_for_spacings(
        _candidates(r, min_sales, min_population, state_fips), r.store_sites, "latitude", "longitude",
        [F.desc("predicted_annual_sales"), F.asc("store_number")], [(e, n) for e in SPACINGS for n in SPACINGS], 20,
    )
    so_far = Window.partitionBy("min_existing_miles", "min_new_miles").orderBy("site_count")
    return plans.select(
        "min_existing_miles", "min_new_miles", "site_count", F.col("store_number").alias("added_store_number"),
        F.sum("predicted_annual_sales").over(so_far).alias("total_predicted_sales"),
        F.avg("predicted_annual_sales").over(so_far).alias("avg_predicted_sales"),
    )


def final_selection_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Number of recommended new locations with their total and mean predicted sales."""
    return expansion_plan(spark, folder).agg(
        F.count("*").alias("location_count"),
        F.sum("predicted_annual_sales").alias("total_predicted_sales"),
        F.avg("predicted_annual_sales").alias("avg_predicted_sales"),
    )


def seed_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """The ten seed sites with the highest predicted annual sales, before any cut."""
    order = [F.desc("predicted_annual_sales"), F.asc("store_number")]
    return ranking.leaderboard(_run(spark, folder).seed_scores, order, 10).select(
        "rank", "store_number", "city", "total_population", "total_poi_count", "distance_to_valuemart_miles",
        "predicted_annual_sales", "predicted_monthly_sales",
    )


def final_selection_save(spark: SparkSession, folder: str) -> DataFrame:
    """Full candidate rows of the chosen sites, replacing the final expansion table."""
    r = _run(spark, folder)
    chosen = _plan(r)
    ids = spark.createDataFrame([(c["store_number"],) for c in chosen], "store_number string")
    rows = r.seed_predictions.join(ids.distinct(), "store_number", "left_semi")
    return _persist(rows, spark, "gold_expansion_locations_final", PREDICTION_COLUMNS)


# ---- store sales analysis ----------------------------------------------------------------

def store_sales_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job: reported sales per store with its class, written as the store sales table."""
    return _persist(_run(spark, folder).store_sales_table, spark, "silver_store_sales")


def store_driver_frame(spark: SparkSession, folder: str) -> DataFrame:
    """One analysis row per reported sale with class, trade-area population, households, POIs and nearby competitors."""
    return _run(spark, folder).driver_frame


def sales_by_urbanicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per urbanicity class: store count, sales range and mean trade-area features, best class first."""
    return analysis.sales_by_urbanicity(_run(spark, folder).driver_frame)


def describe_features(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, standard deviation, minimum, quartiles and maximum of the store driver columns."""
    return analysis.describe_features(_run(spark, folder).driver_frame)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every pair of store driver columns, in long form."""
    return analysis.correlation_matrix(_run(spark, folder).driver_frame)


def sales_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of each driver feature with annual sales and its absolute value."""
    return analysis.sales_correlations(_run(spark, folder).driver_frame)


def top_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """The three features most and three least correlated with sales."""
    return analysis.top_drivers(analysis.sales_correlations(_run(spark, folder).driver_frame))


def network_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Store count, total and mean sales, mean trade-area population and mean position of the network."""
    r = _run(spark, folder)
    return analysis.network_kpis(r.driver_frame, r.store_sites)


def sales_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, minimum, maximum and sample standard deviation of reported annual sales."""
    return analysis.sales_overview(read_table(spark, folder, "store_sales"), read_table(spark, folder, "store_sites"))


NETWORK_EXTRA = ["annual_sales", "address", "zip_code", "area_geojson"]


def _network(r: Run) -> DataFrame:
    sales = r.table("store_sales").filter(F.col("annual_sales").isNotNull()).groupBy("store_number").agg(
        F.max("annual_sales").alias("annual_sales")
    )
    addr = sites.one_per_store(r.store_sites.select("store_number", "latitude", "longitude", "address", "zip_code"))
    bodies = r.table("router_responses").select(
        "request_id", F.get_json_object("body", "$.features[0].geometry").alias("area_geojson")
    )
    areas = r.router_areas.filter(F.col("status") == "ok").join(bodies, "request_id").select("store_number", "area_geojson")
    return (
        sales.join(r.store_rollup, "store_number")
        .join(addr.select("store_number", "address", "zip_code"), "store_number")
        .join(areas, "store_number", "left")
    )


def store_network(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, trade-area features, address and routed area per store, written for maps."""
    net = _network(_run(spark, folder))
    return _persist(net, spark, "store_network", NETWORK_EXTRA + trade_areas.ROLLUP_COLUMNS)


def store_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Every store with reported sales, ranked by them."""
    order = [F.desc("annual_sales"), F.asc("store_number")]
    ranked = ranking.global_row_number(_network(_run(spark, folder)).transform(cut), order, "rank")
    return ranked.select(F.col("rank").cast("long").alias("rank"), "store_number", "city", "annual_sales")


def sales_driver_families(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of store sales with core figures, POI categories and demographic measures."""
    return analysis.sales_driver_families(_network(_run(spark, folder)))


def driver_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Mean trade-area POIs, young adults, high-income households and degree holders per store."""
    return analysis.driver_segments(_network(_run(spark, folder)))


# ---- incremental and streaming jobs -----------------------------------------------------

def _folder_key(folder: str) -> str:
    import hashlib

    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]


def poi_stream_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean POIs incrementally from landed map node files into an append-only sink."""
    from siteplan.streaming.jobs import stream_clean_pois

    base = layer_path(spark, f"silver_osm_pois_stream/{_folder_key(folder)}")
    _run(spark, folder)
    stream_clean_pois(spark, f"{folder.rstrip('/')}/map_nodes*.parquet", f"{base}/data", f"{base}/_checkpoint")
    return spark.read.parquet(f"{base}/data")


def router_area_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the routed trade-area table current as router responses land (restartable stream)."""
    from siteplan.streaming.jobs import current_router_candidates, stream_router_areas

    r = _run(spark, folder)
    base = layer_path(spark, f"routed_areas_stream/{_folder_key(folder)}")
    stream_router_areas(spark, f"{folder.rstrip('/')}/router_responses*.parquet", f"{base}/table", f"{base}/_checkpoint")
    current = current_router_candidates(spark, f"{base}/table")
    return router.latest_areas(current, r.grids).select(*router.AREA_COLUMNS)


def site_selection_run(spark: SparkSession, folder: str) -> DataFrame:
    """Entry point: every layer in order (bronze, silver, gold), one row per layer written.

    All steps share one run, so each stage is built once; its intermediate tables go at the end.
    """
    steps = [
        ("bronze_census_demographics", census_demographics_ingest),
        ("bronze_census_blockgroups", zone_boundaries_ingest),
        ("bronze_census_states", state_boundaries_ingest),
        ("bronze_osm_pois_raw", map_poi_extract),
        ("silver_osm_pois", poi_cleaning),
        ("gold_cell_features", cell_feature_build),
        ("silver_store_trade_areas", trade_area_routing),
        ("silver_routed_trade_areas", router_area_ingest),
        ("gold_store_trade_area_features", trade_area_rollup),
        ("seed_points_expansion", seed_site_generation),
        ("gold_seed_points_expansion_top_25", seed_sales_prediction),
        ("silver_store_sales", store_sales_analysis),
        ("store_network", store_network),
        ("gold_expansion_locations_final", final_selection_save),
    ]
    run = _run(spark, folder)
    with intermediate_tables(spark):
        rows = [(layer, job(spark, run).count()) for layer, job in steps]
    return spark.createDataFrame(rows, "layer string, rows bigint")


# ---- added jobs ---------------------------------------------------------------------------

def store_sales_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in sales for own stores with no reported sales: the formula plus an urbanicity bonus."""
    r = _run(spark, folder)
    reported = r.table("store_sales").filter(F.col("annual_sales").isNotNull()).select("store_number").distinct()
    missing = r.store_rollup.join(reported, "store_number", "left_anti")
    est = scoring.estimate_store_sales(missing, r.model)
    return est.select("store_number", "urbanicity_category", "predicted_annual_sales", "annual_sales", "monthly_sales")


def cell_geojson_export(spark: SparkSession, folder: str) -> DataFrame:
    """Clipped grid cells with their headline features as GeoJSON Feature lines, written as text."""
    cells = _run(spark, folder).cell_features
    props = F.struct(
        "state_fips", F.col("cell_id").cast("string").alias("cell_id"), "total_poi_count", "total_population",
        "total_competitor_count", "urbanicity_score", "urbanicity_category",
    )
    feature = F.concat(
        F.lit('{"type":"Feature","geometry":'),
        F.coalesce(geo.geometry_to_geojson(F.col("geometry")), F.lit("null")),
        F.lit(',"properties":'),
        F.to_json(props, {"ignoreNullFields": "false"}),
        F.lit("}"),
    )
    path = layer_path(spark, "export_cell_features")
    cells.select(feature.alias("feature")).write.mode("overwrite").text(path)
    return spark.read.text(path).withColumnRenamed("value", "feature")


def trade_area_geojson_export(spark: SparkSession, folder: str) -> DataFrame:
    """Own stores' road-routed trade areas as GeoJSON Feature lines, written as text: the outline of all cells together."""
    r = _run(spark, folder)
    cells = r.store_routed.filter(F.col("status") == "ok").join(r.grids.select("state_fips", "lon0", "lat0"), "state_fips")
    properties = ["store_number", "urbanicity_category", "drive_time_minutes", "area_sqkm"]
    shapes = outlines.merged_cells(cells, properties)
    path = layer_path(spark, "export_trade_area_features")
    shapes.select(geo.geojson_feature(F.col("geometry"), *properties)).write.mode("overwrite").text(path)
    return spark.read.text(path).select(
        F.get_json_object("value", "$.properties.store_number").alias("store_number"), F.col("value").alias("feature")
    )


def tract_county_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze job: tracts and counties as the union of their block groups, each level written as a table."""
    r = _run(spark, folder)
    levels = F.array(*(F.struct(F.lit(level).alias("geography_level"), F.left("geoid", F.lit(n)).alias("geoid")) for level, n in (("county", 5), ("tract", 11))))
    zones = r.zones_latest.select(F.explode(levels).alias("area"), geo.wkt_to_geometry(F.col("geometry_wkt")).alias("geometry"))
    zones = zones.select("area.*", "geometry").transform(cut)
    keys = ["geography_level", "geoid"]
    merged = zones.groupBy(*keys).agg(F.count("*").alias("zone_count")).join(outlines.merged_polygons(zones, keys), keys, "left")
    placed = merged.join(r.grids.select(F.col("state_fips").alias("state"), "lon0", "lat0"), F.left("geoid", F.lit(2)) == F.col("state"), "left")
    shape = F.coalesce("geometry", F.array().cast(geo.GEOMETRY))
    area = F.when(F.col("state").isNotNull(), regions.geometry_area_sqkm(shape, F.col("lon0"), F.col("lat0")))
    areas = placed.select("geoid", "geography_level", "zone_count", shape.alias("geometry"), area.alias("area_sqkm")).transform(cut)
    tables = [_persist(areas.filter(F.col("geography_level") == level), spark, f"bronze_{level}_boundaries") for level in ("county", "tract")]
    return tables[0].unionByName(tables[1])


AREA_COLUMNS = ["store_number", "cell_id", "urbanicity_category", "urbanicity_score", "drive_time_minutes", "area_sqkm", "status"]


def seed_trade_area_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Silver job: drive-time trade area of every seed site as grid cells, written."""
    return _persist(_run(spark, folder).seed_routed, spark, "silver_seed_trade_areas", AREA_COLUMNS)


def drive_time_access(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job: people of every grid cell and how long they drive to the nearest own store and competitor, written."""
    r = _run(spark, folder)
    found = access.drive_time_access(r.cell_people, r.all_sites, r.edges, r.table("map_nodes"))
    return _persist(found, spark, "gold_drive_time_access")


def market_share_shift(spark: SparkSession, folder: str, reach_miles: float = 10.0) -> DataFrame:
    """People that each candidate site would win from own stores, from competitors and where nobody serves them."""
    r = _run(spark, folder)
    return access.market_share_shift(r.seed_predictions, r.all_sites, r.cell_people, reach_miles)


def site_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Silver job: own stores and competitors as one clean table; usable sites and rejected records are written."""
    r = _run(spark, folder)
    tables = {"store": r.store_sites.withColumnRenamed("store_number", "site_id"),
              "competitor": r.table("competitor_sites").withColumnRenamed("location_id", "site_id")}
    records = cleaning.checked_records(tables, r.table("state_bounds")).transform(cut)
    _persist(records.where("status = 'rejected'"), spark, "silver_sites_quarantine")
    clean = cleaning.clean_sites(records).transform(cut)
    _persist(clean.where("status != 'rejected'"), spark, "silver_sites")
    return clean
