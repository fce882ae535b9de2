"""Shared intermediate results of one run over a folder of landed tables.

Each stage is built once per run and, where several later stages read it, cut
from its lineage with a reliable checkpoint in the shared checkpoint folder, so
a lost executor replays one stage instead of the whole pipeline.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteplan.config import DriveTimes, SalesModel, SeedDefaults
from siteplan.operators import access, features, pois, ranking, regions, roads, scoring, sites, trade_areas
from siteplan.sources import census, map as mapsrc, router
from siteplan.session import prepare_session
from siteplan.sources.tables import read_table, cut


class Run:
    """Lazily built stages of the site-selection pipeline for one input folder."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        run_id: str = "run",
        run_at: dt.datetime | None = None,
        survey_year: int = 2023,
        drive_times: DriveTimes = DriveTimes(),
        model: SalesModel = SalesModel(),
        seed_defaults: SeedDefaults = SeedDefaults(),
        state_fips: str | None = None,
        state_abbr: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.run_id = run_id
        self.run_at = run_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
        self.survey_year = survey_year
        self.drive_times = drive_times
        self.model = model
        self.seed_defaults = seed_defaults
        self.state_fips = state_fips
        self.state_abbr = state_abbr
        prepare_session(spark)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    # ---- boundaries and grid -------------------------------------------------
    @cached_property
    def grids(self) -> DataFrame:
        """Every state's parsed geometry and grid origin (states do not grow with data)."""
        return regions.state_grids(self.table("state_bounds")).transform(cut)

    @cached_property
    def study(self) -> DataFrame:
        """The chosen state, or all states that have zones."""
        return regions.study_states(self.grids, self.table("zone_bounds"), self.state_fips, self.state_abbr, self.table("state_bounds"))

    @cached_property
    def cover(self) -> DataFrame:
        return regions.region_cover(self.study).transform(cut)

    @cached_property
    def clip(self) -> DataFrame:
        return regions.cell_clip(self.study)

    @cached_property
    def overlay(self) -> DataFrame:
        return regions.zone_cell_overlay(self.table("zone_bounds"), self.grids).transform(cut)

    # ---- POIs ------------------------------------------------------------------
    @cached_property
    def raw_pois(self) -> DataFrame:
        return mapsrc.extract_raw_pois(self.table("map_nodes"))

    @cached_property
    def clean_pois(self) -> DataFrame:
        return pois.clean_pois(self.raw_pois, self.run_at)

    @cached_property
    def indexed_pois(self) -> DataFrame:
        return regions.index_points(self.clean_pois, self.grids)

    @cached_property
    def poi_counts(self) -> DataFrame:
        return features.cell_poi_counts(self.cover, self.indexed_pois).transform(cut)

    @cached_property
    def urbanicity(self) -> DataFrame:
        return features.cell_urbanicity(self.poi_counts).transform(cut)

    # ---- census ----------------------------------------------------------------
    @cached_property
    def responses(self) -> DataFrame:
        """Survey responses with their bodies read; each is long, so once is enough."""
        return census.parsed_responses(self.table("census_responses")).transform(cut)

    @cached_property
    def demographics(self) -> DataFrame:
        return census.census_demographics(self.responses, self.survey_year, self.run_id, self.run_at)

    @cached_property
    def zones_latest(self) -> DataFrame:
        return regions.latest_zones(self.table("zone_bounds"))

    @cached_property
    def zones_demo(self) -> DataFrame:
        return census.zone_demographics_join(self.zones_latest, self.demographics)

    # ---- competitors and stores -------------------------------------------------
    @cached_property
    def competitors_indexed(self) -> DataFrame:
        comp = features.valid_sites(self.table("competitor_sites"))
        return regions.index_points(comp, self.grids)

    @cached_property
    def store_sites(self) -> DataFrame:
        return self.table("store_sites")

    @cached_property
    def all_sites(self) -> DataFrame:
        """Own stores and competitors of all states with usable coordinates: kind, site_id, latitude and longitude."""
        competitors = self.table("competitor_sites").withColumnRenamed("location_id", "store_number")
        tables = [("store", self.store_sites), ("competitor", competitors)]
        stores, others = (
            sites.one_per_store(features.valid_sites(table).select("store_number", "latitude", "longitude")).select(
                F.lit(kind).alias("kind"), F.col("store_number").alias("site_id"), "latitude", "longitude"
            )
            for kind, table in tables
        )
        return stores.unionByName(others).transform(cut)

    @cached_property
    def cell_people(self) -> DataFrame:
        return access.cell_people(self.cover, self.overlay, self.zones_demo).transform(cut)

    @cached_property
    def cell_features(self) -> DataFrame:
        f = features.assemble_cell_features(
            self.cover,
            self.clip,
            self.poi_counts,
            features.apportion_counts(self.overlay, self.demographics),
            features.dominant_zone_values(self.overlay, self.demographics),
            features.cell_competitor_counts(self.cover, self.competitors_indexed),
            features.nearest_store_distance(self.cover, self.store_sites),
            features.nearest_brand_distance(self.cover, self.table("competitor_sites")),
            self.urbanicity,
            self.run_at,
        )
        return f.transform(cut)

    # ---- sites, roads and trade areas -------------------------------------------
    @cached_property
    def store_classes(self) -> DataFrame:
        norm = sites.normalize_sites(self.store_sites)
        return sites.site_urbanicity(norm, self.grids, self.urbanicity, self.drive_times).transform(cut)

    @cached_property
    def edges(self) -> DataFrame:
        return roads.build_road_edges(self.table("map_ways"), self.table("map_nodes")).transform(cut)

    @cached_property
    def store_routed(self) -> DataFrame:
        return roads.trade_areas(self.store_classes, self.edges, self.table("map_nodes")).transform(cut)

    @cached_property
    def store_rollup(self) -> DataFrame:
        norm = sites.normalize_sites(self.store_sites)
        return trade_areas.trade_area_rollup(self.store_routed, self.cell_features, norm, self.run_at)

    # ---- seeds and candidates ----------------------------------------------------
    @cached_property
    def busy_cells(self) -> DataFrame:
        counts = self.poi_counts.select("state_fips", "cell_id", "total_poi_count")
        busy = ranking.top_quantile(counts, "total_poi_count", 0.75, positive_only=True)
        return busy.join(self.cover.select("state_fips", "cell_id", "center_latitude", "center_longitude"), ["state_fips", "cell_id"])

    @cached_property
    def seeds(self) -> DataFrame:
        return sites.format_seed_sites(self.busy_cells, self.table("zone_bounds"), self.seed_defaults).transform(cut)

    @cached_property
    def seed_classes(self) -> DataFrame:
        norm = sites.normalize_sites(self.seeds)
        return sites.site_urbanicity(norm, self.grids, self.urbanicity, self.drive_times).transform(cut)

    @cached_property
    def seed_routed(self) -> DataFrame:
        return roads.trade_areas(self.seed_classes, self.edges, self.table("map_nodes")).transform(cut)

    @cached_property
    def seed_rollup(self) -> DataFrame:
        norm = sites.normalize_sites(self.seeds)
        return trade_areas.trade_area_rollup(self.seed_routed, self.cell_features, norm, self.run_at).transform(cut)

    @cached_property
    def seed_scores(self) -> DataFrame:
        return scoring.predicted_sales(self.seed_rollup, self.model)

    @cached_property
    def seed_predictions(self) -> DataFrame:
        return ranking.top_quantile(self.seed_scores, "predicted_annual_sales", 0.75).transform(cut)

    # ---- routed areas from an external router -------------------------------------
    @cached_property
    def router_areas(self) -> DataFrame:
        return router.router_area_ingest(self.table("router_responses"), self.grids).transform(cut)

    @cached_property
    def store_sales_table(self) -> DataFrame:
        from siteplan.operators import analysis

        return analysis.store_sales_table(self.store_sites, self.table("store_sales"), self.store_classes, self.run_at)

    @cached_property
    def driver_frame(self) -> DataFrame:
        from siteplan.operators import analysis

        demo = trade_areas.area_demographics(self.router_areas, self.zones_demo, self.grids)
        pc = trade_areas.area_poi_counts(self.router_areas, self.clean_pois)
        pressure = trade_areas.competitor_pressure(self.store_sites, self.table("competitor_sites"), 2.0)
        return analysis.store_driver_frame(self.store_sales_table, demo, pc, pressure).transform(cut)

    def lit_ts(self):
        return F.lit(self.run_at).cast("timestamp")
