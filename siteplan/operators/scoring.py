"""Sales scoring, candidate filters and greedy spaced site selection."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteplan.config import EARTH_RADIUS_MILES, MISSING_DISTANCE, SalesModel, SelectionRule
from siteplan.functions.distance import in_range
from siteplan.operators import proximity
from siteplan.operators.ranking import global_row_number
from siteplan.sources.tables import checkpoint_root, cut


def _distance_term(c: Column) -> Column:
    return F.when(c.isNull() | (c == MISSING_DISTANCE), F.lit(0.0)).otherwise(c.cast("double"))


def predicted_sales(df: DataFrame, model: SalesModel = SalesModel(),
                    valuemart: str = "distance_to_valuemart_miles",
                    quickshop: str = "distance_to_quickshop_market_miles") -> DataFrame:
    """Add ``predicted_annual_sales`` and ``predicted_monthly_sales`` from the fixed formula.

    Terms are summed in order in double precision and truncated toward zero.
    Only the two distances treat null (or the 999999 filler) as 0; any other
    null input makes both outputs null.
    """
    c = F.col
    annual = (
        F.lit(model.base)
        + (c("male_18_to_24") + c("female_18_to_24")).cast("double") * model.young_adults
        + (c("income_100k_125k") + c("income_125k_150k") + c("income_150k_200k") + c("income_200k_plus")).cast("double")
        * model.high_income
        + (c("bachelors_degree") + c("masters_degree")).cast("double") * model.degrees
        + c("total_poi_count").cast("double") * model.poi
        + _distance_term(c(valuemart)) * model.valuemart_miles
        + _distance_term(c(quickshop)) * model.quickshop_miles
        + c("total_population").cast("double") / model.population_divisor
    )
    out = df.withColumn("predicted_annual_sales", annual.cast("long"))
    return out.withColumn("predicted_monthly_sales", (F.col("predicted_annual_sales") / 12.0).cast("long"))


def class_bonus(category: Column) -> Column:
    """Stand-in uplift for stores without reported sales, by urbanicity class."""
    return F.when(category == "urban", F.lit(200000)).when(category == "suburban", F.lit(100000)).otherwise(F.lit(50000))


def estimate_store_sales(features: DataFrame, model: SalesModel = SalesModel()) -> DataFrame:
    """Formula sales plus a class bonus, for stores with no reported sales."""
    scored = predicted_sales(features, model)
    annual = (F.col("predicted_annual_sales") + class_bonus(F.col("urbanicity_category"))).cast("long")
    return scored.withColumn("annual_sales", annual).withColumn("monthly_sales", (annual / 12.0).cast("long"))


def filter_candidates(df: DataFrame, min_sales: int = 0, min_population: int = 0) -> DataFrame:
    """Two inclusive lower bounds; the defaults keep every row."""
    return df.filter((F.col("predicted_annual_sales") >= min_sales) & (F.col("total_population") >= min_population))


def select_spaced(
    candidates: DataFrame,
    stores: DataFrame,
    key_cols: list[str],
    score: str,
    lat: str,
    lon: str,
    tie_order: list[Column],
    rule: SelectionRule = SelectionRule(),
) -> list[dict]:
    """Greedy spaced top-k; returns the accepted candidate rows in acceptance order."""
    if not 1 <= rule.k <= 20:
        raise ValueError("k must be between 1 and 20")
    spacing = [(rule.min_existing_miles, rule.min_new_miles)]
    chosen = select_for_spacings(candidates, stores, lat, lon, [F.col(score).desc(), *tie_order], spacing, rule.k)
    rows = chosen.drop("min_existing_miles", "min_new_miles").orderBy("site_count").collect()
    return [{name: value for name, value in row.asDict().items() if name != "site_count"} for row in rows]


def select_for_spacings(
    candidates: DataFrame, stores: DataFrame, lat: str, lon: str, order: list[Column], spacings: list[tuple[float, float]], k: int
) -> DataFrame:
    """The best ``k`` candidates in ``order`` for each spacing (miles to existing stores, miles to each other).

    A site must be no closer to any store, nor to a site accepted before, than its
    spacing says; rejected candidates never block later ones.  Returns the accepted rows
    with min_existing_miles, min_new_miles and site_count (from 1).

    All spacings advance together: in each of ``k`` rounds every task names its first
    open candidate for each spacing, and candidates near the winners close.  A candidate
    carries one bit for each spacing, and only the winners pass through the driver.
    """
    checkpoint_root(candidates.sparkSession)
    numbered = global_row_number(candidates.filter(in_range(F.col(lat), F.col(lon))), order, "_place").transform(cut)
    sites = numbered.select("_place", F.col(lat).alias("latitude"), F.col(lon).alias("longitude"))
    existing = stores.filter(in_range(F.col("latitude"), F.col("longitude"))).select(
        F.col("latitude").alias("t_latitude"), F.col("longitude").alias("t_longitude")
    ).distinct()
    near = proximity.within_radius(sites, existing, max(e for e, _ in spacings)).groupBy("_place").agg(F.min("dist_miles").alias("miles"))
    schema = "_place long, latitude double, longitude double, open binary"
    remaining = sites.join(near, "_place", "left").mapInArrow(lambda b: _far_from_stores(b, spacings), schema).transform(cut)
    accepted = []
    for count in range(1, k + 1):
        first = remaining.mapInArrow(lambda b: _first_open(b, len(spacings)), "spacing int, _place long, latitude double, longitude double")
        best = first.groupBy("spacing").agg(F.min(F.struct("_place", "latitude", "longitude")).alias("s")).collect()
        if not best:
            break
        accepted += [(*spacings[b.spacing], count, b.s._place) for b in best]
        if count < k:
            winners = [(b.spacing, *b.s) for b in best]
            remaining = remaining.mapInArrow(lambda b, w=winners: _far_from_winners(b, w, spacings), schema).transform(cut)
    found = candidates.sparkSession.createDataFrame(accepted, "min_existing_miles double, min_new_miles double, site_count int, _place long")
    return numbered.join(F.broadcast(found), "_place").drop("_place")


def _far_from_stores(batches, spacings):
    limits = np.array([e for e, _ in spacings])
    for batch in batches:
        miles_to_store = batch.column("miles").fill_null(np.inf).to_numpy()
        yield _open_sites(batch, miles_to_store[:, None] >= limits)


def _far_from_winners(batches, winners, spacings):
    for batch in batches:
        place, latitude, longitude = (batch.column(i).to_numpy() for i in range(3))
        is_open = _open_bits(batch, len(spacings))
        for site in {w[1:] for w in winners}:
            chosen_by = [w[0] for w in winners if w[1:] == site]
            away = _miles(latitude, longitude, *site[1:])
            limits = np.array([spacings[i][1] for i in chosen_by])
            is_open[:, chosen_by] &= (away[:, None] >= limits) & (place != site[0])[:, None]
        yield _open_sites(batch, is_open)


def _first_open(batches, spacings: int):
    for batch in batches:
        place = np.where(_open_bits(batch, spacings), batch.column("_place").to_numpy()[:, None], np.iinfo(np.int64).max)
        rows = place.argmin(axis=0) if batch.num_rows else np.zeros(0, int)
        found = np.flatnonzero(place[rows, np.arange(len(rows))] < np.iinfo(np.int64).max)
        sites = batch.select(["_place", "latitude", "longitude"]).take(pa.array(rows[found]))
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), *sites.columns], ["spacing", "_place", "latitude", "longitude"])


def _open_bits(batch: pa.RecordBatch, spacings: int) -> np.ndarray:
    packed = np.frombuffer(b"".join(batch.column("open").to_pylist()), np.uint8).reshape(batch.num_rows, (spacings + 7) // 8)
    return np.unpackbits(packed, axis=1, count=spacings).astype(bool)


def _open_sites(batch: pa.RecordBatch, is_open: np.ndarray) -> pa.RecordBatch:
    """The batch's sites that are open for any spacing, with one bit for each."""
    kept = np.flatnonzero(is_open.any(axis=1))
    bits = pa.array([row.tobytes() for row in np.packbits(is_open[kept], axis=1)], pa.binary())
    sites = batch.select(["_place", "latitude", "longitude"]).take(pa.array(kept))
    return pa.RecordBatch.from_arrays([*sites.columns, bits], ["_place", "latitude", "longitude", "open"])


def _miles(lat1: np.ndarray, lon1: np.ndarray, lat2: float, lon2: float) -> np.ndarray:
    """Haversine distance, as in ``functions.distance``."""
    p1, p2 = np.radians(lat1), math.radians(lat2)
    h = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * math.cos(p2) * np.sin(np.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_MILES * np.arcsin(np.sqrt(np.minimum(1, h)))
