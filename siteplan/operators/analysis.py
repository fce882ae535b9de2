"""Sales-driver analysis, headline figures and profile reports.

All of these are aggregates over DataFrames; only one-row or per-feature
results ever reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteplan.config import ALL_MEASURES, POI_CATEGORIES
from siteplan.functions.distance import in_range
from siteplan.operators.ranking import group_quantiles, leaderboard
from siteplan.operators.sites import one_per_store

DRIVER_COLUMNS = ["annual_sales", "total_population", "total_households", "total_poi_count", "competitors_within"]


def store_sales_table(stores: DataFrame, sales: DataFrame, site_classes: DataFrame, created_at: dt.datetime) -> DataFrame:
    """Reported sales per own store with the store's attributes and urbanicity class."""
    one = one_per_store(stores.select("store_number", "latitude", "longitude", "store_type", "city", "state"))
    reported = sales.filter(F.col("annual_sales").isNotNull()).select("store_number", "annual_sales", "monthly_sales")
    classes = site_classes.select("store_number", "urbanicity_category")
    joined = reported.join(one, "store_number").join(classes, "store_number", "left")
    return joined.select(
        "store_number", "store_type", "city", "state",
        F.coalesce(F.col("urbanicity_category"), F.lit("suburban")).alias("urbanicity_category"),
        "annual_sales", "monthly_sales",
        F.lit(created_at).cast("timestamp").alias("created_timestamp"),
    )


def store_driver_frame(sales_table: DataFrame, demographics: DataFrame, poi_counts: DataFrame, pressure: DataFrame) -> DataFrame:
    """One analysis row per reported sale with trade-area and competition features."""
    return (
        sales_table.select("store_number", "urbanicity_category", "annual_sales")
        .join(demographics.select("store_number", "total_population", "total_households"), "store_number", "left")
        .join(poi_counts.select("store_number", "total_poi_count"), "store_number", "left")
        .join(pressure.select("store_number", "competitors_within"), "store_number", "left")
    )


def describe_features(frame: DataFrame, columns=DRIVER_COLUMNS) -> DataFrame:
    """Count, mean, sample stddev, min, quartiles and max of each column's non-null values."""
    long = frame.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in columns])).alias("p")
    ).select("p.feature", "p.v")

    stats = long.filter(F.col("v").isNotNull()).groupBy("feature").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    quartiles = group_quantiles(long, "feature", "v", {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    names = frame.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    out = names.join(stats, "feature", "left").join(quartiles, "feature", "left")
    return out.select(
        "feature", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        *[F.col(c).cast("double").alias(c) for c in ("mean", "stddev", "min", "p25", "p50", "p75", "max")],
    )


def _pearson(a: str, b: str):
    """Pearson coefficient over rows where both are non-null; null if n < 2 or a side is constant."""
    sxx = F.expr(f"regr_sxx(`{b}`, `{a}`)")
    syy = F.expr(f"regr_syy(`{b}`, `{a}`)")
    sxy = F.expr(f"regr_sxy(`{b}`, `{a}`)")
    n = F.expr(f"regr_count(`{b}`, `{a}`)")
    ok = (n >= 2) & (sxx > 0) & (syy > 0)
    return F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), sxy / F.sqrt(sxx * syy))))


def correlation_matrix(frame: DataFrame, columns=DRIVER_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, in long form, in one pass."""
    cols = [c for c in columns if c in frame.columns]
    typed = frame.select(*[F.col(c).cast("double").alias(c) for c in cols])
    aggs, pairs = [], []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            name = f"c_{i}_{j}"
            expr = _pearson(a, b)
            if a == b:
                expr = F.when(expr.isNotNull(), F.lit(1.0))
            aggs.append(expr.alias(name))
            pairs.append((a, b, name))
    row = typed.agg(*aggs)
    entries = []
    for a, b, name in pairs:
        entries.append(F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), F.col(name).alias("correlation")))
        if a != b:
            entries.append(F.struct(F.lit(b).alias("feature_a"), F.lit(a).alias("feature_b"), F.col(name).alias("correlation")))
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def sales_correlations(frame: DataFrame, target: str = "annual_sales", features=DRIVER_COLUMNS[1:]) -> DataFrame:
    """Correlation of each feature with the target and its absolute value."""
    feats = [f for f in features if f != target and f in frame.columns]
    typed = frame.select(F.col(target).cast("double").alias(target), *[F.col(f).cast("double").alias(f) for f in feats])
    row = typed.agg(*[_pearson(f, target).alias(f) for f in feats])
    long = row.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("correlation_with_sales")) for f in feats])).alias("e")
    ).select("e.*")
    return long.withColumn("abs_correlation", F.abs("correlation_with_sales"))


def top_drivers(correlations: DataFrame, k: int = 3) -> DataFrame:
    """The k highest and k lowest correlations (ties by feature), as two ranked lists."""
    valid = correlations.filter(F.col("correlation_with_sales").isNotNull()).select("feature", "correlation_with_sales")
    top = valid.orderBy(F.col("correlation_with_sales").desc(), "feature").limit(k)
    bottom = valid.orderBy(F.col("correlation_with_sales").asc(), "feature").limit(k)
    t = leaderboard(top, [F.col("correlation_with_sales").desc(), F.col("feature")], k).withColumn("list", F.lit("top"))
    b = leaderboard(bottom, [F.col("correlation_with_sales").asc(), F.col("feature")], k).withColumn("list", F.lit("bottom"))
    return t.unionByName(b).select("list", "rank", "feature", "correlation_with_sales")


def network_kpis(frame: DataFrame, stores: DataFrame) -> DataFrame:
    """Store count, total and mean sales, mean trade-area population and mean position."""
    pos = one_per_store(stores.filter(in_range(F.col("latitude"), F.col("longitude"))).select("store_number", "latitude", "longitude"))
    members = frame.select("store_number").distinct().join(pos, "store_number")
    figures = frame.agg(
        F.count_distinct("store_number").alias("store_count"),
        F.sum("annual_sales").cast("long").alias("total_sales"),
        F.avg("annual_sales").alias("avg_sales"),
        F.avg("total_population").alias("avg_population"),
    )
    where = members.agg(F.avg("latitude").alias("avg_latitude"), F.avg("longitude").alias("avg_longitude"))
    one = F.lit(1)
    return figures.withColumn("_k", one).join(where.withColumn("_k", one), "_k").drop("_k")


CORE_FEATURES = [
    "total_population", "median_household_income", "per_capita_income", "total_poi_count", "total_competitor_count",
    "urbanicity_score", "population_density", "area_sqkm", "cell_count", "drive_time_minutes",
]


def sales_driver_families(network: DataFrame) -> DataFrame:
    """Correlation of annual sales with every trade-area feature, one row per family and feature.

    Only stores with both figures count; with fewer than two, or where a side is constant, there is none.
    """
    families = {"core": CORE_FEATURES, "poi": [f"poi_count_{c}" for c in POI_CATEGORIES], "demographic": ALL_MEASURES}
    pairs = [
        F.struct(F.lit(family).alias("family"), F.lit(name).alias("feature"), F.col(name).cast("double").alias("x"))
        for family, names in families.items()
        for name in names
    ]
    long = network.select(F.col("annual_sales").cast("double").alias("y"), F.explode(F.array(*pairs)).alias("p")).select("y", "p.*")
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    x, y = F.when(both, F.col("x")), F.when(both, F.col("y"))
    varied = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)))))
    out = long.groupBy("family", "feature").agg(F.count(x).alias("store_count"), r.alias("correlation_with_sales"))
    return out.withColumn("abs_correlation", F.abs("correlation_with_sales"))


def driver_segments(network: DataFrame) -> DataFrame:
    """Mean POIs, young adults, high-income households and degree holders per store."""
    c = F.col
    return network.agg(
        F.avg("total_poi_count").alias("avg_poi_count"),
        F.avg(c("male_18_to_24") + c("female_18_to_24") + c("male_45_to_54") + c("female_45_to_54")).alias("avg_young_adults"),
        F.avg(c("income_100k_125k") + c("income_125k_150k") + c("income_150k_200k") + c("income_200k_plus")).alias(
            "avg_high_income_households"
        ),
        F.avg(c("bachelors_degree") + c("masters_degree")).alias("avg_degree_holders"),
    )


def candidate_kpis(candidates: DataFrame) -> DataFrame:
    return candidates.agg(
        F.count(F.lit(1)).alias("candidate_count"),
        F.sum("predicted_annual_sales").cast("long").alias("total_sales"),
        F.avg("predicted_annual_sales").alias("avg_sales"),
        F.min("predicted_annual_sales").alias("min_sales"),
        F.max("predicted_annual_sales").alias("max_sales"),
        F.min("total_population").cast("long").alias("min_population"),
        F.max("total_population").cast("long").alias("max_population"),
        F.avg("latitude").alias("avg_latitude"),
        F.avg("longitude").alias("avg_longitude"),
    )


def sales_by_urbanicity(frame: DataFrame) -> DataFrame:
    return (
        frame.groupBy("urbanicity_category")
        .agg(
            F.count(F.lit(1)).alias("store_count"),
            F.round(F.avg("annual_sales"), 0).alias("avg_sales"),
            F.min("annual_sales").alias("min_sales"),
            F.max("annual_sales").alias("max_sales"),
            F.round(F.avg("total_population"), 0).alias("avg_population"),
            F.round(F.avg("total_poi_count"), 0).alias("avg_poi_count"),
            F.round(F.avg("competitors_within"), 0).alias("avg_competitors"),
        )
        .orderBy(F.col("avg_sales").desc(), F.col("urbanicity_category").asc())
    )


def sales_overview(sales: DataFrame, stores: DataFrame) -> DataFrame:
    known = stores.select("store_number").distinct()
    rows = sales.filter(F.col("annual_sales").isNotNull()).join(known, "store_number", "left_semi")
    return rows.agg(
        F.count(F.lit(1)).alias("store_count"),
        F.avg("annual_sales").alias("avg_sales"),
        F.min("annual_sales").alias("min_sales"),
        F.max("annual_sales").alias("max_sales"),
        F.stddev_samp("annual_sales").alias("std_sales"),
    )


def trade_area_summary(rollup: DataFrame) -> DataFrame:
    return rollup.agg(
        F.count(F.lit(1)).alias("area_count"),
        F.round(F.avg("area_sqkm"), 2).alias("avg_area_sqkm"),
        F.round(F.avg("total_population"), 0).alias("avg_population"),
        F.round(F.avg("total_poi_count"), 0).alias("avg_poi_count"),
        F.round(F.avg("total_competitor_count"), 0).alias("avg_competitor_count"),
        F.round(F.avg("cell_count"), 0).alias("avg_cell_count"),
    )


def prediction_summary(pred: DataFrame) -> DataFrame:
    return pred.agg(
        F.count(F.lit(1)).alias("candidate_count"),
        F.round(F.avg("predicted_annual_sales"), 0).alias("avg_sales"),
        F.min("predicted_annual_sales").alias("min_sales"),
        F.max("predicted_annual_sales").alias("max_sales"),
        F.round(F.avg("total_population"), 0).alias("avg_population"),
        F.round(F.avg("total_poi_count"), 0).alias("avg_poi_count"),
        F.round(F.avg("distance_to_valuemart_miles"), 2).alias("avg_valuemart_miles"),
    )


def seed_summary(seeds: DataFrame) -> DataFrame:
    return seeds.agg(
        F.count(F.lit(1)).alias("seed_count"),
        F.count_distinct("city").alias("distinct_cities"),
        F.count_distinct("store_type").alias("distinct_store_types"),
        F.min("latitude").alias("min_latitude"),
        F.max("latitude").alias("max_latitude"),
        F.min("longitude").alias("min_longitude"),
        F.max("longitude").alias("max_longitude"),
    )


def drive_time_distribution(site_classes: DataFrame) -> DataFrame:
    return (
        site_classes.groupBy("urbanicity_category", "drive_time_minutes")
        .agg(F.count(F.lit(1)).alias("site_count"))
        .orderBy("urbanicity_category", "drive_time_minutes")
    )


def drive_time_area_summary(areas: DataFrame, site_classes: DataFrame) -> DataFrame:
    ok = areas.filter(F.col("status") == "ok").select("store_number", "drive_time_minutes", "area_sqkm")
    joined = ok.join(site_classes.select("store_number", "urbanicity_category"), "store_number")
    return (
        joined.groupBy("urbanicity_category", "drive_time_minutes")
        .agg(F.count(F.lit(1)).alias("area_count"), F.round(F.avg("area_sqkm"), 2).alias("avg_area_sqkm"))
        .orderBy("urbanicity_category", "drive_time_minutes")
    )


def poi_category_totals(pois: DataFrame, cell_counts: DataFrame, categories=POI_CATEGORIES) -> DataFrame:
    """POIs per category next to the grid's sums, to show POIs lost outside the cover."""
    counted = pois.agg(
        *[F.count_if(F.col("poi_category") == c).alias(c) for c in categories], F.count(F.lit(1)).alias("total")
    )
    gridded = cell_counts.agg(
        *[F.sum(f"poi_count_{c}").alias(c) for c in categories], F.sum("total_poi_count").alias("total")
    )
    names = list(categories) + ["total"]

    def longform(df: DataFrame, value: str) -> DataFrame:
        return df.select(
            F.explode(F.array(*[F.struct(F.lit(n).alias("category"), F.col(n).cast("long").alias(value)) for n in names])).alias("e")
        ).select("e.*")

    out = longform(counted, "poi_count").join(longform(gridded, "grid_count"), "category")
    out = out.select(
        "category",
        F.coalesce("poi_count", F.lit(0)).cast("long").alias("poi_count"),
        F.coalesce("grid_count", F.lit(0)).cast("long").alias("grid_count"),
    )
    return out.withColumn("lost", F.col("poi_count") - F.col("grid_count"))
