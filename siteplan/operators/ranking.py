"""Global ranks, tiles and exact quantiles without a single-partition window.

``Window.orderBy`` with no partition moves every row to one task.  Instead the
rows are range-partitioned on the full sort key, sorted within each partition
and numbered there; per-partition counts (one small row per partition) give
each partition its offset.  The ranged rows, with their partition and position,
are written to the checkpoint folder first, so the numbering is fixed for every
later use.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteplan.sources.tables import checkpoint_root, cut


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number", parts: int | None = None) -> DataFrame:
    """Add a 1-based row number in ``order`` (which must be a total order for stable results)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = parts or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .transform(cut)
    )
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + local + 1).cast("long"))
        .drop("_pid", "_mid", "_off")
    )


def ntile(df: DataFrame, order: list[Column], tiles: int, name: str = "tile") -> DataFrame:
    """Split rows in ``order`` into ``tiles`` groups whose sizes differ by at most one.

    The first ``n % tiles`` groups get the extra row, as SQL ``ntile`` does.
    """
    n = df.count()
    ranked = global_row_number(df, order, "_rn")
    base, rem = divmod(n, tiles)
    big = rem * (base + 1)
    i = F.col("_rn")
    if base == 0:
        tile = i
    else:
        tile = F.when(i <= big, F.floor((i - 1) / (base + 1)) + 1).otherwise(
            F.lit(rem) + F.floor((i - 1 - big) / base) + 1
        )
    return ranked.withColumn(name, tile.cast("int")).drop("_rn")


def exact_quantile(df: DataFrame, column: str, p: float):
    """Smallest value v with at least a fraction ``p`` of the non-null values <= v (None if empty)."""
    vals = df.select(F.col(column).alias("_v")).filter(F.col("_v").isNotNull())
    n = vals.count()
    if n == 0:
        return None
    frac = Fraction(p).limit_denominator(1_000_000)
    k = max(1, -((-frac.numerator * n) // frac.denominator))
    # Equal values are one row from here on, however many there are.
    counts = vals.groupBy("_v").agg(F.count(F.lit(1)).alias("_n"))
    ranged = counts.repartitionByRange("_v").withColumn("_pid", F.spark_partition_id()).transform(cut)
    for part in ranged.groupBy("_pid").agg(F.sum("_n").alias("n")).orderBy("_pid").collect():  # a row per partition
        if part["n"] >= k:
            break
        k -= part["n"]
    upto = F.sum("_n").over(Window.partitionBy("_pid").orderBy("_v"))
    own = ranged.filter(F.col("_pid") == part["_pid"]).withColumn("_upto", upto)
    return own.filter(F.col("_upto") >= k).agg(F.min("_v").alias("_v")).first()["_v"]


def group_quantiles(df: DataFrame, group: str, column: str, fractions: dict[str, float]) -> DataFrame:
    """Exact quantiles of every group at once: ``group`` and a column for each named fraction.

    A quantile p is the smallest value v with at least p of the group's non-null values <= v.
    Groups are cut into ranges of values, so no task holds a whole group; groups without
    values are absent.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(group, F.col(column).alias("_v")).agg(F.count("*").alias("_n"))
    ranged = counts.repartitionByRange(group, "_v").withColumn("_range", F.spark_partition_id()).transform(cut)
    ranges = ranged.groupBy(group, "_range").agg(F.sum("_n").alias("_n"))  # a row per group and range
    whole = Window.partitionBy(group)
    ends = ranges.select(
        group, "_range", F.sum("_n").over(whole).alias("_all"), (F.sum("_n").over(whole.orderBy("_range")) - F.col("_n")).alias("_before")
    )
    within = F.sum("_n").over(Window.partitionBy(group, "_range").orderBy("_v"))
    placed = ranged.withColumn("_upto", within).join(ends, [group, "_range"]).withColumn("_upto", F.col("_upto") + F.col("_before"))

    def value(p: float) -> Column:
        part = Fraction(p).limit_denominator(1_000_000)
        return F.min(F.when(F.col("_upto") * part.denominator >= F.col("_all") * part.numerator, F.col("_v")))

    return placed.groupBy(group).agg(*(value(p).alias(name) for name, p in fractions.items()))


def top_quantile(df: DataFrame, column: str, p: float = 0.75, positive_only: bool = False) -> DataFrame:
    """Rows whose value reaches the exact ``p`` quantile; ties at the threshold all stay."""
    v = exact_quantile(df, column, p)
    if v is None:
        return df.limit(0)
    keep = F.col(column) >= F.lit(v)
    if positive_only:
        keep = keep & (F.col(column) > 0)
    return df.filter(keep)


def top_quantile_approx(df: DataFrame, column: str, p: float = 0.75, accuracy: int = 10000,
                        positive_only: bool = False) -> DataFrame:
    """As ``top_quantile`` with a sketch-based threshold (rank error at most n / accuracy)."""
    row = df.agg(F.percentile_approx(column, p, accuracy).alias("_v")).first()
    if row is None or row["_v"] is None:
        return df.limit(0)
    keep = F.col(column) >= F.lit(row["_v"])
    if positive_only:
        keep = keep & (F.col(column) > 0)
    return df.filter(keep)


def leaderboard(df: DataFrame, order: list[Column], k: int | None = None, name: str = "rank") -> DataFrame:
    """Top-k rows in ``order`` with a 1-based rank (top-k runs as a per-partition heap)."""
    if k is None:
        return global_row_number(df, order, name).withColumn(name, F.col(name).cast("int"))
    top = df.orderBy(*order).limit(k)
    return global_row_number(top, order, name, parts=1).withColumn(name, F.col(name).cast("int"))
