"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteplan.sources.tables import materialize


def connected(pairs: DataFrame) -> DataFrame:
    """Each linked node with the smallest node of its component.

    Rounds hang every node's neighbours on its smallest one until only stars are
    left.  Each round is written to the shared checkpoint folder.  Both sides of every
    join grow with the links, so none is sent to all executors by way of the driver.
    """
    stars = materialize(pairs.select(F.col("b").alias("node"), F.col("a").alias("least")), "links")
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "least").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select("node", F.col("least").alias("component_id"))
        before = state
        both = stars.union(stars.select("least", "node"))
        centres = both.groupBy("node").agg(F.min("least").alias("m")).select("node", F.least("node", "m").alias("m"))
        large = both.join(centres.hint("merge"), "node").where("least > node").select(F.col("least").alias("node"), F.col("m").alias("least")).distinct()
        large = materialize(large, "links")
        centres = large.groupBy("node").agg(F.min("least").alias("m"))
        small = large.join(centres.hint("merge"), "node").where("least > m").select(F.col("least").alias("node"), "m").union(centres)
        stars = materialize(small.distinct().toDF("node", "least"), "links")
