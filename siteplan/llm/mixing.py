"""A training mix with a target weight for each source, in column expressions only.

Each source's documents are laid end to end and cut into blocks of equal length.
A source fills as many slots of the mix as its target asks for.  Slots are thrown
into output shards by hash, so a shard's counts by source are multinomial draws,
while the totals stay exact.  A pseudorandom permutation of each source's block
numbers says which block a slot takes; after the last block it starts again.
Slots and blocks are joined by source and block number, so no key is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteplan.llm.words import word_count, words_of
from siteplan.sources.tables import materialize

#: Words in a block.
BLOCK = 64
#: Blocks of one source whose slots a row first stands for.
_STRIDE = 4096
#: Such rows that one task turns into slots.
_STRIDES_A_TASK = 32
#: Documents that one running total covers.
_GROUP = 20_000


class Mix:
    """Sizes, targets, slots and what each document gives to the mix.

    Sources, in order of their names with null last, weigh ``weights``, repeated as
    needed.  They share ``share`` times all words; a target stops at ``most`` times its
    source's size, and what is above goes to the others by weight.  Texts that are
    null have no words.  Reruns over the same rows take the same blocks.
    """

    def __init__(self, documents: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, most: int = 2, block: int = BLOCK, shards: int = 64):
        self.block, self.shards = block, shards
        groups = max(1, -(-documents.count() // _GROUP))
        columns = [F.col(f"`{c}`") for c in documents.columns]
        self.rows = documents.select(
            F.struct(*columns).alias("document"),
            "doc_id",
            "source",
            word_count("text").alias("_size"),
            F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("_group"),
            F.xxhash64("text").alias("_text"),
        )
        sizes = materialize(self.rows.select("doc_id", "source", "_size", "_group", "_text"), "sizes")
        by_group = materialize(sizes.groupBy("source", "_group").agg(F.sum("_size").alias("size")), "group-sizes")
        self.sources = materialize(self._targets(by_group, weights, share, most), "source-targets")
        before = Window.partitionBy("source").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
        self.groups = by_group.select("source", "_group", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
        self.places = materialize(self._placed(sizes), "places")

    def _targets(self, by_group: DataFrame, weights: Sequence[int], share: float, most: int) -> DataFrame:
        """One row per source; the windows here run over sources, not documents."""
        number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
        own = by_group.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("number", number)
        own = own.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod("number", F.lit(len(weights))).cast("int") + 1))
        own = own.withColumn("cap", F.col("source_size") * float(most))
        # Sources reach their caps in this order as the common level rises.
        rising = Window.orderBy(F.col("cap") / F.col("weight"), "number")
        below, above = rising.rowsBetween(Window.unboundedPreceding, -1), rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        whole = rising.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        total = F.sum("source_size").over(whole) * share
        level = (total - F.coalesce(F.sum("cap").over(below), F.lit(0.0))) / F.sum("weight").over(above)
        own = own.withColumn("level", level)
        fits = F.when(F.col("cap") >= F.col("level") * F.col("weight"), F.col("level"))
        own = own.withColumn("level", F.coalesce(F.first(fits, ignorenulls=True).over(whole), F.lit(float("inf"))))
        target = F.least("cap", F.col("level") * F.col("weight"))
        blocks = F.ceil(F.col("source_size") / self.block)
        return own.select(
            "source",
            "number",
            "source_size",
            target.alias("target"),
            blocks.alias("blocks"),
            F.when(F.col("source_size") > 0, F.round(target * blocks / F.col("source_size"))).otherwise(0).cast("long").alias("slots"),
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        """Rows with the number of their source and where their words begin in it."""
        order = Window.partitionBy("source", "_group").orderBy("doc_id", "_size", "_text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        inside = rows.withColumn("_start", F.sum("_size").over(order) - F.col("_size")).alias("r")
        g, s = self.groups.alias("g"), self.sources.alias("s")
        joined = inside.join(g, F.expr("r.source <=> g.source and r._group = g._group")).join(s, F.expr("r.source <=> s.source"))
        return joined.select("r.*", "s.number", "s.source_size", "s.target", (F.col("_start") + F.col("before")).alias("start"))

    def slots(self) -> DataFrame:
        """shard, number (of the source), round and block of every slot."""
        strides = self.sources.where("slots > 0").select(
            "number", "blocks", "slots", F.explode(F.expr(f"sequence(0L, (slots - 1) div {_STRIDE})")).alias("stride")
        )
        # A fixed number of tasks: these few rows would otherwise be merged into one, which then makes every slot.
        total = self.sources.agg(F.sum("slots")).first()[0] or 0
        each = strides.repartition(1 + total // (_STRIDE * _STRIDES_A_TASK), "number", "stride").select(
            "number", "blocks", F.explode(F.expr(f"sequence(stride * {_STRIDE}, least(slots, (stride + 1) * {_STRIDE}) - 1)")).alias("slot")
        )
        # Swap-or-not: in each step, i and its mirror image change places or both stay, so the map is one to one.
        mirror = "pmod(pmod(xxhash64(number, step), blocks) - i, blocks)"
        block = F.expr(
            f"aggregate(sequence(1, 24), pmod(slot, blocks), (i, step) -> "
            f"if(xxhash64(number, step, greatest(i, {mirror})) % 2 = 0, {mirror}, i))"
        )
        shard = F.pmod(F.xxhash64("number", "slot", F.lit("shard")), F.lit(self.shards))
        return each.select(shard.alias("shard"), "number", F.expr("slot div blocks").alias("round"), block.alias("block"))

    def pieces(self) -> DataFrame:
        """What each slot takes of each document: words ``first`` up to ``last`` of the one at ``start``."""
        b = self.block
        cut = self.places.where("_size > 0").select(
            "number", "start", "_size", F.explode(F.expr(f"sequence(start div {b}, (start + _size - 1) div {b})")).alias("block")
        )
        inside = cut.select(
            "number", "start", "block", F.greatest(F.lit(0), F.col("block") * b - F.col("start")).alias("first"),
            F.least("_size", (F.col("block") + 1) * b - F.col("start")).alias("last"),
        )
        # Slots come from a few rows per source, which makes them look small enough to broadcast; they grow with the corpus.
        return inside.join(self.slots().hint("merge"), ["number", "block"])

    def taken(self) -> DataFrame:
        """doc_id, size, source_size, target and taken (words, repeats counted) of every document."""
        given = self.pieces().groupBy("number", "start").agg(F.sum(F.col("last") - F.col("first")).alias("taken"))
        every = self.places.withColumn("start", F.when(F.col("_size") > 0, F.col("start")))  # others would share a start
        return every.join(given, ["number", "start"], "left").select(
            "doc_id", F.col("_size").alias("size"), "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
        )

    def documents(self) -> DataFrame:
        """The mix as documents: one row for each round in which any of a document's words are taken.

        A text taken whole is unchanged; of others, the words taken are joined by one space.
        """
        span = F.struct("first", "last")
        rounds = self.pieces().groupBy("number", "start", "round").agg(F.sort_array(F.collect_list(span)).alias("spans"), F.sum(F.col("last") - F.col("first")).alias("words"))
        found = self._placed(self.rows).where("_size > 0").join(rounds, ["number", "start"])
        found = found.withColumn("words_", words_of("document.text"))
        part = F.expr("array_join(flatten(transform(spans, s -> slice(words_, int(s.first) + 1, int(s.last - s.first)))), ' ')")
        text = F.when(F.col("words") == F.col("_size"), F.col("document.text")).otherwise(part)
        return found.withColumn("document", F.col("document").withField("text", text)).select("document.*")


def mix_report(spark, folder: str) -> DataFrame:
    """What the mix takes of every document of a folder's ``documents`` table."""
    return Mix(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")).taken()
