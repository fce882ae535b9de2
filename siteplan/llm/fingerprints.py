"""Document fingerprints by consistent weighted sampling, in column expressions only.

Each word of a document, weighted by how often it occurs, draws gamma-distributed
values from its own hash; the word with the least draw is the sample.  Two
documents take the same sample with a probability equal to their generalised
Jaccard similarity: the sum of the smaller word counts over that of the larger.
A fingerprint holds ``SAMPLES`` such samples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteplan.llm.words import words_of
from siteplan.sources.tables import materialize

SAMPLES = 64


def fingerprints(texts: DataFrame, keys: list[str], samples: int = SAMPLES) -> DataFrame:
    """The keys of each text and its ``signature``, an array of ``samples`` 16-bit numbers.

    ``texts`` has the keys and ``text``; rows with equal keys count as one text.
    Texts without words, null ones too, are left out.  No shuffle is added
    if the rows are already dealt by one of the keys.
    """
    words = texts.select(*keys, F.explode(words_of("text")).alias("word"))
    counts = words.groupBy(*keys, "word").agg(F.count("*").alias("n"))
    drawn = counts.select(*keys, F.xxhash64("word").alias("h"), F.ln(F.col("n").cast("double")).alias("weight"))
    least = drawn.groupBy(*keys).agg(*(F.min(_draw(i)).alias(f"s{i}") for i in range(samples)))
    return least.select(*keys, F.array(*(F.col(f"s{i}").bitwiseAND(0xFFFF).cast("int") for i in range(samples))).alias("signature"))


def likeness(a: Column | str, b: Column | str) -> Column:
    """The share of equal samples of two signatures: an estimate of their texts' similarity."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.size(a)


def as_text(signature: Column | str) -> Column:
    """A signature as lower-case hex digits, four for each sample."""
    return F.lower(F.array_join(F.transform(signature, lambda x: F.lpad(F.hex(x), 4, "0")), ""))


def _draw(i: int) -> Column:
    """The logarithm of a word's draw for sample ``i``, above 16 bits that name the word and its weight class."""
    a, b = F.xxhash64("h", F.lit(2 * i)), F.xxhash64("h", F.lit(2 * i + 1))

    def unit(x: Column, shift: int, bits: int) -> Column:
        return (F.shiftrightunsigned(x, shift).bitwiseAND((1 << bits) - 1) + 0.5) * 2.0**-bits

    rate = -F.ln(unit(a, 32, 32) * unit(a, 0, 32))
    share = unit(b, 44, 20)
    size = -F.ln(unit(b, 22, 22) * unit(b, 0, 22))
    level = F.floor(F.col("weight") / rate + share)
    value = F.ln(size) - rate * (level - share) - rate
    name = F.xxhash64("h", level).bitwiseAND(0xFFFF)
    return F.shiftleft(((value + 1024.0) * 2.0**35).cast("long"), 16).bitwiseOR(name)


def next_ids(documents: DataFrame) -> DataFrame:
    """Each doc_id with the next smaller one; the smallest is followed by the greatest.

    Ids are dealt into ranges; neighbours are found within a range, and the ranges'
    ends, one row for each, are joined afterwards.
    """
    dealt = documents.select("doc_id").distinct().repartitionByRange("doc_id").select("doc_id", F.spark_partition_id().alias("part"))
    dealt = materialize(dealt, "id-ranges")
    parts = dealt.groupBy("part").agg(F.max("doc_id").alias("greatest"))
    down = Window.orderBy(F.desc("part"))
    whole = down.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    below = parts.select("part", F.coalesce(F.lead("greatest").over(down), F.max("greatest").over(whole)).alias("below"))
    inside = F.lead("doc_id").over(Window.partitionBy("part").orderBy(F.desc("doc_id")))
    return dealt.withColumn("inside", inside).join(below, "part").select("doc_id", F.coalesce("inside", "below").alias("next_id"))


def edited_likeness(documents: DataFrame) -> DataFrame:
    """How alike each document is to an edited copy of itself and to the next document, by fingerprint.

    The edit replaces the last half of a text's characters by the first as many of
    the next document's, in descending order of doc_id.  Null texts are empty, and
    texts without words are alike.  Rows with one doc_id count as one, with the
    greatest text; rows without an id are left out.
    """
    docs = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")
    ids = docs.agg(F.count("doc_id").alias("n"), F.count_distinct("doc_id").alias("ids")).first()
    if ids.n != ids.ids:
        docs = docs.groupBy("doc_id").agg(F.max("text").alias("text"))
    half = F.floor(F.length("text") / 2).cast("int").alias("half")
    after = materialize(next_ids(docs).join(docs.select("doc_id", half), "doc_id"), "next-ids")
    lent = docs.join(after.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("borrower"), "half"), "doc_id").select(
        F.col("borrower").alias("doc_id"), "half", F.substring("text", F.lit(1), F.col("half")).alias("lent")
    )
    # Dealt by doc_id from here on: neither the words nor their counts are shuffled.
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - F.col("half")), "lent")
    both = docs.join(lent, "doc_id").select("doc_id", "text", edited.alias("edited"))
    facts = both.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    versions = F.explode(F.array(F.struct(F.lit(0).alias("version"), "text"), F.struct(F.lit(1).alias("version"), F.col("edited").alias("text"))))
    signed = fingerprints(both.select("doc_id", versions.alias("v")).select("doc_id", "v.version", "v.text"), ["doc_id", "version"])
    pairs = signed.groupBy("doc_id").agg(
        *(F.max(F.when(F.col("version") == i, as_text("signature"))).alias(name) for i, name in enumerate(["fingerprint", "edited_fingerprint"]))
    )
    blank = F.lit("f" * 4 * SAMPLES)
    own = materialize(
        facts.join(pairs, "doc_id", "left").withColumns({c: F.coalesce(c, blank) for c in ("fingerprint", "edited_fingerprint")}), "signatures"
    )
    following = own.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("following"))
    samples = lambda c: F.regexp_extract_all(c, F.lit("[0-9a-f]{4}"), F.lit(0))
    return own.join(after.select("doc_id", "next_id"), "doc_id").join(following, "next_id").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness(samples("fingerprint"), samples("edited_fingerprint")).alias("near_edited"),
        likeness(samples("fingerprint"), samples("following")).alias("near_next"),
    )


def fingerprint_report(spark, folder: str) -> DataFrame:
    """Fingerprints and likenesses of every document of a folder's ``documents`` table."""
    return edited_likeness(spark.read.parquet(f"{folder}/documents.parquet"))
