"""Phrases whose words occur together more often than each for itself would explain.

Every word opens one window of the longest length, padded where its piece of text
ends.  Only these windows are counted: a shorter phrase occurs as often as the
windows that begin with it, so a ROLLUP over the windows' columns sums the counts of
ever shorter phrases.

Words travel as 64-bit hashes.  Before anything is counted, all different words of
the corpus are compared with their hashes; if two share one, another hash function
is taken, so counts are exact.
"""

from __future__ import annotations

import re
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteplan.llm.hashing import Words, in_pieces, word_bytes
from siteplan.sources.tables import materialize, read_table

_BREAKS = b".,;:!?\n\x0b\f\r"
_IS_BREAK = ~word_bytes(_BREAKS)
_BREAK = re.compile(r"[.,;:!?\x0A-\x0D]")
_WORD_BYTES = word_bytes(b" \t" + _BREAKS)
_PIECE_BYTES = 4 << 20


def collocations(documents: DataFrame, least: int = 10, longest: int = 3, covered_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Phrases have 2 to ``longest`` words within one piece of text (pieces end at
    ``.,;:!?`` and line breaks) and occur ``a`` >= ``least`` times.  Cut in two, with
    parts that occur ``l`` and ``r`` times, a phrase scores 1000000 * a * a / (l * r),
    rounded down; its lowest-scoring cut counts, at ties the earliest.  A phrase goes if
    a longer one that holds it, frequent enough itself, has ``covered_percent`` of its
    occurrences.  ``n`` counts all words of the language.

    Needs columns text and lang; others are ignored.  Null texts are empty, null
    languages are called ``und``, repeated rows count each time, and equal scores rank by
    ``a``, then by phrase.  An empty table gives an empty result.  A text is cut at the
    ends of pieces if it is longer than 4 MB, so only longer pieces take more memory.
    """
    docs = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    seed, names = _word_names(docs)
    phrases = _frequent_phrases(docs, seed, least, longest)
    scored = _scored(phrases.where("size(words) > 0"))
    left = scored.join(_covered(phrases, covered_percent), ["lang", "words"], "left_anti")
    named = _named(left, names).join(phrases.where("size(words) = 0").select("lang", F.col("a").alias("n")), "lang")
    return _best(named, top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language in a folder's ``documents`` table."""
    return collocations(read_table(spark, folder, "documents"))


def _word_names(docs: DataFrame) -> tuple[int, DataFrame]:
    """A seed under which all words have different hashes, and the word behind each hash."""
    for seed in count():
        words = docs.select("text").mapInArrow(lambda batches: _distinct_words(batches, seed), "word long, name string")
        names = materialize(words.distinct(), "words")
        if names.groupBy("word").count().where("count > 1 or word = 0").isEmpty():
            return seed, names


def _frequent_phrases(docs: DataFrame, seed: int, least: int, longest: int) -> DataFrame:
    """(lang, words, a) of every phrase of up to ``longest`` words that occurs ``least`` times; no words: the language."""
    columns = [f"w{i}" for i in range(longest)]
    schema = f"lang string, {', '.join(f'{c} long' for c in columns)}, a long"
    windows = docs.mapInArrow(lambda batches: _windows(batches, seed, longest), schema)
    # Windows that differ in their last word only meet in one task, so rare phrases end there.
    together = windows.repartition("lang", *columns[:-1]).sortWithinPartitions("w0", "lang", *columns[1:])
    counts = together.mapInArrow(lambda batches: _without_rare_ends(batches, least), schema).rollup("lang", *columns).agg(F.sum("a").alias("a"))
    frequent = counts.where((F.col("a") >= least) & F.col("lang").isNotNull()).select("lang", F.array_compact(F.array(*columns)).alias("words"), "a")
    return materialize(frequent.where("not array_contains(words, 0)"), "phrases")  # 0 pads windows


def _scored(phrases: DataFrame) -> DataFrame:
    """Counts of both parts and score of each phrase at its weakest cut."""
    size = F.size("words")
    cuts = phrases.where(size > 1).select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.select("*", F.slice("words", F.lit(1), F.col("cut")).alias("first"), F.slice("words", F.col("cut") + 1, size - F.col("cut")).alias("rest"))
    first = phrases.select("lang", F.col("words").alias("first"), F.col("a").alias("l"))
    rest = phrases.select("lang", F.col("words").alias("rest"), F.col("a").alias("r"))
    # Whole-number division of decimals: the products may pass 64 bits.
    wide = {c: f"cast({c} as decimal(15,0))" for c in "alr"}
    score = F.expr("{a} * {a} * 1000000 div ({l} * {r})".format(**wide))
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    return cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).groupBy("lang", "words", "a").agg(weakest).select(
        "lang", "words", "a", "weakest.l", "weakest.r", "weakest.score"
    )


def _covered(phrases: DataFrame, percent: int) -> DataFrame:
    """Phrases that occur mostly within one longer phrase."""
    size = F.size("words")
    at = phrases.where(size > 2).select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("at"))
    parts = at.select("*", F.explode(F.sequence(F.lit(2), F.least(size - 1, size - F.col("at") + 1))).alias("length"))
    inner = parts.groupBy("lang", F.slice("words", F.col("at"), F.col("length")).alias("words")).agg(F.max("a").alias("within"))
    return phrases.join(inner, ["lang", "words"]).where(F.col("within") * 100 >= F.col("a") * percent).select("lang", "words")


def _named(scored: DataFrame, names: DataFrame) -> DataFrame:
    """The phrases in words instead of hashes."""
    spelled = scored.select("*", F.posexplode("words").alias("at", "word")).join(names, "word")
    in_order = F.array_sort(F.collect_list(F.struct("at", "name")))
    return spelled.groupBy("lang", "words", "a", "l", "r", "score").agg(F.array_join(in_order["name"], " ").alias("phrase"))


def _best(phrases: DataFrame, top: int) -> DataFrame:
    """The first rows of each language, chosen in shares first so that no task ranks a whole language."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = phrases.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order))).where(F.col("rank") <= top)
    return best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)


def _words(batch: pa.RecordBatch, seed: int) -> Words:
    values = np.random.Generator(np.random.PCG64(seed)).integers(1, 2**64, 256, dtype=np.uint64)
    return Words(batch.column("text"), _WORD_BYTES, lower_ascii=True, byte_values=values)


def _distinct_words(batches, seed: int):
    for batch in in_pieces(batches, _PIECE_BYTES, _BREAK):
        words = _words(batch, seed)
        hashes, first = np.unique(words.hashes, return_index=True)
        text = words.raw.tobytes()
        names = [text[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(names, pa.binary()).cast(pa.string())], ["word", "name"])


def _windows(batches, seed: int, longest: int):
    """Each piece's different windows in order, with their number."""
    for batch in in_pieces(batches, _PIECE_BYTES, _BREAK):
        words = _words(batch, seed)
        langs = batch.column("lang").dictionary_encode()
        breaks = np.flatnonzero(_IS_BREAK[words.raw])
        piece = np.searchsorted(breaks, words.starts) + words.owner  # grows from piece to piece
        columns = [words.hashes.view(np.int64)]
        for ahead in range(1, longest):
            following = np.zeros_like(columns[0])
            inside = piece[:-ahead] == piece[ahead:]
            following[:-ahead][inside] = columns[0][ahead:][inside]
            columns.append(following)
        counts = np.ones(len(words.owner), np.int64)
        yield _summed(langs.dictionary, [langs.indices.to_numpy()[words.owner], *columns], counts)


def _without_rare_ends(batches, least: int):
    """Cut the ends off windows that too few others share, and sum what is equal then.

    Rows come in order.  What occurs ``least`` times in all stays whole, so the sums over
    longer and shorter beginnings stay right.  The first and last group of a batch may
    go on in another one, and stay.
    """
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        columns = [langs.indices.to_numpy(), *(c.to_numpy().copy() for c in batch.columns[1:-1])]
        counts = batch.column("a").to_numpy()
        for size in range(len(columns), 2, -1):
            first = _first_of_equal(columns[:size])
            rare = np.add.reduceat(counts, first) < least if len(first) else np.zeros(0, bool)
            rare[:1] = rare[-1:] = False
            columns[size - 1][np.repeat(rare, np.diff(first, append=len(counts)))] = 0
        yield _summed(langs.dictionary, columns, counts)


def _first_of_equal(columns: list[np.ndarray]) -> np.ndarray:
    """Where each run of equal rows begins."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def _summed(langs: pa.Array, columns: list[np.ndarray], counts: np.ndarray) -> pa.RecordBatch:
    """The different rows, in order, with the sums of their counts; the first column is a place in ``langs``."""
    order = np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    first = _first_of_equal(columns)
    sums = np.add.reduceat(counts[order], first) if len(first) else counts
    out = [langs.take(pa.array(columns[0][first])), *(pa.array(c[first]) for c in columns[1:]), pa.array(sums)]
    return pa.RecordBatch.from_arrays(out, ["lang", *(f"w{i}" for i in range(len(columns) - 1)), "a"])
