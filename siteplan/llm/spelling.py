"""Words that are probably variants of a more frequent word, one letter away.

A word is marked with its end and turned round: ``word$`` becomes ``rd$wo`` and so on.
If the letter that differs between two words comes last in such a rotation, what
precedes it is the same in both.  So the rotations that share a beginning and go on for
one letter are each other's replacements, and the word whose rotation ends there lacks
a letter of each of them.  A group holds one word per letter at most, and Spark finds
all groups by sorting.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteplan.llm.hashing import in_pieces
from siteplan.sources.tables import materialize

_RUN = re.compile("[a-zÀ-ÿ]+")
_GAP = re.compile("[^A-Za-zÀ-ÿ]")
_END = "$"


def spelling_variants(documents: DataFrame, shortest: int = 5, least: int = 3, times: int = 2) -> DataFrame:
    """One row per word: word, form, root, n, n_near, form_n.

    Words are runs of A-Z, a-z and the letters from U+00C0 to U+00FF in the column text,
    lower-cased in A-Z, with at least ``shortest`` letters and ``n`` >= ``least``
    occurrences.  ``n_near`` words differ by one letter inserted, deleted or replaced.
    The most frequent of them (ties: the smallest) is the word's ``form``, if it occurs
    ``times`` as often or more (at least 2).  ``root`` follows forms to the last; it is the
    word itself where there is no form.

    Null and empty texts have no words, repeated rows count each time, other columns are
    ignored and an empty table gives an empty result.  Long texts are read in pieces.
    """
    if times < 2:
        raise ValueError("times must be 2 or more, or forms could lead in a circle")
    words = materialize(frequent_words(documents, shortest, least), "words")
    chosen = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("best.n") >= F.col("n") * times, F.col("best")).alias("form")
    )
    chosen = materialize(chosen, "forms")
    ends = roots(chosen.where("form is not null").select("word", F.col("form.word").alias("root")))
    return chosen.join(ends, "word", "left").select(
        "word", "form.word", F.coalesce("root", "word"), "n", "n_near", "form.n"
    ).toDF("word", "form", "root", "n", "n_near", "form_n")


def frequent_words(documents: DataFrame, shortest: int, least: int) -> DataFrame:
    """(word, n) of all words with ``shortest`` letters and ``least`` occurrences."""
    parts = documents.select(F.col("text").cast("string").alias("text")).mapInArrow(lambda batches: _counts(batches, shortest), "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best) of all words that have near ones; best is the (n, word) that comes first by falling n.

    A group's members tell each other their best word and their number; no pairs arise.
    """
    length = F.length("word")
    # Behind the letter at a place, the rotation goes on to the end and from the start up to that letter.
    at = F.explode(F.sequence(F.lit(1), length + 1)).alias("at")
    turned = words.select("word", "n", at).select(
        "word", "n", F.substr("word", F.lit(1), F.col("at") - 1).alias("head"), F.substr("word", F.col("at"), F.lit(1)).alias("letter"),
        F.substr("word", F.col("at") + 1).alias("tail"), (F.col("at") > length).alias("over"),
    )
    # A letter within a run of the same letters can be left out at any place of the run: only its first place counts.
    first_of_run = ~F.endswith("head", "letter")
    lacking = turned.where("not over").select(
        "word", "n", F.concat("tail", F.lit(_END), "head").alias("beginning"), F.lit(1).alias("longer"), first_of_run.cast("int").alias("shortens")
    )
    whole = turned.select(
        "word", "n", F.concat("letter", "tail", F.lit(_END), "head").alias("beginning"), F.lit(0).alias("longer"), F.lit(0).alias("shortens")
    )
    group = Window.partitionBy("beginning")
    ranked = group.orderBy(F.desc("n"), F.asc("word"))
    own = F.struct("n", "word")
    first = F.first(own).over(ranked)
    best = F.when(first["word"] == F.col("word"), F.lead(own).over(ranked)).otherwise(first)
    longer, shortening, size = F.sum("longer").over(group), F.sum("shortens").over(group), F.count("*").over(group)
    near = F.when(F.col("longer") == 1, longer - 1 + F.col("shortens") * (size - longer)).otherwise(shortening)
    members = lacking.unionByName(whole).select("word", near.alias("near"), best.alias("best")).where("near > 0")
    return members.groupBy("word").agg(
        F.sum("near").alias("n_near"), F.min(F.struct(-F.col("best.n"), F.col("best.word"))).alias("b")
    ).select("word", "n_near", F.struct((-F.col("b.col1")).alias("n"), F.col("b.word").alias("word")).alias("best"))


def roots(forms: DataFrame) -> DataFrame:
    """Follow (word, root) links to their ends.  Each round doubles the links followed, and counts at least double on each."""
    moved = True
    while moved:
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = forms.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        forms = materialize(step, "roots")
        moved = not forms.where("moved").isEmpty()
    return forms.select("word", "root")


def lowered_runs(text: str) -> list[str]:
    """The runs of letters of a text, lower-cased in A-Z."""
    return _RUN.findall(text.encode().lower().decode())  # bytes lower-case A-Z only


def _counts(batches, shortest: int):
    for batch in in_pieces(batches, cut=_GAP):
        counts = Counter(lowered_runs("\n".join(text for text in batch.column("text").to_pylist() if text)))
        kept = [word for word in counts if len(word) >= shortest]
        yield pa.RecordBatch.from_arrays([pa.array(kept, pa.string()), pa.array([counts[w] for w in kept], pa.int64())], ["word", "n"])
