"""From raw documents to token files for training, in five stages.

Each stage gets all documents that the stage before it kept.  Stages hand their
results on as Parquet files in the shared checkpoint folder.

1. Language: documents in no known language go.
2. Near copies: one document of each group of near copies stays.
3. Benchmark text: documents that hold benchmark passages go.
4. Mix: sources are repeated or thinned to their target weights.
5. Token files: the mix as token ids in compact binary files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteplan.llm import decontaminate, language, mixing, near_copies, token_files
from siteplan.sources.tables import materialize, read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't rejected by the model of any language learned from labelled ones."""
    found = language.predict_language(_packed(docs), language.learnable(docs))
    return _unpacked(found.where("not rejected"), docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Where ids are missing or repeat, rows are numbered by id (null last) and text
    first, so that different documents aren't taken for one.
    """
    ids = docs.agg(F.count("*").alias("n"), F.count_distinct("doc_id").alias("different")).first()
    if ids.n == ids.different:
        return docs.join(_first_of_groups(docs), "doc_id", "left_semi")
    rows = docs.orderBy(F.asc_nulls_last("doc_id"), "text").select(
        F.monotonically_increasing_id().alias("doc_id"), F.struct(*map(_column, docs.columns)).alias("document")
    )
    numbered = materialize(rows, "numbered-documents")
    first = _first_of_groups(numbered.select("doc_id", "document.text"))
    return numbered.join(first, "doc_id", "left_semi").select("document.*")


def without_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    found = decontaminate.find_benchmark_text(_packed(docs), read_table(spark, sf_dir, "benchmark"))
    return _unpacked(found.where("size(hits) = 0"), docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: a document comes once for each round in which its words are taken."""
    mixed = mixing.Mix(docs).documents()
    return mixed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else mixed


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the token files."""
    return token_files.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_languages),
    ("near copies", without_near_copies),
    ("benchmark text", without_benchmark_text),
    ("source mix", mixed_sources),
    ("token files", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


def _column(name: str):
    return F.col(f"`{name}`")


def _packed(docs: DataFrame) -> DataFrame:
    """The text, and all other columns in one, where no column that an operator adds can replace them."""
    return docs.select("text", F.struct(*(_column(c) for c in docs.columns if c != "text")).alias("document"))


def _unpacked(found: DataFrame, columns: list[str]) -> DataFrame:
    return found.select(*(F.col("text") if c == "text" else F.col("document")[c].alias(c) for c in columns))


def _first_of_groups(docs: DataFrame) -> DataFrame:
    """Ids of the documents that stay: nearly as many as there are documents, so they are never broadcast."""
    return near_copies.near_copy_groups(docs).where("doc_id = component_id").select("doc_id").hint("merge")
