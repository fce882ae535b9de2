"""Groups of near copies by SimHash fingerprints that differ in a few bits.

A fingerprint's 64 bits are cut into blocks.  Two fingerprints that differ in at
most ``max_bits`` bits agree on all but ``max_bits`` blocks at least, so they share
the remaining blocks for some choice of the ones left out.  Spark joins distinct
fingerprints on those shared blocks and checks each candidate pair's distance.
Copies with one fingerprint are a single row there, whatever their number.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteplan.llm.hashing import in_pieces, utf8_buffer
from siteplan.operators.components import connected
from siteplan.sources.tables import materialize

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def near_copy_groups(documents: DataFrame, shingle: int = 3, max_bits: int = 2, blocks: int = 8) -> DataFrame:
    """One row per document: doc_id, fingerprint (long) and component_id.

    ``component_id`` is the smallest doc_id reachable over links between
    fingerprints that differ in ``max_bits`` bits or fewer.  A fingerprint bit is
    set if over half of the hashes of all ``shingle``-word runs have it; texts of
    fewer words are one run, and texts without words (or null) have fingerprint 0
    and link like any other.  Words are lower-cased in A-Z only.  Documents without
    an id join groups but never name one.  An empty table gives an empty result.
    """
    prints = materialize(
        documents.select("doc_id", "text").mapInArrow(lambda batches: _fingerprints(batches, shingle), "doc_id long, fingerprint long"),
        "fingerprints",
    )
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null"), "nodes")
    groups = connected(links(nodes, max_bits, blocks))
    named = nodes.join(groups.hint("merge"), "node", "left").select("fingerprint", F.coalesce("component_id", "node").alias("component_id"))
    return prints.join(named.hint("merge"), "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def near_copy_report(spark, folder: str) -> DataFrame:
    """Fingerprint and group of every document of a folder's ``documents`` table."""
    groups = near_copy_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def links(nodes: DataFrame, max_bits: int, blocks: int) -> DataFrame:
    """Pairs (a, b) of nodes, a the smaller, whose fingerprints differ in ``max_bits`` bits or fewer.

    Each node comes once for every choice of blocks, many times the size of the stored
    nodes, so both sides are shuffled: no process ever holds one of them whole.
    """
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = []
    for kept in combinations(range(blocks), blocks - max_bits):
        mask = sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in kept)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keyed = nodes.select("node", "fingerprint", F.posexplode(F.array(*map(F.lit, masks))).alias("choice", "mask")).select(
        "node", "fingerprint", "choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("shared")
    )
    a, b = keyed.alias("a"), keyed.alias("b")
    near = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits
    same = (F.col("a.choice") == F.col("b.choice")) & (F.col("a.shared") == F.col("b.shared"))
    return a.join(b.hint("merge"), same & (F.col("a.node") < F.col("b.node")) & near).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def _fingerprints(batches, shingle: int):
    for batch in in_pieces(batches):
        raw, offsets = utf8_buffer(batch.column("text"))
        text = raw.tobytes().translate(_LOWER)
        prints = [_simhash(text[a:b].split(), shingle) for a, b in zip(offsets, offsets[1:])]
        ids = batch.column("doc_id").cast(pa.int64())
        yield pa.RecordBatch.from_arrays([ids, pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])


def _simhash(words: list[bytes], shingle: int) -> int:
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(run, 42) for run in runs], dtype="<u8")
    parts = (hashes[i : i + 65536] for i in range(0, len(hashes), 65536))
    ones = reduce(np.add, (np.unpackbits(p.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64) for p in parts))
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])
