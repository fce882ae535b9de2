"""Benchmark text inside training documents, found by winnowed word fingerprints.

Winnowing keeps the least hash among the word groups of every window, on both
sides.  A window that a document and a benchmark item share has the same groups,
so both keep the same one: every shared window gives a hit, and the hit is then
extended word by word to the full shared span.

The benchmark is the query set.  It is read in parts of a bounded size; each part
is sent to the tasks and every document passes it once, so no document is
shuffled and no part outgrows a task however large the benchmark is.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from siteplan.llm.hashing import Words, cover, extended, in_pieces, runs, sliding_minimum, word_bytes

#: Benchmark text that is sent to the tasks at once.
PART_BYTES = 4 << 20

#: Everything but ASCII digits, letters and bytes of other characters parts words.
_SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_ADDED = {"n_words": pa.int64(), "hits": pa.list_(_SPAN), "items": pa.list_(pa.string())}


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, window: int = 10, part_bytes: int = PART_BYTES) -> DataFrame:
    """Add the benchmark passages in each document's text.

    New columns: ``n_words``; ``hits``, the disjoint spans of words that lie in any
    occurrence of ``window`` consecutive words of an item; ``items``, the ids of
    those items in string order.  An item of fewer words counts as one window.
    Words are runs of ASCII letters and digits and any other characters beyond
    ASCII, lower-cased in A-Z only.  Null texts have no words; items without an id
    still hit but aren't named.  Input columns of the new names are replaced.
    """
    half = window // 2
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(total / part_bytes))
    kept = [f for f in documents.schema.fields if f.name not in _ADDED]
    added = T.StructType.fromDDL("n_words long, hits array<struct<start:long,end:long>>, items array<string>")
    found = documents.select(*(F.col(f"`{f.name}`") for f in kept))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        known = documents.sparkSession.sparkContext.broadcast(_Items(rows, window, half))
        found = found.mapInArrow(partial(_search, known=known), T.StructType(kept + added.fields))
    return found


def benchmark_leaks(spark, folder: str) -> DataFrame:
    """Benchmark words in each document of a folder's ``documents`` table."""
    found = find_benchmark_text(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    hit = F.expr("aggregate(hits, 0L, (n, s) -> n + s.end - s.start)")
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
        "hits",
        "items",
    )


def _word_lists(texts) -> Words:
    return Words(texts, word_bytes(_SEPARATORS), lower_ascii=True)


def _winnowed(words: Words, window: int, group: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of the least group in each window, leftmost of equals."""
    starts, hashes = words.windows(group)
    if not len(starts):
        return starts, hashes
    dense = np.full(len(words.hashes), 2**64 - 1, dtype=np.uint64)
    dense[starts] = hashes
    span = window - group + 1
    least = sliding_minimum(dense, span)
    whole = words.owner[: len(least)] == words.owner[np.minimum(np.arange(len(least)) + window - 1, len(words.owner) - 1)]
    whole &= np.arange(len(least)) + window <= len(words.owner)
    chosen = np.zeros(len(dense), dtype=bool)
    for shift in range(span):
        at = np.flatnonzero(whole) + shift
        chosen[at[dense[at] == least[whole]]] = True
    at = np.flatnonzero(chosen)
    return at, dense[at]


class _Items:
    """Fingerprints of one part of the benchmark, ordered by hash."""

    def __init__(self, rows: pa.Table, window: int, half: int):
        words = _word_lists(rows["text"])
        self.window, self.half = window, half
        self.names = rows["item_id"].to_pylist()
        at, hashes = _winnowed(words, window, half)
        order = np.argsort(hashes, kind="stable")
        self.keys, self.places = hashes[order], at[order]
        self.owner, self.words = words.owner, _parted(words, 1)
        self.short: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        sizes = np.diff(words.first)
        for size in np.unique(sizes[(sizes > 0) & (sizes < window)]).tolist():
            starts, hashes = words.windows(size)
            whole = sizes[words.owner[starts]] == size
            order = np.argsort(hashes[whole], kind="stable")
            self.short[size] = hashes[whole][order], words.owner[starts[whole][order]]


def _parted(words: Words, gap: int) -> np.ndarray:
    """Word hashes with a gap after each text, so that no match runs into the next."""
    return np.insert(words.hashes, words.first[1:-1], np.uint64(gap)) if len(words.first) > 2 else words.hashes


def _matches(keys: np.ndarray, ascending: np.ndarray):
    """All pairs (index of a key, index in the ascending list) of equal values."""
    low, high = np.searchsorted(ascending, keys), np.searchsorted(ascending, keys, side="right")
    times = high - low
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    return np.repeat(np.arange(len(keys)), times), np.repeat(low, times) + nth


def _search(batches, known):
    items: _Items = known.value
    for batch in in_pieces(batches, 1 << 20):
        words = _word_lists(batch.column("text"))
        at, hashes = _winnowed(words, items.window, items.half)
        key, entry = _matches(hashes, items.keys)
        place = items.places[entry]
        stream = _parted(words, 0)
        own, theirs = at[key] + words.owner[at[key]], place + items.owner[place]
        reach = extended(stream, items.words, own, theirs, items.half, items.window)
        doc = words.owner[at[key]]
        starts, ends = own - reach[0] - doc, own + items.half + reach[1] - doc
        long = ends - starts >= items.window
        starts, ends, docs, names = [starts[long]], [ends[long]], [doc[long]], [items.owner[place[long]]]
        for size, (short, owner) in items.short.items():
            begin, hashes = words.windows(size)
            key, entry = _matches(hashes, short)
            starts.append(begin[key])
            ends.append(begin[key] + size)
            docs.append(words.owner[begin[key]])
            names.append(owner[entry])
        yield _with_hits(batch, words, np.concatenate(starts), np.concatenate(ends), np.concatenate(docs), np.concatenate(names), items)


def _with_hits(batch, words: Words, starts, ends, docs, names, items: _Items):
    count = batch.num_rows
    earlier = "hits" in batch.schema.names
    spans = batch.column("hits").to_pylist() if earlier else [[]] * count
    found = [set(x) for x in batch.column("items").to_pylist()] if earlier else [set() for _ in range(count)]
    known = [(words.first[i] + s["start"], words.first[i] + s["end"]) for i, own in enumerate(spans) for s in own]
    if known:
        starts, ends = np.append(starts, [a for a, _ in known]), np.append(ends, [b for _, b in known])
    begins, stops = runs(cover(len(words.hashes), starts, ends), words.first[:-1][words.first[:-1] < len(words.hashes)])
    for doc, name in set(zip(docs.tolist(), names.tolist())):
        if items.names[name] is not None:
            found[doc].add(items.names[name])
    of = np.searchsorted(begins, words.first)
    hits = [
        [{"start": a, "end": b} for a, b in zip((begins[x:y] - f).tolist(), (stops[x:y] - f).tolist())]
        for x, y, f in zip(of, of[1:], words.first)
    ]
    kept = [name for name in batch.schema.names if name not in _ADDED]
    new = [np.diff(words.first), hits, [sorted(x) for x in found]]
    columns = [batch.column(name) for name in kept] + [pa.array(x, t) for x, t in zip(new, _ADDED.values())]
    return pa.RecordBatch.from_arrays(columns, names=kept + list(_ADDED))
