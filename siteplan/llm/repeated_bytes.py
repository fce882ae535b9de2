"""Removal of long byte strings that other documents hold, by sampled prefix doubling.

Sorting every suffix of a corpus by prefix doubling ranks positions by their
first h bytes, then by pairs of ranks h apart, and drops positions as soon as
they are unique.  Most text is unique, so the first round here ranks only sampled
positions: the least hash among the half-length strings of every full-length one.
Equal strings choose equal samples, so a repeated string always has a repeated
sample.  Ranks are 64-bit fingerprints, which Spark sorts by range of value.

1. Sampled strings of half the threshold; unique ones drop out.
2. The survivors' whole surroundings; where a document with a smaller id has the
   same, everything in it is past the threshold and settled.
3. What is left, at every position: pairs of half-length ranks, half a length apart.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteplan.llm.hashing import byte_hasher, cover, distinct, runs, scramble, sliding_minimum, utf8_buffer
from siteplan.llm.slices import Slices, held_before, held_elsewhere, is_in, received
from siteplan.sources.tables import materialize

#: Each byte of a slice takes some 80 bytes of a task's memory.
SLICE_BYTES = 2 << 20

RESULT = "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept_bytes binary"
_RESULT = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_bytes", pa.int64()),
        ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("kept_bytes", pa.binary()),
    ]
)


def remove_repeated_bytes(documents: DataFrame, length: int = 50) -> DataFrame:
    """Drop every byte of a ``length``-byte string that also starts in a document with a smaller doc_id.

    Texts are UTF-8 bytes (null: empty), and no string crosses documents.  Returns
    one row per document: its size, the maximal removed spans and the bytes left
    (a character may be cut).  Rows with equal ids don't count against each other;
    null ids are smallest.  An empty table gives an empty result, and columns other
    than doc_id and text are ignored.
    """
    if length < 4 or length % 2:
        raise ValueError("length must be even and at least 4")
    slices = Slices(documents, SLICE_BYTES)

    def step(name):
        def hashes_of(docs, lists):
            return distinct(getattr(_Positions(docs, length), name)(received(lists)))

        return hashes_of

    def named(kind, answer):
        def out(hashes, holders):
            for _, *rest in answer(hashes, holders):
                yield kind, *rest

        return out

    lists = materialize(slices.exchange(step("samples"), named("sample", held_elsewhere)), "ranks")
    for name, kind in (("surroundings", "surrounding"), ("pairs", "pair")):
        lists = lists.unionByName(materialize(slices.exchange(step(name), named(kind, held_before), lists), "ranks"))
    return slices.apply(lambda _slice, docs, sent: _Positions(docs, length).result(received(sent)), RESULT, lists)


def repeated_byte_digest(spark, folder: str) -> DataFrame:
    """Bytes kept and removed in each document of a folder's ``documents`` table."""
    found = remove_repeated_bytes(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(
        "doc_id",
        "n_bytes",
        F.expr("aggregate(removed, 0L, (n, s) -> n + s.end - s.start)").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        "removed",
    )


class _Positions:
    """The byte positions of one slice that are still neither unique nor settled."""

    def __init__(self, docs: pa.Table, length: int):
        self.docs, self.length, self.half = docs, length, length // 2
        self.raw, self.offsets = utf8_buffer(docs["text"])
        ids = pc.fill_null(docs["doc_id"], -(2**63)).to_numpy()
        self.rank = np.unique(ids, return_inverse=True)[1]
        self.hasher = byte_hasher(self.raw)
        self.halves = self.hasher.windows(self.half)
        self.at = self._sampled()

    def _document(self, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, at, side="right") - 1

    def _sampled(self) -> np.ndarray:
        """Starts of the least half-length string in each full-length string."""
        if len(self.raw) < self.length:
            return np.zeros(0, np.int64)
        bits = np.uint64(max(len(self.raw) - 1, 1).bit_length())
        placed = (self.halves >> bits << bits) | np.arange(len(self.halves), dtype=np.uint64)
        least = sliding_minimum(placed, self.length - self.half + 1)
        within = np.ones(len(least), dtype=bool)
        for end in self.offsets[1:-1]:
            within[max(end - self.length + 1, 0) : end] = False
        least = least[within]
        least = least[np.diff(least, prepend=np.uint64(2**64 - 1)) != 0]
        return distinct((least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64))

    def _earlier_here(self, keys: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Which keys a document of this slice with a smaller id has too."""
        order = np.argsort(keys, kind="stable")
        ordered, rank = keys[order], self.rank[self._document(at[order])]
        new = np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(keys)]
        first = rank[np.flatnonzero(new)][np.cumsum(new) - 1] if len(keys) else rank
        out = np.zeros(len(keys), dtype=bool)
        out[order] = first < rank
        return out

    def samples(self, _known) -> np.ndarray:
        return self.halves[self.at]

    def _survivors(self, known) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Repeated samples: their places, surroundings (start, end) and those as hashes."""
        ranks = self.halves[self.at]
        _, of, counts = np.unique(ranks, return_inverse=True, return_counts=True)
        at = self.at[is_in(ranks, known.get("sample")) | (counts[of] > 1)]
        doc = self._document(at)
        start = np.maximum(at - (self.length - self.half), self.offsets[doc])
        end = np.minimum(at + self.length, self.offsets[doc + 1])
        return at, start, end, scramble(self.hasher.spans(start, end) + (at - start).astype(np.uint64))

    def surroundings(self, known) -> np.ndarray:
        return self._survivors(known)[3]

    def _settled(self, known):
        at, start, end, keys = self._survivors(known)
        done = is_in(keys, known.get("surrounding")) | self._earlier_here(keys, at)
        size = len(self.raw)
        inside = cover(size + 1, start[done], end[done] - self.length + 1)
        left = cover(size + 1, start[~done], end[~done] - self.length + 1) & ~inside
        return start[done], end[done], np.flatnonzero(left)

    def _pairs(self, at: np.ndarray) -> np.ndarray:
        return scramble(self.halves[at] * np.uint64(0x9E3779B97F4A7C15) + self.halves[at + self.half])

    def pairs(self, known) -> np.ndarray:
        return self._pairs(self._settled(known)[2])

    def result(self, known) -> pa.Table:
        start, end, left = self._settled(known)
        keys = self._pairs(left)
        left = left[is_in(keys, known.get("pair")) | self._earlier_here(keys, left)]
        gone = cover(len(self.raw), np.concatenate([start, left]), np.concatenate([end, left + self.length]))
        edges = self.offsets[:-1][self.offsets[:-1] < len(gone)]
        begins, stops = runs(gone, edges)
        of = np.searchsorted(begins, self.offsets)
        kept, spans = [], []
        for i in range(self.docs.num_rows):
            a, b = self.offsets[i], self.offsets[i + 1]
            own = self.raw[a:b]
            kept.append((own[~gone[a:b]] if of[i] < of[i + 1] else own).tobytes())
            spans.append([{"start": x - a, "end": y - a} for x, y in zip(begins[of[i] : of[i + 1]].tolist(), stops[of[i] : of[i + 1]].tolist())])
        return pa.table([self.docs["doc_id"], np.diff(self.offsets), spans, kept], names=_RESULT.names).cast(_RESULT)
