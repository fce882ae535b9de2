"""Documents dealt into slices of neighbouring ids, and hash lists exchanged between slices.

Finding content that repeats anywhere in a corpus needs every document to meet
every other one's hashes, not its text.  Documents are cut into slices of a few
megabytes, kept compressed on the executors' disks.  Each slice sends the sorted
distinct hashes of its content to buckets of the hash range, the buckets find
which slices share a hash, and the slices get lists back.  A hash that is in
every document costs one entry a slice, so no key is hot, and traffic grows with
the text.  Spark shuffles all of it and recomputes what a lost executor held.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteplan.llm.hashing import pack_sorted, pack_table, unpack_sorted, unpack_table

#: Text of one slice: small enough that a task's arrays over its bytes stay within a few hundred MB.
SLICE_BYTES = 4 << 20

#: Buckets answer with a list for each pair of slices; fewer buckets make fewer, longer lists.
SLICES_A_BUCKET = 4

LISTS = "slice int, kind string, sender int, payload binary"


class Slices:
    """The corpus in ``count`` slices; slice numbers ascend with doc_id (null ids come first)."""

    def __init__(self, documents: DataFrame, slice_bytes: int = SLICE_BYTES):
        docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        self.count = max(1, math.ceil(total / slice_bytes))
        bounds = id_bounds(docs, self.count)
        self.store = (
            docs.mapInArrow(lambda batches: _deal(batches, bounds), "slice int, payload binary")
            .repartition(self.count, "slice")
            .persist(StorageLevel.DISK_ONLY)
        )

    def apply(self, work: Callable, schema: str, lists: DataFrame | None = None) -> DataFrame:
        """Run ``work(slice, documents, lists)`` for each slice.

        ``documents`` is an Arrow table (doc_id, text) ordered by doc_id then text;
        ``lists`` yields (kind, sender, payload) of what was sent to the slice.
        """
        if lists is None:
            return self.store.groupBy("slice").applyInArrow(
                lambda key, mine: work(key[0].as_py(), _documents(mine), iter(())), schema
            )

        def both(key, mine, sent):
            return work(key[0].as_py(), _documents(mine), _rows(sent))

        return self.store.groupBy("slice").cogroup(lists.groupBy("slice")).applyInArrow(both, schema)

    def exchange(self, hashes_of: Callable, answer: Callable, lists: DataFrame | None = None) -> DataFrame:
        """Let slices learn which of their hashes others hold too.

        ``hashes_of(documents, lists)`` gives a slice's ascending distinct hashes.
        ``answer(hashes, slices)`` gets one bucket's entries, ordered by hash and
        then slice, and yields (kind, sender, receivers, entries): which entries
        each receiving slice is told about.
        """
        buckets = -(-self.count // SLICES_A_BUCKET)

        def send(_slice, documents, sent):
            hashes = hashes_of(documents, sent)
            limits = np.array([(i << 64) // buckets for i in range(1, buckets)], dtype=np.uint64)
            cuts = [0, *np.searchsorted(hashes, limits).tolist(), len(hashes)]
            rows = [(i, pack_sorted(hashes[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            return pa.table(
                {
                    "bucket": pa.array([i for i, _ in rows], pa.int32()),
                    "slice": pa.array([_slice] * len(rows), pa.int32()),
                    "payload": pa.array([p for _, p in rows], pa.binary()),
                }
            )

        def meet(table):
            table = table.sort_by("slice")
            parts = [unpack_sorted(p.as_py()) for p in table["payload"]]
            holders = np.repeat(table["slice"].to_numpy(), [len(p) for p in parts])
            hashes = np.concatenate(parts)
            order = np.argsort(hashes, kind="stable")
            hashes, holders = hashes[order], holders[order]
            out = []
            for kind, senders, receivers, entries in answer(hashes, holders):
                values = hashes[entries]
                by = np.lexsort((values, senders, receivers))
                values, senders, receivers = values[by], senders[by], receivers[by]
                new = np.flatnonzero((np.diff(receivers, prepend=-1) != 0) | (np.diff(senders, prepend=-1) != 0))
                for a, b in zip(new, [*new[1:], len(values)]):
                    out.append((int(receivers[a]), kind, int(senders[a]), pack_sorted(values[a:b])))
            return lists_table(out)

        return self.apply(send, "bucket int, slice int, payload binary", lists).groupBy("bucket").applyInArrow(meet, LISTS)


def id_bounds(docs: DataFrame, count: int) -> np.ndarray:
    """Ascending doc_ids that part the documents into about ``count`` ranges of equal size."""
    inner = [i / count for i in range(1, count)]
    return np.array(sorted(set(docs.approxQuantile("doc_id", inner, 0.1 / count))) if inner else [], dtype=np.int64)


def range_of(ids: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """The range each id lies in; null ids are in the first."""
    return np.searchsorted(bounds, pc.fill_null(ids, -(2**63)).to_numpy(zero_copy_only=False), side="right")


def lists_table(rows: list[tuple[int, str, int, bytes]]) -> pa.Table:
    types = {"slice": pa.int32(), "kind": pa.string(), "sender": pa.int32(), "payload": pa.binary()}
    columns = list(zip(*rows)) or [[]] * 4
    return pa.table({name: pa.array(column, kind) for (name, kind), column in zip(types.items(), columns)})


def held_elsewhere(hashes: np.ndarray, holders: np.ndarray):
    """Tell every slice which of its hashes another slice holds too."""
    same = hashes[1:] == hashes[:-1]
    shared = np.flatnonzero(np.concatenate([same, [False]]) | np.concatenate([[False], same]))
    yield "shared", np.zeros(len(shared), np.int32), holders[shared], shared


def held_before(hashes: np.ndarray, holders: np.ndarray):
    """Tell every slice which of its hashes a slice with smaller ids holds too."""
    later = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
    yield "before", np.zeros(len(later), np.int32), holders[later], later


def received(lists: Iterator[tuple[str, int, bytes]]) -> dict[str, np.ndarray]:
    """All hashes a slice was told about, ascending, by kind."""
    parts: dict[str, list[np.ndarray]] = {}
    for kind, _, payload in lists:
        parts.setdefault(kind, []).append(unpack_sorted(payload))
    return {kind: np.sort(np.concatenate(found)) for kind, found in parts.items()}


def received_from(lists: Iterator[tuple[str, int, bytes]]) -> Iterator[tuple[int, np.ndarray]]:
    """All hashes a slice was told about, ascending, by sender."""
    parts: dict[int, list[np.ndarray]] = {}
    for _, sender, payload in lists:
        parts.setdefault(sender, []).append(unpack_sorted(payload))
    for sender, found in parts.items():
        yield sender, np.sort(np.concatenate(found))


def is_in(values: np.ndarray, ascending: np.ndarray | None) -> np.ndarray:
    """Which values are in an ascending list."""
    if ascending is None or not len(ascending):
        return np.zeros(len(values), dtype=bool)
    at = np.minimum(np.searchsorted(ascending, values), len(ascending) - 1)
    return ascending[at] == values


def _deal(batches: Iterator[pa.RecordBatch], bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slices = range_of(batch.column("doc_id"), bounds)
        order = np.argsort(slices, kind="stable")
        table = pa.Table.from_batches([batch]).take(pa.array(order))
        numbers, starts = np.unique(slices[order], return_index=True)
        ends = [*starts[1:], len(order)]
        for number, a, b in zip(numbers, starts, ends):
            payload = pack_table(table.slice(a, b - a))
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([payload], pa.binary())], ["slice", "payload"])


def _documents(chunks: pa.Table) -> pa.Table:
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.large_string())])
    tables = [unpack_table(p.as_py()).cast(schema) for p in chunks["payload"]]
    if not tables:
        return schema.empty_table()
    order = [("doc_id", "ascending"), ("text", "ascending")]
    whole = pa.concat_tables(tables)
    return whole.take(pc.sort_indices(whole, sort_keys=order, null_placement="at_start")).combine_chunks()


def _rows(sent: pa.Table) -> Iterator[tuple[str, int, bytes]]:
    for i in range(sent.num_rows):
        yield sent["kind"][i].as_py(), sent["sender"][i].as_py(), sent["payload"][i].as_py()
