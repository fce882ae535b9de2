"""Removal of multi-line chunks that repeat anywhere in a corpus.

Lines are grouped into chunks whose boundaries depend only on the few lines
around them, so an inserted line moves no boundary but those near it.  Slices of
documents learn which chunks others hold (see ``slices``), each holder passes a
chunk's bytes to the next one, and a chunk goes only if those bytes are equal.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteplan.llm.hashing import SpanHasher, Words, byte_hasher, distinct, pack_table, unpack_table, word_bytes
from siteplan.llm.slices import LISTS, Slices, lists_table, received_from
from siteplan.sources.tables import materialize

RESULT = "doc_id long, n_lines long, removed array<struct<start:long,end:long>>, kept_text string"
_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_RESULT = pa.schema([("doc_id", pa.int64()), ("n_lines", pa.int64()), ("removed", pa.list_(_SPAN)), ("kept_text", pa.string())])


def remove_repeated_lines(documents: DataFrame, mean_lines: int = 4, least_lines: int = 2) -> DataFrame:
    """Drop every chunk of ``least_lines`` lines or more that occurred earlier in the corpus.

    Earlier means a smaller doc_id, or the same document further up; rows that share
    an id count in the order of their texts.  Chunks have ``mean_lines`` lines on
    average, or 2 * ``least_lines`` - 1 if that is more, and every line of a text with
    ``least_lines`` lines or more lies in one.  Lines end at line feeds.  Empty ones
    don't count; those inside a chunk are part of its text and go with it, the others
    stay.  Returns one row per document: its number of lines that aren't empty, the
    removed spans among them and the text without them.  Null texts count as
    empty; an empty table gives an empty result; other columns are ignored.
    """
    slices = Slices(documents)

    def hashes_of(docs, _lists):
        return distinct(_Chunks(docs, mean_lines, least_lines).hashes)

    def texts(_slice, docs, lists):
        chunks = _Chunks(docs, mean_lines, least_lines)
        known, first = np.unique(chunks.hashes, return_index=True)
        out = []
        for receiver, asked in received_from(lists):
            held = [chunks.text(i) for i in first[np.searchsorted(known, asked)]]
            out.append((receiver, "chunks", _slice, pack_table(pa.table({"text": pa.array(held, pa.binary())}))))
        return lists_table(out)

    wanted = materialize(slices.exchange(hashes_of, _next_holder), "chunk-holders")
    given = materialize(slices.apply(texts, LISTS, wanted), "chunks")
    return slices.apply(lambda _slice, docs, lists: _Chunks(docs, mean_lines, least_lines).without(lists), RESULT, given)


def repeated_line_digest(spark, folder: str) -> DataFrame:
    """Lines kept and removed in each document of a folder's ``documents`` table."""
    found = remove_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(
        "doc_id",
        "n_lines",
        F.expr("aggregate(removed, 0L, (n, s) -> n + s.end - s.start)").alias("n_removed"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
        "removed",
    )


def _next_holder(hashes: np.ndarray, holders: np.ndarray):
    later = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
    yield "wanted", holders[later], holders[later - 1], later


def _edges(lines: Words, mean_lines: int, least_lines: int) -> np.ndarray:
    """The lines at which chunks begin, and the end.

    A chunk begins between two lines whose hash is the least among those of the
    pairs around it, so no two begin within ``least_lines`` lines.  None begins that
    close to either end of a text: a short rest belongs to the chunk beside it.
    """
    pairs, owner, number = SpanHasher(lines.hashes).windows(2), lines.owner, np.arange(len(lines.hashes))
    before = max((mean_lines - 1) // 2, least_lines - 1)
    after = max(mean_lines - 1 - before, least_lines - 1)
    least = np.ones(len(pairs), dtype=bool)
    for step in range(1, max(before, after) + 1):
        apart = owner[: max(len(pairs) - step, 0)] != owner[step + 1 :]
        if step <= after:
            least[:-step] &= apart | (pairs[:-step] <= pairs[step:])
        if step <= before:
            least[step:] &= apart | (pairs[step:] < pairs[:-step])
    room = np.minimum(number - lines.first[owner], lines.first[owner + 1] - number)
    cut = np.zeros(len(number) + 1, dtype=bool)
    cut[1:-1] = least & (room[1:] >= least_lines)
    cut[lines.first] = True
    return np.flatnonzero(cut)


class _Chunks:
    """The content-defined line chunks of one slice; ``first`` and ``last`` are line numbers."""

    def __init__(self, docs: pa.Table, mean_lines: int, least_lines: int):
        self.docs, self.lines = docs, Words(docs["text"], word_bytes(b"\n"))
        lines = self.lines
        edges = _edges(lines, mean_lines, least_lines)
        long = np.diff(edges) >= least_lines
        self.first, self.last = edges[:-1][long], edges[1:][long]
        # Of all bytes: chunks that differ in empty lines only have holders of their own.
        self.hashes = byte_hasher(lines.raw).spans(lines.starts[self.first], lines.ends[self.last - 1])

    def text(self, i: int) -> bytes:
        return self.lines.raw[self.lines.starts[self.first[i]] : self.lines.ends[self.last[i] - 1]].tobytes()

    def without(self, lists) -> pa.Table:
        seen = {text for _, _, payload in lists for text in unpack_table(payload)["text"].to_pylist()}
        gone: dict[int, list[tuple[int, int]]] = {}
        for i in range(len(self.hashes)):
            text = self.text(i)
            if text in seen:
                gone.setdefault(int(self.lines.owner[self.first[i]]), []).append((int(self.first[i]), int(self.last[i])))
            seen.add(text)
        kept, spans = [], []
        for i in range(self.docs.num_rows):
            begin, end, parts = self.lines.offsets[i], self.lines.offsets[i + 1], []
            for a, b in gone.get(i, ()):
                parts.append(self.lines.raw[begin : self.lines.starts[a]].tobytes())
                begin = min(self.lines.ends[b - 1] + 1, end)  # with its line feed
            parts.append(self.lines.raw[begin:end].tobytes())
            kept.append(b"".join(parts).decode())
            spans.append([{"start": a - self.lines.first[i], "end": b - self.lines.first[i]} for a, b in gone.get(i, ())])
        return pa.table([self.docs["doc_id"], np.diff(self.lines.first), spans, kept], names=_RESULT.names).cast(_RESULT)
